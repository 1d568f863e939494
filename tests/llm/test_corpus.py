"""Corpus operators against brute force, on small made-up tables with odd rows."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations, product
from math import log10

import corpus_pipeline
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from costlens.llm import (
    decontamination,
    importance,
    language_id,
    language_model,
    mixing,
    nearest,
    repeated_text,
    similarity_join,
    toxicity,
)

SCHEMA = "doc_id long, text string, source string, lang string, signature string"


def prose(seed: int, n: int) -> list[str]:
    r = random.Random(seed)
    return ["".join(r.choices("abcdeéfgh", k=r.randint(2, 6))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    base = prose(1, 120)
    near = base.copy()
    near[60] = "changed"
    shared = " ".join(prose(2, 60))
    return {
        1: " ".join(base), 2: " ".join(near), 3: " ".join(base), 4: None, 5: "", 6: " \t\n", 7: "One two", 8: "one TWO",
        9: "aaaa" * 120, 10: " ".join(prose(3, 50)) + " " + shared, 11: shared + " " + " ".join(prose(4, 70)), 12: " ".join(prose(5, 3000)),
        13: "x",
    }


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, [None, "a", "b"][i % 3], "en", "clashing name") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def words(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def brute_force_groups(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    """Shingle count and smallest linked id of each text, from all pairs."""
    sets = {i: {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if (w := words(t)) else set() for i, t in texts.items()}
    component = {i: i for i in texts}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = {i: low if c == high else c for i, c in component.items()}
    return {i: (len(sets[i]), component[i]) for i in texts}


def test_jaccard_components(docs, texts):
    expected = brute_force_groups(texts)
    assert {r[0]: (r[1], r[2]) for r in similarity_join.jaccard_components(docs).collect()} == expected
    assert expected[2][1] == expected[3][1] == 1 and expected[8][1] == 7


def test_jaccard_components_of_a_group_around_the_threshold(spark):
    """Edited copies of one text (made up), of which only some pairs link."""
    r, base = random.Random(8), prose(9, 150)
    edited = {}
    for i in range(120):
        copy = base.copy()
        for at in r.sample(range(150), r.randint(0, 9)):
            copy[at] = r.choice(base)
        edited[i] = " ".join(copy)
    expected = brute_force_groups(edited)
    table = spark.createDataFrame(list(edited.items()), "doc_id long, text string").repartition(3)
    assert {r[0]: (r[1], r[2]) for r in similarity_join.jaccard_components(table).collect()} == expected
    assert 10 < len({c for _, c in expected.values()}) < 110


def test_remove_repeated(docs, texts):
    data = {i: (t or "").encode() for i, t in texts.items()}
    count = Counter(b[k : k + 200] for b in data.values() for k in range(len(b) - 199))
    for r in repeated_text.remove_repeated(docs).collect():
        text = data[r["doc_id"]]
        cut = {x for k in range(len(text) - 199) if count[text[k : k + 200]] > 1 for x in range(k, k + 200)}
        assert bytes(r["kept"]) == bytes(b for i, b in enumerate(text) if i not in cut)
        assert sum(c["end"] - c["begin"] for c in r["removed"]) == len(cut)


def test_language_model(docs, texts):
    tokens = {i: words(t) + [None] for i, t in texts.items()}
    seen = Counter(w for i, t in tokens.items() if i != 2 for w in t)
    total, types = sum(seen.values()), len(seen)
    for r in language_model.score_texts(docs, F.col("doc_id") != 2).collect():
        own = tokens[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(seen[w] > 0 for w in own), total)
        assert r["base_score"] == pytest.approx(sum(log10((seen[w] + 0.5) / (total + 0.5 * (types + 1))) for w in own))
        assert r["score"] <= 0
        if r["doc_id"] == 2:  # held out, but close to a training text
            assert r["score"] > r["base_score"]


@pytest.mark.parametrize("block_bytes", [1 << 24, 1 << 10])
def test_language_model_remembers_two_words(docs, texts, monkeypatch, block_bytes):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", block_bytes)
    runs = lambda t, n: [tuple(t[i : i + n]) for i in range(len(t) - n + 1)]
    tokens = {i: ["start", *words(t), None] for i, t in texts.items()}
    seen = {n: Counter(g for i, t in tokens.items() if i != 2 for g in runs(t, n)) for n in (1, 2, 3)}
    arcs = {n: Counter(g[:-1] for g in seen[n]) for n in (2, 3)}
    once, twice = ({n: sum(c == k for c in seen[n].values()) for n in (2, 3)} for k in (1, 2))
    less = {n: (once[n] + 0.5) / (once[n] + 2 * twice[n] + 1) for n in (2, 3)}
    total, types = sum(seen[1].values()) - seen[1]["start",], len(seen[1]) - 1

    def chance(run):
        if len(run) == 1:
            return (seen[1][run] + 0.5) / (total + 0.5 * (types + 1))
        n, state = len(run), run[:-1]
        if not seen[n - 1][state]:
            return chance(run[1:])
        return (max(seen[n][run] - less[n], 0) + less[n] * arcs[n][state] * chance(run[1:])) / seen[n - 1][state]

    for r in language_model.score_texts(docs, F.col("doc_id") != 2).collect():
        own = tokens[r["doc_id"]]
        assert r["score"] == pytest.approx(sum(log10(chance(tuple(own[max(0, i - 2) : i + 1]))) for i in range(1, len(own))))


def test_language_model_trusts_what_it_saw_often(spark):
    last_word = []
    for copies in (2, 50):
        rows = [(i, f"red green {w}") for i, w in enumerate(["blue"] * copies + prose(31, 5))]
        scores = {r["doc_id"]: r["score"] for r in language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.lit(True)).collect()}
        last_word.append(scores[0])
    assert last_word[1] > last_word[0] and last_word[1] > log10(0.8)


def test_language_model_moves_no_texts_between_tasks(docs):
    plan = language_model.score_texts(docs, F.lit(True))._jdf.queryExecution().executedPlan().toString()
    # Only the answers that blocks get are dealt out.
    assert plan.count("Exchange hashpartitioning(block") == 1


def test_language_model_scores_every_row_in_blocks_of_any_size(spark, monkeypatch):
    rows = [(None, "red green"), (None, None), (None, "blue green"), (7, "red green"), (7, "red green"), (7, None), (8, ""), (9, "green " * 900)]
    table = spark.createDataFrame(rows * 3, "doc_id long, text string").repartition(2)
    found = []
    for block_bytes in (1 << 24, 1 << 11):
        monkeypatch.setattr(language_model, "BLOCK_BYTES", block_bytes)
        scored = language_model.score_texts(table, F.expr("doc_id < 9")).collect()
        found.append(Counter((r["doc_id"], r["n_tokens"], r["n_known"], r["train_tokens"], round(r["score"], 9)) for r in scored))
    assert found[0] == found[1]
    # Rows without an id are scored, not learnt.
    assert Counter((i, n, known) for i, n, known, *_ in found[0].elements()) == Counter(
        {(None, 3, 3): 3, (None, 1, 1): 3, (None, 3, 2): 3, (7, 3, 3): 6, (7, 1, 1): 3, (8, 1, 1): 3, (9, 901, 901): 3}
    )


def test_mix_sources(docs, texts):
    rows = mixing.taken_words(docs).toPandas()
    assert len(rows) == len(texts) and (rows["taken"] <= 3 * rows["size"]).all()
    assert dict(zip(rows["doc_id"], rows["size"])) == {i: len(words(t)) for i, t in texts.items()}
    for _, source in rows.groupby("source", dropna=False):
        assert source["taken"].sum() == pytest.approx(source["target"].iloc[0], abs=1)
    again = mixing.taken_words(docs.repartition(2)).toPandas()
    assert dict(zip(again["doc_id"], again["taken"])) == dict(zip(rows["doc_id"], rows["taken"]))


def test_benchmark_leaks(spark, docs, texts):
    passage = words(texts[12])[500:530]
    passage[4] = passage[15] = passage[22] = b"other"
    items = [(1, b" ".join(passage).decode()), (2, " ".join(prose(9, 30))), (3, None), (4, "too short")]
    found = decontamination.benchmark_leaks(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert [tuple(r) for r in found.collect()] == [(12, 1, 500, 27)]


def test_mix_holds_every_source_in_its_share_from_the_start(spark):
    rows = [(i, "abc"[i % 3], "word " * 100) for i in range(300)]
    documents = spark.createDataFrame(rows, "doc_id long, source string, text string")
    _, mix = mixing.mix_sources(documents, block=20)
    slots = mix.select("slot", "number").distinct().toPandas().sort_values("slot")["number"].to_numpy()
    assert len(slots) == 1500
    for number, share in enumerate((1 / 6, 2 / 6, 3 / 6)):
        off = np.cumsum(slots == number) - share * np.arange(1, 1501)
        assert abs(off).max() < 4
    taken = mixing.taken_words(documents, block=20)
    first = mix.groupBy("doc_id").agg(F.min("slot").alias("first"))
    assert taken.join(first, "doc_id", "left").where("not first_slot <=> first").count() == 0
    assert taken.where("taken > 0").count() == first.count()


@pytest.mark.parametrize("broadcast_seeds", [0, 500_000])
def test_benchmark_leaks_of_all_lengths(spark, broadcast_seeds):
    # Made-up words, so few that passages also match by chance.
    r = random.Random(3)
    texts = {i: r.choices("abcdefghijkl", k=r.choice([0, 3, 40, 200])) for i in range(40)}
    items = {n: r.choices("abcdefghijkl", k=n) for n in range(1, 20)}
    for i, item in items.items():
        copy = list(item)
        width = min(i, 13)
        for at in r.sample(range(width), width - -(-width * 80 // 100)):
            copy[at] = "other"
        texts[i][5:5] = copy
    expected = {}
    for (d, text), (i, item) in product(texts.items(), items.items()):
        for first in range(1 - len(item), len(text)):
            equal = [0 <= first + k < len(text) and text[first + k] == word for k, word in enumerate(item)]
            width = min(len(item), 13)
            if any(sum(equal[k : k + width]) * 100 >= width * 80 for k in range(len(item) - width + 1)):
                expected[d, i] = max(expected.get((d, i), (0, 0)), (sum(equal), -first))
    rows = [(d, " ".join(text), "x") for d, text in texts.items()] + [(None, "a b c", "x"), (0, None, "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in items.items()] * 2 + [(None, "a"), (90, None), (91, " ")], "item_id int, text string")
    found = decontamination.benchmark_leaks(documents, benchmark, broadcast_seeds=broadcast_seeds).collect()
    assert {(d, i): (n, -first) for d, i, first, n in found} == expected and len(found) == len(expected)
    assert decontamination.benchmark_leaks(documents, benchmark.where("false")).count() == 0
    assert decontamination.benchmark_leaks(documents.where("false"), benchmark).count() == 0


def test_benchmark_leaks_of_a_long_text_that_repeats_a_passage(spark):
    passage = " ".join(prose(41, 40))
    documents = spark.createDataFrame([(1, f"{passage} " * 1000), (2, "x")], "doc_id long, text string")
    found = decontamination.benchmark_leaks(documents, spark.createDataFrame([(7, passage)], "item_id long, text string"))
    assert [tuple(r) for r in found.collect()] == [(1, 7, 0, 40)]


def test_seeds_survive_every_allowed_replacement():
    for n in range(1, 14):
        masks = [places for least, most, places in decontamination.SEEDS if least <= n <= most]
        for lost in combinations(range(n), n - -(-n * 80 // 100)):
            assert any(not {at + o for o in places} & set(lost) for places in masks for at in range(n - places[-1])), (n, lost)


def test_nearest_vectors(spark):
    x = np.random.default_rng(1).normal(size=(300, 8))
    x[7] = x[3]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest.nearest_vectors(table, table.where("vec_id in (3, 50, 900)")).toPandas()
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    assert set(found["query_id"]) == {3, 50}
    for q, own in found.groupby("query_id"):
        score = unit @ unit[q]
        score[q] = -2
        assert own.sort_values("rank")["vec_id"].tolist() == np.lexsort((np.arange(300), -score.round(12)))[:5].tolist()


@pytest.mark.parametrize("odd", ["none", "a common vector", "repeated ids", "extreme lengths", "few vectors"])
def test_nearest_of_a_block_equals_scoring_all_pairs(odd):
    r, n = np.random.default_rng(2), 4 if odd == "few vectors" else 400
    ids, x = r.permutation(n), r.normal(size=(n, 8))
    if odd == "a common vector":
        x[::3] = x[0]
    if odd == "repeated ids":
        ids //= 3
    if odd == "extreme lengths":
        x *= 10.0 ** r.uniform(-170, 150, (n, 1))
    table = pa.table({"vec_id": ids, "vector": pa.array(x.tolist())})
    found = nearest._nearest(5)(table, table[:50]).to_pylist()
    length, expected = np.sqrt(np.einsum("nd,nd->n", x, x)), []
    with np.errstate(all="ignore"):
        score = np.einsum("qd,nd->qn", x[:50], x) / (length[:50, None] * length)
    for q, row in enumerate(score):
        ranked = sorted((-s, i) for s, i in zip(row.tolist(), ids.tolist()) if i != ids[q] and s > -np.inf)
        expected += [{"query_id": ids[q], "vec_id": i, "score": -s} for s, i in ranked[:5]]
    assert found == expected


@pytest.mark.parametrize("kind", ["float", "double"])
def test_vectors_that_take_part(spark, kind):
    inf, x = float("inf"), [[1.0, 2.0, 3.0], [-1.0, -2.0, -4.0], [0.0, 0.0, -1.0], [1e-40, 0.0, 0.0], [3e38, 1.0, -1.0]]
    odd = [[0.0, -0.0, 0.0], [1.0, None, 2.0], [None] * 3, [inf, 1.0, 1.0], [-inf, 1.0, 1.0], [float("nan"), 1.0, 1.0], [1.0, 2.0], [], None]
    table = spark.createDataFrame([*enumerate(x + odd), (None, x[0])], f"vec_id long, embedding array<{kind}>")
    search = nearest.nearest_vectors(table, table)
    found = search.select("query_id", "vec_id").collect()
    assert sorted(map(tuple, found)) == [(a, b) for a, b in product(range(len(x)), repeat=2) if a != b]
    # Vectors are stored and shuffled in the precision that they have.
    assert f"vector:array<{kind}>" in search._jdf.queryExecution().executedPlan().toString()


def test_few_pairs_are_scored_one_by_one():
    x = np.random.default_rng(2).normal(size=(2000, 8))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    query, near = nearest._candidates(x, x[:100], 5, 1e-9)
    assert len(query) == 500 and set(range(100)) <= set(near)


def test_classifiers_on_held_out_text(spark):
    # Made-up insults and languages.
    r = random.Random(5)
    rows = []
    for i in range(400):
        lang, toxic = ("xx", "yy")[i % 2], int(i % 5 == 0)
        letters = "abcdefg" if lang == "xx" else "mnopqrs"
        text = ["".join(r.choices(letters, k=5)) for _ in range(40)] + ["blorgface"] * (2 * toxic)
        rows.append((i, " ".join(text), lang, toxic))
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    learn, held = table.where("doc_id % 4 > 0"), table.where("doc_id % 4 = 0")
    scored = toxicity.score_documents(held, toxicity.fit(table, learn.select("doc_id", "toxic"))).toPandas()
    assert ((scored["toxicity"] >= 0.5) == (scored["toxic"] == 1)).mean() > 0.95
    model = language_id.fit(learn)
    odd = spark.createDataFrame([(1, None, "xx"), (2, "", "xx"), (3, "12 !", "xx")], "doc_id long, text string, lang string")
    named = language_id.identify(held.drop("toxic").unionByName(odd), model).selectExpr("lang", "length(text) > 9 as long", "language.*").toPandas()
    assert (named["name"] == named["lang"])[named["long"].eq(True)].all()
    assert (named["name"] == "und").sum() == 3
    kept = importance.resample(table, table.where("lang = 'xx'"), share=0.25).join(table, "doc_id").where("keep").toPandas()
    assert len(kept) == 100 and (kept["lang"] == "xx").all()


def test_empty_table(docs):
    none = docs.where("doc_id < 0")
    for found in (
        similarity_join.jaccard_components(none), repeated_text.remove_repeated(none), mixing.taken_words(none),
        language_model.score_texts(none, F.lit(True)), importance.resample(none, none),
        language_id.identify(none, language_id.fit(none)), toxicity.score_documents(none, toxicity.fit(none, none.selectExpr("doc_id", "1 as toxic"))),
    ):
        assert found.count() == 0


def test_pipeline_stages_on_odd_rows(spark, texts, tmp_path):
    passage = " ".join(prose(21, 40))
    rows = [
        (1, texts[1]), (1, texts[1]), (2, texts[2]),  # a repeated row and a near copy
        (3, texts[1]), (3, " ".join(prose(22, 60))),  # one id, a copy and a text of its own
        (None, " ".join(prose(23, 60))), (None, None), (4, ""), (5, passage),
        (6, texts[10]), (6, texts[11]),  # one id, two texts that share a passage
    ]
    # Columns named like those that the stages add for themselves.
    docs = spark.createDataFrame([(*r, "s", 1, 2.0, "k") for r in rows], "doc_id long, text string, source string, row int, toxicity double, kept string")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(1, 0)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    stage = dict(corpus_pipeline.STAGES)
    run = lambda name, df: stage[name](spark, df, str(tmp_path))
    listed = lambda df: Counter((r["doc_id"], r["text"]) for r in df.collect())

    clean = run("toxicity", docs)
    assert clean.columns == docs.columns and listed(clean) == Counter(rows)
    single = run("near duplicates", clean)
    assert single.columns == docs.columns
    copies = {(1, texts[1]), (2, texts[2]), (3, texts[1])}
    left = listed(single)
    assert sum(left[c] for c in copies) == 1
    assert {r: n for r, n in left.items() if r not in copies} == {r: 1 for r in rows if r not in copies}
    cut = run("repeated text", single)
    shared = " ".join(prose(2, 60))
    assert cut.columns == docs.columns and cut.count() == single.count()
    assert not any(shared in (r["text"] or "") for r in cut.collect())
    assert listed(cut)[(3, rows[4][1])] == 1
    safe = run("benchmark leaks", cut)
    assert listed(cut) - listed(safe) == Counter([(5, passage)])
    assert run("mix", safe).count() == safe.count()
