"""Nearest vectors by cosine, through learnt partitions.

The neighbour graph of a sample is cut into balanced parts that keep
neighbours together, and a small classifier learns to tell a vector's part
(Dong et al., "Learning Space Partitions for Nearest Neighbor Search", 2020).
It puts every vector into its likeliest part and sends each query to several;
what lies there is compared exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costlens.llm.tables import Workspace

NEIGHBOURS = 10
HIDDEN = 128
# Vectors or queries compared in one task; larger parts are cut.
BLOCK = 20_000


def _balanced_parts(near: np.ndarray, parts: int, random: np.random.Generator, rounds: int = 30) -> np.ndarray:
    """Cut a neighbour graph into equal parts with few edges between them.

    Parts grow from a first walk through the graph; then, round by round,
    each vertex goes where most of its neighbours are, the surest first,
    while there is room.
    """
    n = len(near)
    order, left = [], set(range(n))
    while left:  # breadth first, so that each stretch of the walk is close together
        queue = [left.pop()]
        for v in queue:
            new = [u for u in near[v].tolist() if u in left]
            left.difference_update(new)
            queue += new
        order += queue
    part = np.empty(n, int)
    part[order] = np.arange(n) * parts // n
    room = -(-n * 21 // (20 * parts))
    rows = np.repeat(np.arange(n), near.shape[1])
    for _ in range(rounds):
        votes = np.zeros((n, parts))
        np.add.at(votes, (rows, part[near.ravel()]), 1)
        np.add.at(votes, (near.ravel(), part[rows]), 1)
        votes[np.arange(n), part] += 0.5
        votes += random.random(votes.shape) * 0.1
        choice, size = np.argsort(-votes, axis=1), np.zeros(parts, int)
        moved = part.copy()
        for v in np.argsort(-votes.max(1)):
            for p in choice[v]:
                if size[p] < room:
                    moved[v], size[p] = p, size[p] + 1
                    break
        if (moved == part).all():
            break
        part = moved
    return part


@dataclass
class Partitioner:
    """A classifier with one hidden layer, from unit vectors to parts."""

    first: np.ndarray
    second: np.ndarray

    @property
    def parts(self) -> int:
        return self.second.shape[1]

    def odds(self, vectors: np.ndarray) -> np.ndarray:
        return np.maximum(vectors @ self.first, 0) @ self.second


def train(vectors: np.ndarray, parts: int, epochs: int = 60, seed: int = 3) -> Partitioner:
    """Partition the neighbour graph of unit vectors and learn the parts. A
    vector's target is spread over the parts of its neighbours."""
    random = np.random.default_rng(seed)
    dims = vectors.shape[1] if vectors.ndim == 2 else 1
    if parts < 2:
        return Partitioner(np.zeros((dims, 1)), np.zeros((1, 1)))
    near = np.empty((len(vectors), NEIGHBOURS), int)
    for a in range(0, len(vectors), 500):
        distance = -(vectors[a : a + 500] @ vectors.T)
        distance[np.arange(len(distance)), np.arange(a, a + len(distance))] = 2  # not its own neighbour
        near[a : a + 500] = np.argpartition(distance, NEIGHBOURS, axis=1)[:, :NEIGHBOURS]
    part = _balanced_parts(near, parts, random)
    target = np.eye(parts)[part] * 0.5 + np.eye(parts)[part[near]].mean(1) * 0.5
    weights = [random.normal(0, (2 / dims) ** 0.5, (dims, HIDDEN)), random.normal(0, HIDDEN**-0.5, (HIDDEN, parts))]
    means, squares, step = [0.0, 0.0], [0.0, 0.0], 0
    for _ in range(epochs):
        for rows in np.array_split(random.permutation(len(vectors)), max(1, len(vectors) // 128)):
            hidden = np.maximum(vectors[rows] @ weights[0], 0)
            odds = hidden @ weights[1]
            share = np.exp(odds - odds.max(1, keepdims=True))
            error = (share / share.sum(1, keepdims=True) - target[rows]) / len(rows)
            slopes = (vectors[rows].T @ ((error @ weights[1].T) * (hidden > 0)), hidden.T @ error)
            step += 1
            for i, slope in enumerate(slopes):
                means[i] = 0.9 * means[i] + 0.1 * slope
                squares[i] = 0.99 * squares[i] + 0.01 * slope**2
                weights[i] -= 0.003 * (means[i] / (1 - 0.9**step)) / (np.sqrt(squares[i] / (1 - 0.99**step)) + 1e-9)
    return Partitioner(*weights)


def probes_for(model: Partitioner, known: np.ndarray, queries: np.ndarray, k: int, recall: float) -> int:
    """The fewest parts that queries must look at to find the share ``recall``
    of their ``k`` nearest vectors."""
    near = np.argpartition(-(queries @ known.T), k, axis=1)[:, :k]
    place = np.argsort(np.argsort(-model.odds(queries), axis=1, kind="stable"), axis=1)
    needed = np.take_along_axis(place, model.odds(known).argmax(1)[near], 1) + 1
    return int(np.quantile(needed, recall, method="higher"))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.sqrt((x * x).sum(1, keepdims=True))


def _candidates(x: np.ndarray, y: np.ndarray, k: int, slack: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a row of ``y`` and one of ``x`` that may be among the row's ``k``
    best, by their product, if that is off by half of ``slack`` at most."""
    rough = y @ x.T
    at = max(0, len(x) - k)
    least = np.partition(rough, at, axis=1)[:, at, None] - slack
    return np.divmod(np.flatnonzero(~(rough < least)), len(x))


def _nearest(k: int):
    def run(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        found = [[], [], []]
        if len(vectors) and len(queries):
            vectors = vectors.sort_by("vec_id")
            ids, x = vectors.column("vec_id").to_numpy(), _matrix(vectors.column("vector"))
            asked, y = queries.column("vec_id").to_numpy(), _matrix(queries.column("vector"))
            length, own = np.sqrt(np.einsum("nd,nd->n", x, x)), np.sqrt(np.einsum("nd,nd->n", y, y))
            # A matrix product in single precision is fast but inexact, so it only rules out pairs.
            # It can't where products of lengths overflow or vanish: there all pairs stay.
            usual = min(length.min(), own.min()) > 1e-70 and max(length.max(), own.max()) < 1e70
            slack = float(np.finfo(np.float32).eps) * (x.shape[1] + 4) if usual else np.inf
            unit_x = np.divide(x, length[:, None], out=np.empty(x.shape, np.float32), casting="same_kind")
            # A query may find its own id first, as often as that is there.
            most = k + int(np.unique(ids, return_counts=True)[1].max())
            step, pairs = max(1, 2_000_000 // len(x)), max(1, 2_000_000 // x.shape[1])
            for a in range(0, len(y), step):
                unit_y = (y[a : a + step] / own[a : a + step, None]).astype(np.float32)
                query, near = _candidates(unit_x, unit_y, most, slack)
                query += a
                score = np.empty(len(query))
                for b in range(0, len(query), pairs):
                    q, n = query[b : b + pairs], near[b : b + pairs]
                    score[b : b + pairs] = np.einsum("pd,pd->p", y[q], x[n]) / (own[q] * length[n])
                real = (score > -np.inf) & (asked[query] != ids[near])
                query, near, score = query[real], near[real], score[real]
                # Best first within each query, ties in the order of vec_id.
                order = np.lexsort((-score, query))
                query, near, score = query[order], near[order], score[order]
                best = np.arange(len(query)) - np.searchsorted(query, query) < k
                found[0].append(asked[query[best]])
                found[1].append(ids[near[best]])
                found[2].append(score[best])
        columns = [np.concatenate(f) if f else np.zeros(0) for f in found]
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], ["query_id", "vec_id", "score"])

    return run


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, k: int = 5, parts: int = 32, recall: float = 0.95, sample: int = 6000
) -> DataFrame:
    """query_id, rank, vec_id, score: the ``k`` vectors found nearest to each
    query by cosine, in double precision, ties to the smaller vec_id.

    Both tables have vec_id (unique) and embedding; a query never finds its
    own id. The partitioner is fitted on the ``sample`` vectors with the
    smallest hash; all are searched. A sixth of the sample is kept from the
    fit and tells how many parts a query must look at for the wanted
    ``recall``: few where vectors cluster, most where they point anywhere.
    Queries look at more parts while those hold fewer than ``k`` others.
    Small tables have fewer parts, the smallest one, which makes the search
    exact. Vectors that are null, zero, of an odd length or hold null or
    non-finite values take no part.
    """
    space = Workspace(vectors.sparkSession, "nearest")
    sizes = vectors.where(F.size("embedding") > 0).groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    dims = sizes["n"] if sizes else 0

    def clean(df: DataFrame) -> DataFrame:
        # Single precision takes half the room and is widened where vectors are compared.
        kind = "float" if dict(df.dtypes)["embedding"] == "array<float>" else "double"
        vector, inf = F.col("embedding").cast(f"array<{kind}>"), F.lit(float("inf")).cast(kind)
        low, high = F.array_min(vector), F.array_max(vector)  # NaN counts as the highest
        # Looking for a value gives null, not false, if there are nulls in its place.
        finite = (low > -inf) & (high < inf) & ~F.array_contains(vector, inf)
        usable = F.col("vec_id").isNotNull() & (F.size("embedding") == dims) & finite & ((low < 0) | (high > 0))
        return df.where(usable).select(F.col("vec_id").cast("long"), vector.alias("vector"))

    base, asked = clean(vectors), clean(queries)
    rows = base.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).toArrow()
    x = _unit(_matrix(rows.column("vector"))) if len(rows) else np.zeros((0, max(dims, 1)))
    x = np.unique(x, axis=0)  # copies would be each other's only neighbours
    x = np.random.default_rng(11).permutation(x)
    held_out, known = x[: len(x) // 6], x[len(x) // 6 :]
    fitted = train(known, min(parts, len(x) // 100))
    probes = probes_for(fitted, known, held_out, k, recall) if fitted.parts > 1 else 1
    model = vectors.sparkSession.sparkContext.broadcast(fitted)

    @F.arrow_udf("int")
    def part_of(vector: pa.Array) -> pa.Array:
        return pa.array(model.value.odds(_unit(_matrix(vector))).argmax(1), pa.int32()) if len(vector) else pa.array([], pa.int32())

    placed = space.put(base.withColumn("part", part_of("vector")))
    held = np.zeros(model.value.parts, np.int64)
    for part, n in placed.groupBy("part").count().collect():  # a row per part
        held[part] = n

    @F.arrow_udf("array<int>")
    def route(vector: pa.Array) -> pa.Array:
        if not len(vector):
            return pa.array([], pa.list_(pa.int32()))
        order = np.argsort(-model.value.odds(_unit(_matrix(vector))), axis=1, kind="stable")
        enough = np.maximum((np.cumsum(held[order], axis=1) <= k).sum(1) + 1, probes)
        return pa.array([o[:n].tolist() for o, n in zip(order, enough)], pa.list_(pa.int32()))

    # Parts of any size meet queries of any number in blocks of bounded size.
    chunks = F.element_at(F.array(*(F.lit(int(-(-n // BLOCK) or 1)) for n in held)), F.col("part") + 1)
    groups = -(-asked.count() // BLOCK) or 1
    deal = lambda n: F.pmod(F.xxhash64("vec_id", F.lit(5)), n).cast("int")
    left = placed.withColumn("chunk", deal(chunks)).withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    right = (
        asked.withColumn("part", F.explode(route("vector")))
        .withColumn("chunk", F.explode(F.sequence(F.lit(0), chunks - 1)))
        .withColumn("group", deal(F.lit(groups)))
    )
    key = ["part", "chunk", "group"]
    found = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(_nearest(k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
