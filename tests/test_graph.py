"""Graph analyses checked against brute-force Python on random small graphs."""

from __future__ import annotations

import random
from collections import deque

import pytest
from builders import edges_df, node, nodes_df

from costlens.operators import graph

FR = ["gcp_forwarding_rule", "load_balancer"]


def make_graph(seed: int, n: int = 14, m: int = 20):
    rnd = random.Random(seed)
    ids = [f"n{i:02d}" for i in range(n)]
    kinds, tags = {}, {}
    for i in ids:
        kinds[i] = FR if rnd.random() < 0.3 else ["gcp_instance", "instance"]
        r = rnd.random()
        tags[i] = {"env": rnd.choice(["a", "b", "c"])} if r < 0.3 else ({"env": ""} if r < 0.4 else None)
    edges = []
    for _ in range(m):
        s, d = rnd.choice(ids), rnd.choice(ids)
        edges.append((s, d))
    # Repeats, a self loop and an edge to a missing node.
    edges += [edges[0], (ids[1], ids[1]), (ids[2], "missing")]
    return ids, kinds, tags, edges


def present(ids, edges):
    known = set(ids)
    return {(s, d) for s, d in edges if s in known and d in known}


def bfs(start, adj):
    dist, queue = {}, deque([(start, 0)])
    seen_start = False
    while queue:
        cur, d = queue.popleft()
        for nxt in adj.get(cur, ()):
            if nxt == start and not seen_start:
                seen_start = True
                dist[start] = d + 1
            if nxt not in dist and nxt != start:
                dist[nxt] = d + 1
                queue.append((nxt, d + 1))
    return dist


def to_frames(spark, ids, kinds, tags, edges):
    nodes = nodes_df(spark, [node(i, kinds[i], tags=tags[i]) for i in ids])
    return nodes, edges_df(spark, edges)


@pytest.mark.parametrize("seed", [1, 2, 3, 4])
def test_reachability_matches_bfs(spark, seed):
    ids, kinds, tags, edges = make_graph(seed)
    adj = {}
    for s, d in present(ids, edges):
        adj.setdefault(s, []).append(d)
    expected = set()
    for r in ids:
        if "gcp_forwarding_rule" in kinds[r]:
            for n, d in bfs(r, adj).items():
                expected.add((r, n, d))
    got = {tuple(x) for x in graph.resource_reachability(*to_frames(spark, ids, kinds, tags, edges)).collect()}
    assert got == expected


@pytest.mark.parametrize("seed", [1, 2, 3, 4, 5])
def test_components_match_union_find(spark, seed):
    ids, kinds, tags, edges = make_graph(seed, n=20, m=12)
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s, d in present(ids, edges):
        a, b = find(s), find(d)
        if a != b:
            parent[max(a, b)] = min(a, b)
    members = {}
    for i in ids:
        members.setdefault(find(i), []).append(i)
    expected = {(i, min(members[find(i)]), len(members[find(i)])) for i in ids}
    got = {tuple(x) for x in graph.resource_components(*to_frames(spark, ids, kinds, tags, edges)).collect()}
    assert got == expected


def test_components_long_chain(spark):
    ids = [f"c{i:03d}" for i in range(40)]
    kinds = {i: ["gcp_disk", "volume"] for i in ids}
    tags = {i: None for i in ids}
    # A path visited in shuffled order plus one isolated node.
    order = ids[:-1]
    random.Random(7).shuffle(order)
    edges = list(zip(order, order[1:]))
    got = {tuple(x) for x in graph.resource_components(*to_frames(spark, ids, kinds, tags, edges)).collect()}
    lo = min(order)
    expected = {(i, lo, 39) for i in order} | {(ids[-1], ids[-1], 1)}
    assert got == expected


@pytest.mark.parametrize("seed", [1, 2, 3, 4])
def test_env_propagation_matches_bfs(spark, seed):
    ids, kinds, tags, edges = make_graph(seed)
    adj = {}
    for s, d in present(ids, edges):
        adj.setdefault(s, []).append(d)
    tagged = {i: t["env"] for i, t in tags.items() if t and t.get("env")}
    best = {}
    for src, env in tagged.items():
        for n, d in bfs(src, adj).items():
            if n in tagged or n == src:
                continue
            cur = best.get(n)
            if cur is None or d < cur[1] or (d == cur[1] and env < cur[0]):
                best[n] = (env, d)
    expected = {(n, e, d) for n, (e, d) in best.items()}
    got = {tuple(x) for x in graph.env_tag_propagation(*to_frames(spark, ids, kinds, tags, edges)).collect()}
    assert got == expected


def test_rule_reaches_itself_only_through_a_cycle(spark):
    ids = ["f", "a", "b", "g", "c"]
    kinds = {i: (FR if i in ("f", "g") else ["gcp_target_pool"]) for i in ids}
    tags = {i: None for i in ids}
    # f -> a -> b -> f is a cycle; g -> c has none; g also points at a node
    # that is not in the inventory.
    edges = [("f", "a"), ("a", "b"), ("b", "f"), ("g", "c"), ("g", "nowhere"), ("a", "b")]
    got = {tuple(x) for x in graph.resource_reachability(*to_frames(spark, ids, kinds, tags, edges)).collect()}
    assert got == {("f", "a", 1), ("f", "b", 2), ("f", "f", 3), ("g", "c", 1)}


def test_components_with_a_hub(spark):
    leaves = [f"l{i:03d}" for i in range(60)]
    ids = ["hub"] + leaves + ["x1", "x2"]
    kinds = {i: ["gcp_target_pool"] for i in ids}
    tags = {i: None for i in ids}
    edges = [("hub", leaf) for leaf in leaves] + [("x2", "x1")]
    got = {tuple(x) for x in graph.resource_components(*to_frames(spark, ids, kinds, tags, edges)).collect()}
    big = min(["hub"] + leaves)
    assert got == {(i, big, 61) for i in ["hub"] + leaves} | {("x1", "x1", 2), ("x2", "x1", 2)}


def test_deep_chain_crosses_visited_merges(spark):
    n = 30
    ids = [f"c{i:02d}" for i in range(n)]
    kinds = {i: (FR if i == "c00" else ["gcp_target_pool"]) for i in ids}
    # Only the head is tagged; the chain ends in a loop back to c10.
    tags = {i: ({"env": "prod"} if i == "c00" else None) for i in ids}
    edges = [(ids[i], ids[i + 1]) for i in range(n - 1)] + [(ids[-1], ids[10])]
    frames = to_frames(spark, ids, kinds, tags, edges)
    reach = {tuple(x) for x in graph.resource_reachability(*frames).collect()}
    assert reach == {("c00", ids[i], i) for i in range(1, n)}
    env = {tuple(x) for x in graph.env_tag_propagation(*frames).collect()}
    assert env == {(ids[i], "prod", i) for i in range(1, n)}


def test_a_step_along_stored_edges_moves_no_edges(spark):
    from costlens.session import pin_by

    hop = pin_by(edges_df(spark, [("a", "b"), ("b", "c"), ("a", "c")]), "src")
    frontier = spark.createDataFrame([("a",)], "node_id string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        step = frontier.join(hop, frontier["node_id"] == hop["src"])
        plan = step._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 1 and "Exchange hashpartitioning(node_id" in plan
        assert sorted(r["dst"] for r in step.collect()) == ["b", "c"]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
