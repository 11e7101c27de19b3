"""Graph operators on small graphs made up for the tests, checked by brute force."""

import numpy as np

from clickmill.operators.graph import connected_components, pagerank


def _union_find(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in list(parent)}


def test_components_match_union_find(spark):
    # A long chain, a star and a separate pair, with ids that sort against the chain order.
    chain = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(60)][::-1]
    star = [("z", f"s{i}") for i in range(10)]
    edges = chain + star + [("q", "r")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.label for r in connected_components(df).collect()}
    assert got == _union_find(edges)


def test_pagerank_matches_power_iteration(spark):
    edges = [("a", "b", 3), ("b", "c", 1), ("c", "a", 2), ("a", "c", 1), ("c", "d", 5), ("e", "a", 1)]
    df = spark.createDataFrame(edges, "src string, dst string, weight long")
    got = {r.node: r.rank for r in pagerank(df).collect()}
    nodes = sorted(got)
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for s, d, w in edges:
        m[idx[d], idx[s]] += w
    out = m.sum(axis=0)
    dangling = out == 0
    m[:, ~dangling] /= out[~dangling]
    r = np.full(n, 1 / n)
    for _ in range(2000):
        r = 0.15 / n + 0.85 * (m @ r + r[dangling].sum() / n)
    assert abs(sum(got.values()) - 1) < 1e-9
    for node in nodes:
        assert abs(got[node] - r[idx[node]]) / r[idx[node]] < 1e-4


def _brute_pairs(rows, min_sessions=2):
    by_session = {}
    for s, i in rows:
        by_session.setdefault(s, set()).add(i)
    counts = {}
    for items in by_session.values():
        for a in items:
            for b in items:
                if a < b:
                    counts[(a, b)] = counts.get((a, b), 0) + 1
    return {p: c for p, c in counts.items() if c >= min_sessions}


def test_co_view_pairs_exact_with_large_sessions(spark):
    import random

    from clickmill.operators.graph import co_view_pairs

    rng = random.Random(5)
    rows = []
    for s in range(40):
        size = rng.choice([1, 2, 3, 4, 12, 15])  # made-up sessions
        rows += [(f"s{s}", f"i{rng.randrange(30)}") for _ in range(size)]
    rows += [("big1", f"i{k}") for k in range(20)] + [("big2", f"i{k}") for k in range(10, 30)]
    df = spark.createDataFrame(rows, "session_id string, item_id string")
    expected = _brute_pairs(rows)
    got = {(r.item_a, r.item_b): r.sessions for r in co_view_pairs(df, 2).collect()}
    assert got == expected


def test_item_transitions_split_long_sessions(spark):
    import datetime as dt
    import random

    from clickmill.operators.sequence import item_transitions

    rng = random.Random(9)
    base = dt.datetime(2026, 4, 1)
    rows = []
    for s in range(12):
        n = rng.choice([2, 3, 40, 90])  # made-up sessions
        for k in range(n):
            ts = base + dt.timedelta(minutes=rng.randrange(300))
            rows.append((f"s{s}", f"i{rng.randrange(6)}", ts, rng.choice([None, k])))
    df = spark.createDataFrame(rows, "session_id string, item_id string, event_timestamp timestamp, id int")

    expected = {}
    by_session = {}
    for r in rows:
        by_session.setdefault(r[0], []).append(r)
    for s, rs in by_session.items():
        rs.sort(key=lambda r: (r[2], -1 if r[3] is None else r[3], r[1]))
        seen = set()
        for a, b in zip(rs, rs[1:]):
            if a[1] != b[1]:
                key = (a[1], b[1])
                t, sess = expected.get(key, (0, set()))
                expected[key] = (t + 1, sess | {s})
    want = {k: (t, len(ss)) for k, (t, ss) in expected.items()}
    got = {(r.from_item, r.to_item): (r.transitions, r.sessions) for r in item_transitions(df).collect()}
    assert got == want


def test_pagerank_without_edges(spark):
    assert pagerank(spark.createDataFrame([], "src string, dst string, weight int")).count() == 0


def test_pagerank_writes_few_rounds_to_storage(spark, monkeypatch):
    edges = spark.range(15).selectExpr("id AS src", "id + 1 AS dst", "1 AS weight")
    written, checkpoint = [], type(edges).checkpoint
    monkeypatch.setattr(type(edges), "checkpoint", lambda frame, *given: written.append(1) or checkpoint(frame, *given))
    ranks = pagerank(edges, tol=1e-2)
    assert abs(sum(r.rank for r in ranks.collect()) - 1) < 1e-9
    assert len(written) <= 12
