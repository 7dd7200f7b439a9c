"""Clusters, inner-product search and filter audit against plain versions on made-up rows."""

from __future__ import annotations

import hashlib
import math
from itertools import permutations

import numpy as np
import pytest

from vesseltrack.llm import clusters, filters, topk

INF, NAN = float("inf"), float("nan")


def vector_rows(spark, rows):
    """Vectors with extra columns named like results."""
    return spark.createDataFrame([(i, v, 7, 0) for i, v in rows], "vec_id long, embedding array<double>, cluster int, x int")


def odd_vectors(size):
    return [(900, None), (901, []), (902, [NAN] * size), (903, [INF] * size), (904, [None] * size), (905, [1e30] * size), (None, [0.5] * size)]


def test_clusters_equal_a_plain_version(spark):
    rng = np.random.default_rng(5)
    centre = rng.normal(size=(12, 8))
    x = np.concatenate([centre[rng.integers(0, 12, 400)] + rng.normal(scale=0.2, size=(400, 8)), np.repeat(centre[:1], 200, 0)])
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(5, x[5].tolist()), (906, [0.0] * 7)]
    df = clusters.integer_vectors(vector_rows(spark, rows + odd_vectors(8)), "embedding", 64, size=8)
    got = clusters.cluster_vectors(df, clusters=16, rounds=3).collect()

    kept = [(i, [math.floor(64 * c) for c in v]) for i, v in [*rows[:-1], (None, [0.5] * 8)]]
    kept.sort(key=lambda r: (hashlib.sha256(f"1:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in kept[:16]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))
    for _ in range(3):
        members = [[] for _ in centroids]
        for _, v in kept:
            members[nearest(v)[1]].append(v)
        centroids = [[sum(c) // len(m) for c in zip(*m)] if m else old for m, old in zip(members, centroids)]
    found = [(i, *nearest(v)) for i, v in kept]
    inertia = [sum(d for _, d, k in found if k == c) for c in range(16)]
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    want = [(i, k, d, inertia[k], sum(inertia), digest[k]) for i, d, k in found]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))


def test_bounds_spare_distances_but_no_centroid():
    rng = np.random.default_rng(1)
    centre = rng.integers(-200, 200, (16, 64))
    x = centre[rng.integers(0, 16, 3000)] + rng.integers(-20, 20, (3000, 64))
    axes = np.linalg.eigh(np.cov(x.T))[1][:, ::-1]
    best, distance, measured = clusters.nearest(x, clusters.rotated(x, axes), centre, clusters.rotated(centre, axes))
    every = ((x[:, None] - centre) ** 2).sum(2)
    assert (best == every.argmin(1)).all() and (distance == every.min(1)).all()
    assert measured < every.size / 8


@pytest.mark.parametrize("block", [topk.BLOCK, 64])
def test_highest_products_equal_a_full_comparison(spark, monkeypatch, block):
    monkeypatch.setattr(topk, "BLOCK", block)
    rng = np.random.default_rng(3)
    x = rng.normal(size=(500, 20))
    x[100:200] = x[0]  # many equal scores
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(50, x[7].tolist()), (950, [1.0] * 3), (951, [-0.3])]
    got = topk.highest_products(vector_rows(spark, rows + odd_vectors(20)), "vec_id % 50 = 0").collect()
    ints = [(i, [math.floor(256 * c) for c in v]) for i, v in [*rows, (901, [])]]
    want = []
    for n, (i, q) in enumerate(ints):
        if i % 50 == 0:
            scored = sorted((-sum(a * b for a, b in zip(q, v)), j) for m, (j, v) in enumerate(ints) if m != n)
            want += [(i, r + 1, j, -s) for r, (s, j) in enumerate(scored[:5])]
    assert sorted(map(tuple, got)) == sorted(want)


def test_paired_blocks_do_not_pass_through_the_driver(spark, capsys):
    asking = spark.createDataFrame([(0, b"q", b"i", b"x")], "part int, rows binary, ids binary, x binary")
    every = spark.createDataFrame([(n, b"r%d" % n, b"i", b"x") for n in range(3)], "block int, rows binary, ids binary, x binary")
    pairs = topk.block_pairs(asking, 1, every, 3)
    assert sorted(bytes(r.rows) for r in pairs.collect()) == [b"r0", b"r1", b"r2"]
    pairs.explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_segment_bounds_spare_products():
    rng = np.random.default_rng(4)
    x = np.repeat(rng.integers(-99, 99, (2000, 8)), 8, 1) + rng.integers(-9, 9, (2000, 64))
    ids = np.arange(2000)
    query, found, score, full = topk.search_block(x[:50], ids[:50], x, ids, ids, 5)
    want = [sorted((-s, j) for j, s in enumerate(row) if j != i)[:5] for i, row in enumerate((x[:50] @ x.T).tolist())]
    assert query.tolist() == sorted(list(range(50)) * 5)
    assert list(zip((-score).tolist(), found.tolist())) == [r for rows in want for r in rows]
    assert full < 50 * 2000 / 5


def test_few_or_no_vectors(spark):
    none = vector_rows(spark, [])
    assert clusters.cluster_vectors(clusters.integer_vectors(none, "embedding", 64), 16, 3).count() == 0
    assert topk.highest_products(none, "vec_id % 50 = 0").count() == 0
    two = vector_rows(spark, [(0, [1.0, 2.0]), (1, [1.0, 2.0])])
    assert {r.cluster for r in clusters.cluster_vectors(clusters.integer_vectors(two, "embedding", 64), 16, 3).collect()} == {0}
    assert [tuple(r) for r in topk.highest_products(two, "vec_id = 0").collect()] == [(0, 1, 1, 5 * 65536)]


def plain_audit(docs, labels):
    """Every order applied to every document, one filter after the other."""
    good, toxic = ({i for i, *v in labels if v[k] == 1} for k in (0, 1))
    first = {}
    for i, t, _ in docs:
        if i is not None:
            first[t or ""] = min(first.get(t or "", i), i)
    fails, part = [], []
    for i, t, source in docs:
        text = t or ""
        words = [w for w in text.translate({c: 32 for c in range(9, 14)}).split(" ") if w]
        fails.append({"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
                      "C": 100 * sum("A" <= c <= "Z" for c in text) > 5 * len(text), "D": any(c in "#$%&*|" for c in text),
                      "E": i is not None and first[text] < i})
        part.append(source or "")
    out, total = [], {}
    for order in permutations("ABCDE"):
        left = set(range(len(docs)))
        for step, f in enumerate(order, 1):
            for p in set(part):
                own = [n for n, q in enumerate(part) if q == p]
                gone = [n for n in own if n in left and fails[n][f]]
                total[p, f] = total.get((p, f), 0) + len(gone)
                out.append([p, "".join(order), step, sum(n in left for n in own) - len(gone), len(gone),
                            sum(fails[n][f] and n not in left for n in own), sum(fails[n] == {g: g == f for g in "ABCDE"} for n in own),
                            sum(docs[n][0] in good for n in gone), sum(docs[n][0] in toxic for n in gone)])
            left -= {n for n in left if fails[n][f]}
    return sorted((*r, total[r[0], r[1][r[2] - 1]]) for r in out)


def test_filter_audit_equals_filters_applied_in_every_order(spark):
    words = [" ".join(f"w{i}x{j}" for i in range(60)) for j in range(4)]
    texts = [None, "", " \t\n", "Ab", words[0], words[0], words[0] + " #", words[1].upper(), "a b " * 40, "A b | " * 40, words[2] + "é" * 9,
             " ".join(words[3].split()), words[1], words[1], "w " * 100_000]
    docs = [(i, t, f"s{i % 2}" if i % 5 else None) for i, t in enumerate(texts)] + [(4, words[0], "s0"), (None, words[0], "s0"), (99, "", "")]
    labels = [(4, 1, 0), (5, 1, 1), (5, 0, None), (8, None, 1), (12, 1, 0), (13, 0, 1), (None, 1, 1), (70, 1, 1)]
    rows = filters.failed_filters(spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, source string, good int"),
                                  spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    assert sorted(map(tuple, filters.filter_interactions(rows, "ABCDE").collect())) == plain_audit(docs, [x for x in labels if x[0] is not None])
    assert filters.filter_interactions(rows.limit(0), "ABCDE").count() == 0


def test_survivors_of_every_set_of_filters():
    cells = np.random.default_rng(2).integers(0, 9, (32, 3))
    want = [sum(cells[m] for m in range(32) if not m & s) + np.zeros(3, int) for s in range(32)]
    assert (filters.surviving(cells) == np.array(want)).all()
