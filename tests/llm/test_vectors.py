"""Vector codes and hard negatives against brute force.  All vectors are made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest

from aeroagg.llm import hard_negatives, vector_codes
from pyspark.sql import functions as F

SCHEMA = "vec_id long, embedding array<double>, label int, vector string, key string, low string"


def frame(spark, rows):
    """Vectors with further columns whose names the operators use inside."""
    return spark.createDataFrame([(*r, "x", "y", "z") for r in rows], SCHEMA)


def made_up(rng, n, width=16, groups=5):
    centres = rng.normal(size=(groups, width))
    rows = [(i, (centres[i % groups] + rng.normal(size=width) * 0.7).tolist(), int(rng.integers(groups))) for i in range(n)]
    rows[7] = (7, rows[3][1], rows[3][2])
    rows[50] = (50, [0.0] * width, 1)
    rows += [(9001, None, 1), (9002, [None] + [1.0] * (width - 1), 1), (9003, [float("nan")] * width, 2),
             (9004, [float("-inf")] * width, 2), (9005, rows[0][1], None)]
    return rows


def whole(vector):
    return None if vector is None or any(x is None or not math.isfinite(x) for x in vector) else [math.floor(256 * x) for x in vector]


def coded(rows, parts, rounds):
    """Brute force: codes, errors and codebooks."""
    points = {i: np.array(whole(v)).reshape(parts, -1) for i, v, _ in rows if whole(v) is not None}
    books = [[points[i][p] for i in sorted(points)[:64]] for p in range(parts)]

    def nearest(p, x):
        far = [int(((x - e) ** 2).sum()) for e in books[p]]
        return far.index(min(far)), min(far)

    for _ in range(rounds):
        for p in range(parts):
            members = {}
            for x in points.values():
                members.setdefault(nearest(p, x[p])[0], []).append(x[p])
            for e, own in members.items():
                books[p][e] = np.array([math.floor(c) for c in np.sum(own, axis=0) / len(own)])
    found = {i: [nearest(p, x[p]) for p in range(parts)] for i, x in points.items()}
    return {i: ("".join(f"{e:02x}" for e, _ in f), sum(d for _, d in f)) for i, f in found.items()}, books


@pytest.mark.parametrize("n, parts", [(400, 4), (400, 16), (20, 8)])
def test_codes_equal_brute_force(spark, n, parts):
    rng = np.random.default_rng(n + parts)
    rows = made_up(rng, max(n, 60))[:n] + made_up(rng, 60)[-5:]
    want, want_books = coded(rows, parts, 2)
    codes, books = vector_codes.vector_codes(frame(spark, rows), parts=parts)
    assert {r[0]: (r[2], r[3]) for r in codes.collect()} == want
    assert books.tolist() == [[e.tolist() for e in b] for b in want_books]


def test_codes_of_odd_tables(spark):
    codes, books = vector_codes.vector_codes(frame(spark, []))
    assert codes.count() == 0 and books is None
    rows = [(1, [1.0] * 16, None), (1, [1.0] * 16, None), (2, [1.0] * 3, 1)]
    codes, _ = vector_codes.vector_codes(frame(spark, rows))
    assert sorted(map(tuple, codes.collect()), key=repr) == [(1, None, "00" * 16, 0)] * 2 + [(2, 1, None, None)]


def test_masks_keep_the_nearest_entry():
    rng = np.random.default_rng(1)
    book = vector_codes.Codebook(rng.integers(-300, 300, (64, 4)))
    points = rng.integers(-400, 400, (2000, 4))
    index, far = book.nearest(points)
    every = ((points[:, None] - book.entries) ** 2).sum(axis=2)
    assert (index == every.argmin(axis=1)).all() and (far == every.min(axis=1)).all()
    held = [bin(int(m)).count("1") for m in book.possible(points)]
    assert min(held) >= 1 and np.mean(held) < 16


def mined(rows, every=50):
    """Brute force: anchor, positive, rank, negative and both scores."""
    usable = [(i, np.array(whole(v)), label) for i, v, label in rows if whole(v) is not None and label is not None]
    found = []
    for i, v, label in usable:
        if i % every:
            continue
        scored = sorted((-int(v @ w), j, other) for j, w, other in usable if j != i)
        for p, j, _ in [s for s in scored if s[2] == label][:5]:
            fit = [s for s in scored if s[2] != label and 50 * -p <= 100 * -s[0] <= 95 * -p][:3]
            found += [(i, j, rank + 1, k, -p, -s) for rank, (s, k, _) in enumerate(fit)]
    return sorted(found)


@pytest.mark.parametrize("pack, step, members", [(4096, 512, 64), (60, 16, 3)])
def test_negatives_equal_brute_force(spark, monkeypatch, pack, step, members):
    monkeypatch.setattr(hard_negatives, "PACK_ROWS", pack)
    rng = np.random.default_rng(pack)
    rows = made_up(rng, 700)
    rows += [(1000 + i, rows[100][1], i % 5) for i in range(40)]
    rows += [(2000 + i, rows[150 + i][1], 7) for i in range(3)] + [(2050, rows[200][1], 8)]
    got = hard_negatives.hard_negatives(frame(spark, rows), F.col("vec_id") % 50 == 0).collect()
    want = mined(rows)
    assert sorted(map(tuple, got)) == want and len(want) > 100


def test_packs_are_never_broadcast(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "PACK_ROWS", 60)
    plans, stored = {}, hard_negatives.stored

    def noted(df, name):
        plans[name] = df._jdf.queryExecution().sparkPlan().toString()
        return stored(df, name)

    monkeypatch.setattr(hard_negatives, "stored", noted)
    hard_negatives.hard_negatives(frame(spark, made_up(np.random.default_rng(2), 200)), F.col("vec_id") % 50 == 0)
    for name in ("first-positives", "positives", "first-negatives", "negatives"):
        assert "SortMergeJoin" in plans[name] and "Broadcast" not in plans[name]


def test_walks_end_early_with_the_same_result():
    rng = np.random.default_rng(5)
    members = rng.normal(size=(30, 8)) * 0.1 + 1
    candidates = np.concatenate([rng.normal(size=(3000, 8)), rng.normal(size=(40, 8)) * 0.1 + 2])
    units, sizes = hard_negatives._unit(candidates)
    bound = hard_negatives.bounds(hard_negatives._unit(members)[0], units, sizes)
    assert (members @ candidates.T <= hard_negatives._unit(members)[1][:, None] * bound + 1e-6).all()
    order, looked = np.argsort(-bound), []

    def allowed(active, step):
        looked.append(step)
        return np.ones((len(active), len(order[step])), bool)

    low, high = np.full((30, 1), -np.inf), np.full((30, 1), np.inf)
    (member, _, score, id_), = hard_negatives.walk(members, low, high, allowed, candidates[order], bound[order], order, 3)
    best = np.sort(members @ candidates.T, axis=1)[:, :-4:-1]
    assert np.allclose(score.reshape(30, 3), best) and len(looked) < 4


def test_negatives_of_odd_tables(spark):
    every = F.col("vec_id") % 50 == 0
    assert hard_negatives.hard_negatives(frame(spark, []), every).count() == 0
    assert hard_negatives.hard_negatives(frame(spark, [(50, [1.0] * 4, 1), (51, [1.0] * 4, 2)]), every).count() == 0
    rows = [(50, [1.0] * 4, 1)] * 2 + [(51, [1.0] * 4, 1), (52, [0.8] * 4, 2), (52, [0.8] * 4, 2)]
    got = hard_negatives.hard_negatives(frame(spark, rows), every).collect()
    assert sorted(map(tuple, got)) == [(50, 51, 1, 52, 262144, 208896), (50, 51, 2, 52, 262144, 208896)]
