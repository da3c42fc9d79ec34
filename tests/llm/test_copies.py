"""Near copies, repeated passages and near vectors against brute force.  All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from aeroagg.llm import common, jaccard_join, repeated_text, vector_join
from aeroagg.llm.shingles import WordHashes, shingle_set

DOCS = "doc_id long, text string, row string, data string, spans string"


def frame(spark, texts):
    """Documents with further columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, "x", "y", "z") for i, t in texts], DOCS)


def components(ids, links):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def edited_copies(rng, words, copies, edits):
    out = []
    for _ in range(copies):
        copy = list(words)
        for _ in range(rng.randint(0, edits)):
            copy[rng.randrange(len(copy))] = f"new{rng.random()}"
        out.append(" ".join(copy))
    return out


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80)])
def test_near_copies_equal_brute_force(spark, width, percent):
    rng = random.Random(width)
    texts = [None, "", " \n ", "one", "One", "one two", "a b c d", "A b  c\td"]
    for size in (12, 40, 90, 300, 900):
        base = [f"w{rng.randrange(2000)}" for _ in range(size)]
        texts += edited_copies(rng, base, 12, max(1, size // 40)) + [" ".join(base)] * 2
    docs = list(enumerate(texts))
    known = WordHashes()
    sets = {i: set(shingle_set(t, width, known).tolist()) for i, t in docs}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    want = components(sets, links)
    got = {r[0]: (r[1], r[2]) for r in jaccard_join.similar_documents(frame(spark, docs), width=width, percent=percent).collect()}
    assert got == {i: (len(sets[i]), want[i]) for i in sets}
    assert len(set(want.values())) < len(want) - 10


def test_near_copies_without_rows_or_ids(spark):
    assert jaccard_join.similar_documents(frame(spark, [])).count() == 0
    rows = [(None, "a b c"), (4, "a b c"), (4, "a b c"), (None, None)]
    got = jaccard_join.similar_documents(frame(spark, rows), width=3, percent=90).collect()
    assert sorted(map(repr, (tuple(r) for r in got))) == sorted(map(repr, [(None, 1, 4), (4, 1, 4), (4, 1, 4), (None, 0, None)]))


def removed(texts, width):
    """Brute force: the merged spans of each text covered by passages that start anywhere else too."""
    seen = {}
    for i, text in enumerate(texts):
        for at in range(len(text) - width + 1):
            seen.setdefault(text[at:at + width], []).append((i, at))
    spans = [[] for _ in texts]
    for places in seen.values():
        if len(places) > 1:
            for i, at in places:
                spans[i].append((at, at + width))
    return [repeated_text.merge_spans(s) for s in spans]


@pytest.mark.parametrize("group", [4000, 2, 0])
def test_repeated_passages_equal_brute_force(spark, monkeypatch, group):
    monkeypatch.setattr(repeated_text, "GROUP_ROWS", group)
    rng = random.Random(5)
    word = lambda n: "".join(rng.choice("abcdé ") for _ in range(n))
    passage, other = word(700), word(330)
    texts = [None, "", "short", word(900), passage, passage, "é" * 600, "ab" * 500,
             word(300) + passage[100:600] + word(200), passage[:350] + word(10) + passage[350:], word(50) + other * 3]
    texts += [word(rng.randrange(200)) + other + word(rng.randrange(200)) for _ in range(12)]
    texts += [word(30) + passage[rng.randrange(200):500 + rng.randrange(200)] for _ in range(12)]
    data = [(t or "").encode() for t in texts]
    found = repeated_text.remove_repeats(frame(spark, enumerate(texts)), 400).select("doc_id", "data", "spans").collect()
    got = {r[0]: (bytes(r[1]), repeated_text.merge_spans([tuple(s) for s in r[2] or []])) for r in found}
    assert got == {i: (d, s) for i, (d, s) in enumerate(zip(data, removed(data, 400)))}


def test_repeated_rows_repeat_each_other(spark):
    text = "".join(chr(97 + (i * i) % 23) for i in range(450))
    found = repeated_text.remove_repeats(frame(spark, [(1, text), (1, text)]), 400).collect()
    assert [repeated_text.merge_spans([tuple(s) for s in r["spans"]]) for r in found] == [[(0, 450)]] * 2
    assert repeated_text.remove_repeats(frame(spark, []), 400).count() == 0


@pytest.mark.parametrize("band", [1, 3000, 1 << 23])
def test_near_vectors_equal_brute_force(spark, monkeypatch, band):
    monkeypatch.setattr(vector_join, "BAND_BYTES", band)
    monkeypatch.setattr(vector_join, "BLOCK_ROWS", 16)
    monkeypatch.setattr(vector_join, "TILE_ROWS", 4)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 12))
    rows = [(i, (centres[i % 6] + rng.normal(size=12) * 0.22).tolist(), i % 2) for i in range(160)]
    rows += [(200, None, 0), (201, [0.0] * 12, 0), (202, [None] + [1.0] * 11, 0), (203, [float("nan")] * 12, 1),
             (204, rows[0][1], None), (205, rows[0][1], 0), (206, [], 1), (207, [float("inf")] * 12, 1)]
    units = {i: vector_join.unit(v) for i, v, label in rows if label is not None}
    label = {i: x for i, _, x in rows}
    links = [(a, b) for a in units for b in units if a < b and label[a] == label[b] and units[a] is not None
             and units[b] is not None and units[a] @ units[b] >= 0.93]
    counts = {i: sum(i in pair for pair in links) for i, *_ in rows}
    roots = components(counts, links)
    frame_ = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r[0]: tuple(r[1:]) for r in vector_join.linked_vectors(frame_).collect()}
    assert got == {i: (counts[i], roots[i], roots[i] == i) for i in counts}
    assert len(links) > 100
    assert vector_join.linked_vectors(frame_.limit(0)).count() == 0


def test_vectors_that_share_an_id_are_told_apart(spark):
    rows = [(4, [1.0, 0.0], 1), (4, [1.0, 0.0], 1), (4, [0.0, 1.0], 1), (2, [0.0, 2.0], 1), (None, [0.0, 2.0], 1), (9, [1.0], 1)]
    got = vector_join.linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(
        [(4, 1, 4, True), (4, 1, 4, True), (4, 1, 2, False), (2, 1, 2, True), (None, 0, None, None), (9, 0, 9, True)], key=repr)


def test_prefilter_keeps_every_match(spark, monkeypatch):
    monkeypatch.setattr(common, "FILTER_ROWS", 16)
    rows, keys = spark.range(20_000).withColumnRenamed("id", "n"), spark.range(0, 600, 3).toDF("k")
    kept = {r[0] for r in common.may_match(rows, "n", keys, "k").collect()}
    other = {r[0] for r in common.may_match(rows, "n", keys, "k", other=True).collect()}
    assert set(range(0, 600, 3)) <= kept and len(kept) < 5_000
    assert not kept & other and len(kept | other) == 20_000


def test_documents_that_quote_one_passage_are_not_all_compared(spark):
    rng = np.random.default_rng(3)
    sets = [rng.integers(0, 1 << 63, 300).astype(np.uint64) for _ in range(21)]
    sets.append(np.concatenate([sets[20][10:], sets[0][:10]]))
    entries = spark.createDataFrame([(i, jaccard_join.parities(s).tolist()) for i, s in enumerate(sets)], "kind long, odd array<long>")
    # All sets are in the same three lists, with set 0 as the one that the others were compared with before.
    placed = spark.createDataFrame([(key, key, 300, i, i, 0) for key in range(3) for i in range(len(sets))],
                                   "key long, spot long, n long, kind long, root long, hub_root long")
    assert [tuple(r) for r in jaccard_join._open_pairs(placed, entries, 80).collect()] == [(20, 21)]
