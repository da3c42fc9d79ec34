"""Threshold-scaled sketches against whole shingle sets.  All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from aeroagg.llm import fingerprints as P


def sketched(spark, *texts):
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "at int, text string")
    return [r[0] for r in frame.orderBy("at").select(P.sketch(F.col("text"))).collect()]


def compared(spark, a, b):
    frame = spark.createDataFrame([(a, b)], "a string, b string")
    return frame.select(P.containment(P.sketch(F.col("a")), P.sketch(F.col("b")))).first()[0]


def words(rng, n):
    return [f"w{rng.randrange(10**6)}" for _ in range(n)]


def test_short_and_missing_texts(spark):
    none, empty, blank, one, same, two = sketched(spark, None, "", " \n\t ", "One", " one ", "one two")
    assert none == empty == blank == []
    assert len(one) == len(two) == 1 and one == same != two
    assert compared(spark, None, "") == 1 and compared(spark, "", "one") == 0 and compared(spark, "one", "One") == 1


def test_every_hash_below_the_threshold_is_retained(spark):
    rng = random.Random(3)
    texts = [" ".join(words(rng, n)) for n in (8, 20, 60, 400, 6000)]
    texts.append(" ".join(["again and again the very same"] * 3000))
    every = spark.createDataFrame([(t,) for t in texts], "text string").select(
        P.sketch(F.col("text")), P._let(F.split("text", " "), P._shingle_hashes)).collect()
    for found, hashes in every:
        low = sorted({h for h in hashes if h < P.THRESHOLD})
        assert found == (low if len(low) >= P.LEAST else sorted(set(hashes))[:P.LEAST])


def test_sketches_merge_to_that_of_both_texts(spark):
    rng = random.Random(4)
    for n, m in ((6, 9), (30, 15), (300, 10), (900, 700)):
        pair = [" ".join(words(rng, k)) for k in (n, m)]
        row = spark.createDataFrame([tuple(pair)], "a string, b string").select(
            P.merged(P.sketch(F.col("a")), P.sketch(F.col("b"))),
            P._retained(F.concat(*[P._let(F.split(c, " "), P._shingle_hashes) for c in "ab"]))).first()
        assert row[0] == row[1]


@pytest.mark.parametrize("long, short", [(20000, 600), (5000, 5000), (900, 900)])
def test_containment_is_near_the_exact_share(spark, long, short):
    rng = random.Random(long)
    base = words(rng, long)
    for part in (0, 0.3, 0.8, 1):
        other = base[:int(short * part)] + words(rng, short - int(short * part))
        assert compared(spark, " ".join(base), " ".join(other)) == pytest.approx(part, abs=0.17)


def test_text_form_has_fixed_width(spark):
    sketch = sketched(spark, "a b c d e f g h")[0]
    text = spark.range(1).select(P.as_text(F.array(*[F.lit(h) for h in sketch]))).first()[0]
    assert [int(text[i:i + 15], 16) for i in range(0, len(text), 15)] == sketch
