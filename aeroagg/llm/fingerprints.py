"""Fingerprints that tell how much of one text is contained in another, however different their lengths.

The fingerprint of a text is a *threshold-scaled sketch*: of the hashes of all its word
shingles it retains every one below a fixed fraction of the hash range.  A long text thus
has a long fingerprint, and the retained hashes of two texts can be compared as they are.
A text with fewer than ``LEAST`` hashes below the threshold retains its ``LEAST`` smallest,
so that a short text is not left without any.

Sketches merge: :func:`merged` of two sketches is the sketch of both texts' shingles
together.  Everything here is a column of built-in functions, so no row leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words of a shingle.
WIDTH = 5
# One in this many hashes lies below the threshold.
SCALE = 8
# Hashes that a sketch holds at least, if the text has as many shingles.
LEAST = 16
# Hashes are numbers of this many bits, written as hexadecimal digits.
BITS = 60
THRESHOLD = (1 << BITS) // SCALE


def _let(value: Column, body) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _shingle_hashes(words: Column) -> Column:
    # Words past the end of a short text are null, and a hash of several columns passes over nulls.
    places = F.sequence(F.lit(0), F.greatest(F.size(words) - WIDTH, F.lit(0)))
    hashes = F.transform(places, lambda i: F.shiftrightunsigned(
        F.xxhash64(*[F.get(words, i + k) for k in range(WIDTH)]), 64 - BITS))
    return F.when(F.size(words) > 0, hashes).otherwise(F.array().cast("array<bigint>"))


def _retained(hashes: Column) -> Column:
    low = F.array_distinct(F.filter(hashes, lambda h: h < THRESHOLD))
    return _let(low, lambda x: F.when(F.size(x) >= LEAST, F.sort_array(x)).otherwise(
        F.slice(F.sort_array(F.array_distinct(hashes)), 1, LEAST)))


def sketch(text: Column) -> Column:
    """Sorted retained hashes (``array<bigint>``) of the word shingles of the whole ``text``.

    Words are what white space (space and code points 9 to 13) separates, without regard to
    case.  A text with fewer words than a shingle takes has one shingle, all its words.  A
    text without words, and a null text, has an empty sketch.
    """
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    return _let(_let(words, _shingle_hashes), _retained)


def merged(a: Column, b: Column) -> Column:
    """The sketch of the shingles of two texts together, from their sketches."""
    return _let(F.array_union(a, b), _retained)


def _complete_below(a: Column) -> Column:
    """The hash below which sketch ``a`` lacks no shingle of its text."""
    last = F.element_at(a, -1)
    return F.when(F.size(a) < LEAST, F.lit(1 << BITS)).when(last < THRESHOLD, F.lit(THRESHOLD)).otherwise(last + 1)


def containment(a: Column, b: Column) -> Column:
    """Estimated share, 0 to 1, of the shingles of the smaller text that the other text has too.

    Equal sketches, two empty ones included, give 1.  An empty sketch has nothing in common
    with any other.
    """
    def share(x: Column) -> Column:
        least = F.least(F.size(x["a"]), F.size(x["b"]))
        equal = (F.size(x["a"]) == F.size(x["b"])).cast("double")
        return F.when(least == 0, equal).otherwise(F.size(F.array_intersect(x["a"], x["b"])) / least)

    def comparable(x: Column) -> Column:
        limit = F.least(_complete_below(x["a"]), _complete_below(x["b"]))
        cut = _let(limit, lambda m: F.struct(*[F.filter(x[side], lambda h: h < m).alias(side) for side in "ab"]))
        empty = (F.size(x["a"]) == 0) | (F.size(x["b"]) == 0)
        return F.when(empty, F.struct(x["a"].alias("a"), x["b"].alias("b"))).otherwise(cut)

    return _let(_let(F.struct(a.alias("a"), b.alias("b")), comparable), share)


def as_text(a: Column) -> Column:
    """A sketch as text: its hashes one after the other, each in 15 hexadecimal digits."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), BITS // 4, "0")), "")
