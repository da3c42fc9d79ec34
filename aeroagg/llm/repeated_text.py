"""Remove long passages that occur more than once, found by sorting text suffixes.

A passage of ``width`` bytes is repeated when two suffixes of the texts agree in their
first ``width`` bytes, which makes them neighbours in sorted order.  Sorting every suffix
of a large collection is not affordable, so suffixes travel together:

1. Each suffix is led by a token, the smallest fingerprint of ``LEAD`` consecutive bytes
   within its first ``width`` bytes.  Equal suffixes have equal tokens at equal places,
   and neighbouring suffixes mostly share one, so they form one *stretch* of text.
2. Stretches whose token occurs nowhere else hold no repeated suffix and are left out.
3. The distinct other stretches are range partitioned by their token, with splitters
   sampled from the tokens.  Every bucket sorts its suffixes by multikey quicksort, first
   by their first half, and only ties by their second half, and compares neighbours.
4. A token may lead very many distinct stretches, as in a large group of edited copies.  Its
   suffixes are then dealt to several groups by their distance from the token, which equal
   suffixes have in common.  So equal suffixes always meet, and none is left to compare
   across buckets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroagg.llm.common import in_slices, may_match, stored
from aeroagg.llm.shingles import MIX, SPREAD, scramble
from aeroagg.session import read_table

# Bytes covered by a leading token; a power of two, at most the width of a passage.
LEAD = 128
# Suffixes looked at together, so that the arrays of a very long text stay small.
CHUNK = 1 << 19
# Stretches a bucket aims at.
BUCKET_ROWS = 20_000
# Distinct stretches compared at once; the suffixes of a token that leads more are dealt to several groups.
GROUP_ROWS = 4_000


def fingerprints(data: np.ndarray, span: int) -> np.ndarray:
    """Fingerprint of the ``span`` (a power of two) bytes from each position on."""
    out, step = scramble((data.astype(np.uint64) + np.uint64(1)) * MIX), 1
    while step < span:
        out = out[:-step] * SPREAD + out[step:]
        out ^= out >> np.uint64(32)
        out *= MIX
        step *= 2
    return out


def joined(prints: np.ndarray, starts: np.ndarray, length: int, span: int) -> np.ndarray:
    """Fingerprint of ``length`` >= ``span`` bytes from each of ``starts``, out of those of ``span`` bytes."""
    out = np.full(len(starts), length, np.uint64)
    for place in [*range(0, length - span, span), length - span]:
        out = scramble(out * MIX + prints[starts + place])
    return out


def _lowest(values: np.ndarray, window: int) -> np.ndarray:
    """Minimum of every ``window`` consecutive values."""
    count = len(values) - window + 1
    rows = -(-len(values) // window)
    padded = np.full(rows * window, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    grid = padded.reshape(rows, window)
    left = np.minimum.accumulate(grid, axis=1).ravel()
    right = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(right[:count], left[window - 1:window - 1 + count])


def stretches(data: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """``token, content, start, suffixes, lead``: runs of suffixes of ``data`` led by one token, their fingerprint, and
    how far after the first suffix the token begins."""
    found = []
    for begin in range(0, max(0, len(data) - width + 1), CHUNK):
        part = data[begin:begin + CHUNK + width - 1]
        prints = fingerprints(part, LEAD)
        place = np.arange(len(prints), dtype=np.uint64)
        low = _lowest(prints >> np.uint64(20) << np.uint64(20) | place, width - LEAD + 1) & np.uint64((1 << 20) - 1)
        start = np.flatnonzero(np.concatenate([[True], low[1:] != low[:-1]]))
        count = np.diff(np.concatenate([start, [len(low)]]))
        first, last = joined(prints, start, width, LEAD), joined(prints, start + count - 1, width, LEAD)
        content = scramble(scramble(first * MIX + last) * MIX + count.astype(np.uint64))
        found.append((prints[low[start].astype(np.int64)], content, start + begin, count, low[start].astype(np.int64) - start))
    if not found:
        return tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64, np.int64))
    return tuple(np.concatenate(x) for x in zip(*found))


def _bytes(text: bytes | None) -> np.ndarray:
    return np.frombuffer(text or b"", np.uint8)


def _find(width: int):
    """Task function: the stretches of every text; texts of different scopes share no token."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            found = [stretches(_bytes(text), width) for text in batch.column(1).to_pylist()]
            if not found:
                continue
            row = np.repeat(batch.column(0).to_numpy(), [len(f[0]) for f in found])
            token, content, start, count, lead = (np.concatenate(x) for x in zip(*found))
            scope = np.repeat(batch.column(2).to_numpy(), [len(f[0]) for f in found]).view(np.uint64)
            token = scramble(token + scope * MIX)
            yield pa.RecordBatch.from_arrays(
                [pa.array(token.view(np.int64)), pa.array(content.view(np.int64)), pa.array(row),
                 *[pa.array(x.astype(np.int32)) for x in (start, count, lead)]],
                ["token", "content", "row", "start", "suffixes", "lead"])

    return run


PIECE = "token long, slice int, part long, row long, content long, begin int, skip int, text binary"


def _cut(width: int):
    """Task function: the text of each wanted piece of a stretch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            rows = []
            for data, wanted in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for w in wanted:
                    text = data[w["begin"]:w["begin"] + w["suffixes"] + width - 1]
                    # A group of single suffixes is dealt out further by the suffix itself.
                    part = xxhash.xxh3_64_intdigest(text) >> 1 if w["single"] else 0
                    rows.append((w["token"], w["slice"], part, w["row"], w["content"], w["begin"], w["skip"], text))
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary()]
            names = ["token", "slice", "part", "row", "content", "begin", "skip", "text"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [()] * 8, kinds)], names)

    return run


def multikey_order(keys: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Order of rows by ``keys`` in turn, later keys being looked at only among ties; and the group of each ordered row."""
    order = np.argsort(keys[0], kind="quicksort")
    fresh = np.concatenate([[True], keys[0][order][1:] != keys[0][order][:-1]])[:len(order)]
    for key in keys[1:]:
        group = np.cumsum(fresh) - 1
        tied = np.flatnonzero(np.bincount(group, minlength=1)[group] > 1)
        inner = order[tied]
        inner = inner[np.lexsort((key[inner], group[tied]))]
        order[tied] = inner
        again = np.concatenate([[True], (key[inner][1:] != key[inner][:-1]) | (group[tied][1:] != group[tied][:-1])])
        fresh[tied] = again[:len(tied)]
    return order, np.cumsum(fresh) - 1


def _compare(width: int):
    """Task function: sort the suffixes of each group of pieces and report the repeated ones.

    Rows are ``token, content, first, last, later`` for runs of suffixes that are repeated in the
    group; ``later`` is false where none of the equal suffixes comes earlier, by row and place.
    """

    def compare(rows: list[tuple]) -> pa.RecordBatch:
        token, row, content, begin, skip, text = zip(*rows)
        prints = [fingerprints(_bytes(t), LEAD) for t in text]
        counts = [len(t) - width + 1 for t in text]
        starts = [np.arange(n) for n in counts]
        half = np.concatenate([joined(p, s, width // 2, LEAD) for p, s in zip(prints, starts)])
        rest = np.concatenate([joined(p, s + width // 2, width - width // 2, LEAD) for p, s in zip(prints, starts)])
        owner, place = np.repeat(np.arange(len(rows)), counts), np.concatenate(starts)
        order, group = multikey_order([half, rest])
        many = np.bincount(group, minlength=1)[group] > 1
        order, group = order[many], group[many]
        order = order[np.lexsort((place[order] + np.array(begin)[owner[order]], np.array(row)[owner[order]], group))]
        later = np.zeros(len(owner), bool)
        later[order[1:]] = np.diff(group) == 0
        hit = np.sort(order)
        new = (np.diff(hit) != 1) | (np.diff(owner[hit]) != 0) | (np.diff(later[hit]) != 0)
        edge = np.flatnonzero(np.concatenate([[True], new]))[:len(hit)]
        first, last = hit[edge], hit[np.concatenate([edge[1:], [len(hit)]])[:len(edge)] - 1]
        of = owner[first]
        return pa.RecordBatch.from_arrays(
            [pa.array(np.array(token)[of]), pa.array(np.array(content)[of]), pa.array(place[first] + np.array(skip)[of]),
             pa.array(place[last] + np.array(skip)[of]), pa.array(later[first])], ["token", "content", "first", "last", "later"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, now = [], None
        for batch in in_slices(batches):
            for token, slice_, part, *piece in zip(*(c.to_pylist() for c in batch.columns)):
                if held and (token, slice_, part) != now:
                    yield compare(held)
                    held = []
                now = token, slice_, part
                held.append((token, *piece))
        if held:
            yield compare(held)

    return run


def repeated_spans(texts: DataFrame, width: int, keep_first: bool = False) -> DataFrame:
    """``row, first, last``: byte positions at which a passage of ``width`` bytes starts that occurs elsewhere too.

    ``texts`` has ``row`` (a long), ``data`` (binary) and, where only texts of one group are to be
    compared with each other, ``scope`` (a long).  With ``keep_first`` the occurrence in the
    smallest row, there the first, is left out.
    """
    if width < 2 * LEAD:
        raise ValueError(f"passages must have at least {2 * LEAD} bytes")
    scope = F.col("scope") if "scope" in texts.columns else F.lit(0).cast("long")
    every = stored(texts.select("row", "data", scope).mapInArrow(
        _find(width), "token long, content long, row long, start int, suffixes int, lead int"), "stretches")
    common = every.groupBy("token").count().where("count > 1").select("token")
    common = stored(common, "common-tokens")
    some = stored(may_match(every, "token", common, "token").join(common, "token", "left_semi"), "common-stretches")
    distinct = some.groupBy("token", "content").agg(
        F.count(F.lit(1)).alias("times"), F.min(F.struct("row", "start", "suffixes", "lead")).alias("at"))
    distinct = stored(distinct, "distinct-stretches")

    # A suffix lies up to ``reach - 1`` bytes before its token; ``step`` of these distances make one group.
    reach = width - LEAD + 1
    wide = distinct.groupBy("token").count().where(F.col("count") > GROUP_ROWS).select(
        "token", F.greatest(F.floor(F.lit(reach * GROUP_ROWS) / F.col("count")), F.lit(1)).cast("int").alias("step"))
    sliced = distinct.join(wide, "token", "left").select("token", "content", "at.*", F.coalesce("step", F.lit(reach)).alias("step"))
    sliced = sliced.withColumn("slice", F.explode(F.sequence(
        F.floor((F.col("lead") - F.col("suffixes") + 1) / F.col("step")).cast("int"), F.floor(F.col("lead") / F.col("step")).cast("int"))))
    skip = F.greatest(F.lit(0), F.col("lead") - (F.col("slice") + 1) * F.col("step") + 1)
    end = F.least(F.col("suffixes"), F.col("lead") - F.col("slice") * F.col("step") + 1)
    piece = F.struct("token", "content", "slice", "row", skip.alias("skip"), (F.col("start") + skip).alias("begin"),
                     (end - skip).alias("suffixes"), (F.col("step") == 1).alias("single"))
    # A text equal to another is cut only once, and only texts that hold a wanted stretch are shuffled.
    wanted = sliced.groupBy("row").agg(F.collect_list(piece).alias("wanted"))
    cut = may_match(texts, "row", distinct.select(F.col("at.row").alias("row")), "row").join(
        wanted.hint("shuffle_hash"), "row").select("data", "wanted")
    pieces = stored(cut.mapInArrow(_cut(width), PIECE), "pieces")
    buckets = max(1, -(-pieces.count() // BUCKET_ROWS), texts.sparkSession.sparkContext.defaultParallelism)
    together = ["token", "slice", "part"]
    found = stored(pieces.repartitionByRange(buckets, *together).sortWithinPartitions(*together).mapInArrow(
        _compare(width), "token long, content long, first long, last long, later boolean"), "compared")

    copies = distinct.where("times > 1").select(
        "token", "content", F.lit(0).cast("long").alias("first"), (F.col("at.suffixes") - 1).cast("long").alias("last"), "at")
    hits = (found.where("later") if keep_first else found).select("token", "content", "first", "last", F.lit(None).cast(copies.schema["at"].dataType).alias("at"))
    hits = some.join(hits.union(copies), ["token", "content"])
    if keep_first:
        hits = hits.where("at is null or at.row <> row or at.start <> start")
    return hits.select("row", (F.col("start") + F.col("first")).alias("first"), (F.col("start") + F.col("last")).alias("last"))


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted, disjoint and not touching (begin, end) spans that cover the same positions."""
    merged: list[tuple[int, int]] = []
    for begin, end in sorted(spans):
        if merged and begin <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((begin, end))
    return merged


def without(data: bytes, spans: list[tuple[int, int]]) -> bytes:
    """``data`` without the bytes in ``spans``."""
    kept, at = [], 0
    for begin, end in spans:
        kept.append(data[at:begin])
        at = end
    return b"".join([*kept, data[at:]])


def remove_repeats(docs: DataFrame, width: int = 400, id_col: str = "doc_id", text_col: str = "text",
                   keep_first: bool = False) -> DataFrame:
    """One row per document: ``row, id_col, data, spans`` with ``data`` the text's bytes and ``spans`` what is repeated.

    ``spans`` are the merged (begin, end) byte ranges covered by passages of ``width`` bytes that
    start anywhere else too, in the same document or another.  All copies of a passage are
    listed, or with ``keep_first`` all but one.  A null text counts as empty, and matches never run from one document into the next.
    Rows that are equal in id and text repeat each other.
    """
    data = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    texts = docs.select(F.xxhash64(F.col(id_col), data).alias("row"), F.col(id_col), data.alias("data"))
    starts = stored(repeated_spans(texts, width, keep_first), "repeats")
    spans = starts.groupBy("row").agg(F.collect_set(F.struct(
        F.col("first").alias("begin"), (F.col("last") + width).alias("end"))).alias("spans"))
    touched = may_match(texts, "row", starts, "row").join(spans.hint("shuffle_hash"), "row", "left")
    others = may_match(texts, "row", starts, "row", other=True)
    return touched.union(others.withColumn("spans", F.lit(None).cast(touched.schema["spans"].dataType)))


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches):
        rows = []
        for data, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            merged = merge_spans([(s["begin"], s["end"]) for s in spans or []])
            kept = without(data, merged)
            rows.append((len(data), len(data) - len(kept), len(merged), hashlib.sha256(kept).hexdigest(), kept.decode("utf-8", "ignore")))
        n, removed, count, digest, text = zip(*rows) if rows else ((),) * 5
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *[pa.array(c, pa.int64()) for c in (n, removed, count)], *[pa.array(c, pa.string()) for c in (digest, text)]],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "text"])


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document once passages of 400 bytes that occur elsewhere are removed.

    ``n_bytes`` is the length before; ``text`` is what is left, without characters that a cut went through.
    """
    found = remove_repeats(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "data", "spans").mapInArrow(
        _digest, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, text string")
