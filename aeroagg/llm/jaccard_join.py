"""Documents linked by the Jaccard similarity of their word shingles, by a size-aware join.

Two sets can only be similar enough when the rarest part of each (its *prefix*)
shares some shingles.  How that is looked up depends on the size of the set:

* a **light** set enumerates every pair of shingles of its short prefix, so two
  light sets meet only under a pair they share, which is rarely by chance;
* a **heavy** set has too many such pairs and is entered in the inverted list of
  each single prefix shingle, where light sets close to it in size wait as well.

The boundary is the size at which the estimated cost of both together is lowest.
Shingles are ranked by a fixed-size count sketch over all documents, so phrases
that many documents share come last and stay out of the prefixes.  Any ranking
gives the same links; the sketch only keeps lists short.

Documents with equal sets form one class and are compared once.  Each class is first
compared with one other, the least edited class in the lists it is in; pairs that share a
list and are still in different components then are compared with each other.  A group of near copies
therefore costs about one comparison a copy, and no link between components is lost.

A passage that many otherwise different documents quote puts them into many common lists.
Lists with the same members are therefore paired once, and a pair is dropped at once when the
parities of the two sets, a few words of bits each, differ in more places than similar sets can.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroagg.llm.common import components, in_slices, may_match, stored
from aeroagg.llm.shingles import MIX, WordHashes, scramble, shingle_set
from aeroagg.session import read_table

# Counters of the sketch that ranks shingles by frequency; its size does not depend on the input.
COUNTERS = 1 << 18
# Cost of comparing with one more entry of an inverted list, in units of writing one entry.
SCAN_COST = 4.0
# Largest set size tried as the boundary between light and heavy sets.
LARGEST_LIGHT = 400
# Words of 64 bits in the parities of a set.
PARITY_WORDS = 8


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(46)).astype(np.int64)


def _count(width: int):
    """Task function: how often each counter of the sketch is hit, and (as negative slots) the set sizes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts, sizes = WordHashes(), np.zeros(COUNTERS, np.int64), np.zeros(LARGEST_LIGHT + 1, np.int64)
        for batch in in_slices(batches):
            for text in batch.column(0).to_pylist():
                found = shingle_set(text, width, known)
                counts += np.bincount(_slots(found), minlength=COUNTERS) if len(found) > 5000 else 0
                if len(found) <= 5000:
                    np.add.at(counts, _slots(found), 1)
                sizes[min(len(found), LARGEST_LIGHT)] += 1
        every = np.concatenate([counts, sizes])
        slot = np.concatenate([np.arange(COUNTERS), -1 - np.arange(len(sizes))])
        hit = every > 0
        yield pa.RecordBatch.from_arrays([pa.array(slot[hit]), pa.array(every[hit])], ["slot", "hits"])

    return run


def prefix_size(sizes: np.ndarray, percent: int) -> np.ndarray:
    """How many shingles two similar sets may lack of each other at most, plus one: the single-shingle prefix."""
    return sizes - -(-sizes * percent // 100) + 1


def boundary(size_counts: np.ndarray, percent: int) -> int:
    """Largest light set size, where pair enumeration and list scanning together cost least."""
    sizes = np.arange(len(size_counts))
    single = prefix_size(sizes, percent)
    pairs = np.cumsum(size_counts * single * (single + 1) / 2)
    lists = size_counts * single * (1 + SCAN_COST)
    after = lists.sum() - np.cumsum(lists)
    band = np.concatenate([[0], np.cumsum(lists)])
    near = band[sizes + 1] - band[-(-sizes * percent // 100)]
    return int(np.argmin(pairs + after + near))


def parities(found: np.ndarray) -> np.ndarray:
    """Whether an odd number of shingles falls on each bit; a shingle that only one of two sets has changes one bit."""
    odd = np.bincount((found >> np.uint64(8) & np.uint64(64 * PARITY_WORDS - 1)).astype(np.int64), minlength=64 * PARITY_WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _entries(width: int, percent: int, counts: np.ndarray, light: int):
    """Task function: each document's class, set size and the keys under which similar sets meet it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in in_slices(batches):
            rows = []
            for doc, text in zip(batch.column(0), batch.column(1).to_pylist()):
                found = shingle_set(text, width, known)
                n, keys, spots = len(found), np.zeros(0, np.uint64), np.zeros(0, np.int64)
                if n:
                    single = int(prefix_size(np.int64(n), percent))
                    order = np.lexsort((found, counts[_slots(found)]))[:single + 1]
                    first = found[order]
                    if n > light * percent // 100:
                        keys, spots = scramble(first[:single] * MIX), np.arange(single)
                    if 1 < n <= light:
                        i, j = np.triu_indices(len(first), 1)
                        keys = np.concatenate([keys, scramble(scramble(first[i]) * MIX + first[j])])
                        spots = np.concatenate([spots, j - 1])
                kind = scramble(found + np.uint64(n)).sum(dtype=np.uint64) if n else np.uint64(0)
                rows.append((doc.as_py(), n, int(kind.astype(np.int64)), keys.view(np.int64), spots, parities(found)))
            ids, n, kind, keys, spots, odd = zip(*rows) if rows else ((),) * 6
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(n, pa.int64()), pa.array(kind, pa.int64()),
                 *[pa.array(x, pa.list_(pa.int64())) for x in (keys, spots, odd)]],
                ["id", "n", "kind", "keys", "spots", "odd"])

    return run


def _endings(found: np.ndarray) -> np.ndarray:
    """How many shingles of a set end in each byte: a summary much shorter than the set."""
    return np.bincount((found & np.uint64(255)).astype(np.int64), minlength=256).astype(np.int32)


def _shingles(found: np.ndarray) -> np.ndarray:
    return found.view(np.int64)


def _describe(width: int, describe, kind: pa.DataType):
    """Task function: each document's class and what ``describe`` makes of its shingle set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in in_slices(batches):
            found = [shingle_set(text, width, known) for text in batch.column(0).to_pylist()]
            kinds = [int(scramble(s + np.uint64(len(s))).sum(dtype=np.uint64).astype(np.int64)) for s in found]
            yield pa.RecordBatch.from_arrays(
                [pa.array(kinds, pa.int64()), pa.array([describe(s) for s in found], pa.list_(kind))], ["kind", "value"])

    return run


def _possible(percent: int):
    """Whether entries ``a`` and ``b`` of a list can belong to similar sets, by size and by position in the prefix."""
    most = F.least(F.col("a.n") - F.col("a.spot"), F.col("b.n") - F.col("b.spot"))
    return most * (100 + percent) >= (F.col("a.n") + F.col("b.n")) * percent


def _open_pairs(placed: DataFrame, entries: DataFrame, percent: int) -> DataFrame:
    """Class pairs (a, b), some more than once, that share a list, are in different components and may be similar.

    Lists with the same members become one, in which a class has its first position of all of them.
    """
    lists = placed.groupBy("key").agg(F.bit_xor(F.xxhash64("kind")).alias("members"), F.max(F.col("root") != F.col("hub_root")).alias("open"))
    merged = placed.join(lists.where("open").select("key", "members"), "key").groupBy("members", "kind").agg(
        F.min("spot").alias("spot"), F.min("n").alias("n"), F.min("root").alias("root"), F.min("hub_root").alias("hub_root"))
    odd = may_match(entries, "kind", merged, "kind").groupBy("kind").agg(F.min("odd").alias("odd"))
    merged = stored(merged.join(odd, "kind").select("*", *[F.col("odd")[i].alias(f"odd{i}") for i in range(PARITY_WORDS)]).drop("odd"), "merged-lists")
    differ = sum((F.bit_count(F.col(f"a.odd{i}").bitwiseXOR(F.col(f"b.odd{i}"))) for i in range(PARITY_WORDS)), F.lit(0))
    both = F.col("a.n") + F.col("b.n")
    pairs = merged.where("root <> hub_root").alias("a").join(merged.alias("b"), (F.col("a.members") == F.col("b.members")) & (
        F.col("a.root") != F.col("b.root")) & ((F.col("b.root") == F.col("b.hub_root")) | (F.col("a.kind") < F.col("b.kind")))
        & _possible(percent) & ((both - differ) * (100 + percent) >= both * 2 * percent))
    return pairs.select(F.least("a.kind", "b.kind").alias("a"), F.greatest("a.kind", "b.kind").alias("b"))


def _with_both(pairs: DataFrame, docs: DataFrame, entries: DataFrame, task, schema: str, name: str) -> DataFrame:
    """The class ``pairs`` (a, b) with what ``task`` says of each class, as ``x`` and ``y``; only documents of these classes are read."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("kind")).distinct()
    holders = may_match(entries, "kind", wanted, "kind").join(wanted, "kind").groupBy("kind").agg(F.min("id").alias("id"))
    found = may_match(docs, "id", holders, "id").select("text").mapInArrow(task, schema)
    found = stored(may_match(found, "kind", wanted, "kind").dropDuplicates(["kind"]), name)
    return pairs.join(found.toDF("a", "x"), "a").join(found.toDF("b", "y"), "b")


def _links(pairs: DataFrame, docs: DataFrame, entries: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of the class ``pairs`` (a, b) whose shingle sets are similar enough.

    Two sets share at most as many shingles as their counts by last byte allow.  That short
    summary settles most pairs that are not similar; whole sets are made and moved for the others only.
    """
    def enough(shared, x, y):
        return shared * (100 + percent) >= (x + y) * percent

    total = lambda values: F.aggregate(values, F.lit(0), lambda s, v: s + v)
    most = total(F.zip_with("x", "y", lambda x, y: F.least(x, y)))
    short = _with_both(pairs, docs, entries, _describe(width, _endings, pa.int32()), "kind long, value array<int>", "summaries")
    close = stored(short.where(enough(most, total("x"), total("y"))).select("a", "b"), "close-pairs")
    whole = _with_both(close, docs, entries, _describe(width, _shingles, pa.int64()), "kind long, value array<long>", "sets")
    shared = F.size(F.array_intersect("x", "y"))
    return whole.where(enough(shared, F.size("x"), F.size("y"))).select("a", "b")


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                      percent: int = 80) -> DataFrame:
    """One row per document: ``id_col, n_shingles, component_id``.

    Documents link when the shared share of their distinct ``width``-word shingles is
    at least ``percent`` per cent of all they have together, compared exactly.
    ``component_id`` is the smallest id reachable over links.  A document without words
    (or a null text) has no shingle and stands alone.  A document without an id takes
    the component of its group, or null when nothing in the group has an id.  Repeated
    rows are returned as often as they occur.  Sets are told apart by a 64-bit fingerprint.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    hits = docs.select("text").mapInArrow(_count(width), "slot long, hits long").groupBy("slot").agg(F.sum("hits")).collect()
    counts, sizes = np.zeros(COUNTERS, np.int64), np.zeros(LARGEST_LIGHT + 1, np.int64)
    for slot, n in hits:
        if slot >= 0:
            counts[slot] = n
        else:
            sizes[-1 - slot] = n
    make = _entries(width, percent, counts, boundary(sizes, percent))
    entries = stored(docs.mapInArrow(make, "id long, n long, kind long, keys array<long>, spots array<long>, odd array<long>"), "entries")

    lists = entries.select("kind", "n", F.explode(F.arrays_zip("keys", "spots")).alias("e")).select(
        F.col("e.keys").alias("key"), F.col("e.spots").alias("spot"), "n", "kind")
    shared = lists.groupBy("key").agg(
        F.min("kind").alias("low"), F.max("kind").alias("high"), F.min(F.struct("spot", "n", "kind")).alias("hub"))
    shared = stored(shared.where("low <> high").select("key", "hub"), "shared-lists")
    members = stored(may_match(lists, "key", shared, "key").join(shared, "key").distinct(), "members")
    met = members.select(F.struct("n", "spot", "kind").alias("a"), F.col("hub").alias("b")).where(
        F.col("a.kind") != F.col("b.kind")).where(_possible(percent))
    first = met.groupBy(F.col("a.kind").alias("a")).agg(F.min("b").getField("kind").alias("b"))
    links = stored(_links(stored(first, "pairs"), docs, entries, width, percent), "first-links")
    groups = components(links)

    placed = members.join(groups, members["kind"] == groups["node"], "left").select(
        "key", "spot", "n", "kind", F.coalesce("root", "kind").alias("root"), F.col("hub.kind").alias("hub"))
    hubs = groups.select(F.col("node").alias("hub"), F.col("root").alias("hub_root"))
    placed = stored(placed.join(hubs, "hub", "left").withColumn("hub_root", F.coalesce("hub_root", "hub")), "placed")
    rest = _open_pairs(placed, entries, percent).distinct()
    more = stored(_links(stored(rest, "pairs"), docs, entries, width, percent), "more-links")
    if not more.isEmpty():
        groups = components(links.union(more))

    docs_of = entries.where("n > 0").groupBy("kind").agg(F.min("id").alias("least"))
    roots = stored(docs_of.join(groups, docs_of["kind"] == groups["node"], "left").select(
        "kind", "least", F.coalesce("root", "kind").alias("root")), "classes")
    named = roots.groupBy("root").agg(F.min("least").alias("component_id")).join(roots, "root").select("kind", "component_id")
    return entries.select("id", "n", "kind").join(named, "kind", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_documents(read_table(spark, data_dir, "documents"), width=3, percent=90)
