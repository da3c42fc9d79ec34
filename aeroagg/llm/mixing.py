"""A training mix of several sources in given proportions.

Each source's documents are put in a fixed random order and their words are cut into
blocks of equal length.  The order in which sources take their turns comes from a
van der Corput sequence: the points of the sequence, in bit-reversed order, fall
evenly into the sources' shares of all blocks, so any stretch of the mix holds the
sources nearly in proportion.  A source's blocks are used in order as its turns come;
a source that must give more words than it has starts again from its beginning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroagg.llm.common import stored
from aeroagg.llm.prefix_sums import running_totals
from aeroagg.session import read_table

# Words of a block, the unit in which sources take turns.
BLOCK_WORDS = 2048
# Documents of one source, or turns of the schedule, that are ordered together in one task.
ROWS_PER_PART = 100_000


def source_targets(sizes: list[tuple[str | None, int]], weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5,
                   repeats: float = 2.0) -> list[float]:
    """Words each source gives, in the order of ``sizes`` (source, words).

    The weights repeat over the sources and divide ``share`` times all words.  No source
    gives more than ``repeats`` times its words; what it cannot give is divided among the
    others by weight until it fits.
    """
    weight = [weights[i % len(weights)] for i in range(len(sizes))]
    limit = [repeats * size for _, size in sizes]
    left, target, open_ = share * sum(size for _, size in sizes), [0.0] * len(sizes), list(range(len(sizes)))
    while open_:
        unit = left / sum(weight[i] for i in open_)
        full = [i for i in open_ if unit * weight[i] > limit[i]]
        for i in full or open_:
            target[i] = limit[i] if full else unit * weight[i]
        if not full:
            break
        left -= sum(limit[i] for i in full)
        open_ = [i for i in open_ if i not in full]
    return target


def schedule(spark: SparkSession, blocks: DataFrame, total: int) -> DataFrame:
    """Turns of the mix: ``turn, source_no, block``, where ``blocks`` has ``source_no, first, blocks``.

    A turn's point is the turn number with its bits reversed.  Points at or past the
    number of blocks are skipped, so each source gets exactly its number of turns.
    """
    bits = max(1, (total - 1).bit_length())
    turns = spark.range(1 << bits).withColumn("point", F.expr(
        f"conv(reverse(lpad(bin(id), {bits}, '0')), 2, 10)").cast("long")).where(F.col("point") < total)
    held = turns.join(F.broadcast(blocks), (F.col("point") >= F.col("first"))
                      & (F.col("point") < F.col("first") + F.col("blocks")))
    held = held.select(F.col("id").alias("turn"), "source_no", F.floor(F.col("id") / ROWS_PER_PART).alias("part"))
    return running_totals(held, "part", [F.col("turn")], {"block": F.lit(1).cast("long")}, within=["source_no"])


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, repeats: int = 2,
                block_words: int = BLOCK_WORDS, seed: int = 17) -> tuple[DataFrame, DataFrame]:
    """The documents with their targets, and the pieces of the mix.

    The first frame has ``row, start, id_col, size, source, source_size, target`` per document;
    the second has ``turn, row, start, pass_no, first_word, words``, one row per part of a
    document in one block, to be read in the order of ``turn``.  ``row`` and ``start`` name
    a document row, also where rows repeat or ids are null.  A null text has no words and null
    sources form a source of their own, the last.  The order depends on the seed, the id
    and the text alone, so reruns agree.
    """
    spark = docs.sparkSession
    words = F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    base = stored(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), words.alias("size"),
                              F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)).alias("row")), "mix-sizes")
    found = base.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows")).collect()
    found.sort(key=lambda r: (r["source"] is None, (r["source"] or "").encode("utf-8", "surrogatepass")))
    target = source_targets([(r["source"], r["size"]) for r in found], weights, share, repeats)
    table, first = [], 0
    for no, (r, t) in enumerate(zip(found, target)):
        count = -(-int(t) // block_words)
        table.append((no, r["source"], r["size"], float(t), first, count, max(1, r["rows"] // ROWS_PER_PART)))
        first += count
    sources = spark.createDataFrame(table, "source_no int, source string, source_size long, target double, first long, blocks long, parts long")
    sized = base.join(F.broadcast(sources), base["source"].eqNullSafe(sources["source"])).select(
        "id", "row", "size", base["source"], "source_no", "source_size", "target",
        F.floor((F.shiftrightunsigned("row", 1) / float(1 << 63)) * F.col("parts")).alias("part"))
    placed = running_totals(sized, "part", [F.col("row"), F.col("id"), F.col("size")], {"start": F.col("size")},
                            within=["source_no"])
    passes = F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))).alias("pass_no")
    placed = stored(placed, "mix-order")
    taken = placed.where("size > 0").select("row", "source_no", "start", "size", "source_size", "target", passes)
    begin = F.col("start") + F.col("pass_no") * F.col("source_size")
    taken = taken.withColumn("begin", begin).withColumn(
        "end", F.least(F.col("begin") + F.col("size"), F.floor("target"))).where("begin < end")
    blocks = F.explode(F.sequence(F.floor(F.col("begin") / block_words), F.floor((F.col("end") - 1) / block_words)))
    pieces = taken.withColumn("block", blocks).select(
        "row", "start", "source_no", "pass_no", "block",
        (F.greatest("begin", F.col("block") * block_words) - F.col("begin")).alias("first_word"),
        (F.least("end", (F.col("block") + 1) * block_words) - F.greatest("begin", F.col("block") * block_words)).alias("words"))
    turns = schedule(spark, sources.select("source_no", "first", "blocks"), first)
    pieces = pieces.join(turns, ["source_no", "block"]).select(
        "turn", "row", "start", "pass_no", "first_word", "words")
    return placed.select("row", "start", F.col("id").alias(id_col), "size", "source", "source_size", "target"), pieces


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix takes, with its source's size and target."""
    docs, pieces = mix_sources(read_table(spark, data_dir, "documents"))
    taken = pieces.groupBy("row", "start").agg(F.sum("words").alias("taken"))
    return docs.join(taken, ["row", "start"], "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "source")
