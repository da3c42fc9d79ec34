"""Contiguous shards of nearly equal byte size.

The table is range partitioned by document id.  The byte totals of the partitions
give every document its offset in the whole table, and the shards are cut where
that offset passes equal shares of the total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroagg.llm.common import stored
from aeroagg.llm.prefix_sums import running_totals
from aeroagg.session import read_table

# Rows a range partition aims at; only the totals of partitions are summed across the table.
ROWS_PER_PART = 200_000


def byte_shards(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place every document in a shard: ``id_col, size, text_crc32, shard, slot``.

    ``size`` is the UTF-8 length of the text plus one (a null text has length 0 and
    checksum 0).  Shards hold consecutive ids, null ids first, and differ in bytes by
    about one document.  ``slot`` numbers a shard's documents from 0.  Rows with the
    same id are ordered by size and checksum.  An empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    sized = stored(docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("crc")), "sizes")
    count, total = sized.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    parts = max(1, -(-count // ROWS_PER_PART), min(count // 1000, docs.sparkSession.sparkContext.defaultParallelism))
    ranged = stored(sized.repartitionByRange(parts, F.col("id").asc_nulls_first(), "size", "crc")
                    .withColumn("part", F.spark_partition_id()), "ranges")
    order = [F.col("id").asc_nulls_first(), F.col("size"), F.col("crc")]
    placed = running_totals(ranged, "part", order, {"start": F.col("size"), "row": F.lit(1).cast("long")})
    middle = F.col("start").cast("decimal(38,0)") * 2 + F.col("size")
    placed = placed.withColumn("shard", F.floor(middle * shards / (2 * max(total, 1))).cast("int"))
    placed = stored(placed, "placed")
    firsts = placed.groupBy("shard").agg(F.min("row").alias("first"))
    return placed.join(F.broadcast(firsts), "shard").select(
        F.col("id").alias(id_col), "size", F.col("crc").alias("text_crc32"), "shard",
        (F.col("row") - F.col("first")).alias("slot"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 contiguous shards of nearly equal bytes."""
    return byte_shards(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
