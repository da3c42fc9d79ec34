"""Steps that turn a table of documents into training data, each built on one operator.

Every step takes a table with at least ``doc_id``, ``text`` and ``source`` and returns its
rows with the same columns, whatever else they are called.  Null texts count as empty.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroagg.llm.byte_pairs import VOCABULARY, encode_texts, read_ranks
from aeroagg.llm.common import distinct_rows, drop_rows, in_slices, row_hash
from aeroagg.llm.jaccard_join import similar_documents
from aeroagg.llm.mixing import mix_sources
from aeroagg.llm.quality import judge
from aeroagg.llm.repeated_text import merge_spans, remove_repeats, without

# Passages of at least this many bytes are removed where they repeat: about fifty words.
PASSAGE_BYTES = 256


def _packed(docs: DataFrame) -> DataFrame:
    """``row, doc_id, text, source, rest``: what the steps look at, with every column of a document in ``rest``."""
    return docs.select(row_hash("doc_id", "text").alias("row"), "doc_id", "text", "source",
                       F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("rest"))


def _unpacked(packed: DataFrame, docs: DataFrame) -> DataFrame:
    """The documents in ``packed``, with the columns of ``docs`` and a character count that fits the text."""
    fields = {c: F.col("text") if c == "text" else F.col("rest").getField(c) for c in docs.columns}
    if "n_chars" in fields:
        fields["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return packed.select(*[value.alias(c) for c, value in fields.items()])


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    packed = _packed(docs)
    rejected = judge(packed, id_col="row").where("not kept").select("row").distinct()
    return _unpacked(drop_rows(packed, "row", rejected, "row"), docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document, that of the smallest id, of each group with four fifths of their five-word shingles in common."""
    packed = _packed(docs)
    # Rows without an id are told apart by their own hash; it is negative, so a document with an id is preferred last.
    named = packed.select("row", "text", F.coalesce("doc_id", -F.abs("row")).alias("name"))
    groups = similar_documents(named, id_col="name", width=5, percent=80)
    copies = groups.where("component_id <> name").select("name").distinct()
    kept = drop_rows(packed.withColumn("name", F.coalesce("doc_id", -F.abs("row"))), "name", copies, "name")
    return _unpacked(distinct_rows(kept, "row"), docs)


def _cut_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches):
        texts = [without(data, merge_spans([(s["begin"], s["end"]) for s in spans])).decode("utf-8", "ignore")
                 for data, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["rest", "text"])


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of about fifty words or more that occur more than once, all but one copy; drop texts of which nothing is left."""
    packed = _packed(docs)
    found = remove_repeats(packed.select("text", "rest"), PASSAGE_BYTES, id_col="rest", keep_first=True)
    whole = found.where("spans is null").select("rest", F.col("data").cast("string").alias("text"))
    kind = packed.schema["rest"].dataType.simpleString()
    cut = found.where("spans is not null").select("rest", "data", "spans").mapInArrow(_cut_spans, f"rest {kind}, text string")
    return _unpacked(whole.union(cut.where(F.trim("text") != "")), docs)


def first_words(text: Column, count: Column) -> Column:
    """``text`` up to the end of its word number ``count``, with its line breaks; it must have more words."""
    space = r"[\x20\x09-\x0D]+"
    # A split that stops after these words leaves the rest whole; white space at the start makes an empty first part.
    parts = F.split(text, space, count.cast("int") + F.when(text.rlike(r"\A" + space), 2).otherwise(1))
    head = F.length(text) - F.length(F.element_at(parts, -1))
    return F.regexp_replace(text.substr(F.lit(1), head), space + r"\z", "")


def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents as often as the mix takes them, in the order of the mix; the last of a source may be shortened."""
    packed = _packed(docs)
    sizes, pieces = mix_sources(packed.select("doc_id", "text", "source"))
    taken = pieces.groupBy("row", "start", "pass_no").agg(F.min("turn").alias("turn"), F.sum("words").alias("words"))
    taken = taken.join(sizes.select("row", "start", "size"), ["row", "start"]).select(
        F.col("row").alias("key"), "turn", "words", "size")
    keyed = packed.withColumn("key", F.xxhash64(F.lit(17), "doc_id", "text"))
    mixed = distinct_rows(keyed, "key").join(taken, "key")
    short = first_words(F.col("text"), F.col("words"))
    mixed = mixed.withColumn("text", F.when(F.col("words") < F.col("size"), short).otherwise(F.col("text")))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return _unpacked(mixed.repartitionByRange(parts, "turn", "key").sortWithinPartitions("turn", "key"), docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every document in place of its text, by the vocabulary in ``TOKENIZER_DIR``."""
    return encode_texts(docs, read_ranks(spark, "file://" + os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)))
