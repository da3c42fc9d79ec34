"""Licence notices in texts, found by voting on diagonals.

Every pair of consecutive words of every text is joined with the places of that pair in
the templates.  A hit votes for the diagonal "place in the text minus place in the
template"; a notice that stands in a text puts most of its template's votes on one
diagonal.  Words added or left out move the rest of a notice to a neighbouring diagonal,
so neighbours that cover different parts of the template are merged before the share of
the template that is present is checked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aeroagg.llm.shingles import MIX, WordHashes, scramble
from aeroagg.session import read_table

# Phrases that count wherever their words stand in a row, and the label of each.
PHRASES = (
    ("cc by", "cc-by"),
    ("general public license", "gpl"),
    ("all rights reserved", "reserved"),
)
# Wording of common licence notices, the label of each, and the name in it that tells it from similar notices.
# A notice counts when most of it and all of its name (if it has one) are present.
NOTICES = (
    ("released under the mit license", "mit", "mit license"),
    ("licensed under the mit license", "mit", "mit license"),
    ("permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
     "documentation files", "mit", ""),
    ("permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted "
     "provided that the above copyright notice and this permission notice appear in all copies", "isc", ""),
    ("licensed under the apache license version 2 0", "apache-2.0", "apache license version 2 0"),
    ("redistribution and use in source and binary forms with or without modification are permitted provided that the "
     "following conditions are met", "bsd", ""),
    ("this work is licensed under the gnu general public license", "gpl", "gnu general public license"),
    ("this program is free software you can redistribute it and or modify it under the terms of the gnu general public "
     "license as published by the free software foundation", "gpl", "gnu general public license"),
    ("under the terms of the gnu lesser general public license", "lgpl", "gnu lesser general public license"),
    ("under the terms of the gnu affero general public license", "agpl", "gnu affero general public license"),
    ("this source code form is subject to the terms of the mozilla public license", "mpl", "mozilla public license"),
    ("this program and the accompanying materials are made available under the terms of the eclipse public license", "epl",
     "eclipse public license"),
    ("distributed under the boost software license version 1 0", "bsl-1.0", "boost software license"),
    ("this software is provided as is without any express or implied warranty in no event will the authors be held liable "
     "for any damages arising from the use of this software", "zlib", ""),
    ("licensed under cc by nc", "cc-by-nc", "cc by nc"),
    ("licensed under a creative commons attribution noncommercial", "cc-by-nc", "attribution noncommercial"),
    ("licensed under cc by sa", "cc-by-sa", "cc by sa"),
    ("licensed under a creative commons attribution sharealike", "cc-by-sa", "attribution sharealike"),
    ("this work is dedicated to the public domain", "public-domain", "public domain"),
    ("this is free and unencumbered software released into the public domain", "public-domain", "public domain"),
)
# Share of a notice's word pairs that must be present.
NOTICE_SHARE = 0.8
# Diagonals that far apart can belong to one notice.
NEIGHBOURS = 3

# Lower-case letters, digits and everything beyond ASCII stay; capitals are lowered; the rest separates words.
WORD_BYTES = bytes(b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """The words of a text: runs of ASCII letters (lowered), digits and characters beyond ASCII."""
    return (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()


def word_pairs(words: list[bytes], known: WordHashes) -> np.ndarray:
    """Fingerprint of each pair of consecutive words."""
    hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    return scramble(scramble(hashes[:-1] * MIX) + hashes[1:]).view(np.int64)


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task function: the word count and the word pairs of every text."""
    known = WordHashes()
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            words = [words_of(text) for text in part.column(1).to_pylist()]
            pairs = [word_pairs(w, known) for w in words]
            ends = np.cumsum([0, *map(len, pairs)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array([len(w) for w in words], pa.int64()),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(pairs)))], ["id", "n_words", "pairs"])


def template_pairs(spark: SparkSession, phrases=PHRASES, notices=NOTICES) -> DataFrame:
    """One row per word pair of every template: ``pair, template, label, phrase, place, size, named, name_size``.

    ``named`` marks the pairs of a notice's name, ``name_size`` counts them.
    """
    known, rows = WordHashes(), []
    for no, (wording, label, name) in enumerate((*((wording, label, "") for wording, label in phrases), *notices)):
        pairs, named = word_pairs(words_of(wording), known), range(0)
        if name:
            start = wording[:wording.index(name)].count(" ")
            named = range(start, start + name.count(" "))
        rows += [(int(p), no, label, no < len(phrases), place, len(pairs), place in named, len(named))
                 for place, p in enumerate(pairs)]
    return spark.createDataFrame(
        rows, "pair long, template int, label string, phrase boolean, place int, size int, named boolean, name_size int")


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", phrases=PHRASES,
                  notices=NOTICES) -> DataFrame:
    """One row per document: ``id_col, n_words, n_base, first_word, last_word, base_labels, labels, score``.

    ``n_base`` counts the places where a phrase stands word for word; ``first_word`` and
    ``last_word`` are the first and last such place, counting words from 0, or null.
    ``base_labels`` are the labels of those phrases, ``labels`` also those of notices present
    to at least ``NOTICE_SHARE`` with their whole name, both distinct, sorted and joined by commas.  ``score`` is the
    largest share of any template found.  Null and wordless texts have no place and score 0.
    Rows are scanned one by one, so repeated rows come back as often as they occur.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string")).mapInArrow(
        _pairs, f"id {kind}, n_words long, pairs array<long>").withColumn("row", F.monotonically_increasing_id())
    each = texts.select("row", "id", "n_words", F.posexplode_outer("pairs").alias("at", "pair"))
    # The templates are a fixed list of a few hundred word pairs.
    hits = each.join(F.broadcast(template_pairs(docs.sparkSession, phrases, notices)), "pair", "left")
    diagonals = hits.groupBy("row", "template", (F.col("at") - F.col("place")).alias("diagonal")).agg(
        F.first("id").alias("id"), F.first("n_words").alias("n_words"), F.first("label").alias("label"),
        F.first("phrase").alias("phrase"), F.first("size").alias("size"), F.count("place").alias("votes"),
        F.first("name_size").alias("name_size"), F.count_if("named").alias("named"),
        F.min("place").alias("low"), F.max("place").alias("high"))

    beside = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = (F.col("low") > F.lag("high").over(beside)) | (F.col("high") < F.lag("low").over(beside))
    joins = ~F.col("phrase") & (F.col("diagonal") - F.lag("diagonal").over(beside) <= NEIGHBOURS) & apart
    merged = diagonals.withColumn("fresh", F.when(F.coalesce(joins, F.lit(False)), 0).otherwise(1)).withColumn(
        "span", F.sum("fresh").over(beside))
    spans = merged.groupBy("row", "template", "span").agg(
        F.first("id").alias("id"), F.first("n_words").alias("n_words"), F.first("label").alias("label"),
        F.first("phrase").alias("phrase"), F.min("diagonal").alias("start"),
        F.coalesce(F.sum("votes") / F.first("size"), F.lit(0.0)).alias("votes"),
        (F.sum("named") >= F.first("name_size")).alias("named"))
    spans = spans.withColumn("share", F.least(F.lit(1.0), "votes"))

    base = F.col("phrase") & (F.col("share") == 1)
    present = base | (~F.col("phrase") & F.col("named") & (F.col("share") >= NOTICE_SHARE))
    names = lambda chosen: F.array_join(F.array_sort(F.collect_set(F.when(chosen, F.col("label")))), ",")
    return spans.groupBy("row").agg(
        F.first("id").alias(id_col), F.first("n_words").alias("n_words"), F.count(F.when(base, 1)).alias("n_base"),
        F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"), names(base).alias("base_labels"),
        names(present).alias("labels"), F.max("share").alias("score")).drop("row")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))
