"""From raw documents to a tokenised training mix.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it keeps.  Its
result is written as Parquet and read again as the input of the next one, so a lost
executor never costs more than the stage that is running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aeroagg.llm import stages
from aeroagg.llm.common import stored
from aeroagg.session import read_table

STAGES = [
    ("quality rules", stages.keep_good),
    ("near copies", stages.keep_one_of_similar),
    ("repeated passages", stages.cut_repeated_passages),
    ("source mix", stages.mix_by_source),
    ("token ids", stages.encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``data_dir``; one row per document of the mix, in its order."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
