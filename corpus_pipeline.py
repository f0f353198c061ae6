"""A text corpus from raw documents to packed training sequences.

Each stage is a function of the session, the documents that the stage before
kept, and the folder of tables.  Its result is written to the shared folder and
read again, so that a lost executor never sends the work back further than one
stage.  All stages but the last return documents with their columns unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopfloor.llm import benchmark_leaks, language, near_copies, packing, quality
from shopfloor.session import stage_table
from shopfloor.sources.tables import table_path

STAGES = [
    ("language", language.identified_documents),
    ("quality", quality.good_documents),
    ("near_copies", near_copies.distinct_documents),
    ("benchmark_leaks", benchmark_leaks.documents_without_leaks),
    ("packing", packing.packed_corpus),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table; returns where each piece of text is packed."""
    rows = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES:
        rows = stage_table(stage(spark, rows, folder), name)
    return rows
