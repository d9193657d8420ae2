"""Prepare a training corpus from the ``documents`` table, one written stage after the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quillstat.llm import stages
from quillstat.session import materialize
from quillstat.sources.tables import read_table

STAGES = [
    ("language", stages.readable_language),
    ("near_duplicates", stages.distinct_texts),
    ("benchmarks", stages.free_of_benchmarks),
    ("secrets", stages.without_secrets),
    ("mix", stages.mixed_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages; each one's documents are written as Parquet and read by the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"stage-{name}")
    return docs
