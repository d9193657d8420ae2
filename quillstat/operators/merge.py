"""Keyed upsert of arriving sales rows into a Parquet table.

The larger id wins for each sales day (store_nbr, family, date).  A merge only
adds files: it appends the rows that beat the table's, and readers keep the
winner of each sales day.  No file is replaced or deleted, so a stop at any
point loses nothing, and merging a batch again adds what is still missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillstat.operators.sales import SERIES, sales_clean, series_window
from quillstat.sources.ingest import SALES_SCHEMA

KEY = ["store_nbr", "family", "date"]
COLUMNS = [f.name for f in SALES_SCHEMA.fields]


def create_target(spark: SparkSession, path: str) -> None:
    """Create the target table if absent; rows of an existing one stay."""
    spark.createDataFrame([], SALES_SCHEMA).write.mode("append").parquet(path)


def read_target(spark: SparkSession, path: str) -> DataFrame:
    """The latest row of every sales day."""
    return read_latest(spark, path)


def read_latest(spark: SparkSession, path: str, since: str | None = None,
                series: DataFrame | None = None) -> DataFrame:
    """The latest row of every sales day from ``since`` on, of the listed ``series``.

    Rows are chosen before the latest ones are found, so only what is asked for is sorted.
    """
    rows = spark.read.schema(SALES_SCHEMA).parquet(path)
    if series is not None:
        rows = rows.join(series.select(*SERIES), SERIES, "left_semi")
    return sales_clean(rows, since).select(*COLUMNS)


def merge_batch(spark: SparkSession, batch: DataFrame, path: str) -> None:
    """Upsert ``batch`` into the table at ``path`` (larger id wins per sales day).

    The batch's first and last day are passed to the scan of the table, whose
    files are sorted by date, so only row groups of those days are read.  Delivered
    and stored rows of a series meet once: a stored row comes before a delivered
    one with its id, and only delivered rows that lead their day are written.
    """
    create_target(spark, path)
    days = batch.agg(F.min("date").alias("first"), F.max("date").alias("last")).first()
    if days["first"] is None:
        return
    stored = (spark.read.schema(SALES_SCHEMA).parquet(path)
              .filter(F.col("date").between(F.lit(days["first"]), F.lit(days["last"])))
              .select(*KEY, "id", F.lit(True).alias("_stored")))
    both = batch.select(*COLUMNS, F.lit(False).alias("_stored")).unionByName(stored, allowMissingColumns=True)
    before = F.lag("date").over(series_window("date", F.desc("id"), F.desc("_stored")))
    (both.withColumn("_before", before).filter(~F.col("_stored") & ~F.col("date").eqNullSafe(F.col("_before")))
     .select(*COLUMNS).sortWithinPartitions("date").write.mode("append").parquet(path))


def batches_by_id(sales: DataFrame, bounds: list[int]) -> list[DataFrame]:
    """Split rows into batches of id ranges [b_i, b_i+1); ends open."""
    edges = [None] + list(bounds) + [None]
    out = []
    for lo, hi in zip(edges[:-1], edges[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("id") >= F.lit(lo))
        if hi is not None:
            cond = cond & (F.col("id") < F.lit(hi))
        out.append(sales.filter(cond))
    return out
