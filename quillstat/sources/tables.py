"""Named Parquet tables in one folder."""

from __future__ import annotations

import math
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` (one Parquet file or folder per table)."""
    return spark.read.parquet(table_path(folder, name))


def write_partitioned(df: DataFrame, path: str, column: str, rows_per_file: int = 1_000_000) -> None:
    """Write a new table partitioned by ``column`` with files of about ``rows_per_file`` rows.

    The number of files per partition value comes from the row and value
    counts (one small aggregate), and rows are spread over those files by a
    hash, so a value holding a large share of the rows is written by several
    tasks instead of one.  ``maxRecordsPerFile`` splits any file left too big.
    """
    stats = df.agg(F.count(F.lit(1)).alias("rows"),
                   F.count_distinct(column).alias("values")).first()
    per_value = max(1, math.ceil(stats["rows"] / max(stats["values"], 1) / rows_per_file))
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(per_value))
    (df.repartition(F.col(column), salt).write.option("maxRecordsPerFile", 2 * rows_per_file)
     .partitionBy(column).parquet(path))
