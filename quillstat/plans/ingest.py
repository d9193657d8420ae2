"""Keyed merge of arriving sales rows into a sales table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillstat.operators.merge import batches_by_id, merge_batch, read_target
from quillstat.session import fresh_path
from quillstat.sources import read_table


def id_bounds(sales: DataFrame, n_batches: int) -> list[int]:
    """Interior id boundaries splitting [min id, max id] into equal ranges."""
    row = sales.agg(F.min("id").alias("lo"), F.max("id").alias("hi")).first()
    if row["lo"] is None or n_batches <= 1:
        return []
    lo, hi = int(row["lo"]), int(row["hi"]) + 1
    step = (hi - lo) / n_batches
    return sorted({lo + int(step * i) for i in range(1, n_batches)})


def sales_upsert_merge(spark: SparkSession, folder: str, n_batches: int = 4,
                       target: str | None = None) -> DataFrame:
    """Merge the sales table, delivered as id-range batches, into a keyed target table."""
    sales = read_table(spark, folder, "store_sales")
    path = target or fresh_path(spark, "sales_target")
    for batch in batches_by_id(sales, id_bounds(sales, n_batches)):
        merge_batch(spark, batch, path)
    return read_target(spark, path)
