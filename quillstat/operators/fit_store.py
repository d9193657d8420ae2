"""A stored table of panel fits that refits only the series whose data changed.

A store is a folder with three tables that only grow:

- ``sales``: every sales row that beat the ones before it (see ``operators.merge``),
- ``fits``: fitted and forecast rows, marked with the refresh that wrote them,
- ``series``: one row per refitted series and refresh, with a digest of its fit rows.

A fit counts once its ``series`` row is written, which happens last.  A refresh that
stops halfway leaves rows that nobody reads, and repeating it fits what is missing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quillstat.operators import timeseries as ts
from quillstat.operators import trend
from quillstat.operators.merge import merge_batch, read_latest
from quillstat.operators.sales import SERIES
from quillstat.session import materialize

SERIES_SCHEMA = "store_nbr bigint, family string, n_fit_rows bigint, digest string, refresh_no bigint, refresh string"
FITS_SCHEMA = trend.FIT_SCHEMA + ", refresh string"


def fit_digests(history: DataFrame) -> DataFrame:
    """Number and digest of each series' fit rows: its days with sales, their sales and promotions."""
    day = F.concat_ws(" ", "date", "sales", F.coalesce("onpromotion", F.lit(0)))
    # A series has at most one row per day, so its list is bounded.
    return history.where("sales IS NOT NULL").groupBy(*SERIES).agg(
        F.count("*").alias("n_fit_rows"),
        F.sha2(F.array_join(F.array_sort(F.collect_list(day)), "\n"), 256).alias("digest"))


def stored_series(spark: SparkSession, path: str) -> DataFrame:
    """The latest entry of every series that was ever fitted."""
    spark.createDataFrame([], SERIES_SCHEMA).write.mode("append").parquet(f"{path}/series")
    latest = Window.partitionBy(*SERIES).orderBy(F.desc("refresh_no"), "refresh")
    return (spark.read.schema(SERIES_SCHEMA).parquet(f"{path}/series")
            .withColumn("_place", F.row_number().over(latest)).where("_place = 1").drop("_place"))


def stored_fits(spark: SparkSession, path: str) -> DataFrame:
    """Fitted and forecast rows of every series, as :func:`trend.fit_panel` returns them."""
    spark.createDataFrame([], FITS_SCHEMA).write.mode("append").parquet(f"{path}/fits")
    return spark.read.schema(FITS_SCHEMA).parquet(f"{path}/fits").join(
        stored_series(spark, path).select(*SERIES, "refresh"), [*SERIES, "refresh"], "left_semi").drop("refresh")


def refresh_fits(delivery: DataFrame, path: str, future: DataFrame, stores: DataFrame, holidays: DataFrame,
                 cut: str, lam: float, lag: int = 16) -> str:
    """Merge delivered sales rows into the store at ``path`` and refit the series they change.

    Only series with delivered rows since ``cut`` are read, and only those whose fit
    rows differ from the stored digest are fitted.  The stored fits then equal a fit of
    all rows delivered so far.  Future days, stores, holidays, ``cut`` and ``lam`` belong
    to a store: start a new one when they change.  Returns the name of this refresh.
    """
    spark, refresh = delivery.sparkSession, uuid.uuid4().hex
    merge_batch(spark, delivery, f"{path}/sales")
    touched = materialize(delivery.where(F.col("date") >= F.lit(cut).cast("date")).select(*SERIES).distinct(), "touched")
    known = stored_series(spark, path)
    number = (known.agg(F.max("refresh_no")).first()[0] or 0) + 1
    history = read_latest(spark, f"{path}/sales", since=cut, series=touched)
    # A correction may take a series' last sales away, which leaves it without a digest.
    changed = materialize(
        touched.join(fit_digests(history), SERIES, "left")
        .join(known.select(*SERIES, F.col("digest").alias("_known")), SERIES, "left")
        .where(~F.col("digest").eqNullSafe(F.col("_known")))
        .select(*SERIES, F.coalesce("n_fit_rows", F.lit(0)).alias("n_fit_rows"), "digest",
                F.lit(number).cast("long").alias("refresh_no"), F.lit(refresh).alias("refresh")), "changed")
    if changed.isEmpty():
        return refresh
    rows = ts.design_rows(read_latest(spark, f"{path}/sales", since=cut, series=changed),
                          future.join(changed.select(*SERIES), SERIES, "left_semi"), stores, holidays, lag)
    trend.fit_panel(rows, lam).withColumn("refresh", F.lit(refresh)).write.mode("append").parquet(f"{path}/fits")
    _record(changed, path)
    return refresh


def _record(changed: DataFrame, path: str) -> None:
    """Make the fits of a refresh count."""
    changed.write.mode("append").parquet(f"{path}/series")


def refresh_report(spark: SparkSession, path: str, refresh: str) -> DataFrame:
    """Every series with fit rows: their number, whether ``refresh`` fitted it, and its total forecast."""
    totals = stored_fits(spark, path).where("is_future").groupBy(*SERIES).agg(F.sum("forecast").alias("forecast_total"))
    return stored_series(spark, path).where("n_fit_rows > 0").join(totals, SERIES, "left").select(
        *SERIES, "n_fit_rows", (F.col("refresh") == refresh).alias("refitted"), "forecast_total")
