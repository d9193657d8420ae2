"""Exact distribution statistics: quantiles, box plots, histograms.

Quantiles interpolate linearly between order statistics (position
``1 + (n - 1) p``).  A first pass sketches each group's distribution and
brackets the wanted positions; a second one keeps the values inside the
brackets and only counts the rest, so few rows are shuffled and ranked.
Statistics that need every distinct value use ``running_counts`` instead.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quillstat.operators.scalar import attach_row


# Value ranges that each group's distinct values are cut into.
VALUE_RANGES = 16
#: A sketch is off by at most one position in this many; groups up to this size are ranked whole.
SKETCH_ACCURACY = 10_000


def _join_groups(rows: DataFrame, groups: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the columns of ``groups`` (one row per group) to its rows; null keys match each other."""
    for i, k in enumerate(keys):
        groups = groups.withColumnRenamed(k, f"_key{i}")
    same = [F.col(k).eqNullSafe(F.col(f"_key{i}")) for i, k in enumerate(keys)]
    return rows.join(groups, same).drop(*[f"_key{i}" for i in range(len(keys))])


def running_counts(counts: DataFrame, keys: Sequence[str], value: str, count: str = "c",
                   buckets: int = VALUE_RANGES) -> DataFrame:
    """Add ``hi`` (rows with a value up to this one, in ``value`` order), ``lo = hi - count``
    and the group size ``n`` to a table of distinct (keys, value, count) rows.

    A group's distinct values are cut into ``buckets`` value ranges at
    approximate quantiles (a bounded sketch per group).  Range totals give
    each range's offset through a window over at most ``buckets`` rows per
    group, and values are ranked inside their (group, range) only, so no
    task ranks a whole group.  Groups with a null key are kept.
    """
    probs = [i / buckets for i in range(1, buckets)]
    bounds = counts.groupBy(*keys).agg(
        F.percentile_approx(value, probs, 10 * buckets).alias("_bounds"))
    v = F.col(value)
    tagged = _join_groups(counts, bounds, keys).withColumn(
        "_bucket", F.size(F.filter("_bounds", lambda b: b < v))).drop("_bounds")
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    totals = (tagged.groupBy(*keys, "_bucket").agg(F.sum(count).alias("_in_bucket"))
              .withColumn("_offset", F.coalesce(F.sum("_in_bucket").over(before), F.lit(0)))
              .withColumn("n", F.sum("_in_bucket").over(Window.partitionBy(*keys)))
              .drop("_in_bucket"))
    within = Window.partitionBy(*keys, "_bucket").orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (_join_groups(tagged, totals, [*keys, "_bucket"])
            .withColumn("hi", F.col("_offset") + F.sum(count).over(within))
            .withColumn("lo", F.col("hi") - F.col(count))
            .drop("_bucket", "_offset"))


def ranked_around(df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float]) -> DataFrame:
    """Values near the quantiles ``probs`` with count ``c``, 0-based rank range [lo, hi) and group size ``n``.

    All rows between two brackets become one row with their largest value.
    A bracket reaches four times the sketch's error to each side, so a group
    of n rows ranks about n / 1,000 of them for each quantile.  Nulls in
    ``value`` are dropped; NaN counts as the largest value.
    """
    rows = df.where(F.col(value).isNotNull())
    v = F.nanvl(F.col(value).cast("double"), F.lit(float("inf")))
    reach = 4 / SKETCH_ACCURACY
    edges = [edge for p in probs for edge in (max(p - reach, 0.0), min(p + reach, 1.0))]
    groups = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"),
                                     F.percentile_approx(v, edges, SKETCH_ACCURACY).alias("_edges"))
    low, high = ([F.col("_edges")[i] for i in range(first, len(edges), 2)] for first in (0, 1))
    inside = reduce(or_, [v.between(a, b) for a, b in zip(low, high)], F.col("n") <= SKETCH_ACCURACY)
    counts = (_join_groups(rows.select(*keys, value), groups, keys)
              .groupBy(*keys, "n", F.when(inside, F.col(value)).alias("_kept"),
                       F.when(~inside, sum((v > a).cast("int") for a in low)).alias("_gap"))
              .agg(F.count(F.lit(1)).alias("c"), F.max(value).alias(value)))
    so_far = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (counts.withColumn("hi", F.sum("c").over(so_far)).withColumn("lo", F.col("hi") - F.col("c"))
            .drop("_kept", "_gap"))


def _pick(pos, value: str):
    """Aggregate: the value whose rank range holds 0-based position ``pos``."""
    return F.max(F.when((F.col("lo") <= pos) & (pos < F.col("hi")), F.col(value)))


def quantile_aggs(value: str, probs: Sequence[float], names: Sequence[str]):
    """Aggregates over ranked value counts giving type-7 quantiles."""
    out = []
    for p, name in zip(probs, names):
        h = (F.col("n") - 1) * F.lit(float(p))
        lo_pos, hi_pos = F.floor(h), F.ceil(h)
        frac = h - lo_pos
        lo_v, hi_v = _pick(lo_pos, value), _pick(hi_pos, value)
        out.append((lo_v + F.max(frac) * (hi_v - lo_v)).alias(name))
    return out


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str,
                    probs: Sequence[float], names: Sequence[str]) -> DataFrame:
    """Per-group n and linearly interpolated quantiles of ``value`` (nulls dropped)."""
    return ranked_around(df, keys, value, probs).groupBy(*keys).agg(
        F.max("n").alias("n"), *quantile_aggs(value, probs, names))


def box_stats(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Box-plot statistics per group: quartiles, 1.5 IQR whiskers, outlier count.

    Whiskers reach the furthest observed values within 1.5 IQR of the box
    and never end inside the box: the lower whisker is at most q1 and the
    upper at least q3 (for 1, 2, 3, 10 they are 1 and 4.75).  Values beyond
    the whiskers are the outliers.
    """
    q = exact_quantiles(df, keys, value, [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    v, reach = F.col(value), 1.5 * (F.col("q3") - F.col("q1"))
    low, high = v < F.col("q1") - reach, v > F.col("q3") + reach
    box = ["n", "q1", "median", "q3"]
    return (df.where(v.isNotNull()).select(*keys, value).join(q, list(keys)).groupBy(*keys, *box).agg(
        F.least(F.min(F.when(~low, v)), F.first("q1")).alias("lower_whisker"),
        F.greatest(F.max(F.when(~high, v)), F.first("q3")).alias("upper_whisker"),
        F.count_if(low | high).alias("n_outliers")))


def box_outliers(df: DataFrame, stats: DataFrame, keys: Sequence[str],
                 value: str) -> DataFrame:
    """Rows whose non-null ``value`` lies outside their group's whiskers, with side."""
    joined = df.filter(F.col(value).isNotNull()).join(
        stats.select(*keys, "lower_whisker", "upper_whisker"), list(keys))
    v = F.col(value)
    side = (F.when(v < F.col("lower_whisker"), F.lit("low"))
            .when(v > F.col("upper_whisker"), F.lit("high")))
    return (joined.withColumn("side", side).filter(F.col("side").isNotNull())
            .drop("lower_whisker", "upper_whisker"))


def histogram(df: DataFrame, value: str, bins: int = 20) -> DataFrame:
    """Counts in ``bins`` equal-width bins; empty bins kept, nulls dropped.

    Width is (max - min) / (bins - 1); edges sit at odd multiples of half the
    width, bins are right-closed and the lowest also holds its lower edge.  A
    constant column gives one bin.  Only a one-row min/max aggregate and the
    per-bin counts are joined, both bounded by ``bins``.
    """
    vals = df.select(F.col(value).cast("double").alias("v")).filter(F.col("v").isNotNull())
    rng = vals.agg(F.min("v").alias("mn"), F.max("v").alias("mx"))
    w = (F.col("mx") - F.col("mn")) / F.lit(float(bins - 1))
    half = w / 2
    k0 = F.floor((F.col("mn") / half - 1) / 2)
    lower0 = (2 * k0 + 1) * half
    rng = (rng.withColumn("w", w)
           .withColumn("lower0", F.when(F.col("w") > 0, lower0).otherwise(F.col("mn")))
           .withColumn("nb", F.when(F.col("w") > 0, F.greatest(
               F.lit(1), F.ceil((F.col("mx") - F.col("lower0")) / F.col("w"))))
               .otherwise(F.lit(1)).cast("int")))
    t = (F.col("v") - F.col("lower0")) / F.col("w")
    binned = attach_row(vals, rng).select(
        F.when(F.col("w") > 0, F.least(F.col("nb"), F.greatest(F.lit(1), F.ceil(t))))
        .otherwise(F.lit(1)).cast("int").alias("bin"))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    all_bins = rng.select(
        F.explode(F.sequence(F.lit(1), F.col("nb"))).alias("bin"),
        F.col("lower0"), F.col("w"))
    all_bins = all_bins.select(
        F.col("bin").cast("int").alias("bin"),
        (F.col("lower0") + (F.col("bin") - 1) * F.col("w")).alias("lower"),
        (F.col("lower0") + F.col("bin") * F.col("w")).alias("upper"))
    return (all_bins.join(counts, "bin", "left")
            .select("bin", "lower", "upper",
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))
