"""Table profiling: structure, column summaries, describe and frequencies.

Per-column statistics unpivot the table into ``(column_name, value)`` rows
and aggregate per column, so every column is profiled in the same pass and
no column needs its own job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quillstat.operators.distribution import exact_quantiles, quantile_aggs, running_counts
from quillstat.operators.scalar import attach_row

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
           T.DoubleType, T.DecimalType)


def is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, NUMERIC)


def required_columns(spark: SparkSession, df: DataFrame,
                     names: Sequence[str]) -> DataFrame:
    """Whether ``df`` has each listed column (exact, case-sensitive names)."""
    have = set(df.columns)
    rows = [(i + 1, n, n in have) for i, n in enumerate(names)]
    every = all(p for _, _, p in rows)
    schema = "position int, column_name string, present boolean"
    return (spark.createDataFrame(rows, schema)
            .withColumn("all_present", F.lit(every)))


def table_structure(spark: SparkSession, df: DataFrame) -> DataFrame:
    """One row per column: position, name, SQL type name, row and column counts."""
    cols = [(i + 1, f.name, f.dataType.simpleString())
            for i, f in enumerate(df.schema.fields)]
    shape = spark.createDataFrame(cols, "position int, column_name string, spark_type string")
    n_rows = df.agg(F.count(F.lit(1)).alias("n_rows"))
    return (attach_row(shape, n_rows)
            .withColumn("n_columns", F.lit(len(cols)).cast("int"))
            .select("position", "column_name", "spark_type", "n_rows", "n_columns"))


def _long_numeric(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Unpivot numeric columns into (column_name, value double)."""
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("column_name"), F.col(n).cast("double").alias("value"))
        for n in names])).alias("kv")).select("kv.*")


def column_summary(df: DataFrame) -> DataFrame:
    """Numeric columns: missing count, min, quartiles, mean, max; text: missing count.

    ``n`` (rows of the table) is repeated on every row.
    """
    fields = df.schema.fields
    numeric = [f.name for f in fields if is_numeric(f.dataType)]
    n_missing = df.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if(F.col(f.name).isNull()).alias(f"m{i}") for i, f in enumerate(fields)])
    meta = df.sparkSession.createDataFrame(
        [(i + 1, f.name, "numeric" if is_numeric(f.dataType) else "text")
         for i, f in enumerate(fields)],
        "position int, column_name string, kind string")
    missing = n_missing.select("n", F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col(f"m{i}").alias("n_missing"))
        for i, f in enumerate(fields)])).alias("kv")).select("n", "kv.*")
    out = meta.join(missing, "column_name")
    if numeric:
        values = _long_numeric(df, numeric)
        quartiles = exact_quantiles(values, ["column_name"], "value", [0.25, 0.5, 0.75], ["q1", "median", "q3"])
        stats = (values.where("value IS NOT NULL").groupBy("column_name")
                 .agg(F.min("value").alias("min"), F.avg("value").alias("mean"), F.max("value").alias("max"))
                 .join(quartiles.drop("n"), "column_name"))
        out = out.join(stats, "column_name", "left")
    else:
        for c in ["min", "q1", "median", "mean", "q3", "max"]:
            out = out.withColumn(c, F.lit(None).cast("double"))
    return out.select("position", "column_name", "kind", "n", "n_missing",
                      "min", "q1", "median", "mean", "q3", "max")


def _missing_text(col):
    """Blank text (empty or only white space) counts as missing."""
    return F.when(col.rlike(r"^\s*$"), F.lit(None)).otherwise(col)


def _long_values(df: DataFrame) -> DataFrame:
    """Unpivot every column to (column_name, numeric flag, num, text); blanks are null."""
    structs = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if is_numeric(f.dataType):
            num, txt = c.cast("double"), c.cast("string")
        else:
            num, txt = F.lit(None).cast("double"), _missing_text(c.cast("string"))
        structs.append(F.struct(F.lit(f.name).alias("column_name"),
                                F.lit(is_numeric(f.dataType)).alias("numeric"),
                                num.alias("num"), txt.alias("text")))
    return df.select(F.explode(F.array(*structs)).alias("kv")).select("kv.*")


DESCRIBE_PROBS = [0.05, 0.10, 0.25, 0.50, 0.75, 0.90, 0.95]


def column_describe(df: DataFrame) -> DataFrame:
    """n, missing and distinct counts per column; numeric columns add mean,
    information, Gini mean difference and seven quantiles.

    info = (1 - sum f^3 / n^3) / (1 - 1/n^2) over value frequencies f;
    gmd = 2 sum_i (2i - n - 1) x_(i) / (n (n - 1)).  A value of frequency c
    occupying ranks lo+1 .. lo+c adds x c (2 lo + c - n) to the gmd sum, so
    both come from the value counts and a running count (split into value
    ranges, see ``running_counts``).  Text columns need counts only.
    """
    long = _long_values(df)
    key = F.coalesce(F.col("num").cast("string"), F.col("text"))
    counts = (long.withColumn("key", key)
              .groupBy("column_name", "numeric", "key", "num")
              .agg(F.count(F.lit(1)).alias("c")))
    present = counts.filter(F.col("key").isNotNull())
    numeric = running_counts(present.filter(F.col("numeric")), ["column_name"], "num")
    text = (present.filter(~F.col("numeric"))
            .withColumn("hi", F.lit(None).cast("bigint"))
            .withColumn("lo", F.lit(None).cast("bigint"))
            .withColumn("n", F.lit(None).cast("bigint")))
    ranked = numeric.unionByName(text)
    n = F.sum("c")
    gmd_term = F.col("num") * F.col("c") * (2 * F.col("lo") + F.col("c") - F.col("n"))
    qs = quantile_aggs("num", DESCRIBE_PROBS, [f"_q{i}" for i in range(len(DESCRIBE_PROBS))])
    stats = ranked.groupBy("column_name", "numeric").agg(
        n.alias("n"),
        F.count(F.lit(1)).alias("n_distinct"),
        (F.sum(F.col("num") * F.col("c")) / n).alias("mean"),
        F.try_divide(1 - F.sum(F.pow(F.col("c").cast("double"), 3)) / F.pow(n.cast("double"), 3),
                     1 - 1 / F.pow(n.cast("double"), 2)).alias("info"),
        F.try_divide(2 * F.sum(gmd_term), n.cast("double") * (n - 1)).alias("gmd"),
        *qs)
    missing = (counts.groupBy("column_name", "numeric")
               .agg(F.sum(F.when(F.col("key").isNull(), F.col("c")).otherwise(0))
                    .alias("n_missing")))
    out = missing.join(stats, ["column_name", "numeric"], "left")
    num_only = F.col("numeric")
    order = {f.name: i for i, f in enumerate(df.schema.fields)}
    pos = F.create_map(*[x for k, v in order.items() for x in (F.lit(k), F.lit(v))])
    return (out.select(
        "column_name",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        F.col("n_missing").cast("bigint").alias("n_missing"),
        F.coalesce(F.col("n_distinct"), F.lit(0)).cast("bigint").alias("n_distinct"),
        F.when(num_only, F.col("mean")).alias("mean"),
        F.when(num_only, F.col("info")).alias("info"),
        F.when(num_only, F.col("gmd")).alias("gmd"),
        F.when(num_only & F.col("n").isNotNull(),
               F.array(*[F.col(f"_q{i}") for i in range(len(DESCRIBE_PROBS))]))
        .alias("quantiles"),
        pos[F.col("column_name")].alias("_pos"))
        .orderBy("_pos").drop("_pos"))


def _plain_number(text):
    """A number's text without an exponent: 1.2345678E7 becomes 12345678.0."""
    digits = F.regexp_replace(F.regexp_extract(text, r"^-?([\d.]+)E", 1), r"\.0$|\.", "")
    power = F.regexp_extract(text, r"E(-?\d+)$", 1).cast("int")
    whole = F.rpad(F.substring(digits, F.lit(1), power + 1), power + 1, F.lit("0"))
    rest = F.substring(digits, power + 2, F.length(digits))
    plain = F.when(power < 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)).otherwise(
        F.concat(whole, F.lit("."), F.when(rest == "", "0").otherwise(rest)))
    sign = F.when(F.startswith(text, F.lit("-")), "-").otherwise("")
    return F.when(text.rlike(r"\dE-?\d+$"), F.concat(sign, plain)).otherwise(text)


def value_frequencies(df: DataFrame, max_levels: int = 20, extremes: int = 5) -> DataFrame:
    """Frequencies of low-cardinality columns; extremes of the others.

    A column with at most ``max_levels`` distinct non-missing values gives a
    'freq' row per value with its proportion of non-missing rows.  Others give
    'lowest' and 'highest' rows for their ``extremes`` smallest and largest
    distinct values (numeric order for numbers, binary order for text).
    Each ranking keeps only its first rows, so every task cuts its own part
    before the shuffle and no task sorts all values of a column.
    """
    counts = (_long_values(df).filter(F.col("text").isNotNull())
              .groupBy("column_name", "numeric", "num", "text")
              .agg(F.count(F.lit(1)).alias("frequency")))
    # One row per column of the table.
    sizes = counts.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("_levels"), F.sum("frequency").alias("_nonmissing"))
    counts = counts.join(F.broadcast(sizes), "column_name")
    value = F.when(F.col("numeric"), _plain_number(F.col("text"))).otherwise(F.col("text"))
    up = [F.asc_nulls_last("num"), F.asc("text")]
    down = [F.desc_nulls_last("num"), F.desc("text")]

    def first(rows: DataFrame, kind: str, order, most: int, proportion) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy("column_name").orderBy(*order))
        return rows.withColumn("rank", rank).filter(F.col("rank") <= most).select(
            "column_name", F.lit(kind).alias("kind"), "rank", value.alias("value"), "frequency",
            proportion.cast("double").alias("proportion"))

    few = counts.filter(F.col("_levels") <= max_levels)
    many = counts.filter(F.col("_levels") > max_levels)
    return (first(few, "freq", up, max_levels, F.col("frequency") / F.col("_nonmissing"))
            .unionByName(first(many, "lowest", up, extremes, F.lit(None)))
            .unionByName(first(many, "highest", down, extremes, F.lit(None))))


def level_codebook(df: DataFrame, labels: dict[str, Sequence[str]]) -> DataFrame:
    """Number the distinct values of categorical columns in ascending order and label them by position.

    ``labels`` maps each column to its labels; levels beyond the last label
    have none.  Nulls are no level.
    """
    numeric = {f.name: is_numeric(f.dataType) for f in df.schema.fields}
    cells = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"),
                 (F.col(c) if numeric[c] else F.lit(None)).cast("double").alias("number"))
        for c in labels]))
    counts = (df.select(cells.alias("cell")).select("cell.*").filter(F.col("value").isNotNull())
              .groupBy("column_name", "value", "number").agg(F.count(F.lit(1)).alias("n")))
    level = F.row_number().over(Window.partitionBy("column_name").orderBy("number", "value"))
    names = F.create_map(*[x for c, found in labels.items()
                           for x in (F.lit(c), F.array(*map(F.lit, found)))])
    return counts.withColumn("level", level).select(
        "column_name", "level", "value", F.get(names[F.col("column_name")], F.col("level") - 1).alias("label"), "n")


def column_cardinality(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Distinct values per column with a missing value counted as one more value."""
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("column_name"), F.col(n).cast("string").alias("v"))
        for n in names])).alias("kv")).select("kv.*")
    distinct = long.groupBy("column_name", "v").agg(F.lit(1).alias("_one"))
    return (distinct.groupBy("column_name")
            .agg(F.count(F.lit(1)).cast("bigint").alias("n_distinct")))
