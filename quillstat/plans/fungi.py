"""The mushroom study: list cells, profiling, class shares and top families."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillstat.functions.labels import percent_label
from quillstat.functions.lists import parse_list_cell as parse_cell
from quillstat.operators import patterns, profile
from quillstat.operators import summaries as summ
from quillstat.sources import read_table

# Columns the study needs before it runs.
STUDY_COLUMNS = ["family", "class", "cap_shape", "cap_color", "does_bruise_or_bleed",
                 "habitat", "season"]


def _fungi(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "fungi")


def parse_list_cell(spark: SparkSession, folder: str) -> DataFrame:
    """Cap-shape list cells such as ``[x, f]`` as lists of strings."""
    return _fungi(spark, folder).select(
        "specimen_id", parse_cell(F.col("cap_shape")).alias("cap_shape_list"))


def unnest_list(spark: SparkSession, folder: str) -> DataFrame:
    """One row per element of each specimen's cap-shape list, 1-based position."""
    f = _fungi(spark, folder)
    return f.select("specimen_id", "class",
                    F.posexplode(parse_cell(F.col("cap_shape"))).alias("pos", "cap_shape")
                    ).select("specimen_id", (F.col("pos") + 1).cast("int").alias("position"),
                             "cap_shape", "class")


def multivalue_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Specimens per cap shape and class, a specimen counted once per listed shape."""
    return summ.group_counts(unnest_list(spark, folder), ["cap_shape", "class"], "count")


def column_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct values of each study column, a missing value counted as a value."""
    return profile.column_cardinality(_fungi(spark, folder), STUDY_COLUMNS)


def column_describe(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, distinct values and, for numbers, mean, info, GMD and quantiles."""
    return profile.column_describe(_fungi(spark, folder))


def value_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Frequencies of low-cardinality columns; extremes of the others."""
    return profile.value_frequencies(_fungi(spark, folder))


def family_conditional_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Specimens per family with poisonous and edible counts and poisonous percentage."""
    return summ.conditional_counts(_fungi(spark, folder), "family", "class", "p", "e")


def edibility_patterns(spark: SparkSession, folder: str, percent: float = 1) -> DataFrame:
    """Every common combination of traits and how much likelier than usual it is poisonous."""
    lists = {c: parse_cell(F.col(c)) for c in ("cap_shape", "cap_color", "habitat", "season")}
    found = patterns.marked_patterns(_fungi(spark, folder), patterns.trait_list(["family", "does_bruise_or_bleed"], lists),
                                     F.col("class") == "p", percent)
    return found.select(
        F.array_join("set", " & ").alias("traits"), F.size("set").alias("n_traits"), "n",
        F.col("n_marked").alias("n_poisonous"), F.col("rate").alias("poisonous_rate"),
        (F.col("rate") / F.nullif(F.col("whole_rate"), F.lit(0.0))).alias("lift"))


def top_n_with_ties(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The n most common families, keeping every family tied with the n-th."""
    counts = family_conditional_counts(spark, folder)
    return summ.top_n_with_ties(counts, "family", "count", n).select(
        "family", "count", "rank", "poisonous_rate", "order_index")


def class_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each edibility class's share of all specimens."""
    counts = summ.group_counts(_fungi(spark, folder), ["class"], "count")
    return summ.share_of_total(counts).withColumn(
        "label", percent_label(F.col("percentage")))


def head_rows(spark: SparkSession, folder: str, n: int = 6) -> DataFrame:
    """The first specimens of the table by specimen id."""
    return summ.head_rows(_fungi(spark, folder), "specimen_id", n)


def required_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the specimen table has every column the study needs."""
    return profile.required_columns(spark, _fungi(spark, folder), STUDY_COLUMNS)


def table_structure(spark: SparkSession, folder: str) -> DataFrame:
    """Shape of the specimen table: per column name and type, row and column counts."""
    return profile.table_structure(spark, _fungi(spark, folder))


def fungi_report(spark: SparkSession, folder: str) -> DataFrame:
    """The mushroom study as one long table of (section, key, measure, value)."""
    def long(df, section, key_expr, measures):
        return df.select(
            F.lit(section).alias("section"), key_expr.alias("key"),
            F.explode(F.array(*[F.struct(F.lit(m).alias("measure"),
                                         F.col(m).cast("double").alias("value"))
                                for m in measures])).alias("mv")).select(
            "section", "key", "mv.measure", "mv.value")

    parts = [
        long(table_structure(spark, folder), "structure", F.col("column_name"),
             ["position", "n_rows", "n_columns"]),
        long(column_cardinality(spark, folder), "cardinality", F.col("column_name"),
             ["n_distinct"]),
        long(column_describe(spark, folder), "describe", F.col("column_name"),
             ["n", "n_missing", "n_distinct", "mean", "info", "gmd"]),
        long(multivalue_counts(spark, folder), "cap_shape_counts",
             F.concat_ws("/", F.coalesce("cap_shape", F.lit("NA")), F.col("class")), ["count"]),
        long(class_share(spark, folder), "class_share", F.col("class"),
             ["count", "percentage"]),
        long(top_n_with_ties(spark, folder), "top_families", F.col("family"),
             ["count", "rank", "poisonous_rate"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


FAMILY_CONDITIONAL_COUNTS_SQL = """
SELECT family, CAST(count(*) AS BIGINT) AS count,
       CAST(count(*) FILTER (WHERE class = 'p') AS BIGINT) AS poisonous,
       CAST(count(*) FILTER (WHERE class = 'e') AS BIGINT) AS edible,
       100.0 * count(*) FILTER (WHERE class = 'p') / count(*) AS poisonous_rate
FROM fungi GROUP BY family"""

TOP_N_WITH_TIES_SQL = f"""
WITH c AS ({FAMILY_CONDITIONAL_COUNTS_SQL}),
r AS (SELECT *, CAST(rank() OVER (ORDER BY count DESC) AS INTEGER) AS rank FROM c)
SELECT family, count, rank, poisonous_rate,
       CAST(row_number() OVER (ORDER BY count, family) AS INTEGER) AS order_index
FROM r WHERE rank <= 10"""

CLASS_SHARE_SQL = """
SELECT class, CAST(count(*) AS BIGINT) AS count,
       100.0 * count(*) / sum(count(*)) OVER () AS percentage,
       printf('%.1f%%', round_even(100.0 * count(*) / sum(count(*)) OVER (), 1)) AS label
FROM fungi GROUP BY class"""

HEAD_ROWS_SQL = "SELECT * FROM fungi ORDER BY specimen_id LIMIT 6"

UNNEST_LIST_SQL = """
WITH p AS (
  SELECT specimen_id, class,
    CASE WHEN cap_shape IS NULL THEN [NULL::VARCHAR]
         WHEN replace(replace(cap_shape, '[', ''), ']', '') = '' THEN []::VARCHAR[]
         ELSE string_split(replace(replace(cap_shape, '[', ''), ']', ''), ', ') END AS l
  FROM fungi),
t AS (SELECT specimen_id, class,
        CASE WHEN len(l) > 0 AND l[len(l)] = '' THEN l[1:len(l) - 1] ELSE l END AS l FROM p)
SELECT specimen_id, CAST(generate_subscripts(l, 1) AS INTEGER) AS position, unnest(l) AS cap_shape, class
FROM t"""

MULTIVALUE_COUNTS_SQL = f"""
WITH u AS ({UNNEST_LIST_SQL})
SELECT cap_shape, class, CAST(count(*) AS BIGINT) AS count FROM u GROUP BY cap_shape, class"""

COLUMN_CARDINALITY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END)"
    f" AS BIGINT) AS n_distinct FROM fungi" for c in STUDY_COLUMNS)
