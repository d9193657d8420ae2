"""The passenger study: counts, survival rates, age bands, histogram, fare boxes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillstat.functions.labels import count_rate_label, cut_bands, label_of, percent_label, recode
from quillstat.operators import distribution as dist
from quillstat.operators import logistic, profile
from quillstat.operators import summaries as summ
from quillstat.sources import read_table

AGE_BREAKS = [0, 12, 18, 35, 60, 100]
# Embarkation ports in their level order, with display names.
PORT_LEVELS = ["C", "Q", "S"]
PORT_NAMES = {"C": "Cherbourg", "Q": "Queenstown", "S": "Southampton"}
SEX_LEVELS = ["female", "male"]
# Display labels of the codebook, given to the levels of a column by position.
CODEBOOK_LABELS = {
    "pclass": ["一等艙", "二等艙", "三等艙"],
    "sex": ["女性", "男性"],
    "survived": ["未存活", "存活"],
}
CATEGORY_CODEBOOK_SQL = """
WITH v AS (
  SELECT 'pclass' AS column_name, pclass AS number, CAST(pclass AS VARCHAR) AS value FROM passenger_manifest
  UNION ALL SELECT 'sex', NULL, sex FROM passenger_manifest
  UNION ALL SELECT 'survived', survived, CAST(survived AS VARCHAR) FROM passenger_manifest),
c AS (SELECT column_name, value, count(*) AS n,
        CAST(row_number() OVER (PARTITION BY column_name ORDER BY number, value) AS INTEGER) AS level
      FROM v WHERE value IS NOT NULL GROUP BY column_name, number, value)
SELECT column_name, level, value, CASE column_name
    WHEN 'pclass' THEN ['一等艙', '二等艙', '三等艙'][level]
    WHEN 'sex' THEN ['女性', '男性'][level] ELSE ['未存活', '存活'][level] END AS label, n
FROM c"""


def _passengers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "passenger_manifest")


def category_codebook(spark: SparkSession, folder: str) -> DataFrame:
    """Number, label and count of every class, sex and outcome, levels in value order."""
    return profile.level_codebook(_passengers(spark, folder), CODEBOOK_LABELS)


def class_sex_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Passengers per travel class and sex."""
    return summ.group_counts(_passengers(spark, folder), ["pclass", "sex"])


def embarked_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Passengers per port, ports recoded to ordered levels (other text: null level)."""
    p = _passengers(spark, folder).filter(F.col("embarked").isNotNull())
    p = p.withColumn("port_order", recode(F.col("embarked"), PORT_LEVELS))
    counts = summ.group_counts(p, ["port_order"])
    names = {i + 1: PORT_NAMES[c] for i, c in enumerate(PORT_LEVELS)}
    return counts.select("port_order", label_of(F.col("port_order"), names).alias("port_label"), "n")


def sex_survival_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Passengers, survivors and survival percentage per sex."""
    rates = summ.outcome_rate(_passengers(spark, folder), ["sex"], "survived")
    return rates.select("sex", recode(F.col("sex"), SEX_LEVELS).alias("sex_order"),
                        "total", "survived", "survival_rate",
                        percent_label(F.col("survival_rate")).alias("rate_label"))


def class_survival_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Passengers, survivors and survival percentage per travel class."""
    rates = summ.outcome_rate(_passengers(spark, folder), ["pclass"], "survived")
    return rates.select("pclass", "total", "survived", "survival_rate",
                        count_rate_label(F.col("total"), F.col("survival_rate"))
                        .alias("count_label"))


def age_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Age band per passenger from left-closed breaks 0, 12, 18, 35, 60, 100."""
    return _passengers(spark, folder).select(
        "passenger_id", "age", cut_bands(F.col("age"), AGE_BREAKS).alias("band"))


def banded_survival_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Survival percentage per age band and sex, passengers without a band left out."""
    p = _passengers(spark, folder).withColumn("band", cut_bands(F.col("age"), AGE_BREAKS))
    rates = summ.outcome_rate(p.filter(F.col("band").isNotNull()), ["band", "sex"], "survived")
    return rates.select("band", "sex", "total", "survived", "survival_rate",
                        percent_label(F.col("survival_rate")).alias("rate_label"))


def survival_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Effects of sex, class, age band and fare on the odds of survival, each with the others held fixed."""
    band = cut_bands(F.col("age"), AGE_BREAKS)
    known = _passengers(spark, folder).withColumn("band", band).filter(
        F.col("survived").isin(0, 1) & F.col("sex").isin(*SEX_LEVELS) & F.col("pclass").isin(1, 2, 3)
        & F.col("band").isNotNull() & F.col("fare").isNotNull())
    terms = {"intercept": F.lit(1), "female": F.col("sex") == "female",
             **{f"class_{c}": F.col("pclass") == c for c in (2, 3)},
             **{f"band_{b}": F.col("band") == b for b in (1, 2, 4, 5)}, "fare_100": F.col("fare") / 100}
    return logistic.separate_effects(known, "survived", terms)


def age_histogram(spark: SparkSession, folder: str, bins: int = 20) -> DataFrame:
    """Counts of ages in equal-width bins, missing ages dropped, empty bins kept."""
    return dist.histogram(_passengers(spark, folder), "age", bins)


def fare_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot statistics of fares for survivors and non-survivors."""
    return dist.box_stats(_passengers(spark, folder), ["survived"], "fare")


def fare_box_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Passengers whose fare lies outside their group's whiskers."""
    p = _passengers(spark, folder)
    stats = dist.box_stats(p, ["survived"], "fare")
    return dist.box_outliers(p.select("passenger_id", "survived", "fare"), stats,
                             ["survived"], "fare").select("passenger_id", "survived", "fare")


def passenger_column_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per-column summary: quartiles, mean and missing count, or text kind."""
    return profile.column_summary(_passengers(spark, folder))


def passenger_report(spark: SparkSession, folder: str) -> DataFrame:
    """The passenger study as one long table of (section, key, measure, value)."""
    def long(df, section, key_expr, measures):
        return df.select(
            F.lit(section).alias("section"), key_expr.alias("key"),
            F.explode(F.array(*[F.struct(F.lit(m).alias("measure"),
                                         F.col(m).cast("double").alias("value"))
                                for m in measures])).alias("mv")).select(
            "section", "key", "mv.measure", "mv.value")

    parts = [
        long(passenger_column_summary(spark, folder), "summary", F.col("column_name"),
             ["n_missing", "min", "q1", "median", "mean", "q3", "max"]),
        long(class_sex_counts(spark, folder), "class_sex_counts",
             F.concat_ws("/", F.col("pclass").cast("string"), F.coalesce("sex", F.lit("NA"))),
             ["n"]),
        long(sex_survival_rate(spark, folder), "sex_survival",
             F.coalesce("sex", F.lit("NA")), ["total", "survived", "survival_rate"]),
        long(class_survival_rate(spark, folder), "class_survival",
             F.col("pclass").cast("string"), ["total", "survived", "survival_rate"]),
        long(banded_survival_rate(spark, folder), "band_survival",
             F.concat_ws("/", F.col("band").cast("string"), F.coalesce("sex", F.lit("NA"))),
             ["total", "survived", "survival_rate"]),
        long(age_histogram(spark, folder), "age_histogram", F.col("bin").cast("string"),
             ["lower", "upper", "n"]),
        long(fare_box_stats(spark, folder), "fare_box", F.col("survived").cast("string"),
             ["n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "n_outliers"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


CLASS_SEX_COUNTS_SQL = """
SELECT pclass, sex, CAST(count(*) AS BIGINT) AS n FROM passenger_manifest GROUP BY pclass, sex"""

SEX_SURVIVAL_RATE_SQL = """
SELECT sex, CAST(CASE sex WHEN 'female' THEN 1 WHEN 'male' THEN 2 END AS INTEGER) AS sex_order,
       CAST(count(*) AS BIGINT) AS total, CAST(sum(survived) AS BIGINT) AS survived,
       100.0 * sum(survived) / count(*) AS survival_rate,
       printf('%.1f%%', round_even(100.0 * sum(survived) / count(*), 1)) AS rate_label
FROM passenger_manifest GROUP BY sex"""

CLASS_SURVIVAL_RATE_SQL = """
SELECT pclass, CAST(count(*) AS BIGINT) AS total, CAST(sum(survived) AS BIGINT) AS survived,
       100.0 * sum(survived) / count(*) AS survival_rate,
       printf('%d (%.1f%%)', count(*), round_even(100.0 * sum(survived) / count(*), 1)) AS count_label
FROM passenger_manifest GROUP BY pclass"""

AGE_BANDS_SQL = """
SELECT passenger_id, age, CAST(CASE WHEN age >= 0 AND age < 12 THEN 1 WHEN age >= 12 AND age < 18 THEN 2
  WHEN age >= 18 AND age < 35 THEN 3 WHEN age >= 35 AND age < 60 THEN 4
  WHEN age >= 60 AND age < 100 THEN 5 END AS INTEGER) AS band
FROM passenger_manifest"""

BANDED_SURVIVAL_RATE_SQL = f"""
WITH b AS ({AGE_BANDS_SQL.replace('SELECT passenger_id, age,', 'SELECT sex, survived,')})
SELECT band, sex, CAST(count(*) AS BIGINT) AS total, CAST(sum(survived) AS BIGINT) AS survived,
       100.0 * sum(survived) / count(*) AS survival_rate,
       printf('%.1f%%', round_even(100.0 * sum(survived) / count(*), 1)) AS rate_label
FROM b WHERE band IS NOT NULL GROUP BY band, sex"""

EMBARKED_COUNTS_SQL = """
SELECT CAST(CASE embarked WHEN 'C' THEN 1 WHEN 'Q' THEN 2 WHEN 'S' THEN 3 END AS INTEGER) AS port_order,
       CASE embarked WHEN 'C' THEN 'Cherbourg' WHEN 'Q' THEN 'Queenstown' WHEN 'S' THEN 'Southampton' END
         AS port_label,
       CAST(count(*) AS BIGINT) AS n
FROM passenger_manifest WHERE embarked IS NOT NULL GROUP BY 1, 2"""

FARE_BOX_CTES = """v AS (SELECT survived, fare FROM passenger_manifest WHERE fare IS NOT NULL),
q AS (SELECT survived, CAST(count(*) AS BIGINT) AS n, quantile_cont(fare, 0.25) AS q1,
             quantile_cont(fare, 0.5) AS median, quantile_cont(fare, 0.75) AS q3
      FROM v GROUP BY survived),
w AS (SELECT q.*, least(q1, (SELECT min(fare) FROM v WHERE v.survived = q.survived
                     AND fare >= q1 - 1.5 * (q3 - q1))) AS lower_whisker,
                  greatest(q3, (SELECT max(fare) FROM v WHERE v.survived = q.survived
                     AND fare <= q3 + 1.5 * (q3 - q1))) AS upper_whisker FROM q)"""

FARE_BOX_STATS_SQL = f"""WITH {FARE_BOX_CTES}
SELECT w.*, (SELECT CAST(count(*) AS BIGINT) FROM v WHERE v.survived = w.survived
             AND (fare < lower_whisker OR fare > upper_whisker)) AS n_outliers FROM w"""

FARE_BOX_OUTLIERS_SQL = f"""WITH {FARE_BOX_CTES}
SELECT p.passenger_id, p.survived, p.fare FROM passenger_manifest p JOIN w USING (survived)
WHERE p.fare < w.lower_whisker OR p.fare > w.upper_whisker"""

AGE_HISTOGRAM_SQL = """
WITH v AS (SELECT CAST(age AS DOUBLE) AS v FROM passenger_manifest WHERE age IS NOT NULL),
r AS (SELECT min(v) AS mn, max(v) AS mx, (max(v) - min(v)) / 19.0 AS w FROM v),
r2 AS (SELECT *, CASE WHEN w > 0 THEN (2 * floor((mn / (w / 2) - 1) / 2) + 1) * (w / 2)
                 ELSE mn END AS lower0 FROM r),
r3 AS (SELECT *, CASE WHEN w > 0 THEN greatest(1, CAST(ceil((mx - lower0) / w) AS INTEGER))
                 ELSE 1 END AS nb FROM r2),
b AS (SELECT CASE WHEN w > 0 THEN least(nb, greatest(1, CAST(ceil((v - lower0) / w) AS INTEGER)))
                ELSE 1 END AS bin FROM v, r3),
c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin),
s AS (SELECT unnest(range(1, nb + 1)) AS bin, lower0, w FROM r3)
SELECT CAST(s.bin AS INTEGER) AS bin, s.lower0 + (s.bin - 1) * s.w AS lower,
       s.lower0 + s.bin * s.w AS upper, CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM s LEFT JOIN c USING (bin)"""

# Passenger table columns in table order, with whether each is numeric.
PASSENGER_COLUMNS = [
    ("passenger_id", True), ("survived", True), ("pclass", True), ("name", False),
    ("sex", False), ("age", True), ("sibsp", True), ("parch", True), ("ticket", False),
    ("fare", True), ("cabin", False), ("embarked", False),
]


def _summary_sql(position: int, name: str, numeric: bool) -> str:
    if numeric:
        stats = (f"CAST(min({name}) AS DOUBLE), quantile_cont({name}, 0.25), "
                 f"quantile_cont({name}, 0.5), avg({name}), quantile_cont({name}, 0.75), "
                 f"CAST(max({name}) AS DOUBLE)")
    else:
        stats = ", ".join(["CAST(NULL AS DOUBLE)"] * 6)
    kind = "numeric" if numeric else "text"
    return (f"SELECT {position} AS position, '{name}' AS column_name, '{kind}' AS kind, "
            f"CAST(count(*) AS BIGINT) AS n, CAST(count(*) - count({name}) AS BIGINT) AS n_missing, "
            f"{stats} FROM passenger_manifest")


PASSENGER_COLUMN_SUMMARY_SQL = "\nUNION ALL\n".join(
    _summary_sql(i + 1, name, numeric) for i, (name, numeric) in enumerate(PASSENGER_COLUMNS))
