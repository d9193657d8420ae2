"""CSV readers: inferred or declared schemas, NA handling, delimited headers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Holiday calendar columns with their types; transferred is spelled True / False.
HOLIDAY_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("type", T.StringType()),
    T.StructField("locale", T.StringType()),
    T.StructField("locale_name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("transferred", T.BooleanType()),
])


def _reader(spark: SparkSession, sep: str = ","):
    return (spark.read.option("header", True).option("sep", sep)
            .option("quote", '"').option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False))


def read_headed_csv(spark: SparkSession, path: str, null_value: str = "NA",
                    casts: dict[str, str] | None = None) -> DataFrame:
    """Headed CSV with inferred types; ``null_value`` marks missing values.

    A quoted empty field stays empty text.  ``casts`` widens inferred types
    where the caller knows better (for example ids that must be bigint).
    """
    df = (_reader(spark).option("inferSchema", True).option("nullValue", null_value)
          .option("emptyValue", "").csv(path))
    for name, dtype in (casts or {}).items():
        df = df.withColumn(name, F.col(name).cast(dtype))
    return df


def read_holiday_csv(spark: SparkSession, path: str) -> DataFrame:
    """Event calendar CSV (ISO dates, True/False flags) read with its declared schema."""
    return (_reader(spark).schema(HOLIDAY_SCHEMA).option("dateFormat", "yyyy-MM-dd")
            .option("emptyValue", "").csv(path))


def read_delimited_csv(spark: SparkSession, path: str, sep: str = ";",
                       casts: dict[str, str] | None = None) -> DataFrame:
    """Delimited text with a header whose hyphens become underscores.

    Types are inferred; an empty field is missing.  ``casts`` fixes types
    the inference cannot know.
    """
    df = _reader(spark, sep).option("inferSchema", True).csv(path)
    df = df.toDF(*[c.replace("-", "_") for c in df.columns])
    for name, dtype in (casts or {}).items():
        df = df.withColumn(name, F.col(name).cast(dtype))
    return df
