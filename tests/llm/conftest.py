import re

import pytest
from pyspark.sql import functions as F

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="session")
def documents(spark, data_root):
    """The smallest documents, plus nulls, repeated rows and columns that clash with internal names."""
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    last = docs.agg(F.max("doc_id")).first()[0]
    odd = spark.createDataFrame(
        [(last + 1, None, None, None), (last + 2, "", "en", "a"), (last + 3, " \n\t", "en", "a"),
         (last + 4, "one", "en", None), (last + 5, "ONE", "en", None), (None, "no id at all", "en", "a"),
         (last + 6, "same words here again", "en", "a"), (last + 6, "same words here again", "en", "a"),
         (last + 7, "long " * 60_000 + "end", "en", "a")], "doc_id long, text string, lang string, source string")
    both = docs.unionByName(odd, allowMissingColumns=True)
    for name in ("root", "unit", "size", "secrets", "copies", "n", "score", "kept"):
        both = both.withColumn(name, F.lit("extra"))
    return both.cache()


@pytest.fixture(scope="session")
def rows(documents):
    return documents.select("doc_id", "text", "source", "lang").collect()
