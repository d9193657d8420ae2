"""Single steps of a corpus pipeline: each takes documents and returns documents.

Ids may be null or shared, columns besides ``doc_id``, ``text``, ``lang`` and
``source`` are passed on, and an empty table gives an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillstat.llm.decontaminate import find_passages
from quillstat.llm.language import identify_languages, learn_languages
from quillstat.llm.mixing import mixed_documents
from quillstat.llm.near_duplicates import near_duplicates
from quillstat.llm.secrets import redact_secrets
from quillstat.session import materialize
from quillstat.sources.tables import read_table

#: Texts on one subject share many pairs of words, but few longer runs.
SHINGLE_WORDS = 5


def _numbered(docs: DataFrame) -> DataFrame:
    """Documents with a number of their own in ``_row``, written so that the numbers stay.

    That is a copy of all texts, so it is packed more tightly than other tables.
    """
    return materialize(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered", compression="zstd")


def _by_row(numbered: DataFrame) -> DataFrame:
    """The same documents with their numbers as ids, so that null and shared ids do no harm."""
    return numbered.withColumn("doc_id", F.col("_row"))


def _without(numbered: DataFrame, dropped: DataFrame) -> DataFrame:
    """Documents other than the rows whose numbers are listed in ``dropped``."""
    listed = materialize(dropped.select(F.col("doc_id").alias("_dropped")), "dropped")
    return numbered.join(listed, F.col("_row") == F.col("_dropped"), "left_anti").drop("_row")


def readable_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters or in no language that the corpus labels.

    Null and empty texts go.  Each row is judged by its own text, so repeated rows
    share a verdict and an id that other rows carry too makes no difference.
    """
    numbered = _numbered(docs)
    rows = _by_row(numbered)
    return _without(numbered, identify_languages(rows, learn_languages(rows)).where("rejected"))


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that is alike in runs of five words.

    The smallest doc_id of a group stays; rows without an id come last.  Of repeated
    rows one stays.  Null, empty and blank texts are alike with nothing and all stay.
    """
    numbered = _numbered(docs)
    found = near_duplicates(_by_row(numbered), SHINGLE_WORDS).select(F.col("doc_id").alias("_row"), "component_id")
    ids = numbered.select("_row", F.struct(
        F.col("doc_id").isNull().alias("without"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text"),
        F.col("_row").alias("row")).alias("place"))
    members = materialize(found.join(ids, "_row"), "members")
    # Written first, so that the join can split a group with very many members.
    first = materialize(members.groupBy("component_id").agg(
        F.min("place").alias("first"), F.count("*").alias("size")).where("size > 1"), "first-members")
    return _without(numbered, members.join(first, "component_id").where("_row <> first.row").select(
        F.col("_row").alias("doc_id")))


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item; null and empty texts hold none and stay."""
    numbered = _numbered(docs)
    found = find_passages(_by_row(numbered), read_table(spark, folder, "benchmark"))
    return _without(numbered, found.where(F.size("starts") > 0))


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in the texts by a mark; every row stays."""
    return redact_secrets(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights.

    Rows that share id, source and text are taken equally often.
    """
    return mixed_documents(docs)
