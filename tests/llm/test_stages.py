from collections import Counter

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from quillstat.llm import stages
from quillstat.llm.near_duplicates import near_duplicates


def test_steps_keep_columns_and_clean_documents(spark, documents, data_root):
    folder = f"{data_root}/sf0.001"
    docs = documents
    for step in (stages.readable_language, stages.distinct_texts, stages.free_of_benchmarks,
                 stages.without_secrets):
        after = step(spark, docs, folder)
        assert after.columns == docs.columns
        assert 0.5 * docs.count() < after.count() <= docs.count()
        docs = after
    assert docs.where(F.col("text").isNull() | (F.trim("text") == "")).count() == 0
    assert stages.mixed_sources(spark, docs, folder).count() > 0


def test_only_long_shared_runs_make_duplicates(spark):
    words = [f"w{i}" for i in range(200)]
    # Every 20th word differs: 82 % of all word pairs are shared, but only 59 % of all runs of five.
    edited = [f"x{i}" if i % 20 == 10 else w for i, w in enumerate(words)]
    copied = words[:-1] + ["end"]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(edited)), (3, " ".join(copied)),
                                  (4, "one two three"), (5, "one two four"), (6, "one two three")],
                                 "doc_id long, text string")
    assert {r["doc_id"] for r in near_duplicates(docs).where("kept").collect()} == {1, 4, 5}
    assert {r["doc_id"] for r in stages.distinct_texts(spark, docs, "").collect()} == {1, 2, 4, 5}


@pytest.fixture(scope="module")
def odd_corpus(spark, data_root, tmp_path_factory):
    """A folder with documents whose ids are null, shared or repeated."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").where("lang = 'en' AND n_chars BETWEEN 400 AND 4000")
    docs = docs.withColumn("doc_id", F.when(F.col("doc_id") % 4 == 0, None).when(
        F.col("doc_id") % 4 == 1, 1).otherwise(F.col("doc_id")))
    docs.union(docs.limit(9)).write.parquet(f"{folder}/documents.parquet")
    spark.read.parquet(f"{data_root}/sf0.001/benchmark.parquet").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_every_row_is_accounted_for(spark, odd_corpus):
    docs = spark.read.parquet(f"{odd_corpus}/documents.parquet")
    texts = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, odd_corpus).cache()
        texts[name] = Counter((r["doc_id"], r["text"]) for r in docs.select("doc_id", "text").collect())
    start = Counter((r["doc_id"], r["text"]) for r in spark.read.parquet(f"{odd_corpus}/documents.parquet").collect())
    assert texts["language"] == start and max(start.values()) > 1
    # Repeated rows shrink to one; an id shared by different texts costs none of them.
    assert max(texts["near_duplicates"].values()) == 1
    assert len({t for _, t in texts["near_duplicates"]}) > 0.7 * len({t for _, t in start})
    assert None in {i for i, _ in texts["secrets"]}
    mixed = corpus_pipeline.run(spark, odd_corpus)
    copies = Counter((r["doc_id"], r["text"]) for r in mixed.collect())
    assert set(copies) <= set(texts["secrets"]) and max(copies.values()) <= 2
    assert {i for i, _ in copies} >= {None, 1}
    words = lambda rows: sum(n * len((t or "").split()) for (_, t), n in rows.items())
    assert 1.3 * words(texts["secrets"]) < words(copies) < 1.6 * words(texts["secrets"])
