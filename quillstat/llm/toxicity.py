"""Score texts for toxicity after restoring disguised words.

The character model is learned from the words of all texts, the telling words
and their weights from a bounded sample of labelled rows.  A word is telling if its documents differ
between the labels by more than chance would show in any of the words tried.
Every whole text is then scored by the words it holds, restored ones included.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import exp, fsum, log

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillstat.llm.deobfuscate import DISGUISED, SPACED, CharacterModel, restore
from quillstat.llm.language import fold
from quillstat.session import materialize, ship_package
from quillstat.sources.tables import read_table

#: Labelled documents that the classifier is fitted on; they also bound its telling words.
MAX_FIT_ROWS = 20_000
#: First letters shared by forms of one word count as a feature of their own.
STEM = 5
MAX_STORED = 400_000

_WORD = re.compile(r"[^\W\d_]+")
_DRAWN_OUT = re.compile(r"(.)\1\1")


def token_features(token: str, restored) -> set[str]:
    """Words of a lower-case token, their restored forms and the stems of long ones."""
    words = set(_WORD.findall(token))
    if not (token.isalpha() and len(words) == 1 and not _DRAWN_OUT.search(token)):
        words.update(restored(m[0]) for m in DISGUISED.finditer(token))
    words.update({w[:STEM] + "*" for w in words if len(w) > STEM})
    return words


def spaced_features(text: str, restored) -> set[str]:
    """Features of words whose letters are set apart by blanks, read as one word and as several."""
    found = {w for m in SPACED.finditer(text) for w in (restored(m[0]), *restored(m[0], True).split())}
    return found | {w[:STEM] + "*" for w in found if len(w) > STEM}


def text_features(text: str, restored, known: dict[str, tuple[str, ...]] | None = None) -> set[str]:
    """Distinct features of a whole text.

    ``known`` holds the features of tokens read before, so each distinct token is read once.
    """
    low = text.lower()
    tokens = set(low.split())
    known = {} if known is None else known
    if len(known) > MAX_STORED:
        known.clear()
    for token in tokens:
        if token not in known:
            known[token] = tuple(token_features(token, restored))
    words = set().union(*map(known.__getitem__, tokens))
    return words | spaced_features(low, restored)


class TellingWords:
    """Finds the features that a model weighs; each distinct token is read once."""

    def __init__(self, model: "ToxicityModel"):
        self.weights, self.restored = frozenset(model.weights), Restorer(model.characters)
        self.seen: set[str] = set()
        self.telling: dict[str, set[str]] = {}

    def __call__(self, text: str) -> set[str]:
        low = text.lower()
        tokens = set(low.split())
        new = tokens - self.seen
        if len(self.seen) + len(new) > MAX_STORED:
            self.seen, self.telling, new = set(), {}, tokens
        for token in new:
            found = token_features(token, self.restored) & self.weights
            if found:
                self.telling[token] = found
        self.seen |= new
        words = set().union(*(self.telling[t] for t in tokens if t in self.telling))
        return words | (spaced_features(low, self.restored) & self.weights)


class Restorer:
    """Restores disguised words and remembers the latest ones."""

    def __init__(self, model: CharacterModel):
        self.model, self.known = model, {}

    def __call__(self, word: str, breaks: bool = False) -> str:
        found = self.known.get((word, breaks))
        if found is None:
            if len(self.known) >= MAX_STORED:
                self.known.clear()
            found = self.known[word, breaks] = restore(word, self.model, breaks)
        return found


def _count_letters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Letter sequences of all words, each word counted once per text."""
    words: Counter[str] = Counter()

    def counted() -> pa.RecordBatch:
        counts = CharacterModel(words.items()).counts
        words.clear()
        return pa.RecordBatch.from_arrays(
            [pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["letters", "n"])

    for batch in batches:
        for text in batch.column("text"):
            words.update(set(_WORD.findall((text.as_py() or "").lower())))
            if len(words) > MAX_STORED:
                yield counted()
    yield counted()


def learn_characters(texts: DataFrame) -> CharacterModel:
    """Character model of every word in ``text``; only counts of letter sequences are collected."""
    ship_package(texts.sparkSession)
    found = (texts.select("text").mapInArrow(_count_letters, "letters string, n long")
             .groupBy("letters").agg(F.sum("n").alias("n")).toArrow())
    return CharacterModel.from_counts(dict(zip(*(found.column(c).to_pylist() for c in ("letters", "n")))))


def _features(model):
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restored, known = Restorer(model.value), {}
        for batch in batches:
            words = [sorted(text_features(t or "", restored, known)) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic"), pa.array(words, pa.list_(pa.string()))], names=["toxic", "words"])

    return extract


class ToxicityModel:
    """Weights of telling words and the weight of a text without any."""

    def __init__(self, characters: CharacterModel, weights: dict[str, float], base: float):
        self.characters, self.weights, self.base = characters, weights, base

    def score(self, words: set[str]) -> float:
        total = self.base + fsum(self.weights[w] for w in words if w in self.weights)
        return 1 / (1 + exp(-max(-500.0, min(500.0, total))))


def learn_toxicity(labelled: DataFrame, texts: DataFrame | None = None) -> ToxicityModel:
    """Fit on at most ``MAX_FIT_ROWS`` rows of (``doc_id``, ``text``, ``toxic``), chosen by a hash of the id.

    Rows without a label are left out.  Disguised words are restored by the
    words of all ``texts``, or of all rows of ``labelled`` if there are no
    others.  Without both labels, every text gets
    the share of toxic rows.
    """
    spark = labelled.sparkSession
    ship_package(spark)
    # The ids are bounded by the limit, so they can be sent to every task.
    chosen = F.broadcast(labelled.where("toxic IS NOT NULL").select("doc_id")
                         .orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_FIT_ROWS))
    sample = materialize(labelled.where("toxic IS NOT NULL").join(chosen, "doc_id", "left_semi")
                         .select("text", F.col("toxic").cast("int").alias("toxic")), "toxic-sample")
    shape = "toxic int, words array<string>"
    characters = learn_characters(labelled if texts is None else texts)
    words = materialize(
        sample.mapInArrow(_features(spark.sparkContext.broadcast(characters)), shape), "toxic-words")
    size = words.agg(F.count("*").alias("n"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")).first()
    share = min(max(size["toxic"] / max(size["n"], 1), 1e-3), 0.999)
    base = log(share / (1 - share))
    if size["toxic"] in (0, size["n"]):
        return ToxicityModel(characters, {}, base)
    telling = _telling_words(words, size["n"], size["toxic"])
    if not telling:
        return ToxicityModel(characters, {}, base)
    counted = CountVectorizerModel.from_vocabulary(telling, inputCol="words", outputCol="features", minTF=1.0)
    fitted = LogisticRegression(labelCol="toxic", regParam=1e-4, maxIter=50, standardization=False).fit(
        counted.setBinary(True).transform(words).select("toxic", "features"))
    weights = dict(zip(telling, map(float, fitted.coefficients.toArray())))
    return ToxicityModel(characters, weights, float(fitted.intercept))


def _telling_words(words: DataFrame, n: int, toxic: int) -> list[str]:
    """Words whose likelihood ratio between the labels is beyond chance among all words tried."""
    counts = materialize(
        words.select("toxic", F.explode("words").alias("word")).groupBy("word")
        .agg(F.sum("toxic").cast("double").alias("bad"), F.count("*").cast("double").alias("all")), "word-counts")
    tried = max(counts.count(), 2)

    def part(seen, expected):
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)

    share = toxic / n
    good = F.col("all") - F.col("bad")
    rest_bad, rest_good = toxic - F.col("bad"), (n - toxic) - good
    rest = n - F.col("all")
    ratio = 2 * (part(F.col("bad"), F.col("all") * share) + part(good, F.col("all") * (1 - share))
                 + part(rest_bad, rest * share) + part(rest_good, rest * (1 - share)))
    found = counts.select("word", ratio.alias("ratio")).where(F.col("ratio") > 2 * log(tried))
    return [r["word"] for r in found.orderBy(F.desc("ratio"), "word").collect()]


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher for toxic) of every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Null
    and empty texts get the score of a text without telling words; repeated
    rows get equal scores; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        telling = TellingWords(shared.value)
        for batch in batches:
            scores = [shared.value.score(telling(t.as_py() or "")) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        score, "doc_id long, score double")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled folds other than the held-out one."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").select("doc_id", "toxic")
    learned = labels.where(fold(F.col("doc_id"), 5) != 0)
    found = score_toxicity(docs, learn_toxicity(docs.join(learned, "doc_id"), docs))
    return found.select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
                        (F.col("score") >= 0.5).cast("int").alias("predicted"))
