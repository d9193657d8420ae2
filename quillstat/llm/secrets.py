"""Find credentials in texts with a trigram inverted index.

Every rule is a regular expression.  From each one the trigrams that a
matching text must contain are derived as a Boolean query.  The index lists,
for each trigram that any query names, the documents holding it; intersecting
these postings leaves few candidates, whose texts are then matched with the
expression itself.  Rules without mandatory trigrams scan every text.

All work on rows is done by built-in column functions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quillstat.llm.trigrams import trigram_query
from quillstat.session import materialize
from quillstat.sources.tables import read_table


class Rule(NamedTuple):
    """A kind of secret: matches count if the value group has ``min_length`` characters."""

    kind: str
    pattern: str
    value_group: int
    min_length: int


RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                   r"""([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    # A run of at least 16 digits; shorter runs can't hold one, so they needn't be listed first.
    Rule("hex", r"[0-9a-f]{16,}", 0, 16),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]+", 0, 40),
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----", 0, 1),
)
BASE_KINDS = ("assign", "access", "hex")

_SPAN = "struct<start:int,rank:int,finish:int,kind:string>"


def _spans(text: Column, rule: Rule, rank: int) -> Column:
    """Character spans of a rule's matches: the text between matches gives their places."""
    pattern = F.lit(rule.pattern)
    found = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("before"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("whole"),
        F.regexp_extract_all(text, pattern, F.lit(rule.value_group)).alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPAN}>").alias("spans"))

    def step(state: Column, match: Column) -> Column:
        begin = state["at"] + F.char_length(match["before"])
        end = begin + F.coalesce(F.char_length(match["whole"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), end.alias("finish"),
                        F.lit(rule.kind).alias("kind"))
        enough = F.char_length(match["value"]) >= rule.min_length
        return F.struct(end.alias("at"), F.when(enough, F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).alias("spans"))

    return F.when(text.rlike(rule.pattern), F.aggregate(found, start, step, lambda s: s["spans"])
                  ).otherwise(F.array().cast(f"array<{_SPAN}>"))


def trigram_postings(texts: DataFrame, trigrams: list[str]) -> DataFrame:
    """Inverted index of the named trigrams: one row for each trigram and document that holds it."""
    lowered = texts.select("row_key", F.lower("text").alias("low"))
    present = F.array_compact(F.array(*[F.when(F.contains("low", F.lit(t)), F.lit(t)) for t in trigrams]))
    return lowered.select(F.explode(present).alias("trigram"), "row_key")


def candidate_documents(postings: DataFrame, queries: dict[str, list[frozenset[str]]]) -> DataFrame:
    """Documents whose postings satisfy at least one alternative of each kind's query."""
    uses: dict[str, list[tuple[int, int, str]]] = {}
    number = 0
    for kind, alternatives in queries.items():
        for trigrams in alternatives:
            for t in trigrams:
                uses.setdefault(t, []).append((number, len(trigrams), kind))
            number += 1
    lookup = F.create_map(*[x for t, wanted in uses.items() for x in (
        F.lit(t), F.array(*[F.struct(F.lit(n).alias("query"), F.lit(size).alias("size"),
                                     F.lit(kind).alias("kind")) for n, size, kind in wanted]))])
    return (postings.select("row_key", "trigram", F.explode(lookup[F.col("trigram")]).alias("q"))
            .groupBy("row_key", "q").agg(F.count_distinct("trigram").alias("present"))
            .where("present = q.size")
            .groupBy("row_key").agg(F.collect_set("q.kind").alias("kinds")))


def _row_key(docs: DataFrame) -> Column:
    """Tells rows apart by id and text, so that null and repeated ids do no harm."""
    return F.xxhash64(docs["doc_id"], F.coalesce(docs["text"], F.lit("")))


def _keyed_secrets(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``doc_id``, ``row_key`` and the sorted ``secrets`` of every row."""
    texts = docs.select("doc_id", _row_key(docs).alias("row_key"), F.coalesce("text", F.lit("")).alias("text"))
    none = F.array().cast(f"array<{_SPAN}>")
    queries = {r.kind: trigram_query(r.pattern) for r in rules}
    indexed = {kind: query for kind, query in queries.items() if query}
    scanned = texts.select("doc_id", "row_key", F.concat(none, *[
        _spans(F.col("text"), r, i) for i, r in enumerate(rules) if r.kind not in indexed]).alias("scanned"))
    if not indexed:
        return scanned.select("doc_id", "row_key", F.array_sort("scanned").alias("secrets"))
    postings = materialize(
        trigram_postings(texts, sorted({t for q in indexed.values() for s in q for t in s})), "postings")
    candidates = materialize(candidate_documents(postings, indexed), "secret-candidates")
    verified = texts.join(candidates, "row_key").select("row_key", F.concat(*[
        F.when(F.array_contains("kinds", r.kind), _spans(F.col("text"), r, i)).otherwise(none)
        for i, r in enumerate(rules) if r.kind in indexed]).alias("verified"))
    matched = materialize(verified.where(F.size("verified") > 0), "secret-matches").dropDuplicates(["row_key"])
    return scanned.join(matched, "row_key", "left").select(
        "doc_id", "row_key", F.array_sort(F.concat("scanned", F.coalesce("verified", none))).alias("secrets"))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """All secrets of every document, as spans of characters.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    one row per input row: ``doc_id`` and ``secrets``, an array of (start, rank,
    finish, kind) sorted by start and then by the order of the rules.  Matches
    of one rule never overlap, matches of different rules may.  Null and empty
    texts have none, and an empty table gives an empty result.
    """
    return _keyed_secrets(docs, rules).select("doc_id", "secrets")


def redact_secrets(docs: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """Put ``mark`` in the place of every secret in ``text``; all rows and columns stay.

    Overlapping secrets get one mark.  ``n_chars``, where present, follows the
    new text.  Documents without secrets are unchanged, null texts stay null.
    """
    found = materialize(_keyed_secrets(docs, RULES).where(F.size("secrets") > 0), "secrets-found").dropDuplicates(
        ["row_key"]).select(F.col("row_key").alias("_secret_row"), F.col("secrets").alias("_secrets"))
    text = F.col("text")
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        return F.when(span["start"] < state["at"], F.struct(
            F.greatest(state["at"], span["finish"]).alias("at"), state["out"].alias("out"))
        ).otherwise(F.struct(span["finish"].alias("at"),
                             F.concat(state["out"], gap, F.lit(mark)).alias("out")))

    clean = F.aggregate("_secrets", start, step, lambda s: F.concat(
        s["out"], F.substring(text, s["at"] + 1, F.char_length(text))))
    joined = docs.join(found, _row_key(docs) == F.col("_secret_row"), "left").withColumn(
        "text", F.when(F.col("_secrets").isNull() | text.isNull(), text).otherwise(clean))
    if "n_chars" in docs.columns:
        joined = joined.withColumn("n_chars", F.when(
            F.col("_secrets").isNull(), F.col("n_chars")).otherwise(F.char_length("text").cast("long")))
    return joined.select(*docs.columns)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = find_secrets(read_table(spark, folder, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["finish"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *[count(kind) for kind in BASE_KINDS],
                        F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))
