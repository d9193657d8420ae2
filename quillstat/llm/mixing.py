"""Mix sources to target weights by pivotal dependent rounding.

Each source has a target of words.  Its documents are all taken the same whole
number of times plus a fractional copy, and the fractions are rounded in
pairs: words move at random from one document to the other until one fraction
is zero or one, and the other document meets the next one.  Expected copies
stay as they were and the source's words are kept in every step, so only the
last document of a source decides how far the mix is from the target.

Documents meet in groups of about ``GROUP`` members, and what remains of each
group goes on to the next level of a tree.  All work is done by built-in
column functions; random numbers are hashes of ids, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quillstat.session import materialize
from quillstat.sources.tables import read_table

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MAX_COPIES = 2
GROUP = 64
SPACES = "\x20\x09\x0A\x0B\x0C\x0D"



def word_count(text: Column) -> Column:
    """Number of runs of characters other than blanks and line ends; null has none."""
    inner = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(inner == "", 0).otherwise(F.size(F.split(inner, f"[{SPACES}]+"))).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                   max_copies: float = MAX_COPIES) -> DataFrame:
    """Target words of each source, one row per source.

    Sources in code-point order, null last, take the weights in turn and divide
    ``share`` times all words.  A source that would get more than ``max_copies``
    times its own words stops there, and the rest is divided again.  That ends
    where every target is the smaller of its cap and one common level times its
    weight; the level is read off running sums over the sources ordered by the
    level at which each one is full.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
    # One row per source, so these windows order a summary and not the documents.
    order = Window.orderBy(F.col("source").asc_nulls_last())
    number = F.row_number().over(order)
    ranked = totals.withColumn("source_no", number).withColumn(
        "weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                               ((F.col("source_no") - 1) % len(weights) + 1).cast("int"))
    ).withColumn("cap", F.col("source_size") * float(max_copies)).withColumn(
        "full_at", F.col("cap") / F.col("weight"))
    by_level = Window.orderBy("full_at", "source_no")
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) * share
              - F.sum("cap").over(by_level) + F.col("cap"))
             / F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing)))
    open_level = F.max(F.when(F.col("level") < F.col("full_at"), F.col("level"))).over(everything)
    return ranked.withColumn("level", level).withColumn("common", open_level).select(
        "source", "source_no", "source_size", "docs",
        F.coalesce(F.least("cap", F.col("common") * F.col("weight")), "cap").alias("target"))


_ITEM = "struct<u:double,doc_id:bigint,size:bigint,part:double>"


def _with_part(item: Column, part: Column) -> Column:
    return F.struct(item["u"].alias("u"), item["doc_id"].alias("doc_id"), item["size"].alias("size"),
                    part.cast("double").alias("part"))


def _state(rest: Column, done: Column, finished: Column) -> Column:
    return F.struct(rest.alias("rest"), F.concat(done, F.array(finished)).alias("done"))


def _meet(state: Column, other: Column) -> Column:
    """Let the open document of a group meet the next one; one of them leaves with 0 or 1 copies."""
    rest, done = state["rest"], state["done"]
    mine, theirs = rest["part"] * rest["size"], other["part"] * other["size"]
    words = mine + theirs
    to_rest = F.least(rest["size"] - mine, theirs)
    to_other = F.least(other["size"] - theirs, mine)
    draw = F.pmod(F.xxhash64(rest["doc_id"], other["doc_id"]), F.lit(1 << 30)) / float(1 << 30)
    zero, one = F.lit(0.0), F.lit(1.0)

    def give(getter: Column, giver: Column) -> Column:
        return F.when(words >= getter["size"], _state(
            _with_part(giver, (words - getter["size"]) / giver["size"]), done, _with_part(getter, one))
        ).otherwise(_state(_with_part(getter, words / getter["size"]), done, _with_part(giver, zero)))

    whole = (rest["part"] <= 0) | (rest["part"] >= 1)
    return F.when(whole, _state(other, done, rest)).when(
        draw * (to_rest + to_other) < to_other, give(rest, other)).otherwise(give(other, rest))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                max_copies: int = MAX_COPIES) -> DataFrame:
    """How often each document is taken so that every source meets its target.

    ``docs`` needs ``doc_id``, ``source`` and ``text``; other columns are
    ignored.  Returns one row per input row: ``doc_id``, ``size`` (words),
    ``source_size``, ``target``, ``copies`` (0 to ``max_copies``) and ``taken``
    (words times copies).  Null and empty texts have no words and are taken
    once where their source is taken at all; a null source is a source of its
    own.  An empty table gives an empty result.
    """
    return _mix_sizes(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source",
                                  word_count(F.col("text")).alias("size")), weights, share, max_copies)


def _mix_sizes(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
               max_copies: int = MAX_COPIES) -> DataFrame:
    """Plan the mix from ``doc_id``, ``source`` and ``size`` of each document."""
    sizes = materialize(sizes, "sizes")
    targets = materialize(source_targets(sizes, weights, share, max_copies), "targets")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    planned = (sizes.withColumnRenamed("source", "_source")
               .join(targets, F.col("_source").eqNullSafe(F.col("source")))
               .withColumn("rate", F.least(rate, F.lit(float(max_copies))))
               .withColumn("base", F.floor("rate").cast("long"))
               .withColumn("part", F.col("rate") - F.col("base")))
    open_part = (F.col("size") > 0) & (F.col("part") > 0)
    shared = ["source_no", "source_size", "target", "base"]
    drawn = F.pmod(F.xxhash64("doc_id", F.lit("order")), F.lit(1 << 30)) / float(1 << 30)
    waiting = planned.where(open_part).select(
        *shared, F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("docs") / GROUP)).alias("place"),
        F.struct(drawn.alias("u"), "doc_id", "size", "part").alias("item"))
    groups = targets.agg(F.max(F.ceil(F.col("docs") / GROUP))).first()[0] or 0
    columns = ["doc_id", "size", "source_size", "target", "copies"]
    settled = [planned.where(~open_part).select(
        *columns[:4], F.when(F.col("size") > 0, F.col("base")).otherwise(
            F.when(F.col("rate") > 0, 1).otherwise(0)).cast("long").alias("copies"))]
    while groups:
        items = F.array_sort(F.collect_list("item"))
        start = F.struct(F.col("items")[0].alias("rest"), F.array().cast(f"array<{_ITEM}>").alias("done"))
        level = materialize(
            waiting.groupBy(*shared, "place").agg(items.alias("items")).select(
                *shared, "place", F.aggregate(F.slice("items", F.lit(2), F.size("items")), start, _meet)
                .alias("state")), "mix-level")
        settled.append(_settle(level, F.explode("state.done"), shared, columns))
        waiting = level.select(*shared, F.floor(F.col("place") / GROUP).alias("place"),
                               F.col("state.rest").alias("item"))
        groups = 0 if groups == 1 else -(-groups // GROUP)
    # One document per source is left; it is rounded to the nearer side.
    settled.append(_settle(waiting, F.col("item"), shared, columns))
    result = settled[0]
    for part in settled[1:]:
        result = result.unionByName(part)
    return result.withColumn("taken", F.col("size") * F.col("copies"))


def _settle(level: DataFrame, item: Column, shared: list[str], columns: list[str]) -> DataFrame:
    return level.select(*shared, item.alias("d")).select(
        F.col("d.doc_id").alias("doc_id"), F.col("d.size").alias("size"), "source_size", "target",
        (F.col("base") + F.round("d.part").cast("long")).alias("copies")).select(*columns)


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mixed documents themselves: each one as often as it is taken, numbered by ``copy``.

    Rows are told apart by id, source and text, so null and shared ids do no harm.
    Rows that are equal in all three are planned together and taken equally often.
    """
    key = F.xxhash64("doc_id", "source", "text")
    sizes = docs.select(key.alias("doc_id"), "source", word_count(F.col("text")).alias("size"))
    taken = materialize(_mix_sizes(sizes.groupBy("doc_id", "source").agg(F.sum("size").alias("size"))), "mix").where(
        "copies > 0").groupBy(F.col("doc_id").alias("_mix_row")).agg(F.max("copies").alias("_copies"))
    # One row per document has no bound, so it is never sent to every task.
    return (docs.join(taken.hint("merge"), key == F.col("_mix_row"))
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))))
            .select(*[c for c in docs.columns if c != "copy"], "copy"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of all documents: words taken from each one against its source's target."""
    return mix_sources(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies")
