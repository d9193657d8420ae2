"""Exact best inner products with MaxScore pruning.

A query's components are its terms, and each dimension of a shard is a posting
list with the smallest and largest value in it, which bounds what the term can
add to a score.  Terms with the widest bounds are essential and are added up
for every vector of the shard.  The others can't lift a vector by more than
the sum of their bounds, so they are looked up only for vectors that can still
reach the k-th best score found so far.  The shards' winners are merged.

Queries and vectors are dealt into blocks, and a unit of work is one block of
queries with one shard, so no task holds the whole table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quillstat.session import materialize, ship_package
from quillstat.sources.tables import read_table

QUERY_BLOCK, SHARD, MIN_SHARDS = 4096, 8192, 32
#: Vectors scored in full at first to get a threshold, and terms looked up at a time afterwards.
SEED_ROWS, PROBE_TERMS = 64, 8
#: Sums of products below this are exact in doubles.
EXACT = float(1 << 53)

_RESULT = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


def best_in_shard(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                  k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Ids and scores of each query's ``k`` best vectors of one shard, ties to smaller ids."""
    strongest = np.argsort(-np.abs(vectors).sum(axis=1), kind="stable")
    vectors, ids = vectors[strongest], ids[strongest]
    low, high = vectors.min(axis=0), vectors.max(axis=0)
    seeds = queries @ vectors[:SEED_ROWS].T
    columns = np.ascontiguousarray(vectors.T)
    for q, own, seed in zip(queries, query_ids, seeds):
        others = seed[ids[:SEED_ROWS] != own]
        threshold = np.partition(others, -k)[-k] if len(others) >= k else -np.inf
        most, least = np.maximum(q * low, q * high), np.minimum(q * low, q * high)
        terms = np.argsort(least - most, kind="stable")
        # What the terms from each place on can add at most.
        rest = np.concatenate([np.cumsum(most[terms][::-1])[::-1], [0]])
        spread = np.concatenate([np.cumsum((most - least)[terms][::-1])[::-1], [0]])
        essential = int(np.searchsorted(-spread, -spread[0] / 2)) if len(terms) else 0
        scores = q[terms[:essential]] @ columns[terms[:essential]]
        alive = np.flatnonzero((scores + rest[essential] >= threshold) & (ids != own))
        scores = scores[alive]
        for at in range(essential, len(terms), PROBE_TERMS):
            some = terms[at:at + PROBE_TERMS]
            scores = scores + q[some] @ columns[np.ix_(some, alive)]
            stays = scores + rest[min(at + PROBE_TERMS, len(terms))] >= threshold
            alive, scores = alive[stays], scores[stays]
        best = np.lexsort((ids[alive], -scores))[:k]
        yield own, ids[alive[best]], scores[best]


def _quantise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole-number vectors; rows that are null or hold a null or non-finite component go."""
    for batch in batches:
        ids, rows = [], []
        for vec_id, vector in zip(batch.column("vec_id").to_pylist(), batch.column("embedding")):
            if vec_id is None or not vector.is_valid or vector.values.null_count:
                continue
            values = np.floor(256 * vector.values.to_numpy(zero_copy_only=False).astype(np.float64))
            if np.isfinite(values).all():
                ids.append(vec_id)
                rows.append(values.tobytes())
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(rows, pa.binary())],
                                         names=["vec_id", "vector"])


def _matrix(rows: list[bytes], width: int) -> np.ndarray:
    out = np.zeros((len(rows), width))
    for i, row in enumerate(rows):
        out[i, :len(row) // 8] = np.frombuffer(row)
    return out


def _searcher(k: int):
    def unit_result(rows: list[tuple[bool, int, bytes]]) -> pa.RecordBatch:
        width = max((len(v) // 8 for _, _, v in rows), default=0)
        parts = []
        for is_query in (True, False):
            chosen = [r for r in rows if r[0] == is_query]
            parts += [_matrix([r[2] for r in chosen], width), np.array([r[1] for r in chosen], np.int64)]
        queries, query_ids, vectors, ids = parts
        out = [[], [], []]
        if len(queries) and len(vectors):
            if np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * width >= EXACT:
                queries, vectors = (m.astype(np.int64) for m in (queries, vectors))
            for own, found, scores in best_in_shard(queries, query_ids, vectors, ids, k):
                out[0] += [int(own)] * len(found)
                out[1] += found.tolist()
                out[2] += [int(s) for s in scores]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in out], schema=_RESULT)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unit, rows = None, []
        for batch in batches:
            for key, is_query, vec_id, vector in zip(*(c.to_pylist() for c in batch.columns)):
                if key != unit:
                    yield unit_result(rows)
                    unit, rows = key, []
                rows.append((is_query, vec_id, vector))
        yield unit_result(rows)

    return search


def top_products(vectors: DataFrame, is_query: str, k: int) -> DataFrame:
    """The ``k`` largest integer inner products of each query with all other rows.

    ``vectors`` needs ``vec_id`` and ``embedding``; other columns are ignored.
    Rows for which the SQL condition ``is_query`` holds are queries.  Components
    are floor(256 * x).  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``; equal scores go to the smaller vec_id, and a query with fewer
    than ``k`` partners gets all of them.  Vectors that are null, without a
    vec_id or with a null or non-finite component take no part; a shorter vector counts as followed
    by zeros.  Rows that repeat the query's own id are not its partners.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    packed = materialize(
        vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
        .mapInArrow(_quantise, "vec_id long, vector binary"), "vectors")
    queries = packed.where(is_query).dropDuplicates(["vec_id"])
    shards = MIN_SHARDS + packed.count() // SHARD
    blocks = 1 + queries.count() // QUERY_BLOCK
    place = F.xxhash64("vec_id")

    def dealt(rows: DataFrame, own: int, others: int, is_query: bool) -> DataFrame:
        mine, other = F.pmod(place, F.lit(own)), F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        placed = rows.select("vec_id", "vector", mine.alias("mine"), other.alias("other"))
        unit = F.col("mine") * shards + F.col("other") if is_query else F.col("other") * shards + F.col("mine")
        return placed.select(unit.cast("long").alias("unit"), F.lit(is_query).alias("is_query"),
                             "vec_id", "vector")

    units = dealt(queries, blocks, shards, True).union(dealt(packed, shards, blocks, False))
    # Units are small in bytes but not in work, so their number of partitions is fixed.
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = units.repartition(partitions, "unit").sortWithinPartitions("unit").mapInArrow(
        _searcher(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """The five best partners of every fiftieth embedding."""
    return top_products(read_table(spark, folder, "embeddings"), "vec_id % 50 = 0", 5)
