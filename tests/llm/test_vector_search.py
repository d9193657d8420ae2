import math

import numpy as np

from quillstat.llm.vector_search import top_products


def brute(rows, k):
    usable = [(i, [math.floor(256 * x) for x in v]) for i, v in rows
              if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    for q, a in usable:
        if q % 50 == 0:
            best = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in usable if i != q)[:k]
            yield from ((q, rank + 1, i, -s) for rank, (s, i) in enumerate(best))


def test_top_products_match_all_products(spark):
    random = np.random.default_rng(5)
    rows = [(i, [float(x) for x in random.normal(size=12).astype(np.float32)]) for i in range(400)]
    rows += [(i, rows[0][1]) for i in range(400, 420)]
    rows += [(450, None), (451, [float("nan")] * 12), (452, [None] * 12), (None, rows[1][1]), (453, [1.0, 2.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>").selectExpr("*", "0 AS score")
    found = [tuple(r) for r in top_products(vectors, "vec_id % 50 = 0", 5).collect()]
    assert sorted(found) == sorted(brute(rows, 5))


def test_few_partners_and_empty_table(spark):
    vectors = spark.createDataFrame([(0, [1e30, 1.0]), (1, [0.5, 1.0])], "vec_id long, embedding array<double>")
    assert len(top_products(vectors, "vec_id = 1", 5).collect()) == 1
    assert top_products(vectors.limit(0), "vec_id = 1", 5).count() == 0
