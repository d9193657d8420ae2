"""Silhouettes of points in the plane without comparing all pairs.

The plane is cut into square cells, each cut into four again while its
neighbourhood (the cell and the eight around it) holds many points.  Distances
inside a neighbourhood are added one by one.  The points of a cell further
away act through ``NODES`` x ``NODES`` Chebyshev nodes: between cells with a
cell's width between them, distance is smooth enough that the interpolation
is off by less than 1e-7 of the cells' width.  A cell meets at most 27 such cells
a level, so the work grows in proportion to the points, times the depth.
"""

from __future__ import annotations

from functools import lru_cache, reduce

import numpy as np
import pandas as pd
from numpy.polynomial.chebyshev import chebvander
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillstat.session import materialize, ship_package

NODES = 12
#: Halvings after which a cell can only hold a handful of distinct doubles.
DEPTH = 50
#: Rows of one cell that one task turns into charges.
PIECE_ROWS = 50_000
CELL = ["level", "cx", "cy"]
LEAF = ["leaf_level", "leaf_x", "leaf_y"]
NODE_SCHEMA = "level int, cx bigint, cy bigint, label string, nodes array<double>, w bigint"

_AT = np.cos(np.pi * (np.arange(NODES) + 0.5) / NODES)
_TO_NODES = chebvander(_AT, NODES - 1).T * np.where(np.arange(NODES) == 0, 1, 2)[:, None] / NODES
_GRID = np.stack(np.meshgrid(_AT / 2, _AT / 2, indexing="ij"), -1).reshape(-1, 2)


def _shares(places: np.ndarray) -> np.ndarray:
    """Interpolation weights of all nodes for places in a cell that spans -0.5 to 0.5."""
    x, y = (chebvander(2 * places[:, i], NODES - 1) @ _TO_NODES for i in (0, 1))
    return (x[:, :, None] * y[:, None, :]).reshape(len(places), -1)


@lru_cache(maxsize=64)
def _distances(dx: int, dy: int) -> np.ndarray:
    """Distances from a cell's nodes to those of the cell (dx, dy) cells away, in cell widths."""
    return np.linalg.norm(_GRID[:, None] - (_GRID + (dx, dy))[None], axis=2)


def _inside(pdf: pd.DataFrame, level: int, cx: int, cy: int, extent: float) -> np.ndarray:
    """Places of points (measured from the corner of the plane's square) inside one cell."""
    return pdf[["x", "y"]].to_numpy() * (2.0 ** level / extent) - (cx + 0.5, cy + 0.5)


def _around(cells: DataFrame, reach: int, *columns: str) -> DataFrame:
    """Each cell once for every cell up to ``reach`` away, which ``cx`` and ``cy`` then name."""
    steps = F.sequence(F.lit(-reach), F.lit(reach))
    return (cells.withColumn("dx", F.explode(steps)).withColumn("dy", F.explode(steps))
            .select("level", (F.col("cx") + F.col("dx")).alias("cx"), (F.col("cy") + F.col("dy")).alias("cy"),
                    "dx", "dy", *columns))


def _at_level(points: DataFrame, level) -> DataFrame:
    """Add the cell of each point at ``level``."""
    shift = F.lit(DEPTH) - level
    return points.withColumns({
        "level": level, "cx": F.floor(F.col("ix") / F.pow(F.lit(2.0), shift)),
        "cy": F.floor(F.col("iy") / F.pow(F.lit(2.0), shift))})


def cell_tree(points: DataFrame, near_rows: int) -> DataFrame:
    """Occupied cells of every level: ``rows`` inside, ``near`` in the neighbourhood, ``target``, ``leaf``.

    Target cells are those whose parent's neighbourhood holds more than
    ``near_rows`` rows; the others are listed as far as targets need them.
    Leaves are targets that are not cut again.  Every point lies in one leaf.
    """
    levels, wanted = [], None
    for level in range(DEPTH + 1):
        placed = _at_level(points, F.lit(level))
        if wanted is None:
            placed = placed.withColumn("target", F.lit(True))
        else:
            placed = (placed.withColumns({"px": F.floor(F.col("cx") / 2), "py": F.floor(F.col("cy") / 2)})
                      .join(wanted, ["px", "py"]))
        cells = placed.groupBy(*CELL).agg(F.count(F.lit(1)).alias("rows"), F.max("target").alias("target"))
        near = _around(cells, 1, "rows").groupBy(*CELL).agg(F.sum("rows").alias("near"))
        crowded = (F.col("near") > near_rows) & F.lit(level < DEPTH)
        cells = materialize(cells.join(near, CELL).withColumn("leaf", F.col("target") & ~crowded), "cells")
        levels.append(cells)
        cut = cells.where("target AND NOT leaf")
        if cut.isEmpty():
            break
        wanted = (_around(cut, 1).groupBy(F.col("cx").alias("px"), F.col("cy").alias("py"))
                  .agg(F.max((F.col("dx") == 0) & (F.col("dy") == 0)).alias("target")))
    return reduce(DataFrame.unionByName, levels)


def _charges(extent: float):
    def charge(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        level, cx, cy, _ = key
        shares = _shares(_inside(pdf, level, cx, cy, extent)) * pdf["w"].to_numpy()[:, None]
        return pd.DataFrame([(level, cx, cy, label, shares[rows].sum(0), pdf["w"].to_numpy()[rows].sum())
                             for label, rows in pdf.groupby("label").indices.items()],
                            columns=[*CELL, "label", "nodes", "w"])
    return charge


def _added(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame([(*key, label, np.sum(np.stack(part["nodes"]), axis=0), part["w"].sum())
                         for label, part in pdf.groupby("label")], columns=[*CELL, "label", "nodes", "w"])


def _fields(extent: float):
    def field(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        width = extent / 2.0 ** key[0]
        # The target lies (dx, dy) from the source, so the source lies the other way.
        parts = [_distances(-dx, -dy) @ np.stack(part["nodes"]).T for (dx, dy), part in pdf.groupby(["dx", "dy"])]
        order = np.concatenate([rows for rows in pdf.groupby(["dx", "dy"]).indices.values()])
        sums = np.concatenate(parts, axis=1).T * width
        labels, w = pdf["label"].to_numpy()[order], pdf["w"].to_numpy()[order]
        return pd.DataFrame([(*key, label, sums[labels == label].sum(0), w[labels == label].sum())
                             for label in pd.unique(labels)], columns=[*CELL, "label", "nodes", "w"])
    return field


def _far_fields(points: DataFrame, tree: DataFrame, depth: int, extent: float) -> DataFrame:
    """For every target cell and label: distance sums to all far points of its level, at its nodes."""
    if depth < 2:  # The cells of levels 0 and 1 all touch.
        return points.sparkSession.createDataFrame([], NODE_SCHEMA)
    cells = tree.where("level >= 2")
    placed = _at_level(points.withColumn("level", F.explode(F.sequence(F.lit(2), F.lit(depth)))),
                       F.col("level")).join(cells.select(*CELL, "rows"), CELL)
    piece = F.pmod(F.xxhash64("x", "y", "label"), F.ceil(F.col("rows") / PIECE_ROWS)).alias("piece")
    charges = materialize(
        placed.groupBy(*CELL, piece).applyInPandas(_charges(extent), NODE_SCHEMA)
        .groupBy(*CELL).applyInPandas(_added, NODE_SCHEMA), "charges")
    half = {c: F.floor(F.col(c) / 2) - F.floor((F.col(c) - F.col(d)) / 2) for c, d in (("cx", "dx"), ("cy", "dy"))}
    far = (_around(charges, 3, "label", "nodes", "w")
           .where((F.greatest(F.abs("dx"), F.abs("dy")) > 1)
                  & (F.abs(half["cx"]) <= 1) & (F.abs(half["cy"]) <= 1)))
    return (far.join(cells.where("target").select(*CELL), CELL)
            .groupBy(*CELL).applyInPandas(_fields(extent), NODE_SCHEMA))


def _leaf_scores(extent: float, chunk: int = 256):
    def score(near: pd.DataFrame, far: pd.DataFrame) -> pd.DataFrame:
        near = near.sort_values("label", kind="stable")
        xy, w = near[["x", "y"]].to_numpy(), near["w"].to_numpy()
        own = near[near["own"]]
        labels, starts = np.unique(near["label"].to_numpy().astype(str), return_index=True)
        names = pd.Index(labels).union(pd.Index(far["label"].unique()))
        at = names.get_indexer(labels)
        counts = np.zeros(len(names))
        np.add.at(counts, at, np.add.reduceat(w, starts))
        np.add.at(counts, names.get_indexer(far["label"]), far["w"].to_numpy())
        levels = [(cell, names.get_indexer(part["label"]), np.stack(part["nodes"]).T)
                  for cell, part in far.groupby(CELL)]
        total = 0.0
        for first in range(0, len(own), chunk):
            rows = own.iloc[first:first + chunk]
            here = rows[["x", "y"]].to_numpy()
            sums = np.zeros((len(rows), len(names)))
            apart = np.hypot(here[:, :1] - xy[:, 0], here[:, 1:] - xy[:, 1])
            sums[:, at] = np.add.reduceat(apart * w, starts, axis=1)
            for cell, columns, nodes in levels:
                sums[:, columns] += _shares(_inside(rows, *cell, extent)) @ nodes
            mine, line = names.get_indexer(rows["label"]), np.arange(len(rows))
            a = sums[line, mine] / np.maximum(counts[mine] - 1, 1)
            means = sums / counts
            means[line, mine] = np.inf
            b = means.min(axis=1)
            most = np.maximum(a, b)
            good = (counts[mine] > 1) & np.isfinite(b) & (most > 0)
            total += float(np.sum(np.where(good, (b - a) / np.where(good, most, 1), 0) * rows["w"].to_numpy()))
        return pd.DataFrame({"n": [int(own["w"].sum())], "total": [total]})
    return score


def planar_silhouette(df: DataFrame, x: str, y: str, label: str, near_rows: int = 4096) -> DataFrame:
    """Mean Euclidean silhouette of points in the plane against their labels (one row: n, silhouette).

    Equals the value over all pairs within 1e-6.  ``near_rows`` bounds the
    points that one point is compared with directly; equal points with one
    label count as one there.  A point alone in its label scores 0; the result
    is null unless there are 2 to n - 1 labels.  Rows without a label or a
    finite position take no part.  A task holds one number per point and
    label, so labels should be classes, not identifiers.
    """
    ship_package(df.sparkSession)
    points = df.select(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"),
                       F.col(label).cast("string").alias("label"))
    finite = [F.abs(c) < float("inf") for c in ("x", "y")]
    # NaN sorts above infinity, so the comparison leaves it out too.
    points = materialize(points.where(finite[0] & finite[1] & F.col("label").isNotNull())
                         .groupBy("x", "y", "label").agg(F.count(F.lit(1)).alias("w")), "points")
    box = points.agg(F.min("x").alias("x"), F.min("y").alias("y"), F.sum("w").alias("n"),
                     F.greatest(F.max("x") - F.min("x"), F.max("y") - F.min("y")).alias("extent"),
                     F.count_distinct("label").alias("labels")).first()
    if not box["n"] or not 2 <= box["labels"] <= box["n"] - 1:
        return points.agg(F.coalesce(F.sum("w"), F.lit(0)).alias("n"), F.lit(None).cast("double").alias("silhouette"))
    extent = box["extent"] or 1.0
    points = points.withColumns({c: F.col(c) - F.lit(box[c]) for c in ("x", "y")})
    points = points.withColumns({f"i{c}": F.least(F.floor(F.col(c) / extent * 2.0 ** DEPTH), F.lit(2 ** DEPTH - 1))
                                 for c in ("x", "y")})
    tree = cell_tree(points, near_rows)
    leaves = tree.where("leaf").select(*CELL)
    own = [F.col(c).alias(name) for c, name in zip(CELL, LEAF)]
    depth = tree.agg(F.max("level")).first()[0]
    # A leaf's neighbourhood, by the cells that it consists of.
    hoods = _around(leaves.select(*CELL, *own), 1, *LEAF)
    near = (_at_level(points.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(depth)))), F.col("level"))
            .join(hoods, CELL)
            .select(*LEAF, "x", "y", "label", "w", ((F.col("dx") == 0) & (F.col("dy") == 0)).alias("own")))
    above = leaves.select(*own, F.explode(F.sequence(F.lit(0), F.col("level"))).alias("level"))
    scale = F.pow(F.lit(2.0), F.col("leaf_level") - F.col("level"))
    above = above.withColumns({"cx": F.floor(F.col("leaf_x") / scale), "cy": F.floor(F.col("leaf_y") / scale)})
    far = above.join(_far_fields(points, tree, depth, extent), CELL)
    scores = near.groupBy(*LEAF).cogroup(far.groupBy(*LEAF)).applyInPandas(
        _leaf_scores(extent), "n bigint, total double")
    return scores.agg(F.sum("n").alias("n"), (F.sum("total") / F.sum("n")).alias("silhouette"))
