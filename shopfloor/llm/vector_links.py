"""Near duplicates among embeddings by an epsilon grid order join.

Vectors of one label that point in nearly the same direction are linked.  On
unit vectors a cosine of at least ``least`` means a distance of at most epsilon.
The vectors are sorted by the cells of a grid with epsilon as cell width, over
the directions in which the data vary most, and the sorted sequence is cut into
blocks.  Two blocks are compared only if their bounding boxes come within
epsilon of each other, and inside a comparison the same test is applied to ever
smaller intervals of the two blocks, so provably distant ones are skipped.  What
remains is compared in double precision.

Equal vectors enter the join once, with their number.  A comparison returns a
count per vector and links enough to connect what belongs together, never all
pairs.

Vectors that are null, zero, or hold null or non-finite components, and those
without a label, link with nothing.  So do vectors of different length.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopfloor.llm.components import connected_components
from shopfloor.session import stage_table
from shopfloor.sources.tables import table_path

LEAST_COSINE = 0.93
# Every block meets nearly all others of its label where vectors are spread evenly, so few large ones are sent less often.
BLOCK_VECTORS = 8192
SMALLEST_INTERVAL = 256
GRID_DIRECTIONS = 4
# Vectors that fit the grid's directions; these decide how much can be skipped, never what is found.
DIRECTION_SAMPLE = 5000


def unit_rows(vectors) -> np.ndarray:
    """Vectors as rows of length one, in double precision."""
    rows = np.array([np.asarray(v, dtype=np.float64) for v in vectors])
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # so that squares neither vanish nor overflow
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def main_directions(vectors: np.ndarray, many: int = GRID_DIRECTIONS) -> np.ndarray:
    """The directions in which the vectors vary most, as columns."""
    centred = vectors - vectors.mean(axis=0)
    return np.linalg.svd(centred, full_matrices=False)[2][:many].T


def _apart(a: np.ndarray, b: np.ndarray) -> float:
    """Least distance between the bounding boxes of two sets of projected vectors."""
    gaps = np.maximum(0, np.maximum(b.min(axis=0) - a.max(axis=0), a.min(axis=0) - b.max(axis=0)))
    return float(np.sqrt((gaps * gaps).sum()))


def _close_intervals(a: np.ndarray, b: np.ndarray, first: int, second: int, epsilon: float):
    """Pairs of intervals of two projected sequences that may hold close vectors."""
    if _apart(a, b) > epsilon:
        return
    if max(len(a), len(b)) <= SMALLEST_INTERVAL:
        yield slice(first, first + len(a)), slice(second, second + len(b))
        return
    half_a, half_b = (len(x) // 2 if len(x) > SMALLEST_INTERVAL else len(x) for x in (a, b))
    for part_a, at_a in ((a[:half_a], first), (a[half_a:], first + half_a)):
        for part_b, at_b in ((b[:half_b], second), (b[half_b:], second + half_b)):
            if len(part_a) and len(part_b):
                yield from _close_intervals(part_a, part_b, at_a, at_b, epsilon)


def compare_blocks(a: pd.DataFrame, b: pd.DataFrame, same: bool, least: float, directions: np.ndarray) -> pd.DataFrame:
    """Links between two blocks (or inside one): ``node, other, links``.

    Rows with ``other`` connect vectors; rows with ``links`` count, for a vector,
    the vectors linked to it, copies included.
    """
    left, right = unit_rows(a["embedding"]), unit_rows(b["embedding"])
    epsilon = np.sqrt(max(0.0, 2 - 2 * least)) + 1e-9
    ids_a, ids_b = a["node"].to_numpy(), b["node"].to_numpy()
    many_a, many_b = a["copies"].to_numpy(), b["copies"].to_numpy()
    links_a, links_b, joined = np.zeros(len(a), dtype=np.int64), np.zeros(len(b), dtype=np.int64), []
    project = (lambda x: x @ directions) if directions.shape[0] == left.shape[1] else (lambda x: x[:, :GRID_DIRECTIONS])
    for rows, columns in _close_intervals(project(left), project(right), 0, 0, epsilon):
        if same and columns.start < rows.start:
            continue  # the same two intervals come the other way round too
        close = left[rows] @ right[columns].T >= least
        if same and rows == columns:
            np.fill_diagonal(close, False)
        if not close.any():
            continue
        links_a[rows] += close @ many_b[columns]
        if not (same and rows == columns):
            links_b[columns] += close.T @ many_a[rows]
        joined += _spanning_links(close, ids_a[rows], ids_b[columns])
    counts = [(n, links) for ids, found in ((ids_a, links_a), (ids_b, links_b)) for n, links in zip(ids, found) if links]
    return pd.DataFrame([(n, o, 0) for n, o in joined] + [(n, None, links) for n, links in counts],
                        columns=["node", "other", "links"]).astype({"other": "Int64"})


def _spanning_links(close: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect whatever ``close`` connects, at most one per vector."""
    nobody = np.iinfo(np.int64).max
    row_group, column_group = rows.copy(), columns.copy()
    while True:
        new_rows = np.minimum(row_group, np.where(close, column_group, nobody).min(axis=1))
        new_columns = np.minimum(column_group, np.where(close, new_rows[:, None], nobody).min(axis=0))
        if (new_rows == row_group).all() and (new_columns == column_group).all():
            break
        row_group, column_group = new_rows, new_columns
    pairs = {(int(n), int(g)) for ids, groups in ((rows, row_group), (columns, column_group))
             for n, g in zip(ids, groups) if n != g}
    return sorted(pairs)


def vector_links(vectors: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """``vec_id, n_links, component_id`` for every row of ``vec_id, embedding, label``."""
    spark = vectors.sparkSession
    usable = (F.col("label").isNotNull() & F.col("vec_id").isNotNull() & F.coalesce(F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
        & F.coalesce(F.exists("embedding", lambda x: x != 0), F.lit(False)))
    content = F.xxhash64("label", "embedding")
    distinct = vectors.where(usable).groupBy("label", "embedding").agg(
        F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"))
    distinct = stage_table(distinct.withColumn("size", F.size("embedding")), "vectors")
    sample = distinct.orderBy(F.xxhash64("node")).limit(DIRECTION_SAMPLE).select("embedding", "size").toPandas()
    alone = vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    if sample.empty:
        return alone
    common = sample["size"].mode()[0]
    directions = main_directions(unit_rows(sample.loc[sample["size"] == common, "embedding"]))
    epsilon = float(np.sqrt(2 - 2 * least))

    @F.pandas_udf("array<double>")
    def position(embeddings: pd.Series) -> pd.Series:
        return pd.Series([(unit_rows([v])[0] @ directions if len(v) == common else np.asarray(v[:GRID_DIRECTIONS], dtype=float)
                           ).tolist() for v in embeddings])

    cells = F.transform("position", lambda x: F.floor(x / epsilon))
    ordered = distinct.withColumn("position", position("embedding")).withColumn("cells", cells).orderBy(
        "label", "size", "cells", "node")
    ordered = stage_table(ordered.withColumn("row", F.monotonically_increasing_id()), "vector_order")
    # A block is a stretch of one task's rows with one label and length.
    place = F.row_number().over(Window.partitionBy("label", "size", F.shiftright("row", 33)).orderBy("row"))
    blocks = stage_table(ordered.withColumn("block", F.xxhash64(
        "label", "size", F.shiftright("row", 33), F.floor((place - 1) / BLOCK_VECTORS))), "vector_blocks")
    axis = [F.try_element_at("position", F.lit(i + 1)) for i in range(GRID_DIRECTIONS)]
    boxes = stage_table(blocks.groupBy("label", "size", "block").agg(
        *[F.min(x).alias(f"low{i}") for i, x in enumerate(axis)], *[F.max(x).alias(f"high{i}") for i, x in enumerate(axis)]), "boxes")
    a, b = boxes.alias("a"), boxes.alias("b")
    gaps = [F.greatest(F.lit(0.0), F.col(f"a.low{i}") - F.col(f"b.high{i}"), F.col(f"b.low{i}") - F.col(f"a.high{i}"))
            for i in range(GRID_DIRECTIONS)]
    apart = sum((F.coalesce(g * g, F.lit(0.0)) for g in gaps), F.lit(0.0))
    near = (F.col("a.size") != int(common)) | (apart <= (epsilon + 1e-9) ** 2)
    pairs = stage_table(a.join(b, (F.col("a.label") == F.col("b.label")) & (F.col("a.size") == F.col("b.size"))
                               & (F.col("a.block") <= F.col("b.block")) & near).select(
        F.col("a.block").alias("first"), F.col("b.block").alias("second")), "block_pairs")
    sides = pairs.select("first", "second", F.explode(F.array_distinct(F.array("first", "second"))).alias("block"))

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("row")
        return compare_blocks(rows[rows["block"] == key[0]], rows[rows["block"] == key[1]], key[0] == key[1], least, directions)

    found = stage_table(sides.join(blocks.select("block", "row", "node", "copies", "embedding"), "block")
                        .groupBy("first", "second").applyInPandas(compare, "node long, other long, links long"), "links")
    groups = connected_components(found.where(F.col("other").isNotNull()).select("node", "other"))
    totals = found.groupBy("node").agg(F.sum("links").alias("links"))
    result = stage_table(distinct.join(totals, "node", "left").join(groups.withColumnRenamed("node", "member"), F.col(
        "node") == F.col("member"), "left").select(
        content.alias("content"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id")), "vector_groups")
    key = F.when(usable, content)
    return vectors.withColumn("_content", key).join(result, F.col("_content") == F.col("content"), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"))


def linked_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every embedding how many others are near duplicates, their smallest id, and whether it is kept."""
    found = vector_links(spark.read.parquet(table_path(folder, "embeddings")))
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
