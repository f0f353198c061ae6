"""A Merkle manifest of a document table, with a proof for every row.

Each row is a leaf.  The leaves of a source, in the order of ``doc_id``, form a
tree in which every three neighbours share a parent; the roots of the sources,
in the order of their names, form one more such tree above them.

The trees are built by appending.  A builder takes an aligned stretch of
``3 ** TIER_LEVELS`` leaves and writes every node as soon as its last leaf is in,
which is postorder, so its log is never rewritten.  The position of a node in a
log follows from the sizes of the subtrees completed before it, so that proofs
find their siblings by arithmetic alone.  The roots of the stretches are the
leaves of the next tier, until one is left.  A stretch is the most that any task
holds, however large a source is.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from shopfloor.session import stage_table

RUN = 3
TIER_LEVELS = 7
HASHED_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
DIGEST_BYTES = 32

def leaf_digest(values: list[Column]) -> Column:
    """SHA-256 of column values, each as ``-`` if null, else its length in bytes, ``:`` and its text."""
    texts = [v.cast("string") for v in values]
    return F.unhex(F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256))


def parent_digest(children: list[bytes]) -> bytes:
    """SHA-256 of the digests of a run of nodes, as hexadecimal text."""
    return hashlib.sha256("".join(c.hex() for c in children).encode()).digest()


def tree_levels(leaves: int) -> int:
    """Levels above the leaves until one node is left."""
    levels = 0
    while leaves > 1:
        leaves, levels = -(-leaves // RUN), levels + 1
    return levels


def postorder_log(leaves: list[bytes], levels: int) -> bytes:
    """Every node of a tree with ``levels`` levels above its leaves, in order of completion."""
    log, waiting = [], [[] for _ in range(levels + 1)]

    def add(node: bytes, level: int) -> None:
        log.append(node)
        waiting[level].append(node)
        if len(waiting[level]) == RUN and level < levels:
            children, waiting[level] = waiting[level], []
            add(parent_digest(children), level + 1)

    for leaf in leaves:
        add(leaf, 0)
    for level in range(levels):  # runs that the end of the leaves leaves short
        if waiting[level]:
            children, waiting[level] = waiting[level], []
            add(parent_digest(children), level + 1)
    return b"".join(log)


def postorder_position(leaves: int, levels: int, level: int, index: int) -> int:
    """Where the ``index``-th node of a level stands in the log of its tree."""
    end = (index + 1) * RUN ** level
    if end <= leaves:  # complete: after its leaves, their other parents and its own descendants
        return end - 1 + sum((end if above <= level else end - 1) // RUN ** above for above in range(1, levels + 1))
    short = sum(leaves % RUN ** above > 0 for above in range(1, level + 1))
    return leaves - 1 + short + sum(leaves // RUN ** above for above in range(1, levels + 1))


def sibling_runs(log: bytes, leaves: int, levels: int, index: int) -> list[tuple[bytes, bytes]]:
    """For each level the digests left and right of the path from a leaf to the root."""
    runs, many = [], leaves
    for level in range(levels):
        first = index - index % RUN
        digests = []
        for other in range(first, min(first + RUN, many)):
            at = postorder_position(leaves, levels, level, other) * DIGEST_BYTES
            digests.append(log[at:at + DIGEST_BYTES])
        here = index - first
        runs.append((b"".join(digests[:here]), b"".join(digests[here + 1:])))
        index, many = index // RUN, -(-many // RUN)
    return runs


def folded_root(leaf: bytes, runs: list[tuple[bytes, bytes]]) -> bytes:
    """The root that a leaf and the siblings on its path lead to."""
    for left, right in runs:
        leaf = hashlib.sha256((left.hex() + leaf.hex() + right.hex()).encode()).digest()
    return leaf


def _numbered(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Add ``index``, the place of each row within its ``tree``, by a distributed sort."""
    rows = stage_table(leaves.orderBy("tree", *order).withColumn("row", F.monotonically_increasing_id()), "sorted_leaves")
    rows = rows.withColumn("task", F.shiftright("row", 33))  # the upper bits of row number the task that wrote it
    parts = stage_table(rows.groupBy("tree", "task").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("many")), "leaf_counts")
    earlier = Window.partitionBy("tree").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.select(F.col("tree").alias("of"), F.col("task").alias("by"), (
        F.coalesce(F.sum("many").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    return rows.join(before, F.col("tree").eqNullSafe(F.col("of")) & (F.col("task") == F.col("by"))).withColumn(
        "index", F.col("row") + F.col("shift")).drop("of", "by", "shift", "row", "task")


def _table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.table([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _tier(leaves: DataFrame) -> DataFrame:
    """The logs of aligned stretches of ``tree, index, id, digest, received``, with their roots.

    ``last`` tells the trees that this tier finishes.
    """
    size, id_type = RUN ** TIER_LEVELS, leaves.schema["id"].dataType.simpleString()

    def build(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("index")
        tree, block, total = (rows[c][0].as_py() for c in ("tree", "block", "total"))
        levels = tree_levels(total) if total <= size else TIER_LEVELS
        log = postorder_log(rows["digest"].to_pylist(), levels)
        return pa.table({
            "tree": pa.array([tree], pa.string()), "block": pa.array([block], pa.int64()), "last": [total <= size],
            "levels": pa.array([levels], pa.int32()), "log": [log], "top": [log[-DIGEST_BYTES:]],
            "ids": pa.array([rows["id"].to_pylist()], pa.list_(rows.schema.field("id").type)),
            "received": pa.array([rows["received"].to_pylist()], pa.list_(pa.binary()))})

    totals = leaves.groupBy(F.col("tree").alias("of")).agg((F.max("index") + 1).alias("total"))
    return stage_table(
        leaves.join(totals, F.col("tree").eqNullSafe(F.col("of"))).drop("of")
        .withColumn("block", F.floor(F.col("index") / size)).groupBy("tree", "block").applyInArrow(
            build, "tree string, block long, last boolean, levels int, log binary, top binary, "
                   f"ids array<{id_type}>, received array<binary>"), "postorder_logs")


def _tiers(leaves: DataFrame) -> list[DataFrame]:
    """Logs of all trees, from those of the leaves up to those that finish the largest tree."""
    tiers = [_tier(leaves)]
    while not (unfinished := tiers[-1].where(~F.col("last"))).isEmpty():
        tiers.append(_tier(unfinished.select(
            "tree", F.col("block").alias("index"), F.col("block").alias("id"), F.col("top").alias("digest"),
            F.lit(None).cast("binary").alias("received"))))
    return tiers


_PATH = "array<struct<left: binary, right: binary>>"
_PATH_TYPE = pa.list_(pa.struct({"left": pa.binary(), "right": pa.binary()}))


def _with_upper_paths(logs: DataFrame, finished: DataFrame, unfinished: DataFrame | None) -> DataFrame:
    """Add ``upper``, the path from the root of each log to the root of everything.

    ``finished`` holds the paths of whole trees, ``unfinished`` those of stretches.
    """
    paths = finished.select("tree", F.lit(-1).cast("long").alias("stretch"), "path")
    if unfinished is not None:
        paths = paths.unionByName(unfinished.select("tree", F.col("id").alias("stretch"), "path"))
    paths = paths.toDF("of", "stretch", "upper")
    return logs.join(paths, F.col("tree").eqNullSafe(F.col("of")) & (
        F.when(F.col("last"), F.lit(-1)).otherwise(F.col("block")) == F.col("stretch"))).drop("of", "stretch")


def _log_paths(row: dict) -> Iterator[tuple[int, list[tuple[bytes, bytes]]]]:
    """Each leaf of a log with the siblings on its way to the root of everything."""
    upper = [(run["left"], run["right"]) for run in row["upper"]]
    for index in range(len(row["ids"])):
        yield index, sibling_runs(row["log"], len(row["ids"]), row["levels"], index) + upper


def _paths(logs: DataFrame) -> DataFrame:
    """``tree, id, path`` for each leaf of logs with their ``upper`` paths."""
    schema = pa.schema({"tree": pa.string(), "id": pa.int64(), "path": _PATH_TYPE})

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (r for i in range(len(batch)) for r in batch.slice(i, 1).to_pylist()):
                found = [(row["tree"], row["ids"][i], [{"left": a, "right": b} for a, b in runs]) for i, runs in _log_paths(row)]
                yield from _table(found, schema).to_batches()

    return logs.select("tree", "ids", "levels", "log", "upper").mapInArrow(extract, f"tree string, id long, path {_PATH}")


def document_proofs(documents: DataFrame, received: dict[str, str] | None = None) -> DataFrame:
    """The manifest entry of every document, and whether a copy of it is unchanged.

    Returns ``doc_id, leaf, subroot, root, proof_sha256, folded_root, verified``.
    ``subroot`` is the root of the document's source and ``root`` that of the
    table.  ``proof_sha256`` is the digest of all siblings on the way from the leaf
    to the root.  ``received`` names, for columns of the documents, those that hold
    what a copy of the table has in their place; ``folded_root`` follows from the
    copy and the original siblings, and equals ``root`` only if the copy is
    unchanged.  Without it the documents verify themselves.

    Nulls have digests of their own, also as a source, whose documents then form
    the first tree.  Documents that share an id are ordered by their digests.  Other
    columns have no influence.  An empty table has no entries.
    """
    copies = [F.col((received or {}).get(c, c)) for c in HASHED_COLUMNS]
    leaves = stage_table(documents.select(
        F.col("source").cast("string").alias("tree"), F.col("doc_id").alias("id"),
        leaf_digest([F.col(c) for c in HASHED_COLUMNS]).alias("digest"), leaf_digest(copies).alias("received")), "leaves")
    tiers = _tiers(_numbered(leaves, ["id", "digest"]))
    finished = stage_table(functools.reduce(DataFrame.unionByName, (
        t.where("last").select("tree", F.col("top").alias("subroot")) for t in tiers)), "subroots")

    # The tree above the sources: its leaves are their roots, its ids their places.
    named = stage_table(_numbered(finished.select(
        F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("subroot").alias("digest"),
        F.lit(None).cast("binary").alias("received")), ["name"]), "source_order")
    above = _tiers(named.withColumn("id", F.col("index")).drop("name"))
    top = above[-1].select("top").first()
    root = bytes(top["top"]) if top else b""
    paths = None
    start = documents.sparkSession.createDataFrame([("", [])], f"tree string, path {_PATH}")
    for logs in reversed(above):
        paths = _paths(_with_upper_paths(logs, start, paths))
    finished = stage_table(named.select(F.col("name"), F.col("index"), F.col("digest").alias("subroot")).join(
        paths.select(F.col("id").alias("index"), "path"), "index").select(F.col("name").alias("tree"), "subroot", "path"), "source_paths")

    paths = None
    for logs in reversed(tiers[1:]):
        paths = _paths(_with_upper_paths(logs, finished, paths))
    logs = _with_upper_paths(tiers[0], finished, paths).join(
        finished.select(F.col("tree").alias("of"), "subroot"), F.col("tree").eqNullSafe(F.col("of")))
    id_type = documents.schema["doc_id"].dataType
    schema = pa.schema({"doc_id": to_arrow_type(id_type), **dict.fromkeys(
        ("leaf", "subroot", "root", "proof_sha256", "folded_root"), pa.string()), "verified": pa.bool_()})

    def prove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (r for i in range(len(batch)) for r in batch.slice(i, 1).to_pylist()):
                leaves, found = len(row["ids"]), []
                for index, runs in _log_paths(row):
                    at = postorder_position(leaves, row["levels"], 0, index) * DIGEST_BYTES
                    folded = folded_root(row["received"][index], runs)
                    found.append((row["ids"][index], row["log"][at:at + DIGEST_BYTES].hex(), row["subroot"].hex(), root.hex(),
                                  parent_digest([left + right for left, right in runs]).hex(), folded.hex(), folded == root))
                yield from _table(found, schema).to_batches()

    return logs.select("ids", "received", "levels", "log", "upper", "subroot").mapInArrow(
        prove, f"doc_id {id_type.simpleString()}, leaf string, subroot string, root string, proof_sha256 string, "
               "folded_root string, verified boolean")
