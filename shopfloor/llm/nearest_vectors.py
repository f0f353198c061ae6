"""Approximate nearest neighbours by inner product, from balanced posting lists.

A bounded sample is halved again and again into lists of equal size, and every
vector is posted to the lists nearest to it: near a boundary that is more than
one, so that a search need not look behind every boundary.  The centres of the
lists form a graph in memory.  A search walks it from a few entries and selects the
lists whose centres are not much further away than the nearest one.  How much
further is measured on the sample, as the distance ratio that finds the wanted
share of true neighbours there.  Queries that lie on a centre are treated like
those at the usual distance from it, and every search selects enough lists for a
full answer.  In the selected lists, inner products are exact.

The largest inner product is the least distance once every vector has a further
component that brings it to the length of the longest, and queries have that
length with nothing there.

Lists next to each other make a group.  Groups are compared with the queries that
reach them in blocks of bounded size, however many vectors share a list.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopfloor.session import stage_table
from shopfloor.sources.tables import table_path

BEST = 20
QUERY_STEP = 20
# The index is fitted on about this many vectors, or on all if there are fewer.
SAMPLE_VECTORS = 20_000
LIST_SAMPLE = 40
WANTED_RECALL = 0.95
BOUNDARY_RATIO = 1.01
MOST_COPIES = 4
GRAPH_NEIGHBOURS = 16
GRAPH_ENTRIES = 64
GRAPH_BEAM = 8
BLOCK_VECTORS = 8192
BLOCK_QUERIES = 8192
SLICE = 256


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    found = (points * points).sum(axis=1)[:, None] + (centres * centres).sum(axis=1) - 2 * points @ centres.T
    return np.maximum(found, 0)


def balanced_lists(points: np.ndarray, size: int) -> list[np.ndarray]:
    """Halve points between two far ends until no part is over ``size``; parts next to each other are near."""
    if len(points) <= size:
        return [np.arange(len(points))]
    ends = points[[0, 0]]
    for _ in range(4):
        one = squared_distances(points, ends[:1])[:, 0]
        ends = np.stack([points[np.argmax(one)], ends[0]]) if (ends[0] == ends[1]).all() else ends
        nearer = np.subtract(*squared_distances(points, ends).T) <= 0
        if nearer.all() or not nearer.any():
            break
        ends = np.stack([points[nearer].mean(axis=0), points[~nearer].mean(axis=0)])
    order = np.argsort(points @ (ends[1] - ends[0]), kind="stable")
    halves = order[:len(order) // 2], order[len(order) // 2:]
    return [half[part] for half in halves for part in balanced_lists(points[half], size)]


class PostingLists:
    """Centres of the lists, the graph that connects them, and how far searches reach."""

    def __init__(self, sample: np.ndarray, longest: float, best: int = BEST) -> None:
        self.longest = longest
        points = self.stored(sample)
        self.centres = self._settled(points, np.stack([points[part].mean(axis=0) for part in balanced_lists(points, LIST_SAMPLE)]))
        apart = squared_distances(self.centres, self.centres)
        self.graph = np.argsort(apart, axis=1, kind="stable")[:, 1:1 + GRAPH_NEIGHBOURS]
        ring = np.arange(len(self.centres))  # neighbours in order keep the graph connected
        self.graph = np.hstack([self.graph, np.stack([ring - 1, (ring + 1) % len(ring)], axis=1)])
        self.entries = np.unique(np.linspace(0, len(ring) - 1, GRAPH_ENTRIES).astype(int))
        self.usual, self.reach = self._measured_reach(sample, points, best)

    def stored(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors over the greatest length, with the component that brings each to length one."""
        vectors = vectors / self.longest
        return np.hstack([vectors, np.sqrt(np.maximum(0, 1 - (vectors * vectors).sum(axis=1)))[:, None]])

    def asked(self, queries: np.ndarray) -> np.ndarray:
        """Queries at length one, without the further component."""
        queries = queries / np.abs(queries).max(axis=1, keepdims=True)
        return np.hstack([queries / np.linalg.norm(queries, axis=1)[:, None], np.zeros((len(queries), 1))])

    @staticmethod
    def _settled(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
        """Centres moved to the middle of the points nearest to them, three times."""
        for _ in range(3):
            nearest = np.concatenate([squared_distances(points[i:i + 1024], centres).argmin(axis=1) for i in range(0, len(points), 1024)])
            sums, many = np.zeros_like(centres), np.bincount(nearest, minlength=len(centres))[:, None]
            np.add.at(sums, nearest, points)
            centres = np.where(many > 0, sums / np.maximum(many, 1), centres)
        return centres

    def _measured_reach(self, sample: np.ndarray, points: np.ndarray, best: int) -> tuple[float, float]:
        """The usual distance of queries from the nearest centre, and the ratio to it that finds enough neighbours."""
        some = slice(None, None, max(1, len(sample) // 250))
        queries = self.asked(sample[some])
        products = queries @ points.T
        products[np.arange(len(queries)), np.arange(len(points))[some]] = -np.inf
        nearest = np.argsort(-products, axis=1, kind="stable")[:, :min(best, len(points) - 1)]
        wanted, places = np.unique(nearest, return_inverse=True)
        posted = self.posted(points[wanted])
        distances = np.sqrt(squared_distances(queries, self.centres))
        closest = distances.min(axis=1, keepdims=True)
        usual = float(np.median(closest))
        ratios = distances / np.maximum(np.maximum(closest, usual), 1e-9)
        needed = np.array([[ratios[q, posted[v]].min() for v in found] for q, found in enumerate(places.reshape(nearest.shape))])
        return usual, float(np.quantile(needed, WANTED_RECALL)) if needed.size else 1.0

    def posted(self, points: np.ndarray) -> list[np.ndarray]:
        """The lists that each stored point belongs to, nearest first."""
        return [near[:MOST_COPIES] for near in self._near(points, BOUNDARY_RATIO, 0.0)]

    def selected(self, queries: np.ndarray, sizes: np.ndarray, least: int) -> list[np.ndarray]:
        """The lists to search for each query, with at least ``least`` vectors if there are so many.

        ``sizes`` holds how many vectors have each list as their nearest.
        """
        found = self._near(queries, self.reach, self.usual)
        for at, near in enumerate(found):
            if sizes[near].sum() < least:
                order = np.argsort(squared_distances(queries[at:at + 1], self.centres)[0], kind="stable")
                enough = order[:np.searchsorted(np.cumsum(sizes[order]), least) + 1]
                found[at] = np.union1d(near, enough)
        return found

    def _near(self, points: np.ndarray, ratio: float, usual: float) -> list[np.ndarray]:
        """For each point the lists within ``ratio`` times the distance of the nearest, or ``usual`` if that is more.

        Walks the graph from its entries through all centres within that distance
        and through the nearest ones found so far.
        """
        found = []
        for start in range(0, len(points), SLICE):
            part = points[start:start + SLICE]
            distance = np.full((len(part), len(self.centres)), np.inf)
            distance[:, self.entries] = np.sqrt(squared_distances(part, self.centres[self.entries]))
            passed = np.zeros(distance.shape, dtype=bool)
            while True:
                limit = np.maximum(distance.min(axis=1, keepdims=True), usual) * ratio
                beam = min(GRAPH_BEAM, distance.shape[1]) - 1
                front = np.maximum(limit, np.partition(distance, beam, axis=1)[:, [beam]])
                rows, nodes = np.nonzero((distance <= front) & np.isfinite(distance) & ~passed)
                if not len(rows):
                    break
                passed[rows, nodes] = True
                fresh = np.zeros(distance.shape, dtype=bool)
                fresh[rows[:, None], self.graph[nodes]] = True
                rows, nodes = np.nonzero(fresh & np.isinf(distance))
                gaps = part[rows] - self.centres[nodes]
                distance[rows, nodes] = np.sqrt(np.einsum("ij,ij->i", gaps, gaps))
            for row, top in zip(distance, limit[:, 0]):
                near = np.flatnonzero(row <= top)
                found.append(near[np.argsort(row[near], kind="stable")])
        return found


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten(), dtype=np.float64).reshape(len(column), -1)


def best_in_block(vectors: pa.Table, queries: pa.Table, best: int) -> Iterator[tuple[int, int, float]]:
    """``query, vector, product`` of the best vectors for each query among the lists that it selected."""
    stored, ids = _matrix(vectors["embedding"].combine_chunks()), vectors["vec_id"].to_numpy()
    members: dict[int, list[int]] = {}
    for at, lists in enumerate(vectors["lists"].to_pylist()):
        for one in lists:
            members.setdefault(one, []).append(at)
    lengths = np.linalg.norm(stored, axis=1).max()
    for start in range(0, len(queries), SLICE):
        part = queries.slice(start, SLICE)
        asked, names = _matrix(part["embedding"].combine_chunks()), part["vec_id"].to_pylist()
        selecting: dict[int, list[int]] = {}
        for at, lists in enumerate(part["lists"].to_pylist()):
            for one in lists:
                selecting.setdefault(one, []).append(at)
        products = np.full((len(asked), len(stored)), -np.inf)
        for one in selecting.keys() & members.keys():
            rows, columns = selecting[one], members[one]
            products[np.ix_(rows, columns)] = asked[rows] @ stored[columns].T
        products[np.asarray(names)[:, None] == ids] = -np.inf
        kept = min(best, len(stored))
        worst = np.partition(products, -kept, axis=1)[:, -kept]
        # The last bits of a matrix product depend on its shape: products that may tie are summed again, pair by pair.
        worst = worst - 1e-12 * lengths * np.linalg.norm(asked, axis=1)
        for at, name in enumerate(names):
            near = np.flatnonzero((products[at] >= worst[at]) & (products[at] > -np.inf))
            exact = (stored[near] * asked[at]).sum(axis=1)
            for i in np.lexsort((ids[near], -exact))[:best]:
                yield name, int(ids[near[i]]), float(exact[i])


def _usable(vectors: DataFrame) -> DataFrame:
    """Rows with an id and a finite vector that is not zero, as ``vec_id, embedding``."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select("vec_id", F.col("embedding").cast("array<double>")).where(
        F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, best: int = BEST) -> DataFrame:
    """The nearest vectors found for each query: ``query_id, rank, vec_id, score``.

    Both tables hold ``vec_id`` (a whole number) and ``embedding``.  Nearest is the
    largest inner product, equal ones by the smaller id; a vector with the query's own
    id is left out.  Ids and vectors that are null, zero vectors, those with null or
    non-finite components, and those whose length is not the most frequent one take no
    part.  Queries without any other vector have no rows.
    """
    spark = vectors.sparkSession
    usable = _usable(vectors)
    widths = usable.groupBy(F.size("embedding").alias("size")).agg(
        F.count(F.lit(1)).alias("rows"), F.max(F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x * x))).alias("longest"))
    common = widths.orderBy(F.desc("rows"), "size").first()
    schema = "query_id long, rank int, vec_id long, score double"
    if common is None:
        return spark.createDataFrame([], schema)
    fits = F.size("embedding") == common["size"]
    # Of equal vectors only those with the smallest ids can be among the best.
    copy = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    stored = usable.where(fits).withColumn("copy", copy).where(F.col("copy") <= best + 1).drop("copy")
    share = min(1.0, SAMPLE_VECTORS / common["rows"])
    sample = usable.where(fits & (F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1)).orderBy(
        F.xxhash64("vec_id"), "vec_id").limit(2 * SAMPLE_VECTORS).select("embedding").toArrow()
    index = PostingLists(_matrix(sample["embedding"].combine_chunks()), common["longest"], best)
    many = len(index.centres)
    groups = min(many, -(-common["rows"] * 2 // BLOCK_VECTORS))

    def grouped(rows: pa.RecordBatch, found: list[np.ndarray]) -> pa.RecordBatch:
        """A row for every group of lists that a vector belongs to; the group of its nearest list names that list."""
        group, lists, row, home = [], [], [], []
        for at, near in enumerate(found):
            of = near * groups // many
            for one in np.unique(of):
                group.append(one)
                lists.append(near[of == one])
                row.append(at)
                home.append(near[0] if one == of[0] else None)
        taken = rows.take(pa.array(row, pa.int64()))
        return pa.RecordBatch.from_arrays(
            [pa.array(group, pa.int32()), pa.array(lists, pa.list_(pa.int32())), pa.array(home, pa.int32()),
             taken.column("vec_id"), taken.column("embedding")], ["group", "lists", "home", "vec_id", "embedding"])

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield grouped(batch, index.posted(index.stored(_matrix(batch.column("embedding")))))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield grouped(batch, index.selected(index.asked(_matrix(batch.column("embedding"))), sizes, best + 1))

    posting = "group int, lists array<int>, home int, vec_id long, embedding array<double>"
    posted = stage_table(stored.mapInArrow(post, posting), "posted_vectors")
    sizes = np.zeros(many, dtype=np.int64)
    for row in posted.where(F.col("home").isNotNull()).groupBy("home").agg(F.count(F.lit(1)).alias("rows")).collect():
        sizes[row["home"]] = row["rows"]
    asked = stage_table(_usable(queries).where(fits).mapInArrow(ask, posting), "asked_vectors")

    def blocks(rows: DataFrame, size: int, name: str) -> DataFrame:
        return rows.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / size).cast("int").alias(name))

    # One row per group of lists, of which there are no more than lists.
    grid = F.broadcast(blocks(posted, BLOCK_VECTORS, "parts").join(blocks(asked, BLOCK_QUERIES, "turns"), "group"))

    def dealt(rows: DataFrame, own: str, own_name: str, other: str, other_name: str, asking: bool) -> DataFrame:
        """Each row in one block of its own kind, once for every block of the other kind."""
        return rows.join(grid, "group").select(
            "group", F.pmod(F.xxhash64("vec_id"), F.col(own)).cast("int").alias(own_name),
            F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other_name),
            F.lit(asking).alias("asking"), "lists", "vec_id", "embedding")

    def compare(rows: pa.Table) -> pa.Table:
        asking = rows["asking"]
        sides = rows.filter(pa.compute.invert(asking)), rows.filter(asking)
        found = list(best_in_block(*sides, best)) if all(map(len, sides)) else []
        columns = zip(*found) if found else ((), (), ())
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], ["query_id", "vec_id", "score"])

    both = dealt(posted, "parts", "part", "turns", "turn", False).unionByName(dealt(asked, "turns", "turn", "parts", "part", True))
    found = both.groupBy("group", "part", "turn").applyInArrow(compare, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.distinct().withColumn("rank", rank).where(F.col("rank") <= best).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest neighbours of every twentieth embedding, among all."""
    vectors = spark.read.parquet(table_path(folder, "embeddings"))
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))
