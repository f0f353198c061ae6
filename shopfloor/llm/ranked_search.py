"""Ranked search of whole documents for the words of many queries at once.

A document's words weigh the more the rarer they are, and count less for every
repeat and in long texts.  What a word is worth in a document, apart from its
rarity, is its impact.

Hashed max-sketches keep most documents from being scored in full.  A document
folds the impacts of all its words into an array of fixed width, by the hash of
the word, keeping the greatest impact where words meet.  Looked up for a query's
words, it gives a score that the true one never exceeds.  One matrix product
bounds a batch of documents for all queries; each query then scores documents
exactly in the order of falling bounds, until the next bound is below the worst
of its best scores so far.

Every task reads its documents once and returns its best ones for each query.
"""

from __future__ import annotations

import functools
import math
import re
from bisect import insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from shopfloor.llm.samples import utf8_texts
from shopfloor.sources.tables import table_path

BEST = 50
SKETCH_WIDTH = 8192
BATCH_DOCUMENTS = 128
# More queries than this are searched in several passes over the documents.
PASS_QUERIES = 2000
PASS_QUERY_BYTES = 16 << 20

# Digits, ASCII letters and all other characters beyond ASCII, as UTF-8.
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")


def words(text: bytes) -> list[bytes]:
    """All words of a text in UTF-8; only ASCII letters are lower-cased."""
    return _WORD.findall(text.lower())


def rarity(documents: int, holding: int) -> int:
    """Weight of a word that ``holding`` of all documents hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def length_measure(length: int, documents: int, total: int) -> int:
    """100 for a text of average length, 50 for the shortest."""
    return 50 + 50 * length * documents // total


def impact(times, measure):
    """Worth of a word that occurs ``times`` times; numbers or arrays of 64-bit integers."""
    return 1_000_000_000 * times // (1000 * times + 20 * measure)


def _statistics(documents: DataFrame, vocabulary: frozenset[bytes]) -> tuple[int, int, dict[bytes, int]]:
    """Documents with a word, words in all, and in how many documents each word of the vocabulary is."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, documents, total = Counter(), 0, 0
        for batch in batches:
            for text in utf8_texts(batch.column(0)):
                found = words(text)
                documents, total = documents + bool(found), total + len(found)
                holding.update(vocabulary.intersection(found))
        yield pa.RecordBatch.from_pydict({
            "word": pa.array([None, *holding], pa.binary()), "documents": pa.array([documents, *holding.values()], pa.int64()),
            "words": pa.array([total, *[0] * len(holding)], pa.int64())})

    rows = documents.select(F.col("text").cast("string")).mapInArrow(count, "word binary, documents long, words long").groupBy("word").agg(
        F.sum("documents").alias("documents"), F.sum("words").alias("words")).collect()
    found = {None if r["word"] is None else bytes(r["word"]): r for r in rows}
    everything = found.pop(None, None)
    if everything is None:
        return 0, 0, {}
    return everything["documents"], everything["words"], {w: r["documents"] for w, r in found.items()}


class BestDocuments:
    """The best documents of each query among those added so far."""

    def __init__(self, queries: list[dict[bytes, int]], documents: int, total: int, best: int) -> None:
        self.queries, self.documents, self.total, self.best = queries, documents, total, best
        self.weights = np.zeros((SKETCH_WIDTH, len(queries)))
        for at, query in enumerate(queries):
            for word, weight in query.items():
                self.weights[hash(word) % SKETCH_WIDTH, at] += weight
        self.found: list[list[tuple]] = [[] for _ in queries]
        self.least = np.ones(len(queries))  # a document without any of the words is no result
        self.scored = 0

    def _score(self, query: dict[bytes, int], counts: Counter, measure: int) -> int:
        self.scored += 1
        return sum(query[w] * impact(counts[w], measure) for w in query.keys() & counts.keys())

    def add(self, ids: list, texts: list[bytes]) -> None:
        counts = [Counter(words(text)) for text in texts]
        measures = [length_measure(c.total(), self.documents, self.total) if c else 0 for c in counts]
        sizes = [len(c) for c in counts]
        rows = np.repeat(np.arange(len(counts)), sizes)
        slots = np.fromiter((hash(w) for c in counts for w in c), np.int64, len(rows)) % SKETCH_WIDTH
        times = np.fromiter((n for c in counts for n in c.values()), np.int64, len(rows))
        impacts = impact(times, np.repeat(np.array(measures, np.int64), sizes))
        order = np.argsort(impacts, kind="stable")  # of words that meet, the last and greatest stays
        sketches = np.zeros((len(counts), SKETCH_WIDTH))
        sketches[rows[order], slots[order]] = impacts[order]
        bounds = (sketches @ self.weights).T  # whole numbers below 2 ** 53, so exact
        for query in np.flatnonzero((bounds >= self.least[:, None]).any(axis=1)):
            found = self.found[query]
            for at in np.argsort(-bounds[query], kind="stable"):
                if bounds[query, at] < self.least[query]:
                    break
                score = self._score(self.queries[query], counts[at], measures[at])
                if score >= self.least[query]:
                    insort(found, (-score, ids[at] is not None, ids[at]))
                    del found[self.best:]
                    if len(found) == self.best:
                        self.least[query] = -found[-1][0]


def ranked_documents(documents: DataFrame, queries: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` documents of each query: ``item_id, rank, doc_id, score``.

    Takes ``doc_id, text`` and ``item_id, text``; other columns have no influence.
    Equal scores rank by ascending ``doc_id``, null first.  Rows that share an
    ``item_id`` are one query with the words of all.  Queries without a word, or
    whose words no document holds, have no rows; nor has anything if a table is
    empty.  Repeated documents are ranked one by one.
    """
    texts = queries.select("item_id", F.col("text").cast("string")).where(F.octet_length("text") > 0)
    size = texts.agg(F.count(F.lit(1)), F.sum(F.octet_length("text"))).first()
    passes = max(-(-size[0] // PASS_QUERIES), -(-(size[1] or 0) // PASS_QUERY_BYTES), 1)
    share = F.pmod(F.xxhash64("item_id"), F.lit(passes))
    parts = [_search(documents, texts.where(share == i), best) for i in range(passes)]
    return functools.reduce(DataFrame.unionByName, parts)


def _search(documents: DataFrame, texts: DataFrame, best: int) -> DataFrame:
    wanted: dict = {}
    held = texts.toArrow()
    for item, text in zip(held["item_id"].to_pylist(), utf8_texts(held["text"].combine_chunks())):
        wanted.setdefault(item, set()).update(words(text))
    documents_held, total, holding = _statistics(documents, frozenset().union(*wanted.values()))
    items = list(wanted)
    weighted = [{w: rarity(documents_held, holding[w]) for w in wanted[i] if w in holding} for i in items]
    kinds = [table.schema[c].dataType for table, c in ((texts, "item_id"), (documents, "doc_id"))]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = BestDocuments(weighted, documents_held, total, best)
        for batch in batches:
            for start in range(0, len(batch), BATCH_DOCUMENTS):
                part = batch.slice(start, BATCH_DOCUMENTS)
                state.add(part.column(0).to_pylist(), utf8_texts(part.column(1)))
        rows = [(items[at], row[2], -row[0]) for at, found in enumerate(state.found) for row in found]
        columns = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
            columns, (*map(to_arrow_type, kinds), pa.int64()))], ["item_id", "doc_id", "score"])

    found = documents.select("doc_id", F.col("text").cast("string")).mapInArrow(
        search, f"item_id {kinds[0].simpleString()}, doc_id {kinds[1].simpleString()}, score long")
    # Every task returns its best, so their number grows with the table: rank within groups of tasks first.
    order = [F.desc("score"), F.asc("doc_id")]
    found = found.withColumn("part", F.spark_partition_id() % 256)
    for keys in (["item_id", "part"], ["item_id"]):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= best)
    return found.select("item_id", "rank", "doc_id", "score")


def ranked_benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that best match the words of each benchmark item."""
    return ranked_documents(spark.read.parquet(table_path(folder, "documents")), spark.read.parquet(table_path(folder, "benchmark")))
