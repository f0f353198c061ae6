"""Text quality from a linear-chain conditional random field over lines.

Each line is good or bad.  A line's own shape (punctuation, capitals, digits,
repeated words, length, ending, whether the text had the line before) and the
shape of the lines around it speak for one or the other, and neighbouring
lines tend to share a label.  Forward-backward passes give every line its
chance of being good; a document's score is their mean weighted by length.

Training needs labels of whole documents only: each line takes its document's
label.  Null, empty and blank texts have no good line and score 0.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm.columns import unused_name
from shopfloor.llm.samples import held_out, labelled_texts, utf8_texts
from shopfloor.sources.tables import table_path

TEXTS_PER_LABEL = 1500
GOOD_FROM = 0.5

_PUNCTUATION = string.punctuation.encode()
_CAPITALS = string.ascii_uppercase.encode()
_SMALL = string.ascii_lowercase.encode()
_DIGITS = string.digits.encode()
_SENTENCE_ENDS = (b".", b"!", b"?", b":", b'"', b"\xe3\x80\x82")


def _line_shape(line: bytes, seen_before: bool) -> tuple[float, ...]:
    words, size = line.split(), len(line)
    plain = size - len(line.translate(None, _PUNCTUATION))
    capitals = size - len(line.translate(None, _CAPITALS))
    small = size - len(line.translate(None, _SMALL))
    digits = size - len(line.translate(None, _DIGITS))
    return (plain / size, capitals / (capitals + small + 1), digits / size, 1 - len(set(words)) / len(words),
            len(words) < 3, size / len(words) > 15, not line.endswith(_SENTENCE_ENDS), seen_before)


def line_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all non-blank lines, lines per text, and bytes per line.

    A line has its own shape, the mean shape of its neighbours, and a constant.
    """
    shapes, sizes, counts = [], [], []
    for text in texts:
        before: set[bytes] = set()
        lines = [x for x in map(bytes.strip, text.split(b"\n")) if x]
        for line in lines:
            shapes.append(_line_shape(line, line in before))
            before.add(line)
        sizes += map(len, lines)
        counts.append(len(lines))
    own = np.array(shapes, dtype=np.float64).reshape(len(shapes), 8)
    of_text = np.repeat(np.arange(len(texts)), counts)
    around, neighbours = np.zeros_like(own), np.zeros(len(own))
    linked = (of_text[1:] == of_text[:-1]).astype(float)
    around[1:] += own[:-1] * linked[:, None]
    around[:-1] += own[1:] * linked[:, None]
    neighbours[1:] += linked
    neighbours[:-1] += linked
    around /= np.maximum(1, neighbours)[:, None]
    return np.hstack([own, around, np.ones((len(own), 1))]), np.array(counts, dtype=int), np.array(sizes, dtype=float)


class LineChain:
    """The conditional random field: feature weights, and how strongly labels persist."""

    def __init__(self, features: int) -> None:
        self.weights = np.zeros(features)
        self.persistence = np.zeros(2)  # of bad lines, of good lines

    def _carried(self, odds: np.ndarray) -> np.ndarray:
        """Log-odds that one line's log-odds lend the next."""
        bad, good = self.persistence
        return np.logaddexp(odds + good, 0) - np.logaddexp(odds, bad)

    def messages(self, features: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per line: its own log-odds, those with all lines before, and what the lines after add.

        All texts advance together, one line per step.
        """
        own = features @ self.weights
        before, after = own.copy(), np.zeros(len(own))
        order = np.argsort(-counts, kind="stable")
        starts, longest = (np.cumsum(counts) - counts)[order], -counts[order]
        steps = [starts[:np.searchsorted(longest, -t)] + t for t in range(1, int(counts.max(initial=0)))]
        for at in steps:
            before[at] += self._carried(before[at - 1])
        for at in reversed(steps):
            after[at - 1] = self._carried(after[at] + own[at])
        return own, before, after

    def fit(self, features: np.ndarray, counts: np.ndarray, good: np.ndarray, rounds: int = 100) -> None:
        """Gradient ascent on the labels' likelihood, every text counting alike."""
        if not len(features):
            return
        share = np.repeat(1 / np.maximum(1, counts), counts) / len(counts)
        truth = np.repeat(good.astype(float), counts)
        later = np.ones(len(features), dtype=bool)
        later[(np.cumsum(counts) - counts)[counts > 0]] = False
        later = np.flatnonzero(later)
        mean, square = np.zeros(len(self.weights) + 2), np.zeros(len(self.weights) + 2)
        for step in range(1, rounds + 1):
            own, before, after = self.messages(features, counts)
            chance = _chance(before + after)
            slope = features.T @ (share * (truth - chance)) - 1e-4 * self.weights
            left, right = before[later - 1], own[later] + after[later]
            bad, stay = self.persistence
            total = np.logaddexp(np.logaddexp(left + right + stay, bad), np.logaddexp(left, right))
            weight, is_good = share[later], truth[later]
            persist = np.array([weight @ (1 - is_good - np.exp(bad - total)),
                                weight @ (is_good - np.exp(left + right + stay - total))]) - 1e-2 * self.persistence
            gradient = np.append(slope, persist)
            mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient ** 2
            change = 0.15 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
            self.weights += change[:-2]
            self.persistence += change[-2:]

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Share of each text, by length, that lies in good lines."""
        features, counts, sizes = line_features(texts)
        _, before, after = self.messages(features, counts)
        of_text = np.repeat(np.arange(len(texts)), counts)
        good = np.bincount(of_text, sizes * _chance(before + after), minlength=len(texts))
        return good / np.maximum(1, np.bincount(of_text, sizes, minlength=len(texts)))


def _chance(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


def train(documents: DataFrame, labels: DataFrame, per_label: int = TEXTS_PER_LABEL) -> LineChain:
    """Learn from about ``per_label`` good and as many bad documents (``labels.quality``)."""
    texts, good = labelled_texts(documents, labels, "quality", per_label)
    features, counts, _ = line_features([t.encode() for t in texts])
    chain = LineChain(features.shape[1])
    chain.fit(features, counts, np.array(good))
    return chain


def scorer(chain: LineChain):
    """A column function: text to its quality from 0 to 1."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(chain.scores(utf8_texts(texts)), pa.float64())
    return score


def _hold_out(doc_id: Column) -> Column:
    return held_out(doc_id, 3, 1)


def _learnt(spark: SparkSession, documents: DataFrame, folder: str) -> LineChain:
    labels = spark.read.parquet(table_path(folder, "labels"))
    return train(documents, labels.where(~_hold_out(F.col("doc_id"))))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learnt from two thirds of the labels."""
    documents = spark.read.parquet(table_path(folder, "documents"))
    score = scorer(_learnt(spark, documents, folder))
    found = documents.select("doc_id", _hold_out(F.col("doc_id")).alias("held_out"), score("text").alias("score"))
    return found.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def good_documents(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """The documents of good quality; all columns stay."""
    score = scorer(_learnt(spark, documents, folder))
    name = unused_name(documents, "quality_found")
    return documents.withColumn(name, score("text")).where(F.col(name) >= GOOD_FROM).drop(name)
