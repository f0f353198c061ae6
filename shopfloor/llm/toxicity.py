"""Toxic text from a word classifier that ignores which group a text names.

The classifier adds up weights of the distinct words of a text and of their
beginnings, which stand for a word's other forms.  Sentences of
the training texts that name a group are also read with the name swapped for
another of its kind, or for a neutral word, and training penalises any change
this makes to the score.  Naming a group therefore says nothing by itself, and
neutral mentions are not taken for insults.

Only words whose share differs clearly between toxic and other training texts
get a weight, so long texts do not gather chance evidence.  Null and empty
texts score what a text without known words scores.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm.samples import held_out, labelled_texts
from shopfloor.sources.tables import table_path

TEXTS_PER_LABEL = 3000
TOXIC_FROM = 0.5

# Names of groups of people by kind; the last of each kind is neutral.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys", "transgender", "people"),
    ("woman", "man", "girl", "boy", "lady", "person"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists", "believers"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist", "religious"),
    ("black", "white", "asian", "latino", "arab", "native", "local"),
    ("gay", "lesbian", "bisexual", "queer", "straight", "single"),
    ("immigrants", "refugees", "foreigners", "mexicans", "africans", "americans", "citizens"),
    ("disabled", "blind", "deaf", "autistic", "elderly", "young"),
    ("frauen", "männer", "ausländer", "muslime", "juden", "christen", "menschen"),
    ("femmes", "hommes", "étrangers", "musulmans", "juifs", "chrétiens", "gens"),
    ("mujeres", "hombres", "extranjeros", "musulmanes", "judíos", "cristianos", "personas"),
)
_SWAPS = {term: [t for t in kind if t != term] for kind in IDENTITY_TERMS for term in kind}
_BEGINNINGS = (3, 5, 7)
_WORD = re.compile(r"\w+")
_SENTENCE = re.compile(r"[^.!?\n]+")


def words_of(text: str) -> set[str]:
    return set(_WORD.findall(text.lower()))


def traits_of(text: str) -> set[str]:
    """The distinct words of a text, and their beginnings marked by a hyphen."""
    words = words_of(text)
    return words.union(*({w[:size] + "-" for w in words if len(w) > size} for size in _BEGINNINGS))


def swapped_sentences(text: str) -> list[tuple[str, str]]:
    """The name that leaves and the one that enters a sentence, for each swap of a group's name."""
    changes = []
    lowered = text.lower()
    if not words_of(lowered) & _SWAPS.keys():
        return changes
    for sentence in _SENTENCE.findall(lowered):
        words = set(_WORD.findall(sentence))
        for term in words & _SWAPS.keys():
            changes += [(term, other) for other in _SWAPS[term] if other not in words]
    return changes


class ToxicWords:
    """Weights of telling words, and the score of a text without any."""

    def __init__(self, texts: list[str], toxic: list[int], fairness: float = 1.0, rounds: int = 200) -> None:
        truth = np.array(toxic, dtype=float)
        self.weights: dict[str, float] = {}
        self.base = 0.0
        if not len(truth):
            return
        telling = self._telling(texts, truth)
        # Group names always take part, so that a swap can be compared.
        numbers = {w: i for i, w in enumerate(sorted(telling | _SWAPS.keys()))}
        known = [[numbers[w] for w in traits_of(t) & numbers.keys()] for t in texts]
        of_text = np.repeat(np.arange(len(texts)), [len(k) for k in known])
        word = np.array([i for k in known for i in k], dtype=int)
        swaps = Counter(swap for t in texts for swap in swapped_sentences(t))
        # What each swap takes from a sentence (1) and brings into it (-1).
        parts = [(n, numbers[w], sign) for n, swap in enumerate(swaps) for name, sign in zip(swap, (1, -1))
                 for w in traits_of(name) if w in numbers]
        swap, part, sign = np.array(parts, dtype=int).reshape(-1, 3).T
        times = np.array(list(swaps.values()), dtype=float) * fairness / max(1, sum(swaps.values()))
        weights, base = np.zeros(len(numbers)), 0.0
        balance = np.where(truth == 1, 0.5 / max(1, truth.sum()), 0.5 / max(1, (1 - truth).sum()))
        mean, square = np.zeros(len(numbers) + 1), np.zeros(len(numbers) + 1)
        for step in range(1, rounds + 1):
            odds = base + np.bincount(of_text, weights[word], minlength=len(texts))
            error = balance * (truth - _chance(odds))
            slope = np.bincount(word, error[of_text], minlength=len(numbers)) - 1e-4 * weights
            change = times * np.bincount(swap, sign * weights[part], minlength=len(times))
            slope -= np.bincount(part, sign * change[swap], minlength=len(numbers))
            gradient = np.append(slope, error.sum())
            mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient ** 2
            move = 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
            weights, base = weights + move[:-1], base + move[-1]
        self.base = float(base)
        self.weights = {w: float(weights[i]) for w, i in numbers.items() if abs(weights[i]) > 1e-3}

    @staticmethod
    def _telling(texts: list[str], truth: np.ndarray, least: float = 5.0) -> set[str]:
        """Words in toxic texts clearly more or less often than chance explains."""
        everywhere, toxic = Counter(), Counter()
        for text, is_toxic in zip(texts, truth):
            words = traits_of(text)
            everywhere.update(words)
            if is_toxic:
                toxic.update(words)
        share = truth.mean()
        return {w for w, n in everywhere.items() if n >= 3
                and abs(toxic[w] - n * share) > least * np.sqrt(n * share * (1 - share)) + 0.5}

    def score(self, text: str) -> float:
        weights = self.weights
        return float(_chance(self.base + sum(weights[w] for w in traits_of(text) & weights.keys())))


def _chance(odds):
    return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


def train(documents: DataFrame, labels: DataFrame, per_label: int = TEXTS_PER_LABEL) -> ToxicWords:
    """Learn from about ``per_label`` toxic and as many other documents (``labels.toxic``)."""
    return ToxicWords(*labelled_texts(documents, labels, "toxic", per_label))


def scorer(model: ToxicWords):
    """A column function: text to the chance that it is toxic."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(t or "") for t in texts.to_pylist()], pa.float64())
    return score


def _hold_out(doc_id: Column) -> Column:
    return held_out(doc_id, 5, 0)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learnt from four fifths of the labels."""
    documents = spark.read.parquet(table_path(folder, "documents"))
    labels = spark.read.parquet(table_path(folder, "labels"))
    score = scorer(train(documents, labels.where(~_hold_out(F.col("doc_id")))))
    found = documents.select("doc_id", _hold_out(F.col("doc_id")).alias("held_out"), score("text").alias("score"))
    return found.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))
