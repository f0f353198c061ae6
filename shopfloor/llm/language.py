"""Language identification with error-correcting output codes.

Every language gets a codeword of bits.  For each bit a binary classifier
over letter trigrams (log-odds of the trigram's frequency in the languages
with and without the bit) gives a margin for the whole text.  Decoding adds
up each codeword's loss over all bits, weighted by how reliable each bit was
on the training texts; the codeword with the least loss names the language.
One wrong bit is outvoted by the others.

A text without letters (null and empty included) gets ``und`` with score 0,
as does every text if there was nothing to learn from.  A runner-up nearly as
close flags the text as ambiguous; mixed texts often are.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm.columns import unused_name
from shopfloor.llm.samples import class_sample, held_out, utf8_texts
from shopfloor.sources.tables import table_path

UNDETERMINED = "und"
TEXTS_PER_LANGUAGE = 1000
AMBIGUOUS_BELOW = 0.75
PREDICTION = "lang string, score double, ambiguous boolean"

_TRIGRAMS = 1 << 18
_CHUNK = 1 << 18
# Trigrams beyond this many add no certainty: neighbours in a text overlap.
_EVIDENCE = 50
# ASCII letters fold to one case and everything else in ASCII to a space; bytes
# of other letters keep their low five bits, which also folds most accents' case.
_FOLD = bytes(0x40 + (b & 31) if chr(b).isalpha() else 0x20 for b in range(128)) + bytes(
    0x5B + (b & 31) for b in range(128, 256))


def letter_trigrams(text: bytes) -> np.ndarray:
    """Numbers of the letter trigrams of a text, words parted by single spaces."""
    folded = b" %b " % b" ".join(text.translate(_FOLD).split())
    codes = np.frombuffer(folded.replace(b" ", b"\x40"), np.uint8).astype(np.uint32) & 63
    return codes[:-2] << 12 | codes[1:-1] << 6 | codes[2:]


def codewords(languages: int, seed: int = 7) -> np.ndarray:
    """A row of +1 and -1 per language, rows far apart in every pair.

    Up to seven languages use every way to part them in two; more use the
    best of many random codes.
    """
    if languages <= 7:
        splits = [s for s in itertools.product((1, -1), repeat=languages) if s[0] == 1 and -1 in s]
        return np.array(splits or [(1,) * languages]).T
    rng, bits = np.random.default_rng(seed), 12 * int(np.ceil(np.log2(languages)))
    draws = (rng.choice((-1, 1), (languages, bits)) for _ in range(200))
    return min(draws, key=lambda code: np.max(code @ code.T - 2 * bits * np.eye(languages)))


class LanguageModel:
    """Trigram weights per codeword bit; small enough to travel with the tasks."""

    def __init__(self, texts: list[bytes], languages: list[str]) -> None:
        self.names = sorted(set(languages))
        if not self.names:
            return
        self.code = codewords(len(self.names))
        counts = np.full((len(self.names), _TRIGRAMS), 0.5)
        for text, language in zip(texts, languages):
            np.add.at(counts[self.names.index(language)], letter_trigrams(text), 1)
        shares = counts / counts.sum(axis=1, keepdims=True)
        with_bit, without = self.code == 1, self.code == -1
        ones = with_bit.T @ shares / with_bit.sum(axis=0)[:, None]
        zeros = without.T @ shares / np.maximum(1, without.sum(axis=0))[:, None]
        # Row by row in memory, as a text reads whole rows.
        self.weights = np.ascontiguousarray(np.log(ones / np.maximum(zeros, 1e-12)).T, dtype=np.float32)
        margins = np.array([self.margins(t) for t in texts])
        truth = self.code[[self.names.index(x) for x in languages]]
        self.reliability = np.clip(2 * np.mean(margins * truth > 0, axis=0) - 1, 0.05, 1)

    def margins(self, text: bytes) -> np.ndarray:
        """Evidence for each bit over the whole text."""
        found = letter_trigrams(text)
        total = np.zeros(self.code.shape[1])
        for start in range(0, len(found), _CHUNK):
            rows = self.weights.take(found[start:start + _CHUNK], axis=0)
            total += np.ones(len(rows), np.float32) @ rows
        return total * min(1, _EVIDENCE / max(1, len(found)))

    def predict(self, text: bytes) -> tuple[str, float, bool]:
        if not self.names or not any(map(str.isalpha, text.decode("utf-8", "replace"))):
            return UNDETERMINED, 0.0, False
        losses = np.logaddexp(0, -self.code * self.margins(text)) @ self.reliability
        chances = np.exp(losses.min() - losses)
        chances /= chances.sum()
        best = int(chances.argmax())
        return self.names[best], float(chances[best]), bool(chances[best] < AMBIGUOUS_BELOW)


def train(documents: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of about ``per_language`` documents of each language."""
    sample = class_sample(documents.select("doc_id", "text", "lang"), "lang", per_language).toArrow()
    return LanguageModel(utf8_texts(sample["text"].combine_chunks()), sample["lang"].to_pylist())


def predictor(model: LanguageModel):
    """A column function: text to a struct of ``lang``, ``score`` and ``ambiguous``."""
    @F.arrow_udf(PREDICTION)
    def predict(texts: pa.Array) -> pa.Array:
        found = [model.predict(t) for t in utf8_texts(texts)]
        columns = list(zip(*found)) or [(), (), ()]
        return pa.StructArray.from_arrays(
            [pa.array(columns[0], pa.string()), pa.array(columns[1], pa.float64()),
             pa.array(columns[2], pa.bool_())], ["lang", "score", "ambiguous"])
    return predict


def _hold_out(doc_id: Column) -> Column:
    return held_out(doc_id, 3, 1)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learnt from two thirds of them."""
    documents = spark.read.parquet(table_path(folder, "documents"))
    model = train(documents.where(~_hold_out(F.col("doc_id"))))
    found = documents.select("doc_id", _hold_out(F.col("doc_id")).alias("held_out"),
                             predictor(model)("text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"),
                        F.col("found.score").alias("score"), F.col("found.ambiguous").alias("ambiguous"))


def identified_documents(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """The documents written in a language that can be told; all columns stay."""
    model = train(documents.where(~_hold_out(F.col("doc_id"))))
    name = unused_name(documents, "language_found")
    found = documents.withColumn(name, predictor(model)("text"))
    return found.where(F.col(name)["lang"] != UNDETERMINED).drop(name)
