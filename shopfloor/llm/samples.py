"""Bounded labelled samples for training, and the hold-out rule.

Classifiers here are trained in the calling process on at most a stated
number of texts per class, and then score every row on the executors.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BUCKETS = 1 << 20


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """Whether a document is kept from training: crc32 of its id as text, modulo ``parts``.

    A null id counts as empty text.
    """
    text = F.coalesce(doc_id.cast("string"), F.lit(""))
    return F.crc32(text.cast("binary")) % parts == part


def class_sample(rows: DataFrame, label: str, per_class: int) -> DataFrame:
    """About ``per_class`` rows of each value of ``label``, and never over twice that in all.

    Rows are chosen by a hash of ``doc_id``, so the same table gives the same
    sample.  Rows with a null label are left out.
    """
    rows = rows.where(F.col(label).isNotNull())
    counts = {r[label]: r["rows"] for r in rows.groupBy(label).agg(F.count(F.lit(1)).alias("rows")).collect()}
    if not counts:
        return rows.limit(0)
    share = F.lit(0)
    for value, count in counts.items():
        kept = min(_BUCKETS, -(-per_class * _BUCKETS // count))
        share = F.when(F.col(label) == F.lit(value), F.lit(kept)).otherwise(share)
    chosen = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(_BUCKETS)) < share)
    return chosen.limit(2 * per_class * len(counts))


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str,
                   per_class: int) -> tuple[list[str], list[int]]:
    """Whole texts and 0/1 labels of a bounded sample of labelled documents."""
    sample = class_sample(labels.select("doc_id", label), label, per_class)
    # At most four times per_class ids, so this side always fits a broadcast.
    found = (documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
             .select("text", F.col(label).cast("int").alias("label")).limit(4 * per_class).toArrow())
    return [t or "" for t in found["text"].to_pylist()], found["label"].to_pylist()


def utf8_texts(texts: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text, null as empty."""
    return [t or b"" for t in texts.cast(pa.binary()).to_pylist()]
