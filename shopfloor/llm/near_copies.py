"""Near duplicates among texts by SimHash fingerprint.

A fingerprint is 64 bits, each the majority vote of the hashes of a text's
word shingles; similar texts differ in few bits.  To find every pair within
three bits without comparing all pairs, a fingerprint is cut into two halves:
of three differing bits at most one lies in one of the halves.  Each half is
indexed under its 32 variants with one bit blanked out, an equality join finds
fingerprints that share a variant, and the join condition checks the distance.

Texts with the same fingerprint enter the join once.  The number of links then
has a bound per fingerprint (64 bits allow 43,744 neighbours within three),
however many copies a text has.

Words are runs of anything but ASCII white space, with A-Z in lower case.  A
text with fewer words than a shingle is one shingle; a text without words (null
included) has fingerprint 0 and is linked like any other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shopfloor.llm.columns import unused_name
from shopfloor.llm.components import connected_components
from shopfloor.llm.samples import utf8_texts
from shopfloor.session import stage_table
from shopfloor.sources.tables import table_path

SHINGLE_WORDS = 3
MOST_BITS = 3
_SEED = 42
_CHUNK = 1 << 16


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a UTF-8 text, unsigned."""
    words = text.lower().split()
    if not words:
        return 0
    shingles = max(1, len(words) - shingle_words + 1)
    votes = np.zeros(64, dtype=np.int64)
    for start in range(0, shingles, _CHUNK):
        part = words[start:min(start + _CHUNK, shingles) + shingle_words - 1]
        runs = zip(*(part[i:] for i in range(shingle_words))) if len(part) >= shingle_words else [part]
        hashes = np.array([xxh64_intdigest(b" ".join(run), _SEED) for run in runs], dtype=">u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > shingles).tobytes(), "big")


def fingerprint(shingle_words: int = SHINGLE_WORDS):
    """A column function: text to its fingerprint as a signed 64-bit number."""
    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        found = np.array([simhash(t, shingle_words) for t in utf8_texts(texts)], dtype=np.uint64)
        return pa.array(found.view(np.int64))
    return of


def close_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Every pair ``node < other`` of distinct ``fingerprint`` values within three bits, once."""
    variants = fingerprints.select("fingerprint", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("blank"))
    half = F.when(F.col("blank") < 32, F.col("fingerprint").bitwiseAND(0xFFFFFFFF)).otherwise(
        F.shiftrightunsigned("fingerprint", 32))
    # The number of the blanked bit fills the upper half of the key.
    variants = variants.withColumn("variant", half.bitwiseAND(F.expr("~shiftleft(1L, blank % 32)")).bitwiseOR(
        F.shiftleft(F.col("blank").cast("long"), 32)))
    # Spark takes this table for as small as the fingerprints that it is made of, though
    # it has 64 times their rows.  The hint keeps it from being sent whole to every machine.
    a, b = variants.alias("a"), variants.select("fingerprint", "variant").hint("merge").alias("b")
    differing = F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))
    low = F.bit_count(differing.bitwiseAND(0xFFFFFFFF))
    high = F.bit_count(F.shiftrightunsigned(differing, 32))
    # A pair can share several variants: halves that are equal share all 32.
    # It counts only at the bit that differs, or else at the half's first bit,
    # and in the upper half only if the lower ones differ too much.
    blank = F.col("a.blank")
    counts_here = (((blank < 32) & ((low == 1) | (blank == 0)))
                   | ((blank >= 32) & (low > 1) & ((high == 1) | (blank == 32))))
    return a.join(b, (F.col("a.variant") == F.col("b.variant")) & (F.col("a.fingerprint") < F.col("b.fingerprint"))
                  & (low + high <= MOST_BITS) & counts_here).select(
        F.col("a.fingerprint").alias("node"), F.col("b.fingerprint").alias("other"))


def near_copies(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, text_hash, fingerprint, group, component_id`` for every row of documents.

    ``group`` is the smallest fingerprint reachable by links and
    ``component_id`` the smallest ``doc_id`` in the group (null if it has none).
    Repeated rows and repeated ids give one row each.
    """
    found = stage_table(documents.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), fingerprint(shingle_words)("text").alias("fingerprint")),
        "fingerprints")
    distinct = stage_table(found.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    linked = connected_components(close_fingerprints(distinct))
    grouped = distinct.join(linked, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("group"))
    smallest = grouped.groupBy("group").agg(F.min("first_id").alias("component_id"))
    # Written first, so that the join below can split a fingerprint with many rows.
    groups = stage_table(grouped.join(smallest, "group").select("fingerprint", "group", "component_id"), "groups")
    return found.join(groups, "fingerprint").select("doc_id", "text_hash", "fingerprint", "group", "component_id")


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and the smallest id among its near duplicates."""
    found = near_copies(spark.read.parquet(table_path(folder, "documents")))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def distinct_documents(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest id; all columns stay.

    Of rows that repeat an id and its text one stays.
    """
    first = near_copies(documents).groupBy("group").agg(F.min(F.struct("doc_id", "text_hash")).alias("kept"))
    kept_id, kept_hash, text_hash = (unused_name(documents, n) for n in ("kept_id", "kept_hash", "text_hash"))
    kept = stage_table(first.select(F.col("kept.doc_id").alias(kept_id), F.col("kept.text_hash").alias(kept_hash)), "kept")
    rows = documents.withColumn(text_hash, F.xxhash64("text"))
    chosen = rows.join(kept, F.col("doc_id").eqNullSafe(F.col(kept_id)) & (F.col(text_hash) == F.col(kept_hash)), "left_semi")
    return chosen.dropDuplicates(["doc_id", text_hash]).drop(text_hash)
