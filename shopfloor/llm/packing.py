"""Packing tokenised texts into sequences of fixed length.

Best-fit decreasing: the longest pieces go first, each into the open sequence
with the least room that still fits, found in a segment tree over remaining
capacities in logarithmic time.  Pieces of one length are interchangeable, so
the packing is worked out on how many pieces there are of each length, which is
a table no longer than a sequence whatever the size of the corpus.  It says
which sequences the pieces of a length fill, in order; each piece then finds its
place from its rank among the pieces of its length.  The whole corpus is thus
packed as one, while no task and not the driver ever holds its pieces.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopfloor.session import stage_table
from shopfloor.sources.tables import table_path

SEQUENCE_TOKENS = 1024
END_TOKEN = 2
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
RANKS_FILE = "byte_bpe_50k.tiktoken"
PIECES = "array<struct<piece int, start bigint, tokens binary>>"

_WORDS = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
_SPACE_RUN = re.compile(r"\s\s")
# Unicode white space in runs that the look-ahead of the word pattern could not step back through.
_LONG_SPACE_RUN = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


@functools.cache
def _encoders(folder: str) -> tuple[tiktoken.Encoding, tiktoken.Encoding, tiktoken.Encoding]:
    """The byte-level tokenizer for any text, for texts without runs of white space, and for single words.

    The second needs no look-ahead, which makes it faster.
    """
    with open(os.path.join(folder, RANKS_FILE), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    patterns = {"any": _WORDS + r"|\s+(?!\S)|\s+", "single": _WORDS + r"|\s", "word": r"[\s\S]+"}
    return tuple(tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS)
                 for name, pattern in patterns.items())


def token_ids(text: str, folder: str, end_token: int = END_TOKEN) -> np.ndarray:
    """Token ids of a text and its end token, as little-endian unsigned 32-bit numbers.

    As with the tokenizer itself, the name of a special token inside the text is that token.
    """
    anywhere, single, word = _encoders(folder)
    ids, start = [], 0

    def encode(part: str) -> None:
        encoder = anywhere if _SPACE_RUN.search(part) else single
        ids.extend(encoder.encode(part, allowed_special="all"))

    for run in _LONG_SPACE_RUN.finditer(text):
        # A run is one word, but leaves its last character to text that follows.
        ends = run.end() == len(text) or text.startswith(tuple(SPECIAL_TOKENS), run.end())
        end = run.end() - (not ends)
        encode(text[start:run.start()])
        ids.extend(word.encode_ordinary(text[run.start():end]))
        start = end
    encode(text[start:])
    return np.array([*ids, end_token], dtype="<u4")


def token_pieces(tokenizer_folder: str | None = None, most: int = SEQUENCE_TOKENS):
    """A column function: text to its pieces of at most ``most`` tokens.

    Only longer texts are cut, and all their pieces but the first are full.
    Null counts as empty text, which is the end token alone.  ``tokenizer_folder``
    holds the vocabulary file on every machine; by default it is TOKENIZER_DIR.
    """
    folder = tokenizer_folder or os.environ["TOKENIZER_DIR"]

    def cut(text: str | None) -> list[dict]:
        ids = token_ids(text or "", folder)
        starts = [0, *range(len(ids) % most or most, len(ids), most)]
        return [{"piece": n, "start": start, "tokens": ids[start:end].tobytes()}
                for n, (start, end) in enumerate(zip(starts, [*starts[1:], len(ids)]))]

    @F.arrow_udf(PIECES)
    def pieces(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct({"piece": pa.int32(), "start": pa.int64(), "tokens": pa.binary()}))
        return pa.array((cut(t) for t in texts.to_pylist()), kind)
    return pieces


class CapacityTree:
    """Which remaining capacities have open sequences; finds the least that fits."""

    def __init__(self, capacity: int) -> None:
        self.leaves = 1 << capacity.bit_length()
        self.open = [False] * (2 * self.leaves)

    def mark(self, room: int, is_open: bool) -> None:
        node = self.leaves + room
        self.open[node] = is_open
        while node > 1:
            node //= 2
            self.open[node] = self.open[2 * node] or self.open[2 * node + 1]

    def tightest(self, length: int) -> int | None:
        """The least open capacity of at least ``length``."""
        node = self.leaves + length
        while not self.open[node]:
            while node % 2:  # a right child has nothing further right below its parent
                node //= 2
                if node <= 1:
                    return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.open[2 * node])
        return node - self.leaves


def pack_lengths(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over ``counts`` pieces of each length.

    Returns runs ``(length, first, last, sequence, offset, each)``: of the pieces
    of that length, those ranked ``first`` to ``last`` go into the sequences from
    ``sequence`` on, ``each`` to a sequence, beginning at ``offset``.
    """
    rooms: dict[int, list[tuple[int, int]]] = defaultdict(list)  # (first sequence, how many) by room left
    tree, runs, sequences = CapacityTree(capacity), [], 0

    def add(room: int, first: int, many: int) -> None:
        if many and room:
            rooms[room].append((first, many))
            tree.mark(room, True)

    for length in sorted(counts, reverse=True):
        placed, total = 0, counts[length]
        while placed < total:
            room = tree.tightest(length)
            if room is None:
                opened = -(-(total - placed) // (capacity // length))
                add(capacity, sequences, opened)
                sequences += opened
                continue
            first, many = rooms[room].pop()
            if not rooms[room]:
                tree.mark(room, False)
            each = room // length
            items = min(many * each, total - placed)
            runs.append((length, placed, placed + items - 1, first, capacity - room, each))
            filled, rest = divmod(items, each)
            add(room - each * length, first, filled)
            add(room - rest * length, first + filled, int(rest > 0))
            add(room, first + filled + (rest > 0), many - filled - (rest > 0))
            placed += items
    return runs


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    All columns stay and are written once to the shared folder, so leave out
    what is not needed.  Repeated rows are packed like any others; an empty
    table stays empty.
    """
    spark = pieces.sparkSession
    rows = stage_table(pieces.withColumn("_row", F.monotonically_increasing_id()), "pieces")
    # A full piece is a sequence of its own.
    full = rows.where(F.col("length") >= capacity).select(
        *pieces.columns, (-1 - F.col("_row")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    # The upper bits of _row number the task that wrote the row.
    rest = rows.where(F.col("length") < capacity).withColumn("_task", F.shiftright("_row", 33))
    counts = stage_table(rest.groupBy("length", "_task").agg(F.count(F.lit(1)).alias("rows")), "lengths")
    totals = {r["length"]: r["rows"] for r in counts.groupBy("length").agg(F.sum("rows").alias("rows")).collect()}
    runs = spark.createDataFrame(
        pack_lengths(totals, capacity), "_length long, _first long, _last long, _sequence long, _offset long, _each long")
    earlier = Window.partitionBy("length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select(F.col("length").alias("_of"), F.col("_task").alias("_by"),
                           F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("length", "_task").orderBy("_row")) - 1
    ranked = (rest.withColumn("_within", within)
              .join(before, (F.col("length") == F.col("_of")) & (F.col("_task") == F.col("_by")))
              .withColumn("_rank", F.col("_within") + F.col("_before")))
    # The runs depend on the capacity, not on the corpus, so they fit a broadcast.
    placed = ranked.join(F.broadcast(runs), (F.col("length") == F.col("_length"))
                         & F.col("_rank").between(F.col("_first"), F.col("_last")))
    step = F.col("_rank") - F.col("_first")
    return full.unionByName(placed.select(
        *pieces.columns, (F.col("_sequence") + F.floor(step / F.col("_each"))).alias("sequence_id"),
        (F.col("_offset") + step % F.col("_each") * F.col("length")).alias("offset")))


def _packed(documents: DataFrame) -> DataFrame:
    pieces = documents.select("doc_id", F.inline(token_pieces()("text")))
    return pack(pieces.select("doc_id", "piece", "start", (F.octet_length("tokens") / 4).cast("long").alias("length"),
                              F.crc32("tokens").alias("ids_crc32")))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in the training sequences."""
    return _packed(spark.read.parquet(table_path(folder, "documents")))


def packed_corpus(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """As ``packed_documents``, for documents that earlier steps have kept."""
    return _packed(documents)
