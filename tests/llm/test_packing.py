import os

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shopfloor.llm.packing import END_TOKEN, pack, pack_lengths, token_ids, token_pieces


def _one_by_one(lengths, capacity):
    """Sequences needed by plain best-fit decreasing."""
    rooms = []
    for length in sorted(lengths, reverse=True):
        fitting = [(room, i) for i, room in enumerate(rooms) if room >= length]
        if fitting:
            rooms[min(fitting)[1]] -= length
        else:
            rooms.append(capacity - length)
    return len(rooms)


def _places(runs):
    return [(seq + i // each, offset + i % each * length, length)
            for length, first, last, seq, offset, each in runs for i in range(last - first + 1)]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 20), max_size=80))
def test_lengths_pack_as_best_fit_decreasing(lengths):
    counts = {n: lengths.count(n) for n in set(lengths)}
    places = _places(pack_lengths(counts, 20))
    assert sorted(n for _, _, n in places) == sorted(lengths)
    ends = {}
    for sequence, offset, length in sorted(places):
        assert offset == ends.get(sequence, 0)
        ends[sequence] = offset + length
    assert all(end <= 20 for end in ends.values())
    assert len(ends) == _one_by_one(lengths, 20)


@settings(max_examples=150, deadline=None)
@given(st.text(max_size=60))
@example("One <|endoftext|> two  <|endoftext|><|endoftext|>\n")
def test_token_ids_match_the_tokenizer_file(text):
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    assert token_ids(text, folder).tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, END_TOKEN]


@pytest.mark.parametrize("text", [
    "a" + " " * 2_000_000 + "b", "\n" * 12_000, "x  " + " \n" * 9000 + "\tword" + "\u3000" * 10_000 + "<|endoftext|>  y",
    " " * 10_000 + "\n." + " " * 30_000 + "\x1c" + "\r\n" * 8000 + "7"])
def test_long_white_space_has_the_ids_of_the_tokenizer_file(text):
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    assert token_ids(text, folder).tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, END_TOKEN]


def test_pieces_and_sequences_of_odd_rows(spark):
    texts = [(1, None, "x"), (1, None, "x"), (2, "", "x"), (3, "word " * 50, "x"), (None, "a b c", "x")]
    rows = spark.createDataFrame(texts, "doc_id long, text string, sequence string")
    pieces = rows.selectExpr("doc_id", "text", "sequence").select(
        "doc_id", "sequence", token_pieces(most=16)("text").alias("p")).selectExpr(
        "doc_id", "sequence", "inline(p)").selectExpr("*", "octet_length(tokens) div 4 as length")
    found = pack(pieces, 16).collect()
    cut = sorted((r.piece, r.start, r.length) for r in found if r.doc_id == 3)
    assert cut[0][0] == 0 and all(length == 16 for piece, _, length in cut if piece)
    assert [start for _, start, _ in cut] == [sum(c[2] for c in cut[:i]) for i in range(len(cut))]
    assert sum(r.length == 1 for r in found) == 3  # null and empty texts hold their end token
    ends = {}
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 16
    assert pack(pieces.limit(0), 16).count() == 0
