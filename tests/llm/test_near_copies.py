import itertools
import random

from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shopfloor.llm import components
from shopfloor.llm.components import connected_components
from shopfloor.llm.near_copies import close_fingerprints, distinct_documents, near_copies, simhash
from shopfloor.session import stage_table


def test_fingerprint_is_a_majority_vote():
    words = "a b c a b c d".split()
    hashes = [xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(5)]
    want = sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > 5)
    assert simhash(b"A b\tC a\nb c D") == want
    assert simhash(b"One two") == xxh64_intdigest("one two", 42)
    assert simhash(b" \n") == 0


def test_close_fingerprints_match_brute_force(spark):
    draw = random.Random(3)
    values = {draw.getrandbits(64) for _ in range(40)}
    for value in list(values):
        for _ in range(6):
            values.add(value ^ sum(1 << b for b in draw.sample(range(64), draw.randint(1, 5))))
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    found = close_fingerprints(spark.createDataFrame([(v,) for v in signed], "fingerprint long")).collect()
    want = {(a, b) for a, b in itertools.permutations(signed, 2) if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 3}
    assert len(found) == len(want) and {tuple(r) for r in found} == want


def test_variants_of_fingerprints_are_never_broadcast(spark):
    few = spark.range(100).toDF("fingerprint")
    assert "Broadcast" not in close_fingerprints(few)._jdf.queryExecution().executedPlan().toString()


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(1, 30)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 201), (201, 200), (None, 5)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "node long, other long")).collect()}
    assert found == {i: 1 for i in range(1, 31)} | {i: 100 for i in range(100, 140)} | {200: 200, 201: 200}
    assert connected_components(spark.createDataFrame([], "node long, other long")).count() == 0


def test_each_step_towards_components_is_written(spark, monkeypatch):
    joins = []

    def stage(df, name):
        joins.append(df._jdf.queryExecution().optimizedPlan().toString().count("Join "))
        return stage_table(df, name)

    monkeypatch.setattr(components, "stage_table", stage)
    assert connected_components(spark.createDataFrame([(1, 2), (2, 3), (3, 4)], "node long, other long")).count() == 4
    assert max(joins) == 1


def test_one_document_of_each_group_stays(spark):
    base = " ".join(f"word{i}" for i in range(400))
    rows = [(5, base), (3, base + " more"), (3, base + " more"), (9, "other text entirely"), (9, base), (None, None), (None, ""), (11, "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string").withColumn("group", F.lit("kept"))
    groups = {(r.doc_id, r.component_id) for r in near_copies(documents).collect()}
    assert groups == {(5, 3), (3, 3), (9, 9), (9, 3), (None, None), (11, 11)}
    kept = distinct_documents(spark, documents, "")
    assert kept.columns == documents.columns
    assert sorted((r.doc_id or 0, (r.text or "")[:5]) for r in kept.collect()) == [(0, ""), (3, "word0"), (9, "other"), (11, "x")]
    assert distinct_documents(spark, documents.limit(0), "").count() == 0
