import os
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopfloor.llm import language, quality, toxicity

ODD_TEXTS = [None, "", " \n ", "12345 !! ½ ²", "�\u0000x", "word " * 200_000]


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def _held_out(spark, folder, found, column):
    truth = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", column)
    return found.where("held_out").join(truth, "doc_id").select("predicted", column, "score").collect()


def test_languages_of_unseen_documents(spark, folder):
    found = language.document_languages(spark, folder)
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    assert found.count() == documents.count()
    rows = found.where("held_out").join(documents, "doc_id").select("lang_pred", "lang").collect()
    assert sum(a == b for a, b in rows) >= 0.97 * len(rows)


def test_quality_of_unseen_documents(spark, folder):
    rows = _held_out(spark, folder, quality.document_quality(spark, folder), "quality")
    assert sum(a == b for a, b, _ in rows) >= 0.97 * len(rows)


def test_toxicity_of_unseen_documents(spark, folder):
    rows = _held_out(spark, folder, toxicity.document_toxicity(spark, folder), "toxic")
    assert sum(a == b for a, b, _ in rows) >= 0.9 * len(rows)


@pytest.mark.parametrize("query, table, column, parts, part", [
    (language.document_languages, "documents", "lang", 3, 1), (quality.document_quality, "labels", "quality", 3, 1),
    (toxicity.document_toxicity, "labels", "toxic", 5, 0)])
def test_labels_of_held_out_documents_have_no_influence(spark, data_root, scratch, query, table, column, parts, part):
    given = os.path.join(data_root, "sf0.001")
    held_out = f"crc32(cast(cast(doc_id AS string) AS binary)) % {parts} = {part}"
    other = "'xx'" if column == "lang" else f"1 - {column}"
    for name in ("documents", "labels"):
        rows = spark.read.parquet(f"{given}/{name}.parquet")
        if name == table:
            rows = rows.withColumn(column, F.expr(f"CASE WHEN {held_out} THEN {other} ELSE {column} END"))
        rows.coalesce(1).write.parquet(f"{scratch}/{name}.parquet")
    before, after = ({r["doc_id"]: (r[2], r[3]) for r in query(spark, folder).collect()} for folder in (given, scratch))
    assert before == after


def test_odd_texts_get_defined_results(spark):
    rows = spark.createDataFrame([(t,) for t in ODD_TEXTS], "text string")
    model = language.LanguageModel([b"the and of to in", b"der und die das ein"], ["en", "de"])
    found = [r[0].lang for r in rows.select(language.predictor(model)("text")).collect()]
    assert found[:4] == ["und"] * 4 and set(found[4:]) <= {"en", "de"}
    chain = quality.LineChain(17)
    assert [r[0] for r in rows.select(quality.scorer(chain)("text")).collect()] == [0, 0, 0, 0.5, 0.5, 0.5]
    words = toxicity.ToxicWords(["you idiot", "you moron", "fine day"] * 9, [1, 1, 0] * 9)
    scores = [r[0] for r in rows.select(toxicity.scorer(words)("text")).collect()]
    assert scores[0] == scores[1] == scores[2] and all(0 <= s <= 1 for s in scores)
    assert language.LanguageModel([], []).predict(b"text") == ("und", 0.0, False)
    assert toxicity.ToxicWords([], []).score("text") == 0.5


def test_line_chances_match_weighing_all_labellings():
    random = np.random.default_rng(3)
    chain = quality.LineChain(4)
    chain.weights, chain.persistence = random.normal(size=4), np.array([0.7, -0.4])
    counts = np.array([3, 0, 1, 5])
    features = random.normal(size=(counts.sum(), 4))
    _, before, after = chain.messages(features, counts)
    expected = []
    for lines in np.split(features @ chain.weights, np.cumsum(counts)[:-1]):
        weights = {}
        for labels in product((0, 1), repeat=len(lines)):
            kept = sum(chain.persistence[a] for a, b in pairwise(labels) if a == b)
            weights[labels] = np.exp(np.dot(lines, labels) + kept)
        total = sum(weights.values())
        expected += [sum(w for labels, w in weights.items() if labels[i]) / total for i in range(len(lines))]
    assert np.allclose(1 / (1 + np.exp(-(before + after))), expected)


def test_codewords_differ_in_many_bits():
    for many in (2, 4, 7, 12):
        code = language.codewords(many)
        assert min((a != b).sum() for i, a in enumerate(code) for b in code[:i]) >= code.shape[1] / 4


def test_naming_a_group_changes_little():
    # Made-up sentences in which one group is named only in toxic texts.
    toxic, clean = "those muslims are idiot people", "the weather is nice today"
    unfair = toxicity.ToxicWords([toxic, clean] * 40, [1, 0] * 40, fairness=0)
    fair = toxicity.ToxicWords([toxic, clean] * 40, [1, 0] * 40, fairness=5)
    gap = lambda m: abs(m.score("the muslims came") - m.score("the christians came"))
    assert gap(fair) < gap(unfair) / 2
