import math
import random
import re

from shopfloor.llm import ranked_search


def _terms(text):
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def _by_hand(documents, queries, best):
    """Every document scored for every query."""
    texts = {i: _terms(t) for i, t in documents}
    many, total = sum(bool(t) for t in texts.values()), sum(map(len, texts.values()))
    expected = []
    for item, query in queries:
        scores = []
        for i, terms in texts.items():
            score = 0
            for term in set(_terms(query)) & set(terms):
                holding = sum(term in t for t in texts.values())
                weight = math.floor(1000 * math.log((2 * many + 2) / (2 * holding + 1)))
                measure = 100 - 50 + (50 * len(terms) * many) // total
                score += weight * (1000000000 * terms.count(term) // (1000 * terms.count(term) + 20 * measure))
            if score > 0:
                scores.append((-score, i))
        expected += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:best], 1)]
    return expected


def test_ranks_match_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "SKETCH_WIDTH", 16)  # many words meet
    monkeypatch.setattr(ranked_search, "BATCH_DOCUMENTS", 7)
    draw = random.Random(3)
    vocabulary = [f"Wörd{i}" for i in range(60)] + ["a-b", "É", "é", "x_y", "7"]
    documents = [(i, " ".join(draw.choices(vocabulary, k=int(draw.paretovariate(0.8))))[:5000]) for i in range(150)]
    documents += [(150 + i, documents[0][1]) for i in range(12)] + [(200, None), (201, ""), (202, "?! -")]
    queries = [(i, " ".join(draw.choices(vocabulary, k=5))) for i in range(8)] + [(8, None), (9, "unheard"), (10, ""), (11, documents[0][1])]
    table = spark.createDataFrame(documents, "doc_id long, text string").selectExpr("*", "'x' AS item_id", "1 AS rank").repartition(4)
    asked = spark.createDataFrame(queries, "item_id long, text string").selectExpr("*", "0 AS doc_id")
    found = ranked_search.ranked_documents(table, asked, 10)
    assert sorted(map(tuple, found.collect())) == _by_hand(documents, queries, 10)
    monkeypatch.setattr(ranked_search, "PASS_QUERIES", 4)
    assert sorted(map(tuple, ranked_search.ranked_documents(table, asked, 10).collect())) == _by_hand(documents, queries, 10)
    assert ranked_search.ranked_documents(table.limit(0), asked).count() == 0
    assert ranked_search.ranked_documents(table, asked.limit(0)).count() == 0


def test_few_documents_are_scored_in_full():
    draw = random.Random(4)
    texts = [" ".join(f"w{int(draw.paretovariate(0.7)) % 5000}" for _ in range(80)).encode() for _ in range(4000)]
    query = {word: 5000 for word in set(texts[17].split()[:12])}
    state = ranked_search.BestDocuments([query], len(texts), 80 * len(texts), 5)
    for start in range(0, len(texts), 256):
        state.add(list(range(start, min(start + 256, len(texts)))), texts[start:start + 256])
    assert state.found[0][0][2] == 17
    assert state.scored < len(texts) / 4
