import numpy as np

from shopfloor.llm import nearest_vectors as near

SCHEMA = "vec_id long, embedding array<double>"


def _clusters(many, wide, seed):
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(many // 40, wide))
    return np.repeat(centres, 40, axis=0) + draw.normal(size=(many // 40 * 40, wide)) * 0.2


def _by_hand(rows, queries, best):
    ids, vectors = np.array([i for i, _ in rows]), np.array([v for _, v in rows])
    expected = []
    for query in queries:
        products = (vectors * vectors[ids == query][0]).sum(axis=1)
        order = [i for i in np.lexsort((ids, -products)) if ids[i] != query][:best]
        expected += [(query, rank, int(ids[i]), float(products[i])) for rank, i in enumerate(order, 1)]
    return expected


def test_full_reach_gives_the_exact_neighbours(spark, monkeypatch):
    monkeypatch.setattr(near, "WANTED_RECALL", 1.0)
    monkeypatch.setattr(near, "BLOCK_VECTORS", 50)
    monkeypatch.setattr(near, "BLOCK_QUERIES", 7)
    # Few different lengths and directions, so that many products tie; one vector is frequent.
    vectors = np.round(_clusters(320, 4, 1)).tolist() + [[1.0, 0.0, 2.0, 0.0]] * 90
    rows = [(i, v) for i, v in enumerate(vectors) if any(v)]
    odd = [(None, vectors[0]), (9000, None), (9010, [0.0] * 4), (9020, [1.0, None, 0.0, 0.0]), (9030, [float("nan")] * 4),
           (9040, [float("inf"), 0.0, 0.0, 0.0]), (9050, []), (9060, [1.0, 2.0])]
    table = spark.createDataFrame(rows + odd, SCHEMA).selectExpr("*", "1 AS score", "2 AS `group`").repartition(3)
    found = near.nearest_vectors(table, table.where("vec_id % 10 = 0"), 6)
    every = _by_hand(rows, [i for i, _ in rows if i % 10 == 0], 6)
    matching = len(set(map(tuple, found.collect())) & set(every))
    assert matching >= 0.99 * len(every)  # the reach is measured on a part of the vectors
    assert found.groupBy("query_id").count().where("count <> 6").count() == 0
    assert near.nearest_vectors(table.limit(0), table).count() == 0
    assert near.nearest_vectors(table, table.limit(0)).count() == 0
    two = spark.createDataFrame([(1, [1.0, 2.0]), (2, [2.0, 1.0])], SCHEMA)
    assert sorted(map(tuple, near.nearest_vectors(two, two).collect())) == [(1, 1, 2, 4.0), (2, 1, 1, 4.0)]
    assert near.nearest_vectors(two.limit(1), two.limit(1)).count() == 0


def test_few_lists_find_nearly_all_neighbours():
    vectors = _clusters(8000, 24, 2)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)  # as most embeddings come
    index = near.PostingLists(vectors[::2], 1.0, 10)
    posted = index.posted(index.stored(vectors))
    sizes = np.bincount([p[0] for p in posted], minlength=len(index.centres))
    selected = index.selected(index.asked(vectors[::50]), sizes, 11)
    assert min(sizes[s].sum() for s in selected) >= 11
    found = [bool(set(lists) & set(posted[other])) for query, lists in enumerate(selected)
             for other in np.argsort(-(vectors @ vectors[query * 50]))[:10]]
    assert np.mean(found) >= 0.9
    assert np.mean([len(s) for s in selected]) < len(index.centres) / 10
    assert max(len(part) for part in near.balanced_lists(vectors, 40)) <= 40


def test_graph_search_finds_the_lists_in_reach():
    index = near.PostingLists(_clusters(4000, 8, 3), 10.0)
    points = index.asked(_clusters(400, 8, 4))
    distances = np.sqrt(near.squared_distances(points, index.centres))
    found = index.selected(points, np.ones(len(index.centres), dtype=int), 1)
    wanted = [set(np.flatnonzero(row <= max(row.min(), index.usual) * index.reach)) for row in distances]
    assert sum(len(w & set(f)) for w, f in zip(wanted, found)) >= 0.95 * sum(map(len, wanted))
