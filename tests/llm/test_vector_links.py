import numpy as np

from shopfloor.llm import vector_links as links


def test_links_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(links, "BLOCK_VECTORS", 40)
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(12, 8))
    vectors = [(centres[i % 12] + draw.normal(size=8) * 0.25).tolist() for i in range(300)]
    vectors += [vectors[0]] * 5 + [(np.array(vectors[1]) * 1e-200).tolist()]
    rows = [(i, v, i % 12 % 2) for i, v in enumerate(vectors)]
    odd = [(1000, None, 1), (1001, [0.0] * 8, 1), (1002, [1.0, None] + [0.0] * 6, 1), (1003, [float("nan")] * 8, 1),
           (1004, vectors[0], None), (1005, [1.0, 2.0], 0), (1006, [float("inf")] * 8, 0), (1007, [], 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: (r.n_links, r.component_id) for r in links.vector_links(table).collect()}
    unit, label = links.unit_rows(vectors), np.array([r[2] for r in rows])
    close = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(close, False)
    group = np.arange(len(rows))
    for _ in rows:
        group = np.minimum(group, np.where(close, group, len(rows)).min(axis=1))
    assert {i: found[i] for i in range(len(rows))} == {i: (int(n), int(g)) for i, (n, g) in enumerate(zip(close.sum(axis=1), group))}
    assert all(found[i] == (0, i) for i, _, _ in odd)
    assert links.vector_links(table.limit(0)).count() == 0
