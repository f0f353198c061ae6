import hashlib
from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from shopfloor.llm import manifest


def _digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def _leaf(*values):
    return _digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def _levels(nodes):
    """All levels of a tree, worked out at once."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_digest(*levels[-1][i:i + 3]) for i in range(0, len(levels[-1]), 3)])
    return levels


def _siblings(levels, index):
    found = []
    for level in levels[:-1]:
        first = index - index % 3
        found.append((level[first:index], level[index + 1:first + 3]))
        index //= 3
    return found


def _by_hand(rows):
    """Expected entries for ``doc_id, source, lang, n_chars, text, copied text``."""
    sources = defaultdict(list)
    for row in rows:
        sources[row[1]].append(row)
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: _levels([_leaf(*r[:5]) for r in sorted(sources[s])]) for s in order}
    top = _levels([trees[s][-1][0] for s in order])
    found = {}
    for place, source in enumerate(order):
        for index, row in enumerate(sorted(sources[source])):
            path = _siblings(trees[source], index) + _siblings(top, place)
            folded = _leaf(*row[:4], row[5])
            for left, right in path:
                folded = _digest(*left, folded, *right)
            root = top[-1][0]
            found[row[0]] = (trees[source][0][index], trees[source][-1][0], root,
                             _digest(*[d for run in path for side in run for d in side]), folded, folded == root)
    return found


@settings(max_examples=60, deadline=None)
@given(st.integers(1, 90), st.integers(0, 2))
def test_positions_and_paths_lead_to_the_root(many, more):
    leaves = [hashlib.sha256(str(i).encode()).digest() for i in range(many)]
    height = manifest.tree_levels(many) + more
    log = manifest.postorder_log(leaves, height)
    for i, leaf in enumerate(leaves):
        at = 32 * manifest.postorder_position(many, height, 0, i)
        assert log[at:at + 32] == leaf
        assert manifest.folded_root(leaf, manifest.sibling_runs(log, many, height, i)) == log[-32:]


def test_entries_match_a_tree_built_at_once(spark, monkeypatch):
    monkeypatch.setattr(manifest, "TIER_LEVELS", 1)  # many tiers on few rows
    # Made-up documents; the copies of every third one are changed.
    sources = [None, "b", "ä", "a", ""]
    rows = [(i, sources[0 if i < 40 else i % 5], "en" if i % 7 else None, i if i % 4 else None,
             f"tëxt {i}\n" if i % 11 else None, f"text {i}" if i % 3 == 0 else f"tëxt {i}\n" if i % 11 else None) for i in range(64)]
    schema = "doc_id long, source string, lang string, n_chars long, text string, copy string"
    table = spark.createDataFrame(rows, schema).withColumn("tree", manifest.F.lit("x")).repartition(5)
    found = {r.doc_id: tuple(r)[1:] for r in manifest.document_proofs(table, {"text": "copy"}).collect()}
    assert found == _by_hand(rows)
    assert {i for i, r in found.items() if not r[-1]} == {i for i in range(64) if rows[i][4] != rows[i][5]}


def test_small_tables(spark):
    schema = "doc_id long, source string, lang string, n_chars long, text string"
    alone = spark.createDataFrame([(None, None, None, None, None)], schema)
    leaf = _leaf(*[None] * 5)
    assert [tuple(r) for r in manifest.document_proofs(alone).collect()] == [(None, leaf, leaf, leaf, _digest(), leaf, True)]
    assert manifest.document_proofs(alone.limit(0)).count() == 0
    twins = spark.createDataFrame([(1, "a", "en", 1, "x")] * 4, schema)
    entries = manifest.document_proofs(twins).collect()
    assert len(entries) == 4 and all(r.verified for r in entries)
