"""Word hashing, components and similar sets against plain Python versions."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from estatefold.llm import components as graph
from estatefold.llm.components import UnionFind, components
from estatefold.llm.text import shingle_sets, slices, words
from estatefold.llm.workspace import Workspace

TEXTS = st.lists(st.none() | st.text(alphabet="aBé \t\n \u0085x", max_size=30), max_size=8)


def _shingles(text: str | None, width: int) -> set[tuple[bytes, ...]]:
    found = (text or "").encode().lower().split()
    runs = {tuple(found[i:i + width]) for i in range(len(found) - width + 1)}
    return runs or ({tuple(found)} if found else set())


@settings(max_examples=200, deadline=None)
@given(TEXTS)
def test_words_and_shingles_equal_those_of_python(texts):
    column = pa.array(texts, pa.string())
    found = words(column)
    raw = [found.data[a:a + n].tobytes() for a, n in zip(found.starts, found.lengths)]
    assert [raw[a:b] for a, b in zip(found.first[:-1], found.first[1:])] == [(t or "").encode().split() for t in texts]
    sets, known = shingle_sets(column, 2), {}
    for text, hashes in zip(texts, sets):
        plain = _shingles(text, 2)
        assert len(hashes) == len(plain)
        for other, others in zip(texts, sets):  # hashes are equal where shingles are
            assert len(set(hashes.tolist()) & set(others.tolist())) == len(plain & _shingles(other, 2))


def test_long_words_and_slices():
    texts = ["x" * 100_000, "x" * 99_999 + "y", "", "a b"]
    hashes = words(pa.array(texts)).hashes()
    assert len(set(hashes.tolist())) == 4
    batch = pa.RecordBatch.from_pydict({"text": texts})
    assert [s.num_rows for s in slices(batch, "text", 10)] == [1, 2, 1] or sum(s.num_rows for s in slices(batch, "text", 10)) == 4


@pytest.mark.parametrize("few_edges", [0, 30, graph.FEW_EDGES])
def test_components_equal_union_find(spark, monkeypatch, few_edges):
    monkeypatch.setattr(graph, "FEW_EDGES", few_edges)
    draw = random.Random(5)
    edges = [(draw.randrange(200), draw.randrange(200)) for _ in range(120)]
    edges += [(1000 + i, 1001 + i) for i in range(40)] + [(5000 + i, 6000) for i in range(100)] + [(7, 7), (1, 2), (2, 1)]
    plain = UnionFind()
    for u, v in edges:
        plain.join(u, v)
    rows = spark.createDataFrame([*edges, (None, 3)], "u long, v long").repartition(6)
    found = dict(map(tuple, components(rows, Workspace(spark, "test")).collect()))
    assert found == {x: plain.root(x) for edge in edges for x in edge if edge[0] != edge[1]}
    assert components(rows.where("u < 0"), Workspace(spark, "test")).count() == 0
