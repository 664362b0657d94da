"""Lexical search, centroid clustering and best-fit packing against brute-force versions."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from estatefold.llm.best_fit import END_OF_DOCUMENT, WINDOW, best_fit_decreasing, pack_best_fit
from estatefold.llm.centroid_clustering import assign, bound_losses, cluster_vectors, sphere_drift
from estatefold.llm.lexical_search import Scorer, search_documents

DRAW = random.Random(11)
NUMBERS = np.random.default_rng(11)


# ------------------------------------------------------------------ search


def _terms(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", lower)


def _ranked(docs, items, best=10):
    counted = [(doc_id, Counter(_terms(text))) for doc_id, text in docs]
    counted = [(doc_id, tf) for doc_id, tf in counted if tf]
    total, df = sum(sum(tf.values()) for _, tf in counted), Counter(t for _, tf in counted for t in tf)
    found = []
    for item_id, text in items:
        scores = []
        for doc_id, tf in counted:
            m = 10 + 90 * sum(tf.values()) * len(counted) // total
            score = sum(
                math.floor(1000 * math.log((2 * len(counted) + 2) / (2 * df[t] + 1))) * (1_000_000_000 * tf[t] // (1000 * tf[t] + 8 * m))
                for t in set(_terms(text)) & tf.keys()
            )
            scores.append((-score, doc_id is None, doc_id or 0, doc_id))
        rows = [(-s, d) for s, *_, d in sorted(scores) if s < 0][:best]
        found += [(item_id, rank, doc_id, score) for rank, (score, doc_id) in enumerate(rows, 1)]
    return sorted(found, key=str)


def test_search_agrees_with_scoring_every_document(spark):
    vocabulary = [*"the of and to in".split() * 8, "Étude", "étude", "naïve", "x1", "42", *("w" + chr(97 + i % 26) * (1 + i % 5) for i in range(60))]
    phrase = lambda n: "".join(DRAW.choice(vocabulary) + DRAW.choice([" ", " ", ", ", "\n", "-", "_", "\x7f"]) for _ in range(n))
    docs = [(i, phrase(DRAW.randint(1, 60))) for i in range(600)]
    docs += [(1000 + i, docs[i % 3][1]) for i in range(300)]  # large groups of copies
    docs += [(1000 + i, docs[i][1].upper()) for i in range(40)] + [(5, "x1 naïve"), (None, "x1 naïve")]
    docs += [(2000, None), (2001, ""), (2002, " -- \n"), (2003, "the " * 50_000)]
    items = [(i, phrase(DRAW.randint(1, 30))) for i in range(70)] + [(100, None), (101, "?!"), (102, "unseen"), (103, "naïve x1 x1"), (None, "42")]
    rows = spark.createDataFrame([(*d, "clash") for d in docs], "doc_id long, text string, terms string").repartition(5)
    queries = spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, score int")
    found = search_documents(rows, queries)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted((tuple(r) for r in found.collect()), key=str) == _ranked(docs, items)
    assert search_documents(rows.where("doc_id < 0"), queries).count() == search_documents(rows, queries.where("item_id < 0")).count() == 0


def test_rows_of_one_item_are_searched_together(spark):
    docs = spark.createDataFrame([(1, "red brick"), (2, "blue"), (3, "green")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "red"), (7, "blue red")], "item_id long, text string")
    found = sorted(tuple(r)[:3] for r in search_documents(docs, items).collect())
    assert found == [(7, 1, 2), (7, 2, 1)]


def test_classes_added_in_any_order_keep_the_same_best():
    scorer = Scorer([np.array([0, 1]), np.array([1])], np.array([5, 7]), best=2)
    scorer.add(np.array([[5, 0], [5, 3]]), np.array([0, 1]), np.array([9, 4]))
    scorer.add(np.array([[5, 3], [6, 1]]), np.array([2, 3]), np.array([2, 1]))
    assert scorer.kept.tolist() == [[0, 6, 3, 1], [0, 5, 2, 2], [1, 3, 2, 2], [1, 3, 1, 4]]


# -------------------------------------------------------------- clustering


def _lloyd(rows):
    kept = [(i, v) for i, v in rows if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    scaled = [(i, [math.floor(256 * x) for x in v]) for i, v in kept]
    start = sorted((r for r in scaled if r[0] is not None), key=lambda r: hashlib.sha256(f"2:{r[0]}".encode()).hexdigest())
    centroids = [v for _, v in start[:40]]
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))
    for _ in range(5):
        members = {}
        for _, v in scaled:
            members.setdefault(nearest(v)[1], []).append(v)
        for k, vectors in members.items():
            centroids[k] = [sum(c) // len(vectors) for c in zip(*vectors)]
    found = [(i, *nearest(v)) for i, v in scaled]
    sums = Counter()
    for _, distance, k in found:
        sums[k] += distance
    digest = lambda k: hashlib.sha256(",".join(map(str, centroids[k])).encode()).hexdigest()
    return sorted((i, k, d, sums[k], sum(sums.values()), digest(k)) for i, d, k in found)


def test_clusters_agree_with_plain_lloyd(spark):
    centers = NUMBERS.normal(size=(12, 64))
    rows = [(i, (centers[i % 12] + NUMBERS.normal(size=64) * 0.6).tolist()) for i in range(900)]
    rows += [(1000 + i, rows[0][1]) for i in range(300)] + [(2000, [0.0] * 64), (2001, [-3000.5] * 64), (7, rows[8][1])]
    odd = [(3000, None), (3001, []), (3002, [1.0] * 63), (3003, [None] * 64), (3004, [math.nan] * 64), (3005, [math.inf] * 64)]
    table = spark.createDataFrame([(*r, 1) for r in rows + odd], "vec_id long, embedding array<double>, cluster int").repartition(4)
    found = cluster_vectors(table)
    assert found.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    assert sorted(tuple(r) for r in found.collect()) == _lloyd(rows)
    assert cluster_vectors(table.where("vec_id >= 3000")).count() == 0
    few = [r for r in rows if r[0] < 3]
    assert sorted(tuple(r) for r in cluster_vectors(table.where("vec_id < 3")).collect()) == _lloyd(few)


def test_sphere_drift_is_a_bound_below_the_full_drift():
    old, shift = NUMBERS.normal(size=(50, 8)) * 3, NUMBERS.normal(size=(50, 8)) * 0.3
    new, center, tighter = old + shift, np.zeros(8), 0
    full = np.linalg.norm(shift, axis=1)
    for radius in (0.0, 0.5, 2.0, 9.0):
        bound = sphere_drift(center, radius, old, new)
        points = NUMBERS.normal(size=(4000, 8))
        points *= radius * NUMBERS.random((4000, 1)) ** 0.1 / np.linalg.norm(points, axis=1, keepdims=True)
        nearer = np.linalg.norm(points[:, None] - old, axis=2) - np.linalg.norm(points[:, None] - new, axis=2)
        assert (nearer.max(axis=0) <= bound + 1e-12).all() and (bound <= full + 1e-12).all()
        tighter += (bound < 0.9 * full).sum()
    assert tighter > 50


def test_bounds_spare_most_vectors_and_change_no_cluster():
    centers = NUMBERS.integers(-2000, 2000, (10, 64))
    vectors = centers[np.arange(2000) % 10] + NUMBERS.integers(-60, 60, (2000, 64))
    old = centers + NUMBERS.integers(-40, 40, (10, 64))
    cluster, distance, lower, compared = assign(vectors, old, np.zeros(2000, np.int64), np.zeros(2000))
    assert compared == 2000
    radii = np.array([distance[cluster == k].max() ** 0.5 for k in range(10)])
    moved = assign(vectors, centers, cluster, lower - bound_losses(old, centers, radii)[cluster])
    scan = assign(vectors, centers, np.zeros(2000, np.int64), np.zeros(2000))
    assert moved[3] < 200 and (moved[0] == scan[0]).all() and (moved[1] == scan[1]).all()


# ----------------------------------------------------------------- packing


@pytest.mark.parametrize("window", [10, 64])
def test_best_fit_takes_the_tightest_sequence(window):
    for _ in range(100):
        lengths = NUMBERS.integers(1, window + 1, NUMBERS.integers(0, 60))
        sequences, offsets = best_fit_decreasing(lengths, window)
        rooms = []  # plain best fit: look through all sequences
        for length in sorted(lengths.tolist(), reverse=True):
            fitting = [r for r in rooms if r >= length]
            if fitting:
                rooms.remove(min(fitting))
            rooms.append((min(fitting) if fitting else window) - length)
        filled = np.bincount(sequences, lengths, minlength=0) if len(lengths) else np.zeros(0)
        assert sorted(window - filled) == sorted(rooms)
        for sequence in range(len(filled)):
            here = np.flatnonzero(sequences == sequence)
            here = here[np.argsort(offsets[here])]
            assert offsets[here].tolist() == [0, *np.cumsum(lengths[here])[:-1].tolist()]


def test_fitted_pieces_hold_all_tokens_once(spark):
    draw = lambda n: " ".join("".join(DRAW.choice("aeioulnrst") for _ in range(DRAW.randint(2, 8))) for _ in range(n))
    rows = [(i, draw(DRAW.choice([1, 30, 200, 700, 2000]))) for i in range(150)] + [(500, None), (501, ""), (502, "a b"), (502, "a b"), (None, "c")]
    table = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, offset string").repartition(6)
    pieces = pack_best_fit(table).collect()
    encode = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).encode
    expected = Counter((i, *encode(text or "", add_special_tokens=False).ids, END_OF_DOCUMENT) for i, text in rows)
    ids = {id(p): np.frombuffer(p.ids, "<u4").tolist() for p in pieces}
    whole = {}
    for p in sorted(pieces, key=lambda p: p.piece):
        assert p.start == p.piece * WINDOW and len(ids[id(p)]) <= WINDOW
        if p.doc_id not in (None, 502):
            whole[p.doc_id] = whole.get(p.doc_id, ()) + tuple(ids[id(p)])
    found = Counter((i, *tokens) for i, tokens in whole.items()) + Counter((p.doc_id, *ids[id(p)]) for p in pieces if p.doc_id in (None, 502))
    assert found == expected
    sequences = {}
    for p in sorted(pieces, key=lambda p: p.offset):
        assert p.offset == sequences.get(p.sequence_id, 0)  # no gap, no overlap
        sequences[p.sequence_id] = p.offset + len(ids[id(p)])
    assert max(sequences.values()) <= WINDOW
    assert sum(filled <= WINDOW // 2 for filled in sequences.values()) <= 1
    assert pack_best_fit(table.where("doc_id < 0")).count() == 0
