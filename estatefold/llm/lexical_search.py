"""Rank documents for short query texts by the words they share.

Only words of the queries matter, so each document becomes a bag: the counts of those words, and
one number for its length. Many documents have equal bags. They are grouped by a hash of the bag
and compared in full, each class is scored once for all queries, and the classes that a query
ranks highest are expanded to their documents.

Queries are taken in blocks of bounded size, each against all documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatefold.llm.text import distinct, slices, words
from estatefold.llm.workspace import Workspace

BEST = 10
BLOCK_ITEMS = 2048
BLOCK_TERMS = 1 << 20
"""Queries in a block, and their distinct words, on average at most."""
SCORES = 1 << 22
"""Scores computed at once."""
COMMON = 1 / 32
"""Words in a greater part of the queries are scored by matrix product, others by their lists."""

SEPARATORS = np.ones(256, bool)
SEPARATORS[[*range(ord("0"), ord("9") + 1), *range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)]] = False

_ITEM = "item_id long, terms array<long>"
_BAG = "doc_id long, n long, terms binary, counts binary"
_BEST = "item_id long, score long, class_id long, first_doc long"


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            found = words(part.column("text"), lower=True, separators=SEPARATORS)
            hashes = found.hashes().view(np.int64)
            terms = [distinct(hashes[a:b]) for a, b in zip(found.first[:-1], found.first[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([part.column("item_id"), pa.array(terms, pa.list_(pa.int64()))], ["item_id", "terms"])


def _binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Binary values of 32-bit numbers: value i is ``values[bounds[i]:bounds[i + 1]]``."""
    data, offsets = values.astype("<u4"), (4 * bounds).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def _numbers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The 32-bit numbers of a binary column and how many each value has."""
    offsets = np.frombuffer(column.buffers()[1], np.int32, len(column) + 1, 4 * column.offset)
    data = column.buffers()[2]
    numbers = np.frombuffer(data, "<u4", (offsets[-1] - offsets[0]) // 4, offsets[0]) if data else np.zeros(0, np.uint32)
    return numbers.astype(np.int64), np.diff(offsets) // 4


def _bags(batches: Iterator[pa.RecordBatch], vocabulary: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Each document's number of words, and which words of the vocabulary it has how often."""
    for batch in batches:
        for part in slices(batch, "text"):
            found = words(part.column("text"), lower=True, separators=SEPARATORS)
            hashes, n = found.hashes().view(np.int64), found.counts()
            at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
            known = vocabulary[at] == hashes
            document = np.repeat(np.arange(len(n)), n)[known]
            keys, counts = np.unique(document * len(vocabulary) + at[known], return_counts=True)
            bounds = np.searchsorted(keys, np.arange(len(n) + 1) * len(vocabulary))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(n, pa.int64()), _binary(keys % len(vocabulary), bounds), _binary(counts, bounds)],
                ["doc_id", "n", "terms", "counts"],
            )


def _holders(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """How many of a task's documents have each word of the vocabulary."""
    total = np.zeros(size, np.int64)
    for batch in batches:
        terms, lengths = _numbers(batch.column("terms"))
        total += np.bincount(terms, np.repeat(batch.column("documents").to_numpy(), lengths), size).astype(np.int64)
    held = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["term", "documents"])


class Scorer:
    """Scores classes of equal bags for a block of queries and keeps each query's best."""

    def __init__(self, items: list[np.ndarray], weights: np.ndarray, best: int = BEST):
        self.items, self.best = len(items), best
        terms = np.concatenate(items)
        order = np.argsort(terms, kind="stable")
        self.holders = np.repeat(np.arange(len(items)), [len(i) for i in items])[order]  # the items of each term
        self.count = np.bincount(terms, minlength=len(weights))
        self.start = np.cumsum(self.count) - self.count
        self.weights = weights
        common = np.flatnonzero(self.count > COMMON * len(items))
        self.column = np.full(len(weights), -1)
        self.column[common] = np.arange(len(common))
        self.of_common = np.zeros((len(common), len(items)))
        for row, term in enumerate(common.tolist()):
            self.of_common[row, self.holders[self.start[term]:self.start[term] + self.count[term]]] = 1
        self.kept = np.zeros((0, 4), np.int64)  # item, score, class, first document
        self.least = np.zeros(len(items), np.int64)

    def scores(self, terms: np.ndarray, counts: np.ndarray, lengths: np.ndarray, m: np.ndarray) -> np.ndarray:
        """The score of each class (rows) for each item; sums of doubles that are exact below 2**53."""
        row = np.repeat(np.arange(len(lengths)), lengths)
        parts = (self.weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * m[row]))).astype(float)
        column = self.column[terms]
        dense = np.zeros((len(lengths), len(self.of_common)))
        dense[row[column >= 0], column[column >= 0]] = parts[column >= 0]
        found = dense @ self.of_common
        rare = np.flatnonzero(column < 0)
        copies = self.count[terms[rare]]
        entry = np.repeat(rare, copies)
        item = self.holders[np.repeat(self.start[terms[rare]] - np.cumsum(copies) + copies, copies) + np.arange(len(entry))]
        found += np.bincount(row[entry] * self.items + item, parts[entry], found.size).reshape(found.shape)
        return found.astype(np.int64)

    def add(self, scores: np.ndarray, class_ids: np.ndarray, first_docs: np.ndarray) -> None:
        row, item = np.nonzero((scores > 0) & (scores >= self.least))
        new = np.stack([item, scores[row, item], class_ids[row], first_docs[row]], axis=1)
        rows = np.concatenate([self.kept, new])
        rows = rows[np.lexsort([rows[:, 3], -rows[:, 1], rows[:, 0]])]
        first = np.searchsorted(rows[:, 0], np.arange(self.items + 1))
        rank = np.arange(len(rows)) - first[rows[:, 0]]
        last = rank == self.best - 1
        self.least[rows[last, 0]] = rows[last, 1]
        self.kept = rows[rank < self.best]


def _score(batches: Iterator[pa.RecordBatch], item_ids: list[int | None], items: list[np.ndarray], weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    scorer = Scorer(items, weights)
    rows = max(SCORES // len(items), 1)
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            part = batch.slice(start, rows)
            terms, lengths = _numbers(part.column("terms"))
            m, class_ids, first_docs = (part.column(c).to_numpy() for c in ("m", "class_id", "first_doc"))
            scorer.add(scorer.scores(terms, _numbers(part.column("counts"))[0], lengths, m), class_ids, first_docs)
    ids = pa.array(item_ids, pa.int64()).take(pa.array(scorer.kept[:, 0]))
    yield pa.RecordBatch.from_arrays([ids, *(pa.array(scorer.kept[:, c]) for c in (1, 2, 3))], ["item_id", "score", "class_id", "first_doc"])


def _search_block(texts: DataFrame, items: DataFrame, work: Workspace) -> DataFrame | None:
    """Each item's best documents: item_id, score, doc_id. None if there is nothing to find."""
    rows = [(r[0], np.array(r[1], np.int64)) for r in items.collect() if r[1]]
    if not rows:
        return None
    vocabulary = distinct(np.concatenate([terms for _, terms in rows]))
    wanted = [np.searchsorted(vocabulary, terms) for _, terms in rows]
    bags = work.write(texts.mapInArrow(lambda b: _bags(b, vocabulary), _BAG).where("n > 0"), "bags", compression="zstd")
    documents, all_terms = bags.agg(F.count(F.lit(1)), F.sum("n")).first()
    if not documents:
        return None

    bag = ["hash", "m", "terms", "counts"]
    m = F.expr(f"10 + (90 * n * {documents}L) div {all_terms}L")
    bags = bags.where(F.octet_length("terms") > 0).withColumn("m", m).withColumn("hash", F.xxhash64("m", "terms", "counts"))
    last = F.lit((1 << 63) - 1)  # documents without an id come last
    classes = bags.groupBy(*bag).agg(F.coalesce(F.min("doc_id"), last).alias("first_doc"), F.count(F.lit(1)).alias("documents"))
    classes = work.write(classes.withColumn("class_id", F.monotonically_increasing_id()), "classes", compression="zstd")

    holders = classes.select("terms", "documents").mapInArrow(lambda b: _holders(b, len(vocabulary)), "term long, documents long")
    weights = np.zeros(len(vocabulary), np.int64)
    for term, df in holders.groupBy("term").agg(F.sum("documents")).collect():  # at most the vocabulary
        weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1)))

    item_ids, item_terms = [item_id for item_id, _ in rows], wanted
    best = classes.select("terms", "counts", "m", "class_id", "first_doc").mapInArrow(
        lambda b: _score(b, item_ids, item_terms, weights), _BEST
    )
    ranked = Window.partitionBy("item_id").orderBy(F.desc("score"), "first_doc")
    best = work.write(best.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= BEST).drop("rank"), "best")

    chosen = classes.join(best.select("class_id").distinct(), "class_id").select("class_id", *bag)
    in_class = Window.partitionBy("class_id").orderBy(F.asc_nulls_last("doc_id"))
    members = bags.join(chosen, bag).select("class_id", "doc_id").withColumn("place", F.row_number().over(in_class)).where(F.col("place") <= BEST)
    return best.select("item_id", "score", "class_id").join(members, "class_id").select("item_id", "score", "doc_id")


def search_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The ten documents that score highest for each item: item_id, rank (from 1), doc_id, score.

    ``docs`` needs doc_id and text, ``items`` item_id and text; other columns are ignored. Words
    are runs of ASCII letters and digits and of all characters beyond ASCII; A-Z count as a-z.
    A word's weight falls with the number of documents that have it, its part of a score rises
    with its count and falls with the document's length. Equal scores are ranked by doc_id, NULL
    last. Documents that score 0 are left out, so an item without words, or whose words no
    document has, has no rows. A NULL text has no words. Rows with the same item_id (or none)
    are one item with the words of all; each row of a repeated doc_id is a document.
    """
    spark = docs.sparkSession
    work = Workspace(spark, "search")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    items = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    terms = items.mapInArrow(_item_terms, _ITEM).groupBy("item_id").agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms"))
    terms = work.write(terms, "items")
    count, size = terms.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.size("terms")), F.lit(0))).first()
    blocks = 1 + max(count // BLOCK_ITEMS, size // BLOCK_TERMS)
    block = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    found = [_search_block(texts, terms.where(block == number), work) for number in range(blocks)]
    found = [f for f in found if f is not None]
    if not found:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    ranked = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    rows = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= BEST)
    return rows.select("item_id", "rank", "doc_id", "score")
