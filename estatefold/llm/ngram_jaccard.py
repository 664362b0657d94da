"""Documents that share most of their word shingles: an n-gram Jaccard join.

A document's set holds its distinct runs of five lower-cased words. Documents with equal sets
are one item of the search, so thousands of copies cost no more than one. Candidates share
one of their few smallest shingle hashes; then size-banded tiles, bitmap bounds and exact
intersection decide (see ``estatefold.llm.similar``). With similarity s, a pair shares none of
its smallest k hashes with a probability of about (1 - s)^k, below 1e-19 for 0.75 and 32.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatefold.llm.similar import bitmap, bitmap_width, similar_groups
from estatefold.llm.text import mix, shingle_sets, slices
from estatefold.llm.workspace import Workspace

KEYS = 32
"""Smallest shingle hashes of a document that serve as candidate keys."""
PERCENT = 75

_PROFILE = "doc_id long, size long, print_1 long, print_2 long, keys array<long>, bits binary"


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            sets = shingle_sets(part.column("text"))
            print_1 = np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64)
            print_2 = np.array([mix(s).sum(dtype=np.uint64) for s in sets], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(print_1.view(np.int64)),
                    pa.array(print_2.view(np.int64)),
                    pa.array([s[:KEYS].view(np.int64) for s in sets], pa.list_(pa.int64())),
                    pa.array([bitmap(s, bitmap_width(len(s))) if len(s) else b"" for s in sets], pa.binary()),
                ],
                ["doc_id", "size", "print_1", "print_2", "keys", "bits"],
            )


def near_duplicate_documents(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Group documents that chains of similar documents connect.

    Two documents are linked when 100 * (common shingles) >= percent * (shingles of either).
    ``docs`` needs doc_id and text; other columns are ignored. Returns one row per input row:
    doc_id, n_shingles (size of the document's set) and component_id (the smallest doc_id
    that links reach, its own included). A NULL, empty or blank text has no shingles and no
    links. Rows that repeat a doc_id count as one document; a row without doc_id gets the
    component of equal texts, NULL if they have no doc_id either. An empty table gives none.
    """
    work = Workspace(docs.sparkSession, "ngram-jaccard")
    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    profiles = work.write(ids.mapInArrow(_profiles, _PROFILE), "profiles")
    same = ["size", "print_1", "print_2"]
    with_text = profiles.where("size > 0")
    first = with_text.where("doc_id is not null").groupBy(*same).agg(F.min("doc_id").alias("id"))
    classes = work.write(first, "classes")
    items = (
        profiles.join(classes, [*same]).where("doc_id = id")
        .select("id", "size", "keys", "bits").dropDuplicates(["id", "size"])
    )
    items = work.write(items, "items")
    texts = ids.withColumnRenamed("doc_id", "id")
    groups = similar_groups(items, texts, shingle_sets, percent, work)
    labels = classes.join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        *same, F.coalesce("component", "id").alias("component_id")
    )
    work.drop(items)
    linked = profiles.select("doc_id", *same).join(labels, same, "left")
    return linked.select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def first_documents(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The document with the smallest doc_id of each group, with all columns of ``docs``.

    Documents without words or without doc_id are similar to none and stay.
    """
    found = near_duplicate_documents(docs, percent)
    later = found.where("doc_id <> component_id").select(F.col("doc_id").alias("later")).distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("of_doc"))
    return rows.join(later, F.col("of_doc") == F.col("later"), "left_anti").select("row.*")
