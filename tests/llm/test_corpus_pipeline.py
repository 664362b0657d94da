"""The corpus pipeline as a whole on small invented documents."""

from __future__ import annotations

import random
import tempfile

import corpus_pipeline
from pyspark.sql import functions as F


def _run(spark, rows):
    folder = tempfile.mkdtemp(prefix="estatefold-corpus-")
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    return corpus_pipeline.run(spark, folder)


def test_near_copies_go_and_whole_documents_are_packed(spark):
    draw = random.Random(12)
    words = ["".join(draw.choice("aeioulnrst") for _ in range(draw.randint(3, 8))) for _ in range(900)]
    line = lambda: " ".join(draw.choice(words) for _ in range(12)) + "."
    rows = []
    for i in range(60):
        lines = [line() for _ in range(15)]
        rows.append((2 * i, "\n".join(lines), "en", "ab"[i % 2], 1))
        rows.append((2 * i + 1, "\n".join([*lines[:5], line(), *lines[6:]]), "en", "ab"[i % 2], 1))  # a near copy
    rows += [(900, None, "en", "a", None), (901, "", None, None, 0), (902, "short", "en", "b", 5)]
    pieces = _run(spark, rows)
    kept = {r.doc_id for r in pieces.select("doc_id").distinct().collect()}
    assert kept <= set(range(0, 120, 2)) and len(kept) > 25
    sizes = pieces.groupBy("sequence_id").agg(F.sum("length").alias("length"), F.max(F.col("offset") + F.col("length")).alias("end")).collect()
    assert all(r.length == r.end <= 2048 for r in sizes)


def test_no_documents_give_no_sequences(spark):
    assert _run(spark, []).count() == 0
