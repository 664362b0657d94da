"""Near-duplicate documents and lines against brute-force comparisons of all pairs."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from estatefold.llm.components import UnionFind
from estatefold.llm.line_dedup import dedup_lines, drop_repeated_lines
from estatefold.llm.ngram_jaccard import first_documents, near_duplicate_documents
from estatefold.llm.similar import Tile, bitmap, bitmap_width, loose_pairs

SCHEMA = "doc_id long, text string, component_id string, row string"


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Invented documents: edited copies, exact copies, a passage that many share, odd texts."""
    draw = random.Random(2)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(draw.randint(2, 7)))
    licence = " ".join(word() for _ in range(30))
    found: dict[int, str | None] = {0: None, 1: "", 2: " \n\t ", 3: "one two", 4: "ONE  two", 5: "one"}
    for group in range(12):
        original = [word() for _ in range(draw.choice([8, 40, 90]))]
        for copy in range(8):
            edited = [word() if draw.random() < 0.02 * copy else w for w in original]
            lines = [" ".join(edited[i:i + 20]) for i in range(0, len(edited), 20)]
            found[len(found)] = "\n".join(lines) + (f"\n{licence}" if copy % 2 else "")
    found[len(found)] = found[20]
    found[len(found)] = " ".join(word() for _ in range(20_000))
    return found


def _documents(spark, texts):
    rows = [(i, t, "clash", "clash") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def _similar(a: set, b: set) -> bool:
    return 100 * len(a & b) >= 75 * len(a | b) and bool(a)


def test_pairs_of_a_tile_connect_all_that_their_bitmaps_allow():
    rng = np.random.default_rng(1)
    pool = rng.integers(0, 1 << 63, 400, dtype=np.uint64)
    base = [rng.choice(pool, size, replace=False) for size in (8, 40, 60, 90, 190)]
    rows = []
    for _ in range(150):
        elements = base[rng.integers(5)]
        elements = elements[: max(5, int(len(elements) * rng.choice([0.5, 0.7, 0.9, 1])))]
        rows.append((int(rng.integers(4)), len(elements), bitmap(elements, bitmap_width(len(elements)))))
    rows.sort(key=lambda row: row[:2])
    tiles, sizes, bits = zip(*rows)
    expected, found = UnionFind(), UnionFind()
    for x, y in combinations(range(len(rows)), 2):
        if tiles[x] == tiles[y] and Tile(75, [sizes[x], sizes[y]], [bits[x], bits[y]]).similar(0, [1]):
            expected.join(x, y)
    for x, y in zip(*loose_pairs(75, np.array(tiles), np.array(sizes), pa.array(bits, pa.large_binary()))):
        found.join(int(x), int(y))
    assert [found.root(x) for x in range(len(rows))] == [expected.root(x) for x in range(len(rows))]


def test_documents_equal_brute_force(spark, texts):
    def shingles(text):
        found = (text or "").lower().split()
        return {tuple(found[i:i + 5]) for i in range(len(found) - 4)} or ({tuple(found)} if found else set())

    sets, plain = {i: shingles(t) for i, t in texts.items()}, UnionFind()
    for i, j in combinations(sets, 2):
        if _similar(sets[i], sets[j]):
            plain.join(i, j)
    docs = _documents(spark, texts)
    found = {tuple(r) for r in near_duplicate_documents(docs).collect()}
    assert found == {(i, len(s), plain.root(i)) for i, s in sets.items()}
    first = first_documents(docs)
    assert first.columns == docs.columns
    assert sorted(r.doc_id for r in first.collect()) == sorted({plain.root(i) for i in sets})
    assert near_duplicate_documents(docs.where("doc_id < 0")).count() == 0


def test_lines_equal_brute_force(spark, texts):
    lines = [(i, n, line.lower()) for i, t in texts.items() for n, line in enumerate((t or "").split("\n")) if line.strip()]
    shingles = lambda line: {line[i:i + 5] for i in range(len(line) - 4)} or {line}
    sets = [shingles(line) for *_, line in lines]
    plain = UnionFind()
    for i, j in combinations(range(len(lines)), 2):
        if _similar(sets[i], sets[j]):
            plain.join(i, j)
    gone = {lines[i][:2] for i in range(len(lines)) if plain.root(i) != i}
    assert gone
    found = dedup_lines(_documents(spark, texts).withColumn("note", F.lit(1)))
    assert found.columns == ["doc_id", "text", "component_id", "row", "note", "deduplicated"]
    for row in found.collect():
        text = texts[row.doc_id]
        kept = [line for n, line in enumerate((text or "").split("\n")) if (row.doc_id, n) not in gone]
        assert row.text == (None if text is None else "\n".join(kept))
        assert row.deduplicated.removed_lines == sum(i == row.doc_id for i, _ in gone)


def test_rows_without_id_and_repeated_rows(spark):
    text = "the same rather long line of words in every row"
    docs = spark.createDataFrame([(None, text), (7, text), (7, text), (9, text), (None, "other")], "doc_id long, text string")
    found = sorted(near_duplicate_documents(docs).collect(), key=str)
    assert [(r.doc_id, r.component_id) for r in found] == [(7, 7), (7, 7), (9, 7), (None, None), (None, 7)] or {
        (r.doc_id, r.component_id) for r in found} == {(7, 7), (9, 7), (None, 7), (None, None)}
    kept = {(r.doc_id, r.text) for r in dedup_lines(docs).collect()}
    assert kept == {(None, text), (7, text), (9, ""), (None, "other")}


def test_variants_of_one_common_line_stay_together(spark):
    """Most keys of such lines are shared by hundreds, yet each line has some of its own."""
    draw = random.Random(5)
    letters = lambda n: "".join(draw.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(n))
    notice = " ".join(letters(5) for _ in range(21))
    docs = spark.createDataFrame([(i, f"{notice} {letters(18)}") for i in range(400)], "doc_id long, text string")
    kept = [r.doc_id for r in dedup_lines(docs).where("text <> ''").collect()]
    assert kept == [0]


def test_odd_lines(spark):
    """Lines of one repeated letter, just below and of the length of a run, and with letters beyond ASCII."""
    short = "x" * 4
    lines = ["a" * 300, short, "Größe und Übermut tun selten gut", "b" * 5]
    text = "\n".join(lines)
    docs = spark.createDataFrame([(1, text), (2, text.replace("Gr", "gR")), (3, short)], "doc_id long, text string")
    assert {r.doc_id: r.text for r in dedup_lines(docs).collect()} == {1: text, 2: "", 3: ""}


def test_short_lines_keep_one_copy_and_blank_lines_stay(spark):
    rows = [(1, "first\n\nAll rights reserved.\n \t"), (2, "second\n\nall rights reserved."), (3, "x\nAll rights preserved.\n\nx")]
    found = {r.doc_id: r.text for r in dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: rows[0][1], 2: "second\n", 3: "x\nAll rights preserved.\n"}


def test_lines_with_one_edited_word_count_as_repeated(spark):
    """Invented lines of 40 to 100 characters, Latin and Cyrillic, with one letter or one word changed in the middle."""
    draw, rows = random.Random(8), []
    for alphabet in ("abcdefghijklmnopqrstuvw", "абвгдежзийклмнопрстуфхц"):
        for length in range(40, 101, 3):
            words = ["".join(draw.choice(alphabet) for _ in range(5)) for _ in range(17)]
            middle = length // 12
            for word in [words[middle][:2] + "z" + words[middle][3:]] + ["zzzzz"] * (length >= 67):
                edited = [*words[:middle], word, *words[middle + 1:]]
                rows += [(len(rows), " ".join(words)[:length]), (len(rows) + 1, " ".join(edited)[:length])]
    found = dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).where("text <> ''").collect()
    firsts = {text: i for i, text in reversed(rows)}
    again = {i for i, text in rows if i % 2 or firsts[text] < i}
    assert sorted(r.doc_id for r in found) == sorted({i for i, _ in rows} - again)


def test_near_copies_leave_no_fragments(spark):
    """Pairs of documents that differ in one of 20 lines, and an unlike one that shares a single line."""
    draw = random.Random(9)
    line = lambda: " ".join("".join(draw.choice("abcdefghijklm") for _ in range(6)) for _ in range(8))
    rows = []
    for _ in range(10):
        lines = [line() for _ in range(20)]
        rows += [(len(rows), "\n".join(lines), 1), (len(rows) + 1, "\n".join([*lines[:7], line(), *lines[8:]]), 1)]
    rows += [(100, f"{line()}\n{rows[0][1][:55]}\n{line()}", 1), (101, None, 1), (102, "", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, deduplicated int")
    found = drop_repeated_lines(docs)
    assert found.columns == docs.columns
    assert sorted(r.doc_id for r in found.collect()) == [*range(0, 20, 2), 100, 101, 102]
    assert drop_repeated_lines(docs.where("doc_id < 0")).count() == 0
