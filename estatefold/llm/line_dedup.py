"""Fuzzy deduplication of lines across documents by MinHash.

A line's set holds its runs of five lower-cased characters. MinHash signatures of these sets
are cut into bands; lines that agree in a band are candidates, and of those with a similarity
of 0.75 all but 0.2% agree in one. Exact Jaccard similarity decides (see
``estatefold.llm.similar``), distributed union-find joins similar lines, and of each component
the first line of the first document stays. Lines of fewer than five characters are only
similar to equal ones. Blank lines always stay, as they separate paragraphs.

One changed letter leaves lines of 39 characters or more similar, a changed word of five letters
those of 67 or more; shorter lines only when the change is near their start or end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatefold.llm.similar import bitmap_places, bitmap_width, similar_groups
from estatefold.llm.text import IS_SPACE, KEEP_BYTES, distinct, lowered, mix, slices, utf8
from estatefold.llm.workspace import Workspace

PERCENT = 75
SHINGLE = 5
"""Characters of a run. Shorter lines have no set: only equal ones, in lower case, count as repeated."""
LEAST_LEFT = 0.25
"""Share of a document's characters below which what is left of it is a fragment."""
BANDS = 12
ROWS = 3
KEYS_AT_ONCE = 4
"""Bands searched in one step."""
RUN_BYTES = 1 << 18
"""Lines hashed at once: what this takes stays in the processor's cache."""

_HASH_BITS = 44
_BINS = BANDS * ROWS
_FACTORS = mix(np.arange(1, 4, dtype=np.uint64)) | np.uint64(1)


def _line_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, number in it, start and end of every line that is not blank."""
    starts = np.concatenate([offsets[:-1], np.flatnonzero(data == 0x0A) + 1])
    text = np.concatenate([np.arange(len(offsets) - 1), np.searchsorted(offsets, starts[len(offsets) - 1:] - 1, "right") - 1])
    order = np.lexsort((starts, text))
    starts, text = starts[order], text[order]
    last = np.append(text[1:] != text[:-1], True)[:len(text)]
    ends = np.where(last, offsets[text + 1], np.append(starts[1:] - 1, 0)[:len(text)])
    number = np.arange(len(text)) - np.searchsorted(text, text)
    upto = np.concatenate([[0], np.cumsum(~IS_SPACE[data])])
    full = upto[ends] > upto[starts]
    return text[full], number[full], starts[full], ends[full]


def _eight(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as one number, with zeros after the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def _characters(data: np.ndarray) -> np.ndarray:
    """Where each character starts, with the end of the data last."""
    return np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))


def _line_ids(eight: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash a line, eight bytes at a time: lines with equal lower-cased text are one item."""
    counts = (ends - starts + 7) // 8
    upto = np.concatenate([[0], np.cumsum(counts)])
    place = np.arange(upto[-1]) - np.repeat(upto[:-1], counts)
    h = eight[np.repeat(starts, counts) + 8 * place]
    h[upto[1:] - 1] &= KEEP_BYTES[ends - starts - 8 * (counts - 1)]
    h = mix(mix(h) + place.astype(np.uint64) * _FACTORS[0])
    total = np.concatenate([[np.uint64(0)], np.cumsum(h, dtype=np.uint64)])
    return mix(total[upto[1:]] - total[upto[:-1]] + (ends - starts).astype(np.uint64)).view(np.int64)


def _shingles(eight: np.ndarray, characters: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Line and hash of each line's distinct shingles, in order of both, and where each line's begin."""
    begins = np.searchsorted(characters, starts)
    counts = np.maximum(np.searchsorted(characters, ends) - begins - SHINGLE + 1, 0)
    upto = np.concatenate([[0], np.cumsum(counts)])
    line = np.repeat(np.arange(len(starts)), counts)
    character = np.arange(upto[-1]) + np.repeat(begins - upto[:-1], counts)
    at = characters[character]
    lengths = characters[character + SHINGLE] - at
    h = mix(eight[at] & KEEP_BYTES[np.minimum(lengths, 8)])
    longer, done = np.flatnonzero(lengths > 8), 8
    while len(longer):
        h[longer] = mix(h[longer] * _FACTORS[0] + (eight[at[longer] + done] & KEEP_BYTES[np.minimum(lengths[longer] - done, 8)]))
        done += 8
        longer = longer[lengths[longer] > done]
    found = distinct((line.astype(np.uint64) << np.uint64(_HASH_BITS)) | (h >> np.uint64(64 - _HASH_BITS)))
    line = (found >> np.uint64(_HASH_BITS)).astype(np.int64)
    return line, found & np.uint64((1 << _HASH_BITS) - 1), np.searchsorted(line, np.arange(len(starts) + 1))


def line_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted shingle hashes of each text, which is one line."""
    data, offsets = utf8(texts)
    eight, characters, sets = _eight(lowered(data)), _characters(data), []
    for a, b in _runs(np.diff(offsets)):
        _, h, first = _shingles(eight, characters, offsets[a:b], offsets[a + 1:b + 1])
        sets += [h[i:j] for i, j in zip(first[:-1].tolist(), first[1:].tolist(), strict=True)]
    return sets


def _runs(lengths: np.ndarray) -> Iterator[tuple[int, int]]:
    """Runs of lines with about RUN_BYTES together; a longer line is alone."""
    upto, a = np.concatenate([[0], np.cumsum(lengths)]), 0
    while a < len(lengths):
        b = max(int(np.searchsorted(upto, upto[a] + RUN_BYTES, "right")) - 1, a + 1)
        yield a, b
        a = b


def _signatures(line: np.ndarray, h: np.ndarray, count: int) -> np.ndarray:
    """Band keys of each line; a band hashes three MinHash values.

    The hash range is cut into bins, each of which gives its smallest value. An empty bin takes
    the value of another one, which it tries in an order that is the same for all lines.
    """
    cell = line * _BINS + (h * np.uint64(_BINS) >> np.uint64(_HASH_BITS)).astype(np.int64)
    at = np.flatnonzero(np.append(True, cell[1:] != cell[:-1]))  # hashes ascend, so a bin's first is its smallest
    smallest, full = np.zeros(count * _BINS, np.uint64), np.zeros(count * _BINS, bool)
    smallest[cell[at]], full[cell[at]] = h[at], True
    empty, attempt = np.flatnonzero(~full), 0
    while len(empty):
        attempt += 1
        other = mix(np.arange(_BINS, dtype=np.uint64) + np.uint64(_BINS * attempt)) % np.uint64(_BINS)
        source = empty - empty % _BINS + other.astype(np.int64)[empty % _BINS]
        found = full[source]
        smallest[empty[found]] = smallest[source[found]]
        empty = empty[~found]
    bands = mix(smallest).reshape(count, BANDS, ROWS)
    return mix((bands * _FACTORS).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))


def _bitmaps(line: np.ndarray, h: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """The bitmap of each line, see ``bitmap``."""
    widths = np.array([max(64, bitmap_width(size) // 4) for size in range(int(sizes.max()) + 1)])[sizes]
    upto = np.concatenate([[0], np.cumsum(widths)])
    bits = np.zeros(upto[-1], bool)
    bits[upto[line] + bitmap_places(h, widths[line])] = True
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(sizes), [None, pa.py_buffer(upto // 8), pa.py_buffer(np.packbits(bits, bitorder="little"))]
    ).cast(pa.binary())


def _new(ids: np.ndarray, met: set[int]) -> np.ndarray:
    """Where the ids are that the task has not met before, each once."""
    values, at = np.unique(ids, return_index=True)
    at = np.sort(at[[value not in met for value in values.tolist()]])
    met.update(ids[at].tolist())
    return at


def _lines_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Documents with the bytes, text, number, start, end and id of their lines, a slice at a time."""
    for batch in batches:
        for part in slices(batch, "text"):
            data, offsets = utf8(part.column("text"))
            data = lowered(data)
            text, number, starts, ends = _line_bounds(data, offsets)
            if len(text):
                yield part.column("doc_id").take(pa.array(text)), data, number, starts, ends, _line_ids(_eight(data), starts, ends)


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every line's place and id; its size, keys and bitmap only where the task first meets the id of a line that has a set."""
    met: set[int] = set()
    task = TaskContext.get().partitionId()
    for doc_ids, data, number, starts, ends, ids in _lines_of(batches):
        new = _new(ids, met)
        eight, characters = _eight(data), _characters(data)
        new = new[np.searchsorted(characters, ends[new]) - np.searchsorted(characters, starts[new]) >= SHINGLE]
        sizes, keys, bits = [np.zeros(0, np.int64)], [np.zeros((0, BANDS), np.int64)], [pa.array([], pa.binary())]
        for a, b in _runs((ends - starts)[new]):
            line, h, first = _shingles(eight, characters, starts[new[a:b]], ends[new[a:b]])
            sizes.append(np.diff(first))
            keys.append(_signatures(line, h, b - a).view(np.int64))
            bits.append(_bitmaps(line, h, sizes[-1]))
        row = np.full(len(ids), -1)
        row[new] = np.arange(len(new))
        row = pa.array(row, mask=row < 0)
        lists = pa.ListArray.from_arrays(np.arange(0, BANDS * len(new) + 1, BANDS, dtype=np.int32), np.concatenate(keys).ravel())
        yield pa.RecordBatch.from_arrays(
            [
                doc_ids,
                pa.array(number, pa.int32()),
                pa.array(ids),
                pa.array(np.concatenate(sizes)).take(row),
                lists.take(row),
                pa.concat_arrays(bits).take(row),
                pa.array(np.full(len(ids), task), pa.int32()),
            ],
            ["doc_id", "line", "id", "size", "keys", "bits", "task"],
        )


def _line_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lower-cased text of each line, once a task."""
    met: set[int] = set()
    for _, data, _, starts, ends, ids in _lines_of(batches):
        new, raw = _new(ids, met), data.tobytes()
        texts = [raw[a:b] for a, b in zip(starts[new].tolist(), ends[new].tolist(), strict=True)]
        yield pa.RecordBatch.from_arrays([pa.array(ids[new]), pa.array(texts, pa.binary()).cast(pa.string())], ["id", "text"])


def repeated_lines(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """doc_id and lines: the numbers, from 0, of the lines that an earlier line of the corpus resembles."""
    work = Workspace(docs.sparkSession, "line-dedup")
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    lines = work.write(texts.mapInArrow(_places, "doc_id long, line int, id long, size long, keys array<long>, bits binary, task int"), "lines")
    items = lines.where("keys is not null").select("id", "task", "size", "keys", "bits")
    groups = similar_groups(items, texts.mapInArrow(_line_texts, "id long, text string"), line_sets, percent, work, mostly_shared=False, keys_at_once=KEYS_AT_ONCE)
    firsts = lines.groupBy("id").agg(F.min(F.struct("doc_id", "line")).alias("first"), F.count(F.lit(1)).alias("copies"))
    firsts = firsts.join(groups.withColumnRenamed("node", "id"), "id", "left").where("copies > 1 or component is not null")
    firsts = work.write(firsts.select("id", "first", F.coalesce("component", "id").alias("component")), "firsts")
    kept = firsts.groupBy("component").agg(F.min("first").alias("kept"))
    known = firsts.join(kept, "component").select("id", "kept")
    gone = lines.select("id", "doc_id", "line").join(known, "id").where(F.struct("doc_id", "line") != F.col("kept"))
    gone = work.write(gone.groupBy("doc_id").agg(F.array_sort(F.collect_set("line")).alias("lines")), "repeated")
    work.drop(lines, groups, firsts)
    return gone


def _reduced(docs: DataFrame, percent: int) -> DataFrame:
    """Each row of ``docs`` as a struct ``row``, with ``left`` of its text and ``removed`` lines."""
    gone = repeated_lines(docs, percent).select(F.col("doc_id").alias("in_doc"), F.col("lines").alias("gone"))
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("of_doc"))
    rows = rows.join(gone, F.col("of_doc") == F.col("in_doc"), "left")
    text = F.col("row.text").cast("string")
    left = F.array_join(F.filter(F.split(text, "\n"), lambda _, i: ~F.array_contains("gone", i)), "\n")
    left = F.when(F.col("gone").isNull(), text).otherwise(left)
    return rows.select("row", left.alias("left"), F.coalesce(F.size("gone"), F.lit(0)).alias("removed"))


def _emptied() -> Column:
    return (F.col("removed") > 0) & ~F.col("left").rlike(r"[^\x20\x09-\x0D]")


def dedup_lines(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Remove lines that resemble an earlier line of the corpus, by document and line number.

    ``docs`` needs doc_id and text; all columns are returned as they are, but for text, from
    which the lines are gone, and a new struct column ``deduplicated`` with removed_lines (how
    many) and emptied (whether a text lost all its words), which replaces one of that name. Rows
    that repeat a doc_id count as one document and lose the same lines; a row without doc_id keeps
    its text, as does a NULL or empty text. An empty table gives no rows.
    """
    return _reduced(docs, percent).select(
        *[F.col("left").alias("text") if name == "text" else F.col("row")[name].alias(name) for name in docs.columns if name != "deduplicated"],
        F.struct(F.col("removed").alias("removed_lines"), F.coalesce(_emptied(), F.lit(False)).alias("emptied")).alias("deduplicated"),
    )


def drop_repeated_lines(docs: DataFrame, percent: int = PERCENT, least_left: float = LEAST_LEFT) -> DataFrame:
    """``docs`` without repeated lines, and without documents that consist of little else.

    A document goes when less than ``least_left`` of its characters are left: earlier documents
    have the rest, and what is left is a fragment. Columns and odd rows are as in ``dedup_lines``.
    """
    fragment = (F.col("removed") > 0) & (F.char_length("left") < least_left * F.char_length(F.col("row.text").cast("string")))
    whole = _reduced(docs, percent).where(~F.coalesce(fragment | _emptied(), F.lit(False)))
    return whole.select(*[F.col("left").alias("text") if name == "text" else F.col("row")[name].alias(name) for name in docs.columns])
