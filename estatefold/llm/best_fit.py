"""Pack tokenized documents into as few sequences as possible, by best-fit decreasing.

Each task tokenizes its documents and packs them in chunks of bounded size: the longest piece
first, each into the open sequence with the least room that still holds it. A segment tree over
the room left finds that sequence in logarithmic time. Of a chunk's sequences at most one is no
more than half full, as two such would have become one. These remainders of all chunks are
packed once more, so small partitions waste nothing.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatefold.llm.text import slices
from estatefold.llm.tokenizing import SLICE_BYTES, cached_tokenizer
from estatefold.llm.workspace import Workspace

WINDOW = 2048
END_OF_DOCUMENT = 0
CHUNK_TOKENS = 1 << 23
CHUNK_PIECES = 1 << 19
"""A chunk is packed once it has so many tokens or pieces."""
BATCH_TOKENS = 1 << 20
"""Tokens in one batch of a task's output."""
REMAINDERS = 1 << 19
"""Remainders of chunks that one task packs."""

_PIECES = "doc_id long, piece int, start long, ids binary, sequence_id long, offset long, filled long"


class OpenSequences:
    """Sequences with room left. Each node of the tree counts those with the rooms below it."""

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.with_room: list[list[int]] = [[] for _ in range(window + 1)]

    def _count(self, room: int, change: int) -> None:
        node = self.leaves + room
        while node:
            self.counts[node] += change
            node >>= 1

    def add(self, sequence: int, room: int) -> None:
        self.with_room[room].append(sequence)
        self._count(room, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove and return the sequence with the least room of at least ``length``, and its room."""
        counts, node = self.counts, self.leaves + length
        if not counts[node]:
            while node & 1 or not counts[node + 1]:  # up, until something lies to the right
                node >>= 1
                if not node:
                    return None
            node += 1
            while node < self.leaves:
                node *= 2
                if not counts[node]:
                    node += 1
        room = node - self.leaves
        self._count(room, -1)
        return self.with_room[room].pop(), room


def best_fit_decreasing(lengths: np.ndarray, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """The sequence (0, 1, ...) and the offset there of each piece; none is longer than ``window``."""
    open_sequences, used = OpenSequences(window), 0
    sequences, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    order = np.argsort(-lengths, kind="stable")
    for piece, length in zip(order.tolist(), lengths[order].tolist(), strict=True):
        found = open_sequences.take_tightest(length)
        if found is None:
            found = used, window
            used += 1
        sequence, room = found
        sequences[piece], offsets[piece] = sequence, window - room
        if room > length:
            open_sequences.add(sequence, room - length)
    return sequences, offsets


def _cut(doc_ids: pa.Array, ids: list[np.ndarray]) -> pa.RecordBatch:
    """The pieces of whole documents, each of which ends with END_OF_DOCUMENT."""
    sizes = np.array([len(i) + 1 for i in ids], np.int64)
    end = np.array([END_OF_DOCUMENT], np.uint32)
    joined = np.concatenate([part for i in ids for part in (i, end)]).astype("<u4")
    counts = -(-sizes // WINDOW)
    document = np.repeat(np.arange(len(sizes)), counts)
    piece = np.arange(len(document)) - np.repeat(np.cumsum(counts) - counts, counts)
    lengths = np.minimum(sizes[document] - piece * WINDOW, WINDOW)
    bounds = np.concatenate([[0], np.cumsum(4 * lengths)]).astype(np.int32)
    binary = pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(bounds), pa.py_buffer(joined)])
    return pa.RecordBatch.from_arrays(
        [doc_ids.take(pa.array(document)), pa.array(piece, pa.int32()), pa.array(piece * WINDOW), binary], ["doc_id", "piece", "start", "ids"]
    )


def _packed(pieces: list[pa.RecordBatch], chunk: int) -> Iterator[pa.RecordBatch]:
    """A chunk's pieces with their places, sequence by sequence."""
    table = pa.Table.from_batches(pieces)
    lengths = pc.binary_length(table["ids"]).to_numpy().astype(np.int64) // 4
    sequences, offsets = best_fit_decreasing(lengths)
    filled = np.bincount(sequences, lengths).astype(np.int64)[sequences]
    order = np.lexsort([offsets, sequences])
    batch = np.cumsum(lengths[order]) // BATCH_TOKENS
    for some in np.split(order, np.flatnonzero(np.diff(batch)) + 1):
        places = [pa.array(a) for a in ((chunk << 20) + sequences[some], offsets[some], filled[some])]
        taken = table.take(pa.array(some)).combine_chunks().to_batches()[0]
        yield pa.RecordBatch.from_arrays([*taken.columns, *places], [*taken.schema.names, "sequence_id", "offset", "filled"])


def _pack(batches: Iterator[pa.RecordBatch], tokenizer: str) -> Iterator[pa.RecordBatch]:
    encoder = cached_tokenizer(tokenizer)
    chunk, held, tokens, count = TaskContext.get().partitionId() << 16, [], 0, 0
    for batch in batches:
        for part in slices(batch, "text", SLICE_BYTES):
            pieces = _cut(part.column("doc_id"), encoder.encode(part.column("text")))
            held.append(pieces)
            tokens += pieces.column("ids").nbytes // 4
            count += pieces.num_rows
            if tokens >= CHUNK_TOKENS or count >= CHUNK_PIECES:
                yield from _packed(held, chunk)
                chunk, held, tokens, count = chunk + 1, [], 0, 0
    if held:
        yield from _packed(held, chunk)


def _join_remainders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = [b for b in batches if b.num_rows]
    if not rows:
        return
    table = pa.Table.from_batches(rows).sort_by("sequence_id")
    old = table["sequence_id"].to_numpy()
    sequences, offsets = best_fit_decreasing(table["filled"].to_numpy())
    first = np.zeros(len(old), np.int64)
    first[sequences[offsets == 0]] = old[offsets == 0]
    yield pa.RecordBatch.from_arrays([pa.array(old), pa.array(first[sequences]), pa.array(offsets)], ["sequence_id", "into", "shift"])


def pack_best_fit(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Place whole documents in as few sequences of at most 2048 tokens as best-fit decreasing finds.

    ``docs`` needs doc_id and text; other columns are ignored. ``tokenizer`` is a file for the
    tokenizers library, by default word_bpe_49k.json in the folder TOKENIZER_DIR. Returns one row
    per piece: doc_id, piece (from 0), start (its document's tokens before it), ids (token ids,
    32 bits each, little-endian), sequence_id and offset. Only documents of more than 2048 tokens
    are cut. Each document ends with token 0, so a NULL or empty text is one token. Each row of a
    repeated or NULL doc_id is packed. An empty table gives no rows.
    """
    file = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    work = Workspace(docs.sparkSession, "best-fit")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    packed = work.write(texts.mapInArrow(lambda b: _pack(b, file), _PIECES), "packed", compression="zstd")

    remainders = packed.where((F.col("offset") == 0) & (F.col("filled") <= WINDOW // 2)).select("sequence_id", "filled")
    tasks = 1 + remainders.count() // REMAINDERS
    moves = remainders.repartition(tasks, F.xxhash64("sequence_id")).mapInArrow(_join_remainders, "sequence_id long, into long, shift long")
    # At most one row for each chunk of 8 million tokens or 500,000 pieces, or task: small enough to broadcast.
    moves = F.broadcast(work.write(moves, "moves"))
    return packed.join(moves, "sequence_id", "left").select(
        "doc_id", "piece", "start", "ids",
        F.coalesce("into", "sequence_id").alias("sequence_id"),
        (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"),
    )
