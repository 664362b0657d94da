"""Pack tokenized documents into sequences that hold every source in its share.

Documents are shuffled, so that each chunk of bounded size gets its part of every source, however
the table is sorted, and texts become token ids. Within a chunk each source
has a queue. Deficit round-robin fills one window after the other: a source earns its share of
each window and is served in turn once it has earned enough for a piece. What it is owed is
carried to the next window, and from chunk to chunk, so the sequences of a run of chunks hold
the sources in the proportions of the corpus.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatefold.llm.text import slices
from estatefold.llm.tokenizing import SLICE_BYTES, cached_tokenizer
from estatefold.llm.workspace import Workspace

WINDOW = 2048
END_OF_DOCUMENT = 1
CHUNK_TOKENS = 1 << 20
CHUNK_PARTS = 1 << 16
"""A chunk has at most so many tokens and parts of documents."""
LEAST_PIECE = 256
"""A source waits until it has earned so many tokens, or the rest of its document."""
CARRIED = 1024
"""Tasks whose chunks form a run: what sources are owed is carried within it."""

_PART = "struct<doc_id: long, source: string, start: long, length: long, doc_tokens: long>"
_PART_ARROW = pa.list_(
    pa.struct([("doc_id", pa.int64()), ("source", pa.string()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64())])
)


def _tokenized(batches: Iterator[pa.RecordBatch], tokenizer: str) -> Iterator[tuple[int | None, str | None, np.ndarray]]:
    encoder = cached_tokenizer(tokenizer)
    for batch in batches:
        for part in slices(batch, "text", SLICE_BYTES):
            rows = zip(part.column("doc_id").to_pylist(), part.column("source").to_pylist(), encoder.encode(part.column("text")), strict=True)
            for doc_id, source, ids in rows:
                yield doc_id, source, np.append(ids, np.uint32(END_OF_DOCUMENT))


def _chunk(number: int, parts: list[dict], ids: list[np.ndarray]) -> pa.RecordBatch:
    joined = np.concatenate(ids)
    blob = joined.astype("<u2" if joined.max() < 1 << 16 else "<u4").tobytes()
    return pa.RecordBatch.from_arrays(
        [pa.array([number], pa.int64()), pa.array([parts], _PART_ARROW), pa.array([blob], pa.binary())], ["chunk", "parts", "ids"]
    )


def _chunks(batches: Iterator[pa.RecordBatch], tokenizer: str) -> Iterator[pa.RecordBatch]:
    """Cut a task's documents into chunks; a longer document goes on in the next chunk."""
    number, room, parts, held = TaskContext.get().partitionId() << 16, CHUNK_TOKENS, [], []
    for doc_id, source, ids in _tokenized(batches, tokenizer):
        start = 0
        while start < len(ids):
            piece = ids[start:start + room]
            parts.append(dict(doc_id=doc_id, source=source, start=start, length=len(piece), doc_tokens=len(ids)))
            held.append(piece)
            start += len(piece)
            room -= len(piece)
            if not room or len(parts) == CHUNK_PARTS:
                yield _chunk(number, parts, held)
                number, room, parts, held = number + 1, CHUNK_TOKENS, [], []
    if parts:
        yield _chunk(number, parts, held)


def fill_windows(
    parts: list[dict], shares: dict[str | None, float], owed: dict[str | None, float], window: int = WINDOW
) -> Iterator[tuple[int, int, int, int, int]]:
    """Deficit round-robin: yields (part, start in the part, length, sequence, offset) in order.

    ``shares`` and ``owed`` have, by source, its part of each window and the tokens it is owed
    at the start. Every token is in one piece, and all sequences but the last are full. Each
    queue is shuffled, as copies of a document come one after the other.
    """
    queues: dict[str | None, deque[int]] = {}
    for i in np.random.default_rng(len(parts)).permutation(len(parts)).tolist():
        queues.setdefault(parts[i]["source"], deque()).append(i)
    turns, done, owed = deque(queues), [0] * len(parts), dict(owed)
    sequence = offset = waited = 0
    for source in turns:
        owed[source] = owed.get(source, 0.0) + shares[source] * window
    while turns:
        source = turns[0]
        queue = queues[source]
        part = queue[0]
        rest = parts[part]["length"] - done[part]
        if owed[source] < min(rest, LEAST_PIECE) and waited < len(turns):
            turns.rotate(-1)
            waited += 1
            continue
        if waited >= len(turns):  # none has earned a piece: the one that is owed most comes first
            source = max(turns, key=lambda s: owed[s])
            turns.rotate(-turns.index(source))
            queue = queues[source]
            part = queue[0]
            rest = parts[part]["length"] - done[part]
        waited = 0
        length = min(rest, window - offset, max(int(owed[source]), LEAST_PIECE))
        yield part, done[part], length, sequence, offset
        done[part] += length
        owed[source] -= length
        offset += length
        if length == rest:
            queue.popleft()
            if not queue:
                turns.popleft()
        if offset == window:
            sequence, offset = sequence + 1, 0
            for source in turns:
                owed[source] += shares[source] * window


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            chunk, parts, mix = (batch.column(c)[row].as_py() for c in ("chunk", "parts", "mix"))
            blob = batch.column("ids")[row].as_py()
            starts = np.cumsum([0, *(p["length"] for p in parts)]).tolist()
            ids = np.frombuffer(blob, f"<u{len(blob) // starts[-1]}").astype("<u4").tobytes()
            shares = {m["source"]: m["share"] for m in mix}
            pieces = list(fill_windows(parts, shares, {m["source"]: m["owed"] for m in mix}))
            column = lambda values, kind=pa.int64(): pa.array(values, kind)
            yield pa.RecordBatch.from_arrays(
                [
                    column([parts[p]["doc_id"] for p, *_ in pieces]),
                    column([parts[p]["start"] + at for p, at, *_ in pieces]),
                    column([ids[4 * (starts[p] + at):4 * (starts[p] + at + length)] for p, at, length, *_ in pieces], pa.binary()),
                    column([parts[p]["doc_tokens"] for p, *_ in pieces]),
                    column([(chunk << 20) + sequence for *_, sequence, _ in pieces]),
                    column([offset for *_, offset in pieces]),
                ],
                ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"],
            )


def pack_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Cut documents into pieces and place them in sequences of at most 2048 tokens.

    ``docs`` needs doc_id, source and text; other columns are ignored. ``tokenizer`` is a file
    for the tokenizers library, by default word_bpe_49k.json in the folder TOKENIZER_DIR.
    Returns one row per piece: doc_id, start (its document's tokens before it), ids (token ids,
    32 bits each, little-endian), doc_tokens, sequence_id and offset. Each document ends with
    token 1, so a NULL or empty text is one token. Each row of a repeated doc_id is packed. A
    chunk's last sequence is shorter than 2048. An empty table gives no rows.
    """
    file = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    work = Workspace(docs.sparkSession, "packing")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), F.col("text").cast("string").alias("text"))
    place = F.xxhash64("doc_id", "text")
    texts = texts.repartition(place).sortWithinPartitions(place)  # a shuffle alone leaves rows of one source together
    chunks = work.write(texts.mapInArrow(lambda b: _chunks(b, file), f"chunk long, parts array<{_PART}>, ids binary"), "chunks")

    parts = chunks.select("chunk", F.explode("parts").alias("part"))
    held = work.write(parts.groupBy("chunk", "part.source").agg(F.sum("part.length").alias("tokens")), "held")
    source = F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("key")  # joins NULL with NULL
    all_tokens = held.agg(F.sum("tokens").alias("all"))
    shares = held.groupBy(source).agg(F.sum("tokens").alias("of_source")).withColumn("share", F.col("of_source") / all_tokens.scalar())
    run = F.shiftright("chunk", 16 + CARRIED.bit_length() - 1)
    earlier = lambda *by: Window.partitionBy(run, *by).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    before = held.groupBy("chunk").agg(F.sum("tokens").alias("tokens")).select(
        "chunk", F.coalesce(F.sum("tokens").over(earlier()), F.lit(0)).alias("before")
    )
    owed = F.col("share") * F.col("before") - F.coalesce(F.sum("tokens").over(earlier("key")), F.lit(0))
    mix = held.withColumn("key", source).join(shares, "key").join(before, "chunk").select("chunk", "source", "share", owed.alias("owed"))
    mix = work.write(mix.groupBy("chunk").agg(F.collect_list(F.struct("source", "share", "owed")).alias("mix")), "mix")
    return chunks.join(mix, "chunk").select("chunk", "parts", "mix", "ids").mapInArrow(
        _pack, "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"
    )
