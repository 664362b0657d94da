"""Document quality from a linear-chain conditional random field over lines.

Each line is good or bad. What its characters and words look like, and those of the lines
before and after it, speak for one or the other, and neighbouring lines tend to be alike. The
field is trained on documents marked as a whole, whose lines all take the document's mark. A
document's score is the mean probability that its lines are good, weighted by their length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatefold.llm.text import slices, utf8, words
from estatefold.llm.workspace import Workspace

TRAINING_DOCUMENTS = 4000
"""Labelled documents that the field is trained on at most: those with the smallest hashes."""
THRESHOLD = 0.3

_CLASSES = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "#*$%&|<>", "!?", ".,;:")
_CLASS_OF = np.zeros((len(_CLASSES), 256), np.uint8)
for _i, _characters in enumerate(_CLASSES):
    _CLASS_OF[_i, list(_characters.encode())] = 1

OWN_FEATURES = len(_CLASSES) + 5
FEATURES = 3 * OWN_FEATURES + 1


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and lengths of all non-empty lines, and where each text's lines start (with the end)."""
    data, offsets = utf8(texts)
    breaks = np.flatnonzero(data == 0x0A)
    starts = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
    starts = starts[starts < len(data)]
    ends = np.concatenate([starts[1:], [len(data)]])
    filled = ends - starts > (data[ends - 1] == 0x0A if len(data) else 0)
    starts, ends = starts[filled], ends[filled]
    lengths = (ends - starts).astype(float)

    def per_line(flags: np.ndarray) -> np.ndarray:
        upto = np.concatenate([[0], np.cumsum(flags, dtype=np.int32)])
        return upto[ends] - upto[starts]

    found = words(texts)
    h = found.hashes()
    first, last = np.searchsorted(found.starts, starts), np.searchsorted(found.starts, ends)
    count = np.maximum(last - first, 1)
    per_word = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[np.stack([first, last])], axis=0)[0] / count
    own = [per_line(table[data]) / lengths for table in _CLASS_OF]
    own += [
        per_word(np.concatenate([[False], h[1:] == h[:-1]]) if len(h) else h),
        per_word(found.lengths == 1),
        np.minimum(lengths / count, 30) / 30,
        np.log1p(lengths) / 10,
        np.ones(len(lengths)),  # in a neighbour's place: whether there is one
    ]
    own = np.stack(own, axis=1) if len(lengths) else np.zeros((0, OWN_FEATURES))
    lines = np.searchsorted(starts, offsets)
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[lines[:-1][lines[:-1] < len(own)]] = 0
    after[lines[1:][lines[1:] > 0] - 1] = 0
    return np.concatenate([own, before, after, np.ones((len(own), 1))], axis=1), lengths, lines


@dataclass
class ChainField:
    """A conditional random field with the states bad (0) and good (1).

    ``weights`` give a line's log odds of good; ``moves[a, b]`` is the log factor of a line in
    state a before one in state b.
    """

    weights: np.ndarray
    moves: np.ndarray

    def marginals(self, features: np.ndarray, lines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per line the probability of good, and the expected number of each move, by forward-backward.

        All texts advance together, one line a step.
        """
        odds = np.clip(features @ self.weights, -30, 30)
        local = np.stack([np.ones_like(odds), np.exp(odds)], axis=1)
        moves, counts = np.exp(self.moves), np.diff(lines)
        forward, backward = local / local.sum(axis=1, keepdims=True), np.ones_like(local)
        by_length = np.argsort(-counts, kind="stable")
        longest = int(counts.max(initial=0))
        active = np.searchsorted(-counts[by_length], -np.arange(longest + 1), "left")  # texts with more lines than the step
        for step in range(1, longest):
            at = lines[by_length[:active[step]]] + step
            message = (forward[at - 1] @ moves) * local[at]
            forward[at] = message / message.sum(axis=1, keepdims=True)
        for step in range(1, longest):
            at = lines[by_length[:active[step]] + 1] - 1 - step
            message = (backward[at + 1] * local[at + 1]) @ moves.T
            backward[at] = message / message.sum(axis=1, keepdims=True)
        both = forward * backward
        inner = np.ones(len(odds), bool)
        inner[lines[:-1][counts > 0]] = False
        at = np.flatnonzero(inner)
        pairs = forward[at - 1, :, None] * moves * (backward[at] * local[at])[:, None, :]
        expected = (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        return both[:, 1] / both.sum(axis=1), expected

    @classmethod
    def fit(cls, features: np.ndarray, lines: np.ndarray, labels: np.ndarray, rounds: int = 300, rate: float = 0.1) -> ChainField:
        """Maximise the likelihood of the labels, one a text, with Adam and a small penalty."""
        field = cls(np.zeros(features.shape[1]), np.zeros((2, 2)))
        counts = np.diff(lines)
        truth = np.repeat(labels, counts)
        moved = np.maximum(counts - 1, 0)
        seen = np.diag([moved[labels == 0].sum(), moved[labels == 1].sum()]).astype(float)
        scale = max(len(truth), 1)
        mean, square = np.zeros(len(field.weights) + 4), np.zeros(len(field.weights) + 4)
        for step in range(1, rounds + 1):
            good, expected = field.marginals(features, lines)
            at = np.concatenate([field.weights, field.moves.ravel()])
            slope = np.concatenate([features.T @ (truth - good), (seen - expected).ravel()]) / scale - 1e-4 * at
            mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
            at = at + rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
            field = cls(at[:-4], at[-4:].reshape(2, 2))
        return field

    def score(self, features: np.ndarray, lengths: np.ndarray, lines: np.ndarray, empty: float) -> np.ndarray:
        """Per text the length-weighted mean of its lines' probabilities; ``empty`` without lines."""
        good, _ = self.marginals(features, lines)
        upto = lambda x: np.diff(np.concatenate([[0.0], np.cumsum(x)])[lines])
        total = upto(lengths)
        return np.where(total > 0, np.clip(upto(good * lengths) / np.maximum(total, 1), 0, 1), empty)


def held_out() -> Column:
    """A fifth of the documents, by id, from which nothing is learned."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def _training_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            features, _, lines = line_features(part.column("text"))
            blobs = [features[a:b].astype("<f4").tobytes() for a, b in zip(lines[:-1], lines[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([part.column("quality"), pa.array(blobs, pa.binary())], ["quality", "features"])


def train_field(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> tuple[ChainField, float]:
    """The field and the share of good documents, from labelled documents that aren't held out."""
    known = labels.where(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("int").alias("quality"))
    chosen = known.where(~held_out()).dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id")  # at most ``most`` rows
    found = texts.select("quality", "text").mapInArrow(_training_lines, "quality int, features binary").collect()
    found = sorted((r.quality, bytes(r.features)) for r in found)
    if not found:
        return ChainField(np.zeros(FEATURES), np.zeros((2, 2))), 0.5
    parts = [np.frombuffer(f, "<f4").reshape(-1, FEATURES) for _, f in found]
    truth = np.array([q for q, _ in found])
    lines = np.concatenate([[0], np.cumsum([len(p) for p in parts])])
    return ChainField.fit(np.concatenate(parts).astype(float), lines, truth), float(truth.mean())


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The quality of each document, one row per input row.

    ``docs`` needs doc_id and text, ``labels`` doc_id and quality (1 good, 0 bad; other values
    are ignored); further columns are not used. Returns doc_id, held_out, score (0 to 1) and
    predicted (1 from a score of 0.3 on). A NULL or empty text scores the share of good
    documents among the labels. Without labels every score is 0.5. Equal texts score alike. An
    empty table gives no rows.
    """
    work = Workspace(docs.sparkSession, "line-quality")
    field, good_share = train_field(docs, labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                scores = field.score(*line_features(part.column("text")), good_share)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    scored = texts.mapInArrow(run, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, score double")
    return work.write(scored, "scores").select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
