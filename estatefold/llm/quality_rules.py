"""Quality rules as weak supervision: rules vote or abstain, and a model weighs the votes.

Each rule looks at one measure of a text and votes good, bad or not at all. How often a rule is
right is estimated from how the rules agree over the whole corpus, by expectation-maximisation
with the true quality unknown. A document is kept when its votes make good the likelier
quality; no single rule can reject it. Only the counts of vote patterns, at most 3^7, reach
Spark's driver, however large the corpus is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatefold.llm.text import mix, slices, utf8, words
from estatefold.llm.workspace import Workspace

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_marks", "n_letters", "n_odd_words")
_MEASURE_TYPES = ", ".join(f"{m} long" for m in MEASURES)


def _flags(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters.encode())] = True
    return table


_SYMBOLS = _flags("#*$%&|<>")
_CAPITALS = _flags("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_LETTERS = _CAPITALS | _flags("abcdefghijklmnopqrstuvwxyz")
_LETTERS[0x80:] = True
_MARKS = _flags("!?")
_SPACES = _flags(" \t\n\v\f\r")
_STARTS_CHARACTER = np.array([b & 0xC0 != 0x80 for b in range(256)])


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many bytes of each text are flagged."""
    upto = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return np.diff(upto[offsets])


def _repeated_words(h: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per text, the words in windows of three words that the text has twice or more."""
    covered = np.zeros(len(h) + 1, bool)
    if len(h) > 3:
        text = np.repeat(np.arange(len(first) - 1), np.diff(first))
        windows = mix(mix(mix(h[:-2]) + h[1:-1]) + h[2:]) + text[:-2].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        at = np.flatnonzero(text[:-2] == text[2:])
        order = at[np.argsort(windows[at])]
        same = windows[order][1:] == windows[order][:-1]
        repeated = order[np.concatenate([same, [False]]) | np.concatenate([[False], same])] if len(order) else order
        for i in range(3):
            covered[repeated + i] = True
    return np.diff(np.concatenate([[0], np.cumsum(covered[:-1])])[first])


def _lines(data: np.ndarray, offsets: np.ndarray) -> tuple[list[int], list[int]]:
    """Per text, its lines that have a word, and those of them that equal an earlier one."""
    raw, lines, repeats = data.tobytes(), [], []
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        filled = [line for line in raw[a:b].split(b"\n") if line.strip()]
        lines.append(len(filled))
        repeats.append(len(filled) - len(set(filled)))
    return lines, repeats


def measure(texts: pa.Array) -> list[pa.Array]:
    """The columns of ``MEASURES`` for each text."""
    data, offsets = utf8(texts)
    found = words(texts)
    n_lines, n_dup_lines = _lines(data, offsets)
    letters = np.concatenate([[0], np.cumsum(_LETTERS[data], dtype=np.int64)])
    in_word = letters[found.starts + found.lengths] - letters[found.starts]
    odd = (in_word == 0) | (in_word < found.lengths - 1)  # not just letters with at most one mark
    columns = {
        "n_words": found.counts(),
        "word_chars": _per_text(_STARTS_CHARACTER[data] & ~_SPACES[data], offsets),
        "n_symbols": _per_text(_SYMBOLS[data], offsets),
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": _repeated_words(found.hashes(), found.first),
        "n_lines": n_lines,
        "n_capitals": _per_text(_CAPITALS[data], offsets),
        "n_marks": _per_text(_MARKS[data], offsets),
        "n_letters": np.diff(letters[offsets]),
        "n_odd_words": np.diff(np.concatenate([[0], np.cumsum(odd)])[found.first]),
    }
    return [pa.array(columns[m], pa.int64()) for m in MEASURES]


def _measured(docs: DataFrame, kept: list[str]) -> DataFrame:
    """The columns ``kept`` of each document as the struct ``row``, and its measures."""
    rows = docs.select(F.struct(*kept).alias("row"), F.col("text").cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.RecordBatch.from_arrays([part.column("row"), *measure(part.column("text"))], ["row", *MEASURES])

    return rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, {_MEASURE_TYPES}")


def _vote(share: Column, bad: float, good: float | None = None) -> Column:
    """-1 (bad) from one share on, 1 (good) up to another if the rule praises, else 0 (no vote)."""
    vote = F.when(share >= bad, -1)
    return (vote if good is None else vote.when(share <= good, 1)).otherwise(0)


def votes() -> dict[str, Column]:
    """The rules, over a row's measures. Most can only accuse: few faults is no sign of quality."""
    per_word = lambda m: F.col(m) / F.greatest("n_words", F.lit(1))
    length = per_word("word_chars")
    return {
        "symbols": _vote(per_word("n_symbols"), 0.3),
        "repeated_words": _vote(per_word("n_repeat_words"), 0.3),
        "repeated_lines": _vote(F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)), 0.3),
        "capitals": _vote(F.col("n_capitals") / F.greatest("n_letters", F.lit(1)), 0.5, 0.15),
        "marks": _vote(per_word("n_marks"), 0.3),
        "odd_words": _vote(per_word("n_odd_words"), 0.3, 0.1),
        "word_length": F.when((length < 2) | (length > 20), -1).otherwise(0),
    }


def base_failed() -> Column:
    """Too short or too repetitive for any verdict."""
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))


def estimate(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> tuple[float, np.ndarray]:
    """Expectation-maximisation over vote patterns.

    Returns the log odds of good before any vote, and per rule what a vote for bad, none, and
    one for good add to them: how often good documents get that vote, against bad ones. The
    search starts from the belief that any accusation is right. It is held near that by a few
    imagined documents of either quality, so that a corpus without bad ones isn't split.
    """
    cast = np.stack([patterns == vote for vote in (-1, 0, 1)]).astype(float)  # vote, pattern, rule
    belief = np.where((patterns == -1).any(axis=1), 0.05, 0.95)
    imagined_good, imagined_bad = np.array([0.01, 1, 1])[:, None], np.array([5, 5, 1])[:, None]
    for _ in range(rounds):
        good, bad = counts * belief, counts * (1 - belief)
        prior = (good.sum() + 9) / (counts.sum() + 10)
        of_good = np.einsum("p,vpr->vr", good, cast) + imagined_good
        of_bad = np.einsum("p,vpr->vr", bad, cast) + imagined_bad
        weights = np.log(of_good / of_good.sum(axis=0)) - np.log(of_bad / of_bad.sum(axis=0))
        odds = float(np.log(prior / (1 - prior)))
        score = odds + np.einsum("vpr,vr->p", cast, weights)
        belief = 1 / (1 + np.exp(-np.clip(score, -50, 50)))
    return odds, weights


def _probability(measured: DataFrame) -> Column:
    """The probability that a row is good, with the rules' accuracies fitted to all rows that pass the base rules."""
    rules = votes()
    cast = [vote.cast("int").alias(name) for name, vote in rules.items()]
    found = measured.where(~base_failed()).groupBy(*cast).count().collect()
    if not found:
        return F.lit(0.5)
    table = np.array(sorted(map(tuple, found)), float)
    odds, weights = estimate(table[:, :-1], table[:, -1])
    score = F.lit(odds)
    for vote, (bad, none, good) in zip(rules.values(), weights.T.tolist(), strict=True):
        score += F.when(vote == -1, bad).when(vote == 1, good).otherwise(none)
    return 1 / (1 + F.exp(-score))


def judge_quality(docs: DataFrame) -> DataFrame:
    """Measures and verdict of each document, one row per input row.

    ``docs`` needs doc_id and text; other columns are ignored. Returns doc_id, n_words,
    word_chars (characters in words), n_symbols, n_dup_lines (lines equal to an earlier one),
    n_repeat_words (words in three-word windows that recur), base_failed, kept, and
    good_probability. A NULL, empty or blank text has no words and fails the base rules. Equal
    texts get equal verdicts. An empty table gives no rows.
    """
    work = Workspace(docs.sparkSession, "quality-rules")
    measured = work.write(_measured(docs, ["doc_id"]), "measures")
    probability = _probability(measured)
    return measured.select(
        "row.doc_id", *MEASURES[:5], base_failed().alias("base_failed"),
        (~base_failed() & (probability >= 0.5)).alias("kept"), probability.alias("good_probability"),
    )


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that the rules keep, with all their columns."""
    work = Workspace(docs.sparkSession, "quality-rules")
    probability = _probability(work.write(_measured(docs, ["doc_id"]), "measures"))
    return _measured(docs, ["*"]).where(~base_failed() & (probability >= 0.5)).select("row.*")
