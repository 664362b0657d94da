"""Token ids of whole Arrow columns of text, with each distinct word tokenized once.

The tokenizer lower-cases, drops white space, splits texts into runs of letters, single digits
and runs of other characters, and never merges across these. So the ids of a text are those of
its parts, and a cache of parts saves most of the work. Texts with characters beyond U+024F or
with special tokens are given to the tokenizer whole.
"""

from __future__ import annotations

import os
import unicodedata
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers import Tokenizer

from estatefold.llm.text import Words, utf8

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core

SLICE_BYTES = 1 << 19
"""Text to encode at once: the arrays for a slice take about 60 times its size."""

_SIMPLE = 0x250
_SPACE, _DIGIT, _LETTER, _OTHER, _HARD = range(5)


def _kind(character: str) -> int:
    if character in "\t\n\v\f\r \x85\xa0":
        return _SPACE
    if character in "0123456789":
        return _DIGIT
    if character == "İ":  # two characters in lower case
        return _HARD
    return _LETTER if unicodedata.category(character)[0] == "L" else _OTHER


_KINDS = np.array([*(_kind(chr(c)) for c in range(_SIMPLE)), _HARD], np.uint8)
_LOWER = np.array([*(ord(chr(c).lower()[0]) for c in range(_SIMPLE)), 0], np.uint16)


class CachedTokenizer:
    """A tokenizer file with a cache of the parts of texts, for use within one task."""

    MOST_PARTS = 1_000_000
    """The cache starts anew beyond so many parts."""

    def __init__(self, file: str):
        self.tokenizer = Tokenizer.from_file(file)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_part = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.ends_part[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)  # the sorted hashes of known parts
        self.places = np.zeros(0, np.int32)  # and the places of their ids in the arrays below
        self.ids = np.zeros(0, np.uint32)
        self.starts = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int32)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text, without special tokens of the tokenizer's own; NULL is empty."""
        data, offsets = utf8(texts)
        raw = data.tobytes()
        points = np.frombuffer(raw.decode("utf-8").encode("utf-32-le"), "<u4")
        ends = np.concatenate([[0], np.cumsum(data & 0xC0 != 0x80)])[offsets]
        points = np.minimum(points, _SIMPLE)
        kinds = _KINDS[points]
        hard = np.zeros(len(offsets), bool)
        special = np.flatnonzero((points[:-1] == ord("<")) & (points[1:] == ord("|")))
        hard[np.searchsorted(ends, np.concatenate([np.flatnonzero(kinds == _HARD), special]), "right") - 1] = True
        found = self._encode_parts(_LOWER[points], kinds, ends)
        for i in np.flatnonzero(hard[:-1]).tolist():
            text = raw[offsets[i]:offsets[i + 1]].decode("utf-8")
            found[i] = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
        return found

    def _encode_parts(self, lowered: np.ndarray, kinds: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
        starts_part = np.ones(len(kinds), bool)
        changes = kinds[1:] != kinds[:-1]
        after_apostrophe = (lowered[:-1] == ord("'")) & (kinds[1:] == _LETTER)  # "'s" is one part
        starts_part[1:] = (changes & ~after_apostrophe) | (kinds[1:] == _DIGIT)
        starts_part[ends[:-1][ends[:-1] < len(kinds)]] = True
        bounds = np.append(np.flatnonzero(starts_part), len(kinds))
        starts, stops = bounds[:-1], bounds[1:]
        real = kinds[starts] != _SPACE if len(starts) else np.zeros(0, bool)
        starts, stops = starts[real], stops[real]
        parts = Words(lowered.view(np.uint8), 2 * starts, 2 * (stops - starts), np.searchsorted(starts, ends))
        codes, distinct = pd.factorize(parts.hashes())
        if len(self.known) > self.MOST_PARTS:
            self._forget()
        at = np.searchsorted(self.known, distinct)
        missing = np.append(self.known, 0)[at] != distinct
        missing[at == len(self.known)] = True
        if missing.any():
            example = np.zeros(len(distinct), np.int64)
            example[codes] = np.arange(len(codes))
            texts = [lowered[starts[e]:stops[e]].tobytes().decode("utf-16-le") for e in example[missing].tolist()]
            self._learn(distinct[missing], texts)
            at = np.searchsorted(self.known, distinct)
        place = self.places[at][codes]
        lengths = self.lengths[place]
        upto = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.ids[np.repeat(self.starts[place] - upto[:-1], lengths) + np.arange(upto[-1])]
        cuts = upto[parts.first].tolist()
        return [ids[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]

    def _learn(self, hashes: np.ndarray, texts: list[str]) -> None:
        ids, lengths = [self.ids], [self.lengths]
        for i in range(0, len(texts), 1000):
            some = texts[i:i + 1000]
            encoded = np.array(self.tokenizer.encode(" ".join(some), add_special_tokens=False).ids, np.uint32)
            ends = np.flatnonzero(self.ends_part[encoded]) + 1
            counts = np.diff(ends, prepend=0)
            if len(ends) != len(some):  # a part that the tokenizer would split
                one = self.tokenizer.encode(some, is_pretokenized=True, add_special_tokens=False)
                encoded = np.array(one.ids, np.uint32)
                counts = np.bincount(np.array(one.word_ids, np.int64), minlength=len(some))
            ids.append(encoded)
            lengths.append(counts.astype(np.int32))
        first = len(self.lengths)
        self.ids, self.lengths = np.concatenate(ids), np.concatenate(lengths)
        self.starts = np.cumsum(self.lengths, dtype=np.int64) - self.lengths
        order = np.argsort(hashes)
        into = np.searchsorted(self.known, hashes[order])
        self.known = np.insert(self.known, into, hashes[order])
        self.places = np.insert(self.places, into, (first + order).astype(np.int32))


@lru_cache(maxsize=1)
def cached_tokenizer(file: str) -> CachedTokenizer:
    """The tokenizer of this Python worker, which its later tasks use again."""
    return CachedTokenizer(file)
