"""Fast exact encoding of many texts with a ``tokenizers`` vocabulary file.

Both supported pre-tokenisers (byte-level, and words with white space
dropped) always end a word before a space that a non-space character follows,
and between a letter and a punctuation mark other than an apostrophe. A text is
therefore cut there, every distinct piece is encoded once by the library, and the
ids are put together in order.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_CUT = re.compile(r"(?= [^\s\x1c-\x1f])")
# A text that can't be cut at every space: one is last or stands before other white space.
_UNEVEN = (
    r" ([\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]|$)|\x01"
)
# Such words can stand in one text with digits between them: no letter joins a digit's token.
_LETTERS = re.compile(r" ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+")
_BETWEEN = "0"
# An apostrophe can begin a word's ending, such as 's.
_BEFORE_MARK = r"(\pL)([!-&(-/:-@\[-`{-~])"
_SLICE_BYTES = 1_000_000
_AT_ONCE = 5_000


class TextEncoder:
    """Encodes Arrow arrays of texts; remembers up to ``remembered`` word pieces."""

    def __init__(self, vocabulary_file: str, remembered: int = 400_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(vocabulary_file)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.vocabulary_size = self.tokenizer.get_vocab_size()
        between = self.tokenizer.encode(_BETWEEN, add_special_tokens=False).ids
        self.between = between[0] if len(between) == 1 else -1
        self.remembered = remembered
        self.slots: dict[str, int] = {}
        self.ids = np.zeros(0, np.uint32)
        self.starts, self.counts, self.uses = (np.zeros(0, np.int64) for _ in range(3))

    def _forget(self) -> None:
        """Keep the half of the word pieces that the most slices used, unless they are very long."""
        kept = np.sort(np.argsort(-self.uses, kind="stable")[: self.remembered // 2])
        kept = kept[self.counts[kept] <= 32]
        words, counts = list(self.slots), self.counts[kept]
        self.slots = {words[k]: i for i, k in enumerate(kept.tolist())}
        self.ids = self.ids[_runs(self.starts[kept], counts)]
        self.starts, self.counts, self.uses = np.cumsum(counts) - counts, counts, self.uses[kept] // 2

    def encode(self, texts: pa.Array, end_id: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (first row, ids, bounds): row ``first + i`` has ``ids[bounds[i]:bounds[i + 1]]``.

        ``end_id`` closes every text. Nulls count as empty texts.
        """
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
        first = 0
        while first < len(texts):
            done = sizes[first - 1] if first else 0
            end = max(first + 1, int(np.searchsorted(sizes, done + _SLICE_BYTES, side="right")))
            yield first, *self._encode_slice(texts.slice(first, end - first), end_id)
            first = end

    def _encode_slice(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        if pc.any(pc.match_substring_regex(texts, _UNEVEN)).as_py():
            pieces = pa.array([_CUT.split(t) for t in texts.to_pylist()], pa.large_list(pa.large_string()))
        else:
            marked = pc.replace_substring(texts, " ", "\x01 ")
            marked = pc.replace_substring_regex(marked, _BEFORE_MARK, "\\1\x01\\2")
            marked = pc.replace_substring_regex(marked, r"([.,])\n(\pL)", "\\1\x01\n\x01\\2")
            pieces = pc.split_pattern(marked, "\x01")
        cuts = pieces.offsets.to_numpy()
        coded = pieces.flatten().dictionary_encode()
        slots = self._slots(coded.dictionary.to_numpy(zero_copy_only=False).tolist())[coded.indices.to_numpy()]
        counts = self.counts[slots]
        ends = np.concatenate([[0], np.cumsum(counts)])
        ids = self.ids[_runs(self.starts[slots], counts)]
        bounds = ends[cuts - cuts[0]]
        if len(self.slots) > self.remembered or len(self.ids) > 8 * self.remembered:
            self._forget()
        return np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))

    def _encode_words(self, words: list[str], at_once: int = _AT_ONCE) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words and how many each has."""
        encoded = [
            e.ids
            for at in range(0, len(words), at_once)  # the library's results are large until reduced to ids
            for e in self.tokenizer.encode_batch_fast(words[at : at + at_once], add_special_tokens=False)
        ]
        counts = np.fromiter(map(len, encoded), np.int64, len(words))
        return np.fromiter(chain.from_iterable(encoded), np.uint32, int(counts.sum())), counts

    def _encode_letters(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """``_encode_words`` for words of letters, in half the time: many share a call's fixed cost."""
        texts = [_BETWEEN.join([*words[at : at + 100], ""]) for at in range(0, len(words), 100)]
        ids, _ = self._encode_words(texts, _AT_ONCE // 100)
        ends = np.flatnonzero(ids == self.between)
        if len(ends) != len(words):
            return self._encode_words(words)
        return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1

    def _slots(self, words: list[str]) -> np.ndarray:
        letters: list[str] = []
        others: list[str] = []
        for word in words:
            if word not in self.slots:
                (letters if _LETTERS.fullmatch(word) else others).append(word)
        for part, encoded in ((letters, self._encode_letters), (others, self._encode_words)):
            if not part:
                continue
            flat, counts = encoded(part)
            known = len(self.slots)
            self.slots.update(zip(part, range(known, known + len(part))))
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(counts) - counts])
            self.counts = np.concatenate([self.counts, counts])
            self.uses = np.concatenate([self.uses, np.zeros(len(part), np.int64)])
            self.ids = np.concatenate([self.ids, flat])
        slots = np.fromiter(map(self.slots.__getitem__, words), np.int64, len(words))
        self.uses[slots] += 1
        return slots


def _runs(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers ``start, start + 1, ...`` of every run, one run after the other."""
    shift = np.repeat(starts - (np.cumsum(counts) - counts), counts)
    return shift + np.arange(len(shift))


def earlier_equal(values: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """How many equal values came before each, those that ``seen`` counts included; adds these to ``seen``."""
    order = np.argsort(values, kind="stable")
    ordered = values[order]
    earlier = np.empty(len(values), np.int64)
    earlier[order] = np.arange(len(values)) - np.searchsorted(ordered, ordered) + seen[ordered]
    seen += np.bincount(values, minlength=len(seen))
    return earlier


@functools.cache
def encoder(vocabulary_file: str) -> TextEncoder:
    """One encoder per worker process, kept from task to task."""
    return TextEncoder(vocabulary_file)


def id_runs(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """``ids`` cut at ``bounds`` into binary values of little-endian unsigned 32-bit ids."""
    data = np.ascontiguousarray(ids, dtype="<u4")
    offsets = np.ascontiguousarray(bounds * 4, dtype=np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)])
