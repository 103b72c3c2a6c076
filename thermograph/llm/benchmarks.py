"""Benchmark passages in documents, also with a few edits.

By the q-gram lemma, a passage of ``m`` characters that occurs with at most
``e`` edits shares ``m - q + 1 - q * e`` of its q-grams with the place where it
occurs, all close to one diagonal of the alignment. Shared q-grams are counted
in overlapping bands of diagonals, and only bands that reach this bound are
aligned. Letters match in either case and white space matches white space.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermograph.llm.shared import release_memory

Q = 10
FOUND = "doc_id long, item_id long, start int, end int, edits int"
_BITS = 22
_WINDOW = 1_000_000
_FOLD = np.arange(0x3000, dtype=np.uint32)
for _c in range(len(_FOLD)):
    _FOLD[_c] = 32 if chr(_c).isspace() else ord(chr(_c).lower()[0])


def folded(text: str) -> np.ndarray:
    """Code points with letters in lower case and all white space as spaces; positions stay."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.where(points < len(_FOLD), _FOLD[np.minimum(points, len(_FOLD) - 1)], points)


def _grams(points: np.ndarray) -> np.ndarray:
    """A 32-bit hash of each run of ``Q`` code points."""
    one, square, fourth = (np.uint32(pow(0x9E3779B1, n, 1 << 32)) for n in (1, 2, 4))
    two = points[:-1] * one + points[1:]
    four = two[:-2] * square + two[2:]
    eight = four[:-4] * fourth + four[4:]
    h = eight[:-2] * square + two[8:]
    return (h ^ (h >> np.uint32(15))) * np.uint32(0x85EBCA6B)


def edits(item: np.ndarray, place: np.ndarray, budget: int) -> tuple[int, int, int] | None:
    """Fewest edits, start and end of ``item`` in ``place``, if within ``budget``."""
    columns = np.arange(len(place) + 1)
    row, begun = np.zeros(len(columns), np.int64), columns.copy()
    for i, c in enumerate(item, 1):
        step, gap = row[:-1] + (place != c), row[1:] + 1
        new = np.r_[i, np.minimum(step, gap)]
        start = np.r_[0, np.where(step <= gap, begun[:-1], begun[1:])]
        best = np.minimum.accumulate(new - columns)  # insertions run to the right
        source = np.maximum.accumulate(np.where(new - columns == best, columns, 0))
        row, begun = best + columns, start[source]
        if row.min() > budget:
            return None
    end = int(np.argmin(row))
    return int(row[end]), int(begun[end]), end


@dataclass
class Index:
    """The q-grams of a block of benchmark items."""

    ids: list[int]
    items: list[np.ndarray]
    rate: float

    @functools.cached_property
    def tables(self) -> tuple[np.ndarray, ...]:
        sizes = np.array([len(i) for i in self.items])
        grams = np.concatenate([_grams(i) for i in self.items])
        item = np.repeat(np.arange(len(sizes)), sizes - Q + 1)
        at = np.concatenate([np.arange(n - Q + 1) for n in sizes])
        order = np.argsort(grams, kind="stable")
        seen = np.zeros(1 << _BITS, bool)
        seen[grams >> np.uint32(32 - _BITS)] = True
        budget = np.minimum((sizes * self.rate).astype(int), (sizes - Q) // Q)
        return seen, grams[order], item[order], at[order], budget, sizes - Q + 1 - Q * budget

    def search(self, text: str) -> Iterator[tuple[int, int, int, int]]:
        """Item id, start, end and edits of every occurrence in ``text``."""
        seen, known, item, at, budget, bound = self.tables
        points, hits = folded(text), []
        for start in range(0, max(0, len(points) - Q + 1), _WINDOW):
            grams = _grams(points[start : start + _WINDOW + Q - 1])
            where = np.flatnonzero(seen[grams >> np.uint32(32 - _BITS)])
            low, high = (np.searchsorted(known, grams[where], side) for side in ("left", "right"))
            row = np.repeat(np.arange(len(where)), high - low)
            entry = np.arange(len(row)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + low[row]
            hits.append((item[entry], where[row] + start - at[entry]))
        if not hits:
            return
        items, diagonals = (np.concatenate(x) for x in zip(*hits))
        width = 2 * budget[items] + 1  # a band is two of these wide, so any passage lies whole in one
        band = (diagonals + (1 << 20)) // width
        span = np.int64(1 << 40)
        keys, counts = np.unique(np.r_[items * span + band, items * span + band - 1], return_counts=True)
        close = keys[counts >= bound[keys // span]]
        last: dict[int, int] = {}
        for key in close.tolist():
            i, at_band = divmod(key, int(span))
            wide = int(2 * budget[i] + 1)
            diagonal = at_band * wide - (1 << 20)
            begin = max(0, diagonal - int(budget[i]), last.get(i, 0))
            end = diagonal + 2 * wide + len(self.items[i]) + int(budget[i])
            found = edits(self.items[i], points[begin:end], int(budget[i]))
            if found:
                last[i] = begin + found[2]
                yield self.ids[i], begin + found[1], begin + found[2], found[0]


def find_items(docs: DataFrame, items: DataFrame, rate: float = 0.07, block_characters: int = 2_000_000) -> DataFrame:
    """Every occurrence of a benchmark item in a document: ``doc_id``, ``item_id``, ``start``, ``end``, ``edits``.

    An occurrence has at most ``rate`` edits per character of the item. Items
    are taken in blocks of about ``block_characters``, each searched for in all
    documents. Items under 20 characters (nulls too) are too short to be
    evidence and are left out; null texts hold nothing; repeated rows give
    repeated results; other columns are ignored.
    """
    usable = items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("length(text) >= 20")
    size = usable.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-size // block_characters)
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    out = docs.sparkSession.createDataFrame([], FOUND)
    for block in range(blocks):
        part = usable.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        if part:
            index = Index([r["item_id"] for r in part], [folded(r["text"]) for r in part], rate)
            out = out.union(rows.mapInArrow(_searching(index), FOUND))
    return out


def _searching(index: Index):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        for batch in batches:
            found = [
                (doc_id.as_py(), *hit)
                for doc_id, text in zip(batch.column("doc_id"), batch.column("text"))
                for hit in index.search(text.as_py())
            ]
            frame = pd.DataFrame(found, columns=["doc_id", "item_id", "start", "end", "edits"])
            yield pa.RecordBatch.from_pandas(frame, pa.schema(_KINDS), preserve_index=False)

    return search


_KINDS = [("doc_id", pa.int64()), ("item_id", pa.int64()), *((n, pa.int32()) for n in ("start", "end", "edits"))]
