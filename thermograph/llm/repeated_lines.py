"""Removal of lines that another document, or the same one, already has.

Every line is normalised and hashed, equal digests are grouped over the whole
corpus, and the earliest line of each group stays. What is removed is recorded
with its offsets in the original text.

Passages that begin or end amid a sentence are found by anchors: of all runs of
``ANCHOR`` words that a passage of the wanted length can hold, the one with the
smallest hash. Equal passages have equal anchors, and comparing the words around
them with the earliest place gives the passage's ends to the word.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermograph.llm.near_duplicates import word_hashes
from thermograph.llm.shared import stored

#: Words of an anchor.
ANCHOR = 16
#: What becomes a space; spaces, the most frequent of them, are spaces already.
_DROPPED = re.compile(r"[^\w ]|_")
#: A word with the punctuation behind it.
_WORD = re.compile(r"[^\W_]+(?:_|[^\w\s])*")
UNITS = {
    "sentence": re.compile(r"\S[^\n.!?]*(?:[.!?]+(?=[^\s.!?])[^\n.!?]*)*[.!?]*"),
    "line": re.compile(r"[^\n]+"),
    "paragraph": re.compile(r"[^\n]+(?:\n[^\n]+)*"),
}


def _words(text: str) -> np.ndarray:
    """A hash of every run of letters and digits, in either case."""
    return word_hashes(_DROPPED.sub(" ", text).lower())


def _anchors(words: np.ndarray, passage_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of runs of ``ANCHOR`` words, at least one in every ``passage_words`` words."""
    if len(words) < passage_words:
        return np.zeros(0, np.int64), words[:0]
    runs, width = words, 1
    while width < ANCHOR:
        runs = runs[:-width] * np.uint64(0x9E3779B97F4A7C15 + 2 * width) + runs[width:]
        width *= 2
    span = passage_words - ANCHOR + 1
    at = np.lib.stride_tricks.sliding_window_view(runs, span).argmin(1)
    at = np.unique(at + np.arange(len(at)))
    return at, runs[at]


def _digests(docs: DataFrame, unit: str, min_words: int, passage_words: int) -> DataFrame:
    """Units with their offsets, and anchors with the number of their first word and no end."""
    pattern = UNITS[unit]

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, starts, ends, hashes = [], [], [], [], []
            for doc_id, text_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                plain = _DROPPED.sub(" ", text or "")
                for m in pattern.finditer(text or ""):
                    found = plain[m.start() : m.end()].split()
                    if len(found) >= min_words:
                        ids.append(doc_id)
                        texts.append(text_id)
                        starts.append(m.start())
                        ends.append(m.end())
                        words = " ".join(found).lower().encode("utf-8", "replace")
                        hashes.append(hashlib.blake2b(words, digest_size=16).digest())
                if passage_words:
                    at, runs = _anchors(word_hashes(plain.lower()), passage_words)
                    ids += [doc_id] * len(at)
                    texts += [text_id] * len(at)
                    starts += at.tolist()
                    ends += [None] * len(at)
                    hashes += [run.tobytes() for run in runs]
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary())
            columns = [pa.array(c, k) for c, k in zip((ids, texts, starts, ends, hashes), kinds)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "text_id", "start", "end", "digest"])

    return docs.select("doc_id", "text_id", "text").mapInArrow(
        digests, "doc_id long, text_id long, start int, end int, digest binary"
    )


def _common(a: np.ndarray, b: np.ndarray) -> int:
    """Number of equal words at the start of both."""
    size = min(len(a), len(b))
    other = np.flatnonzero(a[:size] != b[:size])
    return int(other[0]) if len(other) else size


def _equal_runs(text: str, first_text: str, places: list[dict[str, int]], reach: int) -> list[tuple[int, int]]:
    """First and last word, exclusive, of the runs of ``text`` around its anchors that ``first_text`` has too.

    Words further than ``reach`` from an anchor belong to the next one.
    """
    a, b, runs = _words(text), _words(first_text), []
    for place in places:
        i, j = place["start"], place["first"]
        after = _common(a[i : i + ANCHOR + reach], b[j : j + ANCHOR + reach])
        if after < ANCHOR:
            continue
        start = i - _common(a[max(0, i - reach) : i][::-1], b[max(0, j - reach) : j][::-1])
        if runs and start <= runs[-1][1]:
            start, after = min(start, runs[-1][0]), max(i + after, runs.pop()[1]) - i
        runs.append((start, i + after))
    return runs


def _passages(rows: DataFrame, anchors: DataFrame, passage_words: int) -> DataFrame:
    """Runs of words around anchors that the anchor's earliest document has too."""
    pairs = stored(
        anchors.groupBy("doc_id", "text_id", F.col("first.doc_id").alias("first_doc_id"), F.col("first.text_id").alias("first_text_id"))
        .agg(F.array_sort(F.collect_set(F.struct("start", F.col("first.start").alias("first")))).alias("places")),
        "repeated-passages",
    )

    def same(a: DataFrame, b: DataFrame, prefix: str = "") -> Column:
        return a["doc_id"].eqNullSafe(b[f"{prefix}doc_id"]) & a["text_id"].eqNullSafe(b[f"{prefix}text_id"])

    firsts = rows.join(pairs, same(rows, pairs, "first_"), "left_semi").groupBy("doc_id", "text_id").agg(F.first("text").alias("first_text"))
    later = rows.join(pairs, same(rows, pairs)).select(pairs["*"], rows["text"])
    both = later.join(firsts, same(firsts, later, "first_")).select(
        later["doc_id"], later["text_id"], "first_doc_id", "text", "first_text", "places"
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                found = []
                for row in batch.slice(at, 500).to_pylist():
                    runs = _equal_runs(row["text"], row["first_text"], row["places"], passage_words)
                    spans = [m.span() for m in _WORD.finditer(row["text"])] if runs else []
                    for word, word_end in runs:
                        start, end = spans[word][0], spans[word_end - 1][1]
                        found.append((row["doc_id"], row["text_id"], start, end, row["first_doc_id"], word, word_end))
                columns = list(zip(*found)) or [()] * 7
                kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.int32()]
                names = ["doc_id", "text_id", "start", "end", "first_doc_id", "word", "word_end"]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    return both.mapInArrow(
        compare, "doc_id long, text_id long, start int, end int, first_doc_id long, word int, word_end int"
    )


def _joined(spans: list[dict[str, int]], passage_words: int) -> list[dict[str, int]]:
    """Units and the passages that are long enough, in order and without overlaps.

    Runs that touch make one passage, whichever documents had them first.
    """
    kept, passage, end = [s for s in spans if s["word"] is None], [], 0
    for span in [*sorted((s for s in spans if s["word"] is not None), key=lambda s: s["word"]), None]:
        if passage and (span is None or span["word"] > end):
            kept += passage if end - passage[0]["word"] >= passage_words else []
            passage, end = [], 0
        if span is not None:
            passage.append(span)
            end = max(end, span["word_end"])
    found, at = [], 0
    for span in sorted(kept, key=lambda s: (s["start"], -s["end"])):
        if span["end"] > at:
            found.append({"start": max(at, span["start"]), "end": span["end"], "first_doc_id": span["first_doc_id"]})
            at = span["end"]
    return found


def remove_repeated(docs: DataFrame, unit: str = "line", min_words: int = 8, passage_words: int = 0) -> DataFrame:
    """``doc_id``, remaining ``text`` and ``removed`` spans (``start``, ``end``, ``first_doc_id``) of every document.

    ``unit`` is ``line``, ``paragraph`` (lines up to an empty one) or ``sentence``
    (part of a line, for passages that were pasted into running text). Units are
    equal if their letters and digits are, in either case; units under
    ``min_words`` words stay, unless ``passage_words`` (0, or ``ANCHOR`` at least)
    is given: then passages of that many words go as well, wherever they begin
    and end. The unit or passage in the smallest ``doc_id``, and there the first,
    is kept; a null ``doc_id`` comes last. What is removed takes the space or line
    break behind it along. Rows with the same ``doc_id`` and text count as one
    document and give equal rows. Null texts stay null; other columns are ignored.
    """
    if passage_words and passage_words < ANCHOR:
        raise ValueError(f"passage_words is 0 or at least {ANCHOR}, not {passage_words}")
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).withColumn(
        "text_id", F.xxhash64("text")
    )
    # Written once: they are read to count them, and again to find the repeated ones.
    units = stored(_digests(rows, unit, min_words, passage_words), "units")
    place = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "text_id", "start")
    # Only digests that more than one place has go on.
    groups = units.groupBy("digest").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    repeated = groups.where("first <> last").select("digest", "first")
    later = units.join(repeated, "digest").where(~place.eqNullSafe(F.col("first"))).drop("digest")
    columns = ["start", "end", "first_doc_id", "word", "word_end"]
    if passage_words:
        later = stored(later, "repeated-units")
    spans = later.where("end IS NOT NULL").select(
        "doc_id", "text_id", "start", "end", F.col("first.doc_id").alias("first_doc_id"),
        F.lit(None).cast("int").alias("word"), F.lit(None).cast("int").alias("word_end"),
    )
    if passage_words:
        spans = spans.union(_passages(rows, later.where("end IS NULL"), passage_words))
    spans = spans.groupBy("doc_id", "text_id").agg(F.collect_set(F.struct(*columns)).alias("spans"))

    @F.pandas_udf("array<struct<start:int,end:int,first_doc_id:long>>")
    def joined(spans: pd.Series) -> pd.Series:
        return pd.Series([_joined(list(s), passage_words) for s in spans], dtype=object)

    removed = spans.select("doc_id", "text_id", joined("spans").alias("removed")).where("size(removed) > 0")

    def cut(text: str | None, spans: np.ndarray | None) -> str | None:
        if text is None or spans is None:
            return text
        parts, at = [], 0
        for span in spans:
            parts.append(text[at : span["start"]])
            at = span["end"] + (text[span["end"] : span["end"] + 1] in ("\n", " "))
        return "".join([*parts, text[at:]])

    @F.pandas_udf("string")
    def remaining(texts: pd.Series, spans: pd.DataFrame) -> pd.Series:
        return pd.Series([cut(t, s) for t, s in zip(texts, spans)], dtype=object)

    same = rows["doc_id"].eqNullSafe(removed["doc_id"]) & rows["text_id"].eqNullSafe(removed["text_id"])
    return rows.join(removed, same, "left").select(
        rows["doc_id"], remaining(rows["text"], "removed").alias("text"), "removed"
    )
