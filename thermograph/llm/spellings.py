"""Spelling variants grouped under their most frequent form.

Letters fall into a few groups, and a word is the vector of its letter counts by
group. One inserted, deleted or replaced letter adds at most one to the vector and
takes at most one away. The words are arranged in a trie by their successive
counts; a depth-first search follows only the branches that a word's budget of one
surplus and one deficit still allows, and the words at its leaves are compared
letter by letter.

The upper part of the trie (length and first counts) deals the words out to tasks,
and each word visits the few branches that it may have neighbours in.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermograph.llm.shared import stored

GROUPS = 16
DEALT = 3
LEAF = 32
_PAIRS = 200_000
_DISTINCT = 200_000
_WINDOW = 1_000_000
_LETTERS = re.compile("[a-zÀ-ÿ]+")
_OTHER = re.compile("[^a-zÀ-ÿ]")
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def runs_of_letters(text: str) -> Iterator[str]:
    """Maximal runs of Latin letters, A to Z in lower case; long texts go window by window."""
    text, at = text.encode("utf-8", "surrogatepass").translate(_LOWER).decode("utf-8", "surrogatepass"), 0
    while at < len(text):
        cut = _OTHER.search(text, at + _WINDOW)
        end = cut.start() if cut else len(text)
        yield from _LETTERS.findall(text, at, end)
        at = end


def count_words(docs: DataFrame, least_letters: int = 6, least_count: int = 5, typo_every: int | None = None) -> DataFrame:
    """``word`` and ``n`` for all words of the texts with enough letters and occurrences.

    ``typo_every`` makes known typing errors: a checksum of ``doc_id`` and word
    takes one letter from about one in so many of a document's words.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

        found: Counter[str] = Counter()
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                start = zlib.crc32(f"{'' if doc_id is None else doc_id}:".encode())
                for word, n in Counter(runs_of_letters(text.as_py() or "")).items():
                    if typo_every:
                        h = zlib.crc32(word.encode(), start)
                        if h % typo_every == 0:
                            word = word[: h % len(word)] + word[h % len(word) + 1 :]
                    if len(word) >= least_letters:
                        found[word] += n
                if len(found) > _DISTINCT:
                    yield counted()
                    found.clear()
        yield counted()

    rows = docs.select(F.col("doc_id").cast("string"), F.col("text").cast("string"))
    counts = rows.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counts.where(F.col("n") >= least_count)


def _letters(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all words in a row, and where each word begins and ends."""
    codes = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)
    lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False)
    return codes, np.r_[0, np.cumsum(lengths)]


def letter_counts(words: pa.Array) -> np.ndarray:
    """One row per word: how many of its letters fall into each group."""
    codes, ends = _letters(words)
    cells = np.repeat(np.arange(len(words)), np.diff(ends)) * GROUPS + (codes + 15) % GROUPS  # a begins the first group
    return np.bincount(cells, minlength=len(words) * GROUPS).reshape(-1, GROUPS)


def _changes() -> np.ndarray:
    """What one edit may do to length and first counts, seen from the shorter word: one row per case."""
    none, one = np.zeros(DEALT, int), np.eye(DEALT, dtype=int)
    replaced = [none, *one, *-one, *(one[i] - one[j] for i in range(DEALT) for j in range(DEALT) if i != j)]
    return np.array([[0, *x] for x in replaced] + [[1, *x] for x in (none, *one)])


def _dealt(words: DataFrame) -> DataFrame:
    """Every word in its own branch, and as a question in each branch that an edit may lead to."""
    changes = _changes()
    branch = ["length", *(f"count_{i}" for i in range(DEALT))]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = letter_counts(batch.column("word"))
            own = np.c_[counts.sum(axis=1), counts[:, :DEALT]]
            for change in [None, *changes]:
                there = own if change is None else own + change
                real = np.flatnonzero((there >= 0).all(axis=1) & (there[:, 1:].sum(axis=1) <= there[:, 0]))
                rows = batch.take(pa.array(real))
                columns = [*(pa.array(c, pa.int32()) for c in there[real].T), pa.array(np.full(len(real), change is not None))]
                yield pa.RecordBatch.from_arrays([*columns, *rows.columns], [*branch, "asks", *rows.schema.names])

    kinds = ", ".join(f"{name} int" for name in branch)
    return words.mapInArrow(deal, f"{kinds}, asks boolean, id long, word string, n long").groupBy(*branch)


def within_budget(trie: np.ndarray, asked: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (row of ``trie``, row of ``asked``) with a surplus and a deficit of one at most.

    The rows of ``trie`` are sorted, so every node is a range of rows, and its
    children are the runs of equal counts in the next column. All questions
    that reach a node go down together.
    """
    nothing = np.zeros(len(asked), np.int64)
    nodes = [(0, len(trie), 0, np.arange(len(asked)), nothing, nothing)]
    while nodes:
        low, high, depth, rows, surplus, deficit = nodes.pop()
        if not len(rows):
            continue
        if high - low <= LEAF or depth == trie.shape[1]:
            for at in range(low, high, LEAF):
                part = trie[at : min(at + LEAF, high), depth:]
                for first in range(0, len(rows), 4096):
                    some = slice(first, first + 4096)
                    more = asked[rows[some], None, depth:] - part
                    over = surplus[some, None] + np.maximum(more, 0).sum(axis=2)
                    under = deficit[some, None] - np.minimum(more, 0).sum(axis=2)
                    i, j = np.nonzero((over <= 1) & (under <= 1))
                    yield at + j, rows[some][i]
            continue
        column = trie[low:high, depth]
        starts = np.r_[0, np.flatnonzero(np.diff(column)) + 1, high - low]
        mine = asked[rows, depth]
        for start, end in zip(starts[:-1], starts[1:]):
            more = mine - column[start]
            over, under = surplus + np.maximum(more, 0), deficit - np.minimum(more, 0)
            go = (over <= 1) & (under <= 1)
            nodes.append((low + start, low + end, depth + 1, rows[go], over[go], under[go]))


def one_edit(longer: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Whether words (rows of code points) differ by one replaced letter, or by one that ``shorter`` lacks."""
    if longer.shape[1] == shorter.shape[1]:
        return (longer != shorter).sum(axis=1) == 1
    last = np.ones((len(longer), 1), bool)
    front = np.argmax(np.c_[longer[:, :-1] != shorter, last], axis=1)
    back = np.argmax(np.c_[(longer[:, 1:] != shorter)[:, ::-1], last], axis=1)
    return front + back >= shorter.shape[1]


def _near(table: pa.Table) -> pa.Table:
    """Both directions of every pair of near words in one branch."""
    table = table.combine_chunks()
    length, asks = table.column("length")[0].as_py(), table.column("asks").to_numpy()
    words, ids = table.column("word").combine_chunks(), table.column("id").to_numpy()
    counts = letter_counts(words)
    own = np.flatnonzero(~asks)
    own = own[np.lexsort(counts[own].T[::-1])]
    codes, ends = _letters(words)
    pairs = []
    for size in (length, length - 1):
        asked = np.flatnonzero(asks & (np.diff(ends) == size)) if len(own) else own
        waiting: list[tuple[np.ndarray, np.ndarray]] = []
        found = within_budget(counts[own], counts[asked])
        while True:
            part = next(found, None)
            if part:
                a, b = own[part[0]], asked[part[1]]
                once = ids[a] > ids[b] if size == length else slice(None)  # words of one length ask each other
                waiting.append((a[once], b[once]))
            if waiting and (not part or sum(len(a) for a, _ in waiting) > max(1, _PAIRS // length)):
                a, b = (np.concatenate(side) for side in zip(*waiting))
                letters = codes[ends[a][:, None] + np.arange(length)], codes[ends[b][:, None] + np.arange(size)]
                same = one_edit(*letters)
                pairs.append((a[same], b[same]))
                waiting = []
            if not part:
                break
    a, b = (np.concatenate([p[i] for p in pairs] or [own[:0]]).astype(np.int64) for i in (0, 1))
    n = table.column("n")
    one, other = pa.array(np.r_[a, b]), pa.array(np.r_[b, a])
    return pa.table([words.take(one), words.take(other), n.take(other)], names=["word", "near", "near_n"])


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for all words one inserted, deleted or replaced letter apart.

    ``words`` has distinct ``word`` and their ``n``.
    """
    numbered = stored(words.select(F.monotonically_increasing_id().alias("id"), "word", "n"), "words")
    return _dealt(numbered).applyInArrow(_near, "word string, near string, near_n long")


def group_spellings(words: DataFrame, times: int = 5) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for every word.

    ``form`` is the most frequent near word (of equally frequent ones the first
    in code-point order) if it occurs at least ``times`` as often, else null.
    ``root`` is where following the forms leads, the word itself if it has none.
    ``words`` has distinct, non-null ``word`` and their ``n``; an empty table
    gives no rows, and other columns are ignored.
    """
    if times < 2:
        raise ValueError(f"times must be 2 or more, not {times}")
    words = stored(words.select("word", "n"), "word-counts")
    best = F.min(F.struct(-F.col("near_n"), F.col("near"))).alias("best")
    near = near_words(words).groupBy("word").agg(best, F.count(F.lit(1)).alias("n_near"))
    enough = -F.col("best.col1") >= times * F.col("n")
    found = stored(
        words.join(near, "word", "left").select(
            "word", F.when(enough, F.col("best.near")).alias("form"), "n",
            F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(enough, -F.col("best.col1")).alias("form_n"),
        ),
        "forms",
    )
    # Each round doubles how far a word looks; forms grow in frequency, so chains are short.
    roots = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        ahead = stored(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further"), "roots")
        roots = ahead.select("word", "root")
        if ahead.where("further IS NOT NULL").isEmpty():
            break
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
