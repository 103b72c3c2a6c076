"""Near-duplicate documents from bottom-k sketches.

A document is the set of its word shingles. One hash function orders all
shingles, and a document's sketch is its ``KEPT`` smallest hashes. Similar
documents share most of their sketches, so inverted lists of the retained
hashes find them; the union of two sketches estimates their similarity, and the
full sets decide.

* Documents with equal sets form one class and are represented by their first.
* Two sketches that share most of their hashes also share some that stand next
  to each other. Runs of such neighbours get the lists, not single hashes, so
  documents that merely have common phrases never meet.
* Each list compares its documents with one of them, the first in an order that
  all lists share, so a large group is compared with few of its members.
* Where that leaves a list in several components, its documents are joined once
  more, by the rarest shingles of their full sets. Links inside a component
  change nothing and are skipped.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermograph.llm.components import connected_components
from thermograph.llm.shared import release_memory, stored

KEPT = 64
RUN, SMALL = 4, 15
RANGES = 64
_WINDOW = 500_000
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_SPACE = np.array([b == 32 or 9 <= b <= 13 for b in range(256)])
_BASE = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)
_POWERS = np.ones(0, np.uint64)
_INVERSES = np.ones(0, np.uint64)


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    global _POWERS, _INVERSES
    if size > len(_POWERS):
        size = max(2 * size, 1 << 16)
        _POWERS = np.multiply.accumulate(np.r_[np.uint64(1), np.full(size - 1, _BASE, np.uint64)])
        inverse = np.uint64(pow(_BASE, -1, 1 << 64))
        _INVERSES = np.multiply.accumulate(np.r_[np.uint64(1), np.full(size - 1, inverse, np.uint64)])
    return _POWERS, _INVERSES


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of every word: ASCII letters in lower case, split at ASCII white space."""
    data, parts, at = text.encode("utf-8", "surrogatepass").translate(_LOWER), [], 0
    while at < len(data):
        end = at + _WINDOW
        if end < len(data):  # cut behind the window's last white space, or after the word that fills it
            space = max(data.rfind(bytes([b]), at, end) for b in (32, 9, 10, 11, 12, 13))
            while space < 0 and end < len(data) and not _SPACE[data[end]]:
                end += 1
            end = space + 1 if space >= 0 else end
        characters = np.frombuffer(data, np.uint8, min(end, len(data)) - at, at)
        edges = np.flatnonzero(np.diff(np.r_[True, _SPACE[characters], True].astype(np.int8)))
        starts, ends = edges[::2], edges[1::2]
        powers, inverses = _powers(len(characters) + 1)
        sums = np.r_[np.uint64(0), np.cumsum(_BYTES[characters] * powers[: len(characters)])]
        parts.append(_mixed((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64)))
        at = end
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64)


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``words`` words; fewer words make one run, none no set."""
    hashes = word_hashes(text or "")
    if not len(hashes):
        return hashes
    width = min(words, len(hashes))
    runs = np.full(len(hashes) - width + 1, width, np.uint64)
    for i in range(width):
        runs = _mixed(runs * np.uint64(_BASE) + hashes[i : i + len(runs)])
    return np.unique(runs)


def _small(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, as the sets of many texts take more memory than the texts."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)


def _sketches(docs: DataFrame, words: int) -> DataFrame:
    """Per document: ``doc_id``, size and digest of its set, and its smallest hashes."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        for batch in _small(batches):
            sizes, digests, kept = [], [], []
            for text in batch.column("text"):
                found = shingle_set(text.as_py(), words)
                sizes.append(len(found))
                digests.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest())
                kept.append(found[:KEPT].view(np.int64))
            bounds = np.cumsum([0, *map(len, kept)])
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.concatenate(kept or [[]]), pa.int64()))
            columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), lists]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "digest", "sketch"])
        release_memory()

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(sketch, "doc_id long, n_shingles long, digest binary, sketch array<long>")


def _sets(docs: DataFrame, nodes: DataFrame, words: int) -> DataFrame:
    """``node`` and its full ``set`` for the documents named in ``nodes``."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        for batch in _small(batches):
            found = pa.array([shingle_set(t.as_py(), words).view(np.int64) for t in batch.column("text")], kind)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), found], names=["node", "set"])
        release_memory()

    kind = pa.list_(pa.int64())
    # Once written, the size of the names is known, and while it is small the texts need no shuffle.
    named = stored(nodes.select(F.col("node").alias("doc_id")).distinct(), "named")
    wanted = docs.join(named, "doc_id", "left_semi")
    return stored(wanted.mapInArrow(sets, "node long, set array<long>").dropDuplicates(["node"]), "sets")


def _least_estimate(percent: int) -> float:
    """Four standard errors below the threshold."""
    share = percent / 100
    return max(1 / KEPT, share - 4 * (share * (1 - share) / KEPT) ** 0.5)


def _lists(classes: DataFrame) -> DataFrame:
    """Inverted lists (``hash``, ``node``) of runs of retained hashes that two or more sketches have.

    A run is ``RUN`` hashes next to each other in the order of a sketch. If four
    fifths of two sets' shingles are common and both are whole in their sketches,
    they have such a run, but for sets of ``SMALL`` shingles or fewer together;
    these share a run of two. In larger sets, where 64 hashes of the union stand
    for all, about one pair in a million right at the threshold has none.
    """

    def runs(length: int) -> Column:
        starts = F.sequence(F.lit(1), F.size("sketch") - length + 1)
        hashes = F.transform(starts, lambda i: F.xxhash64(F.slice("sketch", i, length)))
        return F.when(F.size("sketch") >= length, hashes).otherwise(F.array().cast("array<long>"))

    small = F.when(F.size("sketch") <= SMALL, runs(2)).otherwise(F.array().cast("array<long>"))
    kept = classes.select(F.col("first").alias("node"), F.explode(F.concat(runs(RUN), small)).alias("hash"))
    often = kept.groupBy("hash").agg(F.count(F.lit(1)).alias("sketches")).where("sketches > 1")
    return kept.join(often, "hash").select("hash", "node")


def _estimate() -> Column:
    """Similarity in the smallest hashes of the union of two sketches."""

    def alike(x: np.ndarray, y: np.ndarray) -> float:
        both, counts = np.unique(np.concatenate([x.view(np.uint64), y.view(np.uint64)]), return_counts=True)
        size = KEPT if max(len(x), len(y)) == KEPT else len(both)
        return float((counts[:size] == 2).mean())

    @F.pandas_udf("double")
    def estimate(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([alike(x, y) for x, y in zip(a, b)], dtype=float)

    return estimate("sketch_a", "sketch_b")


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose full sets are similar enough."""

    def alike(x: np.ndarray, y: np.ndarray) -> bool:
        common = len(x) + len(y) - len(np.union1d(x, y))
        return 100 * common >= percent * (len(x) + len(y) - common)

    @F.pandas_udf("boolean")
    def linked(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for a, b in parts:
            yield pd.Series([alike(x, y) for x, y in zip(a, b)], dtype=bool)
        a = b = None
        release_memory()

    for side in "ab":
        pairs = pairs.join(sets.toDF(side, f"set_{side}"), side)
    return pairs.where(linked("set_a", "set_b")).select("a", "b")


def _across(sets: DataFrame, parts: DataFrame, percent: int) -> DataFrame:
    """Pairs of different components that may be similar enough, from the rarest shingles of their full sets.

    Two exact bounds on what a pair can share keep large groups of looser copies
    from being compared one by one: what is left of either set behind the first
    shingle they share, rarest first; and, summed over ``RANGES`` ranges of
    hashes, the smaller of their counts of shingles that any other set has.
    """
    shingles = sets.select("node", F.size("set").alias("n"), F.explode("set").alias("hash"))
    often = shingles.groupBy("hash").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1")
    mine = Window.partitionBy("node")
    place = F.row_number().over(mine.orderBy("sets", "hash")) + F.col("n") - F.count("hash").over(mine)
    shared = shingles.join(often, "hash")
    ranges = shared.groupBy("node", F.pmod("hash", F.lit(RANGES)).alias("range")).agg(F.count(F.lit(1)).alias("count"))
    found = F.map_from_entries(F.collect_list(F.struct("range", "count")))
    counts = ranges.groupBy("node").agg(found.alias("found"))
    every = F.array(*(F.lit(i).cast("long") for i in range(RANGES)))
    counts = counts.select("node", F.transform(every, lambda i: F.coalesce(F.col("found")[i], F.lit(0))).alias("counts"))
    rare = (
        shared.withColumn("place", place)
        .where(F.col("place") <= F.col("n") - F.ceil(F.col("n") * percent / 100) + 1)
        .join(parts, "node", "left")
        .join(counts, "node")
        .select("hash", "node", "n", "place", "counts", F.coalesce("component", "node").alias("component"))
    )
    rare = stored(rare, "rare")
    sizes = rare.groupBy("hash", "component").agg(F.count(F.lit(1)).alias("size"))
    largest = sizes.groupBy("hash").agg(F.max(F.struct("size", "component"))["component"].alias("largest"))
    x = rare.join(largest, "hash").where("component <> largest").drop("largest").alias("x")
    y = rare.alias("y")
    most = "aggregate(zip_with(x.counts, y.counts, (a, b) -> least(a, b)), 0L, (a, b) -> a + b)"
    together = F.expr("x.hash = y.hash AND x.component <> y.component")
    for bound in ("1 + least(x.n - x.place, y.n - y.place)", most):
        together &= F.expr(f"{100 + percent} * ({bound}) >= {percent} * (x.n + y.n)")
    pairs = x.join(y, together)
    return pairs.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every document.

    Documents are linked if ``100 * |common shingles| >= percent * |all their
    shingles|``; ``component_id`` is the smallest ``doc_id`` that links lead to,
    and the document that has it is kept. Null, empty and blank texts have no
    shingles and no links. Rows with the same ``doc_id`` share one component,
    and a null ``doc_id`` is a component of its own. Other columns are ignored.

    The estimate may drop a pair only if it lies four standard errors below the
    threshold. ``percent`` must be 80 or more, as looser pairs need not share a
    run of retained hashes.
    """
    if percent < 80:
        raise ValueError(f"percent must be 80 or more, not {percent}")
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sketches = stored(_sketches(rows, words), "sketches")
    usable = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = stored(
        usable.groupBy("digest").agg(
            F.min("doc_id").alias("first"), F.first("sketch").alias("sketch"), F.first("n_shingles").alias("n")
        ),
        "classes",
    )
    lists = stored(_lists(classes), "lists")
    known = classes.groupBy("first").agg(F.first("sketch").alias("sketch"), F.first("n").alias("n"))

    heads = lists.groupBy("hash").agg(F.min_by("node", F.xxhash64("node")).alias("head"))
    first = lists.join(heads, "hash").where("head <> node")
    first = first.select(F.least("head", "node").alias("a"), F.greatest("head", "node").alias("b")).distinct()
    for side in "ab":
        first = first.join(known.toDF(side, f"sketch_{side}", f"n_{side}"), side)
    near = first.where(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
    near = stored(near.where(_estimate() >= _least_estimate(percent)).select("a", "b"), "pairs")
    sets = _sets(rows, near.select(F.explode(F.array("a", "b")).alias("node")), words)
    links = stored(_linked(near, sets, percent), "confirmed")
    parts = connected_components(links)

    placed = lists.join(parts, "node", "left").withColumn("component", F.coalesce("component", "node"))
    torn = placed.groupBy("hash").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    sets = _sets(rows, placed.join(torn.where("low < high"), "hash"), words)
    links = links.union(_linked(_across(sets, parts, percent), sets, percent))

    same = usable.join(classes.select("digest", "first"), "digest").select(F.col("first").alias("a"), F.col("doc_id").alias("b"))
    parts = connected_components(links.union(same))
    return (
        sketches.select("doc_id", "n_shingles")
        .join(parts.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )
