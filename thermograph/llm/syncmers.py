"""Document fingerprints from closed syncmers.

A k-mer of characters is an anchor if the smallest of its inner s-mers, by
hash, is its first or its last. Whether it is chosen depends on its own
characters alone, so equal passages give equal anchors wherever they stand. A
fingerprint keeps the anchors with the smallest hashes, each with its position;
two fingerprints are alike as far as these anchors match in the same order.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

K, S = 16, 8
KEPT = 64
_PAD = 8
_WINDOW = 1_000_000
_BASE = 0x9E3779B97F4A7C15

Fingerprint = dict[int, int]
"""Position of each kept anchor, by its hash."""


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def anchors(characters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """32-bit hashes and positions of all closed syncmers of an array of code points."""
    if len(characters) < K:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    h, power, inner = characters.astype(np.uint64), _BASE, None
    for width in (1, 2, 4, 8):  # hashes of 2, 4, 8 and 16 characters
        if width == S:
            inner = _mixed(h)
        h = h[:-width] * np.uint64(power) + h[width:]
        power = power * power % (1 << 64)
    least = inner
    for width in (1, 2, 4):
        least = np.minimum(least[:-width], least[width:])
    least = np.minimum(least[:-1], inner[S:])
    at = np.flatnonzero((inner[:-S] == least) | (inner[S:] == least))
    return _mixed(h[at]) >> np.uint64(32), at


def fingerprint(text: str) -> Fingerprint:
    """The ``KEPT`` anchors with the smallest hashes, by hash.

    Each occurrence of an anchor counts on its own, so a passage weighs as much
    as it is long even where a text repeats itself. The text stands behind eight
    zeros, which gives short texts anchors too. A text that still has none has
    its own hash as its only anchor; the empty text has none.
    """
    if not text:
        return {}
    characters = np.frombuffer(("\0" * _PAD + text).encode("utf-32-le", "surrogatepass"), np.uint32)
    parts = []
    for start in range(0, max(1, len(characters) - K + 1), _WINDOW):  # bounds the memory for long texts
        hashes, at = anchors(characters[start : start + _WINDOW + K - 1])
        parts.append((hashes, at + start))
    hashes, at = (np.concatenate(x) for x in zip(*parts))
    if not len(hashes):
        return {int.from_bytes(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=4).digest(), "big"): 0}
    order = np.argsort(hashes, kind="stable")
    hashes, at = hashes[order], at[order]
    new = np.concatenate([[True], hashes[1:] != hashes[:-1]])
    rows = np.arange(len(hashes))
    occurrence = (rows - np.maximum.accumulate(np.where(new, rows, 0))).astype(np.uint64)
    hashes = np.where(new, hashes, _mixed(hashes + (occurrence << np.uint64(32))) >> np.uint64(32))
    low = np.argpartition(hashes, KEPT)[:KEPT] if len(hashes) > KEPT else rows
    return dict(zip(hashes[low].tolist(), np.maximum(at[low] - _PAD, 0).tolist()))


def written(kept: Fingerprint) -> str:
    """``hash@position`` of each anchor in order of position."""
    return " ".join(f"{h:08x}@{at}" for h, at in sorted(kept.items(), key=lambda x: (x[1], x[0])))


def likeness(a: Fingerprint, b: Fingerprint) -> float:
    """Estimated share, 0 to 1, of the two texts that is common to both and in the same order.

    Two empty texts are alike; an empty and another text are not.
    """
    if not a or not b:
        return float(not a and not b)
    union = sorted(a.keys() | b.keys())
    if max(len(a), len(b)) >= KEPT - 4:  # at least one text has more anchors than its fingerprint keeps
        union = union[:KEPT]
    chain: list[int] = []  # longest run of common anchors that rises in both texts
    for _, at in sorted((a[h], b[h]) for h in union if h in a and h in b):
        place = bisect_left(chain, at)
        chain[place : place + 1] = [at]
    overlap = len(chain) / len(union)
    return 2 * overlap / (1 + overlap)


COMPARED = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)


def compare_neighbours(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and its edited text, and compare both with it.

    Documents stand in descending ``doc_id`` order, null last, and the first
    follows the last. The edited text has its last third replaced by as many
    first characters of the next document. Null texts count as empty; rows with
    the same ``doc_id`` are ordered by text; other columns are ignored.

    Runs of neighbours are dealt out to tasks by ranges of ``doc_id``. Only the
    first document of each run is sent twice, as the successor of the run before.
    """
    rows = docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
        F.coalesce(F.col("doc_id").cast("double"), F.lit(-1e300)).alias("place"),
    )
    runs = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = sorted(set(rows.approxQuantile("place", [i / runs for i in range(1, runs)], 0.25 / runs)))
    splits = [float("-inf"), *(cuts or [0.0]), float("inf")]
    rows = Bucketizer(splits=splits, inputCol="place", outputCol="run").transform(rows)
    # One row a run comes to the driver: its first document.
    firsts = sorted(rows.groupBy("run").agg(F.max("place")).collect(), reverse=True)
    needed = [(place, firsts[i - 1][0]) for i, (_, place) in enumerate(firsts)]
    needed = docs.sparkSession.createDataFrame(needed, "place double, other double")
    dealt = (
        rows.join(F.broadcast(needed), "place", "left")
        .withColumn(
            "at",
            F.explode(
                F.array_compact(
                    F.array(
                        F.struct("run", F.lit(False).alias("successor")),
                        F.when(
                            F.col("other").isNotNull(),
                            F.struct(F.col("other").alias("run"), F.lit(True).alias("successor")),
                        ),
                    )
                )
            ),
        )
        .select("at.run", "at.successor", "doc_id", "text")
        .repartition("run")
        .sortWithinPartitions("run", "successor", F.desc_nulls_last("doc_id"), "text")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            out = []
            for run, successor, doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                own = fingerprint(text)
                if held and held[0] == run:
                    _, held_id, before, kept = held
                    third = len(before) // 3
                    edited = before[: len(before) - third] + text[:third]
                    other = fingerprint(edited)
                    digest = hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest()
                    alike = likeness(kept, other), likeness(kept, own)
                    out.append((held_id, len(before), digest, written(kept), written(other), *alike))
                held = None if successor else (run, doc_id, text, own)
            if out:
                names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint"]
                kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out), kinds)], names=[*names, "near_edited", "near_next"]
                )

    return dealt.mapInArrow(compare, COMPARED)
