"""Nearest vectors by inner product, from a forest of hash prefixes.

Each tree gives every vector a long hash string, one bit per random hyperplane,
and keeps the strings as a sorted array. Vectors with a common prefix stand next
to each other, so a query finds its longest match by binary search. From there
it ascends in all trees at once to shorter prefixes, which match more vectors,
until any nearer vector would hardly have escaped all trees. Where neighbours
are close that is after a few candidates; where all vectors are about equally far
apart, no index can tell them apart and a large part of them is compared.

Vectors are searched in blocks, each with its own forest, and every block gets
every query. So memory is bounded, no bucket can grow hot, and a lost executor
costs one block.
"""

from __future__ import annotations

from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BITS = 32
ROWS, QUERIES = 16_384, 65_536
_BATCH = 256
_FOUND = "query_id long, vec_id long, score double"


class Forest:
    """Sorted hash strings of ``vectors`` (one per row) in ``trees`` trees.

    Vectors are lengthened by one component to the same norm, which makes the
    angle to a query fall as the inner product rises.
    """

    def __init__(self, vectors: np.ndarray, trees: int):
        norms = np.linalg.norm(vectors, axis=1)
        self.vectors, self.longest = vectors.astype(np.float32), norms.max()
        self.planes = np.random.default_rng(7).standard_normal((trees, vectors.shape[1] + 1, BITS), np.float32)
        rest = np.sqrt(np.maximum(self.longest**2 - norms**2, 0))
        hashes = self._hashes(np.c_[vectors, rest] / self.longest)
        self.order = np.argsort(hashes, axis=1).astype(np.int32)
        self.sorted = np.take_along_axis(hashes, self.order, 1)
        self._seen = np.zeros(len(vectors), bool)

    def _hashes(self, vectors: np.ndarray) -> np.ndarray:
        """A hash string per tree and vector, its first bit the highest."""
        vectors = vectors.astype(np.float32)
        bits = [np.packbits(vectors @ planes > 0, axis=1) for planes in self.planes]
        return np.stack([np.ascontiguousarray(b).view(">u4")[:, 0] for b in bits]).astype(np.uint64)

    def ranges(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each prefix length (first axis) of each query (last axis) begins and ends in each tree."""
        hashes = self._hashes(np.c_[queries, np.zeros(len(queries))])
        low, high = np.empty((2, BITS + 1, *hashes.shape), np.int32)
        for length in range(BITS + 1):
            rest = np.uint64((1 << (BITS - length)) - 1)
            for tree, row in enumerate(self.sorted):
                low[length, tree] = np.searchsorted(row, hashes[tree] & ~rest)
                high[length, tree] = np.searchsorted(row, hashes[tree] | rest, "right")
        return low, high

    def candidates(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Rows within the given range of any tree."""
        for order, start, end in zip(self.order, low, high):
            self._seen[order[start:end]] = True
        found = np.flatnonzero(self._seen)
        self._seen[found] = False
        return found


def _enough(cosine: float, trees: int, miss: float) -> int:
    """Longest prefix at which a vector at this angle escapes all trees with probability ``miss`` at most."""
    same = 1 - np.arccos(np.clip(cosine, -1, 1)) / np.pi
    if same >= 1:
        return BITS
    return int(min(BITS, np.log(1 - miss ** (1 / trees)) / np.log(max(same, 1e-9))))


def _search(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int, trees: int, miss: float) -> list[np.ndarray]:
    forest, found = Forest(vectors, trees), []
    for at in range(0, len(queries), _BATCH):
        batch = queries[at : at + _BATCH]
        norms = np.linalg.norm(batch, axis=1)
        low, high = forest.ranges(batch / norms[:, None])
        matches = (high - low).sum(axis=1)
        for i, (query_id, query, norm) in enumerate(zip(query_ids[at : at + _BATCH], batch, norms)):
            length = int(np.flatnonzero(matches[:, i] > k)[-1]) if matches[0, i] > k else 0
            while True:
                rows = forest.candidates(low[length, :, i], high[length, :, i])
                rows = rows[ids[rows] != query_id]
                if len(rows) < k and length:
                    length -= 1
                    continue
                scores = forest.vectors[rows] @ query.astype(np.float32)
                last = np.partition(scores, -k)[-k] if len(rows) > k else -np.inf
                enough = _enough(last / (norm * forest.longest), trees, miss) if len(rows) > k else 0
                if length <= enough:
                    break
                length = enough
            # Rounding may have changed the order of close ones; equal vectors get equal scores here.
            rows = rows[scores >= last - 1e-5 * norm * forest.longest]
            exact = (vectors[rows] * query).sum(axis=1)
            best = np.lexsort((ids[rows], -exact))[:k]
            found.append(np.rec.fromarrays([np.full(len(best), query_id), ids[rows][best], exact[best]]))
    return found


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, trees: int = 64, miss: float = 0.2) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``k`` nearest vectors found for each query.

    Both tables have ``vec_id`` and ``embedding``. ``score`` is the inner product
    of the given vectors in double precision; ties go to the smaller ``vec_id``.
    A query isn't its own neighbour, and only vectors of its length are. Of the
    true neighbours about ``miss`` are missed at most.

    Rows without an id, and vectors that are null, empty, zero, or hold null,
    NaN or infinite components, take no part. An empty table gives no rows; of
    equal vectors each counts, as does each row of a repeated id. Other columns
    are ignored.
    """

    def usable(rows: DataFrame) -> DataFrame:
        vector = F.col("embedding").cast("array<double>")
        number = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return (
            rows.select(F.col("vec_id").cast("long"), vector.alias("vector"))
            .where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull())
            .where(number & F.exists("vector", lambda x: x != 0))
        )

    def parts(rows: DataFrame, size: int) -> int:
        return max(1, -(-rows.count() // size))

    def dealt(rows: DataFrame, mine: str, n: int, other: str, others: int, asks: bool) -> DataFrame:
        """Each row in one part of its own kind, once for every part of the other kind."""
        return rows.select(
            "*", F.lit(asks).alias("asks"), F.size("vector").alias("dimensions"),
            F.pmod(F.xxhash64("vec_id"), F.lit(n)).alias(mine),
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))).alias(other),
        )

    def search(table: pa.Table) -> pa.Table:
        asks = table.column("asks").to_numpy()
        ids = table.column("vec_id").to_numpy()
        rows = table.column("vector").combine_chunks()
        rows = rows.flatten().to_numpy().reshape(len(table), -1)
        found: Any = []
        if asks.any() and not asks.all():
            found = _search(ids[~asks], rows[~asks], ids[asks], rows[asks], k, trees, miss)
        columns = [np.concatenate([f[name] for f in found] or [[]]) for name in ("f0", "f1", "f2")]
        types = (pa.int64(), pa.int64(), pa.float64())
        return pa.table([pa.array(c, t) for c, t in zip(columns, types)], names=["query_id", "vec_id", "score"])

    index, asked = usable(vectors), usable(queries)
    blocks, chunks = parts(vectors, ROWS), parts(queries, QUERIES)
    cells = dealt(index, "block", blocks, "chunk", chunks, False).unionByName(
        dealt(asked, "chunk", chunks, "block", blocks, True)
    )
    found = cells.groupBy("dimensions", "block", "chunk").applyInArrow(search, _FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
