"""Packing of tokenised documents into training sequences of fixed length.

Shortest-pack-first over the length histogram: lengths are placed longest
first, each into the emptiest sequences that still have room, on counts of
packing patterns instead of single documents. The histogram has at most one
entry per length, so the plan stays small however many documents there are.
Every document piece then finds its sequence from its rank among the pieces
of equal length.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermograph.llm.shared import release_memory, stored
from thermograph.llm.tokens import earlier_equal, encoder, id_runs

PIECES = "doc_id long, start long, length long, doc_tokens long, ids binary, pack_part int, pack_rank long"
NUMBERS = ["pack_part", "pack_rank"]


def cut_documents(docs: DataFrame, vocabulary_file: str, end_id: int = 1, max_tokens: int = 2048) -> DataFrame:
    """Tokenise every document and cut its ids into pieces of at most ``max_tokens``.

    A row per piece: ``doc_id``, ``start`` (the document's ids before it),
    ``length``, ``doc_tokens`` (with the end id) and ``ids`` (little-endian
    unsigned 32-bit). A null or empty text is a document of the end id alone;
    repeated rows are documents of their own; other columns are ignored.
    ``pack_part`` and ``pack_rank`` number pieces of equal length for ``pack``.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        coder = encoder(vocabulary_file)
        part, seen = TaskContext.get().partitionId(), np.zeros(max_tokens + 1, np.int64)
        for batch in batches:
            keys = batch.column("doc_id")
            for first, ids, bounds in coder.encode(batch.column("text"), end_id):
                totals = np.diff(bounds)
                pieces = -(-totals // max_tokens)
                rows = np.repeat(np.arange(len(totals)), pieces)
                starts = (np.arange(len(rows)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * max_tokens
                lengths = np.minimum(totals[rows] - starts, max_tokens)
                yield pa.RecordBatch.from_arrays(
                    [
                        keys.take(pa.array(rows + first)),
                        pa.array(starts),
                        pa.array(lengths),
                        pa.array(totals[rows]),
                        id_runs(ids, np.concatenate([bounds[rows] + starts, bounds[-1:]])),
                        pa.array(np.full(len(rows), part, np.int32)),
                        pa.array(earlier_equal(lengths, seen)),
                    ],
                    names=["doc_id", "start", "length", "doc_tokens", "ids", *NUMBERS],
                )
            release_memory(encoders=False)
        del coder
        release_memory()  # idle workers would keep an encoder each

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECES)


def packing_patterns(histogram: dict[int, int], max_tokens: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Patterns as (number of sequences, [(length, copies in a row), ...]).

    Every length of ``histogram`` is placed as often as it counts, and no
    pattern is longer than ``max_tokens``.
    """
    groups: list[tuple[int, int, int, list[tuple[int, int]]]] = []  # (-room, tie, sequences, content)
    made = 0

    def put(room: int, count: int, content: list[tuple[int, int]]) -> None:
        nonlocal made
        if count:
            heapq.heappush(groups, (-room, made, count, content))
            made += 1

    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            if groups and -groups[0][0] >= length:
                room, _, count, content = heapq.heappop(groups)
                used = min(left, count)
                put(-room, count - used, content)
                last = content[-1]
                more = [*content[:-1], (length, last[1] + 1)] if last[0] == length else [*content, (length, 1)]
                put(-room - length, used, more)
                left -= used
            else:
                copies = max_tokens // length
                put(max_tokens - copies * length, left // copies, [(length, copies)])
                put(max_tokens - left % copies * length, int(left % copies > 0), [(length, left % copies)])
                left = 0
    return [(count, content) for _, _, count, content in sorted(groups)]


def _places(patterns: list[tuple[int, list[tuple[int, int]]]]) -> np.ndarray:
    """Rows (length, first rank, copies, first sequence, offset), by length and rank."""
    ranks: dict[int, int] = {}
    rows, sequence = [], 0
    for count, content in patterns:
        offset = 0
        for length, copies in content:
            rank = ranks.get(length, 0)
            rows.append((length, rank, copies, sequence, offset))
            ranks[length] = rank + count * copies
            offset += length * copies
        sequence += count
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, max_tokens: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to ``max_tokens``.

    Each sequence is filled from offset 0 without gaps. All other columns are
    kept; drop token ids first if only their places are needed, as the rows are
    written once. Names that begin with ``pack_`` are reserved. No rows give no
    rows. The numbers that ``cut_documents`` gives spare a step in Python; drop
    them (``NUMBERS``) if pieces were removed or repeated since.
    """
    columns = [name for name in pieces.columns if name not in NUMBERS]

    @F.pandas_udf("long")
    def earlier_in_task(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        seen = np.zeros(max_tokens + 1, np.int64)
        for length in batches:
            yield pd.Series(earlier_equal(length.to_numpy(), seen))

    # Ranks are written with the rows, so the rows themselves need no shuffle.
    if len(columns) + len(NUMBERS) > len(pieces.columns):
        pieces = pieces.withColumn("pack_part", F.spark_partition_id()).withColumn("pack_rank", earlier_in_task("length"))
    rows = stored(pieces, "pieces")
    counts = rows.groupBy("length", "pack_part").agg(
        F.count(F.lit(1)).alias("pack_count"), (F.max("pack_rank") + 1).alias("pack_ranks")
    )
    whole = F.bool_and(F.col("pack_count") == F.col("pack_ranks"))
    every = F.explode(F.sequence(F.lit(0), F.lit(max_tokens))).alias("length")
    none = counts.select("pack_part").distinct().select(every, "pack_part", F.lit(0).alias("pack_count"))
    earlier = Window.partitionBy("length").orderBy("pack_part").rangeBetween(Window.unboundedPreceding, -1)
    before = counts.drop("pack_ranks").unionByName(none).withColumn(
        "pack_before", F.coalesce(F.sum("pack_count").over(earlier), F.lit(0))
    )
    # A list for each part, by length; written, so that the planner knows how small they are.
    by_length = F.array_sort(F.collect_set(F.struct("length", "pack_before")))["pack_before"]
    before = stored(before.groupBy("pack_part").agg(by_length.alias("pack_before")), "ranks")
    # At most max_tokens rows come to the driver.
    totals = counts.groupBy("length").agg(F.sum("pack_count"), whole).collect()
    if not all(r[2] for r in totals):
        raise ValueError(f"pieces were removed or repeated since they were cut: drop {NUMBERS} first")
    histogram = {r[0]: r[1] for r in totals}
    places = _places(packing_patterns(histogram, max_tokens))
    keys = (places[:, 0] << 44) + places[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = places[np.searchsorted(keys, (length.to_numpy() << 44) + rank.to_numpy(), side="right") - 1]
        past = rank.to_numpy() - at[:, 1]
        return pd.DataFrame(
            {"sequence_id": at[:, 3] + past // at[:, 2], "offset": at[:, 4] + past % at[:, 2] * at[:, 0]}
        )

    rank = F.col("pack_rank") + F.col("pack_before")[F.col("length").cast("int")]
    placed = rows.join(before, "pack_part").withColumn("pack_place", place("length", rank))
    return placed.select(*columns, "pack_place.sequence_id", "pack_place.offset")


def sequences(packed: DataFrame, max_tokens: int = 2048, padding_id: int = 0) -> DataFrame:
    """The packed sequences themselves, from ``pack`` over pieces with their ``ids``.

    ``sequence_id``, ``ids`` (padded to ``max_tokens``), ``n_tokens`` and
    ``lengths`` of the pieces in order, for position ids and attention masks.
    """
    pad = F.unhex(F.lit(int(padding_id).to_bytes(4, "little").hex() * max_tokens))
    parts = F.array_sort(F.collect_list(F.struct("offset", "length", "ids")))
    joined = F.aggregate("parts", F.lit(b""), lambda out, p: F.concat(out, p["ids"]))
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"), F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            F.substring(F.concat(joined, pad), 1, 4 * max_tokens).alias("ids"),
            "n_tokens",
            F.col("parts.length").alias("lengths"),
        )
    )
