"""Token ids as Arrow files of equal-length sequences.

Each file is in the Arrow IPC file format. Its record batches hold

* ``ids``: fixed-size lists of 16-bit ids, or of 32-bit ids for larger
  vocabularies, so a memory-mapped file gives any sequence without a copy;
* ``mask``: fixed-size lists of booleans, false for padding;
* ``documents``: the documents that start in the sequence, with their id
  counts.

Documents follow each other in ascending ``doc_id`` order and never cross
files; only a file's last sequence is padded. The schema's metadata holds the
file's place in the whole (``part`` and ``number``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermograph.llm.tokens import encoder, id_runs

_END = "ARROW1"  # the last bytes of every file in this format
DOCUMENT = pa.struct([("doc_id", pa.int64()), ("n_tokens", pa.int64())])


def arrow_file(ids: np.ndarray, keys: pa.Array, counts: np.ndarray, length: int, part: int, number: int) -> bytes:
    """One file of the documents ``keys`` whose ids lie in ``ids`` in order."""
    rows = -(-len(ids) // length)
    padded = np.zeros(rows * length, ids.dtype)
    padded[: len(ids)] = ids
    first = (np.cumsum(counts) - counts) // length
    starts = np.searchsorted(first, np.arange(rows + 1))
    documents = pa.StructArray.from_arrays([keys, pa.array(counts, pa.int64())], fields=list(DOCUMENT))
    table = pa.table(
        {
            "ids": pa.FixedSizeListArray.from_arrays(pa.array(padded), length),
            "mask": pa.FixedSizeListArray.from_arrays(pa.array(np.arange(len(padded)) < len(ids)), length),
            "documents": pa.ListArray.from_arrays(pa.array(starts, pa.int32()), documents),
        }
    ).replace_schema_metadata({"part": str(part), "number": str(number)})
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, table.schema) as writer:
        writer.write_table(table, max_chunksize=512)
    return sink.getvalue().to_pybytes()


def write_token_files(
    docs: DataFrame, path: str, vocabulary_file: str, end_id: int = 0, length: int = 2048, file_tokens: int = 4_000_000
) -> None:
    """Encode all documents and write them to the new folder ``path`` in ``doc_id`` order.

    Null or empty texts have the end id alone, a null ``doc_id`` comes first,
    and rows with the same ``doc_id`` are documents of their own, ordered by
    text. A file is closed once it holds ``file_tokens`` ids or more.
    """

    def files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(vocabulary_file)
        kind = np.uint16 if coder.vocabulary_size <= 1 << 16 else np.uint32
        part, number, held, size = TaskContext.get().partitionId(), 0, [], 0

        def file() -> pa.RecordBatch:
            ids, keys, counts = zip(*held)
            body = arrow_file(
                np.concatenate(ids), pa.concat_arrays(keys), np.concatenate(counts), length, part, number
            )
            return pa.RecordBatch.from_arrays([pa.array([body], pa.binary())], names=["body"])

        for batch in batches:
            for first, ids, bounds in coder.encode(batch.column("text"), end_id):
                counts = np.diff(bounds)
                held.append((ids.astype(kind), batch.column("doc_id").slice(first, len(counts)), counts))
                size += len(ids)
                if size >= file_tokens:
                    yield file()
                    number, held, size = number + 1, [], 0
        if held:
            yield file()

    tie = F.xxhash64("text")
    (
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .repartitionByRange("doc_id", tie)
        .sortWithinPartitions("doc_id", tie, "text")
        .mapInArrow(files, "body binary")
        # The text writer puts its separator after each row; here that is the format's own last word.
        .select(F.expr(f"substring(body, 1, length(body) - {len(_END)})").cast("string").alias("body"))
        .write.option("lineSep", _END)
        .option("maxRecordsPerFile", 1)
        .text(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the files in ``path``, with its little-endian unsigned 32-bit ``ids``.

    ``part`` and ``number`` name the file and ``start`` counts the ids before
    the document in it; ``with_global_start`` counts them over all files.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for body in batch.column("content"):
                table = pa.ipc.open_file(pa.BufferReader(body.as_buffer())).read_all()
                place = table.schema.metadata
                ids = np.concatenate([c.flatten().to_numpy() for c in table.column("ids").chunks])
                found = pa.concat_arrays([c.flatten() for c in table.column("documents").chunks])
                counts = found.field("n_tokens").to_numpy()
                bounds = np.concatenate([[0], np.cumsum(counts)])
                for at in range(0, len(counts), 2000):
                    cut = bounds[at : at + 2001]
                    rows = len(cut) - 1
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(np.full(rows, int(place[b"part"]))),
                            pa.array(np.full(rows, int(place[b"number"]))),
                            found.field("doc_id").slice(at, rows),
                            pa.array(cut[:-1]),
                            pa.array(counts[at : at + rows]),
                            id_runs(ids[cut[0] : cut[-1]], cut - cut[0]),
                        ],
                        names=["part", "number", "doc_id", "start", "n_tokens", "ids"],
                    )

    rows = "part long, number long, doc_id long, start long, n_tokens long, ids binary"
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(documents, rows)


def with_global_start(found: DataFrame) -> DataFrame:
    """``read_token_files`` rows, or what was derived from them, with ``start`` over all files.

    Needs ``part``, ``number``, ``start`` and ``n_tokens``; one row per file is
    summed up in order.
    """
    files = found.groupBy("part", "number").agg(F.sum("n_tokens").alias("file_tokens"))
    earlier = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("part", "number", F.coalesce(F.sum("file_tokens").over(earlier), F.lit(0)).alias("before"))
    return (
        found.join(starts, ["part", "number"])
        .withColumn("start", F.col("start") + F.col("before"))
        .drop("part", "number", "before")
    )
