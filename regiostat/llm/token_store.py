"""Token ids of a corpus as files of fixed-width packed blocks.

A token table is a folder of Parquet files, one per write task, in ascending
order of document id. Each row is a block of whole documents:

- ``file``, ``start``: the number of the file, and the ids before the block in it
- ``doc_ids``, ``sizes``: the documents of the block and their numbers of ids
- ``bits``, ``payload``: the ids one after another, each in ``bits`` bits, lowest bit first

Id ``i`` of a block starts at bit ``i * bits`` of its payload, so any range of
ids can be read without the ids before it, and a block unpacks in one step.
Spark's own writer commits the files, so a lost executor's blocks are written
again and a table is never half there, in any store that Spark can write to.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiostat.llm.encoding import text_encoder

BLOCK_IDS = 1 << 18
BLOCK_TYPE = "file long, start long, doc_ids array<long>, sizes array<long>, bits int, payload binary"
ARROW_BLOCK = pa.schema([("file", pa.int64()), ("start", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("bits", pa.int32()), ("payload", pa.binary())])
DOCUMENT_TYPE = "doc_id long, start long, ids binary"
ARROW_DOCUMENT = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())])


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """Unsigned 32-bit ids in ``bits`` bits each."""
    return np.packbits(np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")[:, :bits], bitorder="little").tobytes()


def unpack_ids(payload: bytes, bits: int, first: int, count: int) -> np.ndarray:
    """``count`` ids of a payload from id ``first`` on, reading only their bytes."""
    low, high = first * bits, (first + count) * bits
    data = np.frombuffer(payload, np.uint8)[low // 8 : (high + 7) // 8]
    own = np.unpackbits(data, bitorder="little")[low % 8 :][: high - low].reshape(count, bits)
    wide = np.zeros((count, 32), np.uint8)
    wide[:, :bits] = own
    return np.packbits(wide, axis=1, bitorder="little").view("<u4").ravel()


def write_tokens(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int = 0, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encodes every text and writes the ids, each document followed by ``end_id``, to a new folder.

    Documents lie in ascending order of id, a null id first; rows that share an
    id follow each other in order of their text. Null and empty texts are a lone end token. Other columns are ignored.
    """
    rows = docs.select(docs[id_column].cast("long").alias("doc_id"), docs[text_column].alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(_packed(tokenizer_path, end_id), BLOCK_TYPE).write.parquet(folder)


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """A row per document: ``doc_id``, ``start`` (ids of all documents before it) and its ``ids``.

    The ids are little-endian unsigned 32-bit integers. The files' totals, a
    row per file, are summed up and broadcast.
    """
    blocks = spark.read.schema(BLOCK_TYPE).parquet(folder)
    size = F.aggregate("sizes", F.lit(0).cast("long"), lambda done, n: done + n)
    totals = blocks.groupBy("file").agg(F.sum(size).alias("total"))
    before = totals.selectExpr("file AS number", "sum(total) OVER (ORDER BY file) - total AS before")
    placed = blocks.join(F.broadcast(before), F.col("file") == F.col("number")).withColumn("start", F.col("start") + F.col("before"))
    return placed.select("start", "doc_ids", "sizes", "bits", "payload").mapInArrow(_unpacked, DOCUMENT_TYPE)


def _packed(path: str, end_id: int) -> Callable:
    end = end_id.to_bytes(4, "little")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, number = text_encoder(path), TaskContext.get().partitionId()
        bits = max(1, (max(encoder.tokenizer.get_vocab_size(), end_id + 1) - 1).bit_length())
        start, doc_ids, found, waiting = 0, [], [], 0

        def block() -> pa.RecordBatch:
            sizes = [len(ids) // 4 for ids in found]
            row = {"file": number, "start": start, "doc_ids": doc_ids, "sizes": sizes, "bits": bits, "payload": pack_ids(np.frombuffer(b"".join(found), "<u4"), bits)}
            return pa.RecordBatch.from_pylist([row], ARROW_BLOCK)

        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"]), strict=True):
                doc_ids.append(doc_id)
                found.append(ids + end)
                waiting += len(ids) // 4 + 1
                if waiting >= BLOCK_IDS:
                    yield block()
                    start, doc_ids, found, waiting = start + waiting, [], [], 0
        if found:
            yield block()

    return blocks


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(len(batch)):
            row = batch.slice(i, 1).to_pylist()[0]
            sizes = np.array(row["sizes"], np.int64)
            data = unpack_ids(row["payload"], row["bits"], 0, int(sizes.sum())).tobytes()
            ends = np.cumsum(sizes)
            starts = ends - sizes
            ids = [data[4 * a : 4 * b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + starts), pa.array(ids, pa.binary())], schema=ARROW_DOCUMENT)
