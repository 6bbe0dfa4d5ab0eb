"""Packing of tokenized documents into training sequences of a fixed capacity."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiostat.llm.encoding import task_encoder
from regiostat.session import materialize

PIECE_COLUMNS = {
    "doc_id": "long",
    "doc_tokens": "long",
    "start": "long",
    "length": "long",
    "ids": "binary",
    "sequence_id": "long",
    "offset": "long",
}
PIECE_TYPE = ", ".join(f"`{name}` {kind}" for name, kind in PIECE_COLUMNS.items())
ARROW_TYPES = {"long": pa.int64(), "binary": pa.binary()}
BATCH_ROWS = 2000
#: Tasks whose leftover pieces of a class meet in one task.
MERGED_TASKS = 256
#: Sequence ids carry the task that filled the sequence above this many bits.
TASK_BITS = 33


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 0, capacity: int = 1024, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Cuts documents into pieces and fills sequences of at most ``capacity`` tokens with them.

    Piece lengths are the reciprocal classes ``capacity // k``. A document
    gives the longest class that still fits, again and again, so it falls
    into few pieces, and any ``k`` pieces of class ``k`` fill a sequence up to
    the rounding of the class. Every task fills the sequences of each class on
    its own, without knowing of the others. What is left, fewer than ``k``
    pieces of a class from each task, meets again by class, from
    ``MERGED_TASKS`` tasks at a time until one group is left. The rest of that
    (fewer than ``k`` pieces of each class in all) shares mixed sequences.

    Returns a row per piece: ``doc_id``, ``doc_tokens`` (with the end token),
    ``start`` in the document, ``length``, ``ids`` as little-endian unsigned
    32-bit integers, ``sequence_id`` and ``offset`` in the sequence. Null and
    empty texts are a lone end token. Repeated rows are packed as often as they
    occur. Other columns are ignored.
    """
    rows = docs.select(docs[id_column].cast("long").alias("doc_id"), docs[text_column].alias("text"))
    levels = [materialize(rows.mapInArrow(_encode_and_fill(tokenizer_path, end_id, capacity), PIECE_TYPE), "pieces")]
    # a piece without an offset has the number of its task as sequence_id
    tasks = 1 + (levels[0].where("offset IS NULL").agg(F.max("sequence_id")).first()[0] or 0)
    # in a fixed order, so that a repeated task fills the same sequences
    order = ["length", "doc_id", "start", "ids"]
    while len(levels) == 1 or tasks > 1:
        tasks = -(-tasks // MERGED_TASKS)
        by_class = levels[-1].where("offset IS NULL").repartition("length", F.col("sequence_id") % tasks).sortWithinPartitions(*order)
        levels.append(materialize(by_class.mapInArrow(_fill_again(capacity), PIECE_TYPE), "pieces"))
    rest = levels[-1].where("offset IS NULL").coalesce(1).sortWithinPartitions(*order)
    levels.append(rest.mapInArrow(_fill_mixed(capacity), PIECE_TYPE))
    full = [x.where("offset IS NOT NULL").withColumn("sequence_id", F.col("sequence_id") * len(levels) + level) for level, x in enumerate(levels)]
    return reduce(DataFrame.unionByName, full)


def sequences(pieces: DataFrame) -> DataFrame:
    """The packed sequences themselves: ``sequence_id`` and its ``ids``, joined in order of offset."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts["ids"], F.lit(b""), lambda done, part: F.concat(done, part))
    return pieces.groupBy("sequence_id").agg(joined.alias("ids"))


def cuts(capacity: int) -> list[int]:
    """For each number of tokens up to ``capacity``, the longest class length within it."""
    lengths = {capacity // k for k in range(1, capacity + 1)}
    out = [0]
    for n in range(1, capacity + 1):
        out.append(n if n in lengths else out[-1])
    return out


class ClassBins:
    """The open sequence of each class in one task."""

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self.open: dict[int, list[dict]] = defaultdict(list)
        self.next_id = TaskContext.get().partitionId() << TASK_BITS

    def add(self, piece: dict) -> list[dict]:
        """Takes a piece; gives the pieces of its sequence if that is full now."""
        length = piece["length"]
        waiting = self.open[length]
        waiting.append(piece | {"sequence_id": self.next_id, "offset": len(waiting) * length})
        if len(waiting) < self.capacity // length:
            return []
        self.next_id += 1
        del self.open[length]
        return [x | {"sequence_id": self.next_id - 1} for x in waiting]

    def rest(self) -> list[dict]:
        return [x | {"sequence_id": self.next_id >> TASK_BITS, "offset": None} for waiting in self.open.values() for x in waiting]


def _fill(pieces: Iterator[dict], capacity: int) -> Iterator[pa.RecordBatch]:
    bins, ready = ClassBins(capacity), []
    for piece in pieces:
        ready += bins.add(piece)
        if len(ready) >= BATCH_ROWS:
            yield _batch(ready)
            ready = []
    yield _batch(ready + bins.rest())


def _batch(rows: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({name: pa.array([row[name] for row in rows], ARROW_TYPES[kind]) for name, kind in PIECE_COLUMNS.items()})


def _encode_and_fill(path: str, end_id: int, capacity: int) -> Callable:
    longest, end = cuts(capacity), end_id.to_bytes(4, "little")

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        with task_encoder(path) as encoder:
            for batch in batches:
                for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"]), strict=True):
                    ids += end
                    total, start = len(ids) // 4, 0
                    while start < total:
                        length = longest[min(capacity, total - start)]
                        yield {"doc_id": doc_id, "doc_tokens": total, "start": start, "length": length, "ids": ids[4 * start : 4 * (start + length)]}
                        start += length

    return lambda batches: _fill(pieces(batches), capacity)


def _fill_again(capacity: int) -> Callable:
    return lambda batches: _fill((row for batch in batches for row in batch.to_pylist()), capacity)


def _fill_mixed(capacity: int) -> Callable:
    """Puts each piece, longest first, into the first sequence with room for it."""

    def filled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted((row for batch in batches for row in batch.to_pylist()), key=lambda row: -row["length"])
        used: list[int] = []
        for row in rows:
            at = next((i for i, n in enumerate(used) if n + row["length"] <= capacity), len(used))
            if at == len(used):
                used.append(0)
            row |= {"sequence_id": at, "offset": used[at]}
            used[at] += row["length"]
        yield _batch(rows)

    return filled
