"""CSV records of files that are read in pieces, line breaks inside quoted fields included.

Whether a line starts a record depends on all quotes before it. What a line
does to that is known without them: it may leave an open quote as it is, turn
open into closed and back, or end in one state either way. These effects
are combined like a running sum, first within chunks of lines and then over the
chunks, so the lines of one large file are spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regiostat.operators.ranges import running_totals
from regiostat.session import materialize

PIECE_BYTES = 4_000_000
CHUNK_LINES = 1 << 17

_OPEN = r'"(?:[^"]++|"")*+'
_FIELDS = rf'(?:(?:{_OPEN}"[^,]*+|[^",][^,]*+)?+,)*+'
# Whether a line ends inside a quoted field, if it starts outside one or inside one.
_OPENS = rf"\A{_FIELDS}{_OPEN}\z"
_STAYS_OPEN = rf'\A(?:[^"]++|"")*+(?:\z|"[^,]*+,{_FIELDS}{_OPEN}\z)'


def content_lines(files: DataFrame, piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """The lines of files given as ``file`` and ``content``, as ``file, line_no, line``.

    Lines end in a line feed; a carriage return before it stays. The task that
    holds a file only cuts it into pieces between lines, which others read. NULL contents
    have no lines, and a byte order mark is left out.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, value in zip(batch["file"], batch["content"], strict=True):
                content, line_no = value.as_py(), 1
                start = 3 if content.startswith(b"\xef\xbb\xbf") else 0
                while start < len(content):
                    stop = content.find(b"\n", start + piece_bytes)
                    piece = content[start : stop if stop >= 0 else len(content)]
                    yield pa.RecordBatch.from_pydict({"file": pa.array([file.as_py()], pa.string()), "first": pa.array([line_no]), "piece": pa.array([piece], pa.binary())})
                    line_no += piece.count(b"\n") + 1
                    start += len(piece) + 1

    pieces = files.where("content IS NOT NULL").select("file", "content").mapInArrow(cut, "file string, first long, piece binary")
    lines = F.split(F.col("piece").cast("string"), "\n")
    spread = pieces.repartition("file", "first").select("file", "first", F.posexplode(lines).alias("_place", "line"))
    return spread.select("file", (F.col("first") + F.col("_place")).alias("line_no"), "line")


def csv_records(lines: DataFrame, skip: int = 0, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """Joins the lines of each CSV record: ``file, line_no, line``, with the number of its first line.

    The first ``skip`` lines of a file are no CSV and stay as they are. How
    lines are dealt into chunks never changes a record. Only records of several lines are gathered.
    """
    quoted, preamble = F.contains("line", F.lit('"')), F.col("line_no") <= skip
    outside = ~preamble & quoted & F.col("line").rlike(_OPENS)
    inside = ~preamble & (~quoted | F.col("line").rlike(_STAYS_OPEN))
    effects = lines.select("file", "line_no", "line", F.floor((F.col("line_no") - 1) / chunk_lines).alias("_chunk"), outside.alias("_if_out"), inside.alias("_if_in"))
    within = materialize(_with_states(effects, ["file", "_chunk"], "line_no"), "lines")

    chunks = within.groupBy("file", "_chunk").agg(F.max_by(F.struct(_after("_from_out").alias("_if_out"), _after("_from_in").alias("_if_in")), "line_no").alias("_ends"))
    starts = _with_states(chunks.select("file", "_chunk", "_ends.*"), ["file"], "_chunk").select("file", "_chunk", F.col("_from_out").alias("_open"))  # a row per chunk
    placed = within.join(starts, ["file", "_chunk"])
    placed = placed.withColumn("_inside", F.when(F.col("_open"), F.col("_from_in")).otherwise(F.col("_from_out"))).withColumn("_goes_on", _after("_inside"))
    placed = materialize(placed.select("file", "line_no", "line", "_inside", "_goes_on"), "lines")

    parts = placed.where("_inside OR _goes_on").withColumn("_first", (~F.col("_inside")).cast("long"))
    numbered = running_totals(parts, [], [F.col("file"), F.col("line_no")], ["_first"])
    in_order = F.array_sort(F.collect_list(F.struct("line_no", "line")))
    joined = numbered.groupBy("file", "_first_upto").agg(F.min("line_no").alias("line_no"), F.array_join(in_order["line"], "\n").alias("line"))
    return placed.where("NOT _inside AND NOT _goes_on").select("file", "line_no", "line").unionByName(joined.drop("_first_upto"))


def _after(inside: str) -> Column:
    """Whether a row ends inside a quoted field, given where it starts."""
    return F.when(F.col(inside), F.col("_if_in")).otherwise(F.col("_if_out"))


def _with_states(rows: DataFrame, group: Sequence[str], order: str) -> DataFrame:
    """Adds whether each row starts inside a quoted field, ``_from_out`` and ``_from_in``: if its group starts outside or inside one."""
    upto = Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    settles = F.col("_if_out") == F.col("_if_in")
    turns = (F.col("_if_out") & ~F.col("_if_in")).cast("int")
    counted = rows.withColumn("_turns", F.sum(turns).over(upto))
    settled = F.last(F.when(settles, F.struct(F.col("_if_out").alias("state"), F.col("_turns").alias("turns"))), ignorenulls=True).over(before)
    counted = counted.withColumns({"_settled": settled, "_before": F.coalesce(F.lag("_turns").over(Window.partitionBy(*group).orderBy(order)), F.lit(0))})
    odd = (F.col("_before") - F.coalesce("_settled.turns", F.lit(0))) % 2 == 1
    states = {name: F.coalesce("_settled.state", F.lit(start)) != odd for name, start in (("_from_out", False), ("_from_in", True))}
    return counted.withColumns(states).drop("_turns", "_settled", "_before")
