"""Flattening of block-structured printed reports.

A printed report holds one block per section: a header row naming the
section, captions, data rows, totals and blank rows, and after the last block a
summary that must be ignored. Row order carries the meaning, so the grid comes
with its row numbers as data. Rows of different files never see each other.

One file may be as large as all the others together, so a file is not one
window partition. Its rows are cut into chunks of consecutive row numbers; a
partial aggregate gives each chunk its last header and its first end marker,
a window over that small per-chunk table carries the header into later chunks
and finds the file's end, and the row-level window runs per chunk, which
bounds every task by the chunk size however the rows are spread over files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regiostat.functions.text import (
    cell_text,
    extract_code,
    looks_numeric,
    parse_decimal_comma,
    parse_integer,
)
from regiostat.operators.filters import all_of

GRID_CELLS = ("c0", "c1", "c2", "c3", "c4")

# Consecutive rows of one file that one window partition holds at most.
CHUNK_ROWS = 1 << 20


def data_line(c1: str = "c1", c2: str = "c2", c3: str = "c3", c4: str = "c4") -> Column:
    """True for a data line: the age, people, percentage and cumulative cells all look numeric."""
    return all_of(F.coalesce(looks_numeric(c), F.lit(False)) for c in (c1, c2, c3, c4))


def section_rows(
    grid: DataFrame,
    marker: str = "#",
    sentinel: str = "RESUMEN",
    file_col: str = "file",
    order_col: str = "row_no",
    chunk_rows: int = CHUNK_ROWS,
    with_headers: bool = False,
) -> DataFrame:
    """Every row of report grids ``(file, row_no, c0..c4)`` under the section header above it.

    A row whose ``c1`` contains ``marker`` is a header: its code is the integer
    between the first marker and any second one, its name is ``c2``. The first
    other row whose ``c1`` contains ``sentinel`` ends its file: it and all later
    rows are dropped. Header rows are returned only ``with_headers``, each under
    itself, so that a header without rows is seen too.

    Output: ``file, row_no, header_row_no, department_id, department, c0..c4``
    with missing cells (NULL, empty, ``nan``) as NULL. Rows before the first
    header carry NULL header values; a header with an unreadable code carries a
    NULL code rather than the previous one. ``chunk_rows`` bounds the rows one
    window partition holds; the result does not depend on it.
    """
    if chunk_rows < 1:
        raise ValueError("chunk_rows must be positive")
    c1 = F.col("c1")
    is_header = F.coalesce(c1.contains(marker), F.lit(False))
    is_end = ~is_header & F.coalesce(c1.contains(sentinel), F.lit(False))
    header = F.when(
        is_header,
        F.struct(
            F.col("row_no").alias("header_row_no"),
            extract_code(c1, marker).alias("department_id"),
            F.col("c2").alias("department"),
        ),
    )
    cells = grid.select(
        F.col(file_col).alias("file"),
        F.col(order_col).cast("long").alias("row_no"),
        *[cell_text(c).alias(c) for c in GRID_CELLS],
    ).select(
        "*",
        # Truncating division never decreases with row_no, so chunks keep row order.
        F.expr(f"row_no div {int(chunk_rows)}").alias("_chunk"),
        is_header.alias("_is_header"),
        header.alias("_header"),
    )

    # One row for every chunk, with the last header in it and its first end
    # marker (NULL where it has none); map-side partial aggregation keeps the
    # shuffle to one row per chunk and task.
    chunks = cells.groupBy("file", "_chunk").agg(
        F.max(F.when(F.col("_is_header"), F.struct("row_no", "_header"))).alias("_last"),
        F.min(F.when(is_end, F.col("row_no"))).alias("_first_end"),
    )
    earlier = Window.partitionBy("file").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = chunks.select(
        "file",
        "_chunk",
        F.last("_last._header", ignorenulls=True).over(earlier).alias("_carried"),
        F.min("_first_end").over(Window.partitionBy("file")).alias("_end"),
    )

    # Rows from the end marker on go before the row window runs.
    kept = cells.join(carried, ["file", "_chunk"], "left")
    kept = kept.where(F.col("_end").isNull() | (F.col("row_no") < F.col("_end")))
    in_chunk = (
        Window.partitionBy("file", "_chunk")
        .orderBy("row_no")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    latest = F.coalesce(F.last("_header", ignorenulls=True).over(in_chunk), F.col("_carried"))
    staged = kept.select("*", latest.alias("_latest"))
    return (staged if with_headers else staged.where(~F.col("_is_header"))).select(
        "file",
        "row_no",
        F.col("_latest.header_row_no").alias("header_row_no"),
        F.col("_latest.department_id").alias("department_id"),
        F.col("_latest.department").alias("department"),
        *GRID_CELLS,
    )


def flatten_sections(
    grid: DataFrame,
    marker: str = "#",
    sentinel: str = "RESUMEN",
    file_col: str = "file",
    order_col: str = "row_no",
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Flattens report grids ``(file, row_no, c0..c4)`` into one row per data line.

    Each row takes the first rule that fits it:

    1. ``c1`` contains ``marker``: a section header; its code is the integer
       between the first marker and any second one, its name is ``c2``.
    2. ``c1`` contains ``sentinel``: the end; this row and all later rows of the
       file are dropped.
    3. ``c0`` to ``c4`` are all missing (NULL, empty, ``nan``): skipped.
    4. ``c1`` to ``c4`` all look numeric: a data row (age, people, percentage,
       cumulative percentage) under the latest header.
    5. Anything else (captions, totals) is skipped.

    Output: ``file, row_no, department_id, department, age, people, pct,
    cum_pct``. Rows before the first header carry NULL header values; a header
    with an unreadable code carries a NULL code rather than the previous one.
    ``chunk_rows`` bounds the rows one window partition holds; the result does
    not depend on it.
    """
    rows = section_rows(grid, marker, sentinel, file_col, order_col, chunk_rows)
    return rows.where(data_line()).select(
        "file",
        "row_no",
        "department_id",
        "department",
        parse_integer("c1").alias("age"),
        parse_integer("c2").alias("people"),
        parse_decimal_comma("c3").alias("pct"),
        parse_decimal_comma("c4").alias("cum_pct"),
    )
