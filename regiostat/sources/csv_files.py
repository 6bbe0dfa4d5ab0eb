"""CSV files: plain reads, reads past a preamble, exact line numbers, and the CSV sink.

Spark's CSV reader has no option to skip leading lines, and a DataFrame has no
row order. ``text_lines`` recovers each line's number within its file from the
scan itself: every input split is read by one task in file order, so a
monotonically increasing id taken at the scan numbers the lines of a split,
and the line counts of earlier splits of the same file give the offset. The
scanned lines are written with both before anything else reads them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regiostat.session import materialize, materialize_dimension
from regiostat.sources.records import csv_records
from regiostat.sources.registry import csv_fields, strip_carriage_return

# Texts read as missing values, as spreadsheet and CSV exports write them.
DEFAULT_NULL_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN", "nan", "#N/A")

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def csv_scan(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    null_tokens: Sequence[str] = DEFAULT_NULL_TOKENS,
    infer_types: bool = True,
    multi_line: bool = False,
) -> DataFrame:
    """Reads CSV files with a header line.

    With a schema, columns are taken by position and read as text, the
    missing-value tokens are turned into NULL and only then is each column
    cast to its declared type. Without one, columns are named by the header
    and their types inferred, or, with ``infer_types=False``, kept as text with
    the missing-value tokens turned into NULL.

    With ``multi_line``, quoted fields may hold line breaks. Spark then reads
    each file in one task, so very large files should be written in parts.
    """
    reader = spark.read.options(**_CSV_OPTIONS, multiLine=str(multi_line).lower())
    if schema is None:
        if infer_types:
            return reader.option("inferSchema", "true").csv(path)
        df = reader.csv(path)
        tokens = list(null_tokens)
        return df.select(*[F.when(~F.col(f"`{c}`").isin(*tokens), F.col(f"`{c}`")).alias(c) for c in df.columns])
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    df = reader.schema(text_schema).csv(path)
    tokens = list(null_tokens)
    return df.select(
        *[
            F.when(~F.col(f.name).isin(*tokens), F.col(f.name)).cast(f.dataType).alias(f.name)
            if tokens
            else F.col(f.name).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def text_lines(spark: SparkSession, path: str, line_end: str | None = None) -> DataFrame:
    """Every line of the text files under ``path`` as ``(file, line_no, line)``, numbered from 1 per file.

    The files are scanned once, and each line is written with its split and a
    monotonically increasing id, which rises by one per line within a split.
    A line's number is its id minus the first id of its split, plus the lines
    of the file's earlier splits. Everything after the scan reads the written
    table, so the numbers hold even if the session would split the files
    differently later. Only the table of splits (one row per split) is
    aggregated, and broadcast if it is small; the lines are never gathered.

    Lines end in a line feed, a carriage return or both, or only in ``line_end``.
    """
    reader = spark.read.option("lineSep", line_end) if line_end else spark.read
    scanned = materialize(
        reader.text(path).select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_seq"),
            F.col("value").alias("line"),
        ),
        "lines",
    )
    earlier = Window.partitionBy("file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = (
        scanned.groupBy("file", "_block")
        .agg(F.min("_seq").alias("_first"), F.count(F.lit(1)).alias("_lines"))
        .withColumn("_offset", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)))
        .drop("_lines")
    )
    return scanned.join(materialize_dimension(splits), ["file", "_block"], "inner").select(
        "file", (F.col("_offset") + F.col("_seq") - F.col("_first") + 1).cast("long").alias("line_no"), "line"
    )


def csv_scan_preamble(
    spark: SparkSession,
    path: str,
    skip: int,
    schema: T.StructType,
    null_tokens: Sequence[str] = DEFAULT_NULL_TOKENS,
) -> DataFrame:
    """Reads CSV files that start with ``skip`` preamble lines and a header line.

    Records are parsed by position against ``schema``. Quoted fields may hold
    line breaks, and a large file is still read by many tasks.
    """
    lines = csv_records(text_lines(spark, path, "\n"), skip).select("line_no", strip_carriage_return("line").alias("line"))
    records = lines.where((F.col("line_no") > skip + 1) & (F.col("line") != "")).select(csv_fields("line").alias("_fields"))
    text = records.select(*[F.get("_fields", F.lit(i)).alias(f.name) for i, f in enumerate(schema.fields)])
    return text.select(*[F.when(~F.col(f.name).isin(*null_tokens), F.col(f.name)).cast(f.dataType).alias(f.name) for f in schema.fields])


def csv_sink(tables: Mapping[str, DataFrame], directory: str) -> dict[str, str]:
    """Writes each table as a CSV folder with a header under ``directory/<name>``.

    Values are written exactly: quotes are doubled, leading and trailing
    spaces kept. NULL is written as an empty field and empty text as ``""``;
    Spark's reader turns both back into NULL. An existing folder is never
    overwritten; pass a new directory.
    Returns the folder of each table.
    """
    written = {}
    for name, df in tables.items():
        target = f"{directory.rstrip('/')}/{name}"
        df.write.mode("errorifexists").options(**_CSV_OPTIONS).csv(target)
        written[name] = target
    return written
