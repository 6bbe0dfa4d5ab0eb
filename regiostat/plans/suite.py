"""One model build shared by every report, and the export of the model as CSV."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiostat.config import ModelConfig
from regiostat.operators.reshape import union_all
from regiostat.plans import reports
from regiostat.plans.model import Model, employment_cube
from regiostat.session import materialize
from regiostat.sources.csv_files import csv_scan, csv_sink
from regiostat.sources.schemas import MODEL_SCHEMAS

REPORTS: tuple[tuple[str, Callable[[Model], DataFrame]], ...] = (
    ("education_coverage", reports.education_coverage),
    ("coverage_by_band", reports.coverage_by_band),
    ("jobs_by_department", reports.jobs_by_department),
    ("department_profile", reports.department_profile),
    ("leading_activity", reports.leading_activity),
    ("leading_activity_padded", reports.leading_activity_padded),
    ("jobs_by_province", reports.jobs_by_province),
    ("schools_by_department", reports.schools_by_department),
    ("provinces_by_median", reports.provinces_by_median),
    ("school_distribution", reports.school_distribution),
    ("school_count_outliers", reports.school_count_outliers),
    ("rates_per_thousand", reports.rates_per_thousand),
    ("female_share", reports.female_share),
    ("female_share_extremes", reports.female_share_extremes),
    ("female_share_mean", reports.female_share_mean),
)


def shared_model(model: Model) -> Model:
    """The model with every table the reports share computed once and checkpointed.

    The facts are replaced by their cube (one row per department, activity and
    gender), which every report reduces to the same answers, so the fact table
    is scanned once for all reports. The catalogue tables of a built model are
    already checkpointed when first used, and the level table is a literal.
    """
    return model.with_tables(
        employment=materialize(employment_cube(model.employment)),
        population=materialize(model.population),
        school_location=materialize(model.school_location.select("school_id", "department_id")),
        school_level=materialize(model.school_level),
    )


def report_suite(model: Model) -> DataFrame:
    """Every report over one shared build, as ``(report, position, row)`` with each row as JSON text.

    ``position`` rises in the report's own order, and missing values stay in
    the text as ``null``.
    """
    shared = shared_model(model)
    parts = [
        df.select(
            F.lit(name).alias("report"),
            F.monotonically_increasing_id().alias("position"),
            F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("row"),
        )
        for name, df in ((name, fn(shared)) for name, fn in REPORTS)
    ]
    return union_all(parts)


def export_model(spark: SparkSession, model: Model, directory: str) -> DataFrame:
    """Writes the nine model tables as CSV folders under ``directory`` and reads them back.

    Returns ``(table, rows)`` counted from the written files, so the result
    proves that every table was written in full and parses with its schema.
    """
    written = csv_sink(model.tables(), directory)
    counts = [
        read_model_csv(spark, name, path)
        .groupBy()
        .count()
        .select(F.lit(name).alias("table"), F.col("count").cast("long").alias("rows"))
        for name, path in written.items()
    ]
    return union_all(counts)


def read_model_csv(spark: SparkSession, name: str, path: str) -> DataFrame:
    return csv_scan(spark, path, MODEL_SCHEMAS[name], null_tokens=("",), multi_line=True)


def _row_digests(df: DataFrame) -> DataFrame:
    """Two independent 64-bit hashes of each row, counted per distinct row.

    A row is hashed through its JSON text, which names every present field, so
    NULLs in different columns never look alike. Empty text counts as NULL,
    because the CSV reader gives NULL for both. 128 bits keep the chance that
    two different rows share a digest negligible at any table size.
    """
    cells = [
        F.when(F.col(f.name) != "", F.col(f.name)).alias(f.name)
        if f.dataType.simpleString() == "string"
        else F.col(f.name)
        for f in df.schema.fields
    ]
    text = F.to_json(F.struct(*cells))
    return df.select(F.xxhash64(text).alias("_h1"), F.xxhash64(F.lit("second digest"), text).alias("_h2")).groupBy(
        "_h1", "_h2"
    ).agg(F.count(F.lit(1)).alias("_n"))


def compare_tables(name: str, expected: DataFrame, got: DataFrame) -> DataFrame:
    """One row ``(table, model_rows, read_rows, rows_lost, rows_gained)`` comparing two tables as multisets.

    ``rows_lost`` counts rows of ``expected`` (with repeats) that ``got`` lacks,
    ``rows_gained`` the reverse. Only per-row digests are shuffled, after
    map-side counting, never the rows themselves.
    """
    both = (
        _row_digests(expected)
        .withColumnRenamed("_n", "_expected")
        .join(_row_digests(got).withColumnRenamed("_n", "_got"), ["_h1", "_h2"], "full")
        .select(F.coalesce("_expected", F.lit(0)).alias("e"), F.coalesce("_got", F.lit(0)).alias("g"))
    )
    return both.agg(
        F.sum("e").alias("model_rows"),
        F.sum("g").alias("read_rows"),
        F.sum(F.greatest(F.col("e") - F.col("g"), F.lit(0))).alias("rows_lost"),
        F.sum(F.greatest(F.col("g") - F.col("e"), F.lit(0))).alias("rows_gained"),
    ).select(
        F.lit(name).alias("table"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("model_rows", "read_rows", "rows_lost", "rows_gained")],
    )


def round_trip_model(spark: SparkSession, model: Model, directory: str) -> DataFrame:
    """Writes the nine model tables as CSV under ``directory``, reads them back and compares them with the model.

    One row per table: ``table, model_rows, read_rows, rows_lost,
    rows_gained``. Both difference counts are 0 exactly when the export keeps
    every row, counting repeats, with empty text read as NULL.
    """
    tables = {name: df.select(*MODEL_SCHEMAS[name].fieldNames()) for name, df in model.tables().items()}
    written = csv_sink(tables, directory)
    return union_all([compare_tables(name, tables[name], read_model_csv(spark, name, path)) for name, path in written.items()])


__all__ = [
    "REPORTS",
    "ModelConfig",
    "compare_tables",
    "export_model",
    "report_suite",
    "round_trip_model",
    "shared_model",
]
