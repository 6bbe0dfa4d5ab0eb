"""The published files as rows of bytes.

A table of published files has a row per file: its name, its kind and its
content. A CSV file is cut into pieces by the task that holds it and parsed by
many; a workbook, which cannot be cut, is decoded by one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiostat.config import ModelConfig
from regiostat.session import materialize
from regiostat.sources.raw_files import ACTIVITY_COLUMNS, EMPLOYMENT_COLUMNS
from regiostat.sources.records import content_lines, csv_records
from regiostat.sources.registry import labelled_records, parse_registry
from regiostat.sources.schemas import ACTIVITY_RAW, EMPLOYMENT_RAW
from regiostat.sources.tables import RawInputs
from regiostat.sources.workbook import decode_workbooks


def _of_kind(files: DataFrame, kind: str) -> DataFrame:
    return files.where((F.col("kind") == kind) & F.col("content").isNotNull()).select("file", "content")


def _read_csv(files: DataFrame, kind: str, columns: Sequence[tuple[str, str]]) -> DataFrame:
    """All records of the CSV files of one kind, as text under our column names."""
    return labelled_records(csv_records(content_lines(_of_kind(files, kind))), columns)


def read_registry_contents(files: DataFrame, config: ModelConfig = ModelConfig()) -> DataFrame:
    """School records of the registry files, with the columns that ``parse_registry`` gives."""
    return parse_registry(csv_records(content_lines(_of_kind(files, "schools")), config.registry_preamble), config)


def read_census_contents(files: DataFrame) -> DataFrame:
    """The cell grids of the census workbooks, without their heading in row 1."""
    return decode_workbooks(_of_kind(files, "census")).where("row_no > 1")


def read_published(files: DataFrame, config: ModelConfig = ModelConfig()) -> RawInputs:
    """All raw inputs from published files; each kind is decoded once and written."""

    def typed(kind, columns, schema):
        text = _read_csv(files, kind, columns)
        return materialize(text.select(*[F.col(field.name).try_cast(field.dataType).alias(field.name) for field in schema.fields]), kind)

    return RawInputs(
        files.sparkSession,
        "",
        employment_raw=typed("jobs", EMPLOYMENT_COLUMNS, EMPLOYMENT_RAW),
        activity_raw=typed("activities", ACTIVITY_COLUMNS, ACTIVITY_RAW),
        school_raw=materialize(read_registry_contents(files, config).drop("file", "line_no"), "schools"),
        census_grid=materialize(read_census_contents(files), "census"),
    )
