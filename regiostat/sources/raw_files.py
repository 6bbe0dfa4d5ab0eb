"""The raw inputs read from the files the publishers distribute.

The employment facts and the activity catalogue are CSV files with a header in
the publisher's column names; the school registry is a folder of CSV files,
each with a preamble and a header; the census is a folder of workbooks. This
module reads all four into ``RawInputs`` with our column names, so the model
build runs on them unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regiostat.config import ModelConfig
from regiostat.operators.filters import project_rename
from regiostat.sources.csv_files import csv_scan, text_lines
from regiostat.sources.records import csv_records
from regiostat.sources.registry import parse_registry
from regiostat.sources.schemas import ACTIVITY_RAW, EMPLOYMENT_RAW
from regiostat.sources.tables import RawInputs
from regiostat.sources.workbook import workbook_scan

# Publisher column names of the employment file, with our names, in file order.
EMPLOYMENT_COLUMNS = (
    ("anio", "year"),
    ("in_departamentos", "department_id"),
    ("departamento", "department"),
    ("provincia_id", "province_id"),
    ("provincia", "province"),
    ("clae6", "activity_code"),
    ("genero", "gender"),
    ("Empleo", "jobs"),
    ("Establecimientos", "workplaces"),
    ("empresas_exportadoras", "exporters"),
)

# Publisher column names of the activity catalogue, with our names.
ACTIVITY_COLUMNS = (
    ("clae6", "activity_code"),
    ("clae6_desc", "activity"),
)


def _renamed_csv(spark: SparkSession, path: str, columns, schema: T.StructType) -> DataFrame:
    """Reads by header name (not position), renames, then casts; unreadable values become NULL."""
    text = csv_scan(spark, path, infer_types=False)
    return project_rename(text, columns).select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])


def read_employment_csv(spark: SparkSession, path: str) -> DataFrame:
    """The employment facts from CSV files with the publisher's header."""
    return _renamed_csv(spark, path, EMPLOYMENT_COLUMNS, EMPLOYMENT_RAW)


def read_activity_csv(spark: SparkSession, path: str) -> DataFrame:
    """The activity catalogue from CSV files with the publisher's header."""
    return _renamed_csv(spark, path, ACTIVITY_COLUMNS, ACTIVITY_RAW)


def read_registry_files(spark: SparkSession, path: str, config: ModelConfig = ModelConfig()) -> DataFrame:
    """School registry records from raw registry CSV files, each with its preamble and header."""
    return parse_registry(csv_records(text_lines(spark, path, "\n"), config.registry_preamble), config)


def read_raw_files(
    spark: SparkSession,
    employment: str,
    activity: str,
    registry: str,
    census: str,
    config: ModelConfig = ModelConfig(),
) -> RawInputs:
    """All raw inputs from the distributed files, ready for ``build_model``."""
    lines = text_lines(spark, registry)
    return RawInputs(
        spark,
        "",
        employment_raw=read_employment_csv(spark, employment),
        activity_raw=read_activity_csv(spark, activity),
        school_raw=read_registry_files(spark, registry, config).drop("file", "line_no"),
        registry_lines=lines,
        census_grid=workbook_scan(spark, census),
    )
