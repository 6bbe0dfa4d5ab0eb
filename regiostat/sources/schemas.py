"""Declared schemas of the raw inputs and of the nine model tables."""

from __future__ import annotations

from pyspark.sql import types as T


def _schema(ddl: str) -> T.StructType:
    fields = []
    for part in ddl.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, {"bigint": T.LongType(), "string": T.StringType(), "double": T.DoubleType(), "binary": T.BinaryType()}[type_name]))
    return T.StructType(fields)


LEVEL_FLAGS = tuple(f"level_{k}" for k in range(1, 8))

EMPLOYMENT_RAW = _schema(
    "year bigint, department_id bigint, department string, province_id bigint, province string, "
    "activity_code bigint, gender string, jobs bigint, workplaces bigint, exporters bigint"
)
ACTIVITY_RAW = _schema("activity_code bigint, activity string")
SCHOOL_RAW = _schema(
    "school_id string, name string, sector string, province string, department string, setting string, "
    "address string, postal_code string, locality_code string, locality string, area_code string, "
    "phone string, email string, " + ", ".join(f"{f} string" for f in LEVEL_FLAGS)
)
REGISTRY_LINES = _schema("file string, line_no bigint, line string")
CENSUS_GRID = _schema("file string, row_no bigint, c0 string, c1 string, c2 string, c3 string, c4 string")
REGISTRY_EDITIONS = T.StructType(
    [T.StructField("edition", T.LongType()), *SCHOOL_RAW.fields[: -len(LEVEL_FLAGS)], T.StructField("levels", T.ArrayType(T.LongType()))]
)
SOURCE_FILES = _schema("file string, kind string, content binary")

RAW_SCHEMAS = {
    "employment_raw": EMPLOYMENT_RAW,
    "activity_raw": ACTIVITY_RAW,
    "school_raw": SCHOOL_RAW,
    "registry_lines": REGISTRY_LINES,
    "census_grid": CENSUS_GRID,
    "registry_editions": REGISTRY_EDITIONS,
    "source_files": SOURCE_FILES,
}

PROVINCE = _schema("province_id bigint, province string")
DEPARTMENT = _schema("department_id bigint, province_id bigint, department string")
ACTIVITY = _schema("activity_code bigint, activity string")
EMPLOYMENT = _schema(
    "department_id bigint, activity_code bigint, gender string, jobs bigint, workplaces bigint, exporters bigint"
)
POPULATION = _schema("department_id bigint, age bigint, people bigint")
SCHOOL = _schema("school_id string, name string, sector string, email string, phone string, area_code string")
SCHOOL_LOCATION = _schema(
    "school_id string, department_id bigint, setting string, address string, postal_code string, locality string"
)
LEVEL = _schema("level_id bigint, modality string, level string")
SCHOOL_LEVEL = _schema("school_id string, level_id bigint")

MODEL_SCHEMAS = {
    "province": PROVINCE,
    "department": DEPARTMENT,
    "activity": ACTIVITY,
    "employment": EMPLOYMENT,
    "population": POPULATION,
    "school": SCHOOL,
    "school_location": SCHOOL_LOCATION,
    "level": LEVEL,
    "school_level": SCHOOL_LEVEL,
}
