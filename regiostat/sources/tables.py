"""The raw inputs stored as Parquet tables, one ``<name>.parquet`` per table under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regiostat.sources.literal import conform_schema
from regiostat.sources.schemas import RAW_SCHEMAS


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Reads ``root/name.parquet`` conformed to the declared schema of ``name``.

    The declared schema is handed to the reader, so no file footer is opened to
    infer one. The projection and the casts sit on top of the scan, so Catalyst
    still prunes the columns a query does not use and pushes its filters into
    the Parquet reader.
    """
    schema = RAW_SCHEMAS[name]
    df = spark.read.schema(schema).parquet(f"{root.rstrip('/')}/{name}.parquet")
    return conform_schema(df, schema)


class RawInputs:
    """The raw inputs of one model build, each opened on first use."""

    def __init__(self, spark: SparkSession, root: str, **tables: DataFrame) -> None:
        self._spark = spark
        self._root = root
        self._tables = dict(tables)

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> RawInputs:
        """The raw tables under ``root``; nothing is read until a query runs."""
        return cls(spark, root)

    def _get(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = read_table(self._spark, self._root, name)
        return self._tables[name]

    @property
    def employment_raw(self) -> DataFrame:
        return self._get("employment_raw")

    @property
    def activity_raw(self) -> DataFrame:
        return self._get("activity_raw")

    @property
    def school_raw(self) -> DataFrame:
        return self._get("school_raw")

    @property
    def census_grid(self) -> DataFrame:
        return self._get("census_grid")

    @property
    def registry_lines(self) -> DataFrame:
        return self._get("registry_lines")
