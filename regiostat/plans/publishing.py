"""The model published as CSV tables that readers always see as a whole, and its update by a new year.

Tables are written to a folder of their own, and a manifest says which folders
are current. Its new entry, a single file, comes last. So a reader sees all
old tables or all new ones, during a write and after a failed one. Folders of earlier
versions stay, as readers may still be at them; those that the last
version does not name can be removed later.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiostat.config import ModelConfig
from regiostat.operators.reshape import union_all
from regiostat.plans.model import (
    build_activity,
    build_department,
    build_employment,
    build_level,
    build_model,
    build_population,
    build_province,
    build_school,
    build_school_level,
    build_school_location,
    department_catalogue,
    place_names,
    stage_schools,
)
from regiostat.plans.suite import compare_tables, read_model_csv
from regiostat.session import materialize
from regiostat.sources.csv_files import csv_sink
from regiostat.sources.literal import literal_table
from regiostat.sources.schemas import LEVEL_FLAGS, MODEL_SCHEMAS, T
from regiostat.sources.tables import RawInputs

MANIFEST = T.StructType(
    [T.StructField("version", T.LongType())] + [T.StructField(name, T.StringType()) for name in ("writer", "name", "folder", "digest")]
)


@dataclass(frozen=True)
class Published:
    """The folder of each table in one version, and a digest of the input that each was built from, where it was taken."""

    version: int
    folders: Mapping[str, str]
    digests: Mapping[str, str]

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return read_model_csv(spark, name, self.folders[name])


def published(spark: SparkSession, directory: str) -> Published:
    """The current version under ``directory``; version 0, without tables, if nothing is published yet.

    Of two writers that publish the same version at once, one wins with all its tables.
    """
    try:
        rows = spark.read.schema(MANIFEST).parquet(f"{directory}/manifest").collect()  # nine rows a version
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        rows = []
    last = max(((row["version"], row["writer"]) for row in rows), default=(0, ""))
    current = [row for row in rows if (row["version"], row["writer"]) == last]
    return Published(last[0], {row["name"]: f"{directory}/{row['folder']}" for row in current}, {row["name"]: row["digest"] for row in current})


def publish(spark: SparkSession, directory: str, tables: Mapping[str, DataFrame], digests: Mapping[str, str] | None = None, kept: Published | None = None) -> Published:
    """Publishes a new version: ``tables`` written as CSV with a header, and all others as they are in ``kept``."""
    writer = uuid.uuid4().hex
    csv_sink(tables, f"{directory}/{writer}")
    digests = dict(digests or {})
    entries = {name: (f"{writer}/{name}", digests.get(name)) for name in tables}
    for name, folder in (kept.folders if kept else {}).items():
        entries.setdefault(name, (folder.removeprefix(f"{directory}/"), kept.digests[name]))
    version = published(spark, directory).version + 1
    rows = [(version, writer, name, folder, digest) for name, (folder, digest) in entries.items()]
    literal_table(spark, rows, MANIFEST).coalesce(1).write.mode("append").parquet(f"{directory}/manifest")
    return published(spark, directory)


def content_digest(df: DataFrame) -> str:
    """Text that is the same for the same rows in any order, repeats counted, and else almost surely another."""
    row = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    hashes = df.select(F.xxhash64(row).alias("a"), F.xxhash64(F.lit("b"), row).alias("b"))
    return "-".join(map(str, hashes.agg(F.count("a"), F.bit_xor("a"), F.coalesce(F.sum(F.col("b").cast("decimal(38,0)")), F.lit(0))).first()))


def schools_of_edition(editions: DataFrame, year: int) -> DataFrame:
    """The registry rows of one edition with a flag per level, as the single registry has them."""
    flags = [F.when(F.array_contains("levels", number), "1").alias(flag) for number, flag in enumerate(LEVEL_FLAGS, 1)]
    return stage_schools(editions.where(F.col("edition") == year).select("*", *flags))


def _input_digests(raw: RawInputs) -> dict[str, str]:
    return {"activity": content_digest(raw.activity_raw), "population": content_digest(raw.census_grid)}


def publish_year(spark: SparkSession, directory: str, raw: RawInputs, editions: DataFrame, config: ModelConfig) -> Published:
    """Builds and publishes the whole model of ``config.year``: facts and schools of that year, names of all years up to it."""
    upto = RawInputs(
        spark,
        "",
        employment_raw=raw.employment_raw.where(F.col("year") <= config.year),
        activity_raw=raw.activity_raw,
        school_raw=schools_of_edition(editions, config.year),
        census_grid=raw.census_grid,
    )
    return publish(spark, directory, build_model(spark, upto, config).tables(), _input_digests(raw))


def update_year(spark: SparkSession, directory: str, raw: RawInputs, editions: DataFrame, since: int, config: ModelConfig) -> Published:
    """Publishes the model of ``config.year`` from that of the year ``since`` and the rows of the years after it.

    The catalogues grow by the names of the new years; earlier years are not
    read again. Tables whose whole input is as it was keep their files. The
    result equals that of ``publish_year``.
    """
    before, digests = published(spark, directory), _input_digests(raw)
    new = raw.employment_raw.where((F.col("year") > since) & (F.col("year") <= config.year))
    names = materialize(place_names(new, config), "names")

    def grown(name: str, added: DataFrame) -> DataFrame:
        # published text has no difference between empty and missing
        cells = [F.when(F.col(f.name) != "", F.col(f.name)).alias(f.name) if f.dataType == T.StringType() else f.name for f in MODEL_SCHEMAS[name].fields]
        return materialize(union_all([before.read(spark, name), added.select(*cells)]).distinct(), name)

    department, province = grown("department", build_department(new, config, names)), grown("province", build_province(new, names))
    schools = schools_of_edition(editions, config.year)
    tables = {
        "department": department,
        "province": province,
        "employment": build_employment(new, config),
        "school": build_school(schools),
        "school_level": build_school_level(schools, config),
        "school_location": build_school_location(schools, department_catalogue(department, province), config),
        "level": build_level(spark, config),
    }
    rebuilt = {"activity": lambda: build_activity(raw.activity_raw), "population": lambda: build_population(raw.census_grid, config)}
    tables |= {name: build() for name, build in rebuilt.items() if before.digests[name] != digests[name]}
    return publish(spark, directory, tables, digests, kept=before)


def model_update(spark: SparkSession, directory: str, raw: RawInputs, editions: DataFrame, config: ModelConfig = ModelConfig()) -> DataFrame:
    """Publishes the model of the year before, updates it, and counts per table the rows that came and went.

    Rows are compared whole and with repeats, as both versions are read back from their files.
    """
    earlier = replace(config, year=config.year - 1)
    before = publish_year(spark, directory, raw, editions, earlier)
    after = update_year(spark, directory, raw, editions, earlier.year, config)
    counts = [compare_tables(name, before.read(spark, name), after.read(spark, name)) for name in MODEL_SCHEMAS]
    return union_all(counts).selectExpr("table", "model_rows AS rows_before", "read_rows AS rows_after", "rows_gained AS added", "rows_lost AS removed")
