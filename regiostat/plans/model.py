"""Builds the nine model tables from the raw inputs.

Every builder is a pure ``DataFrame -> DataFrame`` function, so a whole build
is one lazy plan: Catalyst prunes the columns each report needs and pushes the
year filter into the employment scan. The heavy inputs (employment facts and
the school registry) are only ever scanned, filtered, projected and reduced
with partial aggregation; the catalogue tables derived from them are small, and
adaptive execution decides at run time whether to broadcast them.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiostat.config import ModelConfig
from regiostat.functions.text import fold_name
from regiostat.operators.filters import fill_from_overrides, recode
from regiostat.operators.joins import join_normalized
from regiostat.operators.reshape import union_all, unpivot_flags
from regiostat.operators.sections import flatten_sections
from regiostat.sources.literal import conform_schema, literal_table
from regiostat.sources.schemas import (
    ACTIVITY,
    DEPARTMENT,
    EMPLOYMENT,
    LEVEL,
    LEVEL_FLAGS,
    POPULATION,
    PROVINCE,
    SCHOOL,
    SCHOOL_LEVEL,
    SCHOOL_LOCATION,
    SCHOOL_RAW,
)
from regiostat.operators.joins import BROADCAST_MAX_ROWS, broadcast_if_small
from regiostat.session import materialize
from regiostat.sources.tables import RawInputs


@dataclass(frozen=True)
class Model:
    """The nine model tables.

    ``employment`` holds fact rows. Every report reduces facts with sums only,
    so it may equally hold an ``employment_cube`` of them (the same columns,
    already summed per department, activity and gender), which is how the
    report suite scans the facts once for all reports.
    """

    province: DataFrame
    department: DataFrame
    activity: DataFrame
    employment: DataFrame
    population: DataFrame
    school: DataFrame
    school_location: DataFrame
    level: DataFrame
    school_level: DataFrame

    @cached_property
    def catalogue(self) -> DataFrame:
        """Department rows with their province names (see ``department_catalogue``)."""
        return department_catalogue(self.department, self.province)

    @property
    def level_pairs(self) -> DataFrame:
        """School and level pairs for counts that repeats do not change."""
        return self.school_level

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in self.__dataclass_fields__}

    def with_tables(self, **tables: DataFrame) -> Model:
        return replace(self, **tables)


def build_level(spark: SparkSession, config: ModelConfig = ModelConfig()) -> DataFrame:
    """The education levels of the configuration (seven, all of the common modality)."""
    return literal_table(spark, [(lv.level_id, lv.modality, lv.label) for lv in config.levels], LEVEL)


def place_names(employment_raw: DataFrame, config: ModelConfig = ModelConfig()) -> DataFrame:
    """Distinct (department id, province id, folded department name, upper-cased province name).

    Both catalogues are projections of this one table, so the facts of every
    year are scanned once for both; partial aggregation reduces each input
    task to its few distinct names before anything is shuffled.
    """
    return employment_raw.select(
        "department_id",
        "province_id",
        fold_name("department", config.accent_source, config.accent_target).alias("department"),
        F.upper("province").alias("province"),
    ).distinct()


def build_department(employment_raw: DataFrame, config: ModelConfig = ModelConfig(), names: DataFrame | None = None) -> DataFrame:
    """Distinct (id, province id, folded upper-case name) over all years, plus the added department.

    Folding maps only the configured characters and does not trim, so one id
    can have several names and one name several ids. ``names`` may pass an
    already computed ``place_names`` table to project from.
    """
    spark = employment_raw.sparkSession
    source = place_names(employment_raw, config) if names is None else names
    added = literal_table(spark, [config.added_department], DEPARTMENT)
    return conform_schema(union_all([conform_schema(source, DEPARTMENT), added]).distinct(), DEPARTMENT)


def build_province(employment_raw: DataFrame, names: DataFrame | None = None) -> DataFrame:
    """Distinct (province id, upper-cased name); accents are kept and nothing is trimmed."""
    if names is None:
        names = employment_raw.select("province_id", F.upper("province").alias("province"))
    return conform_schema(names.select("province_id", "province").distinct(), PROVINCE)


def build_activity(activity_raw: DataFrame) -> DataFrame:
    """Distinct (code, description) pairs exactly as given; a NULL description is its own pair."""
    return conform_schema(activity_raw.select("activity_code", "activity").distinct(), ACTIVITY)


def stage_schools(school_raw: DataFrame) -> DataFrame:
    """The registry's descriptive columns and the seven common-level flags, all as text."""
    return conform_schema(school_raw, SCHOOL_RAW)


def build_school(staged: DataFrame) -> DataFrame:
    """School identity and contact columns, one row per registry row (not deduplicated)."""
    return conform_schema(staged, SCHOOL)


def build_school_level(staged: DataFrame, config: ModelConfig = ModelConfig()) -> DataFrame:
    """Distinct (school, level) pairs: a level is offered when its flag is not blank."""
    return conform_schema(offered_levels(staged, config).distinct(), SCHOOL_LEVEL)


def offered_levels(staged: DataFrame, config: ModelConfig = ModelConfig()) -> DataFrame:
    """The (school, level) pairs of every registry row, repeated where a school is."""
    flags = [(LEVEL_FLAGS[i], lv.level_id) for i, lv in enumerate(config.levels)]
    return unpivot_flags(staged, "school_id", flags, code_name="level_id")


def department_catalogue(department: DataFrame, province: DataFrame) -> DataFrame:
    """Catalogue rows: each department row with each name of its province.

    Columns ``department_id, province_id, department, province``. Both sides
    are catalogue-sized, so the join is cheap wherever it runs.
    """
    return department.join(province, "province_id", "inner").select(
        "department_id", "province_id", "department", "province"
    )


def school_name_entries(catalogue: DataFrame, config: ModelConfig = ModelConfig()) -> DataFrame:
    """Catalogue entries that registry names are matched against: ``department_id, province, department``.

    The configured province aliases rename catalogue provinces for this match
    only; reports keep the catalogue names.
    """
    return catalogue.select(
        "department_id",
        recode("province", config.province_aliases).alias("province"),
        "department",
    )


def resolve_school_departments(
    staged: DataFrame,
    catalogue: DataFrame,
    config: ModelConfig = ModelConfig(),
) -> DataFrame:
    """Registry rows with the department they belong to, as ``department_id``.

    A row matches a catalogue entry when its folded department and province
    names equal the entry's names; it gets one output row per matching entry.
    An unmatched row takes the id of its raw department text from the override
    list, else NULL, and stays. ``catalogue`` is ``department_catalogue`` of the
    model. The registry is the big side of a left join on the two folded
    names: with a broadcast catalogue it is never shuffled, and otherwise a
    name that holds many schools is split by adaptive skew handling.
    """
    entries = school_name_entries(catalogue, config).withColumnRenamed("department_id", "_entry_id")

    def fold(c: str):
        return fold_name(c, config.accent_source, config.accent_target)

    matched = join_normalized(
        staged,
        entries,
        [(fold("department"), "department"), (fold("province"), "province")],
        how="left",
    )
    return matched.withColumn(
        "department_id",
        fill_from_overrides(F.col("_entry_id"), F.col("department"), config.name_overrides).cast("long"),
    ).drop("_entry_id")


def build_school_location(
    staged: DataFrame,
    catalogue: DataFrame,
    config: ModelConfig = ModelConfig(),
) -> DataFrame:
    """Each registry row with its resolved department; unresolved rows stay with NULL."""
    return conform_schema(resolve_school_departments(staged, catalogue, config), SCHOOL_LOCATION)


def flatten_census(census_grid: DataFrame, config: ModelConfig = ModelConfig()) -> DataFrame:
    """One row per age line of the census grids, under its block's department header."""
    return flatten_sections(census_grid, marker=config.header_marker, sentinel=config.end_marker)


def build_population(census_grid: DataFrame, config: ModelConfig = ModelConfig()) -> DataFrame:
    """Population per department and single age, retired codes remapped; nothing re-aggregated."""
    flat = flatten_census(census_grid, config)
    return conform_schema(
        flat.select(recode("department_id", config.census_remap).alias("department_id"), "age", "people"),
        POPULATION,
    )


def build_employment(employment_raw: DataFrame, config: ModelConfig = ModelConfig()) -> DataFrame:
    """The employment facts of the configured year, every row kept as it is."""
    return conform_schema(employment_raw.where(F.col("year") == config.year), EMPLOYMENT)


def employment_cube(employment: DataFrame) -> DataFrame:
    """The facts summed per (department, activity, gender), keeping the fact columns.

    ``rows`` counts the fact rows of each cell. Sums of NULL-only cells stay
    NULL, so any report that sums facts gives the same answer over the cube.
    One partial-and-final aggregate, so the scan of the facts is shared.
    """
    return employment.groupBy("department_id", "activity_code", "gender").agg(
        F.sum("jobs").alias("jobs"),
        F.sum("workplaces").alias("workplaces"),
        F.sum("exporters").alias("exporters"),
        F.count(F.lit(1)).alias("rows"),
    )


class BuiltModel:
    """The nine model tables of one build, each built from the raw inputs on first use.

    A job that reads two tables builds and analyses only those two. The
    catalogue tables (provinces, departments, their join, activities) are
    small tables derived from big inputs. The distinct place names of the facts
    are computed once, in one scan, and checkpointed to the shared folder; the
    catalogues are projections of that checkpoint, each broadcast when its
    counted row count is within the broadcast bound, so no job scans the facts
    again to rebuild them and joins against them leave the big side unshuffled.
    """

    def __init__(self, spark: SparkSession, raw: RawInputs, config: ModelConfig = ModelConfig()) -> None:
        self.spark = spark
        self.raw = raw
        self.config = config

    @cached_property
    def place_names(self) -> DataFrame:
        """The distinct place names of the facts, computed once and checkpointed."""
        return materialize(place_names(self.raw.employment_raw, self.config))

    @cached_property
    def place_name_rows(self) -> int:
        """Rows of the written place-name table; they bound both catalogues derived from it."""
        return self.place_names.count()

    def _broadcast_within(self, df: DataFrame, rows_at_most: int) -> DataFrame:
        return F.broadcast(df) if rows_at_most <= BROADCAST_MAX_ROWS else df

    @cached_property
    def province(self) -> DataFrame:
        # A projection of the place names: at most as many rows.
        return self._broadcast_within(build_province(self.raw.employment_raw, self.place_names), self.place_name_rows)

    @cached_property
    def department(self) -> DataFrame:
        # A projection of the place names plus the added department.
        built = build_department(self.raw.employment_raw, self.config, self.place_names)
        return self._broadcast_within(built, self.place_name_rows + 1)

    @cached_property
    def activity(self) -> DataFrame:
        return build_activity(self.raw.activity_raw)

    @cached_property
    def employment(self) -> DataFrame:
        return build_employment(self.raw.employment_raw, self.config)

    @cached_property
    def population(self) -> DataFrame:
        return build_population(self.raw.census_grid, self.config)

    @cached_property
    def staged_schools(self) -> DataFrame:
        return stage_schools(self.raw.school_raw)

    @cached_property
    def school(self) -> DataFrame:
        return build_school(self.staged_schools)

    @cached_property
    def school_location(self) -> DataFrame:
        return build_school_location(self.staged_schools, self.catalogue, self.config)

    @cached_property
    def catalogue(self) -> DataFrame:
        """Department rows with their province names, projected from the checkpointed place names."""
        return broadcast_if_small(department_catalogue(self.department, self.province))

    @cached_property
    def level(self) -> DataFrame:
        return build_level(self.spark, self.config)

    @cached_property
    def school_level(self) -> DataFrame:
        return build_school_level(self.staged_schools, self.config)

    @property
    def level_pairs(self) -> DataFrame:
        return offered_levels(self.staged_schools, self.config)

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in Model.__dataclass_fields__}

    def with_tables(self, **tables: DataFrame) -> Model:
        current = {name: tables[name] if name in tables else getattr(self, name) for name in Model.__dataclass_fields__}
        return Model(**current)


def build_model(spark: SparkSession, raw: RawInputs, config: ModelConfig = ModelConfig()) -> BuiltModel:
    """The nine model tables over the raw inputs, each built when first used."""
    return BuiltModel(spark, raw, config)
