"""Every job of the library as a function of a session and a folder of raw tables.

Each function opens the raw Parquet tables under ``root`` (see
``regiostat.sources.tables``), builds the model lazily with the default
``ModelConfig`` and returns the job's DataFrame. Jobs that use a derived table
more than once (the place names of the facts, registry headers) write it to the
shared folder first; ``model_build`` and ``model_round_trip`` also write the CSV
export. All else runs when the caller acts on the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regiostat.config import ModelConfig
from regiostat.plans import checks, editions, industries, publishing, reports, suite
from regiostat.plans.model import (
    Model,
    build_activity,
    build_department,
    build_model,
    build_province,
    build_school,
    build_school_level,
    build_school_location,
    flatten_census,
    stage_schools,
)
from regiostat.session import fresh_folder
from regiostat.sources.csv_files import csv_sink
from regiostat.sources.published import read_census_contents, read_published, read_registry_contents
from regiostat.sources.registry import parse_registry
from regiostat.sources.tables import RawInputs, read_table


def _raw(spark: SparkSession, root: str) -> RawInputs:
    return RawInputs.load(spark, root)


def _model(spark: SparkSession, root: str, config: ModelConfig = ModelConfig()) -> Model:
    return build_model(spark, _raw(spark, root), config)


# Model tables.


def department_build(spark: SparkSession, root: str) -> DataFrame:
    """Department catalogue over all years, plus the added department."""
    return build_department(_raw(spark, root).employment_raw)


def province_build(spark: SparkSession, root: str) -> DataFrame:
    """Province catalogue: distinct id and upper-cased name."""
    return build_province(_raw(spark, root).employment_raw)


def activity_build(spark: SparkSession, root: str) -> DataFrame:
    """Activity catalogue: distinct code and description pairs."""
    return build_activity(_raw(spark, root).activity_raw)


def employment_year(spark: SparkSession, root: str) -> DataFrame:
    """Employment facts of the configured year."""
    return _model(spark, root).employment


def school_build(spark: SparkSession, root: str) -> DataFrame:
    """School identity and contact table."""
    return _model(spark, root).school


def school_level_build(spark: SparkSession, root: str) -> DataFrame:
    """Distinct school and level pairs from the registry flags."""
    return _model(spark, root).school_level


def school_location_build(spark: SparkSession, root: str) -> DataFrame:
    """Each registry row with its resolved department."""
    return _model(spark, root).school_location


def census_flatten(spark: SparkSession, root: str) -> DataFrame:
    """Census grids flattened to one row per age line."""
    return flatten_census(_raw(spark, root).census_grid)


def population_build(spark: SparkSession, root: str) -> DataFrame:
    """Population per department and age, retired codes remapped."""
    return _model(spark, root).population


def registry_parse(spark: SparkSession, root: str) -> DataFrame:
    """Registry records parsed from the raw CSV lines."""
    return parse_registry(_raw(spark, root).registry_lines)


def registry_files(spark: SparkSession, root: str) -> DataFrame:
    """School records of the published registry files, line breaks inside fields included."""
    return read_registry_contents(read_table(spark, root, "source_files"))


def census_workbooks(spark: SparkSession, root: str) -> DataFrame:
    """Published census workbooks flattened to one row per age line."""
    return flatten_census(read_census_contents(read_table(spark, root, "source_files")))


def source_files_report(spark: SparkSession, root: str) -> DataFrame:
    """Jobs and schools per 1,000 inhabitants from the published files, which also writes the model as CSV."""
    model = build_model(spark, read_published(read_table(spark, root, "source_files")))
    csv_sink(model.tables(), fresh_folder(spark, "model"))
    return reports.rates_per_thousand(model)


def registry_school_build(spark: SparkSession, root: str) -> DataFrame:
    """School identity and contact rows of the records parsed from the raw registry lines."""
    return build_school(stage_schools(registry_parse(spark, root)))


def registry_school_level(spark: SparkSession, root: str) -> DataFrame:
    """School and level pairs of the records parsed from the raw registry lines."""
    return build_school_level(stage_schools(registry_parse(spark, root)))


def registry_school_location(spark: SparkSession, root: str) -> DataFrame:
    """Resolved departments of the records parsed from the raw registry lines."""
    model = _model(spark, root)
    return build_school_location(stage_schools(registry_parse(spark, root)), model.catalogue)


def model_build(spark: SparkSession, root: str) -> DataFrame:
    """Writes the nine model tables as CSV under a new shared folder; returns rows per table."""
    return suite.export_model(spark, _model(spark, root), fresh_folder(spark, "model"))


def model_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Writes the model as CSV, reads it back and counts per table the rows lost or gained."""
    return suite.round_trip_model(spark, _model(spark, root), fresh_folder(spark, "model"))


def model_update(spark: SparkSession, root: str) -> DataFrame:
    """Publishes last year's model as CSV, updates it with the new year, and counts the rows that came and went."""
    editions_table = read_table(spark, root, "registry_editions")
    return publishing.model_update(spark, fresh_folder(spark, "published"), _raw(spark, root), editions_table)


# Reports.


def education_coverage(spark: SparkSession, root: str) -> DataFrame:
    return reports.education_coverage(_model(spark, root))


def coverage_by_band(spark: SparkSession, root: str) -> DataFrame:
    return reports.coverage_by_band(_model(spark, root))


def jobs_by_department(spark: SparkSession, root: str) -> DataFrame:
    return reports.jobs_by_department(_model(spark, root))


def department_profile(spark: SparkSession, root: str) -> DataFrame:
    return reports.department_profile(_model(spark, root))


def leading_activity(spark: SparkSession, root: str) -> DataFrame:
    return reports.leading_activity(_model(spark, root))


def leading_activity_padded(spark: SparkSession, root: str) -> DataFrame:
    return reports.leading_activity_padded(_model(spark, root))


def jobs_by_province(spark: SparkSession, root: str) -> DataFrame:
    return reports.jobs_by_province(_model(spark, root))


def schools_by_department(spark: SparkSession, root: str) -> DataFrame:
    return reports.schools_by_department(_model(spark, root))


def provinces_by_median(spark: SparkSession, root: str) -> DataFrame:
    return reports.provinces_by_median(_model(spark, root))


def school_distribution(spark: SparkSession, root: str) -> DataFrame:
    return reports.school_distribution(_model(spark, root))


def school_count_outliers(spark: SparkSession, root: str) -> DataFrame:
    return reports.school_count_outliers(_model(spark, root))


def rates_per_thousand(spark: SparkSession, root: str) -> DataFrame:
    return reports.rates_per_thousand(_model(spark, root))


def female_share(spark: SparkSession, root: str) -> DataFrame:
    return reports.female_share(_model(spark, root))


def female_share_extremes(spark: SparkSession, root: str) -> DataFrame:
    return reports.female_share_extremes(_model(spark, root))


def female_share_mean(spark: SparkSession, root: str) -> DataFrame:
    return reports.female_share_mean(_model(spark, root))


def education_gap(spark: SparkSession, root: str) -> DataFrame:
    return reports.education_gap(_model(spark, root))


def employment_trend(spark: SparkSession, root: str) -> DataFrame:
    return reports.employment_trend(_raw(spark, root).employment_raw)


def activity_specialisation(spark: SparkSession, root: str) -> DataFrame:
    return reports.activity_specialisation(_model(spark, root).employment)


def school_demand(spark: SparkSession, root: str) -> DataFrame:
    return reports.school_demand(_model(spark, root))


def jobs_concentration(spark: SparkSession, root: str) -> DataFrame:
    return industries.jobs_concentration(_model(spark, root).employment)


def workplace_sizes(spark: SparkSession, root: str) -> DataFrame:
    return industries.workplace_sizes(_model(spark, root).employment)


def economic_complexity(spark: SparkSession, root: str) -> DataFrame:
    return industries.economic_complexity(_model(spark, root).employment)


def shift_share(spark: SparkSession, root: str) -> DataFrame:
    return industries.shift_share(_raw(spark, root).employment_raw)


def school_history(spark: SparkSession, root: str) -> DataFrame:
    return editions.school_history(read_table(spark, root, "registry_editions"))


def closed_schools(spark: SparkSession, root: str) -> DataFrame:
    """Schools that the newest yearly registry no longer lists, as they were last listed."""
    return editions.closed_schools(read_table(spark, root, "registry_editions"))


def department_by_locality(spark: SparkSession, root: str) -> DataFrame:
    """Departments of schools that name none, by the votes of their locality's schools."""
    return editions.department_by_locality(read_table(spark, root, "registry_editions"), _model(spark, root).catalogue)


def locality_vote_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """How often those votes are right about schools whose department is known."""
    return editions.locality_vote_accuracy(read_table(spark, root, "registry_editions"), _model(spark, root).catalogue)


def report_suite(spark: SparkSession, root: str) -> DataFrame:
    """Every report over one shared, checkpointed model build."""
    return suite.report_suite(_model(spark, root))


# Key checks.


def department_duplicate_ids(spark: SparkSession, root: str) -> DataFrame:
    return checks.department_duplicate_ids(_model(spark, root))


def department_name_collisions(spark: SparkSession, root: str) -> DataFrame:
    return checks.department_name_collisions(_model(spark, root))


def activity_duplicate_codes(spark: SparkSession, root: str) -> DataFrame:
    return checks.activity_duplicate_codes(_model(spark, root))


def employment_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    return checks.employment_duplicate_keys(_model(spark, root).employment)


def census_block_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per census block: its age lines, their people, unparsed counts, the open-ended line and the printed total."""
    return checks.census_block_totals(_raw(spark, root).census_grid)


def population_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    return checks.population_duplicate_keys(_model(spark, root))


def school_duplicate_ids(spark: SparkSession, root: str) -> DataFrame:
    return checks.school_duplicate_ids(_raw(spark, root).school_raw)


def registry_duplicate_ids(spark: SparkSession, root: str) -> DataFrame:
    """School ids listed more than once across the raw registry files, comparing the parsed records."""
    return checks.school_duplicate_ids(stage_schools(registry_parse(spark, root)))


def population_orphans(spark: SparkSession, root: str) -> DataFrame:
    return checks.population_orphans(_model(spark, root))


def employment_activity_orphans(spark: SparkSession, root: str) -> DataFrame:
    return checks.employment_activity_orphans(_model(spark, root))


def school_location_orphans(spark: SparkSession, root: str) -> DataFrame:
    return checks.school_location_orphans(_model(spark, root))


def school_unresolved(spark: SparkSession, root: str) -> DataFrame:
    model = _model(spark, root)
    return checks.school_unresolved(model.staged_schools, model)


def department_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue departments spelled most like each registry spelling that finds none."""
    model = _model(spark, root)
    return checks.department_suggestions(model.staged_schools, model)
