"""Key and content checks of the model.

The inputs declare keys they do not enforce: ids repeat, names collide and
foreign keys point nowhere. These checks list the offending keys so that the
corrections in ``ModelConfig`` can be extended. Each one is an aggregate (with
partial aggregation) or an anti-join against a catalogue-sized table; where the
checked table is big, it is reduced to the key's grain before the anti-join.
The census check sets each census block's parsed lines beside the total the
block prints, so misparsed blocks and dropped lines show.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiostat.config import ModelConfig
from regiostat.functions.text import parse_integer, plain_name
from regiostat.operators.keys import duplicate_keys, orphan_keys
from regiostat.operators.sections import data_line, section_rows
from regiostat.operators.similar_names import closest_names
from regiostat.plans.model import Model, resolve_school_departments, school_name_entries
from regiostat.session import materialize


def department_duplicate_ids(model: Model) -> DataFrame:
    """Department ids with more than one catalogue row, and how many rows each has."""
    return duplicate_keys(model.department, ["department_id"])


def activity_duplicate_codes(model: Model) -> DataFrame:
    """Activity codes listed with more than one description (a NULL description counts as one)."""
    return duplicate_keys(model.activity, ["activity_code"])


def department_name_collisions(model: Model, config: ModelConfig = ModelConfig()) -> DataFrame:
    """Province and department name pairs of the matching catalogue that point to several ids."""
    entries = school_name_entries(model.catalogue, config)
    return (
        entries.groupBy("province", "department")
        .agg(F.count_distinct("department_id").alias("ids"))
        .where(F.col("ids") > 1)
    )


def employment_duplicate_keys(employment: DataFrame) -> DataFrame:
    """(department, activity, gender) keys of the fact rows that occur more than once.

    Gender is compared exactly: trailing spaces count and NULL is one value.
    """
    return duplicate_keys(employment, ["department_id", "activity_code", "gender"])


def census_block_totals(census_grid: DataFrame, config: ModelConfig = ModelConfig()) -> DataFrame:
    """Per census block, what its lines add up to beside the total it prints.

    A block is a file's rows under one header (``header_row_no``; NULL for rows
    before the first header). Columns: ``file, header_row_no, department_id,
    department``, then ``age_lines`` (data lines), ``age_people`` (their summed
    people), ``unparsed_people`` (data lines whose people is not digits only,
    such as ``1.234``, and so counts as NULL in the population table),
    ``open_age_people`` (the open-ended age line, which is not a data line and
    so is not in the population table) and ``printed_total`` (the block's total
    line). A block without such a line has NULL there, and a header directly
    followed by another one has 0 ``age_lines``. One partial aggregate per
    block over the rows the flattening sees, so no block is gathered whole.
    """
    rows = section_rows(census_grid, marker=config.header_marker, sentinel=config.end_marker, with_headers=True)
    is_data = data_line()
    people = parse_integer("c2")
    c1 = F.col("c1")
    is_total = F.coalesce(c1 == config.census_total_label, F.lit(False))
    is_open = ~is_data & F.coalesce(c1.endswith(config.census_open_age_suffix), F.lit(False))
    return rows.groupBy("file", "header_row_no", "department_id", "department").agg(
        F.count_if(is_data).cast("long").alias("age_lines"),
        F.sum(F.when(is_data, people)).alias("age_people"),
        F.count_if(is_data & people.isNull()).cast("long").alias("unparsed_people"),
        F.sum(F.when(is_open, people)).alias("open_age_people"),
        F.sum(F.when(is_total, people)).alias("printed_total"),
    )


def population_duplicate_keys(model: Model) -> DataFrame:
    """(department, age) pairs with more than one population row, with their summed people."""
    return (
        model.population.groupBy("department_id", "age")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("people").alias("people"))
        .where(F.col("rows") > 1)
    )


def school_duplicate_ids(school_raw: DataFrame) -> DataFrame:
    """School ids listed more than once, with their row count and number of different whole rows.

    Equal rows are counted first, with NULLs equal, which reduces an id that
    is repeated many times within the input tasks; the ids are then counted
    over the different rows.
    """
    different = school_raw.groupBy(*school_raw.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        different.groupBy("school_id")
        .agg(F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .where((F.col("rows") > 1) & F.col("school_id").isNotNull())
    )


def population_orphans(model: Model) -> DataFrame:
    """Population rows whose department id is NULL or not catalogued, per id."""
    per_id = model.population.groupBy("department_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("people").alias("people")
    )
    return orphan_keys(per_id, model.department, "department_id")


def employment_activity_orphans(model: Model) -> DataFrame:
    """Activity codes of the facts that the activity catalogue lacks, with rows and jobs.

    ``rows`` sums a ``rows`` column when the facts are a cube and counts rows
    otherwise.
    """
    facts = model.employment
    counted = F.sum("rows") if "rows" in facts.columns else F.count(F.lit(1))
    per_code = facts.groupBy("activity_code").agg(counted.cast("long").alias("rows"), F.sum("jobs").alias("jobs"))
    return orphan_keys(per_code, model.activity, "activity_code")


def school_location_orphans(model: Model) -> DataFrame:
    """Resolved locations whose department id is not catalogued (as an override id can be)."""
    located = model.school_location.where(F.col("department_id").isNotNull())
    per_id = located.groupBy("department_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("school_id").alias("schools")
    )
    return orphan_keys(per_id, model.department, "department_id")


def school_unresolved(staged: DataFrame, model: Model, config: ModelConfig = ModelConfig()) -> DataFrame:
    """Raw province and department spellings of registry rows that got no department."""
    resolved = resolve_school_departments(staged, model.catalogue, config)
    return (
        resolved.where(F.col("department_id").isNull())
        .groupBy("province", "department")
        .agg(F.count_distinct("school_id").alias("schools"), F.count(F.lit(1)).alias("listings"))
    )


def department_suggestions(staged: DataFrame, model: Model, config: ModelConfig = ModelConfig()) -> DataFrame:
    """The most similarly spelled catalogue departments for each registry spelling that finds none.

    Names are compared without case, accents and outer spaces, within the
    province of the same name, by the fewest single-character edits. All
    departments at the smallest distance are listed. A spelling without any
    candidate, or with a blank department, has one row without a suggestion.
    """
    spellings = school_unresolved(staged, model, config).select("province", "department", "schools", plain_name("province").alias("_place"), plain_name("department").alias("_name"))
    spellings = materialize(spellings, "spellings")
    entries = school_name_entries(model.catalogue, config).select(
        "department_id", F.col("department").alias("candidate"), plain_name("province").alias("_place"), plain_name("department").alias("_name")
    )
    entries = materialize(entries.distinct(), "entries")
    found = closest_names(spellings.where(F.col("_name") != ""), entries, "_place", "_name")
    matches = found.join(entries.withColumnRenamed("_name", "match"), ["_place", "match"]).select("_place", "_name", "department_id", "candidate", "distance")
    return spellings.join(matches, ["_place", "_name"], "left").select("province", "department", "schools", "department_id", "candidate", "distance").distinct()
