"""Reports over the model.

Each report reduces the big tables (employment facts, school locations) to the
grain it needs before joining them to the catalogue, so facts never multiply
each other and only reduced rows are shuffled after the partial aggregates.
The catalogue-sized results are then joined, ranked and sorted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regiostat.config import ModelConfig
from regiostat.functions.numeric import scaled_ratio
from regiostat.functions.text import code_prefix
from regiostat.operators.aggregates import (
    above_group_average,
    band_sum,
    box_outliers,
    box_stats,
    global_mean,
    group_median,
    sum_where,
)
from regiostat.operators.joins import join_aggregates
from regiostat.operators.ordering import bottom_k, sort_rows, top_k
from regiostat.operators.reshape import union_all, unpivot_pairs
from regiostat.operators.windows import argmax_with_ties, rank_groups
from regiostat.plans.model import Model
from regiostat.session import materialize


def _is_female(config: ModelConfig):
    return F.coalesce(F.col("gender").contains(config.female_marker), F.lit(False))


def catalogue(model: Model) -> DataFrame:
    """Catalogue rows of the model: department rows with their province names."""
    return model.catalogue


def department_offerings(model: Model, config: ModelConfig = ModelConfig()) -> DataFrame:
    """Per department id, the (location, level pair) combinations of each band.

    Both sides are reduced before they meet: the flags of a school to one row
    with the levels it offers, and its listings to one row per department with
    their number. So a school listed many times is no more work than any other.
    """
    levels = [(F.max((F.col("level_id") == lv.level_id).cast("int")), lv) for lv in config.levels]
    offered = model.level_pairs.groupBy("school_id").agg(*[flag.alias(f"_level_{lv.level_id}") for flag, lv in levels])
    in_band = {b.name: [F.col(f"_level_{lv.level_id}") for lv in config.levels if b.pattern in lv.label] for b in config.bands}
    counts = {name: sum(flags, F.lit(0)) * F.col("_listings") for name, flags in in_band.items()}
    listings = (
        model.school_location.select("school_id", "department_id")
        .where(F.col("department_id").isNotNull())
        .groupBy("school_id", "department_id")
        .agg(F.count(F.lit(1)).alias("_listings"))
    )
    return (
        listings.join(offered, "school_id", "inner")
        .groupBy("department_id")
        .agg(*[F.sum(count).alias(f"{name}_offerings") for name, count in counts.items()])
    )


def department_band_population(model: Model, config: ModelConfig = ModelConfig()) -> DataFrame:
    """Per department id, the population of each band's ages, 0 for an empty band.

    A band is NULL only if all the department's rows lie in it with NULL people.
    """
    return model.population.groupBy("department_id").agg(
        *[band_sum("age", "people", b.lo, b.hi).alias(f"{b.name}_population") for b in config.bands]
    )


def education_coverage(model: Model, config: ModelConfig = ModelConfig()) -> DataFrame:
    """Level offerings beside the population of each level's age band, per department.

    Offerings count combinations, not schools: a school offering two levels of
    one band counts twice, and a school listed twice counts twice. Departments
    without offerings or without a population of the first band are left out.
    """
    cols = ["province", "department"]
    for b in config.bands:
        cols += [f"{b.name}_offerings", f"{b.name}_population"]
    out = (
        catalogue(model)
        .join(department_offerings(model, config), "department_id", "inner")
        .join(department_band_population(model, config), "department_id", "inner")
        .where(F.col(f"{config.bands[0].name}_population").isNotNull())
        .select(*[F.col(c).cast("long").alias(c) if c not in ("province", "department") else c for c in cols])
    )
    first = f"{config.bands[0].name}_offerings"
    return sort_rows(out, [("province", "asc"), (first, "desc")])


def coverage_by_band(model: Model, config: ModelConfig = ModelConfig()) -> DataFrame:
    """Education coverage in long form: one row per department and band."""
    wide = education_coverage(model, config)
    return unpivot_pairs(
        wide,
        ["province", "department"],
        [(b.name, f"{b.name}_population", f"{b.name}_offerings") for b in config.bands],
        names=("band", "population", "offerings"),
    )


def department_jobs(model: Model) -> DataFrame:
    """Per department id, the sum of jobs (NULL when all are NULL)."""
    return model.employment.groupBy("department_id").agg(F.sum("jobs").alias("jobs"))


def jobs_by_department(model: Model) -> DataFrame:
    """Total jobs of every catalogued department; NULL, not 0, without facts."""
    return sort_rows(_department_jobs_rows(model), [("province", "asc"), ("jobs", "desc")])


def _department_jobs_rows(model: Model) -> DataFrame:
    return join_aggregates(
        catalogue(model),
        "department_id",
        [(model.employment, lambda facts: facts.groupBy("department_id").agg(F.sum("jobs").alias("jobs")))],
    ).select("province", "department", F.col("jobs").cast("long").alias("jobs"))


def department_profile(model: Model, config: ModelConfig = ModelConfig()) -> DataFrame:
    """Per catalogued department: exporters of female rows, listed schools and population.

    Each fact table is aggregated to one row per department id first and then
    left-joined, so a department without rows shows NULL and one with rows but
    no female row shows 0.
    """
    return sort_rows(
        _department_profile_rows(model, config), [("schools", "desc"), ("province", "asc"), ("department", "desc")]
    )


def _department_profile_rows(model: Model, config: ModelConfig) -> DataFrame:
    female = _is_female(config)
    return join_aggregates(
        catalogue(model),
        "department_id",
        [
            (
                model.employment,
                lambda f: f.groupBy("department_id").agg(sum_where("exporters", female).alias("female_exporters")),
            ),
            (
                model.school_location,
                lambda s: s.groupBy("department_id").agg(F.count(F.lit(1)).alias("schools")),
            ),
            (model.population, lambda p: p.groupBy("department_id").agg(F.sum("people").alias("population"))),
        ],
    ).select(
        "province",
        "department",
        F.col("female_exporters").cast("long").alias("female_exporters"),
        F.col("schools").cast("long").alias("schools"),
        F.col("population").cast("long").alias("population"),
    )


def _leading_activities(model: Model, code_text) -> DataFrame:
    by_code = model.employment.groupBy("department_id", "activity_code").agg(F.sum("jobs").alias("jobs"))
    totals = by_code.groupBy("department_id").agg(F.sum("jobs").alias("department_jobs"))
    # over department rows alone: a province with several spellings has several catalogue rows per department
    in_province = model.department.join(totals, "department_id").groupBy("province_id").agg(F.sum("department_jobs").alias("province_jobs"))
    members = catalogue(model).join(totals, "department_id", "left").join(in_province, "province_id", "left")
    kept = above_group_average(members, ["province_id"], "department_jobs", total="province_jobs")
    leaders = argmax_with_ties(by_code, ["department_id"], "jobs")
    out = kept.join(leaders, "department_id", "inner").select(
        "province",
        "department",
        code_text(F.col("activity_code")).alias("activity_group"),
        F.col("jobs").cast("long").alias("jobs"),
    )
    return sort_rows(out, [("province", "asc"), ("jobs", "desc")])


def leading_activity(model: Model) -> DataFrame:
    """Departments with more jobs than their province's average, with their leading activity group.

    The average divides the province's jobs by its number of catalogue rows,
    departments without jobs included. The leading activity is chosen among
    the full codes, ties all kept, and only then cut to its first three digits.
    """
    return _leading_activities(model, lambda c: code_prefix(c, 3))


def leading_activity_padded(model: Model) -> DataFrame:
    """As ``leading_activity``, with codes zero-padded to six digits before the group is cut."""
    return _leading_activities(model, lambda c: code_prefix(c, 3, pad_to=6))


def jobs_by_province(model: Model) -> DataFrame:
    """Total jobs per province name; each catalogue row of a department counts its jobs."""
    out = (
        catalogue(model)
        .join(department_jobs(model), "department_id", "inner")
        .groupBy("province")
        .agg(F.sum("jobs").cast("long").alias("jobs"))
    )
    return sort_rows(out, [("jobs", "desc")])


def schools_by_department(model: Model) -> DataFrame:
    """Distinct schools per province and department name; namesakes within a province merge."""
    located = (
        model.school_location.select("department_id", "school_id")
        .where(F.col("department_id").isNotNull() & F.col("school_id").isNotNull())
        .distinct()
    )
    return (
        located.join(catalogue(model), "department_id", "inner")
        .groupBy("province", "department")
        .agg(F.count_distinct("school_id").cast("long").alias("schools"))
    )


def provinces_by_median(model: Model) -> DataFrame:
    """Provinces ranked by the median of their departments' school counts, lowest first."""
    medians = group_median(schools_by_department(model), ["province"], "schools", alias="median_schools")
    ranked = rank_groups(medians, "province", "median_schools", alias="position")
    return ranked.select("province", F.col("median_schools").cast("double"), "position").orderBy("position")


def school_distribution(model: Model) -> DataFrame:
    """Box statistics of the departments' school counts per province."""
    stats = box_stats(schools_by_department(model), ["province"], "schools")
    return sort_rows(stats.select("province", "n", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers"), [("median", "asc")])


def school_count_outliers(model: Model) -> DataFrame:
    """Departments whose school count lies beyond their province's whiskers."""
    return box_outliers(schools_by_department(model), ["province"], "schools").select("province", "department", "schools")


def rates_per_thousand(model: Model, config: ModelConfig = ModelConfig()) -> DataFrame:
    """Jobs and schools per 1,000 inhabitants, joining two reports by province and department names.

    Every matching pair of names is kept, so namesakes multiply. A rate is NULL
    when an operand is NULL or the population is 0.
    """
    jobs = _department_jobs_rows(model)
    profile = _department_profile_rows(model, config).select("province", "department", "schools", "population")
    out = jobs.join(profile, ["province", "department"], "inner").select(
        "province",
        "department",
        "jobs",
        "schools",
        "population",
        scaled_ratio("jobs", "population", 1000).alias("jobs_per_1000"),
        scaled_ratio("schools", "population", 1000).alias("schools_per_1000"),
    )
    return sort_rows(out, [("schools", "desc")])


def female_share(model: Model, config: ModelConfig = ModelConfig()) -> DataFrame:
    """Women's share of jobs per catalogued activity, over facts with jobs, where the total is positive.

    The facts are reduced per activity code before the join, so the catalogue
    join sees one row per code; a code with two descriptions gives two groups
    with equal sums.
    """
    female = _is_female(config)
    per_code = (
        model.employment.where(F.col("jobs").isNotNull())
        .groupBy("activity_code")
        .agg(sum_where("jobs", female).alias("female_jobs"), F.sum("jobs").alias("jobs"))
    )
    return (
        per_code.join(model.activity, "activity_code", "inner")
        .where(F.col("jobs") > 0)
        .select(
            "activity_code",
            "activity",
            F.col("female_jobs").cast("long").alias("female_jobs"),
            F.col("jobs").cast("long").alias("jobs"),
            scaled_ratio("female_jobs", "jobs").alias("share"),
        )
    )


SHARE_ORDER = [("share", "desc"), ("activity_code", "asc"), ("activity", "asc")]


def female_share_extremes(model: Model, k: int = 5, config: ModelConfig = ModelConfig()) -> DataFrame:
    """The k highest and the k lowest rows of ``female_share``, tagged ``top`` and ``bottom``.

    With fewer than 2k rows a row can be on both sides, and both copies stay.
    The shares, one row per activity, are computed once for both ends.
    """
    shares = materialize(female_share(model, config), "shares")
    top = top_k(shares, SHARE_ORDER, k).withColumn("side", F.lit("top"))
    bottom = bottom_k(shares, SHARE_ORDER, k).withColumn("side", F.lit("bottom"))
    return union_all([top, bottom])


def female_share_mean(model: Model, config: ModelConfig = ModelConfig()) -> DataFrame:
    """The unweighted mean of the female share over all activities (a mean of ratios)."""
    return global_mean(female_share(model, config), "share", alias="mean_share")


def education_gap(model: Model, config: ModelConfig = ModelConfig()) -> DataFrame:
    """Each department's offerings per band beside those its population would get at the national rate.

    ``relative`` is below 1 where a department offers less than the nation
    does for as many people. Both figures are NULL where there is nothing to
    divide by.
    """
    rows = materialize(coverage_by_band(model, config), "coverage")
    counted = F.when(F.col("population").isNotNull(), F.col("offerings"))
    rates = rows.groupBy("band").agg(F.try_divide(F.sum(counted).cast("double"), F.sum("population")).alias("_rate"))  # a row per band
    expected = rows.join(F.broadcast(rates), "band").select(*rows.columns, (F.col("population") * F.col("_rate")).alias("expected"))
    return expected.withColumn("relative", F.try_divide(F.col("offerings").cast("double"), F.col("expected")))


def school_demand(model: Model, config: ModelConfig = ModelConfig()) -> DataFrame:
    """Each department's population of school age in the years to come, and the offerings to match.

    Everyone grows a year older each year; deaths, moves and children yet
    unborn are left out, so a band is projected as many years ahead as its
    first age. ``needed`` keeps today's offerings per head.
    """
    oldest = max(band.hi for band in config.bands)
    of_age = [F.coalesce(F.sum(F.when(F.col("age") == age, F.col("people"))), F.lit(0)).alias(f"_age_{age}") for age in range(oldest + 1)]
    people = model.population.where(F.col("department_id").isNotNull()).groupBy("department_id").agg(*of_age)

    def in_band(band, years: int):
        return sum((F.col(f"_age_{age - years}") for age in range(band.lo, band.hi + 1)), F.lit(0).cast("long"))

    ahead = F.array(
        *[
            F.struct(
                F.lit(band.name).alias("band"),
                F.lit(years).cast("long").alias("years_ahead"),
                in_band(band, 0).alias("population"),
                in_band(band, years).alias("expected"),
                F.coalesce(f"{band.name}_offerings", F.lit(0)).cast("long").alias("offerings"),
            )
            for band in config.bands
            for years in range(1, band.lo + 1)
        ]
    )
    rows = people.join(department_offerings(model, config), "department_id", "left").select("department_id", F.inline(ahead))
    return rows.withColumn("needed", F.try_divide(F.col("offerings").cast("double") * F.col("expected"), F.col("population")))


def employment_trend(employment_raw: DataFrame, config: ModelConfig = ModelConfig()) -> DataFrame:
    """Jobs, women's share of them and the change on the calendar year before, per department and year.

    Years without facts are absent, and an earlier year never stands in for a
    missing one. The facts are reduced to one row per department and year
    before the years of a department meet.
    """
    female = F.sum(F.when(_is_female(config), F.col("jobs")))
    years = employment_raw.groupBy("department_id", "year").agg(F.sum("jobs").alias("jobs"), F.coalesce(female, F.lit(0)).alias("female_jobs"))
    order = Window.partitionBy("department_id").orderBy("year")
    previous = F.when(F.lag("year").over(order) == F.col("year") - 1, F.lag("jobs").over(order))
    changed = years.withColumn("previous_jobs", previous).withColumn("change", F.col("jobs") - F.col("previous_jobs"))
    return changed.select(
        "department_id",
        "year",
        "jobs",
        scaled_ratio("female_jobs", "jobs").alias("female_share"),
        "previous_jobs",
        "change",
        scaled_ratio("change", "previous_jobs").alias("change_rate"),
    )


def activity_specialisation(employment: DataFrame) -> DataFrame:
    """Each activity's share of its department's jobs against its share of all jobs.

    ``quotient`` is above 1 where the activity weighs more in the department
    than nationwide. Facts are summed per department and activity first and
    written; the totals are sums over that small table.
    """
    pairs = employment.where(F.col("jobs").isNotNull()).groupBy("department_id", "activity_code").agg(F.sum("jobs").alias("jobs"))
    pairs = materialize(pairs, "activities")
    in_department, in_activity = Window.partitionBy("department_id"), Window.partitionBy("activity_code")
    total = pairs.agg(F.sum("jobs").alias("jobs")).first()["jobs"]
    shares = pairs.select(
        "department_id",
        "activity_code",
        "jobs",
        F.try_divide(F.col("jobs").cast("double"), F.sum("jobs").over(in_department)).alias("department_share"),
        F.try_divide(F.sum("jobs").over(in_activity).cast("double"), F.lit(total)).alias("national_share"),
    )
    quotient = F.try_divide("department_share", "national_share")
    return shares.where(F.col("jobs") > 0).withColumn("quotient", quotient)
