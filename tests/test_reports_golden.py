"""Reports over a small hand-made model whose answers were worked out by hand."""

from dataclasses import replace

import pytest

from regiostat.plans import checks, reports
from regiostat.plans.model import Model, build_level, employment_cube
from regiostat.sources.schemas import (
    ACTIVITY,
    DEPARTMENT,
    EMPLOYMENT,
    POPULATION,
    PROVINCE,
    SCHOOL,
    SCHOOL_LEVEL,
    SCHOOL_LOCATION,
)
from tests.rows import norm_rows

POPULATION_ROWS = [(101, a, p) for a, p in [(1, 100), (2, 10), (5, 20), (6, 30), (11, 40), (12, 50), (17, 60), (18, 70), (21, 80), (22, 40)]]
POPULATION_ROWS += [(102, 40, 200), (201, 6, 0), (202, 10, 400)]
SCHOOLS = [("s1", 101, [1, 2, 3]), ("s2", 101, [4, 5]), ("s3", 102, [6]), ("s4", 103, [3]), ("s5", 201, []), ("s6", None, [3])]
EMPLOYMENT_ROWS = [
    (101, 11111, "Mujeres", 30, 1, 2),
    (101, 11111, "Varones", 20, 1, 3),
    (101, 471120, "Varones", 50, 1, 1),
    (102, 471120, "Mujeres", 60, 1, 0),
    (201, 851010, "Mujeres", 30, 1, 1),
    (201, 851010, "Varones", 10, 1, 1),
    (202, 471120, "Varones", 40, 1, 4),
    (202, 851010, "Varones", None, 1, 0),
    (202, 990000, "Varones", 0, 1, 0),
]


@pytest.fixture(scope="module", params=["rows", "cube"])
def model(spark, request):
    employment = spark.createDataFrame(EMPLOYMENT_ROWS, EMPLOYMENT)
    if request.param == "cube":
        employment = employment_cube(employment)
    return Model(
        province=spark.createDataFrame([(1, "NORTE"), (2, "SUR")], PROVINCE),
        department=spark.createDataFrame(
            [(101, 1, "ALFA"), (102, 1, "BETA"), (103, 1, "GAMMA"), (201, 2, "ALFA"), (202, 2, "DELTA")], DEPARTMENT
        ),
        activity=spark.createDataFrame(
            [(11111, "Cultivo"), (471120, "Comercio"), (851010, "Enseñanza"), (990000, "Otros")], ACTIVITY
        ),
        employment=employment,
        population=spark.createDataFrame(POPULATION_ROWS, POPULATION),
        school=spark.createDataFrame([(s, "n", "Estatal", None, None, None) for s, _, _ in SCHOOLS], SCHOOL),
        school_location=spark.createDataFrame([(s, d, "Urbano", "a", None, "l") for s, d, _ in SCHOOLS], SCHOOL_LOCATION),
        level=build_level(spark),
        school_level=spark.createDataFrame([(s, lv) for s, _, levels in SCHOOLS for lv in levels], SCHOOL_LEVEL),
    )


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_education_coverage(model):
    assert rows(reports.education_coverage(model)) == [
        ("NORTE", "ALFA", 2, 30, 1, 70, 2, 110, 0, 150),
        ("NORTE", "BETA", 0, 0, 0, 0, 0, 0, 1, 0),
    ]


def test_every_listing_of_a_school_counts_its_levels(spark, model):
    listings = [("s1", 101)] * 40 + [("s1", 102)] * 3 + [("s1", None), ("s9", 101)]
    located = spark.createDataFrame([(s, d, "Urbano", "a", None, "l") for s, d in listings], SCHOOL_LOCATION)
    got = rows(reports.education_coverage(replace(model, school_location=located)))
    assert [(r[1], r[2], r[4], r[6]) for r in got] == [("ALFA", 80, 40, 0), ("BETA", 6, 3, 0)]


def test_coverage_by_band(model):
    got = rows(reports.coverage_by_band(model))
    assert len(got) == 8
    assert ("NORTE", "ALFA", "secondary", 110, 2) in got
    assert ("NORTE", "BETA", "tertiary", 0, 1) in got


def test_jobs_by_department_sorts_nulls_last(model):
    assert rows(reports.jobs_by_department(model)) == [
        ("NORTE", "ALFA", 100),
        ("NORTE", "BETA", 60),
        ("NORTE", "GAMMA", None),
        ("SUR", "ALFA", 40),
        ("SUR", "DELTA", 40),
    ]


def test_department_profile_null_versus_zero(model):
    assert rows(reports.department_profile(model)) == [
        ("NORTE", "ALFA", 2, 2, 500),
        ("NORTE", "GAMMA", None, 1, None),
        ("NORTE", "BETA", 0, 1, 200),
        ("SUR", "ALFA", 1, 1, 0),
        ("SUR", "DELTA", 0, None, 400),
    ]


def test_leading_activity_counts_departments_without_jobs(model):
    assert rows(reports.leading_activity(model)) == [
        ("NORTE", "BETA", "471", 60),
        ("NORTE", "ALFA", "111", 50),
        ("NORTE", "ALFA", "471", 50),
    ] or rows(reports.leading_activity(model)) == [
        ("NORTE", "BETA", "471", 60),
        ("NORTE", "ALFA", "471", 50),
        ("NORTE", "ALFA", "111", 50),
    ]
    padded = sorted(rows(reports.leading_activity_padded(model)))
    assert padded == [("NORTE", "ALFA", "011", 50), ("NORTE", "ALFA", "471", 50), ("NORTE", "BETA", "471", 60)]


def test_jobs_by_province(model):
    assert rows(reports.jobs_by_province(model)) == [("NORTE", 160), ("SUR", 80)]


def test_schools_by_department(model):
    assert norm_rows(reports.schools_by_department(model).collect()) == norm_rows(
        [("NORTE", "ALFA", 2), ("NORTE", "BETA", 1), ("NORTE", "GAMMA", 1), ("SUR", "ALFA", 1)]
    )


def test_provinces_by_median_breaks_ties_by_name(model):
    assert rows(reports.provinces_by_median(model)) == [("NORTE", 1.0, 1), ("SUR", 1.0, 2)]


def test_school_distribution(model):
    assert norm_rows(reports.school_distribution(model).collect()) == norm_rows(
        [("NORTE", 3, 1.0, 1.0, 1.5, 1.0, 2.0, 0), ("SUR", 1, 1.0, 1.0, 1.0, 1.0, 1.0, 0)]
    )
    assert rows(reports.school_count_outliers(model)) == []


def test_school_distribution_is_sorted_by_median(spark, model):
    listings = [("s1", 101), ("s2", 101), ("s3", 101), ("s4", 201)]
    located = spark.createDataFrame([(s, d, "Urbano", "a", None, "l") for s, d in listings], SCHOOL_LOCATION)
    assert [(r.province, r.median) for r in reports.school_distribution(replace(model, school_location=located)).collect()] == [("SUR", 1.0), ("NORTE", 3.0)]


def test_rates_per_thousand(model):
    ordered = reports.rates_per_thousand(model).collect()
    assert [r.schools for r in ordered] == [2, 1, 1, 1, None]
    got = {(r.province, r.department): (r.jobs_per_1000, r.schools_per_1000) for r in ordered}
    assert got == {
        ("NORTE", "ALFA"): (200.0, 4.0),
        ("NORTE", "BETA"): (300.0, 5.0),
        ("NORTE", "GAMMA"): (None, None),
        ("SUR", "ALFA"): (None, None),
        ("SUR", "DELTA"): (100.0, None),
    }


def test_female_share_drops_zero_totals(model):
    got = {r.activity_code: (r.female_jobs, r.jobs, r.share) for r in reports.female_share(model).collect()}
    assert got == {11111: (30, 50, 0.6), 471120: (60, 150, 0.4), 851010: (30, 40, 0.75)}


def test_female_share_extremes_overlap_when_few(model):
    got = rows(reports.female_share_extremes(model))
    assert len(got) == 6
    assert sorted(r[-1] for r in got) == ["bottom"] * 3 + ["top"] * 3


def test_female_share_mean_is_a_mean_of_ratios(model):
    [(mean,)] = rows(reports.female_share_mean(model))
    assert mean == pytest.approx((0.6 + 0.4 + 0.75) / 3)


def test_activity_orphans_count_fact_rows(model):
    assert rows(checks.employment_activity_orphans(model)) == []


def test_education_gap_spreads_offerings_by_population(model):
    got = {(r.department, r.band): (r.offerings, r.expected, r.relative) for r in reports.education_gap(model).collect()}
    assert len(got) == 8
    # two locations' worth of offerings for the 110 people of the band, all of whom live in ALFA
    assert got[("ALFA", "secondary")] == (2, 2.0, 1.0) and got[("BETA", "secondary")] == (0, 0.0, None)


def test_spellings_of_a_province_do_not_raise_its_average(model, spark):
    two_names = model.with_tables(
        province=spark.createDataFrame([(1, "NORTE"), (1, "EL NORTE")], PROVINCE),
        department=spark.createDataFrame([(1, 1, "A"), (2, 1, "B"), (3, 1, "C")], DEPARTMENT),
        employment=spark.createDataFrame([(d, 111111, "Varones", n, 1, 0) for d, n in ((1, 10), (2, 20), (3, 60))], EMPLOYMENT),
    )
    # 90 jobs over six catalogue rows: all above 15 stay
    assert sorted(r.department for r in reports.leading_activity(two_names).collect()) == ["B", "B", "C", "C"]


def test_a_department_without_any_known_kindergarten_population_is_left_out(model, spark):
    people = [(101, 3, None), (101, 4, None), (102, 3, None), (102, 30, 5), (103, 50, None)]
    unknown = model.with_tables(population=spark.createDataFrame(people, POPULATION))
    got = {r.department: r for r in reports.education_coverage(unknown).collect()}
    assert got.keys() == {"BETA", "GAMMA"}
    assert got["BETA"].kindergarten_population == got["GAMMA"].kindergarten_population == 0
