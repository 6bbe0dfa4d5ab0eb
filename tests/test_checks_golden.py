"""Model tables and key checks over a few hand-made rows, each with at least one expected finding."""

import json

import pytest

from regiostat.config import ModelConfig
from regiostat.plans import checks, reports
from regiostat.plans.model import build_activity, build_model, build_province, build_school, build_school_level, stage_schools
from regiostat.plans.suite import report_suite
from regiostat.sources.registry import parse_registry
from regiostat.sources.schemas import ACTIVITY_RAW, CENSUS_GRID, EMPLOYMENT_RAW, REGISTRY_LINES, SCHOOL_RAW
from regiostat.sources.tables import RawInputs

FACTS = [
    (2022, 101, "Ñandú", 1, "Norte", 11111, "Mujeres", 5, 1, 1),
    (2022, 101, "Ñandú", 1, "Norte", 11111, "Mujeres", 7, 1, 1),
    (2022, 101, "Nandú", 1, "Norte", 99, None, 2, 1, 1),
    (2022, 102, "Nandú", 1, "Norte", 11111, "Varones", 3, 1, 1),
    (2022, 2001, "Centro", 2, "Capital", 11111, "Varones", 4, 1, 1),
    (2021, 301, "Río", 3, "Sur", 11111, "Varones", 4, 1, 1),
]
ACTIVITIES = [(11111, "Cultivo"), (11111, "Cultivo"), (11111, "CULTIVO"), (22222, None)]


def school(school_id, province, department, **others):
    row = {"school_id": school_id, "name": "Escuela", "province": province, "department": department} | others
    return tuple(row.get(name) for name in SCHOOL_RAW.fieldNames())


SCHOOLS = [
    school("01", "Norte", "ÑANDÚ", level_1="1", level_3=" "),
    school("02", "Norte", "Nandú", level_2="0"),
    school("03", "Ciudad Capital", "centro"),
    school("03", "Ciudad Capital", "centro"),
    school("03", "Ciudad Capital", "centro", phone="4"),
    school("04", "Norte", "nowhere"),
    school("04", "Norte", "nowhere"),
    school("05", "Sur", "PTE. LEJOS"),
]
CENSUS = [("f", 1, "AREA # 101", "x"), ("f", 2, "4", "10"), ("f", 3, "4", "5"), ("f", 4, "AREA # 777", "y"), ("f", 5, "9", "2")]


@pytest.fixture(scope="module")
def raw(spark):
    return RawInputs(
        spark,
        "",
        employment_raw=spark.createDataFrame(FACTS, EMPLOYMENT_RAW),
        activity_raw=spark.createDataFrame(ACTIVITIES, ACTIVITY_RAW),
        school_raw=spark.createDataFrame(SCHOOLS, SCHOOL_RAW),
        census_grid=spark.createDataFrame([(f, n, None, a, b, "1", "1") for f, n, a, b in CENSUS], CENSUS_GRID),
    )


@pytest.fixture(scope="module")
def config():
    return ModelConfig(name_overrides=(("PTE. LEJOS", 55555),))


@pytest.fixture(scope="module")
def model(spark, raw, config):
    return build_model(spark, raw, config)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_province_and_activity_tables(raw):
    assert rows(build_province(raw.employment_raw)) == [(1, "NORTE"), (2, "CAPITAL"), (3, "SUR")]
    assert rows(build_activity(raw.activity_raw)) == [(11111, "CULTIVO"), (11111, "Cultivo"), (22222, None)]


def test_school_tables(raw):
    schools = rows(build_school(stage_schools(raw.school_raw)))
    assert len(schools) == len(SCHOOLS) and ("03", "Escuela", None, None, "4", None) in schools
    assert rows(build_school_level(stage_schools(raw.school_raw))) == [("01", 1), ("02", 2)]


def test_registry_lines_give_schools_and_levels(spark):
    labels = [level.label for level in ModelConfig().levels]
    header = ",".join(["Cueanexo", "Nombre", "Mail", *labels, labels[2]])
    lines = ["x"] * 6 + [header, '07,"A, B",m,,1,,,,,,X', "08,C,,,,,,,,,"]
    parsed = stage_schools(parse_registry(spark.createDataFrame([("f", n, line) for n, line in enumerate(lines, 1)], REGISTRY_LINES)))
    assert rows(build_school(parsed)) == [("07", "A, B", None, "m", None, None), ("08", "C", None, None, None, None)]
    assert rows(build_school_level(parsed)) == [("07", 2)]


def test_locations_use_the_alias_and_every_matching_entry(model):
    found = rows(model.school_location.select("school_id", "department_id"))
    # two departments of the north are spelled NANDU; the capital has another name in the registry
    assert [r for r in found if r[0] in ("02", "03")] == [("02", 101), ("02", 102), ("03", 2001), ("03", 2001), ("03", 2001)]


def test_repeated_keys(model, raw):
    assert rows(checks.department_duplicate_ids(model)) == [(101, 2)]
    assert rows(checks.activity_duplicate_codes(model)) == [(11111, 2)]
    assert rows(checks.employment_duplicate_keys(model.employment)) == [(101, 11111, "Mujeres", 2)]
    assert rows(checks.population_duplicate_keys(model)) == [(101, 4, 2, 15)]
    assert rows(checks.school_duplicate_ids(raw.school_raw)) == [("03", 3, 2), ("04", 2, 1)]


def test_an_id_repeated_many_times_needs_no_join(spark):
    many = spark.createDataFrame([school("9", "Norte", "a", phone=str(n % 3)) for n in range(3000)], SCHOOL_RAW)
    found = checks.school_duplicate_ids(many)
    assert rows(found) == [("9", 3000, 3)]
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()


def test_colliding_names(model, config):
    assert rows(checks.department_name_collisions(model, config)) == [("NORTE", "NANDU", 2)]


def test_keys_that_point_nowhere(model, config):
    assert rows(checks.population_orphans(model)) == [(777, 1, 2)]
    assert rows(checks.employment_activity_orphans(model)) == [(99, 1, 2)]
    assert rows(checks.school_location_orphans(model)) == [(55555, 1, 1)]
    assert ("Norte", "nowhere", 1, 2) in rows(checks.school_unresolved(model.staged_schools, model, config))


def test_suite_rows_keep_missing_values_and_their_order(model):
    found = [r for r in report_suite(model).collect() if r.report == "jobs_by_department"]
    parsed = [json.loads(r.row) for r in sorted(found, key=lambda r: r.position)]
    assert [r["province"] for r in parsed] == sorted(r["province"] for r in parsed)
    assert None in [r["jobs"] for r in parsed]


def test_suggestions_list_every_closest_department(spark, raw, config):
    spellings = [school("1", "norte", " ñandues"), school("2", "Norte", " "), school("3", "Nowhere", "x"), school("4", "CIUDAD CAPITAL ", "Centra")]
    other = RawInputs(spark, "", employment_raw=raw.employment_raw, school_raw=spark.createDataFrame(spellings, SCHOOL_RAW))
    model = build_model(spark, other, config)
    assert rows(checks.department_suggestions(model.staged_schools, model, config)) == sorted(
        [
            ("norte", " ñandues", 1, 101, "ÑANDU", 2),
            ("Norte", " ", 1, None, None, None),
            ("Nowhere", "x", 1, None, None, None),
            ("CIUDAD CAPITAL ", "Centra", 1, 2001, "CENTRO", 1),
        ],
        key=repr,
    )


def test_trend_skips_no_year_and_needs_the_year_before(spark):
    facts = [(2020, 1, "Mujeres", 4), (2020, 1, "Varones", 6), (2021, 1, "Varones", 5), (2023, 1, None, 8), (2020, 2, "x", None), (2021, 2, "x", 3), (2020, 3, "x", 0), (2021, 3, "Mujer", 2)]
    raw = spark.createDataFrame(facts, "year long, department_id long, gender string, jobs long")
    assert sorted(map(tuple, reports.employment_trend(raw).collect())) == [
        (1, 2020, 10, 0.4, None, None, None), (1, 2021, 5, 0.0, 10, -5, -0.5), (1, 2023, 8, 0.0, None, None, None),
        (2, 2020, None, None, None, None, None), (2, 2021, 3, 0.0, None, None, None),
        (3, 2020, 0, None, None, None, None), (3, 2021, 2, 1.0, 0, 2, None),
    ]


def test_specialisation_compares_shares(spark):
    facts = spark.createDataFrame([(1, 10, 3), (1, 10, None), (1, 20, 1), (2, 10, 1), (2, 20, 3), (2, 30, 0)], "department_id long, activity_code long, jobs long")
    assert sorted(map(tuple, reports.activity_specialisation(facts).collect())) == [(1, 10, 3, 0.75, 0.5, 1.5), (1, 20, 1, 0.25, 0.5, 0.5), (2, 10, 1, 0.25, 0.5, 0.5), (2, 20, 3, 0.75, 0.5, 1.5)]
