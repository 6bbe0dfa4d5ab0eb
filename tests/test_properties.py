"""Properties of the jobs over the shared tables: invariants that hold whatever the data."""

import json
import os

import pytest
from pyspark.sql import functions as F

from regiostat.plans import reports, suite
from regiostat.plans.model import build_model
from regiostat.sources.tables import RawInputs, read_table
from tests.rows import norm_rows

TABLES = ("employment_raw", "activity_raw", "school_raw", "registry_lines", "census_grid")


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def model(spark, root):
    return build_model(spark, RawInputs.load(spark, root))


def test_results_do_not_depend_on_input_partitioning(spark, root, model):
    shuffled = RawInputs(
        spark,
        root,
        **{name: read_table(spark, root, name).repartition(11, F.rand(seed=7)) for name in TABLES},
    )
    other = build_model(spark, shuffled)
    for report in (reports.leading_activity, reports.education_coverage, reports.school_distribution, reports.female_share):
        assert norm_rows(report(other).collect()) == norm_rows(report(model).collect())


def test_department_report_keeps_the_catalogue_rows(model):
    assert reports.jobs_by_department(model).count() == model.catalogue.count()
    assert reports.department_profile(model).count() == model.catalogue.count()


def test_job_totals_agree_across_groupings(model):
    by_department = reports.jobs_by_department(model).agg(F.sum("jobs")).first()[0]
    by_province = reports.jobs_by_province(model).agg(F.sum("jobs")).first()[0]
    assert by_department == by_province


def test_shares_are_fractions(model):
    shares = reports.female_share(model)
    assert shares.where((F.col("share") < 0) | (F.col("share") > 1) | F.col("share").isNull()).count() == 0
    assert shares.where(F.col("female_jobs") > F.col("jobs")).count() == 0


def test_outliers_match_their_box_counts(model):
    per_province = {r.province: r.outliers for r in reports.school_distribution(model).collect()}
    listed = reports.school_count_outliers(model).groupBy("province").count().collect()
    assert {r.province: r["count"] for r in listed} == {p: n for p, n in per_province.items() if n}


def test_positions_are_a_ranking(model):
    positions = sorted(r.position for r in reports.provinces_by_median(model).collect())
    assert positions == list(range(1, len(positions) + 1))


def test_extremes_are_the_ends_of_the_share_order(model):
    shares = sorted(
        (tuple(r) for r in reports.female_share(model).collect()),
        key=lambda r: (-r[4], r[0], (r[1] is None, r[1] or "")),
    )
    got = reports.female_share_extremes(model).collect()
    assert sorted(tuple(r)[:5] for r in got if r.side == "top") == sorted(shares[:5])
    assert sorted(tuple(r)[:5] for r in got if r.side == "bottom") == sorted(shares[-5:])


def test_suite_returns_every_report_unchanged(spark, model):
    combined = suite.report_suite(model).collect()
    for name, report in suite.REPORTS:
        expected = report(model)
        mine = [json.loads(r.row) for r in combined if r.report == name]
        rows = [tuple(d.get(c) for c in expected.columns) for d in mine]
        assert norm_rows(rows) == norm_rows(expected.collect()), name
