"""The shape of the physical plans: no Python in the hot path, no Cartesian products, pushdown."""

import os

import pytest

from regiostat.plans import queries

REPORTS = (
    "education_coverage",
    "coverage_by_band",
    "jobs_by_department",
    "department_profile",
    "leading_activity",
    "jobs_by_province",
    "schools_by_department",
    "provinces_by_median",
    "school_distribution",
    "rates_per_thousand",
    "female_share",
    "female_share_extremes",
    "female_share_mean",
    "school_level_build",
    "school_location_build",
    "census_flatten",
    "registry_parse",
    "school_unresolved",
)


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_and_no_cartesian_product(spark, root, name):
    plan = plan_text(getattr(queries, name)(spark, root))
    for operator in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert operator not in plan


def test_year_filter_and_columns_reach_the_scan(spark, root):
    df = queries.employment_year(spark, root)
    plan = plan_text(df)
    assert "PushedFilters: [IsNotNull(year), EqualTo(year,2022)]" in plan
    scan = plan[plan.index("FileScan parquet") :]
    assert "province" not in scan.split("ReadSchema:")[1].split("\n")[0]


def test_flags_are_unpivoted_in_one_scan(spark, root):
    assert plan_text(queries.school_level_build(spark, root)).count("FileScan parquet") == 1


def test_registry_is_matched_without_shuffling_it(spark, root):
    df = queries.school_location_build(spark, root)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in final
    exchanges = [line for line in final.splitlines() if "Exchange hashpartitioning" in line]
    assert not any("_key" in line or "school_id" in line for line in exchanges)
