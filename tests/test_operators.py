"""Operators against brute-force Python versions on small rows built by the tests."""

import statistics

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from regiostat.functions import fold_name
from regiostat.operators import keys
from regiostat.operators import (
    above_group_average,
    argmax_with_ties,
    bottom_k,
    box_outliers,
    box_stats,
    duplicate_keys,
    fill_from_overrides,
    group_median,
    join_aggregates,
    join_normalized,
    orphan_keys,
    orphan_rows,
    project_rename,
    rank_groups,
    recode,
    top_k,
    unpivot_flags,
    unpivot_pairs,
)


def test_box_stats_golden(spark):
    df = spark.createDataFrame([("a", v) for v in [1, 2, 3, 4, 5, 40]], "g string, v bigint")
    [row] = box_stats(df, ["g"], "v").collect()
    assert (row.n, row.q1, row.median, row.q3) == (6, 2.25, 3.5, 4.75)
    assert (row.whisker_low, row.whisker_high, row.outliers) == (1.0, 5.0, 1)
    assert [r.v for r in box_outliers(df, ["g"], "v").collect()] == [40]


def brute_box(values):
    xs = sorted(values)
    q1, med, q3 = (float(np.quantile(xs, p)) for p in (0.25, 0.5, 0.75))
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    wl = min(min(x for x in xs if x >= lo), q1)
    wh = max(max(x for x in xs if x <= hi), q3)
    return len(xs), q1, med, q3, float(wl), float(wh), sum(1 for x in xs if x < wl or x > wh)


@settings(max_examples=8, deadline=None)
@given(st.dictionaries(st.sampled_from("abcd"), st.lists(st.integers(0, 60), min_size=1, max_size=12), min_size=1))
def test_box_stats_match_brute_force(spark, groups):
    rows = [(g, v) for g, vs in groups.items() for v in vs]
    df = spark.createDataFrame(rows, "g string, v bigint").repartition(3)
    got = {r.g: tuple(r)[1:] for r in box_stats(df, ["g"], "v").collect()}
    assert got.keys() == groups.keys()
    for g, vs in groups.items():
        assert got[g] == pytest.approx(brute_box(vs))
    outliers = sorted((r.g, r.v) for r in box_outliers(df, ["g"], "v").collect())
    expected = []
    for g, vs in groups.items():
        _, _, _, _, wl, wh, _ = brute_box(vs)
        expected += [(g, v) for v in vs if v < wl or v > wh]
    assert outliers == sorted(expected)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from("xyz"), st.sampled_from([1, 2, 3]), st.one_of(st.none(), st.integers(0, 5))), min_size=1, max_size=25))
def test_argmax_keeps_all_ties(spark, rows):
    df = spark.createDataFrame(rows, "k string, code bigint, v bigint")
    got = sorted(map(tuple, argmax_with_ties(df, ["k"], "v").collect()), key=repr)
    expected = []
    for k in {r[0] for r in rows}:
        values = [r[2] for r in rows if r[0] == k and r[2] is not None]
        if values:
            expected += [r for r in rows if r[0] == k and r[2] == max(values)]
    assert got == sorted(expected, key=repr)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from([1, 2]), st.integers(0, 99), st.one_of(st.none(), st.integers(0, 50))), min_size=1, max_size=15, unique_by=lambda r: r[1]))
def test_above_group_average_counts_every_member(spark, rows):
    df = spark.createDataFrame(rows, "g bigint, m bigint, v bigint")
    got = sorted(r.m for r in above_group_average(df, ["g"], "v").collect())
    expected = []
    for g in {r[0] for r in rows}:
        members = [r for r in rows if r[0] == g]
        values = [r[2] for r in members if r[2] is not None]
        if not values:
            continue
        average = sum(values) / len(members)
        expected += [r[1] for r in members if r[2] is not None and r[2] > average]
    assert got == sorted(expected)


def test_rank_groups_breaks_ties_by_key(spark):
    df = spark.createDataFrame([("b", 1.0), ("a", 1.0), ("c", 0.5)], "k string, s double")
    assert [(r.k, r.position) for r in rank_groups(df, "k", "s").orderBy("position").collect()] == [("c", 1), ("a", 2), ("b", 3)]


def test_top_and_bottom_overlap_when_few_rows(spark):
    df = spark.createDataFrame([(1, 0.5), (2, 0.9), (3, 0.1)], "id bigint, s double")
    order = [("s", "desc"), ("id", "asc")]
    assert [r.id for r in top_k(df, order, 2).collect()] == [2, 1]
    assert sorted(r.id for r in bottom_k(df, order, 2).collect()) == [1, 3]
    assert sorted(r.id for r in bottom_k(df, order, 5).collect()) == [1, 2, 3]


def test_reshaping(spark):
    wide = spark.createDataFrame(
        [("s1", "1", " ", "0"), ("s1", None, "X", " "), ("s2", "", "\t", None)], "id string, a string, b string, c string"
    )
    pairs = sorted(map(tuple, unpivot_flags(wide, "id", [("a", 1), ("b", 2), ("c", 3)]).collect()))
    assert pairs == [("s1", 1), ("s1", 2), ("s1", 3), ("s2", 2)]
    long = unpivot_pairs(spark.createDataFrame([("k", 1, 2, 3, 4)], "k string, x1 bigint, y1 bigint, x2 bigint, y2 bigint"), ["k"], [("one", "x1", "y1"), ("two", "x2", "y2")])
    assert sorted(map(tuple, long.collect())) == [("k", "one", 1, 2), ("k", "two", 3, 4)]


def test_recode_and_overrides(spark):
    df = spark.createDataFrame([(86999, "A", None), (5, "B", None), (None, "C", 7)], "id bigint, name string, got bigint")
    out = df.select(recode("id", [(86999, 86001)]).alias("id"), fill_from_overrides(F.col("got"), F.col("name"), [("A", 1), ("B", 2)]).alias("o"))
    assert [tuple(r) for r in out.collect()] == [(86001, 1), (5, 2), (None, 7)]


def test_key_checks(spark):
    child = spark.createDataFrame([(1,), (1,), (2,), (None,)], "k bigint")
    parent = spark.createDataFrame([(1,), (3,)], "k bigint")
    assert sorted(map(tuple, duplicate_keys(child, ["k"]).collect())) == [(1, 2)]
    assert sorted(map(tuple, orphan_keys(child, parent, "k").collect()), key=repr) == sorted([(2,), (None,)], key=repr)


def test_group_median_ignores_missing_values(spark):
    df = spark.createDataFrame([("a", 5), ("a", 5), ("a", 7), ("b", None)], "g string, v bigint")
    assert {r.g: r.median for r in group_median(df, ["g"], "v").collect()} == {"a": statistics.median([5, 5, 7]), "b": None}


def test_project_rename_takes_names_with_dots_and_spaces(spark):
    df = spark.createDataFrame([(2022, " a")], "`año.x` bigint, `Nombre del sitio` string")
    assert project_rename(df, [("año.x", "year"), ("Nombre del sitio", "name")]).columns == ["year", "name"]


def test_joins_by_aggregates_and_folded_names(spark):
    facts = spark.createDataFrame([(1, 10), (1, 5), (2, 7), (9, 1)], "k bigint, v bigint")
    spine = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "k bigint, name string")
    totals = join_aggregates(spine, "k", [(facts, lambda f: f.groupBy("k").agg(F.sum("v").alias("v")))])
    assert sorted(map(tuple, totals.collect())) == [(1, "a", 15), (2, "b", 7), (3, "c", None)]
    raw = spark.createDataFrame([("Güemes", "Río"), ("GÜEMES", "Río")], "department string, province string")
    lookup = spark.createDataFrame([("GUEMES", "RIO", 7)], "department string, province string, id bigint")
    matched = join_normalized(raw, lookup, [(fold_name("department"), "department"), (fold_name("province"), "province")])
    assert sorted((r.department, r.id) for r in matched.collect()) == [("GÜEMES", None), ("Güemes", 7)]


@pytest.mark.parametrize("words", [1, 1 << 21])
def test_orphans_by_filter_equal_a_plain_anti_join(spark, monkeypatch, words):
    monkeypatch.setattr(keys, "MAX_FILTER_WORDS", words)
    child = spark.range(3000).selectExpr("IF(id % 100 = 7, NULL, id % 1500) AS k", "id AS _row").repartition(5)
    parent = spark.range(0, 3000, 2).selectExpr("CAST(IF(id % 50 = 0, NULL, id) AS int) AS k", "id AS other")
    expected = sorted(map(tuple, orphan_keys(child, parent, "k").collect()), key=repr)
    assert sorted(map(tuple, orphan_rows(child, parent, "k").collect()), key=repr) == expected and len(expected) > 1500
    assert orphan_rows(child, parent.where("false"), "k").count() == 3000
    assert orphan_rows(child.where("false"), parent, "k").count() == 0
