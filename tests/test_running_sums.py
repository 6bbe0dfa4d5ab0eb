"""Running sums, quantiles, ranks and similar names against plain Python, and the reports built on them."""

import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from regiostat.operators.aggregates import group_median
from regiostat.operators.ranges import running_totals, weighted_quantiles
from regiostat.operators.similar_names import closest_names
from regiostat.operators.windows import rank_groups
from regiostat.plans.industries import economic_complexity


def test_running_totals_of_one_large_and_many_small_groups(spark):
    rng = random.Random(4)
    rows = [(None if i % 3 == 0 else i % 7, i, rng.randint(0, 9)) for i in range(2000)]
    df = spark.createDataFrame(rows, "g long, at long, n long").repartition(5)
    for keys in ([], ["g"]):
        sums, expected = defaultdict(int), {}
        for g, at, n in sorted(rows, key=lambda row: -row[1]):
            sums[g if keys else 0] += n
            expected[at] = sums[g if keys else 0]
        got = running_totals(df, keys, [F.col("at").desc()], ["n"]).collect()
        assert {r["at"]: r.n_upto for r in got} == expected
        assert all(r.n_all == sums[r.g if keys else 0] for r in got)


def test_quantiles_and_medians_of_values_that_repeat(spark):
    rng = random.Random(5)
    rows = [(i % 4 % 3, rng.choice([1.5, 2.0, 2.5, 7.0]), rng.randint(1, 5)) for i in range(300)] + [(5, 3.0, 1)]
    df = spark.createDataFrame(rows, "g long, v double, n long")
    got = {r.g: (r.q1, r.half) for r in weighted_quantiles(df, ["g"], "v", "n", {"q1": (1, 4), "half": (1, 2)}).collect()}
    medians = {r.g: r.median for r in group_median(df, ["g"], "v").collect()}
    for g in (0, 1, 2, 5):
        each = sorted(v for own, v, n in rows if own == g for _ in range(n))
        assert got[g] == (each[-(-len(each) // 4) - 1], each[-(-len(each) // 2) - 1])
        assert medians[g] == statistics.median(v for own, v, _ in rows if own == g)


def test_ranks_equal_those_of_a_plain_sort(spark):
    rng = random.Random(6)
    rows = [(f"k{i}", rng.choice([None, 1, 2, 3, rng.randint(4, 999)])) for i in range(1500)]
    got = rank_groups(spark.createDataFrame(rows, "k string, s long").repartition(7), "k", "s").orderBy("position").collect()
    assert [(r.k, r.s) for r in got] == sorted(rows, key=lambda row: (row[1] is None, row[1] or 0, row[0]))
    assert [r.position for r in got] == list(range(1, len(rows) + 1))


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_closest_names_match_a_comparison_of_all(spark):
    rng = random.Random(7)
    names = [(g, "".join(rng.choices("abñ ", k=rng.choice([1, 2, 5, 8])))) for g in "xy" for _ in range(60)] + [("x", "long" * 20)]
    asked = [(g, "".join(c for c in name if rng.random() > 0.2) + rng.choice(["", "b"]) or "a") for g, name in names] + [("z", "a"), ("x", "c" * 12), ("x", "lon" + "long" * 900)]
    expected = set()
    for g, name in set(asked):
        near = {match: edits(name, match) for own, match in names if own == g}
        expected |= {(g, name, match, n) for match, n in near.items() if n == min(near.values())}
    got = closest_names(spark.createDataFrame(asked, "g string, n string"), spark.createDataFrame(names, "g string, n string"), "g", "n")
    assert Counter(map(tuple, got.collect())) == Counter(expected)


@pytest.mark.parametrize("factor", [1, 1000])
def test_complexity_scores_follow_each_other(spark, factor):
    rng = random.Random(8)
    facts = Counter()
    for _ in range(400):
        facts[rng.randint(1, 9), min(rng.randint(10, 24), rng.randint(10, 24))] += rng.randint(0, 30)
    of_d, of_a, total = Counter(), Counter(), sum(facts.values())
    for (d, a), n in facts.items():
        of_d[d] += n
        of_a[a] += n
    links = [(d, a) for (d, a), n in facts.items() if n > 0 and n * total >= of_d[d] * of_a[a]]
    strong, rare = {d: 1.0 for d, _ in links}, {a: 1.0 for _, a in links}
    for _ in range(20):
        new = {d: sum(rare[a] for own, a in links if own == d) for d in strong}
        rare = {a: 1 / sum(1 / strong[d] for d, own in links if own == a) for a in rare}
        strong = {d: score / statistics.fmean(new.values()) for d, score in new.items()}
        rare = {a: score / statistics.fmean(rare.values()) for a, score in rare.items()}
    df = spark.createDataFrame([(d, a, n * factor) for (d, a), n in facts.items()] + [(1, 10, None), (77, 10, 0)], "department_id long, activity_code long, jobs long")
    got = {(r.kind, r.id): (r.links, r.score) for r in economic_complexity(df).collect()}
    expected = {("department", d): (sum(own == d for own, _ in links), score) for d, score in strong.items()}
    expected |= {("activity", a): (sum(own == a for _, own in links), score) for a, score in rare.items()}
    assert got.keys() == expected.keys()
    assert all(got[key][0] == n and got[key][1] == pytest.approx(score, rel=1e-9) for key, (n, score) in expected.items())
