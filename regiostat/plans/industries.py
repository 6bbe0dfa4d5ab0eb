"""What the employment facts say about local industries: pairs of a department and an activity.

The facts are reduced to one row per pair first. Names and catalogues play no
part, so ids that no catalogue lists are counted too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regiostat.config import ModelConfig
from regiostat.functions.numeric import scaled_ratio
from regiostat.operators.joins import broadcast_if_small
from regiostat.operators.ranges import running_totals, weighted_quantiles
from regiostat.session import materialize

COMPLEXITY_ROUNDS = 20
#: Rounds between two written tables, so that a lost executor costs a few rounds only.
WRITTEN_EVERY = 5


def industry_jobs(employment: DataFrame) -> DataFrame:
    """Jobs per department and activity, where there are any."""
    pairs = employment.where(F.col("jobs").isNotNull()).groupBy("department_id", "activity_code").agg(F.sum("jobs").alias("jobs"))
    return pairs.where(F.col("jobs") > 0)


def jobs_concentration(employment: DataFrame) -> DataFrame:
    """All local industries ranked by jobs, and the share of all jobs that those down to each one hold.

    Industries with equal jobs share their position and share. They are
    counted per number of jobs first, and these numbers are ranked in ranges,
    so no task sees all industries.
    """
    pairs = materialize(industry_jobs(employment), "industries")
    sizes = pairs.groupBy(F.col("jobs").alias("_jobs")).agg(F.count(F.lit(1)).alias("_pairs"), F.sum("jobs").alias("_held"))
    ranked = running_totals(sizes, [], [F.col("_jobs").desc()], ["_pairs", "_held"])
    places = ranked.select(
        "_jobs",
        (F.col("_pairs_upto") - F.col("_pairs") + 1).cast("long").alias("position"),
        scaled_ratio("_held_upto", "_held_all").alias("top_share"),
    )
    joined = pairs.join(broadcast_if_small(materialize(places, "places")), F.col("jobs") == F.col("_jobs"))
    return joined.select("department_id", "activity_code", "jobs", "position", "top_share")


def workplace_sizes(employment: DataFrame) -> DataFrame:
    """Quartiles of jobs per workplace in each activity; every workplace counts once.

    A row of the facts stands for as many workplaces of its mean size as it
    has. Quartiles are sizes that occur, never interpolated.
    """
    known = employment.where(F.col("jobs").isNotNull() & (F.col("workplaces") > 0))
    sized = known.select("activity_code", "jobs", "workplaces", scaled_ratio("jobs", "workplaces").alias("size"))
    reduced = materialize(sized.groupBy("activity_code", "size").agg(F.sum("jobs").alias("jobs"), F.sum("workplaces").alias("workplaces")), "sizes")
    totals = reduced.groupBy("activity_code").agg(F.sum("workplaces").alias("workplaces"), scaled_ratio(F.sum("jobs"), F.sum("workplaces")).alias("mean"))
    quartiles = weighted_quantiles(reduced, ["activity_code"], "size", "workplaces", {"q1": (1, 4), "median": (1, 2), "q3": (3, 4)})
    return totals.join(quartiles, "activity_code").select("activity_code", "workplaces", "mean", "q1", "median", "q3")


def shift_share(employment_raw: DataFrame, config: ModelConfig = ModelConfig()) -> DataFrame:
    """Each department's change in jobs since the first year, taken apart.

    ``national_effect`` is the change at the growth of all jobs,
    ``activity_effect`` what its activities grew more or less than that
    nationwide, and ``local_effect`` the rest. They are NULL if there were no
    jobs at all in the first year.
    """
    first = employment_raw.agg(F.min("year")).first()[0]
    known = employment_raw.where(F.col("jobs").isNotNull() & F.col("year").isin(config.year, first if first is not None else config.year))
    jobs_of = [F.coalesce(F.sum(F.when(F.col("year") == year, F.col("jobs"))), F.lit(0)).alias(name) for name, year in (("base_jobs", first), ("jobs", config.year))]
    pairs = materialize(known.groupBy("department_id", "activity_code").agg(*jobs_of), "industries")
    everything = pairs.agg(F.sum("base_jobs"), F.sum("jobs")).first()
    growth = everything[1] / everything[0] - 1 if everything[0] else None

    national = Window.partitionBy("activity_code")  # a row per department
    own_growth = F.try_divide(F.sum("jobs").over(national).cast("double"), F.sum("base_jobs").over(national)) - 1
    effect = F.coalesce(F.col("base_jobs") * (own_growth - F.lit(growth).cast("double")), F.lit(0.0))
    totals = pairs.withColumn("effect", effect).groupBy("department_id").agg(*[F.sum(name).alias(name) for name in ("base_jobs", "jobs", "effect")])
    change = F.col("jobs") - F.col("base_jobs")
    parts = totals.select(
        "department_id",
        "base_jobs",
        "jobs",
        change.alias("change"),
        (F.col("base_jobs") * F.lit(growth).cast("double")).alias("national_effect"),
        F.when(F.lit(growth is not None), F.col("effect")).alias("activity_effect"),
    )
    return parts.withColumn("local_effect", F.col("change") - F.col("national_effect") - F.col("activity_effect"))


def specialised_industries(employment: DataFrame) -> DataFrame:
    """The industries with at least the share of their department's jobs that the activity has of all jobs.

    The shares are compared by products of whole numbers, so no rounding decides.
    """
    pairs = materialize(industry_jobs(employment), "industries")
    total = pairs.agg(F.sum("jobs")).first()[0] or 0
    of_department, of_activity = (F.sum("jobs").over(Window.partitionBy(key)) for key in ("department_id", "activity_code"))

    def exact(number):
        return number.cast("decimal(19,0)")

    own, expected = exact(F.col("jobs")) * exact(F.lit(total)), exact(of_department) * exact(of_activity)
    return pairs.select("department_id", "activity_code", (own >= expected).alias("_special")).where("_special").drop("_special")


def economic_complexity(employment: DataFrame, rounds: int = COMPLEXITY_ROUNDS) -> DataFrame:
    """Scores of departments and activities that follow from each other.

    A department scores the sum of the activities it is specialised in. An
    activity scores little as soon as one weak department has it: 1 divided by
    the sum of 1 / score over its departments. All start at 1, and each round
    uses the scores of the round before. The scores of either kind are
    divided by their mean; a common factor passes through each round
    unchanged, so that is done once, at the end.
    """
    links = specialised_industries(employment).withColumns({"department": F.lit(1.0), "activity": F.lit(1.0)})
    by_department, by_activity = Window.partitionBy("department_id"), Window.partitionBy("activity_code")
    for done in range(rounds):
        if done % WRITTEN_EVERY == 0:
            links = materialize(links, "scores")
        links = links.withColumns({"department": F.sum("activity").over(by_department), "activity": 1 / F.sum(1 / F.col("department")).over(by_activity)})
    links = materialize(links, "scores")
    kinds = []
    for kind, key in (("department", "department_id"), ("activity", "activity_code")):
        scored = links.groupBy(F.col(key).alias("id")).agg(F.count(F.lit(1)).alias("links"), F.first(kind).alias("_score"))
        mean = scored.agg(F.avg("_score")).first()[0]
        kinds.append(scored.select(F.lit(kind).alias("kind"), "id", "links", (F.col("_score") / F.lit(mean).cast("double")).alias("score")))
    return kinds[0].unionByName(kinds[1])
