"""The yearly editions of the school registry: what became of each school, and where it is.

A school that names no known department may still have its locality's code.
The other schools of that locality vote for the departments they name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regiostat.config import ModelConfig
from regiostat.functions.text import is_blank, plain_name
from regiostat.operators.filters import recode
from regiostat.operators.joins import broadcast_if_small
from regiostat.operators.keys import orphan_rows
from regiostat.session import materialize

STATE_NAMES = ("name", "sector", "province", "department", "setting", "locality_code")
#: What is shown of a school that closed.
CLOSED_NAMES = ("name", "province", "sector", "department")


def named_departments(editions: DataFrame, catalogue: DataFrame, config: ModelConfig = ModelConfig()) -> DataFrame:
    """The departments that each school names in each locality: ``school_id, locality_code, department_id``.

    Names are compared in plain form. A school and locality without any known
    name has one row with a NULL department. Repeated rows and further
    editions add nothing.
    """

    def place(province: str):
        return recode(plain_name(province), config.province_aliases)

    entries = catalogue.select("department_id", place("province").alias("_province"), plain_name("department").alias("_department")).distinct()
    listed = editions.select("school_id", "locality_code", place("province").alias("_province"), plain_name("department").alias("_department")).distinct()
    joined = listed.join(broadcast_if_small(materialize(entries, "entries")), ["_province", "_department"], "left")
    found = joined.select("school_id", "locality_code", "department_id").distinct()
    some = F.max("department_id").over(Window.partitionBy("school_id", "locality_code"))  # a row per department a school ever named
    return found.withColumn("_some", some).where("department_id IS NOT NULL OR _some IS NULL").drop("_some")


def locality_votes(named: DataFrame) -> DataFrame:
    """Votes per locality and department, one for each school that names it there; localities without a code have none."""
    voting = named.where(F.col("department_id").isNotNull() & ~is_blank("locality_code"))
    return voting.groupBy("locality_code", "department_id").agg(F.count(F.lit(1)).alias("votes"))


def department_by_locality(editions: DataFrame, catalogue: DataFrame, config: ModelConfig = ModelConfig()) -> DataFrame:
    """The department of schools that name none, by the votes of the other schools of their locality.

    One row per school, locality and winner, ties included: ``votes`` for it
    and ``voters``, the schools that voted there. Without votes there is one row
    with a NULL department.
    """
    named = materialize(named_departments(editions, catalogue, config), "named")
    votes = materialize(locality_votes(named), "votes")
    voters = named.where(F.col("department_id").isNotNull()).select("school_id", "locality_code").distinct().groupBy("locality_code").agg(F.count(F.lit(1)).alias("voters"))
    most = F.max("votes").over(Window.partitionBy("locality_code"))  # a row per department named in the locality
    winners = votes.withColumn("_most", most).where("votes = _most").drop("_most").join(voters, "locality_code")
    lost = named.where(F.col("department_id").isNull()).select("school_id", "locality_code")
    found = lost.join(broadcast_if_small(materialize(winners, "votes")), "locality_code", "left")
    return found.select("school_id", "locality_code", "department_id", *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("votes", "voters")])


def locality_vote_accuracy(editions: DataFrame, catalogue: DataFrame, config: ModelConfig = ModelConfig()) -> DataFrame:
    """How often the locality's vote would find the department of schools that name exactly one.

    Each school's own vote is left out. That changes the count of its own
    department only, so all schools of one locality and department fare
    alike: they are counted, and the vote is judged once. ``accuracy`` leaves
    out localities without other votes.
    """
    named = materialize(named_departments(editions, catalogue, config), "named")
    votes = locality_votes(named)
    ranked = Window.partitionBy("locality_code").orderBy(F.col("votes").desc(), "department_id")  # a row per department
    whole = Window.partitionBy("locality_code")
    first, second = (F.max(F.when(F.col("_place") == place, F.col("votes"))).over(whole) for place in (1, 2))
    others = F.coalesce(F.when(F.col("_place") == 1, second).otherwise(first), F.lit(0))
    left = votes.withColumn("_place", F.row_number().over(ranked)).withColumn("_others", others).withColumn("_own", F.col("votes") - 1)
    own, rest = F.col("_own"), F.col("_others")
    outcome = F.when((own == 0) & (rest == 0), "silent").when(own > rest, "right").when(own == rest, "tied").otherwise("wrong")

    pair = Window.partitionBy("school_id", "locality_code")
    single = named.where(F.col("department_id").isNotNull() & ~is_blank("locality_code")).withColumn("_named", F.count(F.lit(1)).over(pair)).where("_named = 1")
    tested = single.groupBy("locality_code", "department_id").agg(F.count(F.lit(1)).alias("tested"))
    judged = tested.join(left.select("locality_code", "department_id", outcome.alias("outcome")), ["locality_code", "department_id"])
    counts = [F.coalesce(F.sum(F.when(F.col("outcome") == name, F.col("tested"))), F.lit(0)).alias(name) for name in ("right", "tied", "wrong", "silent")]
    per_department = judged.groupBy("department_id").agg(F.sum("tested").alias("tested"), *counts)
    provinces = catalogue.select("department_id", "province_id").distinct()
    names = ("tested", "right", "tied", "wrong", "silent")
    out = per_department.join(provinces, "department_id").groupBy("province_id").agg(*[F.sum(name).alias(name) for name in names])
    return out.withColumn("accuracy", F.try_divide(F.col("right").cast("double"), F.col("tested") - F.col("silent")))


def school_history(editions: DataFrame) -> DataFrame:
    """What each school was, from which edition to which.

    One row per school, state and unbroken run of editions. The state is the
    names in plain form and the levels in order, so spelling alone changes
    nothing. A year that no school has an edition for breaks no run.
    """
    states = [F.when(plain_name(name) != "", plain_name(name)).alias(name) for name in STATE_NAMES]
    levels = F.array_sort(F.array_distinct(F.filter("levels", lambda level: level.isNotNull())))
    listed = editions.select("edition", "school_id", *states, F.when(F.size(levels) > 0, levels).alias("levels")).distinct()
    years = editions.select("edition").distinct().withColumn("_year", F.row_number().over(Window.orderBy("edition")))  # a row per edition
    newest = F.max("_year").over(Window.partitionBy())
    numbered = listed.join(F.broadcast(years.withColumn("_newest", newest == F.col("_year"))), "edition")
    state = ["school_id", *STATE_NAMES, "levels"]
    run = F.col("_year") - F.row_number().over(Window.partitionBy(*state).orderBy("edition"))  # a row per edition
    runs = numbered.withColumn("_run", run).groupBy(*state, "_run")
    return runs.agg(F.min("edition").alias("first_edition"), F.max("edition").alias("last_edition"), F.max("_newest").alias("current")).drop("_run")


def closed_schools(editions: DataFrame) -> DataFrame:
    """Schools that earlier editions list and the newest one does not, as they were last listed.

    Of several rows in a school's last edition, the one whose names come last
    in order is shown. ``editions`` counts the years with the school.
    """
    newest = editions.agg(F.max("edition")).first()[0]
    current = F.coalesce(F.col("edition") == newest, F.lit(False))
    gone = orphan_rows(editions.where(~current).select("school_id", "edition", *CLOSED_NAMES), editions.where(current), "school_id")
    last = F.max(F.struct("edition", *CLOSED_NAMES)).alias("last")
    found = gone.groupBy("school_id").agg(last, F.min("edition").alias("first_edition"), F.count_distinct("edition").alias("editions"))
    return found.select("school_id", *[f"last.{name}" for name in CLOSED_NAMES], "first_edition", F.col("last.edition").alias("last_edition"), "editions")
