"""Running sums over a whole sorted table, without one task that sees all of it.

The rows are dealt out by ranges of their order. Each range is summed up on
its own, and the sums of the ranges before it, a table with a row per range,
are added.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regiostat.operators.joins import broadcast_if_small
from regiostat.session import materialize


def running_totals(df: DataFrame, keys: Sequence[str], order: Sequence[Column], weights: Sequence[str]) -> DataFrame:
    """Adds to each row the sums of its group up to it, ``<weight>_upto``, and over all of it, ``<weight>_all``.

    ``order`` must tell the rows of a group apart; count equal rows first. A
    group may be as large as the table. The weights must not be NULL.
    """
    dealt = materialize(df.repartitionByRange(*keys, *order).withColumn("_range", F.spark_partition_id()), "ranges")
    place = F.struct(*keys, "_range")
    group = Window.partitionBy(*keys)
    before = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sums = dealt.groupBy(*keys, "_range").agg(*[F.sum(w).alias(w) for w in weights])
    added = [F.coalesce(F.sum(w).over(before), F.lit(0)).alias(f"_{w}_before") for w in weights]
    ranges = sums.select(place.alias("_place"), *added, *[F.sum(w).over(group).alias(f"{w}_all") for w in weights])
    within = Window.partitionBy(*keys, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = dealt.select(*df.columns, place.alias("_own"), *[F.sum(w).over(within).alias(f"_{w}_within") for w in weights])
    # without keys there is a row per range, at most as many as shuffle partitions
    ranges = broadcast_if_small(materialize(ranges, "ranges")) if keys else F.broadcast(ranges)
    joined = running.join(ranges, F.col("_own") == F.col("_place"))
    return joined.select(*df.columns, *[(F.col(f"_{w}_before") + F.col(f"_{w}_within")).alias(f"{w}_upto") for w in weights], *[f"{w}_all" for w in weights])


def weighted_quantiles(df: DataFrame, keys: Sequence[str], value: str, weight: str, shares: Mapping[str, tuple[int, int]]) -> DataFrame:
    """Per group, the smallest value up to which its rows hold a share of the group's weight.

    ``shares`` names each share as a fraction, such as ``{"median": (1, 2)}``.
    The results are values that occur. Weights are whole numbers above 0.
    """
    counted = df.groupBy(*keys, value).agg(F.sum(weight).alias("_weight"))
    summed = running_totals(counted, keys, [F.col(value).asc()], ["_weight"])
    reached = {name: F.col("_weight_upto") * of >= F.col("_weight_all") * part for name, (part, of) in shares.items()}
    return summed.groupBy(*keys).agg(*[F.min(F.when(enough, F.col(value))).alias(name) for name, enough in reached.items()])
