"""Window computations: ties, carried headers, sentinels and ranks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regiostat.operators.ranges import running_totals


def _running(partition: Sequence[str], order: Sequence[str]):
    return Window.partitionBy(*partition).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def argmax_with_ties(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Every row that attains its group's maximum ``value``; NULL values never lead.

    Ties all survive, so identical rows can appear. ``rank() == 1`` is planned
    as a per-partition group limit, which discards losing rows before the sort.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(value).desc())
    return (
        df.where(F.col(value).isNotNull())
        .withColumn("_rank", F.rank().over(w))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def rank_groups(df: DataFrame, key: str, statistic: str, alias: str = "position") -> DataFrame:
    """1-based position of each category by ``statistic`` ascending, NULLs last, ties broken by ``key``.

    ``df`` has a row per category. Positions come from running counts over
    ranges of the order, so there may be any number of categories.
    """
    order = [F.col(statistic).asc_nulls_last(), F.col(key).asc_nulls_last()]
    ranked = running_totals(df.withColumn("_one", F.lit(1).cast("long")), [], order, ["_one"])
    return ranked.withColumn(alias, F.col("_one_upto").cast("long")).select(*df.columns, alias)
