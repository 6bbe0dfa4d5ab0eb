"""Grouped aggregates.

Everything here is a hash aggregate that Spark splits into a partial
(map-side) and a final step, so a key that holds a large share of the rows is
reduced inside each input task before anything is shuffled. Exact quantiles
are found by running counts over a group's different values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regiostat.functions.numeric import scaled_ratio


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def band_sum(col: Column | str, value: Column | str, lo, hi) -> Column:
    """Sum of ``value`` where ``lo <= col <= hi`` and of 0 elsewhere.

    NULL values add nothing, so the sum is NULL only if all rows of a group
    lie in the band with NULL.
    """
    return sum_where(value, _c(col).between(lo, hi))


def sum_where(value: Column | str, cond: Column) -> Column:
    """Conditional sum that keeps non-matching groups: non-matching rows add 0."""
    return F.sum(F.when(cond, _c(value)).otherwise(F.lit(0)))


def global_mean(df: DataFrame, value: str, alias: str = "mean") -> DataFrame:
    """One row: the unweighted mean of ``value``; NULL for no rows."""
    return df.agg(F.avg(value).cast("double").alias(alias))


def above_group_average(df: DataFrame, group: Sequence[str], value: str, total: str | None = None) -> DataFrame:
    """Keeps members whose ``value`` is strictly above the group total divided by the member count.

    Every row of ``df`` is a member and counts in the denominator, including
    members whose value is NULL (they never pass themselves). The group total
    is the sum of the members' values, or the column ``total`` where rows
    repeat a value that counts once. The division is true division.
    """
    w = Window.partitionBy(*group)
    return (
        df.withColumn("_group_total", F.col(total) if total else F.sum(value).over(w))
        .withColumn("_group_members", F.count(F.lit(1)).over(w))
        .where(F.col(value) > F.try_divide(F.col("_group_total").cast("double"), F.col("_group_members")))
        .drop("_group_total", "_group_members")
    )


def _counted(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Each different value of a group with its rows ``_n``, those up to it ``_upto`` and all of the group ``_all``.

    A group's rows are reduced to its different values within the input tasks.
    What is left is sorted and summed up by a window, which can spill, so no
    group has to fit into memory.
    """
    counted = df.groupBy(*keys, F.col(value).cast("double").alias("_value")).agg(F.count(value).alias("_n"))
    group = Window.partitionBy(*keys)
    upto = F.sum("_n").over(group.orderBy("_value").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return counted.withColumn("_upto", upto).withColumn("_all", F.sum("_n").over(group))


def _with_quantile(counted: DataFrame, keys: Sequence[str], share: float, name: str) -> DataFrame:
    """Adds the value at position ``share * (n - 1)`` of each group's sorted values, linearly interpolated."""
    position = F.lit(share) * (F.col("_all") - 1)
    part, group = position - F.floor(position), Window.partitionBy(*keys)
    below, above = (F.min(F.when(F.col("_upto") > place, F.col("_value"))).over(group) for place in (F.floor(position), F.ceil(position)))
    return counted.withColumn(name, F.when(part == 0, below).otherwise((1 - part) * below + part * above))


def group_median(df: DataFrame, keys: Sequence[str], value: str, alias: str = "median") -> DataFrame:
    """Exact median per group, the mean of the middle pair for an even count; NULL without values."""
    return _with_quantile(_counted(df, keys, value), keys, 0.5, "_median").groupBy(*keys).agg(F.first("_median").alias(alias))


BOX_COLUMNS = ("n", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers")


def _with_fences(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """The different values of each group with the quartiles and whiskers of the group."""
    group = Window.partitionBy(*keys)
    out, v = _counted(df.where(F.col(value).isNotNull()), keys, value), F.col("_value")
    for name, share in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
        out = _with_quantile(out, keys, share, name)
    reach = F.lit(1.5) * (F.col("q3") - F.col("q1"))
    lowest = F.min(F.when(v >= F.col("q1") - reach, v)).over(group)
    highest = F.max(F.when(v <= F.col("q3") + reach, v)).over(group)
    return out.withColumn("whisker_low", F.least(lowest, "q1")).withColumn("whisker_high", F.greatest(highest, "q3"))


def _outside() -> Column:
    return (F.col("_value") < F.col("whisker_low")) | (F.col("_value") > F.col("whisker_high"))


def box_stats(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Box-plot statistics of ``value`` per group.

    Quartiles are linearly interpolated at position p * (n - 1); the fences lie
    1.5 interquartile ranges beyond them; each whisker is the furthest value
    inside its fence, but never inside the box; outliers lie beyond the
    whiskers. NULL values are ignored. The statistics are window aggregates
    over one partitioning by ``keys``, and the final aggregate reuses that
    partitioning, so the different values are shuffled twice at most.
    """
    fenced = _with_fences(df, keys, value)
    kept = [F.first(name).alias(name) for name in BOX_COLUMNS[1:-1]]
    return fenced.groupBy(*keys).agg(F.sum("_n").alias("n"), *kept, F.coalesce(F.sum(F.when(_outside(), F.col("_n"))), F.lit(0)).alias("outliers"))


def box_outliers(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """The rows of ``df`` whose ``value`` lies beyond its group's whiskers (see ``box_stats``)."""
    far = _with_fences(df, keys, value).where(_outside()).select(F.struct(*keys, "_value").alias("_far"))
    own = F.struct(*keys, F.col(value).cast("double").alias("_value"))
    return df.join(far, own == F.col("_far"), "left_semi")
