"""The most similar of many names, without comparing every name with every other.

Two names that a few edits turn into each other become equal when a few of
their characters are deleted. So names are listed under what is left of them
after each such deletion, and only names that share an entry are compared.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regiostat.session import materialize

#: The largest distance that the index finds.
INDEXED_EDITS = 2
#: Longer names are compared without the index, as they would have too many entries.
INDEXED_LENGTH = 40


def _shortened(name: Column) -> Column:
    """The name without each of its characters in turn."""
    places = F.when(F.length(name) > 0, F.sequence(F.lit(1), F.length(name))).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name))))


def deletions(name: Column, edits: int = INDEXED_EDITS) -> Column:
    """Hashes of what a name becomes when at most ``edits`` characters are deleted, itself included."""
    left, last = F.array(name), F.array(name)
    for _ in range(edits):
        last = F.array_distinct(F.flatten(F.transform(last, _shortened)))
        left = F.concat(left, last)
    return F.array_distinct(F.transform(left, lambda text: F.xxhash64(text)))


def closest_names(asked: DataFrame, entries: DataFrame, group: str, name: str) -> DataFrame:
    """For each asked name, the entries of its group that the fewest single-character edits turn it into.

    Both tables have the columns ``group`` and ``name``; repeats count once.
    Returns these of the asked names, with ``match`` and ``distance``, one row
    per match at the smallest distance, however large. The index gives all
    matches within ``INDEXED_EDITS``; only names without any are compared
    with their whole group. Names without entries in their group are left out.
    """
    asked = materialize(asked.select(group, name).distinct(), "names")
    known = materialize(entries.select(F.col(group).alias("_group"), F.col(name).alias("match")).distinct(), "names")
    same_group = F.col(group) == F.col("_group")
    distance = F.levenshtein(name, "match").cast("long")

    short = asked.where(F.length(name) <= INDEXED_LENGTH).select(group, name, F.explode(deletions(F.col(name))).alias("_key"))
    listed = known.where(F.length("match") <= INDEXED_LENGTH + INDEXED_EDITS).select("_group", "match", F.explode(deletions(F.col("match"))).alias("_entry"))
    met = short.join(listed, same_group & (F.col("_key") == F.col("_entry"))).select(group, name, "match").distinct()
    near = materialize(_nearest(met.withColumn("distance", distance).where(F.col("distance") <= INDEXED_EDITS), [group, name]), "near")
    rest = asked.join(near.select(group, name).distinct(), [group, name], "left_anti").join(known, same_group).select(group, name, "match", distance.alias("distance"))
    return near.unionByName(_nearest(rest, [group, name]))


def _nearest(pairs: DataFrame, name: Sequence[str]) -> DataFrame:
    least = F.min("distance").over(Window.partitionBy(*name))
    return pairs.withColumn("_least", least).where("distance = _least").drop("_least")
