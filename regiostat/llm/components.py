"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiostat.operators.joins import broadcast_if_small
from regiostat.session import materialize

#: Members of a block that one task compares with each other.
MAX_BLOCK = 1000
#: Values that all those members may have together.
MAX_BLOCK_VALUES = 2_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest reachable node of every node that has a smaller one.

    ``edges`` has the nodes in columns ``a`` and ``b``, of one ordered type.
    Returns ``node`` and ``component``; nodes that are missing there are the
    smallest of their component.

    Each step joins every node's larger neighbours to its smallest one, then
    does the same for the smaller neighbours, until all nodes of a component
    hang on its smallest. The number of edges never grows, and that of steps
    grows with the logarithm of the longest path.
    """
    own = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    own, before = materialize(own, "edges"), None
    while (now := _digest(own)) != before:
        before = now
        both = own.union(own.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        outer = materialize(both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct(), "edges")
        lowest = outer.groupBy("a").agg(F.min("b").alias("low"))
        inner = outer.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        own = materialize(inner.union(lowest).distinct(), "edges")
    return own.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def name_groups(rows: DataFrame, links: DataFrame, node: str, id_column: str) -> DataFrame:
    """Adds ``component_id`` to rows: the smallest id of all rows whose nodes are linked.

    ``links`` has pairs of nodes ``a`` and ``b``. Rows of one node belong
    together; rows with a null node are alone.
    """
    groups = connected_components(links).withColumnRenamed("node", "member")
    placed = rows.join(broadcast_if_small(groups), F.col(node) == F.col("member"), "left")
    placed = materialize(placed.withColumn("group", F.coalesce("component", node)).drop("member", "component"), "groups")
    named = placed.where("group IS NOT NULL").groupBy("group").agg(F.min(id_column).alias("component_id"), F.count("*").alias("n")).where("n > 1").drop("n")
    joined = placed.join(broadcast_if_small(materialize(named, "groups")), "group", "left")
    return joined.withColumn("component_id", F.coalesce("component_id", id_column)).drop("group")


def meeting_parts(members: DataFrame, member: str, size: str | None = None) -> DataFrame:
    """Deals the members of each ``block`` into parts of about ``MAX_BLOCK``, of which every two meet.

    If members are of different sizes, ``size`` names the column with each
    one's number of values; a part then has about ``MAX_BLOCK_VALUES`` at most.
    Adds ``part`` and the pair of parts ``first`` and ``second`` that a row is
    for. A block that fits into one part has one row per member.
    """
    values = F.sum(size) if size else F.lit(0)
    parts = F.ceil(F.greatest(F.count("*") / MAX_BLOCK, values / MAX_BLOCK_VALUES)).cast("int")
    sizes = materialize(members.groupBy("block").agg(parts.alias("parts")), "blocks")
    dealt = members.join(sizes, "block").withColumn("part", F.pmod(F.xxhash64(member), F.col("parts")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return dealt.withColumns({"first": F.least("part", "other"), "second": F.greatest("part", "other")}).drop("parts", "other")


def connected(links: np.ndarray) -> np.ndarray:
    """For each row of a square of links, the first row that it is connected to."""
    links = links | np.eye(len(links), dtype=bool)
    lowest = np.arange(len(links))
    while True:
        now = np.where(links, lowest, len(links)).min(1, initial=len(links))
        now = now[now]
        if (now == lowest).all():
            return lowest
        lowest = now
