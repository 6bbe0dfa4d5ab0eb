"""Sorts and top-k selections, with NULLs always last."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Order = Sequence[tuple[str, str]]


def sort_keys(keys: Order) -> list[Column]:
    """``[(column, 'asc' | 'desc'), ...]`` as sort expressions that put NULLs last."""
    out = []
    for name, direction in keys:
        c = F.col(name)
        out.append(c.desc_nulls_last() if direction == "desc" else c.asc_nulls_last())
    return out


def reversed_keys(keys: Order) -> list[Column]:
    """The exact reverse of ``sort_keys(keys)``, NULLs first."""
    out = []
    for name, direction in keys:
        c = F.col(name)
        out.append(c.asc_nulls_first() if direction == "desc" else c.desc_nulls_first())
    return out


def sort_rows(df: DataFrame, keys: Order) -> DataFrame:
    """Sorts on several keys in mixed directions, NULLs last."""
    return df.orderBy(*sort_keys(keys))


def top_k(df: DataFrame, keys: Order, k: int) -> DataFrame:
    """The first ``k`` rows of the order; planned as a distributed top-k, not a full sort."""
    return df.orderBy(*sort_keys(keys)).limit(k)


def bottom_k(df: DataFrame, keys: Order, k: int) -> DataFrame:
    """The last ``k`` rows of the same order, found as the top-k of the reversed order."""
    return df.orderBy(*reversed_keys(keys)).limit(k)
