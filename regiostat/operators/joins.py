"""Equi-joins of the model.

None of these names a physical strategy. Dimension tables that are derived from
the data are left to adaptive query execution, which broadcasts a side only
after measuring it at run time and otherwise keeps a sort-merge join (with skew
splitting). Only literal lookups of a fixed, configured size are broadcast
explicitly.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Largest number of rows a dimension may have to be broadcast to every task.
BROADCAST_MAX_ROWS = 200_000
# Largest size of such a table, as the length of its rows written as JSON.
BROADCAST_MAX_BYTES = 64_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Marks ``df`` for broadcast when its rows and bytes are within bounds, else leaves it as it is.

    Apply it to a table that is already materialised, where counting is a
    cheap read of the stored result; the bytes are added up only if the count
    allows it. A larger table stays unmarked and joins by shuffle, with
    adaptive execution free to split skewed keys.
    """
    if df.count() > max_rows:
        return df
    size = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return F.broadcast(df) if (size or 0) <= BROADCAST_MAX_BYTES else df


def join_normalized(
    df: DataFrame,
    lookup: DataFrame,
    pairs: Sequence[tuple[Column, str]],
    how: str = "left",
) -> DataFrame:
    """Joins on normalised keys: each (expression over ``df``, column of ``lookup``) pair must match.

    The expressions are materialised as columns first, so the join stays an
    equi-join that can be hashed or sorted, rather than a nested-loop predicate.
    """
    names = [f"_key{i}" for i in range(len(pairs))]
    keyed = df.select("*", *[expr.alias(name) for (expr, _), name in zip(pairs, names)])
    right = lookup.select(
        *[F.col(col).alias(name) for (_, col), name in zip(pairs, names)],
        *[c for c in lookup.columns if c not in {col for _, col in pairs}],
    )
    return keyed.join(right, names, how).drop(*names)


def join_aggregates(
    spine: DataFrame,
    key: str,
    facts: Sequence[tuple[DataFrame, Callable[[DataFrame], DataFrame]]],
) -> DataFrame:
    """Reduces each fact table to the spine's grain, then left-joins them all to the spine.

    Each ``(table, reduce)`` pair's ``reduce`` must return one row per ``key``.
    Because every fact is aggregated before joining, facts never multiply each
    other, the spine keeps its row count, and the big inputs are shuffled only
    after partial aggregation has shrunk them.
    """
    out = spine
    for table, reduce_fn in facts:
        out = out.join(reduce_fn(table), key, "left")
    return out
