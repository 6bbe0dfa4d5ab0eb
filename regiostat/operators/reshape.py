"""Unions and reshaping between wide and long forms."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiostat.functions.text import is_blank


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Appends tables by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), dfs)


def unpivot_flags(
    df: DataFrame,
    id_col: str,
    flag_to_code: Sequence[tuple[str, object]],
    code_name: str = "code",
) -> DataFrame:
    """Turns wide flag columns into ``(id, code)`` pairs, one per non-blank flag of a row.

    A flag is set when its text is not NULL and not empty after trimming space
    separators; any other text, ``0`` included, sets it. The flags are read in
    one scan (a generator over an array of structs) rather than one scan per
    flag.
    """
    pairs = F.array(
        *[F.struct(F.lit(code).alias(code_name), F.col(flag).cast("string").alias("_flag")) for flag, code in flag_to_code]
    )
    return df.select(F.col(id_col), F.inline(pairs)).where(~is_blank("_flag")).select(id_col, code_name)


def unpivot_pairs(
    df: DataFrame,
    ids: Sequence[str],
    series: Sequence[tuple[str, str, str]],
    names: tuple[str, str, str] = ("series", "x", "y"),
) -> DataFrame:
    """Turns ``(name, x_col, y_col)`` column pairs into ``(series, x, y)`` rows, keeping the ids."""
    s, x, y = names
    rows = F.array(*[F.struct(F.lit(n).alias(s), F.col(xc).alias(x), F.col(yc).alias(y)) for n, xc, yc in series])
    return df.select(*ids, F.inline(rows))
