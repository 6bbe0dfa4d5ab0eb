"""Projections, constant columns, filters and value recoding."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiostat.functions.text import cell_text, is_blank, looks_numeric


def quoted(name: str) -> Column:
    """A column reference that survives spaces, accents and dots in the name."""
    return F.col("`" + name.replace("`", "``") + "`")


def project_rename(df: DataFrame, mapping: Mapping[str, str] | Sequence[tuple[str, str]]) -> DataFrame:
    """Keeps the listed source columns, in order, under their new names."""
    pairs = mapping.items() if isinstance(mapping, Mapping) else mapping
    return df.select(*[quoted(src).alias(dst) for src, dst in pairs])


def all_of(conditions: Iterable[Column]) -> Column:
    """The conjunction of the conditions (true when there are none)."""
    conditions = list(conditions)
    return reduce(lambda a, b: a & b, conditions) if conditions else F.lit(True)


def recode(col: Column | str, mapping: Mapping[Any, Any] | Sequence[tuple[Any, Any]]) -> Column:
    """Replaces the listed values in one pass and keeps every other value, NULL included."""
    c = quoted(col) if isinstance(col, str) else col
    pairs = list(mapping.items() if isinstance(mapping, Mapping) else mapping)
    if not pairs:
        return c
    expr = F.when(c == F.lit(pairs[0][0]), F.lit(pairs[0][1]))
    for src, dst in pairs[1:]:
        expr = expr.when(c == F.lit(src), F.lit(dst))
    return expr.otherwise(c)


def literal_map(pairs: Sequence[tuple[Any, Any]]) -> Column:
    """A map literal built from a short, fixed list of pairs."""
    return F.create_map(*[F.lit(v) for pair in pairs for v in pair])


def fill_from_overrides(resolved: Column, raw: Column, overrides: Sequence[tuple[Any, Any]]) -> Column:
    """Keeps a resolved value; otherwise looks the raw value up in a fixed list; otherwise NULL.

    The list is a map literal, so the lookup is an expression of the row and
    needs neither a join nor a shuffle.
    """
    if not overrides:
        return resolved
    return F.coalesce(resolved, F.try_element_at(literal_map(overrides), raw))
