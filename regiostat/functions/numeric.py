"""Numeric column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def scaled_ratio(num: Column | str, den: Column | str, scale: float = 1.0) -> Column:
    """``num * scale / den`` as a double; NULL when an operand is NULL or ``den`` is 0.

    The numerator is cast to double before scaling, so the result is never a
    decimal and integer operands divide truly.
    """
    return F.try_divide(_col(num).cast("double") * F.lit(float(scale)), _col(den).cast("double"))
