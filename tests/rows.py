"""Helpers to compare result rows regardless of order and float noise."""

from __future__ import annotations

import math


def norm_value(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    return v


def norm_rows(rows) -> list[tuple]:
    out = [tuple(norm_value(v) for v in (r if isinstance(r, tuple) else tuple(r))) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, type(x).__name__, x if x is not None else 0) for x in r))
