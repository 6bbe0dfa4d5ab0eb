"""Column expressions: each function takes and returns a ``Column``."""

from regiostat.functions.numeric import scaled_ratio
from regiostat.functions.text import (
    cell_text,
    code_prefix,
    extract_code,
    fold_accents,
    fold_name,
    is_blank,
    looks_numeric,
    parse_decimal_comma,
    parse_integer,
    strip_whitespace,
    trim_spaces,
)

__all__ = [
    "cell_text",
    "code_prefix",
    "extract_code",
    "fold_accents",
    "fold_name",
    "is_blank",
    "looks_numeric",
    "parse_decimal_comma",
    "parse_integer",
    "scaled_ratio",
    "strip_whitespace",
    "trim_spaces",
]
