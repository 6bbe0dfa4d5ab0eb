"""Text column expressions used to reconcile names and read report cells.

All of them are built from Spark SQL functions, so they run inside whole-stage
code generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The twelve characters that name folding replaces, and their plain letters.
ACCENTED = "áéíóúÁÉÍÓÚäü"
PLAIN = "aeiouAEIOUau"

# Texts a spreadsheet export writes for an empty cell.
MISSING_CELL_TEXTS = ("", "nan", "NaN")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold_accents(c: Column | str, source: str = ACCENTED, target: str = PLAIN) -> Column:
    """Replaces each character of ``source`` by the one at the same place in ``target``.

    Only the listed characters change: ``ñ``, ``Ñ``, ``Ü`` and ``Ä`` stay.
    """
    return F.translate(_col(c), source, target)


def fold_name(c: Column | str, source: str = ACCENTED, target: str = PLAIN) -> Column:
    """Folds accents, then upper-cases. No trimming: padded names stay padded."""
    return F.upper(fold_accents(c, source, target))


def trim_spaces(c: Column | str) -> Column:
    """Strips space separators (``\\p{Zs}``, the no-break space included) from both ends.

    Tabs and line breaks are not space separators and stay.
    """
    return F.regexp_replace(_col(c), r"\A\p{Zs}+|\p{Zs}+\z", "")


def plain_name(c: Column | str) -> Column:
    """A name without what spellings of it differ in most: case, accents (``ñ`` stays) and spaces around it."""
    return trim_spaces(F.translate(F.upper(_col(c)), "ÁÉÍÓÚÄÜ", "AEIOUAU"))


def is_blank(c: Column | str) -> Column:
    """True for NULL, empty or all-space text; any other text, ``0`` included, is not blank."""
    c = _col(c)
    return c.isNull() | (trim_spaces(c) == "")


def code_prefix(c: Column | str, n: int = 3, pad_to: int | None = None) -> Column:
    """The first ``n`` characters of a code written in decimal.

    With ``pad_to``, shorter codes are first left-padded with zeros, so a code
    that lost its leading zero when read as a number gets it back.
    """
    text = _col(c).cast("string")
    if pad_to is not None:
        text = F.when(F.length(text) < pad_to, F.lpad(text, pad_to, "0")).otherwise(text)
    return F.substring(text, 1, n)


def strip_whitespace(c: Column | str) -> Column:
    """Removes leading and trailing whitespace (spaces of any kind, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"\A[\s\p{Z}]+|[\s\p{Z}]+\z", "")


def extract_code(c: Column | str, marker: str = "#") -> Column:
    """Reads the integer between the first ``marker`` and any second one.

    The text is stripped of whitespace; it must then be digits only, otherwise
    the result is NULL. Leading zeros are dropped, so all zeros give 0.
    """
    part = strip_whitespace(F.split_part(_col(c), F.lit(marker), F.lit(2)))
    return F.when(part.rlike(r"\A[0-9]+\z"), part.try_cast("long"))


def cell_text(c: Column | str) -> Column:
    """A cell rendered as text, NULL when it is missing, empty, ``nan`` or ``NaN``."""
    text = _col(c).cast("string")
    return F.when(~text.isin(*MISSING_CELL_TEXTS), text)


def looks_numeric(c: Column | str) -> Column:
    """True for text of only digits, dots and commas with at least one digit.

    Signs, spaces and exponents fail; NULL gives NULL, which filters treat as false.
    """
    return _col(c).rlike(r"\A[0-9.,]*[0-9][0-9.,]*\z")


def parse_integer(c: Column | str) -> Column:
    """Digits-only text as a long; anything else (``1.234``, ``-1``, blanks) is NULL."""
    c = _col(c)
    return F.when(c.rlike(r"\A[0-9]+\z"), c.try_cast("long"))


def parse_decimal_comma(c: Column | str) -> Column:
    """Text with a decimal comma or point as a double; NULL when unparsable."""
    c = _col(c)
    text = F.translate(c, ",", ".")
    return F.when(text.rlike(r"\A[0-9]*\.?[0-9]+\z|\A[0-9]+\.\z"), text.try_cast("double"))
