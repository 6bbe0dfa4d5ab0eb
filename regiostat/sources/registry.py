"""Parsing of the school registry from its raw CSV lines.

Each registry file holds a preamble, one header line and one record per line.
The header decides which column holds which field: the registry repeats level
labels for other modalities after the common-level columns, so every label is
resolved to the first column that carries it. Parsing is pure column
expressions (a regular-expression tokenizer and array lookups), so it runs in
generated code on the executors. The only join is records to the header of
their file: the headers (one row per file) are written once and broadcast
when their count allows, so the records themselves are never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiostat.config import REGISTRY_COLUMNS, ModelConfig
from regiostat.session import materialize_dimension
from regiostat.sources.schemas import LEVEL_FLAGS

# One CSV field preceded by its comma: a quoted field (doubled quotes inside),
# or unquoted text up to the next comma. Possessive quantifiers keep the Java
# matcher from recursing once per character of a long quoted field.
_FIELD = r',("(?:[^"]++|"")*+"|[^,]*+)'


def csv_fields(line: Column | str) -> Column:
    """Splits one CSV line into an array of field texts, quotes removed; empty fields are NULL."""
    line = F.col(line) if isinstance(line, str) else line
    tokens = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)

    def clean(f: Column) -> Column:
        quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
        inner = F.regexp_replace(F.substring(f, F.lit(2), F.length(f) - 2), '""', '"')
        value = F.when(quoted, inner).otherwise(f)
        return F.when(value != "", value)

    return F.transform(tokens, clean)


def strip_carriage_return(line: Column | str) -> Column:
    """Removes one trailing carriage return."""
    line = F.col(line) if isinstance(line, str) else line
    return F.when(line.endswith("\r"), F.substring(line, F.lit(1), F.length(line) - 1)).otherwise(line)


def parse_registry(lines: DataFrame, config: ModelConfig = ModelConfig()) -> DataFrame:
    """Parses registry lines ``(file, line_no, line)`` into one record per school line.

    Within each file, lines ``1..preamble`` are skipped, the next line is the
    header and every later non-empty line is a record. Fields are mapped by
    header label; the seven level flags take the first column headed by each
    label of the level table, later repeats being other modalities.

    Output: ``file, line_no, school_id .. email, level_1 .. level_7``, all text.
    """
    columns = [*REGISTRY_COLUMNS, *[(level.label, flag) for level, flag in zip(config.levels, LEVEL_FLAGS)]]
    return labelled_records(lines, columns, config.registry_preamble)


def labelled_records(records: DataFrame, columns: Sequence[tuple[str, str]], skip: int = 0) -> DataFrame:
    """The fields of CSV records ``(file, line_no, line)`` under the names that ``columns`` gives to header labels.

    The header is line ``skip + 1`` of each file. A repeated label means its
    first column, and a label that a file lacks gives NULL. Empty lines are no records.
    """
    text = records.select("file", "line_no", strip_carriage_return("line").alias("line"))
    headers = text.where(F.col("line_no") == skip + 1).select("file", csv_fields("line").alias("_labels"))
    places = headers.select("file", *[F.array_position("_labels", F.lit(label)).alias(f"_pos_{name}") for label, name in columns])
    filled = text.where((F.col("line_no") > skip + 1) & (F.col("line") != ""))
    joined = filled.select("file", "line_no", csv_fields("line").alias("_fields")).join(materialize_dimension(places), "file", "inner")
    return joined.select("file", "line_no", *[F.get("_fields", F.col(f"_pos_{name}") - 1).alias(name) for _, name in columns])
