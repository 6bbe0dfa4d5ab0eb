"""Small tables from inline values, and conformance to a declared schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def literal_table(spark: SparkSession, rows: Sequence[tuple], schema: T.StructType) -> DataFrame:
    """A table of inline rows with an explicit schema, for fixed lookups of a known size.

    The rows become literals of one generator expression, so the table is a
    constant of the plan: no Python data set is shipped to the executors and
    the optimizer can fold it like any literal.
    """
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
    structs = [
        F.struct(*[F.lit(value).cast(f.dataType).alias(f.name) for value, f in zip(row, schema.fields)])
        for row in rows
    ]
    return spark.range(1).select(F.inline(F.array(*structs)))


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Selects the declared columns in order and casts each to its declared type.

    Columns the table lacks are an error, extra columns are dropped, so every
    model table has exactly the columns its schema declares.
    """
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
