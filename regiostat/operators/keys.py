"""Checks of the keys the model relies on but no input enforces."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiostat.operators.joins import broadcast_if_small
from regiostat.session import materialize

#: Words of 64 bits that a filter of keys has at most; about 13 million keys fill them well.
MAX_FILTER_WORDS = 1 << 21
KEYS_PER_WORD = 6
BITS_PER_KEY = 4


def duplicate_keys(df: DataFrame, key: Sequence[str], alias: str = "rows") -> DataFrame:
    """Key values that occur in more than one row, with their row count. NULL is one value."""
    return df.groupBy(*key).agg(F.count(F.lit(1)).alias(alias)).where(F.col(alias) > 1)


def orphan_keys(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Rows of ``child`` whose ``key`` matches no row of ``parent``; NULL keys never match."""
    return child.join(parent.select(key), key, "left_anti")


def orphan_rows(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """The same rows as ``orphan_keys``, without shuffling the rows of ``child``; for two large tables.

    A Bloom filter of the parent's keys proves most orphans. Only the different
    keys that it cannot tell from the parent's are looked up there, and the few
    orphans among them find their rows by a second, small join. With more
    parent keys than the filter holds well, it proves less, and more keys are
    looked up.
    """
    parents = parent.select(F.col(key).cast(child.schema[key].dataType).alias(key)).where(F.col(key).isNotNull())
    words = min(MAX_FILTER_WORDS, parents.agg(F.approx_count_distinct(key)).first()[0] // KEYS_PER_WORD + 1)
    word, mask = _filter_place(F.col(key), words)
    held = materialize(parents.groupBy(word.alias("_word")).agg(F.bit_or(mask).alias("_bits")), "filter")
    tested = child.withColumn("_word", word).join(F.broadcast(held), "_word", "left")  # at most MAX_FILTER_WORDS rows
    absent = F.col(key).isNull() | F.coalesce(F.col("_bits").bitwiseAND(mask) != mask, F.lit(True))
    tested = tested.withColumn("_absent", absent)
    unsure = tested.where(~F.col("_absent")).select(key).distinct()
    missed = materialize(unsure.join(parents, key, "left_anti").withColumn("_missed", F.lit(True)), "orphans")
    found = tested.join(broadcast_if_small(missed), key, "left").where(F.col("_absent") | F.col("_missed"))
    return found.select(*child.columns)


def _filter_place(key: Column, words: int) -> tuple[Column, Column]:
    """The word of the filter that a key belongs to, and the bits it sets there."""
    place, bits = F.xxhash64(key), F.xxhash64(key, F.lit("bits"))
    mask = F.lit(0).cast("long")
    for i in range(BITS_PER_KEY):
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(bits, 6 * i).bitwiseAND(F.lit(63)).cast("int")))
    return F.pmod(place, F.lit(words)).cast("int"), mask
