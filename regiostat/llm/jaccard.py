"""Groups of documents whose sets of word shingles are similar, by exact Jaccard similarity.

Two orders of all shingles filter the pairs to compare. In the first, by hash,
similar documents must share several of their first shingles. Among those, in
the second order, from the rarest shingle up, they must share one of the first
again. Only documents that pass both filters meet, and their whole sets are
compared.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiostat.llm.components import connected, meeting_parts, name_groups
from regiostat.llm.words import TextBytes, mixed, rolling, slices
from regiostat.operators.joins import broadcast_if_small
from regiostat.session import materialize


@dataclass(frozen=True)
class Similarity:
    """Documents link when ``100 * shared shingles >= percent * all their shingles``.

    ``extra`` lengthens the first filter: of ``extra`` shingles in a hundred
    more, as many must be shared. It changes the work, never the result.
    """

    words: int = 5
    percent: int = 80
    extra: int = 5

    def least_shared(self, size: Column | np.ndarray):
        """The shingles that a set must share with any similar one."""
        if isinstance(size, Column):
            return F.ceil(size * self.percent / 100).cast("int")
        return -(-size * self.percent // 100)

    def first_shared(self, size: Column | np.ndarray):
        """The first common shingles by hash that surely lie in both prefixes."""
        return (F.floor(size * self.extra / 100) if isinstance(size, Column) else size * self.extra // 100) + 1


def shingle_sets(texts: TextBytes, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text as ascending hashes, and the end of each text's part.

    Words are lower-cased from A to Z. A text with fewer words than a shingle
    has one shingle of all of them; one without words has none.
    """
    starts, stops = texts.words()
    owner = texts.texts_of(starts)
    hashes = texts.hashes(starts, stops, lower=True)
    count = np.bincount(owner, minlength=len(texts))
    values, owners = [], []
    for length in [*np.intersect1d(count, range(1, words)), words]:
        windows = max(0, len(hashes) - length + 1)
        whole = owner[:windows] == owner[len(owner) - windows :]
        if length < words:
            whole &= count[owner[:windows]] == length
        values.append(mixed(rolling(hashes, int(length))[whole] + np.uint64(length)))
        owners.append(owner[:windows][whole])
    values, owners = np.concatenate(values), np.concatenate(owners)
    order = np.lexsort((values, owners))
    values, owners = values[order], owners[order]
    new = np.append(True, (values[1:] != values[:-1]) | (owners[1:] != owners[:-1]))[: len(values)]
    return values[new], np.searchsorted(owners[new], np.arange(len(texts)), "right")


def _shingled(text: Column, rule: Similarity, whole: bool) -> Column:
    """Number of shingles, an id of their set (null if empty), and the shingles of the first filter or all."""

    @F.arrow_udf("n_shingles long, set_id long, shingles array<long>")
    def found(texts: pa.Array) -> pa.Array:
        parts = []
        for part in slices(texts):
            values, ends = shingle_sets(TextBytes.of(part), rule.words)
            sizes = np.diff(ends, prepend=0)
            sums = np.append(np.uint64(0), np.cumsum(mixed(values)))
            ids = mixed(sums[ends] - sums[ends - sizes]).view(np.int64)
            taken = sizes if whole else np.where(sizes > 0, sizes - rule.least_shared(sizes) + rule.first_shared(sizes), 0)
            place = np.arange(len(values)) - np.repeat(ends - sizes, sizes)
            kept = values[place < np.repeat(taken, sizes)].view(np.int64)
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(taken)), pa.int32()), pa.array(kept))
            parts.append(pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(ids, mask=sizes == 0), lists], ["n_shingles", "set_id", "shingles"]))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.struct([("n_shingles", pa.int64()), ("set_id", pa.int64()), ("shingles", pa.list_(pa.int64()))]))

    # else a filter on the set's id would be joined on, and whole sets made of all texts before that join
    return (found.asNondeterministic() if whole else found)(text)


def similar_groups(docs: DataFrame, rule: Similarity = Similarity(), id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The group of each document: all that are reachable over links between similar ones.

    Returns a row per row of ``docs``: ``doc_id``, ``n_shingles``, ``set_id``
    (equal for equal sets) and ``component_id``, the smallest id in the group.
    Null, empty and blank texts have no shingles and are alone. Equal sets are
    compared once, however many documents have them. Other columns are ignored.
    """
    rows = docs.select(docs[id_column].alias("doc_id"), docs[text_column].alias("text"))
    sets = materialize(rows.select("doc_id", _shingled(F.col("text"), rule, whole=False).alias("found")).select("doc_id", "found.*"), "shingles")
    blocks = _blocks(sets, rule)
    links = _compared(_members(rows, sets, blocks, rule), rule)
    return name_groups(sets.select("doc_id", "n_shingles", "set_id"), links, "set_id", "doc_id")


def drop_similar(docs: DataFrame, rule: Similarity = Similarity(), id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row of each group of similar documents, with the columns it came with: that of the smallest id.

    Rows that share an id count as documents of their own, told apart by their
    text. Of rows that share both, one stays. Documents without words stay,
    save for such repeats.
    """
    key = F.struct(docs[id_column], F.xxhash64(docs[text_column]))
    groups = similar_groups(docs.select(key.alias("key"), docs[text_column].alias("text")), rule, "key", "text")
    found = materialize(groups.select(F.col("doc_id").alias("key"), F.col("component_id").alias("first")), "groups")
    others = found.where("key != first").select("key").distinct()
    kept = docs.join(broadcast_if_small(materialize(others, "groups")), key == F.col("key"), "left_anti")
    repeats = materialize(found.where("key = first").groupBy("key").count().where("count > 1").select("key"), "groups")
    if repeats.isEmpty():
        return kept
    several = broadcast_if_small(repeats)
    once = kept.join(several, key == F.col("key"), "left_semi").dropDuplicates([id_column, text_column])
    return kept.join(several, key == F.col("key"), "left_anti").unionByName(once)


def _blocks(sets: DataFrame, rule: Similarity) -> DataFrame:
    """Which sets must meet: ``block``, ``set_id`` and ``n_shingles``, so that each pair that passes both filters shares a block.

    A block belongs to the smallest set id that has a shingle, so sets that
    share many shingles share few blocks.
    """
    postings = sets.select("set_id", "n_shingles", F.explode("shingles").alias("shingle"))
    common = postings.groupBy("shingle").agg(F.count("*").alias("n"), F.min("set_id").alias("low"), F.max("set_id").alias("high"))
    common = materialize(common.where("low != high").select("shingle", "n"), "shingles")
    shared = postings.join(common, "shingle").groupBy("set_id", "n_shingles").agg(F.sort_array(F.collect_set(F.struct("n", "shingle"))).alias("shared"))
    # a partner may be smaller, down to the least that can still be similar
    needed = rule.first_shared(rule.least_shared(F.col("n_shingles")))
    rarest = F.slice("shared", F.lit(1), (F.size("shared") - needed + 1).cast("int"))["shingle"]
    index = materialize(shared.where(F.size("shared") >= needed).select("set_id", "n_shingles", F.explode(rarest).alias("shingle")), "shingles")
    owners = index.groupBy("shingle").agg(F.min("set_id").alias("block"), F.max("set_id").alias("high")).where("block != high").drop("high")
    return materialize(index.join(materialize(owners, "shingles"), "shingle").select("block", "set_id", "n_shingles").distinct(), "blocks")


def _members(rows: DataFrame, sets: DataFrame, blocks: DataFrame, rule: Similarity) -> DataFrame:
    """The whole sets of each block, for every two parts that meet."""
    split = meeting_parts(blocks, "set_id", "n_shingles").drop("part", "n_shingles")
    one = sets.join(blocks.select("set_id").distinct(), "set_id").groupBy("set_id").agg(F.min("doc_id").alias("own_id"))
    texts = rows.join(broadcast_if_small(materialize(one, "blocks")), F.col("doc_id").eqNullSafe(F.col("own_id")))
    whole = texts.select("set_id", _shingled(F.col("text"), rule, whole=True).alias("found"))
    # rows that share an id may have other texts
    whole = whole.where("found.set_id = set_id").select("set_id", "found.shingles")
    return split.join(whole, "set_id")


def _compared(members: DataFrame, rule: Similarity) -> DataFrame:
    """Links ``a`` to ``b`` that connect what is connected within each block, at most one per set."""

    def links(block: pa.Table) -> pa.Table:
        ids = block["set_id"].to_numpy()
        lists = block["shingles"].combine_chunks()
        lowest = connected(similar(lists.flatten().to_numpy(zero_copy_only=False), lists.value_lengths().to_numpy(zero_copy_only=False), rule.percent))
        linked = lowest != np.arange(len(ids))
        return pa.table({"a": ids[linked], "b": ids[lowest[linked]]})

    return members.groupBy("block", "first", "second").applyInArrow(links, "a long, b long")


def similar(values: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """A square of which sets are similar; ``values`` holds the sets one after another."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    _, column, count = np.unique(values, return_inverse=True, return_counts=True)
    several = count > 1
    kept = several[column]
    owner, column = owner[kept], (np.cumsum(several) - 1)[column[kept]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(sizes), len(sizes)), np.float32)
    step = 4096
    for first in range(0, int(several.sum()), step):
        low, high = np.searchsorted(column, [first, first + step])
        held = np.zeros((len(sizes), step), np.float32)
        held[owner[low:high], column[low:high] - first] = 1
        shared += held @ held.T
    union = sizes[:, None] + sizes[None, :] - shared
    return 100 * shared.astype(np.float64) >= percent * union
