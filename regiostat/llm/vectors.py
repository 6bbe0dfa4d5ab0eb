"""Near duplicates among embedding vectors, found with a forest of random projection trees."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiostat.llm.components import connected, meeting_parts, name_groups
from regiostat.llm.words import BASE, mixed
from regiostat.session import materialize

#: Vectors of a leaf that one task sends down its further splits.
LEAF_PART = 5000
LEAF_TYPE = "block long, node long, leaves array<long>"
LINK_TYPE = "node long, linked long, a long, b long"


@dataclass(frozen=True)
class Forest:
    """How the trees split the vectors.

    A leaf holds about ``leaf_rows`` vectors, however many there are in all. ``spill`` is the distance from a
    split, in standard deviations of a linked pair's distance along a random
    direction, within which vectors go to both sides. The first splits are placed by
    at most about ``sample_rows`` vectors, and those of a leaf that is still
    too large by ``leaf_sample`` of its own; all vectors are in the trees.
    """

    trees: int = 4
    leaf_rows: int = 800
    spill: float = 0.5
    sample_rows: int = 50_000
    leaf_sample: int = 8000
    seed: int = 11


@dataclass(frozen=True)
class Split:
    direction: np.ndarray
    low: float
    high: float
    left: Split | int
    right: Split | int


def link_vectors(rows: DataFrame, least: float = 0.9, forest: Forest = Forest(), id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Links vectors with a cosine of at least ``least``.

    Every tree splits the vectors at random directions, and vectors that share
    a leaf of any tree are compared in double precision. So no link is below
    ``least``, and a pair is missed only if all trees separate it, which is
    rarer the more trees there are.

    Returns a row per row: ``vec_id``, ``n_links`` (other rows linked directly)
    and ``component_id``, the smallest id reachable over links. Equal vectors
    are compared once and linked with each other. Vectors that are null,
    empty, zero or hold a null or non-finite component link with nothing.
    Vectors of different lengths are never linked; each length has its own trees.
    """
    vector = rows[vector_column].cast("array<double>")
    length = F.sqrt(F.aggregate(vector, F.lit(0.0), lambda total, x: total + x * x))
    fine = (length > 0) & (length < float("inf"))  # null or NaN if a component is
    own = rows.select(rows[id_column].alias("vec_id"), F.when(fine, F.transform(vector, lambda x: x / length)).alias("vector"))
    own = own.withColumn("node", F.when(F.col("vector").isNotNull(), F.xxhash64("vector")))
    ids = own.select("vec_id", "node")
    nodes = own.where("node IS NOT NULL").groupBy("node").agg(F.first("vector").alias("vector"), F.count("*").alias("copies"))
    nodes = materialize(nodes, "vectors")
    sizes = {size: n for size, n in nodes.groupBy(F.size("vector")).count().collect()}
    if not sizes:
        return ids.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))

    part = min(1.0, forest.sample_rows / sum(sizes.values()))
    sample = nodes.where(F.pmod("node", F.lit(1_000_003)) < part * 1_000_003).select("vector").toArrow()["vector"].combine_chunks()
    samples, numbers = dict(_by_length(sample)), count()
    trees = {size: grow(_matrix(sample.take(samples.get(size, pa.array([], pa.int64())))), part, least, forest, numbers) for size in sorted(sizes)}
    leaves = materialize(nodes.select("node", "vector").mapInArrow(_leaves(trees), LEAF_TYPE), "leaves")
    leaves = split_large(leaves, nodes.select("node", "vector"), least, forest)
    members = meeting_parts(leaves, "node").join(nodes, "node")
    found = materialize(members.groupBy("block", "first", "second").applyInArrow(_compared(least), LINK_TYPE), "links")

    counts = found.groupBy("node").agg(F.sum("linked").alias("linked"))
    counts = nodes.select("node", "copies").join(counts, "node", "left").select(F.col("node").alias("counted"), (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"))
    grouped = name_groups(ids, found.where("a != b").select("a", "b"), "node", "vec_id")
    joined = grouped.join(materialize(counts, "links"), F.col("node") == F.col("counted"), "left")
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), "component_id")


def grow(sample: np.ndarray, part: float, least: float, forest: Forest, numbers: Iterator[int]) -> list[Split | int]:
    """The trees over a sample that is ``part`` of all vectors; each leaf takes the next of ``numbers``."""
    random = np.random.default_rng(forest.seed)
    margin = forest.spill * np.sqrt(2 * (1 - least) / max(1, sample.shape[1]))

    def grown(rows: np.ndarray) -> Split | int:
        if len(rows) > max(16, forest.leaf_rows * part):
            for _ in range(4):
                direction = random.normal(size=rows.shape[1])
                direction /= np.linalg.norm(direction)
                along = rows @ direction
                middle = float(np.median(along))
                left, right = rows[along <= middle + margin], rows[along >= middle - margin]
                # two sides above 0.7 take as many comparisons as the whole: vectors that close to each other stay together
                if max(len(left), len(right)) < 0.7 * len(rows):
                    return Split(direction, middle - margin, middle + margin, grown(left), grown(right))
        return next(numbers)

    first = grown(sample)
    # a tree without splits compares all pairs already
    return [first] if isinstance(first, int) else [first, *(grown(sample) for _ in range(forest.trees - 1))]


def split_large(leaves: DataFrame, nodes: DataFrame, least: float, forest: Forest) -> DataFrame:
    """Splits leaves with over four times ``leaf_rows`` vectors, until there are none but groups too close to part.

    A task grows the further splits of a leaf from a sample of it, and its
    vectors are sent down there in parts, so no task holds a whole leaf.
    """
    whole, split = leaves.select("block", "node", F.lit(False).alias("close")), False
    while True:
        large = whole.where("NOT close").groupBy("block").agg(F.count("*").alias("n")).where(F.col("n") > 4 * forest.leaf_rows)
        large = materialize(large.withColumn("parts", F.ceil(F.col("n") / LEAF_PART).cast("int")), "blocks")
        if large.isEmpty():
            break
        split = True
        inside = whole.join(large, "block")
        chosen = F.pmod(F.xxhash64("node", "block"), F.lit(1_000_003)) < F.lit(forest.leaf_sample) / F.col("n") * 1_000_003
        sample = inside.where(chosen).join(nodes, "node").select("block", "n", "vector")
        trees = materialize(sample.groupBy("block").applyInArrow(_grown_below(least, forest), "block long, tree binary"), "trees")
        trees = trees.join(large, "block").select("block", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "tree")
        dealt = inside.withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")).join(nodes, "node").select("block", "part", "node", "vector")
        below = dealt.groupBy("block", "part").cogroup(trees.groupBy("block", "part")).applyInArrow(_sent_below, "block long, node long, close boolean")
        whole = materialize(whole.join(large.select("block"), "block", "left_anti").unionByName(below), "leaves")
    if not split:
        return leaves
    own = whole.groupBy("node").agg(F.collect_set("block").alias("leaves"))
    return materialize(own.select(F.explode("leaves").alias("block"), "node", "leaves"), "leaves")


def _grown_below(least: float, forest: Forest) -> Callable:
    def grown(sample: pa.Table) -> pa.Table:
        vectors = _matrix(sample["vector"].combine_chunks())
        part = min(1.0, len(vectors) / sample["n"][0].as_py())
        tree = grow(vectors, part, least, replace(forest, trees=1, seed=sample["block"][0].as_py() % (1 << 32)), count())[0]
        return pa.table({"block": sample["block"][:1], "tree": pa.array([pickle.dumps(tree)])})

    return grown


def _sent_below(members: pa.Table, trees: pa.Table) -> pa.Table:
    """The new leaves of some vectors of one leaf; a leaf without a sample or a split stays as it is."""
    tree = pickle.loads(trees["tree"][0].as_py()) if len(trees) else 0
    if not len(members) or isinstance(tree, int):
        return members.select(["block", "node"]).append_column("close", pa.array(np.ones(len(members), bool)))
    leaf, row = _sent_down([tree], _matrix(members["vector"].combine_chunks()))
    block = mixed(members["block"].to_numpy()[row].view(np.uint64) + (leaf.astype(np.uint64) + np.uint64(1)) * BASE)
    return pa.table({"block": block.view(np.int64), "node": members["node"].take(pa.array(row)), "close": np.zeros(len(row), bool)})


def _sent_down(trees: list[Split | int], vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The leaves that the vectors reach, and the row of the vector for each."""
    found, waiting = [], [(tree, np.arange(len(vectors))) for tree in trees]
    while waiting:
        at, rows = waiting.pop()
        if isinstance(at, int):
            found.append((np.full(len(rows), at), rows))
        elif len(rows):
            along = vectors[rows] @ at.direction
            waiting += [(at.left, rows[along <= at.high]), (at.right, rows[along >= at.low])]
    leaf, row = (np.concatenate(x) for x in zip(*found, strict=True))
    return leaf, row


def _by_length(vectors: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Each length that occurs, with the places of its vectors."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    for length in np.unique(lengths):
        yield int(length), pa.array(np.flatnonzero(lengths == length))


def _leaves(trees: dict[int, list[Split | int]]) -> Callable:
    def routed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in batches:
            for length, places in _by_length(found["vector"]):
                batch = found.take(places)
                vectors = _matrix(batch["vector"])
                leaf, row = _sent_down(trees[length], vectors)
                order = np.lexsort((leaf, row))
                leaf, row = leaf[order], row[order]
                ends = np.searchsorted(row, np.arange(len(vectors) + 1))
                own = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(leaf))
                yield pa.RecordBatch.from_arrays([pa.array(leaf), batch["node"].take(pa.array(row)), own.take(pa.array(row))], ["block", "node", "leaves"])

    return routed


def _compared(least: float) -> Callable:
    """Per member of a block, the rows it links with that no earlier block has compared, and one link that keeps it connected."""

    def links(block: pa.Table) -> pa.Table:
        nodes, part, copies = (block[name].to_numpy() for name in ("node", "part", "copies"))
        vectors = _matrix(block["vector"].combine_chunks())
        linked = vectors @ vectors.T >= least
        if block["first"][0] != block["second"][0]:  # pairs within a part meet elsewhere
            linked &= part[:, None] != part[None, :]
        np.fill_diagonal(linked, False)
        new = linked & ~_met_before(block["leaves"].combine_chunks(), block["block"][0].as_py())
        lowest = connected(linked)
        return pa.table({"node": nodes, "linked": (new @ copies.astype(np.float64)).astype(np.int64), "a": nodes, "b": nodes[lowest]})

    return links


def _met_before(leaves: pa.Array, block: int) -> np.ndarray:
    """A square of which members share a leaf with a smaller number than this block."""
    owner = np.repeat(np.arange(len(leaves)), leaves.value_lengths().to_numpy(zero_copy_only=False))
    leaf = leaves.flatten().to_numpy(zero_copy_only=False)
    earlier = leaf < block
    _, column = np.unique(leaf[earlier], return_inverse=True)
    held = np.zeros((len(leaves), column.max(initial=-1) + 1), np.float32)
    held[owner[earlier], column] = 1
    return held @ held.T > 0


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1) if len(vectors) else np.zeros((0, 1))
