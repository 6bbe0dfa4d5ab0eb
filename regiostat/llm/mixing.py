"""Mixing of document sources to target weights by entropy balancing.

A mix says how often each document is taken, at most ``max_copies`` times. Of
all rates that give each source its target number of words, entropy balancing
takes those closest to one common rate: a rate that depends exponentially on
the document's size, with one tilt per source. The tilts solve a convex dual
problem by Newton's method, whose sums Spark takes over a table of sizes, and
the rates are then rounded into whole copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regiostat.operators.joins import broadcast_if_small
from regiostat.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
#: Newton's method stops when each source is this close to its target, as a share of it.
TOLERANCE = 1e-3
MAX_STEPS = 60
#: Documents of one source and size that are ranked one by one; of larger groups, only those whose hashes start alike.
MAX_RANKED = 10_000


def word_count(text: Column) -> Column:
    """The number of words in a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def share_targets(sources: DataFrame, share: float, max_copies: int = 2) -> DataFrame:
    """Adds each source's ``target``: its part, by ``weight``, of ``share`` times all words.

    ``sources`` has a row per source with ``weight`` (above 0) and
    ``source_size``. A target stops at ``max_copies`` times its source's size,
    and the excess goes to the other sources by weight until none is above.
    Sources fill up in order of size per weight. Taking all before one as full
    gives a level of words per weight for the rest; the highest level that
    leaves its own source below the limit is the right one.
    """
    limit = F.col("source_size") * max_copies
    by_fill = Window.orderBy(F.col("source_size") / F.col("weight"), "source")
    done = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    budget = F.sum("source_size").over(everything) * share
    left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(done), F.lit(0))
    level = (budget - F.coalesce(F.sum(limit).over(done), F.lit(0))) / left
    levels = sources.withColumn("level", F.when(level * F.col("weight") < limit, level))
    highest = F.max("level").over(everything)
    target = F.least(limit.cast("double"), F.coalesce(highest * F.col("weight"), limit.cast("double")))
    return levels.withColumn("target", target).drop("level")


def mix(docs: DataFrame, targets: DataFrame, size: Column, source: Column, key: Column, max_copies: int = 2) -> DataFrame:
    """How often the mix takes each document.

    ``targets`` has a row per source: ``source``, ``source_size`` (its words)
    and ``target``. ``size``, ``source`` and ``key`` are columns of ``docs``;
    a hash of ``key`` and the row settles which of equally large documents get
    a copy more, so reruns agree. Of rows that are equal in all columns, just as
    many get one as are needed.

    Returns ``row`` (the document's own columns, as a struct), ``size``,
    ``source`` and ``copies``. A null source is a source like any other;
    documents without words are never taken.
    """
    # maps have no hash of their own
    told_apart = [F.to_json(F.struct(docs[c])) if "map<" in kind else docs[c] for c, kind in docs.dtypes]
    own = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), size.alias("size"), source.alias("source"), F.xxhash64(key, *told_apart).alias("key"))
    sized = materialize(own.select("source", "size", "key").where("size > 0"), "sizes")
    classes = materialize(sized.groupBy("source", "size").agg(F.count("*").alias("n")), "sizes")
    copies = materialize(_copies(classes, _tilts(classes, targets, max_copies), max_copies), "copies")
    cut = materialize(_cutoffs(sized, copies), "copies")
    taken = F.col("base") + F.when(F.col("key") <= F.col("cutoff"), 1).otherwise(0)
    joined = on_source(own, broadcast_if_small(cut), "left", "size")
    parted = F.coalesce((F.col("key") == F.col("cutoff")) & (F.col("needed") < F.col("equal")), F.lit(False))
    mixed = joined.where(~parted).select("row", "size", "source", F.coalesce(taken, F.lit(0)).cast("int").alias("copies"))
    if cut.where("needed < equal").isEmpty():
        return mixed
    # equal rows cannot be told apart, so they are counted and dealt out again
    rows = joined.where(parted).groupBy("source", "size", "key").agg(*[F.first(name).alias(name) for name in ("row", "base", "needed", "equal")])
    rows = rows.withColumn("place", F.explode(F.sequence(F.lit(1).cast("long"), "equal")))
    return mixed.union(rows.select("row", "size", "source", (F.col("base") + F.when(F.col("place") <= F.col("needed"), 1).otherwise(0)).cast("int")))


def take_copies(mixed: DataFrame) -> DataFrame:
    """The documents of a mix with their own columns, each as often as it is taken."""
    return mixed.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def on_source(left: DataFrame, right: DataFrame, how: str, *others: str) -> DataFrame:
    """Joins on the source, null to null, and other columns; keeps the left side's."""
    keys = ["source", *others]
    right = right.withColumnsRenamed({name: f"right_{name}" for name in keys})
    same = F.lit(True)
    for name in keys:
        same &= left[name].eqNullSafe(right[f"right_{name}"])
    return left.join(right, same, how).drop(*[f"right_{name}" for name in keys])


def _rate(max_copies: int) -> Column:
    """Copies per document at a tilt: between 0 and ``max_copies``, the common rate where the tilt is 0."""
    return max_copies / (1 + F.exp(-(F.col("start") + F.col("tilt") * F.col("size") / F.col("mean"))))


def _tilts(classes: DataFrame, targets: DataFrame, max_copies: int) -> DataFrame:
    """Newton's method for the tilt of every source, each step one sum over the table of sizes.

    The sum of words grows with the tilt, so every step also narrows an
    interval around the answer, and a Newton step that leaves it is replaced
    by the interval's middle. Sources that are taken whole have an infinite tilt.
    """
    means = classes.groupBy("source").agg((F.sum(F.col("size") * F.col("n")) / F.sum("n")).alias("mean"))
    everything = Window.partitionBy()
    common = F.sum("target").over(everything) / F.sum("source_size").over(everything) / max_copies
    common = F.greatest(F.lit(0.05), F.least(F.lit(0.95), common))
    full = F.col("target") >= F.col("source_size") * max_copies * (1 - 1e-9)
    state = targets.where("source_size > 0").select(
        "source", "target", F.log(common / (1 - common)).alias("start"), F.when(full, float("inf")).otherwise(0.0).alias("tilt"), F.lit(-1e6).alias("low"), F.lit(1e6).alias("high"), full.alias("done")
    )
    state = materialize(on_source(state, means, "inner"), "tilts")
    rate = _rate(max_copies)
    words = F.col("n") * F.col("size") * rate
    slope = words * (1 - rate / max_copies) * F.col("size") / F.col("mean")
    for _ in range(MAX_STEPS):
        sums = on_source(classes, state.where("NOT done"), "inner").groupBy("source").agg(F.sum(words).alias("words"), F.sum(slope).alias("slope"))
        at = on_source(state, sums, "left")
        above = F.col("words") > F.col("target")
        low, high = F.when(above, F.col("low")).otherwise(F.col("tilt")), F.when(above, F.col("tilt")).otherwise(F.col("high"))
        step = F.col("tilt") + F.try_divide(F.col("target") - F.col("words"), F.col("slope"))
        # no step is longer than the tilt itself and 4 more: beyond, the slope says little
        near = F.greatest(F.col("tilt") - F.abs("tilt") - 4, F.least(F.col("tilt") + F.abs("tilt") + 4, step))
        inside = (near > low) & (near < high)
        close = F.abs(F.col("words") - F.col("target")) <= TOLERANCE * F.col("target")
        moved = at.select(
            "source", "target", "start", "mean",
            F.when(F.col("done") | close, F.col("tilt")).when(inside, near).otherwise((low + high) / 2).alias("tilt"),
            F.when(F.col("done"), F.col("low")).otherwise(low).alias("low"),
            F.when(F.col("done"), F.col("high")).otherwise(high).alias("high"),
            (F.col("done") | F.coalesce(close, F.lit(True))).alias("done"),
        )
        state = materialize(moved, "tilts")
        if state.where("NOT done").isEmpty():
            break
    return state


def _copies(classes: DataFrame, tilts: DataFrame, max_copies: int) -> DataFrame:
    """The copies that all documents of one source and size get together.

    From the largest size down, the running sum of rates is rounded, so at no
    point more than half a document is missing or too much. The words still
    missing at the end are made up with the most frequent size of each power
    of two, largest first, like change in coins: a list of at most 63 per source.
    """
    wanted = F.col("n") * F.when(F.col("tilt") == float("inf"), F.lit(float(max_copies))).otherwise(_rate(max_copies))
    down = Window.partitionBy("source").orderBy(F.desc("size"))
    rated = on_source(classes, tilts, "inner").select("source", "size", "n", "target", F.sum(wanted).over(down).alias("sum"))
    rounded = F.floor(F.col("sum") + 0.5)
    first = rated.withColumn("copies", rounded - F.coalesce(F.lag(rounded).over(down), F.lit(0)))

    room = F.struct((F.col("n") * max_copies - F.col("copies")).alias("more"), F.col("copies").alias("less"), "size")
    coins = first.groupBy("source", F.floor(F.log2("size")).alias("band")).agg(F.max_by(room, "n").alias("coin"), F.sum(F.col("copies") * F.col("size")).alias("words"), F.first("target").alias("target"))
    by_source = coins.groupBy("source").agg((F.first("target") - F.sum("words")).alias("missing"), F.sort_array(F.collect_list(F.struct("coin.size", "coin.more", "coin.less")), asc=False).alias("coins"))
    change = F.expr("""
        aggregate(coins, named_struct('missing', missing, 'steps', array(named_struct('size', 0L, 'step', 0L))),
            (done, coin) -> named_struct(
                'missing', done.missing - coin.size * greatest(-coin.less, least(coin.more, cast(done.missing / coin.size AS BIGINT))),
                'steps', done.steps || array(named_struct('size', coin.size, 'step', greatest(-coin.less, least(coin.more, cast(done.missing / coin.size AS BIGINT)))))),
            done -> done.steps)
    """)
    steps = by_source.select("source", F.inline(change)).where("step != 0")
    all_copies = F.col("copies") + F.coalesce("step", F.lit(0))
    return on_source(first, steps, "left", "size").select("source", "size", "n", F.floor(all_copies / F.col("n")).alias("base"), (all_copies % F.col("n")).alias("extra"))


def _cutoffs(sized: DataFrame, copies: DataFrame) -> DataFrame:
    """Per source and size, the hash up to which a document gets a copy more than ``base``.

    It is the hash of the last one that does. ``equal`` documents have that
    hash, of which ``needed`` get the copy. Groups of more than ``MAX_RANKED``
    documents are first counted by the leading bits of their hashes, and only
    documents with the bits at which the wanted number is reached are ranked.
    """
    bits = F.greatest(F.lit(0), F.ceil(F.log2(F.col("n") / MAX_RANKED))).cast("int")
    wanted = copies.where("extra > 0").select("source", "size", "extra", bits.alias("bits"))
    start = F.when(F.col("bits") > 0, F.expr("shiftright(key, 64 - bits)")).otherwise(F.lit(0))
    large = on_source(sized, wanted.where("bits > 0"), "inner", "size").groupBy("source", "size", "extra", "bits", start.alias("start")).agg(F.count("*").alias("equal"))
    reached = _reached(large, "start").select("source", "size", F.col("needed").alias("extra"), "bits", F.col("start").alias("wanted"))
    reached = materialize(wanted.where("bits = 0").withColumn("wanted", F.lit(0).cast("long")).union(reached.select("source", "size", "extra", "bits", "wanted")), "copies")
    ranked = on_source(sized, broadcast_if_small(reached), "inner", "size").where(start == F.col("wanted"))
    last = _reached(ranked.groupBy("source", "size", "extra", "key").agg(F.count("*").alias("equal")), "key")
    return on_source(copies, last.select("source", "size", F.col("key").alias("cutoff"), "needed", "equal"), "left", "size").select("source", "size", "base", "cutoff", "needed", "equal")


def _reached(counts: DataFrame, order: str) -> DataFrame:
    """The row of each source and size at which the running sum of ``equal`` reaches ``extra``, and how many are ``needed`` of it."""
    up = Window.partitionBy("source", "size").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    needed = F.col("extra") - F.sum("equal").over(up) + F.col("equal")
    return counts.withColumn("needed", needed).where("needed BETWEEN 1 AND equal")
