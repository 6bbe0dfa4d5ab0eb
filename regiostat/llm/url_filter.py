"""URL filters: listed rules first, and a character language model for all other URLs."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Characters that the model sees at once: the one it judges and those before it.
ORDER = 5
#: Weight of the shorter context's estimate, in characters seen.
SMOOTHING = 4.0
ALPHABET = 256
EDGE = " "
#: Characters and their contexts are counted under one of so many numbers, so the models never grow.
SLOTS = 1 << 17


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, with A-Z lower-cased; else empty."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark or hash; else empty."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column, otherwise: Column | str = "") -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(otherwise)


def matching_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest rule that fits, or null.

    A rule is a host and the start of a path, like ``example.com/news/``. It
    fits the host and all its subdomains.
    """
    found = []
    for rule in sorted(rules, key=lambda rule: (-len(rule), rule)):
        name, slash, start = rule.partition("/")
        found.append(F.when(((host == name) | host.endswith("." + name)) & path.startswith(slash + start), F.lit(rule)))
    return F.coalesce(*found, F.lit(None).cast("string"))


def judge_urls(urls: DataFrame, blocked: Sequence[str], allowed: Sequence[str], url_column: str = "url") -> DataFrame:
    """A verdict for every URL.

    URLs that a rule decides teach two variable-order Markov models of
    characters, one of allowed and one of blocked URLs. They read everything
    after the scheme, or all of a text without one. Any other URL is
    judged by the mean difference of its characters' log-likelihoods. The
    threshold is the one that best separates a fifth of the decided URLs, which
    the models did not learn from; both kinds of error count alike there.

    Returns ``row`` (the columns of ``urls``, as a struct), ``host``, ``path``,
    ``rule``, ``score`` (null where a rule decides) and ``verdict``. A null URL
    counts as empty. If the rules decide URLs of one kind only, or none,
    nothing tells the others apart: they score 0 and are allowed.
    """
    url = urls[url_column]
    split = urls.select(F.struct(*[urls[c] for c in urls.columns]).alias("row"), url_host(url).alias("host"), url_path(url).alias("path"), F.coalesce(_after_scheme(url, url), F.lit("")).alias("text"))
    ruled = split.withColumn("rule", matching_rule(F.col("host"), F.col("path"), [*blocked, *allowed])).withColumn("allow", F.when(F.col("rule").isNotNull(), F.col("rule").isin(*allowed)))
    tested = F.pmod(F.xxhash64("text"), F.lit(5)) == 0
    counts = _slot_counts(ruled.where(F.col("allow").isNotNull() & ~tested))
    score, least = F.lit(0.0), 0.0
    if all(map(any, counts)):
        score = _difference(F.col("text"), counts)
        least = _threshold(ruled.where(F.col("allow").isNotNull() & tested).select("allow", score.alias("score")))
    scored = ruled.withColumn("score", F.when(F.col("rule").isNull(), score))
    verdict = F.when(F.coalesce("allow", F.col("score") >= least), "allow").otherwise("block")
    return scored.select("row", "host", "path", "rule", "score", verdict.alias("verdict"))


def _grams(text: Column) -> Column:
    """Every character of a text, and one for its end, with the ``ORDER - 1`` before it."""
    letters = F.split(F.concat(F.lit(EDGE * (ORDER - 1)), text, F.lit(EDGE)), "")
    places = F.sequence(F.lit(0), F.length(text))
    # named by a lambda, so that a text is split once, not for each of its characters
    return F.transform(F.array(letters), lambda own: F.transform(places, lambda i: F.concat(*[F.get(own, i + k) for k in range(ORDER)])))[0]


def _slots(gram: Column) -> list[tuple[Column, Column]]:
    """For each context length, the numbers of the last character with its context and of the context alone."""
    parts = [(F.substring(gram, ORDER - size + 1, size), F.substring(gram, ORDER - size + 1, size - 1)) for size in range(1, ORDER + 1)]
    return [tuple(F.pmod(F.xxhash64(F.lit(kind), part), F.lit(SLOTS)) for kind, part in enumerate(pair)) for pair in parts]


def _slot_counts(learned: DataFrame) -> list[list[int]]:
    """How often each number occurs in allowed and in blocked URLs: two lists of ``SLOTS`` counts."""
    grams = learned.select("allow", F.explode(_grams(F.col("text"))).alias("gram"))
    seen = grams.groupBy("gram").agg(F.count_if("allow").alias("allowed"), F.count_if(~F.col("allow")).alias("blocked"))
    slots = F.array(*[slot for pair in _slots(F.col("gram")) for slot in pair])
    sums = seen.select("allowed", "blocked", F.explode(slots).alias("slot")).groupBy("slot").agg(F.sum("allowed"), F.sum("blocked"))
    counts = [[0] * SLOTS, [0] * SLOTS]
    for slot, *both in sums.collect():  # at most SLOTS rows
        for own, n in zip(counts, both, strict=True):
            own[slot] = n
    return counts


def _difference(text: Column, counts: list[list[int]]) -> Column:
    """How much likelier the characters of a text are in allowed URLs, as the mean logarithm.

    The estimate of each context length is drawn towards that of the next
    shorter one, the more the less often the context was seen.
    """
    allowed, blocked = (F.split(F.lit(",".join(map(str, own))), ",").cast("array<double>") for own in counts)

    def likely(gram: Column, table: Column) -> Column:
        chance = F.lit(1 / ALPHABET)
        for seen, context in _slots(gram):
            chance = (F.get(table, seen) + SMOOTHING * chance) / (F.get(table, context) + SMOOTHING)
        return chance

    def total(tables: Column) -> Column:
        return F.aggregate(_grams(text), F.lit(0.0), lambda done, gram: done + F.log(likely(gram, tables["allowed"]) / likely(gram, tables["blocked"])))

    # named by a lambda, so that the plan holds the counts as one constant
    tables = F.array(F.struct(allowed.alias("allowed"), blocked.alias("blocked")))
    return F.transform(tables, total)[0] / (F.length(text) + 1)


def _threshold(scores: DataFrame) -> float:
    """The score from which URLs are allowed, with the least sum of both error rates.

    Scores are counted by hundredths. The threshold lies halfway between the
    two neighbouring scores that it tells apart.
    """
    bins = scores.groupBy(F.floor(F.col("score") * 100).alias("bin")).agg(*[F.count_if(F.col("allow") == own).alias(name) for name, own in (("good", True), ("bad", False))])
    up, everything = Window.orderBy("bin"), Window.partitionBy()
    below = up.rowsBetween(Window.unboundedPreceding, -1)
    lost = F.try_divide(F.coalesce(F.sum("good").over(below), F.lit(0)), F.sum("good").over(everything))
    stopped = F.try_divide(F.coalesce(F.sum("bad").over(below), F.lit(0)), F.sum("bad").over(everything))
    middle = (F.col("bin") + F.coalesce(F.lag("bin").over(up) + 1, F.col("bin"))) / 200
    best = bins.select(middle.alias("middle"), (lost - stopped).alias("error")).where("error IS NOT NULL").orderBy("error", F.abs("middle")).first()
    return best["middle"] if best else 0.0
