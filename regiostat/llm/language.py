"""Language identification with error-correcting output codes.

Every language has a codeword of bits. One binary classifier for each bit
tells, by the n-grams of a text, whether its language has a 1 there. The
codeword that the classifiers' answers contradict least is the language, so a
few wrong answers do no harm; a text that contradicts two codewords almost
alike is flagged.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiostat.llm.words import LOWER, SPACE, TextBytes, parts_within

LENGTHS = (2, 3, 4)
#: Every n-gram is counted under one of so many numbers.
TABLE_BITS = 15
SMOOTHING = 0.5
#: How strongly a bit's mean evidence per n-gram counts, before it is squashed into a loss.
STEEPNESS = 12.0
LETTER = r"\p{L}"
UNKNOWN = "und"


def grams(texts: TextBytes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length, the number of every n-gram of bytes and the text it lies in; A-Z count as a-z."""
    data = LOWER[texts.data].astype(np.uint32)
    data[SPACE[texts.data]] = 0x20
    owner = np.repeat(np.arange(len(texts)), np.diff(texts.ends))
    for length in LENGTHS:
        count = max(0, len(data) - length + 1)
        hashed = np.full(count, length, np.uint32)
        for i in range(length):
            hashed = hashed * np.uint32(0x01000193) ^ data[i : i + count]
        inside = owner[:count] == owner[len(owner) - count :]
        yield ((hashed * np.uint32(0x9E3779B1)) >> np.uint32(32 - TABLE_BITS))[inside], owner[:count][inside]


def codewords(count: int, seed: int = 3) -> np.ndarray:
    """A row of 1 and -1 for each of ``count`` languages, as different from each other as the best of some random draws."""
    if count < 2:
        return np.ones((count, 1))
    if count <= 4:  # every way to part them
        parted = [[1 if number >> i & 1 else -1 for number in range(1, 1 << count) if number & 1] for i in range(count)]
        return np.array(parted, float)[:, :-1]
    random = np.random.default_rng(seed)
    best, widest = np.ones((count, 1)), -1.0
    for _ in range(200):
        drawn = random.choice([-1.0, 1.0], (count, math.ceil(10 * math.log2(count))))
        drawn = drawn[:, np.abs(drawn.sum(0)) < count]
        apart = (drawn.shape[1] - drawn @ drawn.T)[~np.eye(count, dtype=bool)].min() / 2
        if apart > widest:
            best, widest = drawn, apart
    return best


@dataclass(frozen=True)
class LanguageModel:
    """``weights`` has a column of evidence per bit of the codewords ``code``, one row for each n-gram number."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray

    def losses(self, evidence: np.ndarray) -> np.ndarray:
        """How much the mean evidence for each bit contradicts every language's codeword."""
        agreed = STEEPNESS * evidence[:, None, :] * self.code[None, :, :]
        return np.logaddexp(0, -agreed).sum(2)

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """The mean evidence of each whole text's n-grams, per bit."""
        sums, counts = np.zeros((len(texts), self.code.shape[1])), np.zeros(len(texts))
        for first, part in parts_within(texts, SPACE, 250_000):
            for gram, owner in grams(part):
                found, starts = np.unique(owner, return_index=True)
                if len(found):
                    sums[found + first] += np.add.reduceat(self.weights[gram], starts)
                    counts += np.bincount(owner + first, minlength=len(texts))
        return sums / np.maximum(counts, 1)[:, None]


def fit_languages(docs: DataFrame, max_documents: int = 20_000, max_languages: int = 1000) -> LanguageModel | None:
    """Learns from documents with ``key``, ``text`` and ``lang``; rows with a null language are left out.

    At most about ``max_documents`` of each of the ``max_languages`` most
    frequent languages are used, chosen by the hash of ``key``. The n-grams of
    a language are counted over these, and every language weighs the same in
    each classifier, however many documents it has. Without any there is no model.
    """
    known = docs.where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = known.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(max_languages).collect()
    if not sizes:
        return None
    languages = sorted(row["lang"] for row in sizes)
    shares = F.create_map(*[F.lit(x) for row in sizes for x in (row["lang"], min(1.0, max_documents / row["count"]))])
    used = known.where(F.pmod(F.xxhash64("key"), F.lit(1_000_003)) < F.try_element_at(shares, F.col("lang")) * 1_000_003)
    counted = used.select("lang", "text").mapInArrow(_counted(languages), "language int, gram int, n long")
    table = counted.groupBy("language", "gram").agg(F.sum("n").alias("n")).toArrow()  # at most languages x n-gram numbers
    counts = np.zeros((len(languages), 1 << TABLE_BITS))
    language, gram, n = (table[name].to_numpy() for name in ("language", "gram", "n"))
    counts[language, gram] = n

    everywhere = counts.sum(0) / max(1.0, counts.sum()) + 1 / counts.shape[1]
    likely = (counts + SMOOTHING * counts.shape[1] * everywhere) / (counts.sum(1, keepdims=True) + SMOOTHING * counts.shape[1] * everywhere.sum())
    code = codewords(len(languages))
    sides = [np.stack([likely[code[:, bit] == side].mean(0) if (code[:, bit] == side).any() else everywhere for bit in range(code.shape[1])], 1) for side in (1, -1)]
    return LanguageModel(languages, code, np.log(sides[0] / sides[1]).astype(np.float32))


def _counted(languages: list[str]) -> Callable:
    numbers = {name: i for i, name in enumerate(languages)}

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            language = np.array([numbers[name] for name in batch["lang"].to_pylist()], np.int64)
            for first, part in parts_within(batch["text"], SPACE):
                keys = [(language[owner + first] << TABLE_BITS) + gram for gram, owner in grams(part)]
                key, n = np.unique(np.concatenate(keys), return_counts=True)
                yield pa.RecordBatch.from_pydict({"language": pa.array(key >> TABLE_BITS, pa.int32()), "gram": pa.array(key & ((1 << TABLE_BITS) - 1), pa.int32()), "n": n})

    return counts


def identify_language(text: Column, model: LanguageModel | None, least_lead: float = 0.5) -> Column:
    """The language of each whole text: ``lang``, ``score`` between 0 and 1, and ``ambiguous``.

    The score is the share that the language's codeword has among all, by
    their losses; a text is ambiguous if it leads the next one by less than
    ``least_lead``. Texts that are null or have no letter are ``und`` with score 0, and so
    are all without a model.
    """
    nothing = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(True).alias("ambiguous"))
    if model is None:
        return nothing

    @F.arrow_udf("lang string, score double, ambiguous boolean")
    def found(texts: pa.Array) -> pa.Array:
        losses = model.losses(model.evidence(texts))
        shares = np.exp(losses.min(1, keepdims=True) - losses) if len(losses) else losses
        shares = shares / shares.sum(1, keepdims=True)
        best = shares.argmax(1) if len(shares) else np.zeros(0, np.int64)
        ranked = np.sort(np.hstack([np.zeros((len(shares), 1)), shares]), 1)
        lead = ranked[:, -1] - ranked[:, -2]
        return pa.StructArray.from_arrays([pa.array(model.languages, pa.string()).take(pa.array(best)), pa.array(ranked[:, -1]), pa.array(lead < least_lead)], ["lang", "score", "ambiguous"])

    return F.when(F.coalesce(text.rlike(LETTER), F.lit(False)), found(text)).otherwise(nothing)
