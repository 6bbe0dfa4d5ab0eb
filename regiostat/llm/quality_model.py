"""A quality classifier: ridge regression on random Fourier features of document statistics.

The random features make a linear model behave like one with a Gaussian kernel
over the statistics, while fitting it needs only sums over the labelled rows.
An isotonic curve turns its raw scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiostat.llm.words import SPACE, TextBytes, mixed, slices
from regiostat.session import materialize

STATISTICS = (
    "words", "bytes", "word_length", "longest_word", "upper", "lower", "digit", "space", "symbol", "stop", "exclamation", "accented", "lines", "distinct_words", "top_word", "capital_words", "marked_words",
)
BYTES = np.arange(256)
UPPER, LOWER, DIGIT = (BYTES >= 65) & (BYTES <= 90), (BYTES >= 97) & (BYTES <= 122), (BYTES >= 48) & (BYTES <= 57)
SYMBOL, STOP, EXCLAMATION = np.isin(BYTES, list(b"#*$%&|<>@{}[]=_^~\\/+")), np.isin(BYTES, list(b".,;:")), np.isin(BYTES, list(b"!?"))
FOLDS = 4


def statistics(texts: TextBytes) -> np.ndarray:
    """A row of ``STATISTICS`` per text: logarithms of sizes, and shares of bytes or words."""
    count, data = len(texts), texts.data
    starts, stops = texts.words()
    owner = texts.texts_of(starts)
    words, sizes = np.bincount(owner, minlength=count), np.diff(texts.ends)
    some_words, some_bytes = np.maximum(words, 1), np.maximum(sizes, 1)

    def share(kind: np.ndarray) -> np.ndarray:
        return texts.sums(kind.astype(np.int64), texts.ends[:-1], texts.ends[1:]) / some_bytes

    def of_words(which: np.ndarray) -> np.ndarray:
        return np.bincount(owner, which, count) / some_words

    longest = np.zeros(count)
    np.maximum.at(longest, owner, stops - starts)
    keys = texts.hashes(starts, stops) ^ mixed(owner.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys)
    runs = np.flatnonzero(np.append(True, np.diff(keys[order]) != 0)[: len(keys)])
    lengths, run_owner = np.diff(runs, append=len(keys)), owner[order[runs]]
    most = np.zeros(count)
    np.maximum.at(most, run_owner, lengths)
    last = data[stops - 1] if len(stops) else data[:0]
    first = data[starts] if len(starts) else data[:0]
    columns = {
        "words": np.log1p(words),
        "bytes": np.log1p(sizes),
        "word_length": np.bincount(owner, stops - starts, count) / some_words,
        "longest_word": np.log1p(longest),
        "upper": share(UPPER),
        "lower": share(LOWER),
        "digit": share(DIGIT),
        "space": share(SPACE),
        "symbol": share(SYMBOL),
        "stop": share(STOP),
        "exclamation": share(EXCLAMATION),
        "accented": share(BYTES >= 0xC0),
        "lines": share(BYTES == 0x0A) * some_bytes / some_words,
        "distinct_words": np.bincount(run_owner, minlength=count) / some_words,
        "top_word": most / some_words,
        "capital_words": of_words(UPPER[first]),
        "marked_words": of_words(SYMBOL[last] | EXCLAMATION[last]),
    }
    return np.stack([columns[name] for name in STATISTICS], 1)


@dataclass(frozen=True)
class FourierFeatures:
    """Random cosines whose products average to a Gaussian kernel of the scaled statistics."""

    mean: np.ndarray
    scale: np.ndarray
    size: int
    width: float
    seed: int

    def __call__(self, values: np.ndarray) -> np.ndarray:
        random = np.random.default_rng(self.seed)
        turns = random.normal(size=(len(self.mean), self.size)) / self.width
        shift = random.uniform(0, 2 * np.pi, self.size)
        # a text far outside the labelled ones counts as one at their edge
        scaled = np.clip((values - self.mean) / self.scale, -6, 6)
        waves = np.cos(scaled @ turns + shift) * np.sqrt(2 / self.size)
        return np.hstack([waves, np.ones((len(values), 1))])


@dataclass(frozen=True)
class QualityModel:
    """Scores statistics between 0 and 1; higher means label 1 is likelier."""

    features: FourierFeatures
    weights: np.ndarray
    raw: np.ndarray
    calibrated: np.ndarray

    def score(self, values: np.ndarray) -> np.ndarray:
        raw = self.features(values) @ self.weights
        # a thousandth of the raw score keeps the order on the flat steps of the curve
        return np.clip(0.999 * np.interp(raw, self.raw, self.calibrated) + 0.001 * np.clip(raw, 0, 1), 0, 1)


def document_statistics(text: Column) -> Column:
    """The ``STATISTICS`` of each whole text as an array; a null text counts as empty."""

    @F.arrow_udf("array<double>")
    def found(texts: pa.Array) -> pa.Array:
        rows = [statistics(TextBytes.of(part)) for part in slices(texts)]
        return _lists(np.concatenate(rows) if rows else np.zeros((0, len(STATISTICS))))

    return found(text)


def score_quality(measured: Column, model: QualityModel | None) -> Column:
    """The model's score for a column of ``document_statistics``; 0.5 without a model."""
    if model is None:
        return F.lit(0.5)

    @F.arrow_udf("double")
    def scored(rows: pa.Array) -> pa.Array:
        return pa.array(model.score(_matrix(rows)), pa.float64())

    return scored(measured)


def fit_quality(labelled: DataFrame, size: int = 256, width: float = 4.0, ridge: float = 1e-3, seed: int = 7, max_rows: int = 500_000) -> QualityModel | None:
    """Fits the classifier to rows of ``statistics`` and ``label`` (0 or 1), and ``key``.

    At most about ``max_rows`` labelled rows are used, chosen by the hash of
    ``key``, which also deals them into folds. Each task sums up the normal
    equations of its rows per fold. The model of all folds but one scores that
    one, and the isotonic curve is fitted to those scores, which no row had a
    part in itself. Rows with a null label are left out; without any labelled
    row there is no model.
    """
    labelled = labelled.where("label IS NOT NULL").withColumn("hash", F.xxhash64("key"))
    column = F.col("statistics")
    moments = [f(column[i]) for f in (F.avg, F.stddev_pop) for i in range(len(STATISTICS))]
    count, *values = labelled.agg(F.count("*"), *moments).first()
    if not count:
        return None
    mean, scale = np.array(values, float).reshape(2, -1)
    features = FourierFeatures(mean, np.maximum(scale, 1e-3), size, width, seed)
    part = min(1.0, max_rows / count)
    sample = labelled.where((F.pmod("hash", F.lit(1_000_003)) < part * 1_000_003)).select("statistics", F.col("label").cast("double"), F.pmod(F.shiftright("hash", 32), F.lit(FOLDS)).alias("fold"))
    # written first, so that only the sample is read by few tasks
    used = materialize(sample, "labelled")
    rows = used.coalesce(16).mapInArrow(_normal_equations(features), "fold int, sums binary").collect()
    sums = np.zeros((FOLDS, size + 2, size + 2))
    for row in rows:
        sums[row["fold"]] += np.frombuffer(row["sums"]).reshape(size + 2, size + 2)
    total = sums.sum(0)
    weights = np.stack([_solved(total - own if len(rows) > 1 else total, ridge) for own in sums])

    scored = used.mapInArrow(_held_out_scores(features, weights), "bin double, label double")
    bins = scored.groupBy("bin").agg(F.avg("label").alias("label"), F.count("*").cast("double").alias("weight"))
    curve = IsotonicRegression(featuresCol="bin", labelCol="label", weightCol="weight").fit(bins)
    return QualityModel(features, _solved(total, ridge), curve.boundaries.toArray(), curve.predictions.toArray())


def _normal_equations(features: FourierFeatures) -> Callable:
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((FOLDS, features.size + 2, features.size + 2))
        for batch in batches:
            rows = np.hstack([features(_matrix(batch["statistics"])), batch["label"].to_numpy(zero_copy_only=False)[:, None]])
            folds = batch["fold"].to_numpy(zero_copy_only=False)
            for fold in range(FOLDS):
                own = rows[folds == fold]
                sums[fold] += own.T @ own
        yield pa.RecordBatch.from_pydict({"fold": pa.array(range(FOLDS), pa.int32()), "sums": [x.tobytes() for x in sums]})

    return summed


def _solved(sums: np.ndarray, ridge: float) -> np.ndarray:
    """The ridge weights from sums of products; the last row and column are the label's."""
    own = sums[:-1, :-1]
    penalty = np.eye(len(own)) * (ridge * max(1.0, own[-1, -1]))
    penalty[-1, -1] = 1e-9
    return np.linalg.solve(own + penalty, sums[:-1, -1])


def _held_out_scores(features: FourierFeatures, weights: np.ndarray) -> Callable:
    """The score of each row by the model that has not seen its fold, rounded to a thousandth."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            folds = batch["fold"].to_numpy(zero_copy_only=False)
            raw = (features(_matrix(batch["statistics"])) * weights[folds]).sum(1)
            yield pa.RecordBatch.from_pydict({"bin": np.round(np.clip(raw, -1, 2), 3), "label": batch["label"]})

    return scored


def _matrix(rows: pa.Array) -> np.ndarray:
    return rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1) if len(rows) else np.zeros((0, len(STATISTICS)))


def _lists(values: np.ndarray) -> pa.Array:
    ends = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.ravel()))
