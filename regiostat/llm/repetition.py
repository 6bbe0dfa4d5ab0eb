"""Quality rules that measure how much of a text repeats itself."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiostat.llm.words import CHARACTERS, TextBytes, mixed, repeated, rolling, running, slices

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>")).astype(np.int64)


@dataclass(frozen=True)
class RepetitionRules:
    """The largest share of a text's word characters that may lie in repeated parts.

    ``ngrams`` has a share for each n-gram length in words: characters of words
    inside an n-gram that the text holds twice or more, its first occurrence
    included. ``lines`` is the share in lines equal to an earlier line. A text
    also needs ``min_words`` words, and no more than ``max_window_percent``
    percent of its words in repeated windows of ``window`` words.
    """

    ngrams: tuple[tuple[int, float], ...] = ((5, 0.35), (10, 0.25), (20, 0.2))
    lines: float = 0.2
    min_words: int = 20
    window: int = 8
    max_window_percent: int = 30


FIELDS = {
    "n_words": pa.int64(),
    "word_chars": pa.int64(),
    "n_symbols": pa.int64(),
    "n_dup_lines": pa.int64(),
    "n_repeat_words": pa.int64(),
    "dup_line_chars": pa.int64(),
    "dup_ngram_chars": pa.list_(pa.int64()),
    "base_failed": pa.bool_(),
    "kept": pa.bool_(),
}
RESULT_TYPE = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "dup_line_chars long, dup_ngram_chars array<long>, base_failed boolean, kept boolean"
)


def repetition(text: Column, rules: RepetitionRules = RepetitionRules()) -> Column:
    """What repeats in each text, and whether the rules keep it, as a struct.

    Null and empty texts have no words and are not kept. Texts are measured
    whole, each on its own, so repeated rows get the same result.
    """

    @F.arrow_udf(RESULT_TYPE)
    def measured(texts: pa.Array) -> pa.Array:
        parts = [_measure(TextBytes.of(part), rules) for part in slices(texts)]
        columns = [pa.concat_arrays([pa.array(part[name], kind) for part in parts]) if parts else pa.array([], kind) for name, kind in FIELDS.items()]
        return pa.StructArray.from_arrays(columns, list(FIELDS))

    return measured(text)


def drop_repetitive(docs: DataFrame, text: str = "text", rules: RepetitionRules = RepetitionRules()) -> DataFrame:
    """The rows whose text the rules keep, with the columns they came with."""
    return docs.where(repetition(docs[text], rules)["kept"])


def _measure(texts: TextBytes, rules: RepetitionRules) -> dict[str, np.ndarray]:
    count = len(texts)
    starts, stops = texts.words()
    owner = texts.texts_of(starts)
    chars = texts.sums(CHARACTERS, starts, stops)

    def per_text(owners: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.bincount(owners, values, count).astype(np.int64)

    words, word_chars = np.bincount(owner, minlength=count), per_text(owner, chars)
    salt = mixed(owner.astype(np.uint64) + np.uint64(1))
    hashes = texts.hashes(starts, stops)

    def covered(length: int) -> np.ndarray:
        """Which words lie in a window of ``length`` words that their text holds twice or more."""
        windows = max(0, len(hashes) - length + 1)
        whole = np.flatnonzero(owner[:windows] == owner[len(owner) - windows :])
        again = whole[repeated(rolling(hashes, length)[whole] ^ salt[whole])]
        edges = np.bincount(again, minlength=len(hashes) + 1) - np.bincount(again + length, minlength=len(hashes) + 1)[: len(hashes) + 1]
        return np.cumsum(edges)[: len(hashes)] > 0

    dup_lines, dup_line_chars = _repeated_lines(texts, running(chars), starts)
    repeat_words = per_text(owner, covered(rules.window))
    ngram_chars = [per_text(owner, chars * covered(length)) for length, _ in rules.ngrams]
    failed = (words < rules.min_words) | (100 * repeat_words > rules.max_window_percent * words)
    kept = ~failed & (dup_line_chars <= rules.lines * word_chars)
    for (_, share), inside in zip(rules.ngrams, ngram_chars, strict=True):
        kept &= inside <= share * word_chars
    return {
        "n_words": words,
        "word_chars": word_chars,
        "n_symbols": texts.sums(SYMBOLS, texts.ends[:-1], texts.ends[1:]),
        "n_dup_lines": dup_lines,
        "n_repeat_words": repeat_words,
        "dup_line_chars": dup_line_chars,
        "dup_ngram_chars": list(np.stack(ngram_chars, 1)) if ngram_chars else [[]] * count,
        "base_failed": failed,
        "kept": kept,
    }


def _repeated_lines(texts: TextBytes, chars_before: np.ndarray, word_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per text, the lines with a word that equal an earlier line, and the word characters in them."""
    starts, stops = texts.spans(texts.data == 0x0A)
    first, last = np.searchsorted(word_starts, starts), np.searchsorted(word_starts, stops)
    worded = last > first
    starts, stops, first, last = starts[worded], stops[worded], first[worded], last[worded]
    owner = texts.texts_of(starts)
    keys = texts.hashes(starts, stops) ^ mixed(owner.astype(np.uint64) + np.uint64(1))
    again = np.ones(len(keys), bool)
    again[np.unique(keys, return_index=True)[1]] = False
    chars = (chars_before[last] - chars_before[first]) * again
    return np.bincount(owner, again, len(texts)).astype(np.int64), np.bincount(owner, chars, len(texts)).astype(np.int64)
