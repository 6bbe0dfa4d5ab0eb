"""Token counts of texts under a sentencepiece merge vocabulary, merged in numpy arrays."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from regiostat.llm.words import slices

SPACE_MARK = "▁"
WORD_BREAK = re.compile(f"(?<=[^{SPACE_MARK}])(?={SPACE_MARK})")
NO_MERGE = np.iinfo(np.int32).max
MAX_CACHED_WORDS = 500_000


@dataclass(frozen=True)
class MergeTable:
    """The merges of a vocabulary: pairs of piece ids, and the piece that each pair makes.

    A piece's rank is its place by descending score; of all pairs in a
    sequence, the one whose result has the lowest rank merges first, at its
    leftmost place. ``settled`` marks pieces whose merges can all be applied at
    once: no piece of a lower rank begins or ends with them.
    """

    characters: np.ndarray
    neighbours: np.ndarray
    ranks: np.ndarray
    pairs: np.ndarray
    merged: np.ndarray
    settled: np.ndarray

    @classmethod
    def load(cls, model: SentencePieceProcessor) -> MergeTable:
        size = model.get_piece_size()
        if not any(model.is_byte(i) for i in range(size)):
            raise ValueError("the vocabulary has no byte tokens")
        plain = [i for i in range(size) if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i) or model.is_unused(i))]
        ids = {model.id_to_piece(i): i for i in plain}
        if any(SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in ids):
            raise ValueError("the vocabulary has pieces with a space after another character")
        # the last entry is for the result -1 of pairs that make no piece
        ranks = np.full(size + 1, NO_MERGE, np.int64)
        ranks[sorted(plain, key=lambda i: (-model.get_score(i), i))] = np.arange(len(plain))
        characters = np.full(0x110000, -1, np.int64)
        pairs, settled, neighbours = {}, np.ones(size + 1, bool), set()
        for piece, i in ids.items():
            if len(piece) == 1:
                characters[ord(piece)] = i
            for cut in range(1, len(piece)):
                neighbours.add(ord(piece[cut - 1]) << 32 | ord(piece[cut]))
                left, right = ids.get(piece[:cut]), ids.get(piece[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = i
                settled[[part for part in (left, right) if part is not None and ranks[part] > ranks[i]]] = False
        keys = np.array(sorted(pairs), np.int64)
        merged = np.array([pairs[key] for key in keys.tolist()], np.int64)
        return cls(characters, np.array(sorted(neighbours), np.int64), ranks, keys, merged, settled)

    def side_by_side(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether some piece holds the two code points next to each other."""
        keys = left.astype(np.int64) << 32 | right
        return self.neighbours[np.minimum(np.searchsorted(self.neighbours, keys), len(self.neighbours) - 1)] == keys

    def results(self, symbols: np.ndarray, group: np.ndarray, at: np.ndarray | None = None) -> np.ndarray:
        """The piece that each symbol (or those at ``at``) makes with the next one of its group, or -1."""
        at = np.arange(len(symbols)) if at is None else at
        after = np.minimum(at + 1, len(symbols) - 1)
        keys = np.where((after > at) & (group[after] == group[at]), symbols[at] << 32 | symbols[after], -1)
        found = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[found] == keys, self.merged[found], -1)


class TokenCounter:
    """Counts tokens by merging all sequences of a batch in step.

    A text is cut into words before each space after another character, where
    no piece of the vocabulary reaches across. The characters of a batch's
    distinct new words form one ragged array, cut further between characters
    that no piece holds side by side. In each step every sequence merges its
    lowest-ranked pair, all at the same time; when a sequence has no pair left,
    its surviving symbols are counted. A character outside the vocabulary
    counts a token per UTF-8 byte.
    """

    def __init__(self, path: str) -> None:
        self.model = SentencePieceProcessor(model_file=path)
        self.table = MergeTable.load(self.model)
        self._counts: dict[str, int] = {}

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text, without begin and end tokens."""
        words = [_words(self.model.normalize(text)) for text in texts]
        new = {word for own in words for word in own}.difference(self._counts)
        if len(self._counts) + len(new) > MAX_CACHED_WORDS:
            self._counts.clear()
            new = {word for own in words for word in own}
        new = list(new)
        self._counts.update(zip(new, self.merge(new).tolist(), strict=True))
        return [sum([self._counts[word] for word in own]) for own in words]

    def merge(self, words: list[str]) -> np.ndarray:
        """The number of tokens of each word, none of them empty."""
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        owner = np.repeat(np.arange(len(words)), [len(word) for word in words])
        symbols = self.table.characters[codes]
        sizes = 1 + (codes > 0x7F).astype(np.int64) + (codes > 0x7FF) + (codes > 0xFFFF)
        tokens = np.bincount(owner, np.where(symbols < 0, sizes, 0), len(words)).astype(np.int64)

        joins = (owner[1:] == owner[:-1]) & self.table.side_by_side(codes[:-1], codes[1:])
        group = np.cumsum(np.append(False, ~joins)[: len(codes)])
        known = symbols >= 0
        owner, symbols, group = owner[known], symbols[known], group[known]
        made = self.table.results(symbols, group)
        while len(symbols):
            ranks = self.table.ranks[made]
            starts = np.flatnonzero(np.diff(group, prepend=-1))
            best = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(group)))
            done = best == NO_MERGE
            tokens += np.bincount(owner[done], minlength=len(words))

            first = _chosen(np.flatnonzero((ranks == best) & ~done), group, self.table.settled[made])
            symbols[first] = made[first]
            keep = ~done
            keep[first + 1] = False
            changed = np.zeros(len(symbols), bool)
            for back in (0, 1, 2):  # the symbol before may be the second half of another merge
                changed[np.maximum(first - back, 0)] = True
            owner, symbols, group, made, changed = (x[keep] for x in (owner, symbols, group, made, changed))
            again = np.flatnonzero(changed)
            made[again] = self.table.results(symbols, group, again)
        return tokens


def _chosen(hits: np.ndarray, group: np.ndarray, settled: np.ndarray) -> np.ndarray:
    """The pairs to merge now: of each group the first, or all that do not overlap if the piece is settled."""
    if not len(hits):
        return hits
    first = np.diff(group[hits], prepend=-1) != 0
    run_starts = np.flatnonzero(np.diff(hits, prepend=-2) != 1)
    place = np.arange(len(hits)) - np.repeat(run_starts, np.diff(run_starts, append=len(hits)))
    return hits[first | (settled[hits] & (place % 2 == 0))]


def _words(text: str) -> list[str]:
    if not text:
        return []
    if SPACE_MARK * 2 in text or "\0" in text:
        return WORD_BREAK.split(text)
    return text.replace(SPACE_MARK, "\0" + SPACE_MARK).lstrip("\0").split("\0")


@lru_cache(maxsize=1)
def token_counter(path: str) -> TokenCounter:
    """The counter of a model file, kept for the later tasks of a worker."""
    return TokenCounter(path)


def count_tokens(text: Column, model_path: str) -> Column:
    """The number of tokens of each whole text; null and empty texts have none.

    ``model_path`` names a sentencepiece merge model with byte tokens, at the
    same path on every executor.
    """

    @F.arrow_udf("long")
    def counted(texts: pa.Array) -> pa.Array:
        counter = token_counter(model_path)
        counts = [n for part in slices(texts) for n in counter.count(part.to_pylist())]
        return pa.array(counts, pa.int64())

    return counted(text)
