"""Words, lines and n-grams of many texts at once, as numpy arrays over their UTF-8 bytes.

Nothing here makes a Python object per word. Spans are hashed to 64 bits from
the spans' bytes, so equal words have equal hashes wherever they occur.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: A-Z to a-z; all other bytes stay.
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
BASE = np.uint64(0x9E3779B97F4A7C15)
SLICE_BYTES = 1_000_000
#: Bytes whose running sums are in memory at once.
BLOCK_BYTES = 1 << 20
#: 1 for each byte that starts a code point.
CHARACTERS = ((np.arange(256) & 0xC0) != 0x80).astype(np.int64)


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive parts of an array of texts, each of about ``size`` bytes or one longer text."""
    texts = texts.cast(pa.large_string()).fill_null("")
    ends = _offsets(texts)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + size, "right")) - 1)
        yield texts.slice(first, last - first)
        first = last


def parts_within(texts: pa.Array, gap: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, TextBytes]]:
    """Texts in parts of about ``size`` bytes, longer ones cut before a byte that ``gap`` marks.

    Each part comes with the number of its first text. The parts of one long
    text share that number, so counts of words over them add up.
    """
    first = 0
    for part in slices(texts, size):
        whole = TextBytes.of(part)
        if len(part) > 1 or len(whole.data) <= 2 * size:
            yield first, whole
        else:
            start = 0
            while start < len(whole.data):
                stop = start + size
                while stop < len(whole.data) and not (found := gap[whole.data[stop : stop + size]]).any():
                    stop += size
                stop = stop + int(found.argmax()) if stop < len(whole.data) else len(whole.data)
                yield first, TextBytes(whole.data[start:stop], np.array([0, stop - start]))
                start = stop
        first += len(part)


@dataclass(frozen=True)
class TextBytes:
    """The bytes of some texts one after another; text ``i`` spans ``ends[i]`` to ``ends[i + 1]``."""

    data: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TextBytes:
        """Takes an array that ``slices`` gave."""
        ends = _offsets(texts)
        buffer = texts.buffers()[2]
        data = np.frombuffer(buffer, np.uint8)[ends[0] : ends[-1]] if buffer else np.zeros(0, np.uint8)
        return cls(data, ends - ends[0])

    def __len__(self) -> int:
        return len(self.ends) - 1

    def spans(self, gap: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the longest runs of bytes outside ``gap``, never across texts."""
        inside = ~gap
        starts, stops = inside.copy(), inside.copy()
        starts[1:] &= gap[:-1]
        stops[:-1] &= gap[1:]
        first = self.ends[:-1][np.diff(self.ends) > 0]
        starts[first] = inside[first]
        last = self.ends[1:][np.diff(self.ends) > 0] - 1
        stops[last] = inside[last]
        return np.flatnonzero(starts), np.flatnonzero(stops) + 1

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Spans of the words: runs without a space or a control character from tab to carriage return."""
        return self.spans(SPACE[self.data])

    def texts_of(self, starts: np.ndarray) -> np.ndarray:
        """The number of the text that each span lies in."""
        return np.searchsorted(self.ends, starts, "right") - 1

    def sums(self, values: np.ndarray, starts: np.ndarray, stops: np.ndarray, powers: tuple[np.ndarray, np.ndarray] | None = None) -> np.ndarray:
        """The sum over each span's bytes of what ``values`` has for them; spans are in order and don't overlap.

        ``powers`` has a factor for each place in a block of ``BLOCK_BYTES``,
        and one for each block. Only one block is summed up at a time, so a
        very long text takes little more memory than its own bytes.
        """
        before = [np.zeros(len(places), values.dtype) for places in (starts, stops)]
        done = np.zeros(1, values.dtype)
        for block, first in enumerate(range(0, len(self.data) + 1, BLOCK_BYTES)):
            own = values[self.data[first : first + BLOCK_BYTES]]
            total = running(own * powers[0][: len(own)] if powers else own)
            factor = powers[1][block : block + 1] if powers else 1
            for places, out in zip((starts, stops), before, strict=True):
                low, high = np.searchsorted(places, [first, first + BLOCK_BYTES])
                out[low:high] = done + total[places[low:high] - first] * factor
            done = done + total[-1:] * factor
        return before[1] - before[0]

    def hashes(self, starts: np.ndarray, stops: np.ndarray, lower: bool = False) -> np.ndarray:
        """A 64-bit hash of each span's bytes, with A-Z as a-z if ``lower``; spans are in order and don't overlap."""
        codes, powers, inverses = _tables()
        blocks = len(self.data) // BLOCK_BYTES + 1
        total = self.sums(codes[LOWER] if lower else codes, starts, stops, (powers[:-1], _powers(powers[-1], blocks)))
        shifted = total * inverses[starts % BLOCK_BYTES] * _powers(inverses[-1], blocks)[starts // BLOCK_BYTES]
        return mixed(shifted + (stops - starts).astype(np.uint64))


def running(values: np.ndarray) -> np.ndarray:
    """Sums of the first 0, 1, 2, ... values."""
    out = np.zeros(len(values) + 1, values.dtype)
    np.cumsum(values, out=out[1:])
    return out


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values so that their order is as good as random; different values stay different."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def rolling(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every window of ``length`` consecutive values."""
    count = max(0, len(hashes) - length + 1)
    out = np.zeros(count, np.uint64)
    for k in range(length if count else 0):
        out = out * BASE + hashes[k : k + count]
    return mixed(out)


def repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur twice or more."""
    order = np.argsort(keys)
    same = np.diff(keys[order]) == 0 if len(keys) else np.zeros(0, bool)
    out = np.zeros(len(keys), bool)
    out[order[1:][same]] = out[order[:-1][same]] = True
    return out


def _offsets(texts: pa.Array) -> np.ndarray:
    if not len(texts):
        return np.zeros(1, np.int64)
    return np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]


def _powers(base: np.uint64, count: int) -> np.ndarray:
    """The first powers of a 64-bit number, from 1 on."""
    out = np.full(count, base)
    out[0] = 1
    return np.cumprod(out)


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A code per byte value; the powers of ``BASE`` and of its inverse up to that of a whole block."""
    codes = mixed(np.arange(1, 257, dtype=np.uint64) * BASE)
    inverse = np.uint64(pow(int(BASE), -1, 1 << 64))
    return codes, _powers(BASE, BLOCK_BYTES + 1), _powers(inverse, BLOCK_BYTES + 1)
