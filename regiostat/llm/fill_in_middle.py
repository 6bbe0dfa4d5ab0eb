"""Fill-in-the-middle: training texts whose middle part is moved to the end.

A document is cut in three at random places between its words. Where they
are follows from word counts, and texts share many passages, so a text is
first divided into chunks that depend on their content only. Each distinct
chunk is counted once; the counts of a text's chunks add up to the place of a cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LETTERS = np.array([chr(byte).isalpha() and byte < 128 for byte in range(256)])
CONTINUED = (np.arange(256) & 0xC0) == 0x80
#: A random number for each byte value; a window of bytes is hashed to the sum of theirs, each shifted by its place.
GEAR = np.random.default_rng(5).integers(0, 1 << 32, 256, np.uint32)
WINDOW = 16
#: A chunk ends where this many bits of the hash are zero: once in 512 bytes.
END_BITS = 9
#: Longer chunks are cut, save inside a character.
MAX_CHUNK = 65_536
SCAN_BYTES = 1_000_000
MAX_CACHE_BYTES = 64_000_000


@dataclass(frozen=True)
class Chunk:
    """What is known of a chunk: its units and characters, and whether letters lie at its borders."""

    units: int
    characters: int
    starts_in_word: bool
    ends_in_word: bool


def chunk_ends(data: np.ndarray) -> np.ndarray:
    """Where the chunks of a text end, by the bytes just before; never inside a character."""
    found = []
    for start in range(0, len(data), SCAN_BYTES):
        before = min(start, WINDOW)
        part = data[start - before : start + SCAN_BYTES]
        hashes, width = GEAR[part], 1
        while width < WINDOW:
            further = hashes.copy()
            further[width:] += hashes[:-width] << np.uint32(width)
            hashes, width = further, 2 * width
        ends = hashes >> np.uint32(32 - END_BITS) == 0
        ends[1:] &= hashes[1:] != hashes[:-1]  # not at every byte of a long run
        found.append(np.flatnonzero(ends[before:]) + start + 1)
    if not found:
        return np.zeros(0, np.int64)
    ends = np.concatenate(found)
    ends = np.append(ends[ends < len(data)], len(data))
    gaps = np.diff(ends, prepend=0)
    extra = [np.arange(end - gap + MAX_CHUNK, end, MAX_CHUNK) for end, gap in zip(ends[gaps > MAX_CHUNK], gaps[gaps > MAX_CHUNK], strict=True)]
    ends = np.unique(np.concatenate([ends, *extra]))
    return ends[np.append(~CONTINUED[data[ends[:-1]]], True)]


def unit_starts(chunk: np.ndarray) -> np.ndarray:
    """Which bytes start a unit: the first letter of each word, and every other character."""
    letters = LETTERS[chunk]
    starts = ~letters & ~CONTINUED[chunk]
    starts[:1] |= letters[:1]
    starts[1:] |= letters[1:] & ~letters[:-1]
    return starts


class ChunkCounts(dict):
    """Counts by the bytes of a chunk. Chunks with equal hashes are told apart, as the bytes are the key."""

    def __init__(self) -> None:
        super().__init__()
        self.size = 0

    def __missing__(self, chunk: bytes) -> Chunk:
        data = np.frombuffer(chunk, np.uint8)
        found = Chunk(int(unit_starts(data).sum()), len(data) - int(CONTINUED[data].sum()), bool(LETTERS[data[0]]), bool(LETTERS[data[-1]]))
        if self.size > MAX_CACHE_BYTES:
            self.clear()
            self.size = 0
        self.size += len(chunk) + 200
        self[chunk] = found
        return found


def cut_text(text: bytes, draws: tuple[int, int], known: ChunkCounts) -> tuple[int, int, int]:
    """The units of a text, and the characters before its first and its second cut.

    Each draw, modulo the number of units plus 1, is the number of units before a cut.
    """
    data = np.frombuffer(text, np.uint8)
    ends = chunk_ends(data).tolist()
    starts = [0, *ends[:-1]] if ends else []
    units, characters, inside = [0], [0], False
    for start, end in zip(starts, ends, strict=True):
        chunk = known[text[start:end]]
        # a word that goes on from the last chunk is counted there
        units.append(units[-1] + chunk.units - (inside and chunk.starts_in_word))
        characters.append(characters[-1] + chunk.characters)
        inside = chunk.ends_in_word

    def place(wanted: int) -> int:
        if wanted == units[-1]:
            return characters[-1]
        at = int(np.searchsorted(units, wanted, "right")) - 1  # the chunk in which the next unit starts
        chunk = data[starts[at] : ends[at]]
        begins = unit_starts(chunk)
        if at and LETTERS[data[starts[at] - 1]] and LETTERS[chunk[0]]:
            begins[0] = False
        offset = int(np.flatnonzero(begins)[wanted - units[at]])
        return characters[at] + offset - int(CONTINUED[chunk[:offset]].sum())

    first, second = sorted(draw % (units[-1] + 1) for draw in draws)
    return units[-1], place(first), place(second)


def _cuts(text: Column, first: Column, second: Column) -> Column:
    """``units``, ``first`` and ``second`` as ``cut_text`` gives them; the draws choose the cuts."""

    @F.arrow_udf("units long, first long, second long")
    def found(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        known = ChunkCounts()
        for texts, *draws in batches:
            values = texts.cast(pa.large_binary())
            rows = [cut_text(value.as_py(), pair, known) for value, pair in zip(values, zip(*(d.to_pylist() for d in draws), strict=True), strict=True)]
            columns = zip(*rows, strict=True) if rows else ([], [], [])
            yield pa.StructArray.from_arrays([pa.array(column, pa.int64()) for column in columns], ["units", "first", "second"])

    return found(text, first, second)


@dataclass(frozen=True)
class MiddleRules:
    """Which documents are cut, and how.

    ``percent`` of them are; of these, ``suffix_first_percent`` start with the
    suffix. The markers, ``prefix``, ``suffix`` and ``middle``, each start
    with ``<``, end with ``>`` and have neither in between, so they can be found
    again. ``seed`` changes all draws.
    """

    percent: int = 90
    suffix_first_percent: int = 20
    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"
    seed: int = 1


def fill_in_middle(docs: DataFrame, rules: MiddleRules = MiddleRules(), id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The training text of each document.

    Units are words of the letters A to Z, and single other characters; cuts
    lie between them. All draws follow from the document's id, so reruns agree
    and rows that share an id and a text give the same. A null id counts as
    empty text. Null and empty texts, and those with a marker in them, stay as they are.

    Returns ``doc_id``, ``text`` (empty if null), ``units``, ``form`` (``psm``:
    prefix, suffix, middle; ``spm``: suffix, prefix, middle; or ``plain``),
    ``prefix_chars`` and ``middle_chars`` (null if plain), and ``output``.
    Other columns are ignored.
    """
    key = F.concat(F.lit(f"{rules.seed}:"), F.coalesce(docs[id_column].cast("string"), F.lit("")))
    rows = docs.select(docs[id_column].alias("doc_id"), F.coalesce(docs[text_column], F.lit("")).alias("text"), F.sha2(key, 256).alias("digest"))
    draws = [F.conv(F.substring("digest", 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    text = F.col("text")
    marked = F.contains(text, F.lit(rules.prefix)) | F.contains(text, F.lit(rules.suffix)) | F.contains(text, F.lit(rules.middle))
    plain = (text == "") | marked | (draws[2] % 100 >= rules.percent)
    form = F.when(plain, "plain").when(draws[3] % 100 < rules.suffix_first_percent, "spm").otherwise("psm")
    cut = rows.select("doc_id", "text", form.alias("form"), _cuts(text, draws[0], draws[1]).alias("cut"))

    first, second = F.col("cut.first"), F.col("cut.second")
    start, end = F.substring("text", F.lit(1), first), F.substring("text", second + 1, F.length("text"))
    centre = F.substring("text", first + 1, second - first)
    moved = F.when(F.col("form") == "psm", F.concat(F.lit(rules.prefix), start, F.lit(rules.suffix), end, F.lit(rules.middle), centre))
    moved = moved.when(F.col("form") == "spm", F.concat(F.lit(rules.suffix), end, F.lit(rules.prefix), start, F.lit(rules.middle), centre))
    is_cut = F.col("form") != "plain"
    return cut.select(
        "doc_id",
        "text",
        F.col("cut.units").alias("units"),
        "form",
        F.when(is_cut, first).alias("prefix_chars"),
        F.when(is_cut, second - first).alias("middle_chars"),
        moved.otherwise(F.col("text")).alias("output"),
    )


def restore(output: Column, form: Column, rules: MiddleRules = MiddleRules()) -> Column:
    """The document that a training text was made from."""
    markers = "|".join(rf"\Q{marker}\E" for marker in (rules.prefix, rules.suffix, rules.middle))
    parts = F.split(output, markers)
    return F.when(form == "psm", F.concat(parts[1], parts[3], parts[2])).when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output)
