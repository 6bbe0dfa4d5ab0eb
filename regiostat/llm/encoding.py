"""Texts to token ids with a tokenizers file, encoding each distinct word once."""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import regex
from tokenizers import Tokenizer
from tokenizers.models import Model

SPACE_IN_RUN = re.compile(r"\s ")
WORD_BREAK = re.compile(r"(?<=\S)(?= )")
#: How byte-level tokenizers of this family cut a text before they merge bytes.
BYTE_LEVEL_PARTS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
MAX_CACHED_WORDS = 1_000_000


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary: its own where it is printable, else the next one from 256."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [byte for byte in range(256) if byte not in shown]
    return {byte: chr(byte) for byte in shown} | {byte: chr(256 + i) for i, byte in enumerate(hidden)}


BYTE_LETTERS = byte_letters()


class MergedWords(dict):
    """The ids of each word with a space before it, found when first asked for."""

    def __init__(self, model: Model) -> None:
        self.tokenize = model.tokenize
        #: Parts without a space before them, mostly punctuation.
        self.others: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        found = self[word] = self.merge(" " + word)
        return found

    def merge(self, text: str) -> bytes:
        """The ids of a text of any kind."""
        if text[1:].isalpha():
            return self._merge_part(text)
        found = []
        for part in BYTE_LEVEL_PARTS.findall(text):
            if part[0] == " " and part[1:].isalpha():  # a word before a comma or the like is often known already
                found.append(self[part[1:]])
            else:
                if part not in self.others:
                    self.others[part] = self._merge_part(part)
                found.append(self.others[part])
        return b"".join(found)

    def clear(self) -> None:
        super().clear()
        self.others.clear()

    def _merge_part(self, part: str) -> bytes:
        if part.isascii() and part.isprintable():
            letters = part.replace(" ", BYTE_LETTERS[32])
        else:
            letters = part.encode().decode("latin-1").translate(BYTE_LETTERS)
        return array("I", [token.id for token in self.tokenize(letters)]).tobytes()


class TextEncoder:
    """Encodes texts as little-endian unsigned 32-bit ids.

    A byte-level tokenizer without a normalizer never joins a visible character
    with a space after it, so a text may be cut before each such space and the
    ids of the parts put together. Words repeat a lot: a dictionary of about
    ``MAX_CACHED_WORDS`` of them replaces most of the work. Texts go through any
    other kind of tokenizer whole.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        settings = json.loads(Path(path).read_text(encoding="utf-8"))
        self.by_word = _splits_before_spaces(settings)
        self.special = [x["content"] for x in settings.get("added_tokens") or []]
        self.words = MergedWords(self.tokenizer.model)

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text, without special tokens around them; a null text has none."""
        for value in texts:
            text = value.as_py()
            if not text:
                yield b""
            elif self.by_word and not any(token in text for token in self.special):
                yield self._encode_words(text)
            else:
                yield self._encode_whole(text)

    def _encode_words(self, text: str) -> bytes:
        if SPACE_IN_RUN.search(text):
            first, *others = WORD_BREAK.split(text)
            others = [part[1:] for part in others]
        else:
            first, *others = text.split(" ")
        if len(self.words) + len(self.words.others) > MAX_CACHED_WORDS:
            self.words.clear()
        return self.words.merge(first) + b"".join([self.words[word] for word in others])

    def _encode_whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()


def _splits_before_spaces(settings: dict) -> bool:
    """Whether the tokenizer is byte-level with the usual cuts and leaves the text as it is."""
    before = settings.get("pre_tokenizer") or {}
    plain = before.get("type") == "ByteLevel" and before.get("use_regex", True) and not before.get("add_prefix_space")
    added = settings.get("added_tokens") or []
    whole = not any(re.search(r"\s", x["content"]) or x["lstrip"] or x["rstrip"] or x["single_word"] for x in added)
    merges = settings["model"].get("type") == "BPE" and not settings["model"].get("ignore_merges")
    return plain and whole and merges and not settings.get("normalizer")


@lru_cache(maxsize=1)
def text_encoder(path: str) -> TextEncoder:
    """The encoder of a file, kept for the later tasks of a worker."""
    return TextEncoder(path)


@contextmanager
def task_encoder(path: str) -> Iterator[TextEncoder]:
    """The encoder of a file, without its words once the task is over: they would take memory from later stages."""
    encoder = text_encoder(path)
    try:
        yield encoder
    finally:
        encoder.words.clear()
        pa.default_memory_pool().release_unused()
