"""Token ids and counts against the tokenizers' own libraries, packing and stored files as exact round trips."""

import gc
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from regiostat.llm import packing
from regiostat.llm.encoding import TextEncoder
from regiostat.llm.token_counts import TokenCounter, count_tokens
from regiostat.llm.token_store import pack_ids, read_tokens, unpack_ids, write_tokens


def random_texts(seed, alphabet, count=300):
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(0, 60))) for _ in range(count)]


@pytest.fixture(scope="module")
def byte_file(tokenizers_dir):
    return os.path.join(tokenizers_dir, "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def expected_ids(byte_file, odd_rows):
    tokenizer = Tokenizer.from_file(byte_file)
    return [(doc_id, np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4").tobytes()) for doc_id, text, _ in odd_rows]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_gives_the_ids_of_the_library(tokenizers_dir, name):
    path = os.path.join(tokenizers_dir, name)
    texts = random_texts(5, "ab T's.,\n\t  \u00a0é7-") + ["<|endoftext|> a <|endoftext|>b", "\0 \0"]
    library = Tokenizer.from_file(path)
    for text, ids in zip(texts, TextEncoder(path).encode(pa.array(texts)), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_merged_counts_equal_the_library(tokenizers_dir):
    path = os.path.join(tokenizers_dir, "piece_bpe_32k.model")
    texts = random_texts(6, "thanedo T.\n =-▁\r🙂", 600) + ["=" * 1001, " " * 77, "abab" * 50, "<s> <0x0A> </s>"]
    library = SentencePieceProcessor(model_file=path)
    assert TokenCounter(path).count(texts) == [len(ids) for ids in library.encode(texts)]


def test_counts_of_odd_rows(tokenizers_dir, odd_docs, odd_rows, no_docs):
    path = os.path.join(tokenizers_dir, "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    got = sorted(r.n for r in odd_docs.select(count_tokens(F.col("text"), path).alias("n")).collect())
    assert got == sorted(len(library.encode(text or "")) for _, text, _ in odd_rows)
    assert no_docs.select(count_tokens(F.col("text"), path)).count() == 0


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 32])
def test_packed_ids_can_be_read_from_anywhere(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1001).astype(np.uint32)
    payload = pack_ids(ids, bits)
    assert len(payload) == -(-1001 * bits // 8)
    for first, count in ((0, 1001), (0, 0), (13, 500), (1000, 1)):
        assert unpack_ids(payload, bits, first, count).tolist() == ids[first : first + count].tolist()


def test_stored_tokens_come_back_in_order_of_id(spark, scratch_dir, byte_file, odd_docs, no_docs, expected_ids):
    folder = os.path.join(scratch_dir, "tokens")
    write_tokens(odd_docs, byte_file, folder)
    got = sorted(((r.start, r.doc_id, bytes(r.ids)) for r in read_tokens(spark, folder).collect()), key=lambda r: r[0])
    assert sorted((r[1:] for r in got), key=repr) == sorted(expected_ids, key=repr)
    assert [r[1] for r in got] == sorted((r[1] for r in got), key=lambda i: (i is not None, i or 0))
    assert [r[0] for r in got] == np.cumsum([0, *[len(r[2]) // 4 for r in got[:-1]]]).tolist()
    write_tokens(no_docs, byte_file, folder + "-none")
    assert read_tokens(spark, folder + "-none").count() == 0


def test_packed_pieces_hold_every_token_once(odd_docs, no_docs, byte_file, expected_ids):
    pieces = packing.pack_documents(odd_docs, byte_file, capacity=256)
    got = pieces.collect()
    assert sum(len(r.ids) for r in got) == sum(len(ids) for _, ids in expected_ids)
    for doc_id, ids in expected_ids:
        starts = {r.start: bytes(r.ids) for r in got if r.doc_id == doc_id and 4 * r.doc_tokens == len(ids)}
        assert b"".join(starts[start] for start in sorted(starts)) == ids
    filled = {}
    for r in sorted(got, key=lambda r: r.offset):
        assert r.offset == filled.get(r.sequence_id, 0) and 4 * r.length == len(r.ids)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 256
    assert sum(filled.values()) > 0.97 * 256 * len(filled)
    joined = {r.sequence_id: len(r.ids) // 4 for r in packing.sequences(pieces).collect()}
    assert joined == filled
    assert packing.pack_documents(no_docs, byte_file).count() == 0


def test_cuts_take_the_longest_class():
    assert packing.cuts(12) == [0, 1, 2, 3, 4, 4, 6, 6, 6, 6, 6, 6, 12]


def test_workers_keep_no_words_after_packing(spark, byte_file):
    """A worker lives on, so words that it still held would take memory from all later stages."""
    # made-up words, no two alike
    docs = spark.range(2000).selectExpr("id AS doc_id", "concat_ws(' ', transform(sequence(1, 20), n -> translate(hex(xxhash64(id, n)), '0123456789', 'ghijklmnop'))) AS text")
    packing.pack_documents(docs, byte_file).count()

    def held(batches):
        list(batches)
        words = sum(len(x) for x in gc.get_objects() if type(x).__name__ == "MergedWords")
        yield pa.RecordBatch.from_pydict({"words": [words]})

    assert spark.range(0, 64, 1, 16).mapInArrow(held, "words long").agg(F.sum("words")).first()[0] == 0
