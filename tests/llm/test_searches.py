"""Ranked search, fill-in-the-middle texts and language codes against plain versions on made-up rows."""

import hashlib
import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from regiostat.llm import fill_in_middle as middle
from regiostat.llm import ranked_search, words
from regiostat.llm.language import codewords, fit_languages, identify_language
from tests.llm.conftest import CLASHING, frame, made_up_text

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def ranked(docs, items, k):
    """Every item's best documents, one score after another."""

    def terms(text):
        return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER)))

    counted = [(doc_id, terms(text)) for doc_id, text, *_ in docs]
    worded = [words for _, words in counted if words]
    total = sum(sum(words.values()) for words in worded)
    holding = Counter(word for words in worded for word in words)
    out = []
    for item_id, text in set(items):
        found = []
        for doc_id, words in counted:
            score = 0
            for word, times in terms(text).items():
                if word in words:
                    weight = math.floor(1000 * math.log((2 * len(worded) + 2) / (2 * holding[word] + 1)))
                    length = 25 + 75 * sum(words.values()) * len(worded) // total
                    score += times * weight * (10**9 * words[word] // (1000 * words[word] + 8 * length))
            if score:
                found.append((-score, doc_id is None, doc_id))
        found.sort(key=lambda row: row[:2] + (row[2] or 0,))
        out += [(item_id, rank + 1, row[2], -row[0]) for rank, row in enumerate(found[:k])]
    return Counter(out)


@pytest.fixture(scope="module")
def searched_rows(odd_rows):
    few = [made_up_text(seed, 6) for seed in range(40)]
    # copies with equal scores, and documents that mix the same few words
    mixed = [(100 + i, " ".join(few[(i * j) % 40] for j in range(1, 5)), "m") for i in range(400)]
    return odd_rows + mixed + [(1000 + i, few[3], "copy") for i in range(60)]


@pytest.fixture(scope="module")
def asked(odd_rows):
    items = [(i, made_up_text(i, 6)) for i in range(40)]
    return [*items, items[3], (3, "one two"), (50, None), (51, ""), (52, "?!"), (53, "ONE one É漢字🙂"), (None, made_up_text(2, 30)), (54, "nowhere"), (55, odd_rows[8][1])]


@pytest.mark.parametrize("block_bytes", [10**6, 100_000])
def test_search_finds_the_best_of_all_scores(spark, searched_rows, asked, monkeypatch, block_bytes):
    monkeypatch.setattr(ranked_search, "BLOCK_BYTES", block_bytes)
    items = spark.createDataFrame(asked, "item_id long, text string").withColumn("score", F.lit(1))
    got = ranked_search.best_documents(frame(spark, searched_rows).repartition(3), items, k=7)
    assert Counter(map(tuple, got.collect())) == ranked(searched_rows, asked, 7)


def test_search_of_nothing_and_in_nothing(spark, odd_docs, no_docs, asked):
    items = spark.createDataFrame(asked, "item_id long, text string")
    assert ranked_search.best_documents(no_docs, items).count() == 0
    assert ranked_search.best_documents(odd_docs, items.where("false")).count() == 0


def test_bounds_spare_most_comparisons():
    """Documents about other things than an item are ruled out by their node."""
    random = np.random.default_rng(1)
    topics = np.repeat(np.arange(64), 50)
    terms = (topics[:, None] * 10 + np.argsort(random.random((len(topics), 10)), 1)[:, :5]).astype(np.int32)
    terms.sort(1)
    parts = random.integers(1, 1000, terms.shape).astype(float)
    counts = np.zeros((64, 640), np.int32)
    counts[np.arange(64)[:, None], np.arange(64)[:, None] * 10 + np.arange(10)] = 1
    search = ranked_search.Search(ranked_search.ItemTree.grown(counts, np.ones(640, np.int64)), 5)
    scored = []
    take = search._take
    search._take = lambda items, rows, scores: (scored.append(scores.size), take(items, rows, scores))
    for node in ranked_search.document_nodes(np.arange(len(topics) + 1) * 5, terms.ravel(), parts.ravel()):
        search.visit(node, len(search.tree.levels) - 1, np.arange(len(search.tree.levels[-1])))
    item, row, score = search.take_found(np.arange(len(topics)))
    whole = np.zeros((len(topics), 640))
    np.put_along_axis(whole, terms.astype(np.int64), parts, 1)
    best = np.sort(counts[search.tree.order] @ whole.T, 1)[:, -5:]
    assert sum(scored) < 0.1 * 64 * len(topics)
    assert all(sorted(score[item == i]) == best[i].tolist() for i in range(64))


def cut_plainly(doc_id, text):
    text = text or ""
    starts = [m.start() for m in re.finditer("[A-Za-z]+|[^A-Za-z]", text)]
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    draws = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    first, second = sorted([*starts, len(text)][draw % (len(starts) + 1)] for draw in draws[:2])
    prefix, centre, suffix = text[:first], text[first:second], text[second:]
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 90:
        return len(starts), "plain", None, None, text
    if draws[3] % 100 < 20:
        return len(starts), "spm", len(prefix), len(centre), f"<S>{suffix}<P>{prefix}<M>{centre}"
    return len(starts), "psm", len(prefix), len(centre), f"<P>{prefix}<S>{suffix}<M>{centre}"


def test_middle_texts_match_a_plain_cut_and_can_be_restored(spark, odd_rows, no_docs):
    shared = made_up_text(5, 400)
    # Deliberately odd endings: parts of markers, and markers themselves
    more = [(200 + i, f"é{i} " + shared + "<S" * (i % 3) + "\n<" + shared[i:], "a") for i in range(60)] + [(300, "a <M> b", "a"), (301, "é漢🙂" * 30_000, "a"), (302, "ab" * 90_000, "a")]
    docs = frame(spark, odd_rows + more).repartition(3)
    made = middle.fill_in_middle(docs).withColumn("restored", middle.restore(F.col("output"), F.col("form"))).collect()
    assert len(made) == len(odd_rows + more) and {r.form for r in made} == {"plain", "psm", "spm"}
    for r in made:
        assert (r.units, r.form, r.prefix_chars, r.middle_chars, r.output) == cut_plainly(r.doc_id, r.text)
        assert r.restored == r.text
    assert Counter((r.doc_id, r.text) for r in made) == Counter((doc_id, text or "") for doc_id, text, _ in odd_rows + more)
    assert middle.fill_in_middle(no_docs).count() == 0


def test_chunks_follow_content_and_are_counted_once():
    shared = made_up_text(6, 3000).encode()
    known = middle.ChunkCounts()
    middle.cut_text(shared, (1, 2), known)
    before = len(known)
    middle.cut_text(b"something else first, " + shared, (1, 2), known)
    assert before > 10 and len(known) <= before + 3
    for text in ("é" * 500_000, "x" * 300_000, "\n" * 5000):
        ends = middle.chunk_ends(np.frombuffer(text.encode(), np.uint8))
        assert ends[-1] == len(text.encode()) and np.diff(ends, prepend=0).max() <= middle.MAX_CHUNK + 3
        assert (np.diff(ends, prepend=0) > 0).all()


ACCENTS = {"a": "", "b": "é", "c": "ñ", "d": "ß", "e": "ø"}


def text_in(lang, seed):
    """Made-up words; a language has letters of its own and ends its words its own way."""
    return " ".join(word + ACCENTS[lang] + lang * 2 for word in made_up_text(seed, 40).split())


def test_languages_are_told_apart_by_held_out_texts(spark, odd_docs):
    rows = [(i, text_in("abcde"[i % 5], i), "abcde"[i % 5] if i % 17 else None) for i in range(500)]
    names = [part.split()[0] for part in CLASHING.split(", ")]
    docs = spark.createDataFrame([(*row, *[None] * len(names)) for row in rows], "key long, text string, lang string, " + CLASHING)
    model = fit_languages(docs.where("key < 300"), max_documents=40)
    found = docs.where("key >= 300").select("key", identify_language(F.col("text"), model).alias("found")).collect()
    assert all(r.found.lang == "abcde"[r.key % 5] and not r.found.ambiguous for r in found)

    odd = odd_docs.select("text", identify_language(F.col("text"), model).alias("found")).collect()
    assert all(0 <= r.found.score <= 1 and (r.found.lang == "und") == (not any(map(str.isalpha, r.text or ""))) for r in odd)
    assert fit_languages(docs.where("false")) is None
    assert odd_docs.select(identify_language(F.col("text"), None).alias("found")).where("found.lang != 'und'").count() == 0
    only = fit_languages(docs.where("lang = 'a'"))
    assert docs.select(identify_language(F.col("text"), only).alias("found")).distinct().count() == 1


@pytest.mark.parametrize("count", [2, 3, 4, 5, 30])
def test_codewords_differ_in_several_bits(count):
    code = codewords(count)
    apart = [(code[i] != code[j]).sum() for i in range(count) for j in range(i)]
    assert min(apart) >= (1, 2, 4, 5, 12)[(2, 3, 4, 5, 30).index(count)] and (np.abs(code.sum(0)) < count).all()


def test_long_texts_are_cut_between_words():
    texts = pa.array(["a b", "x" * 50 + " " + "yy " * 100, None, "z" * 300, "end"])
    parts = list(words.parts_within(texts, words.SPACE, 20))
    joined = {}
    for first, part in parts:
        for i in range(len(part)):
            joined[first + i] = joined.get(first + i, b"") + part.data[part.ends[i] : part.ends[i + 1]].tobytes()
            assert len(part) > 1 or not i
    assert [joined[i].decode() for i in range(5)] == [text or "" for text in texts.to_pylist()]
    assert sum(len(part.words()[0]) for _, part in parts) == 2 + 101 + 1 + 1
