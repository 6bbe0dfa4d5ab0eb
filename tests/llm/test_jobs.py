"""The corpus jobs over a folder of tables, each against a plain Python version of what it promises."""

import hashlib
import os
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from regiostat.llm import packing, queries
from tests.llm.test_filters import counted
from tests.llm.test_links import similar_by_hand


@pytest.fixture(scope="module")
def root(spark, data_dir, scratch_dir, odd_docs):
    """The smallest tables, with the odd rows among the documents."""
    given, folder = os.path.join(data_dir, "sf0.001"), os.path.join(scratch_dir, "corpus")
    odd = odd_docs.select((F.col("doc_id") + 1_000_000).alias("doc_id"), "text", "source")
    spark.read.parquet(f"{given}/documents.parquet").unionByName(odd, allowMissingColumns=True).repartition(5).write.parquet(f"{folder}/documents.parquet")
    for name in ("labels", "pages", "embeddings"):
        spark.read.parquet(f"{given}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def docs(spark, root):
    return [(r.doc_id, r.text, r.source) for r in spark.read.parquet(f"{root}/documents.parquet").collect()]


def same_rows(got, expected):
    assert sorted(map(tuple, got), key=repr) == sorted(expected, key=repr)


def checksum(doc_id):
    return None if doc_id is None else crc32(str(doc_id).encode())


def n_words(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def shared_out(sizes):
    """The target of each source: weights 3, 1, 2 and so on share 150 % of all words, none above twice its own."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {name: (3, 1, 2)[i % 3] for i, name in enumerate(names)}
    full, left = {}, 1.5 * sum(sizes.values())
    while True:
        open_ones = [name for name in names if name not in full]
        part = {name: left * weight[name] / sum(weight[x] for x in open_ones) for name in open_ones}
        above = [name for name in open_ones if part[name] > 2 * sizes[name]]
        if not above:
            return full | part
        for name in above:
            full[name] = 2 * sizes[name]
            left -= full[name]


def test_mix_meets_the_targets_of_all_sources(spark, root, docs, scratch_dir):
    got = queries.mixed_sources(spark, root).collect()
    assert Counter((r.doc_id, r["size"]) for r in got) == Counter((doc_id, n_words(text)) for doc_id, text, _ in docs)
    sizes, taken = Counter(), Counter()
    for _, text, source in docs:
        sizes[source] += n_words(text)
    targets = shared_out(sizes)
    by_target = defaultdict(list)
    for r in got:
        assert 0 <= r.taken <= 2 * r["size"]
        by_target[r.source_size, round(r.target, 3)].append(r.taken)
    assert set(by_target) == {(sizes[name], round(target, 3)) for name, target in targets.items()}
    longest = max(n_words(text) for _, text, _ in docs)
    assert all(abs(sum(own) - target) <= max(0.02 * target, longest) for (_, target), own in by_target.items())
    again = os.path.join(scratch_dir, "dealt-anew")
    spark.read.parquet(f"{root}/documents.parquet").repartition(11, "text").write.parquet(f"{again}/documents.parquet")
    same_rows(queries.mixed_sources(spark, again).collect(), list(map(tuple, got)))


def test_quality_scores_tell_held_out_labels(spark, data_dir, root, docs):
    got = queries.quality_scores(spark, root).collect()
    same_rows([(r.doc_id, r.held_out) for r in got], [(i, i is not None and checksum(i) % 5 == 0) for i, _, _ in docs])
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in got)
    # the smallest folder has too few labels to learn from
    more = os.path.join(data_dir, "sf0.01")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{more}/labels.parquet").collect()}
    tested = [(labels[r.doc_id], r.predicted) for r in queries.quality_scores(spark, more).collect() if r.held_out and labels.get(r.doc_id) is not None]
    assert len(tested) > 50 and sum(a == b for a, b in tested) >= 0.95 * len(tested)


def test_repetition_of_every_document(spark, root, docs):
    got = queries.repeated_passages(spark, root).collect()
    same_rows([(r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got], [(i, *counted(text)) for i, text, _ in docs])
    assert all(r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words) and not (r.kept and r.base_failed) for r in got)


@pytest.fixture(scope="module")
def encoded(docs, tokenizers_dir):
    tokenizer = Tokenizer.from_file(os.path.join(tokenizers_dir, "byte_bpe_50k.json"))
    return [(i, np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")) for i, text, _ in docs]


@pytest.mark.parametrize("merged", [256, 2])
def test_pieces_hold_every_token_once(spark, root, encoded, monkeypatch, merged):
    monkeypatch.setattr(packing, "MERGED_TASKS", merged)
    got = queries.packed_pieces(spark, root).collect()
    wanted = defaultdict(list)
    for doc_id, ids in encoded:
        wanted[doc_id, len(ids)].append(ids)
    covered, filled = Counter(), Counter()
    for r in sorted(got, key=lambda r: r.offset):
        assert r.ids_crc32 in {crc32(ids[r.start : r.start + r.length].tobytes()) for ids in wanted[r.doc_id, r.doc_tokens]}
        covered[r.doc_id, r.doc_tokens] += r.length
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    assert covered == {key: key[1] * len(own) for key, own in wanted.items()}
    assert max(filled.values()) <= 1024 and sum(filled.values()) > 0.97 * 1024 * len(filled)


def test_stored_tokens_and_counts(spark, root, docs, encoded, tokenizers_dir):
    got = sorted(queries.stored_tokens(spark, root).collect(), key=lambda r: r.start)
    same_rows([(r.doc_id, r.n_tokens, r.ids_crc32) for r in got], [(i, len(ids), crc32(ids.tobytes())) for i, ids in encoded])
    assert [r.start for r in got] == [0, *np.cumsum([r.n_tokens for r in got])[:-1].tolist()]
    library = SentencePieceProcessor(model_file=os.path.join(tokenizers_dir, "piece_bpe_32k.model"))
    counts = [len(ids) for ids in library.encode([text or "" for _, text, _ in docs])]
    same_rows(queries.token_counts(spark, root).collect(), [(i, len((text or "").encode()), n, n > 4096) for (i, text, _), n in zip(docs, counts, strict=True)])


def test_near_duplicates_of_all_documents(spark, root, docs):
    same_rows(queries.near_duplicates(spark, root).collect(), similar_by_hand(docs))


def test_vector_links_are_right_and_nearly_complete(spark, root):
    rows = spark.read.parquet(f"{root}/embeddings.parquet").collect()
    vectors = np.array([r.embedding for r in rows], float)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (vectors @ vectors.T >= 0.9).sum(1) - 1
    got = {r.vec_id: r for r in queries.near_vectors(spark, root).collect()}
    found = [got[r.vec_id].n_links for r in rows]
    assert len(got) == len(rows) and (np.array(found) <= links).all() and sum(found) >= 0.95 * links.sum()
    assert all(r.component_id <= r.vec_id and r.kept == (r.component_id == r.vec_id) for r in got.values())


def test_url_rules_by_hand(spark, root):
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    pages = {r.page_id: r.url for r in spark.read.parquet(f"{root}/pages.parquet").collect()}
    for r in queries.url_verdicts(spark, root).collect():
        host, path = re.match(r"([^/?#]*)([^?#]*)", (pages[r.page_id] or "").partition("://")[2]).groups()
        host = host.lower()
        fits = [rule for rule in rules if ("." + host).endswith("." + rule.partition("/")[0]) and path.startswith("/" + rule.partition("/")[2])]
        rule = max(fits, key=len, default=None)
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == rules[rule] if rule else r.verdict in ("allow", "block")


def test_middle_texts_by_hand(spark, root, docs):
    expected = []
    for doc_id, text, _ in docs:
        text = text or ""
        units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
        digest = hashlib.sha256(text.encode()).hexdigest()
        if doc_id is None:
            continue
        h = [int(hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()[i : i + 8], 16) for i in range(0, 32, 8)]
        low, high = sorted(x % (len(units) + 1) for x in h[:2])
        prefix, middle, suffix = ("".join(part) for part in (units[:low], units[low:high], units[high:]))
        if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
            expected.append((doc_id, len(units), "plain", None, None, digest, digest))
        else:
            form = "spm" if h[3] % 100 < 20 else "psm"
            output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
            expected.append((doc_id, len(units), form, len(prefix), len(middle), hashlib.sha256(output.encode()).hexdigest(), digest))
    got = queries.middle_texts(spark, root)
    same_rows(got.where("doc_id IS NOT NULL").collect(), expected)
    assert got.count() == len(docs)


def test_languages_of_held_out_documents(spark, root, docs):
    got = queries.languages(spark, root).collect()
    same_rows([(r.doc_id, r.held_out) for r in got], [(i, i is not None and checksum(i) % 4 == 2) for i, _, _ in docs])
    known = {r.doc_id: r.lang for r in spark.read.parquet(f"{root}/documents.parquet").where("lang IS NOT NULL").collect()}
    tested = [r.lang_pred == known[r.doc_id] for r in got if r.held_out and r.doc_id in known]
    assert len(tested) > 20 and sum(tested) >= 0.9 * len(tested)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_of_the_pipeline_takes_odd_rows_and_none(spark, root, odd_docs, no_docs, name, stage):
    last = stage is corpus_pipeline.pack
    for docs in (odd_docs, no_docs):
        out = stage(spark, docs, root)
        assert last or out.columns == docs.columns
        texts = Counter((r.doc_id, r.text) for r in docs.collect())
        if last:
            assert {r.doc_id for r in out.collect()} == {doc_id for doc_id, _ in texts}
            continue
        kept = Counter((r.doc_id, r.text) for r in out.collect())
        copies = 2 if stage is corpus_pipeline.balance_sources else 1
        assert all(n <= copies * texts[row] for row, n in kept.items())
        if stage is corpus_pipeline.keep_varied:
            assert all(n_words(text) >= 20 for _, text in kept)
        if stage is corpus_pipeline.keep_distinct:
            assert set(kept.values()) <= {1} and all((row in kept) for row in texts if not n_words(row[1]))


def test_the_pipeline_packs_what_its_stages_keep(spark, root, docs):
    pieces = corpus_pipeline.run(spark, root).select("doc_id", "doc_tokens", "start", "length", "sequence_id").collect()
    lost = {i for i, text, _ in docs if n_words(text) < 20} - {i for i, text, _ in docs if n_words(text) >= 20}
    found = {r.doc_id for r in pieces}
    assert found and not found & lost and found <= {i for i, _, _ in docs}
    filled = Counter()
    for r in pieces:
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= 1024
