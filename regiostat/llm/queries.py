"""Corpus jobs over a folder of tables: each takes (spark, root) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regiostat.llm.fill_in_middle import fill_in_middle, restore
from regiostat.llm.jaccard import similar_groups
from regiostat.llm.language import fit_languages, identify_language
from regiostat.llm.mixing import mix, on_source, share_targets, word_count
from regiostat.llm.packing import pack_documents
from regiostat.llm.quality_model import QualityModel, document_statistics, fit_quality, score_quality
from regiostat.llm.ranked_search import best_documents
from regiostat.llm.repetition import repetition
from regiostat.llm.token_counts import count_tokens
from regiostat.llm.token_store import read_tokens, write_tokens
from regiostat.llm.url_filter import judge_urls
from regiostat.llm.vectors import link_vectors
from regiostat.operators.joins import broadcast_if_small
from regiostat.session import fresh_folder, materialize

MAX_CONTEXT_TOKENS = 4096
#: Labelled documents that the quality classifier is fitted to, at most.
MAX_LABELS = 500_000
#: The lowest quality score of a document that is kept.
MIN_QUALITY = 0.3
#: Words that a mix takes, as a share of all there are.
MIX_SHARE = 1.5
BLOCKED_URLS = ("net/", "example.com/de/")
ALLOWED_URLS = ("example.net/en/", "org/fr/")
SOURCE_WEIGHTS = (3, 1, 2)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A file in the folder that TOKENIZER_DIR names, the same one on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def source_targets(sized: DataFrame, share: float = MIX_SHARE) -> DataFrame:
    """A target for each source of documents with ``source`` and ``size``.

    In order of name, a missing name last, sources weigh 3, 1, 2 and so on again.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weighted = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, SOURCE_WEIGHTS)), (place - 1) % len(SOURCE_WEIGHTS) + 1))
    return materialize(share_targets(weighted, share), "targets")


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, repeats counted."""
    docs = table(spark, root, "documents")
    sized = materialize(docs.select("doc_id", "source", word_count(docs["text"]).alias("size")), "sizes")
    targets = source_targets(sized)
    mixed = mix(sized, targets, size=sized["size"], source=sized["source"], key=sized["doc_id"])
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return on_source(mixed, targets, "inner").select("row.doc_id", "size", "source_size", "target", taken)


def known_labels(labels: DataFrame) -> DataFrame:
    """A ``label`` for each document to learn from: at most about ``MAX_LABELS``, by hash, none held out."""
    known = labels.where(~held_out(labels["doc_id"]) & labels["quality"].isNotNull())
    known = materialize(known.groupBy("doc_id").agg(F.max("quality").alias("label")), "labels")
    part = min(1.0, MAX_LABELS / max(1, known.count()))
    return broadcast_if_small(known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < part * 1_000_003), 2 * MAX_LABELS)


def quality_model(statistics: DataFrame, known: DataFrame) -> QualityModel | None:
    """The classifier fitted to ``known_labels``."""
    return fit_quality(statistics.join(known, "doc_id").withColumn("key", F.col("doc_id")), max_rows=MAX_LABELS)


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for testing: a fifth of all, by the checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, learned from the labelled ones that are not held out."""
    docs = table(spark, root, "documents")
    statistics = materialize(docs.select("doc_id", document_statistics(docs["text"]).alias("statistics")), "statistics")
    model = quality_model(statistics, known_labels(table(spark, root, "labels")))
    scored = statistics.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score_quality(F.col("statistics"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats itself, and whether the repetition rules keep it."""
    docs = table(spark, root, "documents").select("doc_id", repetition(F.col("text")).alias("found"))
    return docs.select("doc_id", "found.*")


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """The place of every piece of every document in training sequences of 1024 tokens."""
    pieces = pack_documents(table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def stored_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Writes the corpus as packed token files and reads every document's ids back."""
    folder = fresh_folder(spark, "tokens")
    write_tokens(table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"), folder)
    ids = F.col("ids")
    return read_tokens(spark, folder).select("doc_id", "start", (F.octet_length(ids) / 4).cast("long").alias("n_tokens"), F.crc32(ids).alias("ids_crc32"))


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context length."""
    text = F.col("text")
    counted = table(spark, root, "documents").select(
        "doc_id",
        F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
        count_tokens(text, tokenizer_file("piece_bpe_32k.model")).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > MAX_CONTEXT_TOKENS)


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return similar_groups(table(spark, root, "documents")).select("doc_id", "n_shingles", "component_id")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL is allowed, by the listed rules or else by the language model."""
    judged = judge_urls(table(spark, root, "pages").select("page_id", "url"), BLOCKED_URLS, ALLOWED_URLS)
    return judged.select("row.page_id", "host", "path", "rule", "verdict", "score")


def near_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links between near-duplicate embeddings, and the one of each group that is kept."""
    linked = link_vectors(table(spark, root, "embeddings"))
    return linked.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to find items that leaked into the corpus."""
    found = best_documents(table(spark, root, "documents"), table(spark, root, "benchmark"))
    return found.select("item_id", F.col("rank").cast("int"), "doc_id", "score")


def middle_texts(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's fill-in-the-middle text and of the document restored from it."""
    made = fill_in_middle(table(spark, root, "documents"))
    restored = restore(F.col("output"), F.col("form"))
    digests = [F.sha2(text.cast("binary"), 256).alias(name) for text, name in ((F.col("output"), "output_sha256"), (restored, "restored_sha256"))]
    return made.select("doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars", *digests)


def languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from those that are not held out."""
    docs = table(spark, root, "documents")
    tested = F.coalesce(F.crc32(docs["doc_id"].cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = fit_languages(docs.where(~tested).select(docs["doc_id"].alias("key"), "text", "lang"))
    found = docs.select("doc_id", tested.alias("held_out"), identify_language(docs["text"], model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.ambiguous")
