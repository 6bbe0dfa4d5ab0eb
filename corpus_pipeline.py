"""From raw documents to packed training sequences, in stages that each work on what the last one kept.

``STAGES`` names the stages in order. Each takes (spark, docs, sf_dir), where
``docs`` has the columns of the documents table and ``sf_dir`` is the folder of
tables, and returns documents again, with all their columns; the last one
returns packed pieces. An empty table stays empty at every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiostat.llm.jaccard import drop_similar
from regiostat.llm.mixing import mix, take_copies, word_count
from regiostat.llm.packing import pack_documents
from regiostat.llm.quality_model import document_statistics, score_quality
from regiostat.llm.queries import MIN_QUALITY, known_labels, quality_model, source_targets, table, tokenizer_file
from regiostat.llm.repetition import drop_repetitive
from regiostat.session import materialize


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, fitted to the labelled ones among them, does not reject.

    Null and empty texts are scored like any other. Without labels all stay.
    """
    known = known_labels(table(spark, sf_dir, "labels"))
    labelled = docs.select("doc_id", "text").join(known.select("doc_id"), "doc_id", "left_semi")
    model = quality_model(materialize(labelled.select("doc_id", document_statistics(F.col("text")).alias("statistics")), "statistics"), known)
    return docs.where(score_quality(document_statistics(docs["text"]), model) >= MIN_QUALITY)


def keep_varied(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are long enough and do not repeat themselves too much; null and empty texts go."""
    return drop_repetitive(docs)


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, that of the smallest id.

    Null, empty and blank texts resemble nothing and stay, but rows that share id and text stay once.
    """
    return drop_similar(docs)


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them: never, once or twice.

    A missing source counts as one of its own. Texts without words add nothing to a mix.
    """
    size = word_count(docs["text"])
    targets = source_targets(materialize(docs.select("source", size.alias("size")), "sizes"))
    return take_copies(mix(docs, targets, size=size, source=docs["source"], key=docs["doc_id"]))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, placed in training sequences of 1024 tokens; null and empty texts are a lone end token."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good),
    ("quality rules", keep_varied),
    ("near duplicates", keep_distinct),
    ("source mix", balance_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each stage's result is written and read again."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
