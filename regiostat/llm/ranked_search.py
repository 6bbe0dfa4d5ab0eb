"""Ranked search: the documents that match each item of a query set best, by their common words.

Both sides are put into hierarchies. A node of either holds, for each term,
the largest value below it, so the product of two nodes bounds every score
between their items and documents. Where that bound is below the weakest of
the scores that the node's items have already, none of these pairs is looked at.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regiostat.llm.words import parts_within
from regiostat.session import materialize

#: Bytes outside words: ASCII save for letters and digits.
GAP = np.array([byte < 128 and not chr(byte).isalnum() for byte in range(256)])
#: Bytes of item texts that are searched in one pass over the documents.
BLOCK_BYTES = 100_000
#: Documents in the lowest nodes, and nodes below a higher one.
LEAF_DOCUMENTS = 32
FANOUT = 8
#: No product of a term's weight and its part in a document is larger.
LARGEST_PART = 1 << 35


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``k`` documents with the highest scores for each item, fewer if fewer match.

    Words are runs of letters, digits and non-ASCII characters, with A-Z
    lower-cased. A rare word weighs more than a frequent one, repeats in a
    document count less and less, and a long document needs more of them; all
    in whole numbers, so that results do not depend on the order of sums.

    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``. Equal scores
    are ranked by document id, a null id last. Null texts and texts without
    words match nothing. Repeated documents are listed each; items that are
    equal in id and text are one item. Other columns are ignored.

    A larger set of items is searched in blocks, each in a pass of its own.
    Words are told apart by 64-bit hashes.
    """
    asked = items.select(items[item_column].alias("item_id"), items[item_text].alias("text")).where("text != ''").distinct()
    asked = materialize(asked, "items")
    rows = docs.select(docs[id_column].cast("long").alias("doc_id"), docs[text_column].alias("text"))
    blocks = max(1, math.ceil((asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / BLOCK_BYTES))
    own = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    return reduce(DataFrame.unionByName, [_search_block(rows, asked.where(own == block), k) for block in range(blocks)])


def _search_block(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    table = items.toArrow()
    vocabulary, counts = item_terms(table["text"].combine_chunks())
    vectors = docs.select("doc_id", _matched(F.col("text"), vocabulary).alias("found")).select("doc_id", "found.*")
    vectors = materialize(vectors, "vectors")
    documents, words = vectors.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = dict(vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect())  # a row per term of the items
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * holding.get(term, 0) + 1))) for term in range(len(vocabulary))]

    tree = ItemTree.grown(counts, np.array(weights, np.int64))
    names = table["item_id"].combine_chunks().take(pa.array(tree.order))
    kind = items.schema["item_id"].dataType.simpleString()
    search = _searched(tree, names, np.array(weights, np.int64), documents, words, k)
    found = vectors.where(F.size("terms") > 0).mapInArrow(search, f"item long, item_id {kind}, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def item_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct terms of all items as ascending hashes, and how often each item (row) has each term."""
    owners, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for first, part in parts_within(texts, GAP):
        starts, stops = part.spans(GAP[part.data])
        owners.append(part.texts_of(starts) + first)
        hashes.append(part.hashes(starts, stops, lower=True))
    vocabulary, term = np.unique(np.concatenate(hashes), return_inverse=True)
    counts = np.zeros((len(texts), len(vocabulary)), np.int32)
    np.add.at(counts, (np.concatenate(owners), term), 1)
    return vocabulary, counts


def _matched(text: Column, vocabulary: np.ndarray) -> Column:
    """How many terms each text has, and which of the vocabulary's are among them how often."""

    @F.arrow_udf("n long, terms array<int>, counts array<int>")
    def found(texts: pa.Array) -> pa.Array:
        totals, keys, counts = np.zeros(len(texts), np.int64), [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for first, part in parts_within(texts, GAP):
            starts, stops = part.spans(GAP[part.data])
            owner = part.texts_of(starts)
            totals[first : first + len(part)] += np.bincount(owner, minlength=len(part))
            if len(vocabulary):
                hashes = part.hashes(starts, stops, lower=True)
                term = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                known = vocabulary[term] == hashes
                for values, kept in zip(np.unique((owner[known] + first) * len(vocabulary) + term[known], return_counts=True), (keys, counts), strict=True):
                    kept.append(values)
        # parts of one long text may hold the same term
        key, place = np.unique(np.concatenate(keys), return_inverse=True)
        count = np.bincount(place, np.concatenate(counts), len(key)).astype(np.int32)
        owner, term = np.divmod(key, max(1, len(vocabulary)))
        ends = pa.array(np.searchsorted(owner, np.arange(len(texts) + 1)), pa.int32())
        lists = [pa.ListArray.from_arrays(ends, pa.array(values, pa.int32())) for values in (term, count)]
        return pa.StructArray.from_arrays([pa.array(totals), *lists], ["n", "terms", "counts"])

    return found(text)


@dataclass(frozen=True)
class ItemTree:
    """Items in an order that puts those with the same rare word side by side, and their nodes.

    ``levels[0]`` has a row of term counts per item, and each row of the next
    level the largest counts of ``FANOUT`` rows of the one before.
    """

    order: np.ndarray
    levels: list[np.ndarray]

    @classmethod
    def grown(cls, counts: np.ndarray, weights: np.ndarray) -> ItemTree:
        strongest = ((counts > 0) * (weights + 1)).argmax(1) if counts.size else np.zeros(len(counts), np.int64)
        order = np.argsort(strongest, kind="stable")
        levels = [counts[order]]
        while len(levels[-1]) > FANOUT:
            levels.append(np.maximum.reduceat(levels[-1], np.arange(0, len(levels[-1]), FANOUT)))
        return cls(order, levels)


@dataclass(frozen=True)
class DocumentNode:
    """The largest part of each term in the documents below; the lowest nodes hold these parts themselves."""

    terms: np.ndarray
    peaks: np.ndarray
    below: list[DocumentNode]
    rows: np.ndarray
    parts: np.ndarray


def document_nodes(ends: np.ndarray, terms: np.ndarray, parts: np.ndarray) -> list[DocumentNode]:
    """The top nodes over documents, each given by its terms and their parts in its score.

    Documents lie in the order of their strongest term, so that those of one
    node have much in common and the node's bounds are close.
    """
    count = len(ends) - 1
    owner = np.repeat(np.arange(count), np.diff(ends))
    by_part = np.lexsort((-parts, owner))
    first = by_part[ends[:-1]]
    nodes = []
    order = np.lexsort((parts[first], terms[first]))
    for start in range(0, count, LEAF_DOCUMENTS):
        rows = order[start : start + LEAF_DOCUMENTS]
        own = np.concatenate([np.arange(ends[row], ends[row + 1]) for row in rows])
        columns, place = np.unique(terms[own], return_inverse=True)
        held = np.zeros((len(rows), len(columns)), parts.dtype)
        held[np.repeat(np.arange(len(rows)), ends[rows + 1] - ends[rows]), place] = parts[own]
        nodes.append(DocumentNode(columns, held.max(0), [], rows, held))
    while len(nodes) > FANOUT:
        nodes = [_above(nodes[i : i + FANOUT]) for i in range(0, len(nodes), FANOUT)]
    return nodes


def _above(nodes: list[DocumentNode]) -> DocumentNode:
    columns, place = np.unique(np.concatenate([node.terms for node in nodes]), return_inverse=True)
    peaks = np.zeros(len(columns), nodes[0].peaks.dtype)
    np.maximum.at(peaks, place, np.concatenate([node.peaks for node in nodes]))
    return DocumentNode(columns, peaks, nodes, np.zeros(0, np.int64), np.zeros((0, 0)))


class Search:
    """The best scores of all items so far, in one task."""

    def __init__(self, tree: ItemTree, k: int) -> None:
        self.tree = tree
        self.best = np.zeros((len(tree.order), k), np.int64)
        #: Per level, the weakest of the scores that the items of a node have.
        self.weakest = [np.zeros(len(level), np.int64) for level in tree.levels]
        self.found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def visit(self, node: DocumentNode, level: int, active: np.ndarray) -> None:
        """Compares the documents of a node with the items of the ``active`` nodes of a level."""
        counts = self.tree.levels[level][np.ix_(active, node.terms)].astype(node.peaks.dtype)
        reach = counts @ node.peaks
        within = (reach > 0) & (reach >= self.weakest[level][active])  # an equal score may have a smaller id
        active, counts = active[within], counts[within]
        if not len(active):
            return
        if level == 0 and not node.below:
            self._take(active, node.rows, (counts @ node.parts.T).astype(np.int64))
            return
        if level > 0:
            level -= 1
            active = (active[:, None] * FANOUT + np.arange(FANOUT)).ravel()
            active = active[active < len(self.tree.levels[level])]
        for below in node.below or [node]:
            self.visit(below, level, active)

    def _take(self, items: np.ndarray, rows: np.ndarray, scores: np.ndarray) -> None:
        good = (scores > 0) & (scores >= self.weakest[0][items][:, None])
        item, row = np.nonzero(good)
        if len(item):
            self.found.append((items[item], rows[row], scores[good]))
            k = self.best.shape[1]
            self.best[items] = np.partition(np.hstack([self.best[items], scores]), -k, axis=1)[:, -k:]
            self.weakest[0] = self.best.min(1)
            for level in range(1, len(self.weakest)):
                below = self.weakest[level - 1]
                self.weakest[level] = np.minimum.reduceat(below, np.arange(0, len(below), FANOUT))

    def take_found(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Items, documents and scores found since the last call, the best ``k`` of each item; ``ids`` rank equal scores."""
        if not self.found:
            return (np.zeros(0, np.int64),) * 3
        item, row, score = (np.concatenate(x) for x in zip(*self.found, strict=True))
        self.found = []
        order = np.lexsort((ids[row], -score, item))
        item, row, score = item[order], row[order], score[order]
        place = np.arange(len(item)) - np.searchsorted(item, item)
        kept = (place < self.best.shape[1]) & (score >= self.weakest[0][item])
        return item[kept], row[kept], score[kept]


def _searched(tree: ItemTree, names: pa.Array, weights: np.ndarray, documents: int, words: int, k: int) -> Callable:
    # doubles hold these sums exactly and are faster, save for very long items
    kind = np.float64 if int(tree.levels[0].sum(1).max(initial=0)) * LARGEST_PART < 1 << 53 else np.int64

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Search(tree, k)
        top = np.arange(len(tree.levels[-1]))
        for batch in batches:
            ends = np.append(0, np.cumsum(batch["terms"].value_lengths().to_numpy(zero_copy_only=False)))
            terms, counts = (batch[name].flatten().to_numpy(zero_copy_only=False) for name in ("terms", "counts"))
            length = np.array([25 + 75 * n * documents // words for n in batch["n"].to_pylist()], np.int64)  # in hundredths of the mean
            counts = counts.astype(np.int64)
            parts = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * np.repeat(length, np.diff(ends))))
            for node in document_nodes(ends, terms, parts.astype(kind)):
                search.visit(node, len(tree.levels) - 1, top)
            ids = batch["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy(zero_copy_only=False)
            item, row, score = search.take_found(ids)
            yield pa.RecordBatch.from_arrays([pa.array(item), names.take(pa.array(item)), batch["doc_id"].take(pa.array(row)), pa.array(score)], ["item", "item_id", "doc_id", "score"])

    return found
