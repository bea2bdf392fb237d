"""The documents that match search texts best by their words, found exactly.

A document scores, for every different term it shares with an item, the term's
weight (rare terms weigh more) times a share that grows with the term's
occurrences and shrinks with the document's length. All arithmetic is on whole numbers, so
that equal scores are equal everywhere.

Each task builds a tree over its documents, in which a node holds the greatest
share of every term below it; another tree holds the greatest weights of the
items. The product of two nodes is a bound on all pairs below them. Where it is
under the weakest k-th score of the items there, the pairs are passed over as a whole.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tollspark.session import work_dir

BEST = 10
# Terms of the items that are searched for in one pass over the documents.
BLOCK_TERMS = 10_000
# Items and documents in a leaf, and children of a node.
ITEM_LEAF, DOCUMENT_LEAF, CHILDREN = 8, 32, 4
# Document leaves that are kept written out while items are compared with them.
OPEN_LEAVES = 32
# Documents whose k-th scores all tasks start from. They decide what is passed over, never a result.
TRIAL_DOCUMENTS = 20_000
# A document's length counts for this part of its share, in percent.
LENGTH_PERCENT = 90

_LETTERS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def split_terms(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and all characters beyond ASCII; only A-Z are lower-cased."""
    return text.encode().translate(_LETTERS).split() if text else []


class Items(NamedTuple):
    """A block of search texts: their ids and the numbers of their terms."""
    ids: list
    terms: list[np.ndarray]
    vocabulary: dict[bytes, int]


def item_blocks(items: DataFrame, block_terms: int) -> Iterator[Items]:
    """The items in blocks of bounded size. Rows that share an id are one item with
    the terms of all; items without terms are left out."""
    block = Items([], [], {})
    rows = items.select("item_id", "text").orderBy("item_id").toLocalIterator()
    size = 0
    for item, same in groupby(rows, lambda row: row["item_id"]):
        terms = sorted({term for row in same for term in split_terms(row["text"])})
        if not terms:
            continue
        if size and size + len(terms) > block_terms:
            yield block
            block, size = Items([], [], {}), 0
        block.ids.append(item)
        block.terms.append(np.array([block.vocabulary.setdefault(t, len(block.vocabulary)) for t in terms]))
        size += len(terms)
    if size:
        yield block


def count_terms(documents: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document with terms: doc_id, the number ``n`` of all its terms, and
    which of ``vocabulary`` it holds (``terms``), how often (``times``)."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch in batches:
            sizes, terms, times = [], [], []
            for text in batch.column(1):
                words = split_terms(text.as_py())
                found = Counter(map(number, words))
                found.pop(None, None)
                sizes.append(len(words))
                terms.append(np.fromiter(found.keys(), np.int32, len(found)))
                times.append(np.fromiter(found.values(), np.int32, len(found)))
            kind = pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(terms, kind),
                                              pa.array(times, kind)], ["doc_id", "n", "terms", "times"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        count, f"doc_id {kind}, n long, terms array<int>, times array<int>").where("n > 0")


class ItemNode(NamedTuple):
    """Items ``low`` to ``high`` with the greatest weight of each term among them."""
    low: int
    high: int
    terms: np.ndarray
    greatest: np.ndarray
    weights: np.ndarray | None
    children: list[ItemNode]


def item_tree(terms: list[np.ndarray], weights: np.ndarray) -> ItemNode:
    """The tree over items given by their terms."""
    nodes = []
    for low in range(0, len(terms), ITEM_LEAF):
        own = terms[low:low + ITEM_LEAF]
        union = np.unique(np.concatenate(own))
        matrix = np.stack([np.where(np.isin(union, t), weights[union], 0) for t in own])
        nodes.append(ItemNode(low, low + len(own), union, matrix.max(axis=0), matrix, []))
    while len(nodes) > 1:
        groups = [nodes[k:k + CHILDREN] for k in range(0, len(nodes), CHILDREN)]
        nodes = []
        for group in groups:
            union = np.unique(np.concatenate([node.terms for node in group]))
            nodes.append(ItemNode(group[0].low, group[-1].high, union, weights[union], None, group))
    return nodes[0]


class DocumentTree:
    """Documents of one batch. ``levels[0]`` has a row per leaf, the last level one row."""

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, terms: np.ndarray, shares: np.ndarray,
                 weights: np.ndarray) -> None:
        # Documents with the same weightiest term lie side by side, which keeps the bounds close.
        owner = np.repeat(np.arange(len(ids)), sizes)
        impact = shares * weights[terms]
        order = np.lexsort((impact, owner))
        lead = np.full(len(ids), -1)
        lead[owner[order]] = terms[order]
        place = np.empty(len(ids), np.int64)
        place[np.argsort(lead, kind="stable")] = np.arange(len(ids))
        order = np.argsort(place[owner], kind="stable")
        self.ids = ids[np.argsort(place)]
        self.rows, self.terms, self.shares = place[owner][order], terms[order], shares[order]
        leaves = -(-len(ids) // DOCUMENT_LEAF)
        self.bounds = np.searchsorted(self.rows, np.arange(leaves + 1) * DOCUMENT_LEAF)
        greatest = np.zeros((leaves, len(weights)), shares.dtype)
        np.maximum.at(greatest, (self.rows // DOCUMENT_LEAF, self.terms), self.shares)
        self.levels = [greatest]
        while len(greatest) > 1:
            greatest = np.maximum.reduceat(greatest, np.arange(0, len(greatest), CHILDREN))
            self.levels.append(greatest)

    def leaf(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a leaf's documents and their shares, a row each."""
        low, high = self.bounds[number:number + 2]
        ids = self.ids[number * DOCUMENT_LEAF:(number + 1) * DOCUMENT_LEAF]
        shares = np.zeros((len(ids), self.levels[0].shape[1]), self.shares.dtype)
        shares[self.rows[low:high] - number * DOCUMENT_LEAF, self.terms[low:high]] = self.shares[low:high]
        return ids, shares


class Ranking:
    """The best documents so far of every item, and the score that a better one must reach."""

    def __init__(self, items: ItemNode, least: np.ndarray, best: int) -> None:
        self.items, self.least, self.best = items, least.copy(), best
        self.found = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in range(len(least))]

    def add(self, documents: DocumentTree) -> None:
        leaves: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        self._visit(self.items, documents, len(documents.levels) - 1, 0, leaves)

    def _visit(self, items: ItemNode, documents: DocumentTree, level: int, number: int, leaves: dict) -> None:
        bound = items.greatest @ documents.levels[level][number, items.terms]
        if bound < self.least[items.low:items.high].min():
            return
        if level:
            below = documents.levels[level - 1]
            low = number * CHILDREN
            bounds = below[low:low + CHILDREN, items.terms] @ items.greatest
            for child in np.argsort(-bounds):
                for node in items.children or [items]:
                    self._visit(node, documents, level - 1, low + int(child), leaves)
        elif items.children:
            for node in items.children:
                self._visit(node, documents, 0, number, leaves)
        else:
            if number not in leaves:
                if len(leaves) == OPEN_LEAVES:
                    leaves.clear()
                leaves[number] = documents.leaf(number)
            self._score(items, *leaves[number])

    def _score(self, items: ItemNode, ids: np.ndarray, shares: np.ndarray) -> None:
        scores = (items.weights @ shares[:, items.terms].T).astype(np.int64)
        good = scores >= self.least[items.low:items.high, None]
        for k in np.flatnonzero(good.any(axis=1)):
            item = items.low + int(k)
            score = np.concatenate([self.found[item][0], scores[k, good[k]]])
            doc = np.concatenate([self.found[item][1], ids[good[k]]])
            order = np.lexsort((doc, -score))[:self.best]
            self.found[item] = score[order], doc[order]
            if len(order) == self.best:
                self.least[item] = max(self.least[item], score[order[-1]])


class Corpus(NamedTuple):
    """What scores need to know of all documents: how many have terms, how many terms
    those have, and how many documents hold each term of a block."""
    documents: int
    terms: int
    holding: np.ndarray

    def weights(self) -> np.ndarray:
        return np.array([math.floor(1000 * math.log((2 * self.documents + 2) / (2 * df + 1)))
                         for df in self.holding.tolist()], np.int64)

    def lengths(self, n: Iterable[int]) -> np.ndarray:
        """Lengths against the mean, 100 for a document of mean length."""
        return np.array([100 - LENGTH_PERCENT + LENGTH_PERCENT * k * self.documents // self.terms for k in n], np.int64)


def survey(counted: DataFrame, vocabulary: int) -> Corpus:
    documents, terms = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    # One row per term of the block.
    rows = counted.select(F.explode("terms").alias("term")).groupBy("term").count().toPandas()
    holding = np.zeros(vocabulary, np.int64)
    holding[rows["term"].to_numpy(np.int64)] = rows["count"]
    return Corpus(documents, terms, holding)


def _search(counted: DataFrame, items: Items, corpus: Corpus, least: np.ndarray, best: int) -> DataFrame:
    """The best documents of each task as item (its number), doc_id and score."""
    shared = counted.sparkSession.sparkContext.broadcast((items.terms, corpus, least))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, corpus, least = shared.value
        weights = corpus.weights()
        # Doubles hold whole numbers up to 2^53 exactly and multiply much faster.
        exact = max(int(weights[t].sum()) for t in terms) * 1_000_000 < 2**53
        weights = weights.astype(np.float64 if exact else np.int64)
        ranking = Ranking(item_tree(terms, weights), least, best)
        for batch in batches:
            own, times = batch.column("terms"), batch.column("times").flatten().to_numpy().astype(np.int64)
            sizes = np.diff(own.offsets.to_numpy())
            lengths = np.repeat(corpus.lengths(batch.column("n").to_pylist()), sizes)
            shares = 1_000_000_000 * times // (1000 * times + 8 * lengths)
            ranking.add(DocumentTree(batch.column("doc_id").to_numpy(), sizes, own.flatten().to_numpy(),
                                     shares.astype(weights.dtype), weights))
        score, doc = (np.concatenate([f[k] for f in ranking.found]) for k in (0, 1))
        item = np.repeat(np.arange(len(terms)), [len(f[0]) for f in ranking.found])
        yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(doc), pa.array(score)], ["item", "doc_id", "score"])

    rows = counted.where("doc_id is not null and size(terms) > 0").select(F.col("doc_id").cast("long"), "n", "terms", "times")
    return rows.mapInArrow(search, "item long, doc_id long, score long")


def rank_documents(documents: DataFrame, items: DataFrame, best: int = BEST,
                   block_terms: int = BLOCK_TERMS) -> DataFrame:
    """The ``best`` documents of every item: item_id, rank (from 1), doc_id and score.

    ``documents`` has doc_id (a whole number) and text, ``items`` item_id and text.
    Scores are above 0; of equal ones the smaller doc_id comes first. A repeated document row
    is ranked each time. Documents without an id count in the statistics but
    are not ranked. Null and empty texts have no terms and match nothing.

    The documents are read once for every ``block_terms`` terms of the items; what a
    block needs of them is written to the shared folder.
    """
    spark = documents.sparkSession
    kind = items.schema["item_id"].dataType.simpleString()
    out = spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    for block in item_blocks(items, block_terms):
        folder = work_dir(spark, "term_counts")
        count_terms(documents, block.vocabulary).write.parquet(folder)
        counted = spark.read.parquet(folder)
        corpus = survey(counted, len(block.vocabulary))
        if not corpus.documents:
            continue
        least = np.ones(len(block.ids), np.int64)
        trial = counted.sample(min(1.0, TRIAL_DOCUMENTS / corpus.documents), seed=7)
        order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
        tenth = _search(trial, block, corpus, least, best).withColumn("rank", F.row_number().over(order)).where(
            F.col("rank") == best).toPandas()  # one row per item of the block
        least[tenth["item"].to_numpy(np.int64)] = tenth["score"]
        names = spark.createDataFrame(list(enumerate(block.ids)), f"item long, item_id {kind}")
        ranked = _search(counted, block, corpus, least, best).withColumn("rank", F.row_number().over(order))
        out = out.unionByName(ranked.where(F.col("rank") <= best).join(F.broadcast(names), "item").select(
            "item_id", "rank", "doc_id", "score"))
    return out
