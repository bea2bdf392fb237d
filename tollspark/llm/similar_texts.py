"""Documents whose word shingles overlap by four fifths, joined exactly.

Two documents link when the Jaccard similarity of their sets of five-word
shingles is at least 0.8. A document can then lack at most a fifth of its
partner's shingles, and the join follows from that:

1. Documents with more than a fifth of their shingles found nowhere else have
   no partner. Counting the shingles whose hashes are lowest is enough to
   tell, and leaves few documents.
2. In a fixed order, rare shingles before frequent ones, a document indexes
   its first shingles: rare ones alone, frequent ones in pairs of neighbours.
   Where all are rare, a fifth and one of them must meet a partner's. A missing
   shingle can break two pairs, so among frequent ones the prefix grows to
   twice that.
3. Documents that meet are verified on their whole sets. Each first visits one
   of those it meets. What then still meets without being connected is seated
   in blocks, which all the documents that meet a member visit. Copies of one
   set count once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollspark.llm.components import connected_components
from tollspark.llm.statistics import WINDOW, distinct, word_codes, word_windows

PERCENT = 80
# Share of all possible hashes that the first step counts.
COUNTED = 0.3
# A shingle of more documents than this is frequent, as far as the lowest
# hashes (this share) are counted. Frequent ones are marked in a bitmap of fixed
# size. One marked by chance only comes later in the order.
FREQUENT = 10
FREQUENT_COUNTED = 0.4
SLOTS = 1 << 20
# Documents seated in one block, and visitors that one task compares with them.
SEATS = 1_000
VISITS = 4_000
# Rows of one or two ids that may be broadcast (some 30 MB); more are shuffled.
BROADCAST_ROWS = 1 << 20


def shingles(text: str | None) -> np.ndarray:
    """Sorted codes of a text's distinct shingles; letters A to Z count as
    lower case. Fewer than five words are one shingle, no words none."""
    raw = (text or "").encode("utf-8", "surrogatepass").lower()
    codes = word_codes(raw)
    if 0 < len(codes) < WINDOW:
        return np.array([hash((len(codes), *codes.tolist()))], np.int64).view(np.uint64)
    return distinct(word_windows(codes))


def small(side: DataFrame) -> DataFrame:
    """``side`` marked for broadcasting if it is proven small."""
    return F.broadcast(side) if side.count() <= BROADCAST_ROWS else side


def shingle_counts(documents: DataFrame) -> DataFrame:
    """Per document ``n_shingles`` and how many of the counted ones are ``alone``."""
    limit = np.uint64(COUNTED * 2.0 ** 64)

    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingles(t) for t in batch["text"]]
            low = [s[:np.searchsorted(s, limit)] for s in sets]
            docs = batch["doc_id"].to_numpy()
            # One row more for each document brings its size along.
            yield pd.DataFrame({"doc": docs, "size": [len(s) + 1 for s in sets], "code": docs})
            yield pd.DataFrame({"doc": np.repeat(docs, [len(s) for s in low]), "size": 0,
                                "code": np.concatenate([*low, np.empty(0, np.uint64)]).view(np.int64)})

    return (documents.mapInPandas(count, "doc long, size int, code long")
            .groupBy("code", "size").agg(F.min("doc").alias("doc"), F.count("*").alias("n"))
            .where("n = 1 or size > 0").groupBy("doc")
            .agg((F.max("size") - 1).cast("long").alias("n_shingles"), F.count_if(F.col("size") == 0).alias("alone")))


def shingle_sets(documents: DataFrame) -> DataFrame:
    """Per document its shingle codes as bytes, their number and a digest."""
    def gather(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingles(t) for t in batch["text"]]
            raw = [s.tobytes() for s in sets]
            yield pd.DataFrame({"doc": batch["doc_id"], "n": [len(s) for s in sets], "codes": raw,
                                "digest": [hashlib.blake2b(r, digest_size=16).digest() for r in raw]})

    return documents.mapInPandas(gather, "doc long, n int, codes binary, digest binary")


def index_keys(codes: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """What a document is indexed by: rare shingles of its prefix, and pairs
    of neighbouring frequent ones."""
    common = frequent[(codes & np.uint64(SLOTS - 1)).astype(np.int64)]
    order = np.argsort(common, kind="stable")
    codes, common = codes[order], common[order]
    # Twice the missing shingles it takes to break all keys up to each place.
    strength = 2 * np.cumsum(~common) + np.maximum(np.cumsum(common) - 1, 0)
    size = 1 + np.searchsorted(100 * strength, 2 * (100 - PERCENT) * len(codes), side="right")
    codes, common = codes[:size], common[:size]
    pairs = codes[common]
    return np.concatenate([codes[~common], (pairs[:-1] ^ (pairs[:-1] >> np.uint64(31)))
                           * np.uint64(0x9E3779B97F4A7C15) + pairs[1:]])


def _rows(sets: DataFrame, choose: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """One row (doc, key) for every value that ``choose`` makes of a set."""
    def spread(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys = [choose(np.frombuffer(raw, np.uint64)) for raw in batch["codes"]]
            yield pd.DataFrame({"doc": np.repeat(batch["doc"].to_numpy(), [len(k) for k in keys]),
                                "key": np.concatenate([*keys, np.empty(0, np.uint64)]).view(np.int64)})

    return sets.select("doc", "codes").mapInPandas(spread, "doc long, key long")


def frequent_shingles(sets: DataFrame) -> np.ndarray:
    """Bitmap of the shingles that more than FREQUENT sets hold."""
    limit = np.uint64(FREQUENT_COUNTED * 2.0 ** 64)
    found = (_rows(sets, lambda codes: codes[:np.searchsorted(codes, limit)])
             .groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > FREQUENT)
             .select(F.col("key").bitwiseAND(SLOTS - 1).alias("slot")).distinct())
    bitmap = np.zeros(SLOTS, bool)
    bitmap[found.toPandas()["slot"].to_numpy(np.int64)] = True
    return bitmap


class Block:
    """Sets that others are compared with, all at once."""

    def __init__(self) -> None:
        self.docs, self.sets, self.root = [], [], {}

    def seat(self, doc: int, codes: np.ndarray) -> None:
        self.docs.append(doc)
        self.sets.append(codes)

    def close(self) -> None:
        self.sizes = np.array([len(s) for s in self.sets])
        owners, codes = np.repeat(np.arange(len(self.sets)), self.sizes), np.concatenate(self.sets)
        order = np.argsort(codes, kind="stable")
        self.codes, self.owners = codes[order], owners[order]

    def similar(self, codes: np.ndarray) -> np.ndarray:
        """Numbers of the seated sets that link with this one."""
        first, end = (np.searchsorted(self.codes, codes, side) for side in ("left", "right"))
        runs = end - first
        places = np.repeat(first - np.cumsum(runs) + runs, runs) + np.arange(runs.sum())
        same = np.bincount(self.owners[places], minlength=len(self.docs))
        return np.flatnonzero(100 * same >= PERCENT * (self.sizes + len(codes) - same))

    def _find(self, doc: int) -> int:
        while (up := self.root.get(doc, doc)) != doc:
            self.root[doc] = doc = self.root.get(up, up)
        return doc

    def links(self, doc: int, codes: np.ndarray) -> Iterator[tuple[int, int]]:
        """Links of a visitor that connect what this block had not connected."""
        for k in self.similar(codes):
            one, other = self._find(doc), self._find(self.docs[k])
            if one != other:
                self.root[one] = other
                yield doc, self.docs[k]


def compare(seats: DataFrame, visits: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (a, b) between the documents that visit a block and those seated
    there; both inputs have block and doc.

    The visitors of a block are dealt to parts of about VISITS, and its seats
    go to each part, ahead of the visitors in the sort order. A task so holds
    one block and reads the visitors one by one.
    """
    parts = visits.groupBy("block").agg(F.ceil(F.count("*") / VISITS).cast("int").alias("parts"))
    placed = (visits.join(parts, "block")
              .select("block", F.pmod(F.hash("doc"), "parts").alias("part"), "doc", F.lit(True).alias("visits"))
              .union(seats.join(parts, "block").select(
                  "block", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)), "doc", F.lit(False)))).checkpoint()
    rows = (sets.select("doc", "codes").join(small(placed), "doc")
            .repartition("block", "part").sortWithinPartitions("block", "part", "visits"))

    def meet(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, block, open_ = None, Block(), False
        for batch in batches:
            links = []
            for key, part, doc, visitor, raw in batch[["block", "part", "doc", "visits", "codes"]].itertuples(index=False):
                if (key, part) != now:
                    now, block, open_ = (key, part), Block(), True
                codes = np.frombuffer(raw, np.uint64)
                if not visitor:
                    block.seat(doc, codes)
                    continue
                if open_:
                    block.close()
                    open_ = False
                links.extend(block.links(doc, codes))
            yield pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return rows.mapInPandas(meet, "a long, b long").checkpoint()


def link_sets(sets: DataFrame) -> DataFrame:
    """``doc`` and ``component`` of all sets that link with another one."""
    frequent = frequent_shingles(sets)
    keys = _rows(sets, lambda codes: index_keys(codes, frequent))
    shared = keys.groupBy("key").agg(F.count("*").alias("met")).where("met > 1").select("key")
    meets = keys.join(shared, "key").checkpoint()
    # The same document is picked wherever it is met, so a group has few hosts.
    hosts = meets.groupBy("key").agg(F.min_by("doc", F.xxhash64("doc")).alias("block"))
    visits = meets.join(hosts, "key").where("doc <> block").select("block", "doc").distinct().checkpoint()
    links = compare(visits.select("block", F.col("block").alias("doc")).distinct(), visits, sets)

    found = connected_components(links)
    sizes = found.groupBy("component").agg(F.count("*").alias("size"))
    named = found.join(sizes, "component")
    placed = meets.join(small(named), "doc", "left").select(
        "key", "doc", F.coalesce("component", "doc").alias("component"), F.coalesce("size", F.lit(1)).alias("size"))
    # Where several components meet, all but the largest take seats.
    apart = (placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                       F.max(F.struct("size", "component"))["component"].alias("largest"))
             .where("low <> high"))
    left = placed.join(apart, "key").select("key", "doc", "low", (F.col("component") != F.col("largest")).alias("sits"))
    homes = left.where("sits").groupBy("doc").agg(F.min("low").alias("home"))
    crowds = homes.groupBy("home").agg(F.ceil(F.count("*") / SEATS).alias("blocks"))
    seats = homes.join(crowds, "home").select(
        "doc", F.xxhash64("home", F.pmod(F.xxhash64("doc"), "blocks")).alias("block")).checkpoint()
    called = left.where("sits").join(small(seats), "doc").select("key", "block").distinct()
    visits = left.select("key", "doc").join(called, "key").select("block", "doc").distinct().checkpoint()
    return connected_components(links.union(compare(seats, visits, sets)))


def similar_documents(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id, the smallest
    id that links lead to, its own if it has none.

    Null and empty texts have no shingles and no links. Rows that share an id
    are one document. Rows without an id cannot be told apart and are left out.
    """
    texts = documents.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    counts = shingle_counts(texts).checkpoint()
    candidates = counts.where(100 * F.col("alone") <= (100 - PERCENT) * F.col("n_shingles")).where("n_shingles > 0")
    sets = shingle_sets(texts.join(small(candidates.select(F.col("doc").alias("doc_id"))), "doc_id", "left_semi")).checkpoint()
    copies = sets.groupBy("digest").agg(F.min("doc").alias("first"))
    members = sets.select("doc", "digest").join(copies, "digest").select("doc", "first").distinct().checkpoint()
    different = sets.join(small(members.where("doc = first").select("doc")), "doc", "left_semi")
    found = link_sets(different).withColumnRenamed("doc", "first")
    named = members.join(found, "first", "left").groupBy("doc").agg(
        F.min(F.coalesce("component", "first")).alias("component"))
    return counts.join(named, "doc", "left").select(
        F.col("doc").alias("doc_id"), "n_shingles", F.coalesce("component", "doc").alias("component_id"))
