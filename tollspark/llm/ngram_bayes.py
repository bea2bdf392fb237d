"""Multinomial naive Bayes over hashed character n-grams.

Texts are lower-cased and read as runs of one to three characters, hashed
into a fixed number of buckets. The log-probability matrix (buckets by
classes) is what tasks receive; a batch of texts is scored at once in numpy
by looking up the rows of its n-grams and summing them text by text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 15
ORDERS = 3
# Training documents taken from each class, in expectation.
ROWS_PER_CLASS = 5_000
# Characters scored at once. A longer text is cut, and its parts are summed.
BLOCK = 1 << 20

_MIX = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], dtype=np.uint32)


def _codes(text: str) -> np.ndarray:
    """Character codes of the lower-cased text between blanks."""
    return np.frombuffer(f" {text.lower()}  ".encode("utf-32-le", "surrogatepass"), np.uint32)


def _blocks(texts: Iterable[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Codes of many texts in one array, where each text starts and ends, and
    its position in the batch. N-grams start before a text's last two codes."""
    parts, owners, size = [], [], 0
    for owner, text in enumerate(texts):
        codes = _codes(text or "")
        for start in range(0, len(codes) - 2, BLOCK):
            part = codes[start:start + BLOCK + 2]
            if parts and size + len(part) > BLOCK:
                yield _joined(parts, owners)
                parts, owners, size = [], [], 0
            parts.append(part)
            owners.append(owner)
            size += len(part)
    if parts:
        yield _joined(parts, owners)


def _joined(parts, owners):
    ends = np.cumsum([len(p) for p in parts])
    starts = ends - [len(p) for p in parts]
    return np.concatenate(parts), np.column_stack([starts, ends - 2]), np.array(owners)


def _hashed(codes: np.ndarray) -> Iterator[np.ndarray]:
    """Bucket of the n-gram at every position but the last two, per order."""
    n, mixed = len(codes) - 2, np.zeros(len(codes) - 2, np.uint32)
    for order in range(ORDERS):
        mixed = (mixed ^ (mixed >> np.uint32(15))) * _MIX[0] + codes[order:n + order] * _MIX[order]
        yield (mixed * _MIX[1]) >> np.uint32(32 - BUCKETS.bit_length() + 1)


def bucket_counts(texts: Iterable[str | None]) -> np.ndarray:
    """How often each bucket occurs over all ``texts``."""
    total = np.zeros(BUCKETS, np.int64)
    for codes, spans, _ in _blocks(texts):
        inside = np.zeros(len(codes) - 2, bool)
        for start, end in spans:
            inside[start:end] = True
        for buckets in _hashed(codes):
            total += np.bincount(buckets[inside], minlength=BUCKETS)
    return total


@dataclass(frozen=True)
class NgramBayes:
    """``weights`` (buckets by classes) are log probabilities less their mean
    over the classes, which leaves every comparison of classes as it is."""

    classes: list[str]
    prior: np.ndarray
    weights: np.ndarray

    def posteriors(self, texts: Iterable[str | None], evidence: float | None = None) -> np.ndarray:
        """Class probabilities, one row per text.

        Neighbouring n-grams are not independent, so a long text's posterior
        is nearly 0 or 1. ``evidence`` softens it: a text never weighs more
        than that many n-grams.
        """
        texts = list(texts)
        if not self.classes:
            return np.zeros((len(texts), 0))
        sums, sizes = np.zeros((len(texts), len(self.classes))), np.zeros(len(texts))
        for codes, spans, owners in _blocks(texts):
            # Every other slice lies between two texts and is left out.
            found = sum(np.add.reduceat(self.weights[b], np.minimum(spans.ravel(), len(b) - 1))[::2]
                        for b in _hashed(codes))
            np.add.at(sums, owners, found)
            np.add.at(sizes, owners, ORDERS * (spans[:, 1] - spans[:, 0]))
        if evidence is not None:
            sums *= np.minimum(1, evidence / np.maximum(sizes, 1))[:, None]
        logs = sums + self.prior
        odds = np.exp(logs - logs.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)


def fit_bayes(labelled: DataFrame, rows_per_class: int = ROWS_PER_CLASS,
              smoothing: float = 0.5) -> NgramBayes:
    """Fit to rows of ``text`` and ``label``; rows with a null in either are
    left out. Class shares come from all rows, n-grams from a sample of about
    ``rows_per_class`` whole texts of each class, chosen by hash. Without
    rows the model has no classes.
    """
    rows = (labelled.where(F.col("text").isNotNull() & F.col("label").isNotNull())
            .select(F.col("label").cast("string").alias("label"), "text"))
    sizes = {r["label"]: r["n"] for r in rows.groupBy("label").agg(F.count("*").alias("n")).collect()}
    classes = sorted(sizes)
    if not classes:
        return NgramBayes([], np.zeros(0), np.zeros((BUCKETS, 0), np.float32))
    shares = F.create_map(*[F.lit(v) for c in classes for v in (c, min(1.0, rows_per_class / sizes[c]))])
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / F.lit(float(1 << 20))

    def tally(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for label, group in batch.groupby("label"):
                counts = bucket_counts(group["text"])
                used = np.flatnonzero(counts)
                yield pd.DataFrame({"label": label, "bucket": used, "n": counts[used]})

    counted = (rows.where(draw < shares[F.col("label")])
               .mapInPandas(tally, "label string, bucket int, n long")
               .groupBy("label", "bucket").agg(F.sum("n").alias("n")).toPandas())
    counts = np.full((BUCKETS, len(classes)), smoothing)
    counts[counted["bucket"], [classes.index(c) for c in counted["label"]]] += counted["n"]
    logs = np.log(counts / counts.sum(axis=0))
    prior = np.log(np.array([sizes[c] for c in classes]) / sum(sizes.values()))
    return NgramBayes(classes, prior, (logs - logs.mean(axis=1, keepdims=True)).astype(np.float32))
