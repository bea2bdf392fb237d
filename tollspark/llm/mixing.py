"""Mixing a corpus to target shares of its domains, with soft membership.

A classifier learned from a labelled table gives every document a
probability for each domain. Each document then gets a rate, how often it
should be used, such that the expected tokens of every domain come as close
as possible to the targets in the least-squares sense. The rates start at
one and follow projected gradient steps that keep them from going negative.
A rate depends only on the document's probabilities and on the few numbers
that each step sends to everybody, so no rate is ever joined or collected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollspark.llm.ngram_bayes import NgramBayes, fit_bayes

# A text's membership rests on no more than this many n-grams, see NgramBayes.
EVIDENCE = 20.0
# Memberships are rounded to this many parts, so that many documents share one.
PARTS = 100
STEPS = 60
# The fit ends when every domain is this close to its target share.
TOLERANCE = 1e-4


@dataclass(frozen=True)
class Mix:
    """``steps`` holds one correction per domain for each gradient step."""

    model: NgramBayes
    targets: np.ndarray
    steps: np.ndarray

    def rates(self, membership: np.ndarray) -> np.ndarray:
        out = np.ones(len(membership))
        for step in self.steps:
            out = np.maximum(0, out - membership @ step)
        return out

    def memberships(self, texts: pd.Series) -> np.ndarray:
        return np.round(self.model.posteriors(texts, EVIDENCE) * PARTS) / PARTS


def fit_mix(documents: DataFrame, labelled: DataFrame, weights: dict[str, float] | None = None) -> Mix:
    """Fit rates for ``documents``; ``labelled`` has ``text`` and ``label``, the domain.

    ``weights`` gives the wanted share of tokens per domain (missing ones get
    none). By default shares are proportional to the square root of what the
    corpus has, which lifts small domains. The total is the smallest at which
    no domain has to be cut below what is there. Tokens are words between
    white space. Domains or documents that do not exist leave all rates at one.
    """
    model = fit_bayes(labelled)
    start = Mix(model, np.zeros(len(model.classes)), np.zeros((0, len(model.classes))))
    if not model.classes:
        return start

    def weigh(texts: pd.Series) -> pd.DataFrame:
        parts = np.round(start.memberships(texts) * PARTS).astype(np.int32)
        return pd.DataFrame({"parts": list(parts), "tokens": [len(t.split()) if t else 0 for t in texts]})

    cells = (documents.select(F.pandas_udf(weigh, "parts array<int>, tokens long")("text").alias("w"))
             .groupBy("w.parts").agg(F.sum("w.tokens").alias("tokens")).checkpoint())

    def domain_tokens(mix: Mix) -> np.ndarray:
        def rate(parts: pd.Series) -> pd.Series:
            return pd.Series(mix.rates(np.stack(parts) / PARTS) if len(parts) else [], dtype=float)

        used = F.col("tokens") * F.pandas_udf(rate, "double")("parts")
        sums = cells.select("parts", used.alias("used")).agg(*[
            F.sum(F.col("parts")[k] * F.col("used") / PARTS) for k in range(len(model.classes))]).first()
        return np.array([x or 0.0 for x in sums])

    there = domain_tokens(start)
    if not there.sum():
        return start
    shares = np.sqrt(there) if weights is None else np.array([weights.get(c, 0.0) for c in model.classes])
    wanted = shares > 0
    targets = shares * np.max(there[wanted] / shares[wanted], initial=0.0)
    scale, now, steps = np.maximum(there, 1), there, []
    while len(steps) < STEPS and np.abs(now - targets).max() > TOLERANCE * targets.sum():
        steps.append((now - targets) / scale)
        now = domain_tokens(Mix(model, targets, np.array(steps)))
    return Mix(model, targets, np.array(steps).reshape(-1, len(model.classes)))


def usage(text: Column, mix: Mix) -> Column:
    """A struct of the text's likeliest ``domain``, its ``membership`` of each
    domain in the order of their names, its number of ``tokens`` and its
    ``rate``. A null text counts as an empty one, which belongs to the domains
    by their shares."""
    def use(texts: pd.Series) -> pd.DataFrame:
        membership = mix.memberships(texts)
        names = np.array(mix.model.classes or [None], object)
        best = membership.argmax(axis=1) if mix.model.classes else np.zeros(len(texts), int)
        return pd.DataFrame({
            "domain": names[best],
            "membership": list(membership), "tokens": [len(t.split()) if t else 0 for t in texts],
            "rate": mix.rates(membership)})

    return F.pandas_udf(use, "domain string, membership array<double>, tokens long, rate double")(text)


def rate_documents(documents: DataFrame, mix: Mix) -> DataFrame:
    """One row per document: doc_id, domain, membership, tokens and rate."""
    return documents.select("doc_id", usage(F.col("text"), mix).alias("u")).select("doc_id", "u.*")


def apply_mix(documents: DataFrame, mix: Mix, least: int = 0) -> DataFrame:
    """The documents, each as often as its rate says, with all their columns.

    The rate's fraction is settled by a hash of the id, so a rerun gives the
    same rows. Rates below one cut documents, so the output has the wanted
    shares. With ``least`` 1 every document stays and small domains are only repeated,
    which meets the shares as far as no domain has to shrink.
    """
    rows = documents.select(F.struct("*").alias("doc"), F.col("doc_id").alias("id"),
                            F.round(usage(F.col("text"), mix)["rate"], 2).alias("rate"))
    draw = F.pmod(F.xxhash64("id"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    times = F.greatest(F.lit(least), (F.floor("rate") + (draw < F.col("rate") % 1).cast("int")).cast("int"))
    return rows.withColumn("used", F.explode(F.array_repeat(F.lit(1), times))).select("doc.*")
