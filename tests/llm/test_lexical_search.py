"""Ranked search against scores worked out for every pair."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tollspark.llm import lexical_search
from tollspark.llm.lexical_search import rank_documents
from tollspark.session import checkpoint_root

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _by_hand(documents, items, best):
    counts = [(doc, Counter(_terms(text))) for doc, text in documents]
    counts = [(doc, c) for doc, c in counts if c]
    n_docs, n_terms = len(counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(term for _, c in counts for term in c)
    out = {}
    for item, text in items:
        scores = []
        for doc, c in counts:
            m = 100 - 90 + (90 * sum(c.values()) * n_docs) // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (
                (1_000_000_000 * c[t]) // (1000 * c[t] + 8 * m)) for t in set(_terms(text)) if t in c)
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        for rank, (score, doc) in enumerate(sorted(scores)[:best], 1):
            out[item, rank] = (doc, -score)
    return out


def _words(rng, n):
    """Words of which a few are very frequent."""
    return [f"W{int(rng.paretovariate(0.7))}"[:6] for _ in range(n)]


@pytest.mark.parametrize("block_terms", [60, lexical_search.BLOCK_TERMS])
def test_ranking_equals_all_pairs(spark, monkeypatch, block_terms):
    checkpoint_root(spark)
    monkeypatch.setattr(lexical_search, "TRIAL_DOCUMENTS", 200)
    rng = random.Random(31)
    texts = [None, "", " \n.", "é É w1", "ÀB-c_d", "x" * 50_000, "w1 " * 9_000, "漢字 w2", "a\x7fb\x80c"]
    texts += [" ".join(_words(rng, rng.randrange(1, 60))) for _ in range(900)]
    texts += texts[-30:] * 5
    documents = [*enumerate(texts), (7, "漢字 w2"), (None, "w1 w2 w3")]
    items = [(k, " ".join(_words(rng, rng.randrange(1, 25)))) for k in range(40)]
    items += [(50, None), (51, ""), (52, "É, é!"), (53, "nowhere"), (54, "c W1 漢字"), (55, texts[20])]
    found = rank_documents(spark.createDataFrame(documents, "doc_id long, text string").repartition(5),
                           spark.createDataFrame([*items, items[0]], "item_id long, text string"),
                           block_terms=block_terms)
    rows = [tuple(r) for r in found.collect()]
    assert {r[:2]: r[2:] for r in rows} == _by_hand(documents, items, 10) and len(rows) > 350


def test_whole_numbers_replace_doubles_for_long_items():
    """Both number types give the same ranking."""
    rng = np.random.default_rng(5)
    found = []
    for kind in (np.float64, np.int64):
        rng = np.random.default_rng(5)
        weights = rng.integers(0, 9_000, 300).astype(kind)
        items = lexical_search.item_tree([np.unique(rng.integers(0, 300, 20)) for _ in range(30)], weights)
        ranking = lexical_search.Ranking(items, np.ones(30, np.int64), 10)
        terms = np.concatenate([np.unique(rng.integers(0, 300, 12))[:8] for _ in range(500)]).astype(np.int64)
        sizes = np.full(500, 8)
        ranking.add(lexical_search.DocumentTree(np.arange(500), sizes, terms[:4000],
                                                rng.integers(1, 10**6, 4000).astype(kind), weights))
        found.append([(s.tolist(), d.tolist()) for s, d in ranking.found])
    assert found[0] == found[1]


def test_empty_tables(spark):
    checkpoint_root(spark)
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert rank_documents(some.where("false"), items).count() == 0
    assert rank_documents(some, items.where("false")).count() == 0
    assert [tuple(r)[:3] for r in rank_documents(some, items).collect()] == [(1, 1, 1)]
