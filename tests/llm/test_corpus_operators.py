"""Corpus operators against brute force and held-out labels.

All texts are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tollspark.llm import (
    boosting, decontamination, fixity, language_id, licences, line_dedup, mixing, quality_classifier, quality_rules,
    similar_texts, stages, statistics, token_counts,
)
from tollspark.session import checkpoint_root

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module", autouse=True)
def checkpoints(spark):
    checkpoint_root(spark)


def _documents(spark, texts):
    return spark.createDataFrame([(k, t, "en", None, None) for k, t in enumerate(texts)], DOCUMENTS)


def _words(rng, n):
    return [rng.choice("abcdefgh") + str(rng.randrange(400)) for _ in range(n)]


ODD = [None, "", " \n ", "one", "one", "x " * 30_000, "é ü ▁ 漢字", "a\tb\r\nc"]


def test_statistics_by_hand():
    text = "a b c d e\na b c d e x\n\na b c d e\n#1"
    found = dict(zip(statistics.COLUMNS, statistics.text_statistics(text)))
    assert (found["n_words"], found["word_chars"], found["n_symbols"]) == (17, 18, 1)
    assert found["n_dup_lines"] == 1
    assert found["n_repeat_words"] == 15
    assert statistics.text_statistics(None) == (0,) * len(statistics.COLUMNS)


def test_trees_are_accurate_and_monotonic():
    rng = np.random.default_rng(3)
    x = rng.random((4_000, 3))
    y = (x[:, 0] + 0.3 * np.sin(9 * x[:, 1]) < 0.6).astype(float)
    trees = boosting.fit_trees(x[:3_000], y[:3_000], np.array([-1, 0, 0]))
    assert ((trees.score(x[3_000:]) > 0.5) == y[3_000:]).mean() > 0.95
    line = np.column_stack([np.linspace(0, 1, 200), np.full(200, 0.4), np.full(200, 0.5)])
    assert (np.diff(trees.score(line)) <= 1e-12).all()


def test_quality_on_held_out_documents(spark, data_root):
    documents, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    model = quality_classifier.fit_quality(documents, labels)
    scored = quality_classifier.score_documents(documents, model).where("held_out").join(labels, "doc_id")
    right, n = scored.agg(F.count_if(F.col("predicted") == F.col("quality")), F.count("*")).first()
    assert right > 0.97 * n
    trees = quality_rules.fit_quality(documents, labels.where("doc_id % 2 = 0"))
    judged = quality_rules.judge_documents(documents, trees).join(labels.where("doc_id % 2 = 1"), "doc_id")
    right, n = judged.where("not base_failed").agg(F.count_if(F.col("kept") == (F.col("quality") == 1)), F.count("*")).first()
    assert right > 0.98 * n


def test_quality_of_odd_texts_and_without_labels(spark):
    documents = _documents(spark, ODD)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    judged = quality_rules.judge_documents(documents, quality_rules.fit_quality(documents, labels)).collect()
    assert len(judged) == len(ODD) and not any(r["kept"] for r in judged)
    scored = quality_classifier.score_documents(documents, quality_classifier.fit_quality(documents, labels)).collect()
    assert all(0 <= r["score"] <= 1 for r in scored)


def test_language_on_held_out_documents(spark, data_root):
    documents = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    found = language_id.identify(documents, language_id.fit_languages(documents)).where("held_out")
    right, n = found.join(documents, "doc_id").agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count("*")).first()
    assert right > 0.98 * n


def test_language_of_odd_texts(spark):
    documents = _documents(spark, [*ODD, "12 34"])
    rows = {r["doc_id"]: r for r in language_id.identify(documents, language_id.fit_languages(documents)).collect()}
    assert [rows[k]["lang_pred"] for k in (0, 1, 2, 8)] == ["und"] * 4 and rows[5]["lang_pred"] == "en"
    none = language_id.identify(documents, language_id.fit_languages(documents.where("false"))).collect()
    assert {r["lang_pred"] for r in none} == {"und"}


def test_token_counts_equal_the_library(spark):
    import sentencepiece
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rng = random.Random(5)
    texts = ODD + ["".join(rng.choice(["the", "A", " ", "  ", "\n", "▁", "é", "漢", "<s>", "\t", "."])
                           for _ in range(40)) for _ in range(300)]
    rows = token_counts.count_tokens(_documents(spark, texts), path).collect()
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    assert {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in rows} == {
        k: (len((t or "").encode()), len(library.encode(t or ""))) for k, t in enumerate(texts)}


def _near_copies(rng):
    texts = list(ODD)
    for _ in range(12):
        base = _words(rng, rng.randrange(4, 120))
        for _ in range(rng.randrange(1, 12)):
            copy = list(base)
            for _ in range(rng.randrange(0, 1 + len(base) // 25)):
                copy[rng.randrange(len(copy))] = "new" + str(rng.randrange(9))
            texts.append(" ".join(copy))
    return texts


def _plain_shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda letter: letter[0].lower(), text))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_similar_documents_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(similar_texts, "FREQUENT", 3)
    texts = _near_copies(random.Random(7))
    sets = [_plain_shingles(t or "") for t in texts]
    component = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(component[a], component[b]), min(component[a], component[b])
                component = [new if c == old else c for c in component]
    rows = similar_texts.similar_documents(_documents(spark, texts)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == {
        k: (len(s), component[k]) for k, s in enumerate(sets)}


def _cut_by_hand(texts, least):
    """Lines of runs of ``least`` characters that occur earlier, blank lines aside."""
    lines = [[(at, line) for at, line in enumerate((t or "").split("\n")) if line.strip()] for t in texts]
    seen, cut = set(), set()
    for d, own in enumerate(lines):
        for i in range(len(own)):
            for end in range(i + 1, len(own) + 1):
                run = tuple(line for _, line in own[i:end])
                if sum(map(len, run)) >= least:
                    if run in seen:
                        cut.update((d, at) for at, _ in own[i:end])
                    seen.add(run)
    return cut


@pytest.mark.parametrize("least", [1, 4, 10, 33])
def test_repeated_lines_equal_brute_force(spark, least):
    rng = random.Random(11)
    texts = ["\n".join(rng.choice(["aaaa", "bbbbbb", "cc", "ddd", "e" * 12, "", "f"]) for _ in range(rng.randrange(1, 9)))
             for _ in range(40)] + ODD
    cut = _cut_by_hand(texts, least)
    found = {r["doc_id"]: r["text"] for r in line_dedup.delete_repeats(_documents(spark, texts), least).collect()}
    for d, text in enumerate(texts):
        kept = [line for at, line in enumerate((text or "").split("\n")) if (d, at) not in cut and line.strip()]
        assert [line for line in (found[d] or "").split("\n") if line.strip()] == kept


def test_suffix_ranks_follow_the_order_of_the_suffixes(spark):
    """Equal ranks mean equal runs, and a longer run keeps the order of its first half."""
    rng = random.Random(23)
    texts = ["\n".join(rng.choice("abc") for _ in range(rng.randrange(1, 30))) for _ in range(20)]
    lines = line_dedup.numbered_lines(_documents(spark, texts), 8).checkpoint()
    ranks = {(r["doc"]["doc_id"], r["i"], r["k"]): r["rank"] for r in line_dedup.suffix_ranks(lines, 8, 5).collect()}
    name = {ranks[d, i, 0]: texts[d].split("\n")[i - 1] for d, i, k in ranks if k == 0}
    order = [name[r] for r in sorted(name)]
    for k in range(4):
        runs = {}
        for d, text in enumerate(texts):
            own = [order.index(line) for line in text.split("\n")]
            for i in range(len(own) - (1 << k) + 1):
                runs.setdefault(tuple(own[i:i + (1 << k)]), []).append((d, i + 1, k))
        repeated = {run: places for run, places in runs.items() if len(places) > 1}
        found = [{ranks[place] for place in repeated[run]} for run in sorted(repeated)]
        assert all(len(r) == 1 for r in found)
        assert [min(r) for r in found] == sorted({r for (_, _, level), r in ranks.items() if level == k})


def test_lines_of_documents_without_an_id(spark):
    rows = [(5, "same words\nfive"), (None, "same words\nnone"), (5, "same words\nfive"), (None, "same words\nagain")]
    docs = spark.createDataFrame([(k, t, "en", None, None) for k, t in rows], DOCUMENTS)
    kept = sorted((str(r["doc_id"]), r["text"]) for r in line_dedup.delete_repeats(docs, 1).collect())
    assert kept[:2] == [("5", "five"), ("5", "five")]
    assert sum(t.startswith("same words") for _, t in kept) == 1


def test_leaks_within_the_edit_budget(spark):
    rng = random.Random(13)
    items = [" ".join(_words(rng, 20)) for _ in range(5)]
    edited = items[1][:30] + "ZZ" + items[1][34:70] + items[1][72:]
    texts = [*ODD, "start " + items[0].upper() + " end", "a\n" + edited, " ".join(_words(rng, 300)), items[2][:40]]
    benchmark = spark.createDataFrame([*enumerate(items), (9, None), (10, ""), (11, "a")], "item_id long, text string")
    rows = decontamination.find_leaks(_documents(spark, texts), benchmark).collect()
    n = len(ODD)
    assert {(r["doc_id"], r["item_id"]) for r in rows} == {(n, 0), (n + 1, 1), (ODD.index("a\tb\r\nc"), 11), (n + 1, 11)}
    assert decontamination.find_leaks(_documents(spark, texts), benchmark.where("false")).count() == 0


def test_leaks_that_lost_their_first_characters():
    rng = random.Random(17)
    item = "".join(rng.choice("abcdefgh") for _ in range(100))
    finder = decontamination.PassageFinder([(7, item)], 0.1)
    for missing in range(11):
        assert finder.find(item[missing:] + " and more") == [(7, missing, 100 - missing)]
    assert finder.find(item[11:]) == []


def test_short_items_are_found_as_whole_words():
    items = ["who won?", "is it art", "天空为什么是蓝色的", "cafe"]
    finder = decontamination.PassageFinder(list(enumerate(items)), 0.1)
    found = {text: [item for item, _, _ in finder.find(text)] for text in (
        "So WHO\nwon? We did.", "this is it art fans", "this it art", "is it artful? is it art", "is it artful",
        "请问天空为什么是蓝色的呢", "天空为什么是绿色的", "cafe\u0301", "a cafe.")}
    assert list(found.values()) == [[0], [1], [], [1], [], [2], [], [], [3]]


def test_mix_meets_its_targets(spark, data_root):
    documents = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    weights = {"en": 0.4, "de": 0.2, "es": 0.2, "fr": 0.2}
    mix = mixing.fit_mix(documents, documents.select("text", F.col("lang").alias("label")), weights)
    rows = mixing.rate_documents(documents, mix).toPandas()
    tokens = (np.stack(rows["membership"]) * (rows["tokens"] * rows["rate"]).to_numpy()[:, None]).sum(axis=0)
    assert np.abs(tokens / tokens.sum() - [weights[c] for c in mix.model.classes]).max() < 0.01
    empty = documents.where("false")
    assert mixing.rate_documents(documents, mixing.fit_mix(empty, empty.select("text", F.col("lang").alias("label")))).count() == 1000


def test_fixity_finds_exactly_the_damage(spark):
    rows = [(f"f{k % 3}", 1000 * k, f"record {k}") for k in range(500)]
    damaged = [(f, o, c + "!" if o == 7000 else c) for f, o, c in rows if o != 9000] + [("f9", 5, "new")]
    schema = "warc_file string, offset long, content string"
    primary, replica = spark.createDataFrame(rows, schema), spark.createDataFrame(damaged, schema)
    found = {tuple(r) for r in fixity.audit(primary, replica).collect()}
    assert found == {("f1", 7000, "changed"), ("f0", 9000, "missing"), ("f9", 5, "added")}
    assert fixity.audit(primary, primary).count() == 0


def test_licences_are_found_and_inherited(spark):
    files = [(1, "a/LICENSE", "x\nLicensed under the Apache License, Version 2.0."), (2, "a/b/c.txt", "nothing"),
             (3, "a/b/own.txt", "Released under the MIT License."), (4, "z/c.txt", None), (5, None, "text"),
             (6, "ab/c.txt", "a licence to write")]
    rows = licences.find_licences(spark.createDataFrame(files, "doc_id long, path string, text string")).collect()
    assert {r["doc_id"]: (r["licence"], r["found_in"]) for r in rows} == {
        1: ("Apache-2.0", "a/LICENSE"), 2: ("Apache-2.0", "a"), 3: ("MIT", "a/b/own.txt"),
        4: (None, None), 5: (None, None), 6: (None, None)}


# Standard notices, worded and wrapped as their publishers give them.
STANDARD_NOTICES = [
    ("GPL-3.0", """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.
#
# This program is distributed in the hope that it will be useful,"""),
    ("LGPL-2.1", """ * This library is free software; you can redistribute it and/or
 * modify it under the terms of the GNU Lesser General Public
 * License as published by the Free Software Foundation; either
 * version 2.1 of the License, or (at your option) any later version."""),
    ("GPL-2.0", """                    GNU GENERAL PUBLIC LICENSE
                       Version 2, June 1991

 Copyright (C) 1989, 1991 Free Software Foundation, Inc.,"""),
    ("GPL-3.0", """                    GNU GENERAL PUBLIC LICENSE
                       Version 3, 29 June 2007

 Copyright (C) 2007 Free Software Foundation, Inc. <https://fsf.org/>"""),
    ("MPL-2.0", """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at http://mozilla.org/MPL/2.0/. */"""),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so"),
    ("BSD-2-Clause", """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS."""),
    ("MPL-1.1", """ * The contents of this file are subject to the Mozilla Public License Version
 * 1.1 (the "License"); you may not use this file except in compliance with
 * the License."""),
    ("ISC", """Permission to use, copy, modify, and distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies."""),
    ("Zlib", """  Permission is granted to anyone to use this software for any purpose,
  including commercial applications, and to alter it and redistribute it
  freely, subject to the following restrictions:"""),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC0-1.0", "Creative Commons Legal Code\n\nCC0 1.0 Universal"),
    ("EPL-2.0", """ * This program and the accompanying materials are made
 * available under the terms of the Eclipse Public License 2.0
 * which is available at https://www.eclipse.org/legal/epl-2.0/"""),
    ("Artistic-2.0", "                       The Artistic License 2.0\n\n    Copyright (c) 2000-2006, The Perl Foundation."),
    ("CC-BY-SA-3.0", "This work is licensed under the Creative Commons Attribution-ShareAlike 3.0 Unported License."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("Apache-2.0", "// SPDX-License-Identifier: Apache-2.0"),
    ("GPL-2.0", "/* SPDX-License-Identifier: GPL-2.0-or-later */"),
    ("ISC", "<!--SPDX-License-Identifier: ISC-->"),
    ("MIT OR Apache-2.0", "# SPDX-License-Identifier: MIT OR Apache-2.0\nimport os"),
]


def test_standard_notices_are_found_across_lines():
    known = licences.Notices(licences.NOTICES)
    for name, notice in STANDARD_NOTICES:
        assert known.closest("first words\n\n" + notice + "\n\nmore words follow")[0] == name
    for other in ("a book released under the MIT press\nwith a licence", "permission to enter\nthe public building"):
        assert known.closest(other)[0] is None


def test_repeated_rows_stay_once(spark):
    text = " ".join(_words(random.Random(19), 60))
    rows = [(1, text), (1, text), (2, text), (3, "other words"), (3, "other words"), (3, "a later version"),
            (4, None), (4, None), (5, "alone"), (None, "no id"), (None, "no id")]
    docs = spark.createDataFrame([(k, t, "en", None, None) for k, t in rows], DOCUMENTS)
    kept = [(r["doc_id"], r["text"]) for r in stages.keep_one_of_similar(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted(
        [(1, text), (3, "other words"), (3, "a later version"), (4, None), (5, "alone"), (None, "no id"), (None, "no id")],
        key=str)


def test_stages_keep_columns_of_any_name(spark, data_root):
    tables = f"{data_root}/odd"
    docs = spark.read.parquet(f"{tables}/documents.parquet").withColumns({"kept": F.lit(1), "Cuts": F.lit(2), "doc": F.lit(3)})
    for stage in (stages.keep_good_quality, stages.cut_repeated_lines, stages.keep_one_of_similar,
                  stages.drop_benchmark_leaks, stages.mix_languages):
        out = stage(spark, docs, tables)
        assert out.columns == docs.columns and out.count() > 0
        assert stage(spark, docs.where("false"), tables).count() == 0


@pytest.mark.parametrize("weights", [{"en": 0.1, "de": 0.4, "es": 0.3, "fr": 0.2}, {"de": 0.5, "fr": 0.5}])
def test_mixed_documents_have_the_wanted_shares(spark, data_root, weights):
    """Shares that need cuts, and shares of nothing."""
    documents = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").where("lang is not null")
    mix = mixing.fit_mix(documents, documents.select("text", F.col("lang").alias("label")), weights)
    rows = mixing.apply_mix(documents, mix).groupBy("lang").agg(F.sum(F.size(F.split("text", r"\s+"))).alias("n")).collect()
    total = sum(r["n"] for r in rows)
    assert all(abs(r["n"] / total - weights.get(r["lang"], 0)) < 0.02 for r in rows), rows
