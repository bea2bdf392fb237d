"""Corpus operators against plain versions that look at everything.

All texts and records are made up for the tests.
"""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tollspark.llm import boosting, decontamination, fixity, licences, mixing, ngram_bayes, quality_classifier
from tollspark.session import checkpoint_root


def _least_distance(pattern, text):
    """Edit distance between ``pattern`` and the closest part of ``text``, row by row."""
    row = [0] * (len(text) + 1)
    for i, p in enumerate(pattern, 1):
        above, row[0] = row[0], i
        for j, t in enumerate(text, 1):
            above, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, above + (p != t))
    return min(row)


def test_bit_parallel_distance_equals_the_table():
    rng = random.Random(41)
    for _ in range(400):
        pattern, text = ("".join(rng.choice("abcé") for _ in range(rng.randrange(1, n))) for n in (70, 90))
        distance, end = decontamination.nearest(pattern, text)
        assert distance == _least_distance(pattern, text) == _least_distance(pattern, text[:end])


def test_every_passage_within_its_budget_is_found():
    rng = random.Random(43)
    items = ["".join(rng.choice("abcdefg") for _ in range(rng.randrange(20, 60))) for _ in range(12)]
    finder = decontamination.PassageFinder(list(enumerate(items)), 0.1)
    hits = 0
    for _ in range(300):
        copy = list(rng.choice(items))
        for _ in range(rng.randrange(8)):
            at = rng.randrange(len(copy))
            copy[at:at + rng.randrange(2)] = rng.choice("abcdefg") * rng.randrange(2)
        text = "".join(rng.choice("abcdefg") for _ in range(rng.randrange(30))) + "".join(copy) + "abc"
        within = {k for k, item in enumerate(items) if _least_distance(item, text) <= int(0.1 * len(item))}
        assert {k for k, _, _ in finder.find(text)} == within
        hits += len(within)
    assert 100 < hits


def test_flat_trees_equal_a_walk_from_node_to_node():
    rng = np.random.default_rng(47)
    x = rng.normal(size=(300, 4))
    trees = boosting.fit_trees(x, (x[:, 0] * x[:, 1] > 0).astype(float), np.zeros(4), trees=15)
    for row, score in zip(x, trees.score(x)):
        total = trees.base
        for feature, threshold, leaf in zip(trees.feature, trees.threshold, trees.leaf):
            node = 0
            while node < len(feature):
                node = 2 * node + (2 if row[feature[node]] > threshold[node] else 1)
            total += leaf[node - len(feature)]
        assert score == pytest.approx(1 / (1 + np.exp(-total)))


def _contents(rows):
    """The different contents at every place."""
    found = defaultdict(set)
    for file, offset, content in rows:
        found[file or "", -1 if offset is None else offset].add(content)
    return found


def test_audit_equals_comparing_every_record(spark):
    """Null fields, repeated rows and several records at one offset included."""
    checkpoint_root(spark)
    rng = random.Random(53)
    schema = "warc_file string, offset long, content string"

    def record():
        return rng.choice(["a", "b", None]), rng.choice([None, 0, *(k << 18 for k in range(60)), 1 << 40]), rng.choice(["x", "", None])

    ours = [record() for _ in range(250)]
    theirs = [r if rng.random() > 0.05 else record() for r in ours if rng.random() > 0.03] + ours[:20]
    found = {tuple(r) for r in fixity.audit(*(spark.createDataFrame(r, schema) for r in (ours, theirs))).collect()}
    a, b = _contents(ours), _contents(theirs)
    assert found == {(*at, "missing" if at not in b else "added" if at not in a else "changed")
                     for at in a.keys() | b.keys() if a.get(at) != b.get(at)}
    empty = spark.createDataFrame([], schema)
    assert fixity.audit(empty, empty).count() == 0
    assert {r["state"] for r in fixity.audit(empty, spark.createDataFrame(ours, schema)).collect()} == {"added"}


def _made_up_texts(rng):
    """Texts of three made-up languages that share some letters."""
    letters = {"x": "abcde", "y": "cdefg", "z": "aeghi"}
    return [("".join(rng.choice(letters[lang] + " ") for _ in range(rng.randrange(5, 60))), lang)
            for lang in (rng.choice("xxxyyz") for _ in range(120))]


def _grams(text):
    padded = f" {text.lower()}  "
    return Counter(padded[i:i + n] for n in (1, 2, 3) for i in range(len(padded) - 2))


def test_naive_bayes_equals_counting_every_ngram(spark):
    rows = _made_up_texts(random.Random(59))
    model = ngram_bayes.fit_bayes(spark.createDataFrame([*rows, (None, "x"), ("abc", None)], "text string, label string"))
    seen = {lang: sum((_grams(t) for t, own in rows if own == lang), Counter()) for lang in "xyz"}
    for text in ["abc", "", "CDE fg", "aeghi aeg", "ccc" * 40]:
        logs = []
        for lang in model.classes:
            total = 0.5 * ngram_bayes.BUCKETS + seen[lang].total()
            logs.append(np.log(sum(own == lang for _, own in rows) / len(rows))
                        + sum(n * np.log((0.5 + seen[lang][g]) / total) for g, n in _grams(text).items()))
        odds = np.exp(np.array(logs) - max(logs))
        assert model.posteriors([text])[0] == pytest.approx(odds / odds.sum(), abs=1e-3)


def test_discriminant_equals_the_normal_densities():
    rng = np.random.default_rng(61)
    y = (rng.random(400) < 0.3).astype(int)
    x = np.abs(rng.normal(size=(400, 3)) * (1 + y[:, None]) + y[:, None])
    x[:, 2] = x[:, 0]
    groups = [np.sqrt(x[y == c]) for c in (0, 1)]
    covariances = [np.cov(g.T, bias=True) for g in groups]
    pooled = np.diag((np.diag(covariances[0]) + np.diag(covariances[1])) / 2 + 1e-4)
    logs = []
    for group, covariance in zip(groups, covariances):
        shrunk = 0.9 * covariance + 0.1 * pooled
        away = np.sqrt(x) - group.mean(axis=0)
        distance = np.einsum("ij,ij->i", away, np.linalg.solve(shrunk, away.T).T)
        logs.append(np.log((len(group) + 1) / (len(y) + 2)) - (np.linalg.slogdet(shrunk)[1] + distance) / 2)
    expected = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -30, 30)))
    assert quality_classifier.fit_discriminant(x, y, 0.1).score(x) == pytest.approx(expected)


@pytest.mark.parametrize("weights", [{"x": 0.2, "y": 0.3, "z": 0.5}, {"y": 0.5, "z": 0.5}])
def test_mix_is_as_close_as_plain_least_squares(spark, weights):
    """The other solution improves one document's rate after the other."""
    checkpoint_root(spark)
    rows = _made_up_texts(random.Random(67))
    odd = [(None, None), ("", None), rows[0], rows[0]]
    table = spark.createDataFrame([(k, *r) for k, r in enumerate(rows + odd)], "doc_id long, text string, label string")
    mix = mixing.fit_mix(table, table.select("text", "label"), weights)
    used = mixing.rate_documents(table, mix).toPandas()
    parts = np.stack(used["membership"]) * used["tokens"].to_numpy()[:, None]
    rates, reached = np.ones(len(parts)), parts.sum(axis=0)
    for _ in range(300):
        for k, part in enumerate(parts):
            if part.any():
                rate = max(0.0, rates[k] - part @ (reached - mix.targets) / (part @ part))
                reached = reached + (rate - rates[k]) * part
                rates[k] = rate
    ours = used["rate"].to_numpy() @ parts
    assert (used["rate"] >= 0).all()
    assert np.linalg.norm(ours - mix.targets) <= np.linalg.norm(reached - mix.targets) + 0.01 * mix.targets.sum()


def test_licences_equal_a_walk_up_the_folders(spark):
    """Licence files at the root, several in a folder, repeated rows and odd paths included."""
    checkpoint_root(spark)
    rng = random.Random(71)
    texts = ["Released under the MIT License.", "// SPDX-License-Identifier: ISC", "// SPDX-License-Identifier: Zlib",
             "no words on it", "", None, "x " * 50_000]
    paths = ["/".join([*(rng.choice("ab") for _ in range(rng.randrange(4))), rng.choice(["LICENSE", "c.txt", "d.txt"])])
             for _ in range(60)] + [None, "", "/", "a//c.txt"]
    files = [(k, path, rng.choice(texts)) for k, path in enumerate(paths)]
    files += files[:5]
    known = licences.Notices(licences.NOTICES)
    given = defaultdict(list)
    for _, path, text in files:
        name, cosine = known.closest(text)
        if name and path and path.split("/")[-1] == "LICENSE":
            given[path.rpartition("/")[0]].append((cosine, name))

    def expected(path, text):
        if name := known.closest(text)[0]:
            return name, path
        folders = [] if path is None else path.split("/")[:-1]
        for depth in range(len(folders), -1, -1) if path is not None else ():
            if found := given.get("/".join(folders[:depth])):
                return max(found)[1], "/".join(folders[:depth])
        return None, None

    rows = licences.find_licences(spark.createDataFrame(files, "doc_id long, path string, text string")).collect()
    assert sorted((r["doc_id"], str(r["licence"]), str(r["found_in"])) for r in rows) == sorted(
        (k, *map(str, expected(path, text))) for k, path, text in files)
    assert licences.find_licences(spark.createDataFrame([], "doc_id long, path string, text string")).count() == 0
