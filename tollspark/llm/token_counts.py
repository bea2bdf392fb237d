"""Token counts of whole texts without shuffling a word.

The tokenizer never merges across the start of a word, so a text's count is
the sum over its pre-tokens: a word with the blanks before it, or what
follows a line break. Lengths of frequent pre-tokens are broadcast as one
compact table. Others are encoded once per Python worker and remembered.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Documents whose pre-tokens fill the broadcast table, and its most entries.
# They decide only how often a worker has to encode, never a count.
SAMPLE_DOCUMENTS = 1_000
TABLE_ENTRIES = 1 << 16
# A longer pre-token is encoded each time, and a full worker cache starts anew.
LONGEST_KEPT = 40
CACHE_ENTRIES = 1 << 19
TOKEN_LIMIT = 4096

_SPACED = re.compile(" +[^ \n]*|\n[^ \n]*")


def pre_tokens(text: str) -> list[str]:
    """Pre-tokens of a non-empty text. A word after one blank (or first in
    the text) stands without it; one that starts with a blank had more, and
    one that starts with a line break had none. A lone blank is "".
    """
    text = text.replace("▁", " ")
    words = text.replace("\n", " \n").split(" ")
    if "" not in words:
        return words
    return [unit[1:] if unit[0] == " " else unit for unit in _SPACED.findall(" " + text)]


class TokenLengths(dict):
    """Token count by pre-token: the broadcast entries, then a worker's cache."""

    def __init__(self, frequent: dict[str, int], model: bytes) -> None:
        super().__init__(frequent)
        self.frequent = frequent
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)

    def __missing__(self, unit: str) -> int:
        # The library puts a blank before every text. That blank belongs to a
        # word, is a token of its own before a line break, and is all of "".
        size = len(self.processor.encode(unit)) - (unit[:1] == "\n") if unit else 1
        if len(unit) <= LONGEST_KEPT:
            if len(self) >= CACHE_ENTRIES:
                self.clear()
                self.update(self.frequent)
            self[unit] = size
        return size

    def count(self, text: str | None) -> int:
        return sum(map(self.__getitem__, pre_tokens(text))) if text else 0


_workers: dict[int, TokenLengths] = {}


def _lengths(shared) -> TokenLengths:
    """This Python worker's table for a broadcast (frequent lengths, model)."""
    if shared.value[2] not in _workers:
        _workers.clear()
        _workers[shared.value[2]] = TokenLengths(*shared.value[:2])
    return _workers[shared.value[2]]


def frequent_lengths(documents: DataFrame, model: bytes, sample: int = SAMPLE_DOCUMENTS,
                     entries: int = TABLE_ENTRIES) -> dict[str, int]:
    """Token counts of the most frequent pre-tokens of about ``sample`` documents."""
    def gather(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = Counter(u for batch in batches for t in batch["text"] if t
                       for u in pre_tokens(t) if len(u) <= LONGEST_KEPT)
        lengths = TokenLengths({}, model)
        common = [unit for unit, _ in seen.most_common(entries)]
        yield pd.DataFrame({"unit": common, "size": [lengths[u] for u in common]})

    share = min(1.0, sample / max(1, documents.count()))
    rows = (documents.select("text").sample(share, seed=7).limit(2 * sample)
            .mapInPandas(gather, "unit string, size int").limit(entries).toPandas())
    return dict(zip(rows["unit"], rows["size"].tolist()))


def count_tokens(documents: DataFrame, model_path: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_tokens and over_limit.

    ``model_path`` is a sentencepiece BPE model on the Spark driver, sent to
    the workers by value. Begin and end tokens are not counted. Null texts
    count as empty; repeated rows and null ids are counted like any other.
    """
    with open(model_path, "rb") as file:
        model = file.read()
    frequent = frequent_lengths(documents, model)
    shared = documents.sparkSession.sparkContext.broadcast((frequent, model, hash((model, len(frequent)))))

    def count(texts: pd.Series) -> pd.Series:
        lengths = _lengths(shared)
        return pd.Series([lengths.count(t) for t in texts], dtype="int64")

    return (documents.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                             F.pandas_udf(count, "long")("text").alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
