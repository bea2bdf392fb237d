"""Which tokens of two tokenizers cover the same bytes.

Tokenizer A is a byte-level BPE vocabulary, B a sentencepiece one. Both encode a
blank and the text, so every token is a range of the same bytes. Places where a token
of A and one of B both end cut the text into groups: the smallest pieces that both
tokenizers cover with whole tokens.

The ends are merged in lockstep. One state vector holds a pointer into A and one
into B for every document of a batch, and each step advances all of them: the
pointer whose token ends first, or both where the ends meet, which is a link and a
cut. Finished documents leave the vector. Long ones enter it in stretches, so that
none keeps it waiting.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollspark.session import work_dir

# Characters encoded at once, and tokens of A that one pointer walks through.
CHUNK_CHARS = 250_000
STRETCH = 256
# Texts or token lists that a worker receives at once; Spark by itself counts rows, not bytes.
BATCH_BYTES = 16_000_000

# How byte-level vocabularies cut a text into words.
BYTE_LEVEL_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

ALIGNED = "a array<int>, b array<int>, a_sizes array<int>, b_sizes array<int>"


def byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for every byte: its own where
    that is visible in Latin-1, else the next one from code point 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


def byte_level_encoder(vocabulary: str) -> tuple[tiktoken.Encoding, list[bytes]]:
    """The encoder of a byte-level BPE vocabulary (the text of its JSON file), and the bytes of every token."""
    model, letters = json.loads(vocabulary)["model"], byte_letters()
    entries = model["vocab"]
    merged = [entries["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    if merged != sorted(merged):
        raise ValueError("the vocabulary does not number its tokens in the order of their merges")
    made = set(merged)
    # An entry that is neither a byte nor merged from others is a special token.
    ranks = {bytes(letters[c] for c in entry): number for entry, number in entries.items()
             if len(entry) == 1 or number in made}
    table = [b""] * (max(ranks.values()) + 1)
    for token, number in ranks.items():
        table[number] = token
    return tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_WORDS, mergeable_ranks=ranks, special_tokens={}), table


class Vocabularies:
    """Both tokenizers with the bytes of each of their tokens."""

    def __init__(self, a_json: str, b_model: bytes) -> None:
        self.a, self.a_bytes = byte_level_encoder(a_json)
        self.b = sentencepiece.SentencePieceProcessor(model_proto=b_model)
        self.b_bytes = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(k) else piece.replace("▁", " ").encode()
                        for k, piece in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]
        self.a_lengths, self.b_lengths = (
            np.array(list(map(len, table)), np.int64) for table in (self.a_bytes, self.b_bytes))

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of A and B for every text; none where the tokens' bytes are not the text's."""
        each_a, each_b = [], []
        for text, b in zip(texts, self.b.encode(texts, num_threads=1)):
            a, raw = self.a.encode_ordinary(" " + text), b" " + text.encode()
            if not text or b"".join(map(self.a_bytes.__getitem__, a)) != raw or (
                    b"".join(map(self.b_bytes.__getitem__, b)) != raw):
                a = b = []
            each_a.append(np.array(a, np.int32))
            each_b.append(np.array(b, np.int32))
        return each_a, each_b


def meeting_ends(a_ends: np.ndarray, b_ends: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in A and in B of all pairs of tokens that end together, in order.

    ``a_ends`` and ``b_ends`` rise throughout and finish with the same value;
    ``starts`` are the positions in A where a pointer sets out, 0 among them.
    """
    i, stop = starts, np.append(starts[1:], len(a_ends))
    j = np.searchsorted(b_ends, np.where(i > 0, a_ends[i - 1], 0), side="right")
    linked_a, linked_b = [i[:0]], [j[:0]]
    while len(i):
        a, b = a_ends[i], b_ends[j]
        meet = a == b
        linked_a.append(i[meet])
        linked_b.append(j[meet])
        i, j = i + (a <= b), j + (b <= a)
        going = i < stop
        if not going.all():
            i, j, stop = i[going], j[going], stop[going]
    return np.sort(np.concatenate(linked_a)), np.sort(np.concatenate(linked_b))


class Alignment(NamedTuple):
    """Token ids of some texts on end, and how many tokens each group and text has."""
    a: np.ndarray
    b: np.ndarray
    a_sizes: np.ndarray
    b_sizes: np.ndarray
    a_tokens: np.ndarray
    b_tokens: np.ndarray
    groups: np.ndarray


def align_texts(texts: list[str], vocabularies: Vocabularies) -> Alignment:
    each_a, each_b = vocabularies.encode(texts)
    a, b = (np.concatenate([np.empty(0, np.int32), *each]) for each in (each_a, each_b))
    a_tokens, b_tokens = (np.array([len(ids) for ids in each], np.int64) for each in (each_a, each_b))
    # Aligned texts have the same bytes in A and in B, so they can stand on end.
    first = np.cumsum(a_tokens) - a_tokens
    starts = np.union1d(first[a_tokens > 0], np.arange(0, len(a), STRETCH))
    linked_a, linked_b = meeting_ends(np.cumsum(vocabularies.a_lengths[a]), np.cumsum(vocabularies.b_lengths[b]), starts)
    bounds = np.searchsorted(linked_a, np.append(first, len(a)))
    return Alignment(a, b, np.diff(linked_a, prepend=-1), np.diff(linked_b, prepend=-1), a_tokens, b_tokens,
                     np.diff(bounds))


def chunks(texts: list[str | None]) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about CHUNK_CHARS characters."""
    start, size = 0, 0
    for k, text in enumerate(texts):
        size += len(text or "")
        if size > CHUNK_CHARS or k == len(texts) - 1:
            yield start, k + 1
            start, size = k + 1, 0


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.astype(np.int32)))


_workers: dict[int, Vocabularies] = {}


def _vocabularies(shared) -> Vocabularies:
    """This Python worker's tokenizers for a broadcast pair of models."""
    key = hash(shared.value)
    if key not in _workers:
        _workers.clear()
        _workers[key] = Vocabularies(*shared.value)
    return _workers[key]


def _aligned(batches: Iterable[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    """The columns of :func:`align_tokens` for batches of (doc_id, text)."""
    vocabularies = _vocabularies(shared)
    for batch in batches:
        texts = batch.column(1).to_pylist()
        for low, high in chunks(texts):
            found = align_texts([t or "" for t in texts[low:high]], vocabularies)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(low, high - low), _lists(found.a, found.a_tokens), _lists(found.b, found.b_tokens),
                 _lists(found.a_sizes, found.groups), _lists(found.b_sizes, found.groups)],
                ["doc_id", "a", "b", "a_sizes", "b_sizes"])


def _share_models(spark: SparkSession, a_path: str, b_path: str):
    with open(a_path, encoding="utf-8") as a_file, open(b_path, "rb") as b_file:
        return spark.sparkContext.broadcast((a_file.read(), b_file.read()))


def align_tokens(documents: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """One row per document: doc_id, the token ids ``a`` and ``b``, and how many
    tokens of each the groups hold, in order (``a_sizes``, ``b_sizes``).

    ``a_path`` is the JSON file of a byte-level BPE vocabulary, ``b_path`` a
    sentencepiece model that puts a blank before texts; both are read on the Spark driver and
    sent to the workers. Special tokens are neither added nor looked for in texts.
    Null and empty texts, and texts that a tokenizer does not keep byte by byte,
    have empty lists. Repeated rows and null ids are rows like any other.
    """
    shared = _share_models(documents.sparkSession, a_path, b_path)
    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        lambda batches: _aligned(batches, shared), f"doc_id {kind}, {ALIGNED}")


def _flat(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """All values of a list column on end, and the size of each list."""
    return column.flatten().to_numpy(zero_copy_only=False), np.diff(column.offsets.to_numpy())


def _spell(batch: pa.RecordBatch, spelled: list[str]) -> Iterator[str]:
    """Each document's groups as ``a1,a2|b1;a3|b2,b3``. ``spelled`` holds every id
    with each of the signs that may follow it."""
    (a_ids, a_tokens), (b_ids, b_tokens) = (_flat(batch.column(side)) for side in ("a", "b"))
    (a_sizes, groups), (b_sizes, _) = (_flat(batch.column(f"{side}_sizes")) for side in ("a", "b"))
    a_ends, b_ends = (np.cumsum(sizes, dtype=np.int64) for sizes in (a_sizes, b_sizes))
    text = np.empty(len(a_ids) + len(b_ids), np.int64)
    a_at = np.arange(len(a_ids)) + np.repeat(b_ends - b_sizes, a_sizes)
    b_at = np.arange(len(b_ids)) + np.repeat(a_ends, b_sizes)
    text[a_at], text[b_at] = a_ids.astype(np.int64) * 4, b_ids.astype(np.int64) * 4
    text[a_at[a_ends - 1]] += 1
    text[b_at[b_ends - 1]] += 2
    last = np.cumsum(groups)[groups > 0] - 1
    text[b_at[b_ends[last] - 1]] += 1
    bounds = np.append(0, np.cumsum(a_tokens + b_tokens))
    for low, high in zip(bounds, bounds[1:]):
        yield "".join(map(spelled.__getitem__, text[low:high].tolist()))


def _digests(aligned: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document its id, its numbers of tokens, the digest of its groups, and the linked ids."""
    spelled: list[str] = []
    for batch in aligned:
        (a_ids, a_tokens), (b_ids, b_tokens) = (_flat(batch.column(side)) for side in ("a", "b"))
        largest = max(int(ids.max(initial=0)) for ids in (a_ids, b_ids))
        spelled += [f"{k}{sign}" for k in range(len(spelled) // 4, largest + 1) for sign in (",", "|", ";", "")]
        texts = [hashlib.sha256(t.encode()).hexdigest() if t else "" for t in _spell(batch, spelled)]
        (a_sizes, groups), (b_sizes, _) = (_flat(batch.column(f"{side}_sizes")) for side in ("a", "b"))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(a_tokens.astype(np.int64)), pa.array(b_tokens.astype(np.int64)),
             pa.array(texts, pa.string()), _lists(a_ids[np.cumsum(a_sizes) - 1], groups),
             _lists(b_ids[np.cumsum(b_sizes) - 1], groups)],
            ["doc_id", "n_a", "n_b", "groups_sha256", "linked_a", "linked_b"])


def _pairs(batch: pa.RecordBatch) -> np.ndarray:
    """The linked ids of all documents on end, A's id * 2^32 + B's."""
    a, b = (_flat(batch.column(side))[0].astype(np.int64) for side in ("linked_a", "linked_b"))
    return (a << 32) | b


def count_links(linked: DataFrame) -> DataFrame:
    """How many links join each pair of ids in the lists ``linked_a`` and ``linked_b``, as ``pair`` and ``n``.

    Linked tokens end with the same bytes, so one ends with the whole other. There are
    therefore no more pairs than bytes in both vocabularies, whatever the corpus.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, n = np.unique(_pairs(batch), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], ["pair", "n"])

    return linked.select("linked_a", "linked_b").mapInArrow(count, "pair long, n long").groupBy("pair").agg(
        F.sum("n").alias("n"))


def with_link_counts(linked: DataFrame, counts: DataFrame) -> DataFrame:
    """Add to each document n_links, n_best and count_sum in place of its links.

    ``counts`` (see :func:`count_links`) tells how often each link occurs in the whole
    corpus: count_sum adds that up, and n_best counts the links that are the most
    frequent ones of their B id, ties included.
    """
    table = counts.orderBy("pair").toPandas()  # bounded by the vocabularies
    pairs, n = (table[c].to_numpy(np.int64) for c in ("pair", "n"))
    b_ids = pairs & 0xFFFFFFFF
    most = np.zeros(int(b_ids.max(initial=0)) + 1, np.int64)
    np.maximum.at(most, b_ids, n)
    shared = linked.sparkSession.sparkContext.broadcast((pairs, n, n == most[b_ids]))

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, n, best = shared.value
        for batch in batches:
            at, links = np.searchsorted(pairs, _pairs(batch)), _flat(batch.column("linked_a"))[1].astype(np.int64)
            bounds = np.append(0, np.cumsum(links))
            sums = [np.diff(np.append(0, np.cumsum(values[at], dtype=np.int64))[bounds]) for values in (best, n)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], *map(pa.array, (links, *sums))],
                                             [*batch.schema.names[:4], "n_links", "n_best", "count_sum"])

    kind = linked.schema["doc_id"].dataType.simpleString()
    return linked.mapInArrow(
        add, f"doc_id {kind}, n_a long, n_b long, groups_sha256 string, n_links long, n_best long, count_sum long")


def compare_tokenizers(documents: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """What the alignment of every document amounts to: doc_id, n_a and n_b (tokens),
    n_groups, n_links, n_best and count_sum (see :func:`with_link_counts`), and
    groups_sha256, the digest of the ids group by group as ``a1,a2|b1;a3|b2,b3``, which is empty
    for documents without tokens. Takes the arguments of :func:`align_tokens`.

    The links are written to the shared folder once, since the corpus-wide counts and
    the documents both read them.
    """
    spark = documents.sparkSession
    bytes_per_batch = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.set(bytes_per_batch, min(BATCH_BYTES, int(spark.conf.get(bytes_per_batch, str(BATCH_BYTES)).rstrip("b"))))
    shared = _share_models(spark, a_path, b_path)
    kind = documents.schema["doc_id"].dataType.simpleString()
    folder = work_dir(spark, "token_links")
    documents.select("doc_id", "text").mapInArrow(
        lambda batches: _digests(_aligned(batches, shared)),
        f"doc_id {kind}, n_a long, n_b long, groups_sha256 string, linked_a array<int>, linked_b array<int>"
    ).write.parquet(folder)
    linked = spark.read.parquet(folder)
    return with_link_counts(linked, count_links(linked)).select(
        "doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", "groups_sha256")
