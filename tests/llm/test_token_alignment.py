"""Token alignment against a plain walk over both token lists."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict
from itertools import accumulate

import sentencepiece
import tokenizers

from tollspark.llm import token_alignment
from tollspark.session import checkpoint_root

# Made up for the test: odd characters, tokenizers' own marks, and texts that a tokenizer does not keep.
ODD = [None, "", " ", "\n", "one", "one", "é ü 漢字 🙂", "a\tb\r\nc", "low ▁ line", "<s> <|endoftext|> </s><0x41>",
       "word " * 3_000, "\u0000x", "é"]
PIECES = ["the", "A", " ", "  ", "\n", "ing", "é", "漢", "<s>", "\t", ".", "123", "'s", "tion", "🙂"]


def _by_hand(texts, a_path, b_path):
    a, b = tokenizers.Tokenizer.from_file(a_path), sentencepiece.SentencePieceProcessor(model_file=b_path)
    a.encode_special_tokens = True
    letters = token_alignment.byte_letters()
    groups = []
    for text in texts:
        raw = b" " + (text or "").encode()
        a_ids, b_ids = a.encode(" " + (text or ""), add_special_tokens=False).ids, b.encode(text or "")
        a_bytes = [bytes(letters[c] for c in a.id_to_token(k)) for k in a_ids]
        b_bytes = [bytes([int(b.id_to_piece(k)[3:5], 16)]) if b.is_byte(k) else
                   b.id_to_piece(k).replace("▁", " ").encode() for k in b_ids]
        own = []
        if text and b"".join(a_bytes) == raw == b"".join(b_bytes):
            ends = [dict(zip(accumulate(map(len, side)), range(len(side)))) for side in (a_bytes, b_bytes)]
            i = j = 0
            for end in sorted(ends[0].keys() & ends[1].keys()):
                own.append((a_ids[i:ends[0][end] + 1], b_ids[j:ends[1][end] + 1]))
                i, j = ends[0][end] + 1, ends[1][end] + 1
        groups.append(own)
    counts = Counter((g[0][-1], g[1][-1]) for own in groups for g in own)
    most = defaultdict(int)
    for (_, b_id), n in counts.items():
        most[b_id] = max(most[b_id], n)
    rows = {}
    for doc, own in enumerate(groups):
        links = [(g[0][-1], g[1][-1]) for g in own]
        spelled = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in own)
        rows[doc] = (sum(len(g[0]) for g in own), sum(len(g[1]) for g in own), len(own), len(own),
                     sum(counts[link] == most[link[1]] for link in links), sum(counts[link] for link in links),
                     hashlib.sha256(spelled.encode()).hexdigest() if own else "")
    return rows


def test_alignment_equals_a_plain_walk(spark, monkeypatch):
    monkeypatch.setattr(token_alignment, "CHUNK_CHARS", 5_000)
    checkpoint_root(spark)
    folder = os.environ["TOKENIZER_DIR"]
    a_path, b_path = f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"
    rng = random.Random(23)
    texts = ODD + ["".join(rng.choice(PIECES) for _ in range(rng.randrange(1, 90))) for _ in range(400)]
    documents = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, a string")
    rows = token_alignment.compare_tokenizers(documents, a_path, b_path).collect()
    assert {r[0]: tuple(r[1:]) for r in rows} == _by_hand(texts, a_path, b_path)
    assert token_alignment.compare_tokenizers(documents.where("false"), a_path, b_path).count() == 0
