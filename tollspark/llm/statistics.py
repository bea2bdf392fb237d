"""Statistics of a text, shared by the quality rules and the quality classifier.

A word is a run of bytes other than ASCII white space; a null text counts as
an empty one. Every statistic covers the whole text.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

SPACES = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
DIGITS = b"0123456789"
PUNCTUATION = b".,;:!?"
WINDOW = 5

COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
           "n_lines", "n_distinct_words", "n_upper", "n_digits", "n_punctuation"]
SCHEMA = ", ".join(f"{name} long" for name in COLUMNS)

# Odd multipliers that mix the hashes of a window's words by position.
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD], dtype=np.uint64)


def word_codes(raw: bytes) -> np.ndarray:
    """A 64-bit code per word. Python's hash is the same in all workers, as
    PySpark sets PYTHONHASHSEED for them."""
    words = raw.split()
    return np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)


def distinct(codes: np.ndarray) -> np.ndarray:
    """The different values, sorted."""
    ordered = np.sort(codes)
    return ordered[np.append(True, ordered[1:] != ordered[:-1])] if len(ordered) else ordered


def word_windows(codes: np.ndarray) -> np.ndarray:
    """One 64-bit code per window of five consecutive word codes."""
    n = len(codes) - WINDOW + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = codes[:n] * _MIX[0]
    for k in range(1, WINDOW):
        out = (out ^ (out >> np.uint64(29))) * _MIX[k] + codes[k:n + k] * _MIX[0]
    return out


def repeated_words(codes: np.ndarray) -> int:
    """Words that lie in a five-word window found at least twice in the text."""
    windows = word_windows(codes)
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    starts = np.isin(windows, twice)
    edges = np.zeros(len(codes) + 1, np.int64)
    edges[:len(windows)] += starts
    edges[WINDOW:WINDOW + len(windows)] -= starts
    return int(np.count_nonzero(np.cumsum(edges)[:-1]))


def _without(raw: bytes, chars: bytes) -> int:
    return len(raw) - len(raw.translate(None, chars))


def text_statistics(text: str | None) -> tuple[int, ...]:
    """The values of COLUMNS for one text."""
    if not text:
        return (0,) * len(COLUMNS)
    raw = text.encode("utf-8", "surrogatepass")
    codes = word_codes(raw)
    lines = [line for line in raw.split(b"\n") if line and not line.isspace()]
    return (len(codes), len(text) - _without(raw, SPACES), _without(raw, SYMBOLS),
            len(lines) - len(set(lines)), repeated_words(codes), len(lines), len(distinct(codes)),
            _without(raw, UPPER), _without(raw, DIGITS), _without(raw, PUNCTUATION))


def batch_statistics(texts: pd.Series) -> pd.DataFrame:
    """One row of statistics per text of an Arrow batch."""
    return pd.DataFrame([text_statistics(t) for t in texts], columns=COLUMNS, dtype="int64")


FEATURES = ["log_words", "word_length", "symbols", "dup_lines", "repeats",
            "distinct", "upper", "digits", "punctuation", "line_words"]


def features(stats: pd.DataFrame) -> np.ndarray:
    """Ratios that do not depend on a text's length, plus its length on a log scale."""
    s = {name: stats[name].to_numpy(np.float64) for name in COLUMNS}
    words, chars, lines = (np.maximum(s[n], 1) for n in ("n_words", "word_chars", "n_lines"))
    return np.column_stack([
        np.log1p(s["n_words"]), s["word_chars"] / words, s["n_symbols"] / words,
        s["n_dup_lines"] / lines, s["n_repeat_words"] / words, s["n_distinct_words"] / words,
        s["n_upper"] / chars, s["n_digits"] / chars, s["n_punctuation"] / words,
        np.log1p(s["n_words"] / lines)])
