"""Benchmark passages inside documents, found in spite of small edits.

Texts are compared lower-cased, with every run of white space as one blank.
An item of m characters may differ by up to a tenth of m edits. Cut into one
piece more than that, it leaves at least one piece untouched, so only places
where a piece occurs exactly are looked at. There, ever longer parts around
the piece are compared with Myers' bit-parallel edit distance, each with the
edits its own pieces allow, until the whole item fits or a part does not.
Short items must occur exactly, as whole words.
"""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ERROR_RATE = 0.1
# With an edit or inside other words, shorter items would occur by chance.
SHORTEST_EDITED = 20
# Characters of the items that are searched for in one pass over the documents.
BLOCK_CHARS = 1_000_000


# Thai to Lao, Burmese, Khmer, Japanese and Chinese put no blanks between words.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u3400-\u4dbf"
                       "\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff]")


def normalise(text: str) -> str:
    return " ".join(text.lower().split())


def word_ends(text: str, at: int) -> bool:
    """Whether no word of ``text`` runs across the place before character ``at``."""
    if not 0 < at < len(text):
        return True
    before, after = (unicodedata.category(c)[0] for c in text[at - 1:at + 1])
    if after == "M":
        return False  # an accent or vowel sign of the character before
    return before not in "LMN" or after not in "LN" or bool(_UNSPACED.search(text, at - 1, at + 1))


def nearest(pattern: str, text: str) -> tuple[int, int]:
    """Least edit distance between ``pattern`` and any part of ``text``, and
    where the first such part ends (Myers' algorithm on whole-pattern integers)."""
    size, rows = len(pattern), defaultdict(int)
    for k, char in enumerate(pattern):
        rows[char] |= 1 << k
    full, last = (1 << size) - 1, 1 << (size - 1)
    up, down, distance = full, 0, size
    best = (size, 0)
    for end, char in enumerate(text, 1):
        same = rows.get(char, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        rise, fall = down | (full & ~(diagonal | up)), up & diagonal
        distance += bool(rise & last) - bool(fall & last)
        rise, fall = rise << 1, fall << 1
        up, down = (fall | ~(diagonal | rise)) & full, rise & diagonal & full
        if distance < best[0]:
            best = (distance, end)
    return best


class PassageFinder:
    """Finds items, given as (id, normalised text), inside texts."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float) -> None:
        self.items, self.pieces = items, ahocorasick.Automaton()
        places = defaultdict(list)
        for number, (_, text) in enumerate(items):
            count = int(error_rate * len(text)) + 1 if len(text) >= SHORTEST_EDITED else 1
            cuts = [k * len(text) // count for k in range(count + 1)]
            for piece, parts in self._around(cuts, 0, count, ()):
                places[text[cuts[piece]:cuts[piece + 1]]].append((number, cuts[piece + 1], parts))
        for piece, found in places.items():
            self.pieces.add_word(piece, found)
        self.pieces.make_automaton()

    def _around(self, cuts: list[int], low: int, high: int, outer: tuple) -> Iterator[tuple[int, tuple]]:
        """Each piece with the parts that hold it, smallest first, as (start, end, edits).

        Halving the pieces halves the edits: an item within its budget has a
        piece all of whose parts are within theirs.
        """
        if high - low == 1:
            yield low, outer or ((cuts[low], cuts[high], 0),)
            return
        outer = ((cuts[low], cuts[high], high - low - 1), *outer)
        middle = (low + high) // 2
        yield from self._around(cuts, low, middle, outer)
        yield from self._around(cuts, middle, high, outer)

    def find(self, text: str | None) -> list[tuple[int, int, int]]:
        """Every item found, once, as (item id, distance, end of the closest
        place in the normalised text)."""
        text = normalise(text or "")
        best: dict[int, tuple[int, int]] = {}
        verified: dict[int, int] = {}
        for last, found in self.pieces.iter(text):
            for number, piece_end, parts in found:
                origin, edits = last + 1 - piece_end, parts[-1][2]
                if len(self.items[number][1]) < SHORTEST_EDITED:
                    if number not in best and word_ends(text, origin) and word_ends(text, last + 1):
                        best[number] = (0, last + 1)
                    continue
                if number in verified and abs(origin - verified[number]) <= edits:
                    continue  # another piece of the passage just verified
                for start, end, allowed in parts:
                    begin = max(0, origin + start - allowed)
                    distance, stop = nearest(self.items[number][1][start:end], text[begin:origin + end + allowed])
                    if distance > allowed:
                        break
                else:
                    verified[number] = origin
                    best[number] = min(best.get(number, (distance, begin + stop)), (distance, begin + stop))
        return [(self.items[number][0], *place) for number, place in sorted(best.items())]


_finders: dict[int, PassageFinder] = {}


def _finder(shared, error_rate: float) -> PassageFinder:
    """This Python worker's automaton for a broadcast block of items."""
    key = hash((tuple(shared.value), error_rate))
    if key not in _finders:
        if len(_finders) > 1:
            _finders.clear()
        _finders[key] = PassageFinder(shared.value, error_rate)
    return _finders[key]


def item_blocks(benchmark: DataFrame, block_chars: int = BLOCK_CHARS) -> Iterator[list[tuple[int, str]]]:
    """The items in blocks of bounded size, so that a benchmark of any size can
    be broadcast piece by piece. Null and blank items are left out, repeated
    rows count once."""
    rows = benchmark.where(F.col("text").isNotNull()).select("item_id", "text").distinct()
    block, size = [], 0
    for row in rows.orderBy("item_id", "text").toLocalIterator():
        text = normalise(row["text"])
        if not text:
            continue
        if block and size + len(text) > block_chars:
            yield block
            block, size = [], 0
        block.append((row["item_id"], text))
        size += len(text)
    if block:
        yield block


def find_leaks(documents: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE) -> DataFrame:
    """One row per document and benchmark item inside it: doc_id, item_id, the
    edit ``distance``, and where the passage ends in the normalised text.

    Null and empty texts hold nothing. A repeated document row repeats its
    rows. Without usable items the result is empty.
    """
    documents = documents.select("doc_id", "text")
    kinds = {f.name: f.dataType.simpleString() for f in (*documents.schema, *benchmark.schema)}
    schema = f"doc_id {kinds['doc_id']}, item_id {kinds['item_id']}, distance int, ends_at int"
    out = documents.sparkSession.createDataFrame([], schema)
    for block in item_blocks(benchmark):
        shared = documents.sparkSession.sparkContext.broadcast(block)

        def search(batches: Iterable[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            finder = _finder(shared, error_rate)
            for batch in batches:
                rows = [(doc, *hit) for doc, text in zip(batch["doc_id"].astype(object), batch["text"])
                        for hit in finder.find(text)]
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "distance", "ends_at"])

        out = out.unionByName(documents.mapInPandas(search, schema))
    return out


def _holds_none(shared, error_rate: float) -> Callable[[pd.Series], pd.Series]:
    def check(texts: pd.Series) -> pd.Series:
        finder = _finder(shared, error_rate)
        return pd.Series([not finder.find(t) for t in texts], dtype=bool)

    return check


def clean(text: Column, benchmark: DataFrame, error_rate: float = ERROR_RATE) -> Column:
    """True for a text that holds no benchmark item; null texts hold none."""
    out = F.lit(True)
    for block in item_blocks(benchmark):
        shared = benchmark.sparkSession.sparkContext.broadcast(block)
        out = out & F.pandas_udf(_holds_none(shared, error_rate), "boolean")(text)
    return out
