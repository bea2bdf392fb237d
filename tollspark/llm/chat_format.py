"""Conversations as training texts, with the spans that a model learns from.

A template (see :mod:`tollspark.llm.templates`) lays out the turns. The default
one opens and closes every turn with a control string. Where a text holds
control strings of its own they are escaped, so that the turns can be read back
from the output exactly as they were.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

from tollspark.llm.templates import compile_template

# A conversation longer than this is given in several rows.
PART_CHARS = 1_000_000
BATCH_CHARS = 4_000_000

TURNS = """
{%- for message in messages -%}
    {{ '<|im_start|>' ~ (message.role | header) ~ '\n' }}
    {%- if message.role == 'assistant' -%}
        {% generation %}{{ message.text | escape }}{% endgeneration %}
    {%- else -%}
        {{ message.text | escape }}
    {%- endif -%}
    {{ '<|im_end|>\n' }}
{%- endfor -%}
"""
_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def escape(text: str | None) -> str:
    """``text`` without control strings: a backslash more between each ``<`` and
    ``|`` that touch or have only backslashes between them."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text) if text else ""


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def header(role: str | None) -> str:
    """A role on one line."""
    return escape((role or "").replace("\\", "\\\\").replace("\n", "\\n"))


def read_header(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(text))


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterable[tuple], schema: pa.Schema, size: int) -> Iterator[pa.RecordBatch]:
    """Rows gathered into batches of about BATCH_CHARS, by the text in column ``size``."""
    held, chars = [], 0
    for row in rows:
        held.append(row)
        chars += 100 + len(row[size])
        if chars > BATCH_CHARS:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, chars = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def format_conversations(conversations: DataFrame, template: str = TURNS, part_chars: int = PART_CHARS,
                         **variables) -> DataFrame:
    """The text of every conversation: conv_id, part, text and learn.

    ``conversations`` has one row per turn: conv_id (a whole number), turn,
    role and text. The template sees the turns as ``messages``, to be walked
    once and in order, and ``variables`` by their names. ``learn`` lists the
    [start, end) characters of the text that ``generation`` tags enclose.

    Turns are ordered by number, then role, then text, nulls first. Repeated
    turns count each time, and null texts are empty. Rows without a conversation id
    make one conversation. One task writes a conversation but never holds it
    whole: a long one is cut, between two texts, into parts numbered from 0.
    The parts stay in order within their partition.
    """
    compile_template(template, {"escape": escape, "header": header})  # report faults before the job starts
    schema = pa.schema([("conv_id", pa.int64()), ("part", pa.int32()), ("text", pa.string()),
                        ("learn", pa.list_(pa.list_(pa.int32())))])

    def parts(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        render = compile_template(template, {"escape": escape, "header": header})
        for conversation, turns in groupby(_rows(batches), itemgetter(0)):
            messages = ({"role": role, "text": text} for _, role, text in turns)
            part, texts, learn, at = 0, [], [], 0
            for text, marked in render(messages=messages, **variables):
                if at + len(text) > part_chars and at:
                    yield conversation, part, "".join(texts), learn
                    part, texts, learn, at = part + 1, [], [], 0
                if marked and text:
                    learn.append([at, at + len(text)])
                texts.append(text)
                at += len(text)
            yield conversation, part, "".join(texts), learn

    rows = conversations.select("conv_id", "turn", "role", "text").repartition("conv_id")
    return (rows.sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "role", "text")
            .mapInArrow(lambda batches: _batches(parts(batches), schema, 2),
                        "conv_id long, part int, text string, learn array<array<int>>"))


def digest_turns(formatted: DataFrame) -> DataFrame:
    """What the turns read back from ``formatted`` amount to, to compare with their source.

    Takes the output of :func:`format_conversations` with the default template
    as it comes. One row per conversation: conv_id, n_turns, turns_sha256 (role and text of
    each turn, a line break after each), loss_chars and loss_sha256 (all text
    for learning, joined) and formatted_chars.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])

    def digests(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for conversation, parts in groupby(_rows(batches), itemgetter(0)):
            turns, loss, n_turns, loss_chars, chars, rest = hashlib.sha256(), hashlib.sha256(), 0, 0, 0, ""
            for _, text, learn in parts:
                chars += len(text)
                for start, end in learn:
                    learned = unescape(text[start:end])
                    loss.update(learned.encode())
                    loss_chars += len(learned)
                rest, at = rest + text, 0
                while match := _TURN.match(rest, at):
                    turns.update(f"{read_header(match[1])}\n{unescape(match[2])}\n".encode())
                    n_turns, at = n_turns + 1, match.end()
                rest = rest[at:]
            if rest:
                raise ValueError(f"conversation {conversation} does not end with a whole turn")
            yield conversation, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars

    return formatted.select("conv_id", "text", "learn").mapInArrow(
        lambda batches: _batches(digests(batches), schema, 2),
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
