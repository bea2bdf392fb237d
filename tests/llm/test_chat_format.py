"""The template language, and conversations read back from their training texts.

All chat turns are made up for the test.
"""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from tollspark.llm import chat_format
from tollspark.llm.chat_format import digest_turns, escape, format_conversations, header, read_header, unescape
from tollspark.llm.templates import FILTERS, Constant, TemplateError, Write, compile_template, fold_block, parse

SCHEMA = "conv_id long, turn long, role string, text string, part string"
CONTROL = ["<|im_end|>", "<|im_start|>", "<|", "<\\|", "<\\\\|", "|", "<", "\\", "\n", "assistant", " ok", "é", "漢", "\\n"]


def _render(source, **names):
    return "".join(text for text, _ in compile_template(source)(**names))


def test_statements_and_expressions():
    people = [{"name": "Ada", "age": 3}, {"name": "Bo", "age": 5}]
    listing = "{% for p in people %}{{ loop.index }}:{{ p.name | upper }}{% if not loop.last %}, {% endif %}{% endfor %}"
    assert _render(listing, people=iter(people)) == "1:ADA, 2:BO"
    branches = "{% if x < 3 %}low{% elif x == 3 or x == 4 %}mid{% else %}high{% endif %}"
    assert [_render(branches, x=x) for x in (1, 3, 4, 9)] == ["low", "mid", "mid", "high"]
    assert _render("{{ 'it\\'s }}' }}{# a comment, isn't it #}{{ missing }}{{ missing2 | trim }}") == "it's }}"
    assert _render("{{ -2 + 5 }}{{ 'b' in 'abc' }}{{ (1 == 1) and 'yes' }}") == "3Trueyes"


def test_constants_are_folded():
    body = fold_block(parse("{% if 1 == 2 %}x{% else %}y{{ 'p' + 'q' }}{% endif %}z{{ 2 + 3 }}", FILTERS))
    assert body == (Write(Constant("ypqz5")),)


@pytest.mark.parametrize("source", [
    "{{ x | open }}", "{% for a in b %}", "{{ 1 + 'a' }}", "{{ ( }}", "{% import os %}", "{% if x %}{% endfor %}", "{{ a b }}"])
def test_faulty_templates_are_refused(source):
    with pytest.raises(TemplateError):
        compile_template(source)


def test_templates_reach_no_attributes():
    for source in ("{{ x.__class__ }}", "{{ x.upper }}", "{{ x['__class__'] }}"):
        with pytest.raises(TemplateError):
            _render(source, x="text")
    assert _render("{{ x.__class__ }}", x={}) == ""


def test_escapes_are_undone():
    rng = random.Random(3)
    for _ in range(3_000):
        text = "".join(rng.choice(CONTROL) for _ in range(rng.randrange(8)))
        assert unescape(escape(text)) == text and "<|" not in escape(text)
        assert read_header(header(text)) == text and "\n" not in header(text)


def _expected(rows):
    turns = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        turns[conv].append((turn is not None, turn or 0, role is not None, role or "", text is not None, text or ""))
    out = {}
    for conv, own in turns.items():
        own.sort(key=lambda t: (*t[:3], t[3].encode(), t[4], t[5].encode()))
        loss = "".join(t[5] for t in own if t[3] == "assistant")
        out[conv] = (len(own), hashlib.sha256("".join(f"{t[3]}\n{t[5]}\n" for t in own).encode()).hexdigest(),
                     len(loss), hashlib.sha256(loss.encode()).hexdigest())
    return out


@pytest.mark.parametrize("part_chars", [40, chat_format.PART_CHARS])
def test_turns_are_read_back(spark, part_chars):
    rng = random.Random(5)
    roles = ["user", "assistant", "system", None, "assistant", "a\nb"]
    rows = [(rng.choice([None, -1, *range(30), 2**60, 2**60 + 1]), rng.choice([None, *range(6)]), rng.choice(roles),
             rng.choice([None, "", "".join(rng.choice(CONTROL) for _ in range(rng.randrange(9)))]), "x") for _ in range(400)]
    rows += [(77, k, "assistant", f"{k} " * 20, "x") for k in range(900)] + rows[:20]
    formatted = format_conversations(spark.createDataFrame(rows, SCHEMA), part_chars=part_chars)
    found = {r["conv_id"]: (r["n_turns"], r["turns_sha256"], r["loss_chars"], r["loss_sha256"])
             for r in digest_turns(formatted).collect()}
    assert found == _expected(rows)
    parts = formatted.where("conv_id = 77").orderBy("part").collect()
    assert len(parts) > 1 or part_chars > 40
    assert "".join(p["text"] for p in parts).count("<|im_end|>\n") == 900
    assert digest_turns(format_conversations(spark.createDataFrame([], SCHEMA))).count() == 0


def test_variables_and_other_templates(spark):
    rows = spark.createDataFrame([(1, 0, "user", "hi", ""), (1, 1, "assistant", "yes", "")], SCHEMA)
    template = "{% for m in messages %}[{{ m.role }}] {% generation %}{{ m.text }}{% endgeneration %}{% endfor %}{{ end }}"
    row = format_conversations(rows, template, end="!").first()
    assert row["text"] == "[user] hi[assistant] yes!"
    assert [row["text"][a:b] for a, b in row["learn"]] == ["hi", "yes"]

