"""A small, safe template language for training texts, compiled to closures.

``{{ expression }}`` writes a value, ``{% for x in list %}``, ``{% if %}``,
``{% elif %}``, ``{% else %}`` and ``{% set x = expression %}`` steer, and what
``{% generation %}`` encloses is marked as text for a model to learn. A dash
inside a tag (``{%-``, ``-%}``) takes the white space on that side away.

Expressions know text, whole numbers, true, false, none, names, entries
(``x.name``, ``x[0]``), filters (``x | trim``), ``+ ~ == != < > <= >= in not and
or``. Names are the caller's variables and the loop's own; entries are read from
mappings and lists only, and filters come from a given table. A template can
therefore reach no Python object beyond the data it is given.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any, NamedTuple

_CODE = r"""((?:'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|.)*?)"""
_TAG = re.compile(r"\{(?:\{(-?)%s(-?)\}|%%(-?)%s(-?)%%|\#(-?)(.*?)(-?)\#)\}" % (_CODE, _CODE), re.DOTALL)
_TOKEN = re.compile(r"""\s*(?:(?P<text>'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*")|(?P<number>\d+)|(?P<name>[A-Za-z_]\w*)
                    |(?P<sign>==|!=|<=|>=|[-+~<>=|.,()\[\]]))""", re.VERBOSE)
_ESCAPES = {"n": "\n", "t": "\t", "r": "\r"}
_WORDS = {"true": True, "false": False, "none": None, "True": True, "False": False, "None": None}


class TemplateError(ValueError):
    """The template is not written in this language, or asks for what it may not have."""


class Constant(NamedTuple):
    value: Any


class Name(NamedTuple):
    name: str


class Apply(NamedTuple):
    """A function without side effects, applied to expressions."""
    function: Callable
    operands: tuple


class Choice(NamedTuple):
    """``and`` and ``or``: the second operand counts only if the first does not decide."""
    decisive: bool
    first: Any
    second: Any


class Write(NamedTuple):
    value: Any


class Set(NamedTuple):
    name: str
    value: Any


class For(NamedTuple):
    name: str
    items: Any
    body: tuple


class If(NamedTuple):
    test: Any
    body: tuple
    other: tuple


class Generation(NamedTuple):
    body: tuple


def _entry(of: Any, key: Any) -> Any:
    if isinstance(of, Mapping):
        return of.get(key)
    if isinstance(of, (list, tuple)) and isinstance(key, int):
        return of[key] if -len(of) <= key < len(of) else None
    raise TemplateError(f"only mappings and lists have entries, not {type(of).__name__}")


def _text(value: Any) -> str:
    return "" if value is None else str(value)


_COMPARE = {"==": operator.eq, "!=": operator.ne, "<": operator.lt, ">": operator.gt, "<=": operator.le,
            ">=": operator.ge}
FILTERS = {"trim": lambda value: _text(value).strip(), "upper": lambda value: _text(value).upper(),
           "lower": lambda value: _text(value).lower(), "length": len}


class _Expression:
    """Recursive descent over the tokens of one tag."""

    def __init__(self, code: str, filters: Mapping[str, Callable]) -> None:
        self.filters, self.tokens, at = filters, [], 0
        code = code.rstrip()
        while at < len(code):
            match = _TOKEN.match(code, at)
            if not match:
                raise TemplateError(f"cannot read {code[at:at + 20]!r}")
            self.tokens.append((match.lastgroup, match.group(match.lastgroup)))
            at = match.end()
        self.at = 0

    def take(self, *values: str) -> str | None:
        """The next token if it is one of ``values`` (and no text), then passed."""
        if self.at < len(self.tokens) and self.tokens[self.at][0] != "text" and self.tokens[self.at][1] in values:
            self.at += 1
            return self.tokens[self.at - 1][1]
        return None

    def need(self, value: str) -> None:
        if not self.take(value):
            raise TemplateError(f"{value!r} is missing")

    def name(self) -> str:
        if self.at >= len(self.tokens) or self.tokens[self.at][0] != "name":
            raise TemplateError("a name is missing")
        self.at += 1
        return self.tokens[self.at - 1][1]

    def end(self) -> None:
        if self.at < len(self.tokens):
            raise TemplateError(f"{self.tokens[self.at][1]!r} is out of place")

    def whole(self) -> Any:
        found = self.any_of()
        self.end()
        return found

    def any_of(self) -> Any:
        left = self.all_of()
        while self.take("or"):
            left = Choice(True, left, self.all_of())
        return left

    def all_of(self) -> Any:
        left = self.negation()
        while self.take("and"):
            left = Choice(False, left, self.negation())
        return left

    def negation(self) -> Any:
        return Apply(operator.not_, (self.negation(),)) if self.take("not") else self.comparison()

    def comparison(self) -> Any:
        left = self.total()
        if sign := self.take(*_COMPARE):
            return Apply(_COMPARE[sign], (left, self.total()))
        if self.take("in"):
            return Apply(operator.contains, (self.total(), left))
        return left

    def total(self) -> Any:
        left = self.value()
        while sign := self.take("+", "~"):
            join = operator.add if sign == "+" else lambda a, b: _text(a) + _text(b)
            left = Apply(join, (left, self.value()))
        return left

    def value(self) -> Any:
        found = self.operand()
        while sign := self.take(".", "[", "|"):
            if sign == ".":
                found = Apply(_entry, (found, Constant(self.name())))
            elif sign == "[":
                found = Apply(_entry, (found, self.any_of()))
                self.need("]")
            else:
                name = self.name()
                if name not in self.filters:
                    raise TemplateError(f"there is no filter {name!r}")
                found = Apply(self.filters[name], (found,))
        return found

    def operand(self) -> Any:
        if self.take("("):
            found = self.any_of()
            self.need(")")
            return found
        if self.take("-"):
            return Apply(operator.neg, (self.operand(),))
        if self.at >= len(self.tokens):
            raise TemplateError("an expression is missing")
        kind, token = self.tokens[self.at]
        self.at += 1
        if kind == "text":
            return Constant(re.sub(r"\\(.)", lambda m: _ESCAPES.get(m[1], m[1]), token[1:-1], flags=re.DOTALL))
        if kind == "number":
            return Constant(int(token))
        if kind == "name":
            return Constant(_WORDS[token]) if token in _WORDS else Name(token)
        raise TemplateError(f"{token!r} is out of place")


def parse(source: str, filters: Mapping[str, Callable]) -> tuple:
    """The syntax tree of a template."""
    pieces, at, trim = [], 0, False
    for tag in [*_TAG.finditer(source), None]:
        text = source[at:tag.start() if tag else None]
        cut, code, after = [g for g in tag.groups() if g is not None] if tag else ("", "", "")
        text = text.lstrip() if trim else text
        pieces.append(("text", text.rstrip() if cut else text))
        if tag:
            pieces.append((source[tag.start() + 1], code.strip()))
            at, trim = tag.end(), bool(after)
    place = 0

    def block(*ends: str) -> tuple[tuple, str, _Expression | None]:
        """Statements up to a tag that starts with one of ``ends``."""
        nonlocal place
        body = []
        while place < len(pieces):
            kind, code = pieces[place]
            place += 1
            if kind == "text":
                body.append(Write(Constant(code)))
            elif kind == "{":
                body.append(Write(_Expression(code, filters).whole()))
            elif kind == "%":
                tag = _Expression(code, filters)
                word = tag.name()
                if word in ends:
                    return tuple(body), word, tag
                body.append(statement(word, tag))
        if ends:
            raise TemplateError(f"{ends[-1]!r} is missing")
        return tuple(body), "", None

    def branches(tag: _Expression) -> If:
        test = tag.whole()
        body, word, following = block("elif", "else", "endif")
        if word == "elif":
            return If(test, body, (branches(following),))
        return If(test, body, block("endif")[0] if word == "else" else ())

    def statement(word: str, tag: _Expression) -> Any:
        if word == "if":
            return branches(tag)
        if word == "for":
            name = tag.name()
            tag.need("in")
            return For(name, tag.whole(), block("endfor")[0])
        if word == "set":
            name = tag.name()
            tag.need("=")
            return Set(name, tag.whole())
        if word == "generation":
            tag.end()
            return Generation(block("endgeneration")[0])
        raise TemplateError(f"there is no tag {word!r}")

    return block()[0]


def fold(node: Any) -> Any:
    """An expression with everything worked out that no variable decides."""
    if isinstance(node, Apply):
        operands = tuple(map(fold, node.operands))
        if all(isinstance(o, Constant) for o in operands):
            try:
                return Constant(node.function(*(o.value for o in operands)))
            except (TypeError, ValueError) as error:
                raise TemplateError(str(error)) from error
        return Apply(node.function, operands)
    if isinstance(node, Choice):
        first, second = fold(node.first), fold(node.second)
        if isinstance(first, Constant):
            return first if bool(first.value) == node.decisive else second
        return Choice(node.decisive, first, second)
    return node


def fold_block(body: tuple) -> tuple:
    """Statements without branches that are never taken; constant texts in a row are one."""
    out: list = []
    for node in body:
        if isinstance(node, Write):
            value = fold(node.value)
            if isinstance(value, Constant):
                before = out.pop().value.value if out and isinstance(out[-1], Write) and isinstance(
                    out[-1].value, Constant) else ""
                value = Constant(before + _text(value.value))
                if not value.value:
                    continue
            out.append(Write(value))
        elif isinstance(node, If):
            test = fold(node.test)
            if isinstance(test, Constant):
                out = list(fold_block((*out, *(node.body if test.value else node.other))))
            else:
                out.append(If(test, fold_block(node.body), fold_block(node.other)))
        elif isinstance(node, For):
            out.append(For(node.name, fold(node.items), fold_block(node.body)))
        elif isinstance(node, Set):
            out.append(Set(node.name, fold(node.value)))
        else:
            out.append(Generation(fold_block(node.body)))
    return tuple(out)


def _value(node: Any) -> Callable[[dict], Any]:
    """A closure that works out an expression from the variables."""
    if isinstance(node, Constant):
        return lambda names: node.value
    if isinstance(node, Name):
        return lambda names: names.get(node.name)
    if isinstance(node, Choice):
        first, second = _value(node.first), _value(node.second)
        return lambda names: found if bool(found := first(names)) == node.decisive else second(names)
    function, operands = node.function, [_value(o) for o in node.operands]
    if len(operands) == 1:
        return lambda names, only=operands[0]: function(only(names))
    return lambda names, a=operands[0], b=operands[1]: function(a(names), b(names))


Fragments = Iterator[tuple[str, bool]]


def _loop(items: Iterable) -> Iterator[tuple[Any, dict]]:
    """Each item with what ``loop`` tells of it. Reads one item ahead, no more."""
    items = iter(items or ())
    item, number, more = next(items, items), 0, True
    while item is not items and more:
        following = next(items, items)
        more = following is not items
        yield item, {"index": number + 1, "index0": number, "first": number == 0, "last": not more}
        item, number = following, number + 1


def _statement(node: Any) -> Callable[[dict, bool], Fragments]:
    """A closure that yields the texts a statement writes, each with its mark."""
    if isinstance(node, Write):
        value = _value(node.value)

        def run(names: dict, marked: bool) -> Fragments:
            yield _text(value(names)), marked
    elif isinstance(node, Set):
        value = _value(node.value)

        def run(names: dict, marked: bool) -> Fragments:
            names[node.name] = value(names)
            yield from ()
    elif isinstance(node, If):
        test, body, other = _value(node.test), _block(node.body), _block(node.other)

        def run(names: dict, marked: bool) -> Fragments:
            yield from (body if test(names) else other)(names, marked)
    elif isinstance(node, For):
        items, body = _value(node.items), _block(node.body)

        def run(names: dict, marked: bool) -> Fragments:
            for item, loop in _loop(items(names)):
                yield from body({**names, node.name: item, "loop": loop}, marked)
    else:
        body = _block(node.body)

        def run(names: dict, marked: bool) -> Fragments:
            yield from body(names, True)
    return run


def _block(body: tuple) -> Callable[[dict, bool], Fragments]:
    parts = [_statement(node) for node in body]

    def run(names: dict, marked: bool) -> Fragments:
        for part in parts:
            yield from part(names, marked)
    return run


def compile_template(source: str, filters: Mapping[str, Callable] | None = None) -> Callable[..., Fragments]:
    """A function that takes the template's variables by name and yields what it
    writes, piece by piece, as (text, whether it is for learning).

    Lists may be iterators: a loop reads them as it writes. ``filters`` adds to
    :data:`FILTERS`. A faulty template raises :class:`TemplateError` here.
    """
    body = _block(fold_block(parse(source, {**FILTERS, **(filters or {})})))
    return lambda **names: body(names, False)
