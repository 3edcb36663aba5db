"""A small sandboxed template language for conversations, compiled to Python closures.

    {{ expression }}                        output
    {% for name in expression %} ... {% endfor %}
    {% if expression %} ... {% elif expression %} ... {% else %} ... {% endif %}
    {% generation %} ... {% endgeneration %}    text that the model is to learn to produce

Expressions have strings, whole numbers, names, fields (``message.role``), ``==``, ``!=``, ``not``, ``and``, ``or``,
``+``, brackets and filters (``text | upper``).  Templates see only the values they are given and the filters that the
compiler is given; there are no calls, attributes or imports.

The source is parsed into a syntax tree, constant parts are folded, and each node becomes a closure that yields
``(text, learnt)`` pairs.  Loops read their values one by one, so a conversation need not fit in memory.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

Piece = tuple[str, bool]
Render = Callable[[dict, bool], Iterator[Piece]]
Value = Callable[[dict], object]

FILTERS: dict[str, Callable[[str], str]] = {"upper": str.upper, "lower": str.lower, "trim": str.strip}

_TAG = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.DOTALL)
_TOKEN = re.compile(r"\s*(?:('[^']*'|\"[^\"]*\")|(\d+)|([A-Za-z_]\w*)|(==|!=|[().|+]))")


class TemplateError(ValueError):
    """The template's source is not valid."""


class Node(NamedTuple):
    """A node of the syntax tree: what it does, its own value, and the nodes below it."""

    kind: str
    value: object = None
    below: tuple = ()


class _Expression:
    """A recursive-descent parser for one expression."""

    def __init__(self, source: str):
        self.tokens, at, end = [], 0, len(source.rstrip())
        while at < end:
            match = _TOKEN.match(source, at)
            if not match:
                raise TemplateError(f"unexpected text in expression: {source[at:]!r}")
            self.tokens.append(match.group(match.lastindex) if match.lastindex != 2 else int(match.group(2)))
            at = match.end()

    def peek(self) -> object:
        return self.tokens[0] if self.tokens else None

    def take(self, *wanted: str) -> object:
        if not self.tokens or wanted and self.tokens[0] not in wanted:
            raise TemplateError(f"expected {' or '.join(wanted) or 'a value'}, found {self.peek()!r}")
        return self.tokens.pop(0)

    def name(self) -> str:
        token = self.take()
        if not isinstance(token, str) or not token.isidentifier():
            raise TemplateError(f"expected a name, found {token!r}")
        return token

    def whole(self) -> Node:
        node = self.either()
        if self.tokens:
            raise TemplateError(f"unexpected {self.peek()!r} after an expression")
        return node

    def chain(self, operators: tuple[str, ...], part: Callable[[], Node]) -> Node:
        node = part()
        while self.peek() in operators:
            node = Node(self.take(), None, (node, part()))
        return node

    def either(self) -> Node:
        return self.chain(("or",), self.both)

    def both(self) -> Node:
        return self.chain(("and",), self.negated)

    def negated(self) -> Node:
        if self.peek() == "not":
            self.take()
            return Node("not", None, (self.negated(),))
        return self.chain(("==", "!="), lambda: self.chain(("+",), self.filtered))

    def filtered(self) -> Node:
        node = self.single()
        while self.peek() in (".", "|"):
            kind = "field" if self.take() == "." else "filter"
            node = Node(kind, self.name(), (node,))
        return node

    def single(self) -> Node:
        token = self.take()
        if token == "(":
            node = self.either()
            self.take(")")
            return node
        if isinstance(token, int):
            return Node("constant", token)
        if token[0] in "'\"":
            return Node("constant", token[1:-1])
        if token.isidentifier():
            return Node("name", token)
        raise TemplateError(f"unexpected {token!r}")


def parse(source: str) -> Node:
    """The template's syntax tree."""
    tags, at = [], 0
    for match in _TAG.finditer(source):
        tags.append(("text", source[at: match.start()]))
        tags.append(("output", match.group(1)) if match.group(1) is not None else ("tag", match.group(2).strip()))
        at = match.end()
    tags += [("text", source[at:]), ("tag", "")]

    def block(*ends: str) -> tuple[Node, str]:
        nodes = []
        while True:
            kind, content = tags.pop(0)
            word, _, rest = content.partition(" ") if kind == "tag" else ("", "", "")
            if kind == "text":
                nodes.append(Node("constant", content))
            elif kind == "output":
                nodes.append(_Expression(content).whole())
            elif word in ends:
                return Node("block", None, tuple(nodes)), content
            elif word == "for":
                name, _, values = rest.strip().partition(" in ")
                body, _ = block("endfor")
                nodes.append(Node("for", _Expression(name).name(), (_Expression(values).whole(), body)))
            elif word == "if":
                nodes.append(condition(rest))
            elif word == "generation":
                nodes.append(Node("generation", None, (block("endgeneration")[0],)))
            else:
                raise TemplateError(f"unexpected tag {content!r}" if content else f"missing {' or '.join(ends)}")

    def condition(test: str) -> Node:
        then, end = block("elif", "else", "endif")
        otherwise = Node("block")
        if end.startswith("elif "):
            otherwise = condition(end[5:])
        elif end == "else":
            otherwise, _ = block("endif")
        return Node("if", None, (_Expression(test).whole(), then, otherwise))

    return block("")[0]


def _operation(node: Node, values: list, filters: dict) -> object:
    match node.kind:
        case "==":
            return values[0] == values[1]
        case "!=":
            return values[0] != values[1]
        case "+":
            return _text(values[0]) + _text(values[1])
        case "not":
            return not values[0]
        case "filter":
            return filters[node.value](_text(values[0]))
    return values[0].get(node.value) if isinstance(values[0], dict) else None


def _text(value: object) -> str:
    return "" if value is None else str(value)


def fold(node: Node, filters: dict) -> Node:
    """The tree with constant expressions computed, decided branches chosen and neighbouring texts joined."""
    below = tuple(fold(n, filters) for n in node.below)
    fixed = [n.kind == "constant" for n in below]
    if node.kind == "filter" and node.value not in filters:
        raise TemplateError(f"unknown filter {node.value!r}")
    if node.kind in ("==", "!=", "+", "not", "filter") and all(fixed):
        return Node("constant", _operation(node, [n.value for n in below], filters))
    if node.kind in ("and", "or") and fixed[0]:
        return below[1] if bool(below[0].value) == (node.kind == "and") else below[0]
    if node.kind == "if" and fixed[0]:
        return below[1] if below[0].value else below[2]
    if node.kind == "block":
        joined: list[Node] = []
        for part in (p for n in below for p in (n.below if n.kind == "block" else (n,))):
            if part.kind == "constant" and joined and joined[-1].kind == "constant":
                joined[-1] = Node("constant", _text(joined[-1].value) + _text(part.value))
            elif part != Node("constant", ""):
                joined.append(part)
        below = tuple(joined)
    return Node(node.kind, node.value, below)


def _value(node: Node, filters: dict) -> Value:
    below = [_value(n, filters) for n in node.below]
    match node.kind:
        case "constant":
            return lambda scope: node.value
        case "name":
            return lambda scope: scope.get(node.value)
        case "and":
            return lambda scope: below[0](scope) and below[1](scope)
        case "or":
            return lambda scope: below[0](scope) or below[1](scope)
    return lambda scope: _operation(node, [v(scope) for v in below], filters)


def _render(node: Node, filters: dict) -> Render:
    if node.kind == "block":
        parts = [_render(n, filters) for n in node.below]

        def block(scope: dict, learnt: bool) -> Iterator[Piece]:
            for part in parts:
                yield from part(scope, learnt)
        return block
    if node.kind == "for":
        values, body = _value(node.below[0], filters), _render(node.below[1], filters)

        def loop(scope: dict, learnt: bool) -> Iterator[Piece]:
            for value in values(scope) or ():
                yield from body({**scope, node.value: value}, learnt)
        return loop
    if node.kind == "if":
        test, then, otherwise = _value(node.below[0], filters), *(_render(n, filters) for n in node.below[1:])
        return lambda scope, learnt: (then if test(scope) else otherwise)(scope, learnt)
    if node.kind == "generation":
        inside = _render(node.below[0], filters)
        return lambda scope, learnt: inside(scope, True)
    value = _value(node, filters)

    def output(scope: dict, learnt: bool) -> Iterator[Piece]:
        yield _text(value(scope)), learnt
    return output


def compile_template(source: str, filters: dict[str, Callable[[str], str]] | None = None) -> Callable[..., Iterator[Piece]]:
    """A function that renders keyword values to pieces of text, each marked whether it is to be learnt."""
    known = {**FILTERS, **(filters or {})}
    render = _render(fold(parse(source), known), known)
    return lambda **values: render(values, False)
