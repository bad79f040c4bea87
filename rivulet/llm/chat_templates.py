"""A small template language for chat formats, compiled to Python closures.

A template is text with ``{{ expression }}`` for output and these blocks:

- ``{% for message in messages %} … {% endfor %}``, inside which ``loop.index`` and ``loop.first`` exist,
- ``{% if expression %} … {% elif expression %} … {% else %} … {% endif %}``,
- ``{% generation %} … {% endgeneration %}`` around what a model has to learn to write.

Expressions are strings in quotes, whole numbers, names, fields (``message.role``), ``==``, ``!=``,
``+`` for joining, ``and``, ``or``, ``not``, brackets and filters (``message.text | escape``). A
template reaches nothing but the values it is given: it has no calls, no Python attributes and no
loops but those over given lists. Unknown names, filters and blocks are errors when it is compiled.

Compiling parses the template to a syntax tree, works out what is constant, and turns each node
into a closure.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any

Scope = dict[str, Any]
# A piece of output and whether it is marked as generated; None where long output may be cut.
Piece = tuple[str, bool] | None

_TAG = re.compile(r"(\{\{.*?\}\}|\{%.*?%\})", re.DOTALL)
_TOKEN = re.compile(r"""\s*(?:(?P<text>'[^']*'|"[^"]*")|(?P<number>\d+)|(?P<name>[A-Za-z_]\w*)|(?P<sign>==|!=|[+|().]))""")


class TemplateError(ValueError):
    """The template can't be compiled."""


class Escaping:
    """Makes control strings in texts harmless, and undoes it.

    A backslash goes after the first character of a control string, also if there are some already,
    so that taking one away restores any text. For this to hold, the first character of a control
    string may occur in none of them but at the start.
    """

    def __init__(self, controls: tuple[str, ...]):
        firsts = {c[:1] for c in controls}
        if "" in firsts or any("\\" in c or firsts & set(c[1:]) for c in controls):
            raise ValueError("control strings need a first character that occurs in none of them again, and no backslash")
        rests = {f: "|".join(re.escape(c[1:]) for c in controls if c[0] == f) for f in sorted(firsts)}
        self._plain = re.compile("|".join(rf"{re.escape(f)}(?=\\*(?:{r}))" for f, r in rests.items()) or "(?!)")
        self._escaped = re.compile("|".join(rf"{re.escape(f)}\\(?=\\*(?:{r}))" for f, r in rests.items()) or "(?!)")

    def escape(self, text: str) -> str:
        return self._plain.sub(lambda m: m[0] + "\\", text)

    def restore(self, text: str) -> str:
        return self._escaped.sub(lambda m: m[0][:-1], text)


@dataclass(frozen=True)
class Constant:
    value: Any


@dataclass(frozen=True)
class Name:
    name: str


@dataclass(frozen=True)
class Field:
    record: Any
    name: str


@dataclass(frozen=True)
class Apply:
    function: Callable[..., Any]
    arguments: tuple


@dataclass(frozen=True)
class Output:
    value: Any


@dataclass(frozen=True)
class For:
    name: str
    items: Any
    body: tuple


@dataclass(frozen=True)
class If:
    test: Any
    then: tuple
    otherwise: tuple


@dataclass(frozen=True)
class Generation:
    body: tuple


def _text(value: Any) -> str:
    return value if isinstance(value, str) else "" if value is None else str(value)


def _joined(left: Any, right: Any) -> str:
    return _text(left) + _text(right)


class _Parser:
    """Recursive descent over the tags of a template."""

    def __init__(self, source: str, names: set[str], filters: dict[str, Callable[[str], str]]):
        self.parts = _TAG.split(source)
        self.at = 0
        self.names, self.filters = names, filters

    def block(self, names: set[str], ends: tuple[str, ...]) -> tuple[tuple, str, str]:
        """Nodes up to one of the ``ends``, which is returned with the rest of its tag."""
        nodes: list = []
        while self.at < len(self.parts):
            part = self.parts[self.at]
            self.at += 1
            if part.startswith("{{"):
                nodes.append(Output(self.expression(part[2:-2], names)))
            elif part.startswith("{%"):
                word, _, rest = part[2:-2].strip().partition(" ")
                if word in ends:
                    return _folded(nodes), word, rest
                nodes.append(self.statement(word, rest.strip(), names))
            elif part:
                nodes.append(Output(Constant(part)))
        if ends:
            raise TemplateError(f"{ends[-1]} is missing")
        return _folded(nodes), "", ""

    def statement(self, word: str, rest: str, names: set[str]) -> Any:
        if word == "for":
            loop = re.fullmatch(r"([A-Za-z_]\w*)\s+in\s+(.+)", rest, re.DOTALL)
            if not loop:
                raise TemplateError(f"for … in … expected: {rest}")
            body, _, _ = self.block(names | {loop[1], "loop"}, ("endfor",))
            return For(loop[1], self.expression(loop[2], names), body)
        if word == "if":
            then, end, more = self.block(names, ("elif", "else", "endif"))
            otherwise: tuple = ()
            if end == "elif":
                otherwise = _folded([self.statement("if", more, names)])
            elif end == "else":
                otherwise, _, _ = self.block(names, ("endif",))
            return If(self.expression(rest, names), then, otherwise)
        if word == "generation":
            return Generation(self.block(names, ("endgeneration",))[0])
        raise TemplateError(f"unknown block: {word}")

    def expression(self, source: str, names: set[str]) -> Any:
        tokens, at = [], 0
        source = source.rstrip()
        while at < len(source):
            token = _TOKEN.match(source, at)
            if not token:
                raise TemplateError(f"can't read: {source[at:]}")
            tokens.append((token.lastgroup, token[token.lastgroup]))
            at = token.end()
        tokens.append(("end", ""))
        value = self._either(tokens, names)
        if tokens[0][0] != "end":
            raise TemplateError(f"unexpected {tokens[0][1]} in: {source}")
        return value

    def _binary(self, tokens: list, names: set[str], functions: dict[str, Callable], operand: Callable) -> Any:
        left = operand(tokens, names)
        while tokens[0][0] in ("sign", "name") and tokens[0][1] in functions:
            function = functions[tokens.pop(0)[1]]
            left = _applied(function, left, operand(tokens, names))
        return left

    def _either(self, tokens: list, names: set[str]) -> Any:
        return self._binary(tokens, names, {"or": lambda a, b: a or b}, self._both)

    def _both(self, tokens: list, names: set[str]) -> Any:
        return self._binary(tokens, names, {"and": lambda a, b: a and b}, self._negated)

    def _negated(self, tokens: list, names: set[str]) -> Any:
        if tokens[0] == ("name", "not"):
            tokens.pop(0)
            return _applied(operator.not_, self._negated(tokens, names))
        return self._binary(tokens, names, {"==": operator.eq, "!=": operator.ne}, self._sum)

    def _sum(self, tokens: list, names: set[str]) -> Any:
        return self._binary(tokens, names, {"+": _joined}, self._filtered)

    def _filtered(self, tokens: list, names: set[str]) -> Any:
        value = self._single(tokens, names)
        while tokens[0] in (("sign", "|"), ("sign", ".")):
            sign, (kind, name) = tokens.pop(0)[1], tokens.pop(0)
            if kind != "name" or sign == "|" and name not in self.filters:
                raise TemplateError(f"unknown filter or field: {name}")
            value = Field(value, name) if sign == "." else _applied(self.filters[name], _applied(_text, value))
        return value

    def _single(self, tokens: list, names: set[str]) -> Any:
        kind, token = tokens.pop(0)
        if kind == "text":
            return Constant(token[1:-1])
        if kind == "number":
            return Constant(int(token))
        if kind == "name" and token in names:
            return Name(token)
        if token == "(":
            value = self._either(tokens, names)
            if tokens.pop(0)[1] == ")":
                return value
        raise TemplateError(f"unknown name or missing value: {token or 'end'}")


def _applied(function: Callable[..., Any], *arguments: Any) -> Any:
    """The call, or its result if all arguments are constant."""
    if all(isinstance(a, Constant) for a in arguments):
        return Constant(function(*[a.value for a in arguments]))
    return Apply(function, arguments)


def _folded(nodes: list) -> tuple:
    """The nodes with decided conditions replaced by their branch and adjacent constant output joined."""
    flat: list = []
    for node in nodes:
        if isinstance(node, If) and isinstance(node.test, Constant):
            flat += node.then if node.test.value else node.otherwise
        elif not (isinstance(node, Generation) and not node.body):
            flat.append(node)
    out: list = []
    for node in flat:
        constant = isinstance(node, Output) and isinstance(node.value, Constant)
        if constant and out and isinstance(out[-1], Output) and isinstance(out[-1].value, Constant):
            out[-1] = Output(Constant(_joined(out[-1].value.value, node.value.value)))
        elif not constant or _text(node.value.value):
            out.append(node)
    return tuple(out)


def _value(node: Any) -> Callable[[Scope], Any]:
    """A closure that works out an expression."""
    if isinstance(node, Constant):
        return lambda scope: node.value
    if isinstance(node, Name):
        return lambda scope: scope[node.name]
    if isinstance(node, Field):
        record = _value(node.record)

        def field(scope: Scope) -> Any:
            value = record(scope)
            return value.get(node.name) if isinstance(value, dict) else None
        return field
    arguments = [_value(a) for a in node.arguments]
    if len(arguments) == 1:
        return lambda scope: node.function(arguments[0](scope))
    return lambda scope: node.function(arguments[0](scope), arguments[1](scope))


def _writer(nodes: tuple) -> Callable[[Scope, bool], Iterator[Piece]]:
    """A closure that writes a block; its second argument says whether the output is marked."""
    writers = [_node_writer(n) for n in nodes]

    def write(scope: Scope, marked: bool) -> Iterator[Piece]:
        for one in writers:
            yield from one(scope, marked)
    return writers[0] if len(writers) == 1 else write


def _node_writer(node: Any) -> Callable[[Scope, bool], Iterator[Piece]]:
    if isinstance(node, Output):
        value = _value(node.value)
        return lambda scope, marked: iter(((_text(value(scope)), marked),))
    if isinstance(node, Generation):
        marked_body = _writer(node.body)
        return lambda scope, marked: marked_body(scope, True)
    if isinstance(node, If):
        test, then, otherwise = _value(node.test), _writer(node.then), _writer(node.otherwise)
        return lambda scope, marked: (then if test(scope) else otherwise)(scope, marked)
    items, body = _value(node.items), _writer(node.body)

    def loop(scope: Scope, marked: bool) -> Iterator[Piece]:
        for i, item in enumerate(items(scope)):
            yield from body({**scope, node.name: item, "loop": {"index": i + 1, "first": i == 0}}, marked)
            yield None
    return loop


def parsed(source: str, names: set[str], filters: dict[str, Callable[[str], str]]) -> tuple:
    """The folded syntax tree of a template that may use ``names`` and ``filters``."""
    return _Parser(source, names, filters).block(names, ())[0]


def compiled(source: str, escaping: Escaping) -> Callable[[Iterator[dict]], Iterator[Piece]]:
    """A function from the messages of a conversation to the pieces of its formatted text.

    Messages are read as they are needed, so a conversation of any length can pass through.
    """
    filters = {"escape": escaping.escape, "trim": str.strip, "upper": str.upper, "lower": str.lower}
    write = _writer(parsed(source, {"messages"}, filters))
    return lambda messages: write({"messages": messages}, False)
