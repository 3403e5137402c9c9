"""Syntax tree and parser for chat templates, which use a small subset of Jinja.

    {{ expression }}                               output a value
    {% if a %} {% elif b %} {% else %} {% endif %}
    {% set name = expression %}
    {% for message in messages %} {% endfor %}     once, at the top level
    {% generation %} {% endgeneration %}           text the model is trained to generate
    {# comment #}

A hyphen inside a tag's delimiters strips whitespace on that side. Expressions support strings,
integers, lists, variables, `.field`, `[key]`, `| filter`, `+ - % ~`, comparisons, `in`, `not`,
`and`, `or`, tests such as `is defined`, and `a if b else c`. Filters may take arguments. Other
calls, imports, macros and other loops are not supported.
"""

import ast
import re
from collections import deque
from dataclasses import dataclass


class TemplateError(ValueError):
    """Raised when a template is malformed or uses an unsupported feature."""


@dataclass(frozen=True)
class Constant:
    value: object


@dataclass(frozen=True)
class Name:
    name: str


@dataclass(frozen=True)
class Operation:
    operation: str
    operands: tuple["Expression", ...]


@dataclass(frozen=True)
class ConditionalExpression:
    test: "Expression"
    chosen: "Expression"
    otherwise: "Expression"


@dataclass(frozen=True)
class Write:
    value: "Expression"


@dataclass(frozen=True)
class Assign:
    name: str
    value: "Expression"


@dataclass(frozen=True)
class If:
    test: "Expression"
    body: "Block"
    otherwise: "Block"


@dataclass(frozen=True)
class Generation:
    body: "Block"


Expression = Constant | Name | Operation | ConditionalExpression
Statement = Write | Assign | If | Generation
Block = tuple[Statement, ...]


@dataclass(frozen=True)
class Template:
    """A parsed template: the opening block, the loop variable and body, and the closing block."""

    opening: Block
    variable: str
    turn: Block
    closing: Block


_STRING_PATTERN = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*\""""
_CODE_PATTERN = rf"""(?:{_STRING_PATTERN}|[^'"])*?"""
_TAG_PATTERN = re.compile(
    r"(\{\{" + _CODE_PATTERN + r"\}\}|\{%" + _CODE_PATTERN + r"%\}|\{#.*?#\})",
    re.DOTALL,
)
_TOKEN_PATTERN = re.compile(rf"{_STRING_PATTERN}|\w+|[=!<>]=|\S", re.DOTALL | re.ASCII)
_LITERALS = {"true": True, "false": False, "none": None}
# Binary operators, from lowest to highest precedence.
_PRECEDENCE_LEVELS = (
    ("==", "!=", "<", "<=", ">", ">=", "in", "not"),
    ("+", "-"),
    ("~",),
    ("%",),
)


def parse(source: str) -> Template:
    """Parse template source into a syntax tree."""
    tags = _lex(source)
    opening, _, loop_tag = _parse_block(tags, "for")
    variable = loop_tag.name()
    loop_tag.expect("in", "messages", "")
    turn = _parse_closed_block(tags, "endfor")
    return Template(opening, variable, turn, _parse_closed_block(tags, ""))


class _TagParser:
    """Recursive-descent expression parser for one tag's tokens. The token '' marks end of input."""

    def __init__(self, code: str) -> None:
        self._code = code.strip()
        self._left = deque(_TOKEN_PATTERN.findall(code))

    def next(self) -> str:
        return self._left.popleft() if self._left else ""

    def accept(self, *options: str) -> str | None:
        return self.next() if self._left and self._left[0] in options else None

    def expect(self, *tokens: str) -> None:
        for token in tokens:
            if self.next() != token:
                raise TemplateError(
                    f"expected {token or 'nothing more'} in: {self._code}"
                )

    def name(self) -> str:
        if not (token := self.next()).isidentifier():
            raise TemplateError(f"expected a name in: {self._code}")
        return token

    def rest(self) -> Expression:
        return self._until("")

    def _until(self, terminator: str) -> Expression:
        value = self._expression()
        self.expect(terminator)
        return value

    def _expression(self) -> Expression:
        value = self._either()
        if not self.accept("if"):
            return value
        test = self._either()
        return ConditionalExpression(
            test, value, self._expression() if self.accept("else") else Constant(None)
        )

    def _either(self) -> Expression:
        left = self._both()
        return (
            ConditionalExpression(left, left, self._either())
            if self.accept("or")
            else left
        )

    def _both(self) -> Expression:
        left = self._negation()
        return (
            ConditionalExpression(left, self._both(), left)
            if self.accept("and")
            else left
        )

    def _negation(self) -> Expression:
        return (
            Operation("not", (self._negation(),))
            if self.accept("not")
            else self._binary(0)
        )

    def _binary(self, level: int) -> Expression:
        if level == len(_PRECEDENCE_LEVELS):
            return self._postfix()
        value = self._binary(level + 1)
        while operation := self.accept(*_PRECEDENCE_LEVELS[level]):
            if operation == "not":
                self.expect("in")
                operation = "not in"
            value = Operation(operation, (value, self._binary(level + 1)))
        return value

    def _postfix(self) -> Expression:
        value = self._atom()
        while token := self.accept(".", "[", "|", "is"):
            if token == "|":
                name = self.name()
                arguments = self._items(")") if self.accept("(") else ()
                value = Operation(f"|{name}", (value, *arguments))
            elif token == "is":
                negated = self.accept("not")
                value = Operation(f"is {self.name()}", (value,))
                value = Operation("not", (value,)) if negated else value
            else:
                key = Constant(self.name()) if token == "." else self._until("]")
                value = Operation("item", (value, key))
        return value

    def _items(self, terminator: str) -> tuple[Expression, ...]:
        items = []
        while not self.accept(terminator):
            if items:
                self.expect(",")
            items.append(self._expression())
        return tuple(items)

    def _atom(self) -> Expression:
        token = self.next()
        if token == "(":
            return self._until(")")
        if token == "[":
            return Operation("list", self._items("]"))
        if token == "-":
            return Operation("-", (Constant(0), self._postfix()))
        if re.fullmatch(rf"[0-9]+|{_STRING_PATTERN}", token, re.DOTALL):
            try:
                return Constant(ast.literal_eval(token.replace("\n", "\\n")))
            except SyntaxError as error:
                raise TemplateError(f"cannot read {token} in: {self._code}") from error
        if not token.isidentifier():
            raise TemplateError(f"expected a value in: {self._code}")
        return (
            Constant(_LITERALS[token.lower()])
            if token.lower() in _LITERALS
            else Name(token)
        )


def _lex(source: str) -> deque[Write | _TagParser]:
    """Lex text and `{{ }}` into statements and `{% %}` into parsers, ending with an empty tag."""
    parts = ["", *_TAG_PATTERN.split(source), ""]
    items = deque()
    for prev_tag, text, tag in zip(parts[0::2], parts[1::2], parts[2::2]):
        if re.search(r"\{[{%#]", text):
            raise TemplateError(f"a tag is not closed in: {text}")
        text = text.lstrip() if prev_tag[-3:-2] == "-" else text
        items.append(Write(Constant(text.rstrip() if tag[2:3] == "-" else text)))
        parser = _TagParser(tag[2:-2].removeprefix("-").removesuffix("-"))
        if not tag.startswith("{#"):
            items.append(Write(parser.rest()) if tag.startswith("{{") else parser)
    return items


def _parse_block(
    tags: deque[Write | _TagParser], *terminators: str
) -> tuple[Block, str, _TagParser]:
    """Parse up to a tag whose keyword is in `terminators`; return the block, keyword and tag."""
    body = []
    while True:
        tag = tags.popleft()
        if isinstance(tag, Write):
            body.append(tag)
        elif (keyword := tag.next()) in terminators:
            return tuple(body), keyword, tag
        elif keyword == "if":
            body.append(_parse_if(tags, tag))
        elif keyword == "set":
            name = tag.name()
            tag.expect("=")
            body.append(Assign(name, tag.rest()))
        elif keyword == "generation":
            tag.expect("")
            body.append(Generation(_parse_closed_block(tags, "endgeneration")))
        else:
            expected = " or ".join(terminators) or "the end"
            raise TemplateError(
                f"expected {expected}, but found {keyword or 'the end'}"
            )


def _parse_closed_block(tags: deque[Write | _TagParser], terminator: str) -> Block:
    body, _, tag = _parse_block(tags, terminator)
    tag.expect("")
    if not terminator and tags:
        raise TemplateError("a tag is empty")
    return body


def _parse_if(tags: deque[Write | _TagParser], opening_tag: _TagParser) -> If:
    test = opening_tag.rest()
    body, keyword, tag = _parse_block(tags, "elif", "else", "endif")
    if keyword == "elif":
        return If(test, body, (_parse_if(tags, tag),))
    tag.expect("")
    return If(
        test, body, _parse_closed_block(tags, "endif") if keyword == "else" else ()
    )
