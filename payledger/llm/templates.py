"""Compile a chat template by folding constants and building Python closures that render a turn.

Templates are sandboxed by restricting the closures. They never evaluate source code or access
attributes; they only look up values in plain dictionaries and apply allowlisted operations. No
operation performs string repetition, and templates that expand exponentially through repeated
concatenation are rejected at compile time. Rendering time and memory are therefore linear in the
message length.

The loop body sees only one message and its position in the conversation, and its assignments are
scoped to that turn. Each turn can therefore be rendered independently, in any task.
"""

import inspect
import operator
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field

from payledger.llm.template_syntax import (
    Operation,
    Assign,
    Block,
    ConditionalExpression,
    Constant,
    Expression,
    Generation,
    If,
    Name,
    Statement,
    TemplateError,
    Write,
    parse,
)

Scope = dict[str, object]

# Maximum number of nodes in an expression after inlining all assigned variables.
MAX_EXPRESSION_SIZE = 10_000


@dataclass
class RenderedText:
    """Rendered text and its generation block spans, as end-exclusive code point offsets."""

    text: str = ""
    generated: list[tuple[int, int]] = field(default_factory=list)


def _to_text(value: object) -> str:
    if isinstance(value, tuple):
        return "".join(map(_to_text, value))
    return "" if value is None else str(value)


def _get_item(container: object, key: object) -> object:
    if isinstance(container, dict):
        return container.get(key)
    is_index = isinstance(container, (str, tuple, list)) and isinstance(key, int)
    return (
        container[key] if is_index and -len(container) <= key < len(container) else None
    )


_OPERATIONS = {
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "+": operator.add,
    "-": operator.sub,
    "%": lambda number, divisor: operator.index(number) % divisor,
    "~": lambda left, right: _to_text(left) + _to_text(right),
    "not": operator.not_,
    "in": lambda value, options: value in (options or ()),
    "not in": lambda value, options: value not in (options or ()),
    "list": lambda *items: items,
    "item": _get_item,
    "is defined": lambda value: value is not None,
    "is none": lambda value: value is None,
    "is string": lambda value: isinstance(value, str),
    "is even": lambda value: operator.index(value) % 2 == 0,
    "is odd": lambda value: operator.index(value) % 2 == 1,
    "|default": lambda value, fallback="": fallback if value is None else value,
    "|trim": lambda value, characters=None: _to_text(value).strip(characters),
    "|upper": lambda value: _to_text(value).upper(),
    "|lower": lambda value: _to_text(value).lower(),
    "|capitalize": lambda value: _to_text(value).capitalize(),
    "|length": lambda value: len(value or ()),
}


def compile_template(
    source: str, constants: Mapping[str, object]
) -> Callable[[Mapping[str, str], int, int], RenderedText]:
    """Compile a template into a function that renders one turn.

    The function takes a message, its zero-based index and the number of messages. The first turn
    includes the content before the loop, and the last includes the content after it. Undefined
    variables evaluate to none, which is falsy and renders as an empty string; a list renders as its
    concatenated items. All template errors raise `TemplateError`, at compile time unless they
    depend on the message.
    """
    try:
        return _compile(source, constants)
    except RecursionError as error:
        raise TemplateError("the template is nested too deeply") from error


def _compile(
    source: str, constants: Mapping[str, object]
) -> Callable[[Mapping[str, str], int, int], RenderedText]:
    template = parse(source)
    static_scope = dict(constants)
    _validate_block(template.opening + template.turn + template.closing, {})
    # Everything before the loop is constant, so evaluate it now to capture its assignments.
    opening = fold_constants(template.opening, static_scope)
    compile_block(opening)(static_scope, RenderedText())
    turn = fold_constants(
        template.turn, static_scope, varying={template.variable, "loop"}
    )
    renderers = [
        compile_block(block)
        for block in (opening, turn, fold_constants(template.closing, static_scope))
    ]

    def render(
        message: Mapping[str, str], index: int, num_messages: int
    ) -> RenderedText:
        is_first = index == 0
        is_last = index == num_messages - 1
        out = RenderedText()
        loop = {
            "index0": index,
            "index": index + 1,
            "length": num_messages,
            "first": is_first,
            "last": is_last,
        }
        if is_first:
            renderers[0](dict(constants), out)
        renderers[1](
            static_scope | {template.variable: dict(message), "loop": loop}, out
        )
        if is_last:
            renderers[2](dict(static_scope), out)
        return out

    return render


def fold_constants(
    block: Block, static_scope: Scope, varying: set[str] = frozenset()
) -> Block:
    """Fold expressions independent of `varying`, drop dead branches and merge adjacent literals."""
    varying = {*varying, *_iter_assigned_names(block)}
    folded = []
    for original in block:
        for statement in _fold_statement(original, static_scope, varying):
            match [*folded[-1:], statement]:
                case [*_, Write(Constant(None | ""))]:
                    continue
                case [Write(Constant(left)), Write(Constant(right))]:
                    folded[-1] = Write(Constant(_to_text(left) + _to_text(right)))
                case _:
                    folded.append(statement)
    return tuple(folded)


def compile_block(block: Block) -> Callable[[Scope, RenderedText], None]:
    """Return a closure that runs the block in a scope and appends to the rendered output."""
    steps = [_compile_statement(statement) for statement in block]

    def render_block(scope: Scope, out: RenderedText) -> None:
        for step in steps:
            step(scope, out)

    return render_block


def _validate_block(block: Block, variable_sizes: dict[str, int]) -> None:
    """Reject invalid filters and oversized expressions in any branch, updating `variable_sizes`."""
    for statement in block:
        match statement:
            case Write(value):
                _expression_size(value, variable_sizes)
            case Assign(name, value):
                variable_sizes[name] = max(
                    variable_sizes.get(name, 1), _expression_size(value, variable_sizes)
                )
            case If(test, body, else_body):
                _expression_size(test, variable_sizes)
                _validate_block(body + else_body, variable_sizes)
            case Generation(body):
                _validate_block(body, variable_sizes)


def _expression_size(node: Expression, variable_sizes: Mapping[str, int]) -> int:
    match node:
        case Constant():
            return 1
        case Name(name):
            return variable_sizes.get(name, 1)
        case ConditionalExpression(test, then_expr, else_expr):
            operands = (test, then_expr, else_expr)
        case Operation(operation, operands):
            try:
                inspect.signature(_OPERATIONS[operation]).bind(*operands)
            except (KeyError, TypeError) as error:
                raise TemplateError(
                    f"there is no {operation} with these arguments"
                ) from error
    size = 1 + sum(_expression_size(operand, variable_sizes) for operand in operands)
    if size > MAX_EXPRESSION_SIZE:
        raise TemplateError(
            f"a value is built from more than {MAX_EXPRESSION_SIZE} parts"
        )
    return size


def _apply_operation(operation: str, values: list) -> object:
    try:
        return _OPERATIONS[operation](*values)
    except (TypeError, ZeroDivisionError) as error:
        raise TemplateError(f"cannot apply {operation}: {error}") from error


def _iter_assigned_names(block: Block) -> Iterator[str]:
    for statement in block:
        match statement:
            case Assign(name, _):
                yield name
            case If(_, body, else_body):
                yield from _iter_assigned_names(body + else_body)
            case Generation(body):
                yield from _iter_assigned_names(body)


def _fold_statement(
    statement: Statement, static_scope: Scope, varying: set[str]
) -> Block:
    match statement:
        case Write(value):
            return (Write(_fold_expression(value, static_scope, varying)),)
        case Assign(name, value):
            return (Assign(name, _fold_expression(value, static_scope, varying)),)
        case Generation(body):
            return (Generation(fold_constants(body, static_scope, varying)),)
        case If(test, body, else_body):
            test = _fold_expression(test, static_scope, varying)
            if isinstance(test, Constant):
                return fold_constants(
                    body if test.value else else_body, static_scope, varying
                )
            return (
                If(
                    test,
                    fold_constants(body, static_scope, varying),
                    fold_constants(else_body, static_scope, varying),
                ),
            )


def _fold_expression(
    node: Expression, static_scope: Scope, varying: set[str]
) -> Expression:
    def fold(child: Expression) -> Expression:
        return _fold_expression(child, static_scope, varying)

    match node:
        case Name(name) if name not in varying:
            return Constant(static_scope.get(name))
        case ConditionalExpression(test, then_expr, else_expr):
            if isinstance(test := fold(test), Constant):
                return fold(then_expr if test.value else else_expr)
            return ConditionalExpression(test, fold(then_expr), fold(else_expr))
        case Operation(operation, operands):
            operands = tuple(map(fold, operands))
            if not all(isinstance(operand, Constant) for operand in operands):
                return Operation(operation, operands)
            return Constant(
                _apply_operation(operation, [operand.value for operand in operands])
            )
    return node


def _compile_statement(statement: Statement) -> Callable[[Scope, RenderedText], None]:
    match statement:
        case Write(value):
            return _make_writer(_compile_expression(value))
        case Assign(name, value):
            evaluate = _compile_expression(value)
            return lambda scope, _: scope.update({name: evaluate(scope)})
        case If(test, body, else_body):
            eval_test = _compile_expression(test)
            render_body = compile_block(body)
            render_else = compile_block(else_body)
            return lambda scope, out: (
                render_body if eval_test(scope) else render_else
            )(scope, out)
        case Generation(body):
            return _make_span_recorder(compile_block(body))


def _make_writer(
    evaluate: Callable[[Scope], object],
) -> Callable[[Scope, RenderedText], None]:
    def write(scope: Scope, out: RenderedText) -> None:
        out.text += _to_text(evaluate(scope))

    return write


def _make_span_recorder(
    render_body: Callable[[Scope, RenderedText], None],
) -> Callable[[Scope, RenderedText], None]:
    def record_span(scope: Scope, out: RenderedText) -> None:
        start = len(out.text)
        num_prior_spans = len(out.generated)
        render_body(scope, out)
        out.generated[num_prior_spans:] = [(start, len(out.text))]

    return record_span


def _compile_expression(node: Expression) -> Callable[[Scope], object]:
    match node:
        case Constant(value):
            return lambda _: value
        case Name(name):
            return lambda scope: scope.get(name)
        case ConditionalExpression(test, then_expr, else_expr):
            eval_test, eval_then, eval_else = map(
                _compile_expression, (test, then_expr, else_expr)
            )
            return lambda scope: (
                eval_then(scope) if eval_test(scope) else eval_else(scope)
            )
        case Operation(operation, operands):
            evaluators = [*map(_compile_expression, operands)]
            return lambda scope: _apply_operation(
                operation, [evaluate(scope) for evaluate in evaluators]
            )
