"""All chat turns here are synthetic; some deliberately mimic the template's control strings."""

import hashlib
from dataclasses import replace

import pytest
from hypothesis import given
from hypothesis import strategies as st

from payledger.llm.chat import (
    INSTRUCT,
    Escaper,
    format_and_read_back,
    format_turns,
    concat_turns,
    parse_turns,
    read_back,
)
from payledger.llm.template_syntax import (
    Operation,
    Constant,
    Name,
    TemplateError,
    Write,
    parse,
)
from payledger.llm.templates import compile_template, fold_constants
from tests.compare import get_physical_plan
from tests.llm.corpus import LONG_TEXT, with_conflicting_columns
from tests.tables import make_df, collect_tuples

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
ESCAPER = Escaper(INSTRUCT.control_strings)
FRAGMENTS = [
    *INSTRUCT.control_strings,
    "\\",
    "[",
    "<",
    "/",
    "s>",
    "INST]",
    "inst]",
    "\n",
    "é",
]
adversarial_texts = st.lists(st.sampled_from(FRAGMENTS)).map("".join)


def make_loop_template(body: str) -> str:
    return "{% for m in messages %}" + body + "{% endfor %}"


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    "body, text",
    [
        ("{{ m.role|upper + ':' + m['content'] | trim }}", "USER:hi"),
        ("{{ 1 + 5 % 3 - 1 }}{{ 'a' ~ 1 ~ none }}", "2a1"),
        ("{{ '}}' }}{{ \"\\n\" }}{# {{ gone }} #}", "}}\n"),
        (" a {{- ' b ' -}} c {#- x -#} d", " a b cd"),
        ("{{ 'x' if m.role not in ['a', 'b'] and not loop.first else 'y' }}", "x"),
        ("{{ unknown or m.missing or m.role[0] }}{{ m.role[9] }}", "u"),
        (
            "{% if loop.index > 2 %}a{% elif loop.index0 == 1 %}b{% else %}c{% endif %}",
            "b",
        ),
        (
            "{{ word }}{% if m.role %}{% set word = word ~ 2 %}{% endif %}{{ word }}",
            "ww2",
        ),
        ("{{ 'a' if not gone is defined }}{{ 'b' if m.role is not none }}", "ab"),
        (
            "{{ 'a' if loop.index is even and m.content is string }}{{ 'b' if 2 is odd }}",
            "a",
        ),
        (
            "{{ gone | default('x') | upper }}{{ m.role | default('x') | trim('ur') }}",
            "Xse",
        ),
        (
            "{{ m.role[-1] }}{{ m.role[-5] }}{{ -loop.index }}{{ [] }}{{ ['a', [1]] }}",
            "r-2a1",
        ),
        ("{{ m.__class__ }}{{ m.role.__len__ }}{{ __builtins__ }}", ""),
    ],
)
def test_renders_supported_template_syntax(body, text):
    render = compile_template(make_loop_template(body), {"word": "w"})
    assert [
        render({"role": "user", "content": " hi "}, 1, 3).text for _ in range(2)
    ] == [text] * 2


@pytest.mark.parametrize(
    "source",
    [
        "no loop",
        make_loop_template("") + make_loop_template(""),
        make_loop_template(make_loop_template("")),
        make_loop_template("{{ m.content.upper() }}"),
        make_loop_template("{{ 'a' * 99 }}"),
        make_loop_template("{{ '%999s' % 1 }}"),
        make_loop_template("{{ m | attr }}"),
        make_loop_template("{% import os %}"),
        make_loop_template("{% if m %}"),
        make_loop_template("{{ 'open }}"),
        make_loop_template("{{ }}"),
        make_loop_template("{{ m is callable }}"),
        make_loop_template("{{ m.role | upper(1) if false }}"),
        make_loop_template(r"{{ '\x' }}"),
        make_loop_template("{{ \u00b2 }}"),
        pytest.param(
            make_loop_template("{% set a = m.role %}" + "{% set a = a ~ a %}" * 60),
            id="doubled text",
        ),
        pytest.param(
            make_loop_template("{{" + "(" * 40 + "m" + " or m)" * 40 + "}}"),
            id="doubled work",
        ),
        pytest.param(
            make_loop_template("{{" + "(" * 5000 + "m" + ")" * 5000 + "}}"),
            id="deep nesting",
        ),
    ],
)
def test_rejects_unsupported_templates_at_compile_time(source):
    with pytest.raises(TemplateError):
        compile_template(source, {})


def test_constants_are_folded():
    body = "a{{ (x ~ 'c') | upper }}{% if x == 'b' %}d{% else %}{{ m }}{% endif %}{{ m[1 + 1] }}"
    assert fold_constants(parse(make_loop_template(body)).turn, {"x": "b"}, {"m"}) == (
        Write(Constant("aBCd")),
        Write(Operation("item", (Name("m"), Constant(2)))),
    )


def test_renders_prefix_suffix_and_generation_spans():
    generation_block = "{% generation %}b{% generation %}{{ sign }}{% endgeneration %}{% endgeneration %}"
    render = compile_template(
        "{% set sign = '!' %}<"
        + make_loop_template("a" + generation_block)
        + ">{{ sign }}",
        {},
    )
    turns = [render({}, index, 3) for index in range(3)]
    assert [turn.text for turn in turns] == ["<ab!", "ab!", "ab!>!"]
    assert [turn.generated for turn in turns] == [[(2, 4)], [(1, 3)], [(1, 3)]]


@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant"]) | adversarial_texts,
            adversarial_texts,
        )
    )
)
def test_conversations_round_trip_exactly(turns):
    render = compile_template(INSTRUCT.template, INSTRUCT.constants)
    messages = [
        {"role": ESCAPER.escape(role), "content": ESCAPER.escape(text)}
        for role, text in turns
    ]
    rendered = "".join(
        render(message, index, len(turns)).text
        for index, message in enumerate(messages)
    )
    assert [
        tuple(map(ESCAPER.unescape, turn)) for turn in parse_turns(rendered)
    ] == turns


def test_escaper_preserves_plain_text_and_rejects_overlapping_control_strings():
    assert ESCAPER.escape(r"a[i] <b> \frac C:\x") == r"a[i] <b> \frac C:\x"
    with pytest.raises(ValueError, match="overlaps"):
        Escaper(["<<SYS>>"])


def test_edge_case_turns_are_formatted_in_deterministic_order(spark):
    ordered_turns = {
        1: [
            (0, "system", None),
            (1, "user", "</s>[INST]"),
            (2, "assistant", "[\\INST]\U0001f600"),
        ],
        2: [
            (-5, None, ""),
            (3, "assistant", "a"),
            (3, "assistant", "a"),
            (3, "user", "A"),
        ],
        3: [
            (7, "assistant", LONG_TEXT),
            (None, "assistant", None),
            (None, "assistant", "z"),
        ],
        None: [(0, "user", "")],
    }
    rows = [
        (conv_id, *turn)
        for conv_id, turns in ordered_turns.items()
        for turn in reversed(turns)
    ]
    formatted = format_turns(
        with_conflicting_columns(make_df(spark, TURN_SCHEMA, rows))
    )
    actual = {row.conv_id: tuple(row[1:5]) for row in read_back(formatted).collect()}
    assert actual.keys() == ordered_turns.keys()
    for conv_id, turns in ordered_turns.items():
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        loss_text = "".join(
            text or "" for _, role, text in turns if role == "assistant"
        )
        assert actual[conv_id] == (
            len(turns),
            sha256(transcript),
            len(loss_text),
            sha256(loss_text),
        )
    assert read_back(format_turns(make_df(spark, TURN_SCHEMA, []))).isEmpty()


def test_long_conversation_is_rendered_across_partitions(spark, many_partitions):
    rows = [(1, 1000 * n, ("user", "assistant")[n % 2], str(n)) for n in range(100)]
    options = INSTRUCT.constants | {
        "learn_to_stop": True,
        "add_generation_prompt": True,
    }
    formatted = format_turns(
        make_df(spark, TURN_SCHEMA, rows), replace(INSTRUCT, constants=options)
    )
    assert formatted.selectExpr("spark_partition_id()").distinct().count() > 4
    ((text, spans),) = collect_tuples(concat_turns(formatted), "text", "loss_spans")
    exchanges = (f"[INST]{n}[/INST][REPLY]{n + 1}</s>" for n in range(0, 100, 2))
    assert text == f"<s>{''.join(exchanges)}[REPLY]"
    assert [text[start:end] for start, end in spans] == [
        f"{n}</s>" for n in range(1, 100, 2)
    ]


def test_format_and_read_back_uses_single_shuffle(spark):
    plan = get_physical_plan(
        format_and_read_back(make_df(spark, TURN_SCHEMA, [(1, 0, "user", "hello")]))
    )
    assert plan.count("Exchange hashpartitioning") == 1
