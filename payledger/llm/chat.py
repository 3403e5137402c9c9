"""Format conversations for training, with a loss mask marking the text to train on.

A compiled template renders each turn independently, producing one row per turn. Concatenating a
conversation's rows in order gives its formatted text. A conversation therefore does not have to fit
in one row or task: long ones are split into chunks of turns that are numbered in parallel.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    floor,
    length,
    lit,
    row_number,
    sort_array,
    struct,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

from payledger.functions import alias_columns
from payledger.llm.documents import broadcast_if_small, sanitize_text
from payledger.llm.templates import compile_template
from payledger.operators.joins import join_null_safe
from payledger.session import materialize

_TURNS_PER_CHUNK = 4096
_RENDERED_SCHEMA = "text string, loss_spans array<struct<start int, end int>>"
_READ_BACK_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


@dataclass(frozen=True)
class ChatFormat:
    """A chat template with its reserved control strings and template variable values."""

    template: str
    control_strings: tuple[str, ...]
    constants: Mapping[str, object] = field(default_factory=dict)


INSTRUCT = ChatFormat(
    template="""
        {{- bos_token -}}
        {%- for message in messages -%}
            {%- if message.role == 'user' -%}
                [INST]{{ message.content }}[/INST]
            {%- elif message.role == 'assistant' -%}
                [REPLY]
                {%- generation -%}
                    {{ message.content }}{{ eos_token if learn_to_stop }}
                {%- endgeneration -%}
                {{ eos_token if not learn_to_stop }}
            {%- else -%}
                [ROLE]{{ message.role }}[TEXT]{{ message.content }}[/ROLE]
            {%- endif -%}
        {%- endfor -%}
        {{- '[REPLY]' if add_generation_prompt -}}
    """,
    control_strings=(
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "[REPLY]",
        "[ROLE]",
        "[TEXT]",
        "[/ROLE]",
    ),
    constants={"bos_token": "<s>", "eos_token": "</s>"},
)


class Escaper:
    """Escapes control strings case-insensitively by inserting a backslash after the first character.

    If that position already has backslashes, one more is added so that `unescape` is lossless. All
    other backslashes, such as those in source code, are left unchanged.
    """

    def __init__(self, control_strings: Sequence[str]) -> None:
        first_chars = {string[:1].lower() for string in control_strings}
        for string in control_strings:
            if (
                len(string) < 2
                or "\\" in string
                or first_chars & set(string[1:].lower())
            ):
                raise ValueError(
                    f"{string!r} is too short, has a backslash or overlaps another"
                )
        lookarounds = (
            rf"(?<={re.escape(s[0])})(?=\\*{re.escape(s[1:])})" for s in control_strings
        )
        pattern = "|".join(lookarounds) or "(?!)"
        self._place = re.compile(pattern, re.IGNORECASE)
        self._added = re.compile(rf"(?=\\)(?:{pattern})\\", re.IGNORECASE)
        self._firsts = first_chars | {char.upper() for char in first_chars}

    def escape(self, text: str) -> str:
        """Escape every control string in `text`."""
        may_need_escaping = any(char in text for char in self._firsts)
        return self._place.sub(r"\\", text) if may_need_escaping else text

    def unescape(self, text: str) -> str:
        """Reverse `escape`, restoring the original text."""
        return self._added.sub("", text) if "\\" in text else text


def format_turns(
    turns: DataFrame, chat_format: ChatFormat = INSTRUCT, together: bool = False
) -> DataFrame:
    """Render each (`conv_id`, `turn`, `role`, `text`) row with the chat template.

    Returns `conv_id`, a 0-based `position`, `text`, and its `loss_spans` as code point offsets.
    Roles and texts are escaped, with nulls treated as empty. Rows are ordered by turn (nulls last),
    then by role and text; duplicate rows are kept as separate turns. Rows with a null `conv_id` form
    one conversation. If `together` is set, each conversation's rows are in a single partition.
    """
    render = compile_template(chat_format.template, chat_format.constants)
    escape = Escaper(chat_format.control_strings).escape
    arrow_type = to_arrow_type(StructType.fromDDL(_RENDERED_SCHEMA))

    def render_turn(
        role: str, text: str, position: int, turn_count: int
    ) -> tuple[str, list]:
        result = render(
            {"role": escape(role), "content": escape(text)}, position, turn_count
        )
        return result.text, result.generated

    @arrow_udf(_RENDERED_SCHEMA)
    def render_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(
            map(render_turn, *(column.to_pylist() for column in columns)), arrow_type
        )

    rendered = render_batch("role", "text", "position", "turns")
    return (
        _with_turn_positions(turns, together)
        .withColumn("out", rendered)
        .select("conv_id", "position", "out.*")
    )


def concat_turns(formatted: DataFrame) -> DataFrame:
    """Concatenate `text` and `loss_spans` per conversation. Each conversation must fit in one row."""
    window = Window.partitionBy("conv_id").orderBy("position")
    offset = (F.sum(length("text")).over(window) - length("text")).cast("int")

    def shift_span(span: Column) -> Column:
        return struct(
            *((span[bound] + col("shift")).alias(bound) for bound in ("start", "end"))
        )

    spans = transform("loss_spans", shift_span)
    sorted_turns = sort_array(
        collect_list(struct("position", "text", spans.alias("spans")))
    )
    conversations = (
        formatted.withColumn("shift", offset)
        .groupBy("conv_id")
        .agg(sorted_turns.alias("parts"))
    )
    output_cols = alias_columns(
        text=array_join("parts.text", ""), loss_spans=flatten("parts.spans")
    )
    return conversations.select("conv_id", *output_cols)


def read_back(formatted: DataFrame) -> DataFrame:
    """Parse `INSTRUCT`-formatted text and compute per-conversation digests to verify a job's output.

    `turns_sha256` covers the role and text of every marker-delimited turn, each followed by a
    newline. `loss_chars` and `loss_sha256` cover the unescaped text in the loss spans. Hashing must
    process a conversation in order, but only needs one turn at a time.
    """
    return _parse_partitions(formatted.repartition("conv_id"))


def format_and_read_back(turns: DataFrame) -> DataFrame:
    """Format turns and compute their `read_back` digests, sharing one shuffle between both steps."""
    return _parse_partitions(format_turns(turns, together=True))


def parse_turns(text: str) -> Iterator[tuple[str, str]]:
    """Yield the (role, text) of each turn in `INSTRUCT`-formatted text, without unescaping."""
    parts = re.split(f"({'|'.join(map(re.escape, INSTRUCT.control_strings))})", text)
    role_by_end_marker = {"[/INST]": "user", "</s>": "assistant"}
    for content, marker in zip(parts[0::2], parts[1::2]):
        if marker == "[TEXT]":
            role_by_end_marker["[/ROLE]"] = content
        elif marker in role_by_end_marker:
            yield role_by_end_marker[marker], content


def _parse_partitions(formatted: DataFrame) -> DataFrame:
    schema = StructType(
        [formatted.schema["conv_id"], *StructType.fromDDL(_READ_BACK_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)
    escaper = Escaper(INSTRUCT.control_strings)

    def hash_conversations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        conversations = groupby(rows, itemgetter("conv_id"))
        digests = (
            {"conv_id": conv_id} | _compute_digests(turns, escaper)
            for conv_id, turns in conversations
        )
        for digest_batch in batched(digests, 1024):
            yield pa.RecordBatch.from_pylist(digest_batch, arrow_schema)

    return formatted.sortWithinPartitions("conv_id", "position").mapInArrow(
        hash_conversations, schema
    )


def _compute_digests(rows: Iterable[dict], escaper: Escaper) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for row in rows:
        counts["formatted_chars"] += len(row["text"])
        for role, text in parse_turns(row["text"]):
            counts["n_turns"] += 1
            turns_hash.update(
                f"{escaper.unescape(role)}\n{escaper.unescape(text)}\n".encode()
            )
        for span in row["loss_spans"]:
            loss_text = escaper.unescape(row["text"][span["start"] : span["end"]])
            counts["loss_chars"] += len(loss_text)
            loss_hash.update(loss_text.encode())
    return counts | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def _with_turn_positions(turns: DataFrame, together: bool) -> DataFrame:
    """Add each row's 0-based `position` and its conversation's turn count (`turns`)."""
    chunk_id = floor(col("turn") / _TURNS_PER_CHUNK)
    df = turns.select(
        "conv_id",
        "turn",
        *alias_columns(
            role=sanitize_text("role"), text=sanitize_text(), stretch=chunk_id
        ),
    )
    chunk_keys = ["conv_id", "stretch"]
    conv_window = Window.partitionBy("conv_id")
    running_count = F.sum("count").over(conv_window.orderBy(asc_nulls_last("stretch")))
    count_cols = alias_columns(
        before=running_count - col("count"), total=F.sum("count").over(conv_window)
    )
    chunks = df.groupBy(*chunk_keys).count().select(*chunk_keys, "count", *count_cols)
    multi_chunk_offsets = materialize(
        chunks.where(col("count") < col("total")).drop("count")
    )

    chunk_window = Window.partitionBy(*chunk_keys)
    index_in_chunk = (
        row_number().over(chunk_window.orderBy(asc_nulls_last("turn"), "role", "text"))
        - 1
    )
    position_cols = alias_columns(
        position=coalesce("before", lit(0)) + index_in_chunk,
        turns=coalesce("total", count("*").over(chunk_window)),
    )
    df = join_null_safe(
        df,
        broadcast_if_small(multi_chunk_offsets, multi_chunk_offsets.count()),
        chunk_keys,
    )
    df = df.repartition("conv_id") if together else df
    return df.select("conv_id", "role", "text", *position_cols)
