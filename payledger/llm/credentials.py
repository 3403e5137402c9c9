"""Secret scanning that uses ownership counts to distinguish live credentials from public examples.

Regexes alone cannot distinguish a leaked key from one copied out of a tutorial. However, an example
appears under many unrelated owners, while a real key appears under one. Each candidate is therefore
hashed, and its distinct owners and repositories are counted across the corpus.

Scan tasks emit only hashes and offsets. Raw secrets are never shuffled, stored or returned.
"""

import hashlib
import math
import re
from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_position,
    array_prepend,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    greatest,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from payledger.functions import alias_columns
from payledger.llm.arrays import let
from payledger.llm.batches import map_column_in_arrow
from payledger.llm.documents import broadcast_if_small, document_key, sanitize_text
from payledger.operators.joins import join_null_safe
from payledger.session import materialize

PLACEHOLDER = "[REDACTED]"
# Span kinds, in tie-break order for spans with the same start offset.
BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "live")

_KEYWORD_ASSIGNMENT_PATTERN = (
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
)
# Candidate kind -> (regex that captures the value, minimum value length).
_PATTERNS = {
    "assign": (
        re.compile(rf"{_KEYWORD_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)", re.ASCII),
        6,
    ),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile(r"([0-9a-f]{24,})"), 24),
    "url_password": (re.compile(r"://[^\s:/@]+:([^\s:/@]+)@", re.ASCII), 6),
    "opaque": (re.compile(r"([A-Za-z0-9+_-]{24,})"), 24),
}
# Matches any text that could contain a candidate, and is much faster than the full patterns.
_PREFILTER_PATTERN = (
    rf"{_KEYWORD_ASSIGNMENT_PATTERN}|AKIA|://[^\s:/@]+:|[A-Za-z0-9+_-]{{24}}"
)
# Keywords and character sequences that indicate a dummy value.
_DUMMY_VALUE_PATTERN = re.compile(
    r"example|sample|dummy|changeme|your[_-]|x{4}|0{6}|123456", re.IGNORECASE
)
_DIGIT_THEN_LETTER = re.compile(r"[0-9][A-Za-z]")
_MIN_ENTROPY_BITS_PER_CHAR = 3.0
_CANDIDATES_SCHEMA = "array<struct<kind string, start int, value_start int, end int, digest binary, random boolean>>"


@dataclass(frozen=True)
class OwnershipConfig:
    """Ownership column names and the thresholds for classifying a value as a public example.

    Null owners and repositories are unknown and not counted, so they never make a value look public.
    """

    owner: str = "source"
    repository: str = "doc_id"
    example_owners: int = 3
    example_repositories: int = 5


def scan_secrets(
    docs: DataFrame, ownership: OwnershipConfig = OwnershipConfig()
) -> DataFrame:
    """Return `doc_id` and `spans` (possibly empty) for every row, including duplicates and null ids.

    Each span has a `kind`, `start` and exclusive `end` offsets in code points, the number of
    `owners` and `repositories` its value appears in, and an `example` flag based on those counts.
    Every `BASE_KINDS` match produces a span; assignment spans run from the keyword to the end of the
    value. An additional `live` span marks each random-looking value that is not an example,
    including URL passwords and opaque tokens that the base patterns miss. Spans are sorted by start
    offset, then by `KINDS` order.
    """
    scanned_df = _scan(docs, ownership)
    output_spans = transform("spans", lambda span: span.dropFields("value_start"))
    spans_df = _build_spans(scanned_df, ownership).withColumn("spans", output_spans)
    empty_spans = array().cast(spans_df.schema["spans"].dataType)
    clean_df = scanned_df.filter(size("candidates") == 0).select(
        "key", empty_spans.alias("spans")
    )
    return clean_df.unionByName(spans_df).select("key.doc_id", "spans")


def redact_secrets(
    docs: DataFrame,
    ownership: OwnershipConfig = OwnershipConfig(),
    placeholder: str = PLACEHOLDER,
) -> DataFrame:
    """Return all rows of `docs`, redacting the non-example values that `scan_secrets` detects.

    Assignment keywords are preserved. Overlapping or adjacent values collapse into one placeholder.
    Texts with nothing to redact, including nulls, are unchanged. The `n_chars` column, if present,
    is recomputed for redacted rows.
    """
    secret_spans = F.filter("spans", lambda span: ~span["example"])
    ranges = transform(
        secret_spans,
        lambda span: struct(*alias_columns(start=span.value_start, end=span.end)),
    )
    edits_df = _build_spans(_scan(docs, ownership), ownership).select(
        "key", ranges.alias("cuts")
    )
    edits_df = materialize(edits_df.filter(size("cuts") > 0).distinct())
    edits_df = broadcast_if_small(
        edits_df, edits_df.agg(F.sum(size("cuts"))).first()[0] or 0
    )
    redacted = _replace_spans(
        sanitize_text(docs["text"]), edits_df["cuts"], placeholder
    )
    updates = {"text": redacted, "n_chars": length(redacted)}
    original_columns = {
        name: docs[f"`{name.replace('`', '``')}`"] for name in docs.columns
    }
    columns = [
        coalesce(updates[name], column).alias(name) if name in updates else column
        for name, column in original_columns.items()
    ]
    return docs.join(edits_df, document_key(docs) == edits_df["key"], "left").select(
        *columns
    )


def count_owners_and_repositories(candidates_df: DataFrame) -> DataFrame:
    """Count the distinct `owners` and `repositories` for each candidate `digest`.

    Each step aggregates map-side, so even a value in a third of all documents is not a hot key.
    """
    distinct_df = candidates_df.select("digest", "owner", "repository").distinct()
    per_owner_df = distinct_df.groupBy("digest", "owner").agg(
        F.count("repository").alias("repositories")
    )
    totals = alias_columns(owners=F.count("owner"), repositories=F.sum("repositories"))
    return per_owner_df.groupBy("digest").agg(*totals)


def find_candidates(text: str) -> list[tuple[str, int, int, int, bytes, bool]]:
    """Return the leftmost non-overlapping matches for each candidate kind.

    Each tuple is (kind, match start, value start, value end, value hash, whether it looks random).
    """
    candidates = []
    for kind, (pattern, min_length) in _PATTERNS.items():
        for match in pattern.finditer(text):
            value = match[1]
            # Interleaved digits and letters distinguish a token from a long word or identifier.
            is_word = kind == "opaque" and len(_DIGIT_THEN_LETTER.findall(value)) < 2
            if len(value) >= min_length and not is_word:
                digest = hashlib.blake2b(value.encode(), digest_size=16).digest()
                candidates.append(
                    (kind, match.start(), *match.span(1), digest, _looks_random(value))
                )
    return candidates


def _looks_random(value: str) -> bool:
    probabilities = (count / len(value) for count in Counter(value).values())
    entropy = -sum(p * math.log2(p) for p in probabilities)
    return entropy >= _MIN_ENTROPY_BITS_PER_CHAR and not _DUMMY_VALUE_PATTERN.search(
        value
    )


def _scan(docs: DataFrame, ownership: OwnershipConfig) -> DataFrame:
    def scan_batch(texts: pa.Array) -> list[list]:
        prefiltered = zip(
            texts, pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()
        )
        return [
            [
                find_candidates(text.as_py()) if is_match else []
                for text, is_match in prefiltered
            ]
        ]

    ownership_columns = alias_columns(
        owner=ownership.owner, repository=ownership.repository
    )
    df = docs.select(
        *ownership_columns, *alias_columns(key=document_key(docs), text=sanitize_text())
    )
    df = map_column_in_arrow(df, "text", scan_batch, f"candidates {_CANDIDATES_SCHEMA}")
    return materialize(df.withColumn("row", monotonically_increasing_id()))


def _build_spans(scanned_df: DataFrame, ownership: OwnershipConfig) -> DataFrame:
    """Return `key` and `spans` (including `value_start`) for each row that has a candidate."""
    candidates_df = scanned_df.select(
        "row", "key", "owner", "repository", inline("candidates")
    )
    counted_df = join_null_safe(
        candidates_df.drop("owner", "repository"),
        count_owners_and_repositories(candidates_df),
        ["digest"],
    )
    is_example = (col("owners") >= ownership.example_owners) & (
        col("repositories") >= ownership.example_repositories
    )

    def make_span(kind: Column, start_column: str) -> Column:
        sort_fields = alias_columns(
            start=start_column, rank=array_position(lit(list(KINDS)), kind), end="end"
        )
        label_fields = alias_columns(kind=kind, example=is_example)
        return struct(
            *sort_fields, *label_fields, "owners", "repositories", "value_start"
        )

    base_span = when(col("kind").isin(*BASE_KINDS), make_span(col("kind"), "start"))
    live_span = when(col("random") & ~is_example, make_span(lit("live"), "value_start"))
    sorted_spans = sort_array(concat(collect_list(base_span), collect_set(live_span)))
    spans = transform(sorted_spans, lambda span: span.dropFields("rank"))
    return counted_df.groupBy("row", "key").agg(spans.alias("spans")).drop("row")


def _replace_spans(text: Column, spans: Column, placeholder: str) -> Column:
    """Replace the given spans of `text` with `placeholder`, or return null if `spans` is null.

    Starts and ends are sorted independently; text is kept wherever an end precedes the next start.
    """

    def extract_unredacted_segments(characters: Column) -> Column:
        def slice_gap(end: Column, start: Column) -> Column:
            offset = greatest(end, lit(0))
            segment = F.slice(characters, offset + 1, start - offset)
            return when(end < start, concat_ws("", segment))

        ends = array_prepend(sort_array(spans["end"]), -1)
        starts = array_append(sort_array(spans["start"]), size(characters) + 1)
        return zip_with(ends, starts, slice_gap)

    return when(
        spans.isNotNull(),
        array_join(let(split(text, ""), extract_unredacted_segments), placeholder),
    )
