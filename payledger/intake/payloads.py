"""Parse JSON payloads into typed invoices.

A payload must be exactly one JSON object, or an array containing exactly one. Field names are the
camelCase column names and are case-sensitive; for duplicate keys, the last value is used. Spark's
parser is limited to 1,000 nesting levels, 50,000 characters per field name and 20 million per
string. An unparseable payload that exceeds these limits is TOO_LARGE rather than NOT_JSON.

Senders use types inconsistently, so string fields also accept integers and numeric fields also
accept numeric strings. Numbers of any length are parsed from their digits, and amounts are rounded
half away from zero to four decimal places. A value of any other type, a fractional value in an
integer field, or a number that overflows its column is parsed as null, and its JSON name is listed
in the accompanying `unreadable` array.
"""

import re
from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    exists,
    expr,
    isnull,
    length,
    lit,
    ltrim,
    regexp_extract_all,
    regexp_replace,
    schema_of_variant,
    split,
    substring_index,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, StructType

from payledger.functions import ColumnOrName
from payledger.functions.text import camel_case, map_text_values
from payledger.operators.flatten import with_pushdown_barrier
from payledger.sources.schemas import DECIMAL, INVOICE_LINE, KEY, TEXT, nullable_struct

# Dates remain strings here so that validation can distinguish invalid dates from missing ones.
HEADER = nullable_struct(
    invoice_type=TEXT,
    invoice_number=TEXT,
    vendor_key=KEY,
    vendor_id=TEXT,
    company_id=TEXT,
    invoice_date=TEXT,
    export_date=TEXT,
    due_date=TEXT,
    memo=TEXT,
    source_url=TEXT,
    currency=TEXT,
    total_amount=DECIMAL,
)

_INVOICE_PATH = "$[0][0]"

# Matches the start of a boolean, array, object or fractional number that was cast to a string.
_MAYBE_NON_STRING_PATTERN = r"\A(true|false|[\[{]|-?([0-9]+\.|Infinity))"

_NUMBER_PATTERN = r"\A(-?)([0-9]+)(?:\.([0-9]+))?(?:[eE]([-+]?[0-9]+))?\z"
_PLAIN_INTEGER_PATTERN = r"\A-?[0-9]{1,19}\z"
_PLAIN_DECIMAL_PATTERN = r"\A-?[0-9]{1,19}(\.[0-9]{1,19})?\z"

# Spark parses numbers with an exponent or more than 38 digits as doubles, losing precision. To avoid
# this, each is rewritten before parsing as an array of this tag and the number as a string.
_NUMBER_TAG = "bare number"
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_MAYBE_INEXACT_PATTERN = r"[0-9](?:[eE][-+]?[0-9]|[0-9.]{38})"
_NEXT_INEXACT_PATTERN = (
    rf"""\G((?:[^"0-9-]++|{_STRING_PATTERN}|-?[0-9.]{{1,38}}+(?![0-9.eE]))*+)"""
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][-+]?[0-9]++)?+)"
)

# Spark's JSON parser limits. The depth excludes the two levels added by wrapping the payload.
_DEEPEST = 998
_LONGEST_NAME = 50_000
_LONGEST_TEXT = 20_000_000


def parse_payloads(arrivals: DataFrame, exact_numbers: bool = False) -> DataFrame:
    """Parse each payload for `invoice_value`, setting `reject_reason` if it contains no invoice."""
    # Spark ignores trailing content after the first JSON value. To detect it, wrap the payload as
    # `[array, hash]` or `[[object, hash]]`: the hash is second only after one complete value.
    payload = col("payload")
    payload_hash = xxhash64("payload")
    is_array = ltrim(payload, lit(" \t\r\n")).startswith("[")
    prefix, suffix = (
        when(is_array, bracket).otherwise(bracket * 2) for bracket in "[]"
    )
    json_text = _tag_inexact_numbers(payload) if exact_numbers else payload
    wrapped_json = concat(prefix, json_text, lit(","), payload_hash, suffix)

    def get_value(path: str, data_type: str) -> Column:
        return try_variant_get("_sealed", path, data_type)

    parsed_hash = when(is_array, get_value("$[1]", "bigint")).otherwise(
        get_value("$[0][1]", "bigint")
    )
    reject_reason = (
        when(~parsed_hash.eqNullSafe(payload_hash), _parse_failure_reason(payload))
        .when(
            is_array & get_value("$[0][1]", "variant").isNotNull(), "SEVERAL_ELEMENTS"
        )
        .when(invoice_value("", "struct<>").isNull(), "NOT_AN_OBJECT")
    )
    parsed = arrivals.withColumn(
        "_sealed", with_pushdown_barrier(try_parse_json(wrapped_json))
    )
    return parsed.withColumn("reject_reason", reject_reason)


def invoice_value(path: Column | str, data_type: str) -> Column:
    """Extract the parsed invoice's value at `path` (e.g. `.lines`), or null if the cast fails."""
    return try_variant_get("_sealed", concat(lit(_INVOICE_PATH), lit(path)), data_type)


def parse_invoices(
    arrivals: DataFrame,
    json_names: Mapping[str, str] | None = None,
    only: Collection[str] | None = None,
) -> DataFrame:
    """Parse each arrival, adding `reject_reason`, the header fields, `unreadable` and `lines`.

    `lines` is null unless the payload's `lines` is an array. `json_names` maps column names to
    sender-specific JSON names. `only` restricts parsing to the given header and line fields.
    """
    header_parser, line_parser = (
        _FieldParser(schema, json_names or {}, only)
        for schema in (HEADER, INVOICE_LINE)
    )
    # Read every value as a string first, so quoted and unquoted numbers parse alike and losslessly.
    ddl_fields = [
        *header_parser.as_text(),
        f"lines: array<struct<{', '.join(line_parser.as_text())}>>",
    ]
    raw_values = when(
        isnull("reject_reason"), invoice_value("", f"struct<{', '.join(ddl_fields)}>")
    )
    typed_header_sql = header_parser.typed("_sent", path=f"'{_INVOICE_PATH}'")
    typed_line_sql = line_parser.typed(
        "item", path=f"'{_INVOICE_PATH}.lines[' || place || ']'"
    )
    lines_sql = f"""zip_with(
        _sent.lines,
        transform(_sent.lines, (item, place) -> {typed_line_sql}),
        (item, typed) -> {line_parser.with_unreadable("item", "typed")})"""
    return (
        parse_payloads(arrivals, exact_numbers=True)
        .withColumn("_sent", raw_values)
        .withColumn("_typed", expr(typed_header_sql))
        .withColumn("_header", expr(header_parser.with_unreadable("_sent", "_typed")))
        .select(
            *arrivals.columns,
            "reject_reason",
            "_header.*",
            expr(lines_sql).alias("lines"),
        )
    )


def filter_parsed_invoices(invoices: DataFrame) -> DataFrame:
    """Return the arrivals whose payload parsed to an invoice object, valid or not."""
    return invoices.filter(isnull("reject_reason"))


def json_kind(value: ColumnOrName) -> Column:
    """Return a variant's JSON type: STRING, NUMBER, BOOLEAN, NULL, ARRAY or OBJECT."""
    json_types = {
        "STRING": "STRING",
        "BOOLEAN": "BOOLEAN",
        "ARRAY": "ARRAY",
        "OBJECT": "OBJECT",
    }
    variant_type = substring_index(schema_of_variant(value), "<", 1)
    return coalesce(
        map_text_values(variant_type, json_types | {"VOID": "NULL"}), lit("NUMBER")
    )


class _FieldParser:
    """Builds parsing expressions for the selected header or line fields, keyed by JSON name.

    Expressions are SQL strings because building this many through the Column API takes a second.
    """

    def __init__(
        self,
        schema: StructType,
        json_names: Mapping[str, str],
        only: Collection[str] | None,
    ) -> None:
        self._fields = {
            json_names.get(field.name, camel_case(field.name)): field
            for field in schema
            if only is None or field.name in only
        }
        for name in self._fields:
            if not re.fullmatch(r"[\w .-]+", name):
                raise ValueError(f"{name!r} cannot be used as a JSON field name")

    def as_text(self) -> list[str]:
        return [f"`{name}`: string" for name in self._fields]

    def typed(self, raw_struct: str, path: str) -> str:
        values = (
            f"'{field.name}', {_parse_field_sql(raw_struct, name, field.dataType, path)}"
            for name, field in self._fields.items()
        )
        return f"named_struct({', '.join(values)})"

    def with_unreadable(self, raw_struct: str, typed_struct: str) -> str:
        typed_fields = "".join(
            f"'{field.name}', {typed_struct}.{field.name}, "
            for field in self._fields.values()
        )
        failure_checks = ", ".join(
            f"if({raw_struct}.`{name}` IS NOT NULL AND {typed_struct}.{field.name} IS NULL, "
            f"'{camel_case(field.name)}', NULL)"
            for name, field in self._fields.items()
        )
        unreadable = f"filter(CAST(array({failure_checks}) AS array<string>), name -> name IS NOT NULL)"
        return f"named_struct({typed_fields}'unreadable', {unreadable})"


def _tag_inexact_numbers(payload: Column) -> Column:
    tagged = regexp_replace(payload, _NEXT_INEXACT_PATTERN, f'$1["{_NUMBER_TAG}","$2"]')
    return when(payload.rlike(_MAYBE_INEXACT_PATTERN), tagged).otherwise(payload)


def _parse_failure_reason(payload: Column) -> Column:
    def update_depth(depth: Column, bracket: Column) -> Column:
        step = when(bracket.isin("[", "{"), 1).otherwise(-1)
        return when(depth > _DEEPEST, depth).otherwise(depth + step)

    brackets = split(
        regexp_replace(payload, rf'{_STRING_PATTERN}?|[^"\[\]{{}}]++', ""), ""
    )
    strings = regexp_extract_all(payload, lit(rf"{_STRING_PATTERN}?\s*+:?"), 0)
    too_large = (
        (length(payload) > _LONGEST_TEXT)
        | exists(
            strings, lambda text: text.endswith(":") & (length(text) > _LONGEST_NAME)
        )
        | (aggregate(brackets, lit(0), update_depth) > _DEEPEST)
    )
    return when(too_large, "TOO_LARGE").otherwise("NOT_JSON")


def _parse_field_sql(raw_struct: str, name: str, data_type: DataType, path: str) -> str:
    raw_value = f"{raw_struct}.`{name}`"
    if data_type == TEXT:
        # Only check the original variant's type when the value could have been a non-string.
        variant_value = f"""try_variant_get(_sealed, {path} || '["{name}"]')"""
        return rf"""CASE WHEN {raw_value} IS NULL OR {raw_value} NOT RLIKE r'{_MAYBE_NON_STRING_PATTERN}'
            OR schema_of_variant({variant_value}) = 'STRING' THEN {raw_value}
            ELSE nullif(regexp_extract({raw_value}, r'\A\["{_NUMBER_TAG}","(-?[0-9]+)"\]\z'), '') END"""
    plain_pattern = (
        _PLAIN_DECIMAL_PATTERN if data_type == DECIMAL else _PLAIN_INTEGER_PATTERN
    )
    sql_type = data_type.simpleString()
    return f"""CASE WHEN {raw_value} RLIKE r'{plain_pattern}' THEN try_cast({raw_value} AS {sql_type})
        WHEN {raw_value} IS NOT NULL THEN try_cast({_exact_number_sql(raw_value, data_type)} AS {sql_type}) END"""


def _exact_number_sql(raw_value: str, data_type: DataType) -> str:
    """Build SQL that parses a number of any length as a decimal.

    The first 40 significant digits determine the result, so oversized input never reaches the cast.
    """
    groups = (
        f"regexp_extract(n, r'{_NUMBER_PATTERN}', {group})" for group in (1, 2, 3, 4)
    )
    sign, integer_part, fraction, exponent = groups
    digits = f"trim(LEADING '0' FROM {integer_part} || {fraction})"
    point_position = (
        f"length(d) - length({fraction}) + coalesce(try_cast({exponent} AS double), 0)"
    )
    has_valid_scale = (
        "true"
        if data_type == DECIMAL
        else f"length(trim(TRAILING '0' FROM d)) <= {point_position}"
    )
    normalized = f"{sign} || '0.' || left(d, 40) || 'e' || int(greatest(least({point_position}, 40), -40))"
    untagged = (
        rf"""regexp_replace({raw_value}, r'\A\["{_NUMBER_TAG}","(.*)"\]\z', '$1')"""
    )
    return f"""try_cast(transform(array({untagged}), n -> transform(array({digits}), d ->
        CASE WHEN {integer_part} = '' THEN NULL WHEN d = '' THEN '0' WHEN {has_valid_scale} THEN {normalized} END
        )[0])[0] AS decimal(38,4))"""
