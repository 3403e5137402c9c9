"""Profile incoming payloads to detect schema drift, such as renamed fields or changed types."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    flatten,
    lit,
    map_entries,
    posexplode,
    size,
    split,
    transform,
    when,
)

from payledger.functions import alias_columns
from payledger.functions.text import camel_case
from payledger.intake.payloads import (
    HEADER,
    filter_parsed_invoices,
    invoice_value,
    json_kind,
    parse_payloads,
)
from payledger.sources.schemas import INVOICE_LINE

_JSON_OBJECT_TYPE = "map<string, variant>"


def profile_payload_fields(arrivals: DataFrame) -> DataFrame:
    """Count each combination of field name and JSON type in invoice headers and lines.

    Each arrival's field list is concatenated with a deduplicated copy. Counting the two separately
    gives occurrence and arrival counts without a distinct aggregate, which minimizes the shuffle.
    """
    lines = coalesce(invoice_value(".lines", f"array<{_JSON_OBJECT_TYPE}>"), array())
    descriptors = concat(
        _describe_fields("HEADER", invoice_value("", _JSON_OBJECT_TYPE)),
        flatten(transform(lines, lambda line: _describe_fields("LINE", line))),
    )
    arrival_fields = filter_parsed_invoices(parse_payloads(arrivals)).select(
        "arrival_seq", descriptors.alias("all")
    )
    exploded = arrival_fields.withColumn("listed", size("all")).select(
        "arrival_seq",
        "listed",
        posexplode(concat("all", array_distinct("all"))).alias("place", "sighting"),
    )
    field_counts = exploded.groupBy("sighting").agg(
        count_if(col("place") < col("listed")).alias("occurrences"),
        count_if(col("place") >= col("listed")).alias("arrival_count"),
        F.min("arrival_seq").alias("first_arrival_seq"),
    )
    level, json_type, field = (split("sighting", " ", 3)[index] for index in range(3))
    is_header_field = field.isin("lines", *map(camel_case, HEADER.names))
    is_line_field = field.isin(*map(camel_case, INVOICE_LINE.names))
    is_known = when(level == "HEADER", is_header_field).otherwise(is_line_field)
    return field_counts.select(
        *alias_columns(level=level, field=field, json_kind=json_type, known=is_known),
        "*",
    ).drop("sighting")


def _describe_fields(level: str, fields: Column) -> Column:
    """Return a "<level> <type> <name>" string per field, or an empty array for a non-object."""
    descriptors = transform(
        map_entries(fields),
        lambda field: concat_ws(
            " ", lit(level), json_kind(field["value"]), field["key"]
        ),
    )
    return coalesce(descriptors, array())
