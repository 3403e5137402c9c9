"""Serialize extracts as JSON pages.

Pages are written as JSON Lines, with one complete page document per line. This keeps the file count
proportional to the data size, whereas one file per page would produce billions of small files.

Pages can be arbitrarily large, so they are never materialized as a single value for writing. Each
row and nested line item is serialized as its own JSON fragment, and fragments are written in order.
"""

from collections.abc import Callable
from dataclasses import dataclass
from enum import Enum
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    from_json,
    lag,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    struct,
    substr,
    to_json,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructField, StructType

from payledger.extracts import invoices, masters, purchasing
from payledger.functions import alias_columns
from payledger.functions.lists import collect_in_order
from payledger.functions.text import camel_case
from payledger.functions.times import TimeLike, parse_time
from payledger.operators.nesting import NestedDocuments
from payledger.operators.paging import DEFAULT_PAGE_LIMITS, Page, PageLimits
from payledger.sources.ledger import Source

JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
}
# The text writer appends a separator to every fragment, and a space is harmless between JSON tokens.
FRAGMENT_WRITE_OPTIONS = {"lineSep": " ", "maxRecordsPerFile": "0"}

# Fragment kinds, in sort order within one position: row (or start of a nested row), line item,
# end of row, and end of page.
_ROW, _LINE, _ROW_END, _PAGE_END = range(4)


class Envelope(Enum):
    """Metadata fields included alongside `data` in a page document."""

    COUNTED = ("page", "pageSize", "count")
    PAGINATED = ("pagination",)
    TOTALS = ("page", "pageSize", "count", "totalCount", "totalPages")


@dataclass(frozen=True)
class FeedConfig:
    """Publishing configuration for one extract. Output uses camelCase names and explicit nulls.

    An extract without `change_time` ignores the cursor, and one without `limits` is a single page.
    """

    extract: Callable[..., DataFrame | NestedDocuments]
    envelope: Envelope
    key: str | None
    change_time: str | None = "updated_at"
    limits: PageLimits | None = DEFAULT_PAGE_LIMITS
    unpublished: tuple[str, ...] = ()

    def content(
        self, source: Source, since: TimeLike | None, **options
    ) -> DataFrame | NestedDocuments:
        """Return the extract's numbered rows, or its numbered headers and their lines."""
        return (
            self.extract(source, since, **options)
            if self.change_time
            else self.extract(source)
        )

    def text(self, content: DataFrame | NestedDocuments) -> DataFrame:
        """Return fragments forming one line per page when written as text with `FRAGMENT_WRITE_OPTIONS`."""
        fragments = self._pieces(content, None).sortWithinPartitions("page", "order")
        # The lower 33 bits of this id are the row index within the partition, and thus the file.
        is_file_start = monotonically_increasing_id() % (1 << 33) == 0
        line_break = when(col("opens_page") & ~is_file_start, "\n")
        return fragments.select(concat_ws("", line_break, "text").alias("body"))

    def document(
        self, content: DataFrame | NestedDocuments, page: Page | None
    ) -> DataFrame:
        """Serialize one page of content as a single JSON `body`, even if the page is empty."""
        body = array_join(collect_in_order("text", ["order"]), "")
        return self._pieces(content, page).agg(body.alias("body"))

    def _pieces(
        self, content: DataFrame | NestedDocuments, page_spec: Page | None
    ) -> DataFrame:
        rows = get_pageable_rows(content)
        is_multi_page = self.limits and not page_spec
        page = lit(page_spec.number if page_spec else 1).cast("bigint")
        page = ceil(col("position") / self.limits.default) if is_multi_page else page
        published_schema = rows.drop("position", *self.unpublished).schema
        row_json = _as_json(struct(*published_schema.names), published_schema)

        def to_fragments(
            df: DataFrame, kind: int, text: Column, *order_by: str
        ) -> DataFrame:
            return df.select(
                "position",
                *order_by,
                *alias_columns(page=page, kind=lit(kind), text=text),
            )

        if isinstance(content, NestedDocuments):
            lines = content.keyed_lines().join(
                rows.select(content.key, "position"), content.key
            )
            line_json = _as_json(col("line"), lines.schema["line"].dataType)
            fragments = [
                to_fragments(
                    rows, _ROW, regexp_replace(row_json, r"\}\z", ',"lines":[')
                ),
                to_fragments(lines, _LINE, line_json, "place"),
                to_fragments(rows, _ROW_END, lit("]}")),
            ]
        else:
            fragments = [to_fragments(rows, _ROW, row_json)]
        union = partial(DataFrame.unionByName, allowMissingColumns=True)
        return _add_json_delimiters(
            reduce(union, fragments, self._page_ends(rows, page, page_spec))
        )

    def _page_ends(
        self, rows: DataFrame, page: Column, page_spec: Page | None
    ) -> DataFrame:
        aggs = alias_columns(count=count("*"), position=F.max("position"))
        if self.envelope is Envelope.TOTALS:
            aggs.append(zeroifnull(F.max("total_count")).alias("totalCount"))
        if self.limits and not page_spec:
            size = lit(self.limits.default)
            pages = rows.groupBy(*alias_columns(page=page)).agg(*aggs)
        else:
            size = lit(page_spec.size) if page_spec else col("count")
            pages = rows.agg(*aggs).withColumn("page", page)
        derived = {
            "pageSize": size,
            "totalPages": ceil(col("totalCount") / size),
            "pagination": struct("page", size.alias("pageSize")),
        }
        fields = alias_columns(
            **{name: derived.get(name, name) for name in self.envelope.value}
        )
        text = concat(lit("],"), substr(to_json(struct(*fields)), lit(2)))
        return pages.select(
            "page", "position", *alias_columns(kind=lit(_PAGE_END), text=text)
        )


FEEDS = {
    "companies": FeedConfig(
        masters.companies, Envelope.COUNTED, None, change_time=None, limits=None
    ),
    "vendors": FeedConfig(masters.vendors, Envelope.COUNTED, "vendor_key"),
    "customers": FeedConfig(masters.customers, Envelope.COUNTED, "customer_key"),
    "gl_accounts": FeedConfig(
        masters.gl_accounts,
        Envelope.TOTALS,
        "gl_account_key",
        limits=masters.ACCOUNT_PAGE_LIMITS,
        unpublished=("total_count",),
    ),
    "open_invoices": FeedConfig(
        invoices.open_invoices, Envelope.PAGINATED, "voucher_key"
    ),
    "invoice_lines": FeedConfig(
        invoices.invoice_lines,
        Envelope.COUNTED,
        "voucher_line_key",
        unpublished=("updated_at",),
    ),
    "invoices_with_lines": FeedConfig(
        invoices.invoice_documents, Envelope.COUNTED, "voucher_key"
    ),
    "purchase_orders": FeedConfig(
        purchasing.order_documents, Envelope.COUNTED, "po_key", "po_date"
    ),
    "receipts": FeedConfig(
        purchasing.receipts, Envelope.PAGINATED, "receipt_line_key", "receipt_date"
    ),
    "statements": FeedConfig(invoices.statements, Envelope.PAGINATED, "invoice_key"),
}


def get_pageable_rows(content: DataFrame | NestedDocuments) -> DataFrame:
    """Return the rows to paginate, which for nested documents are the headers."""
    return content.headers if isinstance(content, NestedDocuments) else content


def build_page_document(
    source: Source,
    extract: str,
    since: TimeLike | None = None,
    page: int = 1,
    page_size: int | None = None,
    **options,
) -> DataFrame:
    """Build one page of an extract as a single JSON `body`, with page metadata and row keys.

    An out-of-range page or size is normalized. Raises `ValueError` if the extract is unknown or the
    cursor is not a valid date or timestamp. `options` are forwarded to the extract function.
    """
    if extract not in FEEDS:
        raise ValueError(f"{extract!r} is none of the extracts {', '.join(FEEDS)}")
    feed = FEEDS[extract]
    cursor = None if since is None else parse_time(since)
    page_spec = feed.limits and feed.limits.page(page, page_size, options.get("offset"))
    content = feed.content(source, cursor, page=page, page_size=page_size, **options)
    key = camel_case(feed.key or "no_key")
    return parse_pages(feed.document(content, page_spec), f"{key}: bigint").select(
        *alias_columns(extract_name=lit(extract), page=col("page").cast("int")),
        *alias_columns(page_size=lit(page_spec.size) if page_spec else "row_count"),
        "row_count",
        "total_count",
        *alias_columns(row_keys=array_compact(f"data.{key}"), body="body"),
    )


def parse_pages(pages: DataFrame, row_ddl: str) -> DataFrame:
    """Parse page documents with any envelope, keeping only the row fields declared in `row_ddl`."""
    schema = (
        "page bigint, pagination struct<page: bigint>, totalCount bigint, totalPages bigint, "
        f"data array<struct<{row_ddl}>>"
    )
    return pages.select("body", from_json("body", schema).alias("document")).select(
        coalesce("document.page", "document.pagination.page").alias("page"),
        F.size("document.data").alias("row_count"),
        col("document.totalCount").alias("total_count"),
        col("document.totalPages").alias("total_pages"),
        "document.data",
        "body",
    )


def _as_json(value: Column, schema: StructType) -> Column:
    json_schema = StructType(
        [StructField(camel_case(field.name), field.dataType) for field in schema]
    )
    return to_json(value.cast(json_schema), JSON_OPTIONS)


def _add_json_delimiters(fragments: DataFrame) -> DataFrame:
    """Add the `order` sort key and prefix fragments with the page's opening JSON or a comma as needed."""
    sort_key = struct(
        *(name for name in ("position", "kind", "place") if name in fragments.columns)
    )
    kind = col("kind")
    prev_kind = lag("kind").over(Window.partitionBy("page").orderBy("order"))
    needs_comma = (kind == _ROW) | ((kind == _LINE) & (prev_kind == _LINE))
    prefix = when(prev_kind.isNull(), '{"data":[').when(needs_comma, ",")
    return fragments.withColumn("order", sort_key).select(
        "page",
        "order",
        *alias_columns(
            opens_page=prev_kind.isNull(), text=concat_ws("", prefix, "text")
        ),
    )
