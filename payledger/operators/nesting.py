"""Nested and flattened representations of headers and their lines."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, struct

from payledger.functions import ColumnOrName
from payledger.functions.lists import collect_in_order
from payledger.operators.ordering import with_row_number


@dataclass(frozen=True)
class NestedDocuments:
    """Numbered `headers` and their `lines`, linked by `key`, with line `fields` and sort order."""

    headers: DataFrame
    lines: DataFrame
    key: str
    fields: Sequence[ColumnOrName]
    order: Sequence[str]

    def nested(self) -> DataFrame:
        """Return one row per header with a sorted `lines` array, empty if it has no lines."""
        lines = collect_in_order(struct(*self.fields), self.order).alias("lines")
        joined = self.headers.join(
            self.lines.groupBy(self.key).agg(lines), self.key, "left"
        )
        return joined.select(
            *self.headers.columns, coalesce("lines", array()).alias("lines")
        )

    def flat(self) -> DataFrame:
        """Return renumbered lines with header columns, so no document has to fit in one row."""
        header_columns = self.headers.drop("position").columns
        headers = self.headers.withColumnRenamed("position", "document")
        numbered = with_row_number(
            self.keyed_lines().join(headers, self.key), ["document", "place"]
        )
        return numbered.select("position", *header_columns, "line.*")

    def keyed_lines(self) -> DataFrame:
        """Return each `line` as a struct, with its join key and per-document sort key `place`."""
        sort_key = struct(*self.order)
        line = struct(*self.fields)
        return self.lines.select(self.key, sort_key.alias("place"), line.alias("line"))
