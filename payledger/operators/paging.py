"""Pagination of ordered results."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from payledger.functions import ColumnOrName
from payledger.operators.ordering import with_row_number

# A top-k query merges at most this many rows per task. Deeper pages use a full sort.
TOP_K_ROWS = 1_000


@dataclass(frozen=True)
class Page:
    """A page of `size` rows, starting after the first `offset` rows."""

    offset: int
    size: int

    @property
    def number(self) -> int:
        """The 1-based page number."""
        return self.offset // self.size + 1

    @property
    def end(self) -> int:
        """The position of the page's last row."""
        return self.offset + self.size


@dataclass(frozen=True)
class PageLimits:
    """The default and maximum page sizes for an extract."""

    default: int = 100
    largest: int = 500

    def page(
        self,
        number: int | None = None,
        size: int | None = None,
        offset: int | None = None,
    ) -> Page | None:
        """Return the requested page clamped to valid bounds, or `None` if none was requested.

        A size of zero selects the default, and an offset takes precedence over a page number.
        """
        if number is None and size is None and offset is None:
            return None
        size = min(max(size or self.default, 1), self.largest)
        if offset is None:
            offset = ((number or 1) - 1) * size
        return Page(max(offset, 0), size)


DEFAULT_PAGE_LIMITS = PageLimits()


def paginate(
    df: DataFrame, order: Sequence[ColumnOrName], page: Page | None = None
) -> DataFrame:
    """Return one page, or all rows, with each row's `position` in the full sorted result."""
    if page is None:
        return with_row_number(df, order)
    if page.end <= TOP_K_ROWS:
        df = df.orderBy(*order).limit(page.end)
    return with_row_number(df, order).filter(
        col("position").between(page.offset + 1, page.end)
    )


def limit_to_page_end(
    df: DataFrame, order: Sequence[ColumnOrName], page: Page | None
) -> DataFrame:
    """Return the rows up to the end of the page. Safe to apply before joins that drop no rows."""
    return (
        df if page is None else paginate(df, order, Page(0, page.end)).drop("position")
    )
