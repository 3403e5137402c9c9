"""String cleaning and normalization helpers.

The ledger pads with plain spaces and ignores trailing spaces in comparisons; use `trim` and `rtrim`
for ledger values. Senders may pad with any whitespace character; use `clean` for their values.
"""

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    create_map,
    lit,
    lower,
    nullif,
    regexp_replace,
    substring,
    trim,
    try_element_at,
    upper,
)

from payledger.functions import ColumnOrName, as_column

# Tabs, line breaks, the Unicode space separators and the byte-order mark.
WHITE_SPACE = (
    "\t\n\v\f\r \u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008"
    "\u2009\u200a\u2028\u2029\u202f\u205f\u3000\ufeff"
)


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def or_empty(value: ColumnOrName) -> Column:
    """Cast to string, replacing null with an empty string."""
    return coalesce(as_column(value).cast("string"), lit(""))


def clean(text: ColumnOrName) -> Column:
    """Strip all leading and trailing whitespace, returning null if the result is empty."""
    return null_if_empty(btrim(text, lit(WHITE_SPACE)))


def truncate_text(text: ColumnOrName, max_length: int) -> Column:
    """Truncate text to `max_length` code points to fit a ledger column."""
    return substring(text, 1, max_length)


def normalize_group_label(text: ColumnOrName) -> Column:
    """Normalize ledger text to a report grouping key: trim spaces and replace null with ''."""
    return or_empty(trim(text))


def normalize_type_code(text: ColumnOrName) -> Column:
    """Normalize a free-form type name to a code, e.g. ' non - po' to 'NON_PO'; null if blank."""
    return regexp_replace(upper(clean(text)), f"[{WHITE_SPACE}-]+", "_")


def normalize_alphanumeric(text: ColumnOrName) -> Column:
    """Lowercase text and keep only Unicode letters and digits, for spelling comparisons."""
    return regexp_replace(lower(text), r"[^\p{L}\p{Nd}]+", "")


def map_text_values(text: Column, mapping: Mapping[str, str]) -> Column:
    """Look up the text in `mapping`, returning null if there is no match."""
    return try_element_at(create_map(*map(lit, chain(*mapping.items()))), text)


def camel_case(name: str) -> str:
    """Convert a column name to its JSON field name, e.g. `gl_account_key` to `glAccountKey`."""
    first, *rest = name.split("_")
    return first + "".join(word.capitalize() for word in rest)
