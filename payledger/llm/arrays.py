"""Per-row array expressions that need no explode or shuffle."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    call_function,
    get,
    lit,
    log2,
    sequence,
    size,
    split,
    transform,
    when,
)

# A packed entry is a long with a hash in the high bits and a text position in these low bits.
POSITION_MASK = (1 << 31) - 1


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace, dropping empty strings."""
    return array_remove(split(text, r"\s+"), "")


def placed(hashed: Column, place: Column) -> Column:
    """Pack a hash and a position into one long, which sorts several times faster than a struct."""
    return hash_of(hashed).bitwiseOR(place)


def hash_of(entry: Column) -> Column:
    """Extract the hash bits of a packed entry, giving the smallest possible entry with that hash."""
    return entry.bitwiseAND(~POSITION_MASK)


def place_of(entry: Column) -> Column:
    """Extract the position from a packed entry."""
    return entry.bitwiseAND(POSITION_MASK).cast("int")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` once even if it is used for every array element."""
    return transform(array(value), body)[0]


def count_below(sorted_array: Column, limit: Column) -> Column:
    """Count the elements of a sorted array that are less than `limit`, using binary search."""

    def search_step(count: Column, bit: Column) -> Column:
        candidate = count + call_function("shiftleft", lit(1), bit)
        return when(get(sorted_array, candidate - 1) < limit, candidate).otherwise(
            count
        )

    highest_bit = log2(size(sorted_array) + 1).cast("int")
    return aggregate(sequence(highest_bit, lit(0)), lit(0), search_step)
