"""Exact decimal arithmetic on amounts and quantities with four decimal places.

Spark rounds decimal results that exceed 38 digits of precision. Rounding again to the target scale
can turn 0.00004999 into 0.0001. To avoid double rounding, these functions keep every step exact and
round once, half away from zero. A product above 10^30 raises an error instead of losing precision.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    floor,
    lit,
    try_divide,
    try_mod,
    when,
)

from payledger.functions import ColumnOrName, as_column

AMOUNT = "decimal(19,4)"
TOTAL_TYPE = "decimal(38,4)"
TOLERANCE = Decimal("0.01")


def zero_if_null(value: ColumnOrName) -> Column:
    """Replace null with zero."""
    return coalesce(value, lit(0))


def sum_amounts(amount: ColumnOrName) -> Column:
    """Return the exact sum of a group's amounts, treating nulls and empty input as zero."""
    return zero_if_null(F.sum(amount)).cast(TOTAL_TYPE)


def sum_amount_array(amounts: Column) -> Column:
    """Return the exact sum of an array, treating null elements and a null array as zero."""
    initial = lit(0).cast(TOTAL_TYPE)
    return zero_if_null(
        aggregate(amounts, initial, lambda acc, amount: acc + zero_if_null(amount))
    )


def exceeds_tolerance(
    difference: ColumnOrName, tolerance: Decimal = TOLERANCE
) -> Column:
    """Return whether the absolute difference exceeds the rounding tolerance; false for null."""
    return coalesce(F.abs(difference) > lit(tolerance), lit(False))


def extended_amount(unit_cost: Column, quantity: Column, places: int = 4) -> Column:
    """Multiply unit cost by quantity and round to `places` decimal places (at most four)."""
    # Spark guarantees a scale of only six for products, so multiply by 100 to keep all eight places.
    scaled_product = unit_cost * (quantity * 100).cast("decimal(30,2)")
    return (F.round(scaled_product, places - 2) * lit(Decimal("0.01"))).cast(TOTAL_TYPE)


def implied_quantity(amount: ColumnOrName, unit_cost: ColumnOrName) -> Column:
    """Divide amount by unit cost to eight places; null if either is null or the cost is zero."""
    amount, unit_cost = as_column(amount), as_column(unit_cost)
    # Spark's scale of 19 is enough to round correctly for costs below one million. Larger costs take
    # a slower path that subtracts the remainder, truncating the quotient at the ninth decimal place.
    remainder = try_mod(amount, unit_cost * lit(Decimal("0.000000001")))

    def divide_by_cost(dividend: Column) -> Column:
        return F.round(try_divide(dividend, unit_cost), 8).cast("decimal(28,8)")

    use_fast_path = F.abs(unit_cost) < 1_000_000
    return when(use_fast_path, divide_by_cost(amount)).otherwise(
        divide_by_cost(amount - remainder)
    )


def pro_rata(amount: Column, part: Column, total: Column) -> Column:
    """Return `amount * part / total` to four places. `part` must be between zero and `total`."""
    product = _to_scaled_integer(F.abs(amount)) * _to_scaled_integer(part)
    divisor = _to_scaled_integer(total)
    quotient = floor(product / divisor)
    rounds_up = (product - quotient * divisor) * 2 >= divisor
    share = ((quotient + rounds_up.cast("int")) * lit(Decimal("0.0001"))).cast(AMOUNT)
    signed_share = share * when(amount < 0, -1).otherwise(1)
    return (
        when(part == total, amount)
        .when(part == 0, 0)
        .otherwise(signed_share.cast(AMOUNT))
    )


def _to_scaled_integer(value: Column) -> Column:
    return (value * 10_000).cast("decimal(28,0)")
