from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from payledger.functions import money, text, times
from tests.tables import make_df

MAX_AMOUNT = Decimal("999999999999999.9999")
AMOUNTS = st.decimals(-MAX_AMOUNT, MAX_AMOUNT, places=4) | st.decimals(-9, 9, places=4)
QUANTITIES = st.decimals("0.0001", "99999999999999", places=4) | st.decimals(
    "0.0001", 9, places=4
)
HYPOTHESIS_SETTINGS = settings(
    max_examples=4, deadline=None, database=None, derandomize=True
)


def row_batches(*column_strategies):
    return st.lists(st.tuples(*column_strategies), min_size=60, max_size=60)


def round_half_up(value: Fraction, places: int) -> Fraction:
    units = int(abs(value) * 10**places + Fraction(1, 2))
    return Fraction(units if value >= 0 else -units, 10**places)


def evaluate(spark, rows, function):
    names = "abc"[: len(rows[0])]
    df = make_df(spark, ", ".join(f"{name} decimal(19,4)" for name in names), rows)
    return [value for (value,) in df.select(function(*map(col, names))).collect()]


@pytest.mark.parametrize("places", [2, 4])
@HYPOTHESIS_SETTINGS
@given(row_batches(AMOUNTS, AMOUNTS))
@example(
    [(Decimal("0.0001"), Decimal("0.4999")), (Decimal("0.0001"), Decimal("49.9999"))]
)
@example([(MAX_AMOUNT, -MAX_AMOUNT)])
def test_extended_amount_avoids_double_rounding(spark, places, rows):
    results = evaluate(spark, rows, lambda a, b: money.extended_amount(a, b, places))
    assert results == [
        round_half_up(Fraction(a) * Fraction(b), places) for a, b in rows
    ]


@HYPOTHESIS_SETTINGS
@given(row_batches(AMOUNTS, AMOUNTS))
@example([(Decimal(5), Decimal("1000000000.0001")), (MAX_AMOUNT, Decimal("0.0001"))])
@example([(Decimal("-0.0001"), Decimal(20000)), (Decimal(1), Decimal(0))])
def test_implied_quantity_avoids_double_rounding(spark, rows):
    expected = [
        round_half_up(Fraction(a) / Fraction(b), 8) if b else None for a, b in rows
    ]
    assert evaluate(spark, rows, money.implied_quantity) == expected


@HYPOTHESIS_SETTINGS
@given(row_batches(AMOUNTS, QUANTITIES, QUANTITIES))
@example([(Decimal("-0.0001"), Decimal(1), Decimal(1))])
@example([(Decimal("0.0001"), Decimal("9999.9999"), Decimal(10000))])
def test_pro_rata_avoids_double_rounding(spark, rows):
    results = evaluate(spark, rows, lambda a, b, c: money.pro_rata(a, b, b + c))
    assert results == [
        round_half_up(Fraction(a) * Fraction(b) / Fraction(b + c), 4)
        for a, b, c in rows
    ]


def test_clean_trims_unicode_whitespace(spark):
    padded = "\N{ZERO WIDTH NO-BREAK SPACE}\t a\tb\N{NO-BREAK SPACE}\N{IDEOGRAPHIC SPACE}\r\n"
    df = make_df(spark, "t string", [(padded,), (text.WHITE_SPACE,), (None,)])
    assert [value for (value,) in df.select(text.clean("t")).collect()] == [
        "a\tb",
        None,
        None,
    ]


def test_parse_time_normalizes_to_utc():
    assert times.parse_time("2024-01-01T02:00:00+02:00") == datetime(2024, 1, 1)
    assert times.parse_time(date(2024, 1, 1)) == datetime(2024, 1, 1)


@pytest.mark.parametrize("value", ["soon", "", "2024-02-30", 20240101.5])
def test_parse_time_rejects_invalid_values(value):
    with pytest.raises(ValueError, match="not a date or time"):
        times.parse_time(value)


def test_durations_ignore_the_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    start, end = (times.time_literal(f"2024-03-10T0{hour}:30:00") for hour in (1, 3))
    duration_df = spark.range(1).select(
        times.epoch_micros(end) - times.epoch_micros(start)
    )
    assert duration_df.first()[0] == 2 * 3600 * 1_000_000
