"""Tests for string parsing, exact statistics, rounding and card number protection."""

import random
import statistics
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from cardgauge.functions.money import (
    amount_stddev,
    cents,
    from_cents,
    safe_divide,
    round_half_up,
    square_parts,
)
from cardgauge.functions.text import cleaned, fingerprint, parse_as, zero_pad
from tests.building import make_df


def evaluate(spark, expression, values, data_type="string") -> list:
    column = F.expr(expression) if isinstance(expression, str) else expression
    return [
        row[0]
        for row in make_df(spark, f"x {data_type}", [[value] for value in values])
        .select(column)
        .collect()
    ]


@pytest.mark.parametrize(
    ("expression", "cases"),
    [
        (
            cleaned("x"),
            {" a  b ": "a  b", "  ": None, "": None, "\ta ": "\ta ", None: None},
        ),
        (
            zero_pad("x", 4),
            {"12": "0012", "1234": "1234", "12345": "12345", None: None},
        ),
        (
            parse_as("x", "int"),
            {"007": 7, "-3": -3}
            | dict.fromkeys(["+3", "2.0", "1\n", "２", "2147483648"]),
        ),
        (
            parse_as("x", "double"),
            {"-1.50": -1.5}
            | dict.fromkeys(["1,250.00", "1e3", "NaN", "Infinity", "1d"]),
        ),
        (
            parse_as("x", "date"),
            {"2024-02-29": date(2024, 2, 29)}
            | dict.fromkeys(["2023-02-29", "2024-7-1", "2024"]),
        ),
    ],
)
def test_strings_are_cleaned_and_parsed_strictly(spark, expression, cases):
    assert evaluate(spark, expression, cases) == list(cases.values())


def test_fingerprint_distinguishes_values_shifted_across_columns(spark):
    df = make_df(
        spark,
        "a string, b string",
        [("ab", "c"), ("a", "bc"), ("abc", None), (None, "abc"), ("ab", "c")],
    )
    hashes = [bytes(row[0]) for row in df.selectExpr(fingerprint(["a", "b"])).collect()]
    assert len(set(hashes)) == 4 and hashes[0] == hashes[-1] and len(hashes[0]) == 16


@pytest.mark.parametrize(
    "amounts",
    [
        ["0.10", "0.20", "-0.30"],
        ["19.99"] * 49,
        ["987654321098.01", "987654321098.02", "987654321098.04"],
        ["9999999999999999.99", "-9999999999999999.99"] * 200,
        ["9999999999999999.99"] * 500 + ["9999999999999999.98"],
        ["-9999999999.99", "-10000000000.00", "-10000000000.02"],
        ["9999999999999999.99", "-9999999999999999.99", "0.25"],
    ],
)
def test_sum_and_stddev_avoid_catastrophic_cancellation(spark, amounts):
    decimal_amounts = [Decimal(amount) for amount in amounts]
    total_expr = f"sum({cents('x')})"
    square_sum_exprs = (
        f"coalesce(sum({part}), 0)"
        for part in square_parts("squares", cents("x")).values()
    )
    stddev_expr = amount_stddev("count(x)", total_expr, *square_sum_exprs)
    [(actual_total, actual_stddev)] = evaluate(
        spark,
        f"struct({from_cents(total_expr)}, {stddev_expr})",
        decimal_amounts,
        "decimal(18,2)",
    )
    assert actual_total == float(sum(decimal_amounts))
    assert actual_stddev == pytest.approx(
        float(statistics.pstdev(decimal_amounts)), rel=1e-12, abs=0
    )


def test_safe_divide_returns_null_for_zero_denominator_and_avoids_negative_zero(spark):
    assert [
        repr(value)
        for value in evaluate(spark, safe_divide("0", "x"), [0.0, -2.0], "double")
    ] == ["None", "0.0"]


@pytest.mark.parametrize("decimals", [0, 2])
def test_round_half_up_matches_two_step_decimal_rounding(spark, decimals):
    rng = random.Random(3)
    fractions = [
        "005",
        "0049995",
        "0049994",
        "00499999999",
        "5",
        "4999995",
        "4999994",
        "125",
        "995",
        "0",
    ]
    values = [
        f"{sign}{integer}.{fraction}"
        for sign in "+-"
        for integer in (0, 1, 2, 1234)
        for fraction in fractions
    ]
    values += [f"{rng.uniform(-1e7, 1e7):.3f}" for _ in range(2000)] + [
        "123456789012.34"
    ]
    first_quantum = Decimal("1e-6")
    final_quantum = Decimal(10) ** -decimals
    expected = [
        float(
            Decimal(value)
            .quantize(first_quantum, ROUND_HALF_UP)
            .quantize(final_quantum, ROUND_HALF_UP)
        )
        for value in values
    ]
    assert evaluate(
        spark, round_half_up("x", decimals), [*map(float, values), None], "double"
    ) == [*expected, None]


# The card numbers and secrets are dummy test values.
CARD_NUMBERS = [
    "9900010000000001",
    "9900010000000002",
    "9900010000000001",
    "G",
    "9" * 200,
]
