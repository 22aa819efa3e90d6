"""Exact totals, means and standard deviations of monetary amounts.

Amounts are summed as integer cents in decimals and only cast to double at the end, so totals are exact
and independent of row order at any scale. Count, sum and sum of squares are additive across days,
so stored statistics can be updated incrementally for years without numerical drift.

Decimals have 38 digits and a squared amount may need 36, so squares are summed in high and low parts.
This allows a hundred million maximum-size amounts per group, and a million per day, without overflow.
"""

_SQUARE_SPLIT_BASE = 10**12


def cents(amount: str, precision: int = 18) -> str:
    """Convert an amount with the given ``precision`` and a scale of 2 to integer cents."""
    return f"CAST(CAST({amount} AS DECIMAL({precision}, 2)) * 100 AS DECIMAL({precision}, 0))"


def from_cents(total: str) -> str:
    """Convert a total in cents to an amount, treating null as 0."""
    return f"coalesce(double({total}), 0D) / 100"


def square_parts(name: str, int_expr: str) -> dict[str, str]:
    """Split an integer's square into ``<name>_high`` and ``<name>_low``, to be summed for ``population_stddev``."""
    decimal_expr = f"CAST({int_expr} AS DECIMAL(25, 0))"
    return {
        f"{name}_high": f"if(abs({int_expr}) < {_SQUARE_SPLIT_BASE}, NULL, ({int_expr} DIV {_SQUARE_SPLIT_BASE}) * {decimal_expr})",
        f"{name}_low": f"if(abs({int_expr}) < {_SQUARE_SPLIT_BASE}, {int_expr}, {int_expr} % {_SQUARE_SPLIT_BASE}) * {decimal_expr}",
    }


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide as doubles, returning null for a zero denominator and normalising negative zero to zero."""
    return f"(try_divide(double({numerator}), double({denominator})) + 0D)"


def mean_amount(count: str, total: str) -> str:
    """Compute the mean of ``count`` amounts that sum to ``total`` cents. Equal means give identical doubles."""
    return safe_divide(total, f"100 * {count}")


def population_stddev(count: str, total: str, high: str, low: str) -> str:
    """Compute the population standard deviation of integers: exactly 0 if all are equal, null if there are none.

    ``high`` and ``low`` are the sums of their ``square_parts``. Each part is centred on the truncated mean in
    decimal arithmetic, giving the sum of squared deviations and avoiding catastrophic cancellation in doubles.
    """
    remainder = f"try_mod({total}, {count})"
    mean = _to_decimal38(f"try_divide({_to_decimal38(total)} - {remainder}, {count})")
    factor = f"({total} + {remainder})"
    high = f"({high} - ({mean} DIV {_SQUARE_SPLIT_BASE}) * {factor})"
    low = f"({low} - ({mean} % {_SQUARE_SPLIT_BASE}) * {factor})"
    carry = _to_decimal38(
        f"({low} - {low} % {_SQUARE_SPLIT_BASE}) / {_SQUARE_SPLIT_BASE}"
    )
    sum_sq_deviations = f"(double({high} + {carry}) * {_SQUARE_SPLIT_BASE} + double({low} % {_SQUARE_SPLIT_BASE}))"
    return f"try_divide(sqrt({sum_sq_deviations} * {count} - pow({remainder}, 2)), {count})"


def amount_stddev(count: str, total: str, high: str, low: str) -> str:
    """Compute ``population_stddev`` over cents and convert the result to an amount."""
    return f"{population_stddev(count, total, high, low)} / 100"


def squared_count(count: str) -> str:
    """Square a row count exactly. Counts are small enough not to need a high/low split."""
    return f"CAST({count} AS DECIMAL(14, 0)) * CAST({count} AS DECIMAL(14, 0))"


def count_stddev(count: str, total: str, sum_of_squares: str) -> str:
    """Compute the population standard deviation of row counts from the sum of their ``squared_count``."""
    return f"try_divide(sqrt({sum_of_squares} * {count} - {squared_count(total)}), {count})"


def round_half_up(number: str, scale: int = 2) -> str:
    """Round half away from zero. Rounding to six decimals first ensures 1.00499999999 is treated as 1.005."""
    return f"round(round({number}, 6), {scale})"


def _to_decimal38(number: str) -> str:
    return f"CAST({number} AS DECIMAL(38, 0))"
