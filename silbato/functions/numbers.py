"""Exact rounding of ratios.

Rates are exact fractions rounded to two decimals with halves away from zero.
Doing this on doubles (or through decimal division) can round the wrong way
(50/10001 must be 0.00, 1/8 must be 0.13), so the rounding is done in integer
arithmetic and only the final hundredths are turned into a double.
"""

from pyspark.sql import Column, functions as F


def round_ratio_sql(num: str, den: str) -> str:
    """SQL for num / den rounded to 2 decimals, halves away from zero, as a double.

    `num` and `den` are SQL expressions of non-negative integers; a zero or
    NULL denominator gives NULL. `div` is exact integer division.
    """
    n, d = f"CAST(({num}) AS BIGINT)", f"CAST(({den}) AS BIGINT)"
    return f"CASE WHEN {d} > 0 THEN (({n} * 200 + {d}) div ({d} * 2)) / 100D END"


def round_ratio(num: str, den: str) -> Column:
    """num / den (SQL expressions) rounded to 2 decimals, halves away from zero."""
    return F.expr(round_ratio_sql(num, den))


def mean_of_two_ratios_sql(n1: str, d1: str, n2: str, d2: str) -> tuple[str, str]:
    """The exact mean of n1/d1 and n2/d2 as SQL for a (numerator, denominator) pair."""
    n1, d1, n2, d2 = (f"CAST(({c}) AS BIGINT)" for c in (n1, d1, n2, d2))
    return f"{n1} * {d2} + {n2} * {d1}", f"{d1} * {d2} * 2"
