"""Text expressions: white-space trimming and number display."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_ws(c: Column) -> Column:
    """Trim all white space (spaces, tabs, new lines) from both ends."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def listed_spelling(c: Column, names: Sequence[str]) -> Column:
    """The one of ``names`` that a text equals apart from case and outer white space
    (tabs and Unicode spaces too), else null."""
    key = F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))
    return F.coalesce(*(F.when(key == name.lower(), F.lit(name)) for name in names))


def thousands(c: Column) -> Column:
    """An integer with comma thousands separators: 160000 -> '160,000'."""
    return F.format_number(c.cast("bigint"), 0)


def without_trailing_zero(c: Column) -> Column:
    """A double as text without a trailing '.0': 92.0 -> '92', 8.2 -> '8.2'."""
    return F.regexp_replace(c.cast("string"), r"\.0$", "")


def fixed1(x: Column) -> Column:
    """A non-negative double with one decimal, rounded half-even on its exact value.

    This is how Python's ``f"{x:.1f}"`` rounds (15.95 is stored just below
    15.95, so it shows 15.9), whereas ``format_string('%.1f')`` rounds the
    shortest decimal form half-up. The value is scaled by a power of two to
    an exact integer n (x = n / 2^k) and 10 n / 2^k is rounded with integer
    arithmetic, so the result is exact.
    """
    k = F.lit(53) - F.floor(F.log2(x)).cast("int")
    n = (x * F.pow(F.lit(2.0), k.cast("double"))).cast("bigint")
    ten_n = n * F.lit(10).cast("bigint")
    q = F.call_function("shiftright", ten_n, k)
    r = ten_n - F.call_function("shiftleft", q, k)
    half = F.call_function("shiftleft", F.lit(1).cast("bigint"), k - 1)
    up = (r > half) | ((r == half) & (F.pmod(q, F.lit(2).cast("bigint")) == 1))
    tenths = q + F.when(up, 1).otherwise(0)
    digit = F.pmod(tenths, F.lit(10).cast("bigint"))
    whole = ((tenths - digit) / 10).cast("bigint")
    exact = F.concat(whole.cast("string"), F.lit("."), digit.cast("string"))
    return (
        F.when(x.isNull(), None)
        .when(x < F.lit(2.0 ** -9), F.lit("0.0"))
        .when(x >= F.lit(2.0 ** 50), F.format_string("%.1f", x))
        .otherwise(exact)
    )
