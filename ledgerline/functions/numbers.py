"""Number parsing and exact decimal arithmetic as native column expressions.

ANSI mode is on in Spark 4, so every parse of dirty text uses ``try_cast``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.functions.text import col_, utrim

DECIMAL_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def money(value: str) -> Column:
    """An exact decimal literal, typed by its own digits."""
    digits = value.lstrip("-").replace(".", "")
    scale = len(value.split(".")[1]) if "." in value else 0
    return F.lit(value).cast(f"decimal({max(len(digits), scale + 1)},{scale})")


def parse_decimal(c: Column | str, type_: str = "decimal(18,6)") -> Column:
    """Commas removed, then a decimal number; junk gives NULL."""
    t = F.regexp_replace(utrim(col_(c)), ",", "")
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("decimal(38,12)")).try_cast(type_)


def parse_int(c: Column | str) -> Column:
    """Through a double and truncated; commas are not accepted; junk gives NULL."""
    t = utrim(col_(c))
    return t.try_cast("double").try_cast("int")


def parse_rate(c: Column | str, type_: str = "decimal(10,6)") -> Column:
    """Margin-rate text to a ratio: a trailing '%' divides by 100.

    Commas are dropped first; the result is rounded half-up to the target
    scale, and values outside the target type give NULL.
    """
    t = F.nullif(F.regexp_replace(utrim(col_(c)), ",", ""), F.lit(""))
    pct = t.endswith("%")
    num = F.when(pct, utrim(F.regexp_replace(t, "%\\z", ""))).otherwise(t)
    value = F.when(num.rlike(DECIMAL_TEXT), num.try_cast("decimal(30,12)"))
    value = F.when(pct, value / F.lit(100)).otherwise(value)
    scale = int(type_.split(",")[1].rstrip(")"))
    return F.round(value, scale).try_cast(type_)


def div_round(num: Column, den: Column, scale: int = 6, half_even: bool = False,
              type_: str = "decimal(18,6)") -> Column:
    """``num / den`` rounded once to ``scale`` places.

    The numerator is widened to 18 decimal places first, so the quotient keeps
    at least 17 places before the single rounding step.
    """
    q = num.cast("decimal(38,18)") / den
    r = F.bround(q, scale) if half_even else F.round(q, scale)
    return r.cast(type_)


def mul_round(a: Column, b: Column, scale: int = 6, half_even: bool = False,
              type_: str = "decimal(18,6)") -> Column:
    """``a * b`` computed exactly (narrow operands) and rounded once."""
    p = a * b
    r = F.bround(p, scale) if half_even else F.round(p, scale)
    return r.cast(type_)


def zero_if_null(c: Column | str, type_: str = "decimal(18,6)") -> Column:
    return F.coalesce(col_(c), F.lit(0).cast(type_))
