"""Reading numbers from text, and exact arithmetic on money.

Money stays decimal until a report shows it, so that totals do not depend on the order in which
partitions are added up.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstar.functions.text import digits_only

CURRENCY_SIGN = "£"

UNSIGNED_DECIMAL = r"[0-9]+(?:\.[0-9]*)?|\.[0-9]+"
PLAIN_DECIMAL = rf"\A *+[+-]?(?:{UNSIGNED_DECIMAL}) *+\z"


def coerce_number(cell: Column, number_type: str = "double") -> Column:
    """A plain decimal as ``number_type``; null for other text and for overflow.

    A bare cast would also accept ``NaN``, ``1e3`` and even the junk ``123456789F``.
    """
    return F.when(cell.rlike(PLAIN_DECIMAL), cell.try_cast(number_type))


def digits_as_number(cell: Column, number_type: str = "bigint") -> Column:
    """The cell's digits read as one number, so ``k78`` is 78; null for none and for overflow."""
    return digits_only(cell).try_cast(number_type)


def as_smallint(number: Column) -> Column:
    """The number as a smallint; null if it does not fit."""
    return number.try_cast("smallint")


def as_double(number: Column) -> Column:
    return number.cast("double")


def as_money(cell: Column) -> Column:
    """A plain decimal as an exact amount, rounded half up to two places."""
    return coerce_number(cell, "decimal(12,2)")


def strip_currency(price: Column, sign: str = CURRENCY_SIGN) -> Column:
    """Remove every currency sign."""
    return F.replace(price, F.lit(sign))


def round_money(amount: Column) -> Column:
    """A decimal amount as reports show it: two places, halves away from zero, as a double."""
    return F.round(amount, 2).cast("double")


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Integer division, cut towards zero, with no detour through floating point."""
    return F.call_function("div", dividend, F.lit(divisor))


def divide_and_round(dividend: Column, divisor: Column) -> Column:
    """The quotient to two places, halves away from zero, as a double; null for a zero divisor.

    A quotient of wide decimals is already rounded to six places, and rounding it again would now
    and then be off by a cent. Integer division avoids the first rounding.
    """
    size = F.abs(divisor)
    hundredths = integer_divide(F.abs(dividend) * 200 + size, size * 2)
    sign = F.when((dividend < 0) == (divisor < 0), 1).otherwise(-1)
    return F.when(divisor != 0, sign * hundredths / 100)


def ratio(dividend: Column, divisor: Column) -> Column:
    """The unrounded quotient as a double; null for a zero divisor."""
    return F.try_divide(dividend.cast("double"), divisor.cast("double"))
