"""Strict number parsing for text columns.

Feeds arrive as text. A value is read as a number only when its trimmed text is
an optional sign, digits, and an optional point followed by digits; anything else
(``NaN``, ``n/a``, ``15,6``, ``1.339,69``, ``1e3``, empty text) reads as NULL
instead of failing the job. Every helper returns a native column expression, so
parsing stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text accepted as a decimal number: sign, digits, optional point and digits.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# Text accepted as an integer: sign and digits only.
INTEGER_TEXT = r"^[+-]?[0-9]+$"

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_decimal_text(c: Column | str) -> Column:
    return F.trim(_col(c)).rlike(DECIMAL_TEXT)


def is_integer_text(c: Column | str) -> Column:
    return F.trim(_col(c)).rlike(INTEGER_TEXT)


def parse_decimal(c: Column | str, to: str = "double") -> Column:
    """Decimal text as ``float`` or ``double``; NULL when the text is not a number."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast(to))


def parse_whole(c: Column | str, to: str = "int") -> Column:
    """Decimal text holding a whole number that fits ``to``; else NULL.

    ``7`` and ``7.0`` give 7; ``7.5`` and values outside the type's range give NULL.
    """
    t = F.trim(_col(c))
    exact = F.when(t.rlike(DECIMAL_TEXT), t.try_cast("decimal(38,8)"))
    whole = F.when(exact == F.floor(exact), exact)
    return whole.try_cast(to)


def parse_integer(c: Column | str, to: str = "bigint") -> Column:
    """Integer text (sign and digits only) as ``to``; NULL when it does not fit."""
    t = F.trim(_col(c))
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast(to))


def strip_suffix_number(c: Column | str, n: int = 2, to: str = "float") -> Column:
    """Drop the last ``n`` characters, whatever they are, and read the rest as a number.

    ``1.37kg`` gives 1.37, ``4.4lb`` 4.4, ``2.2kgs`` NULL, ``kg`` NULL.
    """
    x = _col(c)
    head = F.left(x, F.greatest(F.length(x) - F.lit(n), F.lit(0)))
    return parse_decimal(head, to)
