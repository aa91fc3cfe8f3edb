"""The order-number test applied to raw order text.

A record passes when its text starts with the order prefix and the text after
that prefix is an order number above the cut-off.  The number is a strict
integer: an optional ``+`` or ``-`` followed only by decimal digits (any
Unicode decimal digit), fitting a signed 64-bit integer.  White space, decimal
points and empty numbers are rejected.  The kept order number is the suffix
text unchanged, so ``01001`` stays ``01001``.

Everything here is a built-in column expression, so the test runs inside
whole-stage code generation.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default parameters of the order separation jobs: the order text prefix
# (exact and case-sensitive) and the cut-off the order number must exceed.
ORDER_PREFIX = "orderNumber-"
ORDER_CUTOFF = 1000

# Java regular expression for a strict integer made of Unicode decimal digits.
STRICT_INTEGER_PATTERN = r"\A[+-]?\p{Nd}+\z"


def _decimal_digit_table() -> tuple[str, str]:
    """Every Unicode decimal digit and its ASCII digit, derived from the Unicode database."""
    digits = [chr(c) for c in range(sys.maxunicode + 1)
              if unicodedata.category(chr(c)) == "Nd"]
    return "".join(digits), "".join(str(unicodedata.decimal(d)) for d in digits)


UNICODE_DIGITS, ASCII_DIGITS = _decimal_digit_table()

# Statuses of the order text classification.
NULL_VALUE = "null_value"
NO_PREFIX = "no_prefix"
INVALID_NUMBER = "invalid_number"
PASSED = "passed"
BELOW_CUTOFF = "below_cutoff"


def order_suffix(value: Column, prefix: str = ORDER_PREFIX) -> Column:
    """Text after the first occurrence of the prefix, for values that start with it; else null."""
    return F.when(value.startswith(F.lit(prefix)), F.substr(value, F.lit(len(prefix) + 1)))


def strict_integer(text: Column) -> Column:
    """Parse a strict integer (sign and Unicode decimal digits only); null if invalid or out of range."""
    ascii_text = F.translate(text, UNICODE_DIGITS, ASCII_DIGITS)
    return F.when(text.rlike(STRICT_INTEGER_PATTERN), ascii_text.try_cast("bigint"))


def order_number(value: Column, prefix: str = ORDER_PREFIX) -> Column:
    """The parsed order number of a value, or null when the value fails the format."""
    return strict_integer(order_suffix(value, prefix))


def passes_order_test(value: Column, prefix: str = ORDER_PREFIX, cutoff: int = ORDER_CUTOFF) -> Column:
    """True when the value is the prefix followed by a strict integer above the cut-off.

    Null values give false, never null, so the result can drive both filters
    and changelog logic.
    """
    return F.coalesce(order_number(value, prefix) > F.lit(cutoff), F.lit(False))


def order_status(value: Column, prefix: str = ORDER_PREFIX, cutoff: int = ORDER_CUTOFF) -> Column:
    """Why a record passes or fails the order-number test."""
    number = order_number(value, prefix)
    return (F.when(value.isNull(), F.lit(NULL_VALUE))
            .when(~value.startswith(F.lit(prefix)), F.lit(NO_PREFIX))
            .when(number.isNull(), F.lit(INVALID_NUMBER))
            .when(number > F.lit(cutoff), F.lit(PASSED))
            .otherwise(F.lit(BELOW_CUTOFF)))


def sql_digit_translation(column_sql: str) -> str:
    """SQL ``translate`` call mapping Unicode decimal digits to ASCII, for SQL checks."""
    return f"translate({column_sql}, '{UNICODE_DIGITS}', '{ASCII_DIGITS}')"


LAST_TIME = 253_402_300_799_999  # the end of the year 9999, in epoch milliseconds


def usable_time(millis: Column) -> Column:
    """Whether an order time can be a timestamp: negative ones and those after the year 9999 can't."""
    return millis.between(0, LAST_TIME)
