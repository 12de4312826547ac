"""Reading numbers written as text, exactly, with built-in column expressions.

Numbers arrive as text with padding, exponents and non-ASCII decimal digits. Nothing here
goes through a binary float: the text is read as a decimal.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _decimal_digit_tables() -> tuple[str, str]:
    """Every non-ASCII Unicode decimal digit, and the ASCII digit of the same value.

    Built from the Unicode database rather than listed: it holds several hundred characters.
    """
    source, target = [], []
    for code in range(128, sys.maxunicode + 1):
        char = chr(code)
        value = unicodedata.decimal(char, None)
        if value is not None:
            source.append(char)
            target.append(str(value))
    return "".join(source), "".join(target)


UNICODE_DIGITS, ASCII_DIGITS = _decimal_digit_tables()

# Unicode white space at either end of a value.
_EDGE_SPACE = r"(?U)^\s+|\s+$"
# A decimal number: optional sign, digits with an optional point, optional exponent.
_MANTISSA_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Not-a-number and infinity as text, any case.
SPECIAL_PATTERN = r"(?i)^[+-]?(inf|infinity|nan[0-9]*|snan[0-9]*)$"
# An optionally signed whole number.
INTEGER_PATTERN = r"^([+-]?)([0-9]+)$"


def clean_number_text(text: Column) -> Column:
    """Trim Unicode white space and map every decimal digit to ASCII."""
    return F.translate(F.regexp_replace(text, _EDGE_SPACE, ""), UNICODE_DIGITS, ASCII_DIGITS)


def is_decimal_text(clean: Column) -> Column:
    """True when cleaned text is a finite decimal number with at least one mantissa digit."""
    return clean.rlike(_MANTISSA_PATTERN)


def is_special_text(clean: Column) -> Column:
    """True for NaN and infinity written as text."""
    return clean.rlike(SPECIAL_PATTERN)


def is_negative(clean: Column) -> Column:
    """True for cleaned decimal text below zero, however little."""
    return clean.rlike(r"^-[0.]*[1-9]")


def has_huge_exponent(clean: Column) -> Column:
    """True for an exponent of more than four digits, leading zeros aside."""
    return clean.rlike(r"[eE][+-]?0*[1-9][0-9]{4}")


def is_nearly_zero(clean: Column) -> Column:
    """True for cleaned decimal text that is zero or has a negative exponent."""
    return clean.rlike(r"^[+-]?[0.]+[eE]|[eE]-")


def _strip_zeros(digits: Column) -> Column:
    return F.regexp_replace(digits, r"^0+", "")


def whole_number_text(clean: Column) -> Column:
    """Canonical decimal text of an optionally signed whole number, else null ('-007' is '-7')."""
    sign = F.regexp_extract(clean, INTEGER_PATTERN, 1)
    digits = F.coalesce(F.nullif(_strip_zeros(F.regexp_extract(clean, INTEGER_PATTERN, 2)), F.lit("")), F.lit("0"))
    signed = F.when((sign == "-") & (digits != "0"), F.concat(F.lit("-"), digits)).otherwise(digits)
    return F.when(clean.rlike(INTEGER_PATTERN), signed)
