"""Lenient parsing of delivered text values.

Delivered capacities and unit counts are text. A value is a number only when,
after trimming white space, it is a plain decimal: optional sign, digits with an
optional fraction, optional exponent. Everything else (empty, ``n/a``, ``NaN``,
``Infinity``, comma decimals, ``1d``) is not a number. The check is a regular
expression evaluated in the JVM, so it stays inside whole-stage code generation.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal numeral: sign, integer and/or fraction digits, optional exponent.
_NUMERAL = r"[+-]?(?:[0-9]+(?:[.][0-9]*)?|[.][0-9]+)(?:[eE][+-]?[0-9]+)?"
DECIMAL_PATTERN = f"^{_NUMERAL}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c) -> Column:
    """Text with leading and trailing white space (spaces, tabs, line breaks) removed."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def is_decimal_text(c) -> Column:
    """True when the trimmed text is a plain decimal numeral, false otherwise, null for null."""
    return trimmed(c).rlike(DECIMAL_PATTERN)


def parse_decimal(c) -> Column:
    """Capacity parse: the trimmed numeral as a double, null for anything unreadable.

    The cast passes over white space around a numeral, so the text needn't be trimmed first, which took most of the time.
    """
    return F.when(_col(c).rlike(rf"^\s*{_NUMERAL}\s*$"), _col(c).try_cast("double"))


def parse_count(c) -> Column:
    """Unit-count parse: the numeral truncated toward zero as a bigint; unreadable or missing gives 0."""
    return F.coalesce(parse_decimal(c).try_cast("bigint"), F.lit(0).cast("bigint"))
