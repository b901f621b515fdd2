"""Month keys.

``Month`` is text of the form ``yyyy-MM-01T00:00:00``; only its ISO date prefix
carries meaning, and deliveries may add a trailing ``Z`` or drop the time. The
ten-character prefix is the month key used for de-duplication and high-water
marks, compared as text.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_day(c="Month") -> Column:
    """First ten characters of the month text (the ISO date)."""
    return F.substring(_col(c), 1, 10)


def month_key(c="Month") -> Column:
    """First seven characters of the month text (``yyyy-MM``)."""
    return F.substring(_col(c), 1, 7)


def valid_month_prefix(c="Month") -> Column:
    """True when the first seven characters form a valid ``yyyy-MM``."""
    k = month_key(c)
    return k.rlike(r"^[0-9]{4}-(0[1-9]|1[0-2])$")


def month_after(c, checkpoint_iso: str) -> Column:
    """Rows whose ten-character month prefix is greater, as text, than ``checkpoint_iso``.

    Written as ``Month > c AND NOT Month LIKE 'c%'``, which is exactly the prefix
    comparison for a ten-character ``c`` and, unlike ``substring``, is pushed
    down to the Parquet scan as two source filters.
    """
    col = _col(c)
    return (col > F.lit(checkpoint_iso)) & ~col.startswith(checkpoint_iso)


def month_at_or_before(c, checkpoint_iso: str) -> Column:
    """Complement of :func:`month_after` for non-null months."""
    col = _col(c)
    return (col <= F.lit(checkpoint_iso)) | col.startswith(checkpoint_iso)


def month_start_text(c) -> Column:
    """A date rendered as ``yyyy-MM-01T00:00:00`` (the canonical month text)."""
    return F.concat(F.date_format(F.trunc(_col(c), "month"), "yyyy-MM-dd"), F.lit("T00:00:00"))


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp, independent of the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / micros_per_day).cast("int"))


def month_before_utc(ts) -> Column:
    """``yyyy-MM`` of the calendar month before the timestamp's UTC month."""
    return F.date_format(F.add_months(utc_date(ts), -1), "yyyy-MM")
