"""Zone-free timestamp parsing and whole-day spans."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only accepted layout of timestamp text in the commerce files.
TIMESTAMP_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp_text(c: Column | str) -> Column:
    """'YYYY-MM-DD HH:MM:SS' text to ``timestamp_ntz``; NULL or invalid text gives NULL.

    The layout is checked first, then ``try_cast`` rejects impossible dates
    such as February 30th, so a malformed row never fails the job.
    """
    c = _col(c)
    return F.when(c.rlike(TIMESTAMP_TEXT_PATTERN), c.try_cast("timestamp_ntz"))


def timestamp_text_is_invalid(c: Column | str) -> Column:
    """True when non-NULL text does not convert to a timestamp."""
    c = _col(c)
    return c.isNotNull() & parse_timestamp_text(c).isNull()


def whole_days(end: Column | str, start: Column | str) -> Column:
    """Whole 24-hour spans in ``end - start``, cut toward zero, as int.

    The difference of two ``timestamp_ntz`` values is a day-time interval, and
    its day field counts whole 24-hour spans; no calendar or daylight rule
    applies. Five hours late gives 0, 36 hours early gives -1.
    """
    return F.extract(F.lit("DAY"), _col(end) - _col(start)).cast("int")


def ntz_literal(value) -> Column:
    """A zone-free ``timestamp_ntz`` literal from a naive datetime (or its
    text). Going through text keeps it independent of the session's and the
    machine's time zones, which a datetime literal is not."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    if hasattr(value, "isoformat"):
        value = value.replace(tzinfo=None).isoformat(sep=" ")
    return F.lit(str(value)).cast("timestamp_ntz")
