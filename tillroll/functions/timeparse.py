"""Parsing of raw sale-time text into zoneless timestamps.

Accepted shapes, after trimming spaces:

* ``yyyy-MM-dd HH:mm:ss`` with an optional fraction of 1 to 6 digits,
* the same with ``T`` in place of the space,
* ``yyyy-MM-dd`` alone, meaning midnight.

The shape is checked with a regular expression and the calendar with a
``try_cast`` to ``timestamp_ntz``, which yields NULL for days such as
2025-02-30; the pattern itself rules out hours past 23. No session time zone is involved, so no time
moves across a daylight-saving gap.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SALE_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?)?\z"


def _trimmed(text: Column) -> Column:
    return F.trim(text)


def valid_sale_time_text(text: Column) -> Column:
    """True when the trimmed text has one of the accepted shapes."""
    return F.coalesce(_trimmed(text).rlike(SALE_TIME_PATTERN), F.lit(False))


def parse_sale_time(text: Column) -> Column:
    """The parsed ``timestamp_ntz``, or NULL when the text is not a valid time."""
    t = _trimmed(text)
    return F.when(t.rlike(SALE_TIME_PATTERN), t.try_cast("timestamp_ntz"))
