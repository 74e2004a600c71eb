"""Date and timestamp parsing for the day-first and ISO texts of the order feed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day-first 24-hour timestamp; fields may be unpadded, the year has 4 digits.
DAY_FIRST_TIMESTAMP = "d/M/yyyy H:m:s"
# Day-first date with padded fields: chosen when the text has the shape __/__/____.
DAY_FIRST_DATE = "dd/MM/yyyy"
# ISO year-month-day; month and day may be unpadded.
ISO_DATE = "yyyy-M-d"

# One or two ASCII digits for each field but the year: the patterns above would also take "001".
_TIMESTAMP_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\z"
_DATE_SHAPE = r"^([0-9]{2}/[0-9]{2}/[0-9]{4}|[0-9]{4}-[0-9]{1,2}-[0-9]{1,2})\z"


def parse_day_first_timestamp(c: Column) -> Column:
    """Whole text as a zone-less day-first timestamp; NULL when it does not parse.

    ``try_to_timestamp`` guards the strict ``to_timestamp_ntz`` so invalid text
    gives NULL; parsing straight to a zone-less value avoids shifting wall
    times that fall into a daylight-saving gap of the session time zone.
    """
    f = F.lit(DAY_FIRST_TIMESTAMP)
    return F.when(c.rlike(_TIMESTAMP_SHAPE) & F.try_to_timestamp(c, f).isNotNull(), F.to_timestamp_ntz(c, f))


def parse_flexible_date(c: Column) -> Column:
    """Date from text: day-first when the untrimmed text has the shape ``__/__/____``, else ISO.

    There is no fallback: ``1/2/2024`` lacks the shape, goes to the ISO branch
    and gives NULL.
    """
    date = F.when(c.like("__/__/____"), F.try_to_date(c, DAY_FIRST_DATE)).otherwise(F.try_to_date(c, ISO_DATE))
    return F.when(c.rlike(_DATE_SHAPE), date)


def ntz_literal(value) -> Column:
    """A zone-less timestamp literal from a ``datetime`` (or ISO text).

    Built from text, so neither the Python process's nor the session's time
    zone can shift the wall time.
    """
    text = value.isoformat(sep=" ") if hasattr(value, "isoformat") else str(value)
    return F.lit(text).cast("timestamp_ntz")


_EPOCH_NTZ = "1970-01-01 00:00:00"


def ntz_to_instant(c: Column) -> Column:
    """A zone-less wall time as the instant with the same wall time in UTC.

    Needed where Spark requires an instant (event-time watermarks); unlike a
    cast it does not depend on the session time zone, so hourly windows stay
    aligned to wall-clock hours.
    """
    micros = F.timestamp_diff("MICROSECOND", F.lit(_EPOCH_NTZ).cast("timestamp_ntz"), c)
    return F.timestamp_micros(micros)


def instant_to_ntz(c: Column) -> Column:
    """The inverse of :func:`ntz_to_instant`."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(c), F.lit(_EPOCH_NTZ).cast("timestamp_ntz"))
