"""Event-time text and instants.

Feeds send times as ISO-8601 text such as ``2025-06-14T13:00:01.234567+00:00``.
These expressions recognise that form with a regular expression and then work
on its parts, so no text is ever rounded and nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full ISO-8601 date-time: date, 'T', hh:mm:ss, optional fraction, optional Z or +hh:mm.
ISO_DATETIME = r"^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2}:\d{2})(?:\.(\d+))?(Z|[+-]\d{2}:\d{2})?$"

# The form in which messages carry times.
MESSAGE_TIME = r"^[12]\d{3}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}Z\z"

# Output form of a normalised time and of JSON messages: milliseconds and a Z.
MILLIS_Z = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def _parts(text: Column):
    date = F.regexp_extract(text, ISO_DATETIME, 1)
    clock = F.regexp_extract(text, ISO_DATETIME, 2)
    frac = F.regexp_extract(text, ISO_DATETIME, 3)
    offset = F.regexp_extract(text, ISO_DATETIME, 4)
    millis = F.rpad(F.substring(frac, 1, 3), 3, "0")
    local = F.try_to_timestamp(F.concat(date, F.lit(" "), clock, F.lit("."), millis),
                               F.lit("yyyy-MM-dd HH:mm:ss.SSS"))
    valid = text.rlike(ISO_DATETIME) & local.isNotNull()
    return date, clock, millis, offset, local, valid


def normalise_time_text(text: Column) -> Column:
    """Rewrite ISO date-time text as ``yyyy-MM-ddTHH:mm:ss.SSSZ``.

    The fraction is truncated to milliseconds and any UTC offset is dropped,
    not applied (``15:00:00.500+03:00`` gives ``15:00:00.500Z``), which is the
    form the poller publishes.  Text that is not a full date-time, and null,
    pass unchanged.
    """
    date, clock, millis, _, _, valid = _parts(text)
    return F.when(valid, F.concat(date, F.lit("T"), clock, F.lit("."), millis, F.lit("Z"))) \
        .otherwise(text)


def parse_time_text(text: Column) -> Column:
    """ISO date-time text to a UTC instant at millisecond precision.

    A ``Z`` or ``+hh:mm`` offset is applied; text without an offset is read as
    UTC.  Anything that is not a full date-time gives null.
    """
    _, _, _, offset, local, valid = _parts(text)
    sign = F.when(F.substring(offset, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    off_ms = F.when((offset == "") | (offset == "Z"), F.lit(0)).otherwise(
        sign * (F.substring(offset, 2, 2).cast("int") * 3600000
                + F.substring(offset, 5, 2).cast("int") * 60000))
    # Messages carry one form of text, which Spark reads directly; only others are taken apart.
    return F.when(text.rlike(MESSAGE_TIME), text.try_cast("timestamp")).otherwise(
        F.when(valid, F.timestamp_millis(F.unix_millis(local) - off_ms)))


def format_millis_z(ts: Column) -> Column:
    """An instant as ``yyyy-MM-ddTHH:mm:ss.SSSZ`` (session time zone must be UTC)."""
    return F.date_format(ts, MILLIS_Z)


def format_export(ts: Column) -> Column:
    """An instant as ``yyyy-MM-ddTHH:mm:ss`` plus ``.ffffff`` only when the fraction is not zero."""
    whole = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    micros = F.unix_micros(ts) % 1000000
    return F.when(ts.isNull(), F.lit(None).cast("string")).when(
        micros == 0, whole).otherwise(F.concat(whole, F.lit("."), F.date_format(ts, "SSSSSS")))


def wall_clock(ts: Column) -> Column:
    """An instant as UTC wall-clock time without a zone (session time zone must be UTC),
    the form a store column without time zone holds."""
    return ts.cast("timestamp_ntz")
