"""Column functions over record fields: severity, event time, message shapes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Severity levels counted as errors.
ERROR_LEVELS = ("ERROR", "FATAL")
# Level reported for a record without a level field.
NO_LEVEL = "NONE"

# ISO-8601 date-time: `T` or space, optional fraction, optional `Z` or +-HH:MM.
ISO_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?\z"
EPOCH_MILLIS = r"^-?[0-9]+\z"

# Formats of `@timestamp`, most specific first.
TIMESTAMP_FORMATS = (
    ("iso_z", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z\z"),
    ("iso_offset", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}[+-][0-9]{2}:[0-9]{2}\z"),
    ("iso_other", ISO_DATETIME),
    ("epoch_number", r"^[0-9]+\z"),
)


def strip_space(text: Column) -> Column:
    """Remove leading and trailing white space (Unicode white space, tabs and line breaks included)."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def level(fields: Column) -> Column:
    """Severity: ``fields['level']`` trimmed and upper-cased, ``NONE`` when absent."""
    return F.coalesce(F.upper(strip_space(fields["level"])), F.lit(NO_LEVEL))


def is_error(level_col: Column) -> Column:
    return level_col.isin(*ERROR_LEVELS)


def iso_instant(stamp: Column) -> Column:
    """Parse an ISO-8601 date-time text; a text without zone is read as UTC whatever the session zone."""
    iso = F.regexp_replace(stamp, " ", "T")
    zoned = F.when(stamp.rlike(r"(Z|[+-][0-9]{2}:[0-9]{2})\z"), iso).otherwise(F.concat(iso, F.lit("Z")))
    return F.when(stamp.rlike(ISO_DATETIME), zoned.try_cast("timestamp"))


def utc_floor(ts: Column, seconds: int) -> Column:
    """``ts`` rounded down to a multiple of ``seconds`` since the Unix epoch (UTC, session zone ignored)."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(int(seconds) * 1_000_000)))


def utc_hour(ts: Column) -> Column:
    return utc_floor(ts, 3600)


def utc_date(ts: Column) -> Column:
    """Calendar date of ``ts`` in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def event_time(stamp: Column) -> Column:
    """Read ``@timestamp`` as an ISO-8601 date-time (UTC when no zone) or epoch milliseconds."""
    return (
        F.when(stamp.rlike(ISO_DATETIME), iso_instant(stamp))
        .when(stamp.rlike(EPOCH_MILLIS), F.timestamp_micros(F.try_multiply(stamp.try_cast("bigint"), F.lit(1000))))
    )


def timestamp_format(stamp: Column) -> Column:
    """Class of a ``@timestamp`` text: iso_z, iso_offset, iso_other, epoch_number, missing, other."""
    out = F.when(stamp.isNull(), F.lit("missing"))
    for name, pattern in TIMESTAMP_FORMATS:
        out = out.when(stamp.rlike(pattern), F.lit(name))
    return out.otherwise(F.lit("other"))


def digit_template(message: Column) -> Column:
    """Message shape: trimmed, every maximal run of ASCII digits replaced by ``#``."""
    return F.regexp_replace(strip_space(message), "[0-9]+", "#")


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds as a double (microsecond precision), NULL beyond the range of a long."""
    return F.try_subtract(F.unix_micros(later), F.unix_micros(earlier)) / F.lit(1_000_000.0)
