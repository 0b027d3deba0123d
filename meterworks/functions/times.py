"""Timestamp parsing, range checks, truncation and UTC calendar fields."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Durations in microseconds.
MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Inclusive bounds for trip timestamps: 2000-01-01 and 2030-01-01 00:00:00 UTC.
VALID_EPOCH_SECONDS_RANGE = (946684800, 1893456000)

# Regular expressions for the datetime and UTC offset parts of an ISO timestamp.
ISO_DATETIME_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?"
ISO_OFFSET_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_TWELVE_HOUR_PATTERN = r"^\d\d/\d\d/(?!0000)\d{4} \d\d:\d\d:\d\d [AP]M\z"


def epoch_micros(iso_text: str) -> int:
    """Convert an ISO date or timestamp to epoch microseconds, assuming UTC if it has no offset."""
    dt = datetime.fromisoformat(iso_text)
    return (dt.replace(tzinfo=dt.tzinfo or UTC) - _EPOCH) // timedelta(microseconds=1)


def timestamp_literal(micros: int) -> Column:
    """Create a timestamp literal from epoch microseconds."""
    return F.timestamp_micros(F.lit(micros))


@dataclass(frozen=True)
class TimeRange:
    """A half-open interval ``[start, end)`` in epoch microseconds."""

    start: int
    end: int

    @classmethod
    def between(cls, start: str, end: str) -> "TimeRange":
        """Create a range from two ISO dates or timestamps."""
        return cls(epoch_micros(start), epoch_micros(end))

    def holds(self, timestamp: Column) -> Column:
        """Check whether a timestamp is within the range."""
        return (timestamp >= timestamp_literal(self.start)) & (
            timestamp < timestamp_literal(self.end)
        )

    def holds_micros(self, micros: Column) -> Column:
        """Check whether epoch microseconds are within the range. Supports Parquet predicate pushdown."""
        return micros.between(self.start, self.end - 1)

    def months(self) -> list[str]:
        """Return the UTC months that overlap the range, as ``YYYY-MM``."""
        first = _month_number(self.start)
        last = _month_number(self.end - 1)
        return [
            f"{month_index // 12:04d}-{month_index % 12 + 1:02d}"
            for month_index in range(first, last + 1)
        ]


# Covers years 1 to 9999.
FULL_TIME_RANGE = TimeRange(
    epoch_micros("0001-01-01"), epoch_micros("9999-12-31") + DAY
)


def _month_number(micros: int) -> int:
    dt = _EPOCH + timedelta(microseconds=min(micros, FULL_TIME_RANGE.end - 1))
    return dt.year * 12 + dt.month - 1


def bounded_timestamp_sql(
    micros: str, bounds: tuple[int, int] = VALID_EPOCH_SECONDS_RANGE
) -> str:
    """Build SQL that converts epoch microseconds to a timestamp truncated to seconds, or null if out of bounds.

    Returns a string rather than a Column so that catalog views can reuse the definition.
    """
    seconds = f"{micros} div {SECOND}"
    return f"CASE WHEN {seconds} >= {bounds[0]} AND {seconds} <= {bounds[1]} THEN timestamp_seconds({seconds}) END"


def floor_to(value: Column, step: int) -> Column:
    """Round an integer down to a multiple of ``step``."""
    return value - F.pmod(value, step)


def truncate_timestamp(timestamp: Column, step: int) -> Column:
    """Truncate a timestamp to the start of its UTC-aligned window of ``step`` microseconds."""
    return F.timestamp_micros(floor_to(F.unix_micros(timestamp), step))


def millisecond_time(micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp truncated to milliseconds, or null outside years 1 to 9999."""
    return F.when(
        FULL_TIME_RANGE.holds_micros(micros),
        F.timestamp_micros(floor_to(micros, MILLISECOND)),
    )


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / (DAY // SECOND)))


def utc_month(timestamp: Column) -> Column:
    """Return the first day of a timestamp's UTC month, as a date."""
    return F.trunc(utc_date(timestamp), "month")


def local_month(timestamp: Column, zone: str) -> Column:
    """Return the first day of a timestamp's month in the given time zone, as a date."""
    return utc_month(F.from_utc_timestamp(timestamp, zone))


def format_utc_month(timestamp: Column) -> Column:
    """Format a timestamp's UTC month as ``YYYY-MM``."""
    return F.substring(utc_date(timestamp).cast("string"), 1, 7)


def format_utc(
    timestamp: Column, pattern: str = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"
) -> Column:
    """Format a timestamp in UTC. Uses ``to_json`` because, unlike ``date_format``, it accepts a time zone."""
    json_array = F.to_json(
        F.array(timestamp), {"timeZone": "UTC", "timestampFormat": pattern}
    )
    return F.get(F.split(json_array, '"'), 1)


def parse_iso_time(text: Column, zone: str = "UTC") -> Column:
    """Parse an ISO timestamp, returning null for other formats and invalid dates.

    The format is ``yyyy-MM-dd``, ``T`` or a space, ``HH:mm:ss``, up to six fractional digits and an
    optional ``Z`` or offset. If neither is present, the timestamp is interpreted in ``zone``.
    """
    # The default zone is always appended, but is excluded from the match if the text has its own offset.
    zone_suffix = rf" {re.escape(zone)}\z"
    pattern = f"^{ISO_DATETIME_PATTERN}(?:{ISO_OFFSET_PATTERN}(?={zone_suffix})|{zone_suffix})"
    matches = F.regexp_extract_all(F.concat(text, F.lit(f" {zone}")), F.lit(pattern), 0)
    return F.get(matches, 0).try_cast("timestamp")


def parse_time_text(
    text: Column, zone: str = "UTC", other_patterns: Sequence[str] = ()
) -> Column:
    """Parse like :func:`parse_iso_time`, falling back to ``MM/dd/yyyy hh:mm:ss AM`` and then ``other_patterns``."""

    def try_parse(pattern: str) -> Column:
        return F.try_to_timestamp(
            F.concat(text, F.lit(f" {zone}")), F.lit(f"{pattern} VV")
        )

    twelve_hour_timestamp = F.when(
        text.rlike(_TWELVE_HOUR_PATTERN), try_parse("MM/dd/yyyy hh:mm:ss a")
    )
    return F.coalesce(
        parse_iso_time(text, zone),
        twelve_hour_timestamp,
        *map(try_parse, other_patterns),
    )


def coerce_timestamp(
    value: Column, data_type: str, zone: str = "UTC", other_patterns: Sequence[str] = ()
) -> Column:
    """Convert a column of SQL type ``data_type`` to a timestamp. Integers are treated as epoch microseconds."""
    if data_type == "timestamp":
        return value
    if data_type in ("string", "timestamp_ntz"):
        return parse_time_text(value.cast("string"), zone, other_patterns)
    if data_type in ("bigint", "int"):
        return F.timestamp_micros(value)
    raise TypeError(f"A column of type {data_type} does not hold times.")
