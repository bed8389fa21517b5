"""Column functions over dump file paths.

Hourly dumps are named ``pagecounts-YYYYMMDD-HHMMSS`` plus a codec suffix; the
name is the only place the covered hour appears.  Hidden entries (base name
starting with ``_`` or ``.``) are skipped by file readers, so every job skips
them too.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Dump base names start with this pattern; groups are year, month, day, hour.
DUMP_NAME_PATTERN = r"^pagecounts-([0-9]{4})([0-9]{2})([0-9]{2})-([0-9]{2})[0-9]{4}"


def base_name(path: Column) -> Column:
    """Text after the last '/' of a path."""
    return F.substring_index(path, "/", -1)


def is_visible(path: Column) -> Column:
    """False for hidden entries, whose base name starts with '_' or '.'."""
    name = base_name(path)
    return ~(name.startswith("_") | name.startswith("."))


def hour_of_path(path: Column) -> Column:
    """UTC hour named by a dump file's base name, NULL for other names.

    One pattern check, then fixed positions: ``pagecounts-`` is 11 characters,
    so the date starts at 12 and the hour at 21.
    """
    name = base_name(path)

    def part(start: int, length: int) -> Column:
        return name.substr(start, length).try_cast("int")

    return F.when(
        name.rlike(DUMP_NAME_PATTERN),
        F.try_make_timestamp(
            part(12, 4), part(16, 2), part(18, 2), part(21, 2), F.lit(0), F.lit(0), F.lit("UTC")
        ),
    )


def hour_floor(ts: Column) -> Column:
    """A timestamp truncated to its UTC hour, independent of the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def codec_of(path: Column) -> Column:
    """Compression codec picked by the last suffix only: gzip, bzip2 or none."""
    name = base_name(path)
    return (
        F.when(name.endswith(".gz"), F.lit("gzip"))
        .when(name.endswith(".bz2"), F.lit("bzip2"))
        .otherwise(F.lit("none"))
    )


def utc_instant(year: int, month: int, day: int, hour: int = 0) -> Column:
    """A fixed UTC instant as a timestamp literal, independent of the session time zone."""
    return F.make_timestamp(
        F.lit(year), F.lit(month), F.lit(day), F.lit(hour), F.lit(0), F.lit(0), F.lit("UTC")
    )


def one_hour() -> Column:
    """A one-hour day-time interval."""
    return F.make_dt_interval(F.lit(0), F.lit(1))
