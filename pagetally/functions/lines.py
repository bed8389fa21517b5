"""Column functions that take a page-count line apart.

A line is ``<site code> <page title> <request count> <content size>``, split at
every single space.  The rules follow the dump format exactly:

* empty pieces count (a leading or doubled space makes one), but trailing
  empty pieces are dropped, so trailing spaces never add a field;
* the site code is lower-cased and split at dots, again dropping trailing empty
  pieces; its first piece is the language and its second the extension;
* both numbers are an optional sign and ASCII digits that fit 64 bits.

Everything here is a built-in Spark expression, so parsing stays inside
whole-stage code generation and never enters a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign and one or more ASCII digits, anchored at both ends of the text.
DECIMAL_PATTERN = r"\A[+-]?[0-9]+\z"

# Reject reasons, in the order the checks are applied; the first failure wins.
REJECT_REASONS: tuple[str, ...] = (
    "too_few_fields",
    "bad_site_code",
    "unknown_project",
    "bad_request_count",
    "bad_content_size",
)

# Prefix of the error message for a line that cannot be parsed.
PARSE_ERROR_PREFIX = "Can't parse data: "


def clean_landed_value(value: Column) -> Column:
    """A landed line as the file held it: NULL becomes '' and one trailing CR goes."""
    text = F.coalesce(value, F.lit(""))
    return F.when(text.endswith("\r"), text.substr(F.lit(1), F.length(text) - 1)).otherwise(text)


def split_fields(value: Column) -> Column:
    """The space-separated pieces of a line, without trailing empty pieces."""
    return F.split(F.rtrim(value), " ", -1)


def site_code(value: Column) -> Column:
    """Raw site code: the text before the first space, or the whole line."""
    return F.substring_index(value, " ", 1)


def site_parts(code: Column) -> Column:
    """Dot-separated pieces of a lower-cased site code, without trailing empty pieces."""
    return F.split(F.rtrim(code, F.lit(".")), "[.]", -1)


def is_dots_only(code: Column) -> Column:
    """True for a non-empty site code made only of dots, which names no language."""
    return (code != F.lit("")) & (F.rtrim(code, F.lit(".")) == F.lit(""))


def language_of(parts: Column) -> Column:
    return F.get(parts, 0)


def extension_from(parts: Column) -> Column:
    """Second dot piece, or the empty extension when there is none."""
    return F.coalesce(F.get(parts, 1), F.lit(""))


def to_count(text: Column) -> Column:
    """Strict signed 64-bit decimal: NULL unless the whole text is sign and digits."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("bigint"))


def parse_error_message(value: Column) -> Column:
    return F.concat(F.lit(PARSE_ERROR_PREFIX), value)
