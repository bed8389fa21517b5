"""Aggregate helpers shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OVERFLOW_MESSAGE = "64-bit overflow while summing {}"

# Each 64-bit value is split into three parts of 21 bits (the top part signed)
# that are summed separately as longs; a part sum cannot overflow below about
# 4 * 10**12 rows per group.  The parts are recombined once per group.
_LIMB_BITS = 21
_LIMB_MASK = (1 << _LIMB_BITS) - 1
_LONG_MIN = -(1 << 63)
_LONG_MAX = (1 << 63) - 1


def checked_sum(col: str | Column, name: str | None = None) -> Column:
    """Exact 64-bit sum: fails when the total leaves 64 bits, whatever the ANSI
    setting and whatever the order of the partial sums; NULL for no values.

    All three part sums combine map-side like a plain sum.
    """
    c = F.col(col) if isinstance(col, str) else col
    label = name or (col if isinstance(col, str) else "values")
    low = F.sum(c.bitwiseAND(F.lit(_LIMB_MASK)))
    middle = F.sum(F.shiftright(c, _LIMB_BITS).bitwiseAND(F.lit(_LIMB_MASK)))
    high = F.sum(F.shiftright(c, 2 * _LIMB_BITS))
    wide = "decimal(38,0)"
    total = (
        high.cast(wide) * F.lit(1 << (2 * _LIMB_BITS)).cast(wide)
        + middle.cast(wide) * F.lit(1 << _LIMB_BITS).cast(wide)
        + low.cast(wide)
    )
    in_range = total.between(F.lit(_LONG_MIN).cast(wide), F.lit(_LONG_MAX).cast(wide))
    return (
        F.when(total.isNull(), F.lit(None).cast("bigint"))
        .when(in_range, total.cast("bigint"))
        .otherwise(F.raise_error(F.lit(OVERFLOW_MESSAGE.format(label))).cast("bigint"))
    )


def count_where(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))
