"""Rounding, wait bands, congestion levels and cell text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Board bands: below 20 minutes is low, below 45 medium, the rest high.
WAIT_BAND_LIMITS = (20, 45)
WAIT_BAND_NAMES = ("low", "medium", "high")

#: Timetable congestion levels 1-5: below 55, 100, 150, 200 minutes, then the rest.
CONGESTION_LIMITS = (55, 100, 150, 200)

#: Cell text for an empty timetable cell (U+2212 MINUS SIGN).
EMPTY_CELL = "−"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(x, digits: int = 0) -> Column:
    """Round to ``digits`` decimals, halves to even (12.5 -> 12, 12.25 -> 12.2)."""
    return F.bround(_col(x), digits).cast("double")


def wait_band(minutes, limits=WAIT_BAND_LIMITS, names=WAIT_BAND_NAMES) -> Column:
    """Board band of a wait; NULL stays NULL."""
    m = _col(minutes)
    low, mid = limits
    return (F.when(m.isNull(), F.lit(None).cast("string"))
            .when(m < low, F.lit(names[0]))
            .when(m < mid, F.lit(names[1]))
            .otherwise(F.lit(names[2])))


def congestion_level(value, limits=CONGESTION_LIMITS) -> Column:
    """Congestion level 1-5 of a (rounded) mean wait; NULL for NULL."""
    v = _col(value)
    expr = F.when(v.isNull(), F.lit(None).cast("int"))
    for level, limit in enumerate(limits, start=1):
        expr = expr.when(v < limit, F.lit(level))
    return expr.otherwise(F.lit(len(limits) + 1))


def cell_text(value, placeholder: str = EMPTY_CELL, suffix: str = "") -> Column:
    """Integer text of a value with an optional unit suffix, or the placeholder for NULL."""
    v = _col(value)
    return F.coalesce(F.concat(v.cast("bigint").cast("string"), F.lit(suffix)), F.lit(placeholder))
