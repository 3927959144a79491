"""Column expressions shared by the operators (all JVM-side, codegen friendly)."""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from ticklake.schema import CODE_PADDING, US_PER_HOUR, US_PER_MINUTE, US_PER_SECOND

EPS = 1e-10


def strip_code(col: Column | str) -> Column:
    """Issue code without the spaces, tabs, CR and LF padding at either end."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(CODE_PADDING))


def blank_to_null(col: Column | str) -> Column:
    """Blank or padding-only text as null (a delivered flag means the same either way)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.btrim(c, F.lit(CODE_PADDING)) == "", F.lit(None).cast("string")).otherwise(c)


def div(a: Column, b: Column) -> Column:
    """a / b, null where b is 0 or either side is null (no ANSI error)."""
    return F.try_divide(a, b)


def date_is_valid(col: Column) -> Column:
    """8 digits forming a calendar date ``yyyyMMdd`` (date parsing is strict: no 30 February)."""
    return col.rlike("^[0-9]{8}$") & F.try_to_date(col, "yyyyMMdd").isNotNull()


def time_part(col: Column, start: int, length: int) -> Column:
    return F.substring(col, start, length).cast("long")


def time_is_valid(col: Column) -> Column:
    """Exactly 12 digits ``hhmmssffffff`` with hour < 24, minute < 60, second < 60."""
    return col.rlike("^([01][0-9]|2[0-3])[0-5][0-9][0-5][0-9][0-9]{6}$")


def time_us(col: Column) -> Column:
    """Microseconds since midnight of a valid ``hhmmssffffff`` text, in long arithmetic."""
    return (
        time_part(col, 1, 2) * F.lit(US_PER_HOUR)
        + time_part(col, 3, 2) * F.lit(US_PER_MINUTE)
        + time_part(col, 5, 2) * F.lit(US_PER_SECOND)
        + time_part(col, 7, 6)
    )


def rows_frame(w: int, key: str | list = "symbol", order: str = "bar_idx") -> WindowSpec:
    """The bar and its ``w - 1`` predecessors."""
    keys = [key] if isinstance(key, str) else list(key)
    return Window.partitionBy(*keys).orderBy(order).rowsBetween(-(w - 1), 0)


def gated(agg, x: Column, frame: WindowSpec, w: int) -> Column:
    """Rolling aggregate that is null until the frame holds ``w`` non-null values."""
    return F.when(F.count(x).over(frame) == w, agg(x).over(frame))
