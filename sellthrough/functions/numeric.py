"""Guarded arithmetic."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from sellthrough.schema import SUM_TYPE


def change(current: Column, base: Column) -> Column:
    """Relative change ``(current - base) / base`` as a double, 0 when the base is 0 or null."""
    cur, b = current.cast("double"), base.cast("double")
    return F.coalesce(F.try_divide(cur - b, b), F.lit(0.0))


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, 0 when the denominator is 0 or null."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def dsum(col: str | Column) -> Column:
    """Decimal sum that is 0, not null, over no rows."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.sum(c), F.lit(0)).cast(SUM_TYPE)


def zero_if_null(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.lit(0)).cast(SUM_TYPE)


def to_measure(text: Column) -> Column:
    """Text as DECIMAL(18,4); anything non-numeric ('1,234', '--', 'n/a', '') becomes 0."""
    return F.coalesce(text.try_cast("decimal(18,4)"), F.lit(0).cast("decimal(18,4)"))
