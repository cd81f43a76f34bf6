"""Calendar expressions: integer date keys and the attributes of the date dimension."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(c: str | Column) -> Column:
    """Date as the integer yyyyMMdd; NULL stays NULL."""
    d = _col(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def month_key(c: str | Column) -> Column:
    """Date as the integer yyyyMM; NULL stays NULL."""
    d = _col(c)
    return (F.year(d) * 100 + F.month(d)).cast("int")


def calendar_columns(c: str | Column) -> list[Column]:
    """The nine date-dimension columns of a date, with full English names."""
    d = _col(c)
    return [
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        F.dayofmonth(d).cast("int").alias("day_number"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.month(d).cast("int").alias("month_number"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.quarter(d).cast("int").alias("quarter_number"),
        F.year(d).cast("int").alias("year_number"),
        (F.weekday(d) >= 5).alias("is_weekend"),
    ]
