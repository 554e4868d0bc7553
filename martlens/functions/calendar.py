"""Calendar attributes of a date column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .exprs import date_key, day_name, month_name


def iso_day_of_week(d: Column) -> Column:
    """Monday 1 .. Sunday 7."""
    return (F.weekday(d) + 1).cast("int")


def week_of_year(d: Column) -> Column:
    """0..53; week 1 starts on the year's first Monday, days before it are week 0."""
    return F.floor((F.dayofyear(d) + 7 - iso_day_of_week(d)) / 7).cast("int")


def calendar_columns(d: Column, fiscal_start_month: int = 4) -> list[Column]:
    """The calendar dimension's attributes of date ``d``, in table order.

    The fiscal year starts in ``fiscal_start_month`` and takes the calendar
    year it starts in.
    """
    shifted = F.add_months(d, -(fiscal_start_month - 1))
    return [
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        month_name(d).alias("month_name"),
        F.dayofmonth(d).alias("day_of_month"),
        iso_day_of_week(d).alias("day_of_week"),
        day_name(d).alias("day_name"),
        week_of_year(d).alias("week_of_year"),
        (iso_day_of_week(d) >= 6).alias("is_weekend"),
        F.year(shifted).alias("fiscal_year"),
        F.quarter(shifted).alias("fiscal_quarter"),
    ]
