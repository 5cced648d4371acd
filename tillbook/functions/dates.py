"""Strict parsing of the date and time texts found in sheets and punch files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.text import col_or_name, strip_ws

US_DATE_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
ISO_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
HHMM_SHAPE = r"^([01][0-9]|2[0-3]):[0-5][0-9]$"


def us_date(c) -> Column:
    """``m/d/yyyy`` (1 or 2 digit month and day, trimmed) as a DATE; NULL if not a real date."""
    t = strip_ws(col_or_name(c))
    return F.when(t.rlike(US_DATE_SHAPE), F.try_to_date(t, "M/d/yyyy"))


def iso_date(c) -> Column:
    """Trimmed ``yyyy-mm-dd`` as a DATE; NULL when not a real calendar date."""
    t = strip_ws(col_or_name(c))
    return F.when(t.rlike(ISO_DATE_SHAPE), F.try_to_date(t, "yyyy-MM-dd"))


def hhmm(c) -> Column:
    """Trimmed ``HH:mm`` time of day (00:00-23:59) as text; NULL otherwise."""
    t = strip_ws(col_or_name(c))
    return F.when(t.rlike(HHMM_SHAPE), t)


def minute_of_day(c) -> Column:
    """Minutes since midnight of a valid ``HH:mm`` text (NULL stays NULL)."""
    c = col_or_name(c)
    return (F.substring(c, 1, 2).cast("int") * 60 + F.substring(c, 4, 2).cast("int"))


def month_start(c) -> Column:
    return F.trunc(col_or_name(c), "month")


def week_start(c) -> Column:
    """The Monday on or before the date."""
    return F.date_trunc("week", col_or_name(c)).cast("date")


def completed_years(birth, on) -> Column:
    """Whole years from ``birth`` to ``on``; a birthday on ``on`` counts as reached.

    A 29 February birthday is reached on 1 March in non-leap years, which is
    what comparing (month, day) pairs gives.
    """
    birth, on = col_or_name(birth), col_or_name(on)
    before_birthday = ((F.month(on) < F.month(birth))
                       | ((F.month(on) == F.month(birth)) & (F.dayofmonth(on) < F.dayofmonth(birth))))
    return F.year(on) - F.year(birth) - F.when(before_birthday, 1).otherwise(0)
