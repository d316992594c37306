"""Period labels of event times as the sales reports print them, and time arithmetic for purges.

All labels are NULL when the time is NULL. Every function takes a timestamp or date column and stays a
built-in expression, so it compiles into whole-stage code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_label(t: Column) -> Column:
    """'yyyy-MM-dd', e.g. '2019-12-30'."""
    return F.date_format(t, "yyyy-MM-dd")


def dotted_day_label(t: Column) -> Column:
    """'dd.MM.yyyy', e.g. '30.12.2019'."""
    return F.date_format(t, "dd.MM.yyyy")


def month_label(t: Column) -> Column:
    """'yyyy-MM', e.g. '2019-12'."""
    return F.date_format(t, "yyyy-MM")


def year_label(t: Column) -> Column:
    """Calendar year 'yyyy'."""
    return F.date_format(t, "yyyy")


def quarter_label(t: Column) -> Column:
    """'yyyy-Q', e.g. '2019-4'."""
    return F.concat(F.year(t).cast("string"), F.lit("-"), F.quarter(t).cast("string"))


def iso_week_label(t: Column) -> Column:
    """Two-digit ISO week '01'..'53'; weeks start on Monday and week 1 holds the year's first Thursday."""
    return F.lpad(F.weekofyear(t).cast("string"), 2, "0")


def iso_year_label(t: Column) -> Column:
    """The ISO week-based year, so 2019-12-30 belongs to 2020."""
    return F.extract(F.lit("YEAROFWEEK"), t).cast("string")


def month_name_label(t: Column) -> Column:
    """English month name in upper case, right-padded with blanks to 9 characters ('MAY      ')."""
    return F.rpad(F.upper(F.date_format(t, "MMMM")), 9, " ")


def midpoint(first: Column, last: Column) -> Column:
    """first + (last - first) / 2 to the second; a half second rounds up."""
    span = F.timestamp_diff("SECOND", first, last)
    return F.timestamp_add("SECOND", F.floor((span + 1) / 2).cast("long"), first)


def day_from_text(s: Column) -> Column:
    """The date at the start of a 'yyyy-MM-dd...' text (as stored in CSV lakes); NULL if it does not parse."""
    return F.try_to_date(F.substring(s, 1, 10), "yyyy-MM-dd")


def day_from_dotted(s: Column) -> Column:
    """The date of a 'dd.MM.yyyy' text; NULL if it does not parse."""
    return F.try_to_date(s, "dd.MM.yyyy")
