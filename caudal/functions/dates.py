"""Calendar expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_label(date: Column) -> Column:
    """'yyyy-MM' label of a date."""
    return F.date_format(date, "yyyy-MM")


def week_start(date: Column) -> Column:
    """Monday on or before the date (weeks cross month and year ends)."""
    return F.trunc(date, "week")


def iso_weekday(date: Column) -> Column:
    """1 for Monday to 7 for Sunday."""
    return (F.weekday(date) + 1).cast("int")


def is_business_day(date: Column) -> Column:
    """Monday to Friday; there is no holiday calendar."""
    return F.weekday(date) < 5


def day_number(date: Column) -> Column:
    """Days since 1970-01-01, for range frames over calendar days."""
    return F.unix_date(date)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(ts, F.current_timezone()))


def parse_iso_date(text: Column) -> Column:
    """Parse 'yyyy-MM-dd'; an unparseable value fails the job, whatever the session's ANSI setting."""
    bad = F.raise_error(F.concat(F.lit("Not a date (yyyy-MM-dd): "), text)).cast("date")
    return F.when(text.isNotNull(), F.coalesce(F.try_to_date(text, "yyyy-MM-dd"), bad))


def try_parse_iso_date(text: Column) -> Column:
    """Parse a strict 'yyyy-MM-dd' value, null when it is not a valid date."""
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}\z"), F.try_to_date(text, "yyyy-MM-dd"))
