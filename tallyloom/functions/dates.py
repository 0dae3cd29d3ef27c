"""Strict date parsing, calendar features and period labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTHLY, QUARTERLY, YEARLY, OVERALL = PERIOD_LEVELS = (
    "Monthly",
    "Quarterly",
    "Yearly",
    "Overall",
)


def day_month_year(text: Column) -> Column:
    """Parse a day-first date such as ``7/3/2022`` or ``07/03/2022``, ignoring surrounding spaces; null if invalid."""
    trimmed = F.trim(text)
    day = F.substring_index(trimmed, "/", 1)
    month = F.substring_index(F.substring_index(trimmed, "/", 2), "/", -1)
    year = F.substring_index(trimmed, "/", -1)
    is_well_formed = trimmed.rlike(r"\A[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z")
    return F.when(is_well_formed, F.concat_ws("-", year, month, day).try_cast("date"))


def iso_day(text: Column) -> Column:
    """Parse an ISO date such as ``2022-03-07``, allowing no surrounding characters; null if invalid."""
    return F.when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def period_label(date: Column, level: str) -> Column:
    """Return a date's period label: ``2022-7``, ``2022-Q3``, ``2022``, or ``Overall`` (even for a null date)."""
    year = F.year(date).cast("string")
    if level == MONTHLY:
        return F.concat(year, F.lit("-"), F.month(date))
    if level == QUARTERLY:
        return F.concat(year, F.lit("-Q"), F.quarter(date))
    if level == YEARLY:
        return year
    if level == OVERALL:
        return F.lit(OVERALL)
    raise ValueError(f"Unknown period level {level!r}; choose from {PERIOD_LEVELS}")


def calendar_parts(date: Column) -> dict[str, Column]:
    """Return a date's calendar features, keyed by name. Weeks are ISO weeks and Monday is weekday 0."""
    return {
        "year_no": F.year(date),
        "quarter_no": F.quarter(date),
        "month_no": F.month(date),
        "iso_week": F.weekofyear(date),
        "weekday_no": F.weekday(date),
        "quarter_label": period_label(date, QUARTERLY),
        "month_label": period_label(date, MONTHLY),
    }
