"""Date parsing and calendar attributes as built-in Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Year-month-day text: a four-digit year, then a one- or two-digit month and day.
DATE_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date_text(c) -> Column:
    """Trimmed ``yyyy-M-d`` text to a DATE; NULL when the text is malformed or
    names no real day (``2018-02-30``). Never raises, even in ANSI mode."""
    text = F.trim(_col(c))
    return F.when(text.rlike(DATE_TEXT_PATTERN), text.try_cast("date"))


def weekday(c) -> Column:
    """Day of week with Monday 0 through Sunday 6."""
    return F.weekday(_col(c))


def month_start(c) -> Column:
    """First day of the date's calendar month."""
    return F.trunc(_col(c), "month")


def quarter_end_flag(c) -> Column:
    """1 on 31 March, 30 June, 30 September and 31 December, else 0."""
    d = _col(c)
    return ((d == F.last_day(d)) & (F.month(d) % 3 == 0)).cast("int")


def weekend_flag(c) -> Column:
    """1 on Saturday and Sunday, else 0."""
    return (weekday(c) >= 5).cast("int")


def calendar_parts(c) -> dict[str, Column]:
    """Year, month, day, quarter, quarter-end and weekend columns of a date."""
    d = _col(c)
    return {
        "year": F.year(d),
        "month": F.month(d),
        "day": F.dayofmonth(d),
        "quarter": F.quarter(d),
        "quarter_end": quarter_end_flag(d),
        "is_weekend": weekend_flag(d),
    }


def expanded_date_parts(c) -> dict[str, Column]:
    """Thirteen calendar attributes of a date, for tree models.

    ``week`` is the ISO-8601 week; ``dayofweek`` runs Monday 0 to Sunday 6;
    ``elapsed`` counts seconds from the epoch to the date's midnight, UTC.
    """
    d = _col(c)
    month_begin = F.trunc(d, "month")
    quarter_begin = F.trunc(d, "quarter")
    year_begin = F.trunc(d, "year")
    return {
        "year": F.year(d),
        "month": F.month(d),
        "week": F.weekofyear(d),
        "day": F.dayofmonth(d),
        "dayofweek": weekday(d),
        "dayofyear": F.dayofyear(d),
        "is_month_end": d == F.last_day(d),
        "is_month_start": d == month_begin,
        "is_quarter_end": d == F.date_sub(F.add_months(quarter_begin, 3), 1),
        "is_quarter_start": d == quarter_begin,
        "is_year_end": (F.month(d) == 12) & (F.dayofmonth(d) == 31),
        "is_year_start": d == year_begin,
        "elapsed": F.unix_date(d).cast("long") * F.lit(86400).cast("long"),
    }


def utc_date(instant) -> Column:
    """The UTC calendar date of a timestamp column, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / 86400).cast("int"))
