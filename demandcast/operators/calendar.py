"""Holiday calendars and calendar features.

The holiday table lists dates with a region code, or a null region for a
national holiday. Region codes are compared trimmed and upper-cased.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.functions.dates import calendar_parts, expanded_date_parts, weekday

# Region codes whose holidays count as regional holidays (TN is listed twice;
# repeats are harmless).
REGION_CODES = ["AS", "CG", "KA", "GJ", "BR", "RJ", "OD", "TN", "AP", "WB", "KL",
                "HR", "MH", "MP", "UP", "UK", "TN"]

HOLIDAY_DATE = "holiday_date"


def national_dates(holidays: DataFrame) -> DataFrame:
    """Distinct dates of holidays with a null region."""
    return holidays.where(F.col("region").isNull()).select(HOLIDAY_DATE).distinct()


def union_calendars(holidays: DataFrame, regions=REGION_CODES) -> DataFrame:
    """Distinct holiday dates of any of the listed regions."""
    codes = sorted({r.strip().upper() for r in regions})
    return (holidays.where(F.upper(F.trim("region")).isin(codes))
            .select(HOLIDAY_DATE).distinct())


def regional_only_dates(holidays: DataFrame, regions=REGION_CODES) -> DataFrame:
    """Regional holiday dates that are not national holidays."""
    return union_calendars(holidays, regions).join(national_dates(holidays),
                                                   HOLIDAY_DATE, "left_anti")


def _flag(df: DataFrame, dates: DataFrame, date: str, name: str) -> DataFrame:
    marked = dates.select(F.col(HOLIDAY_DATE).alias(date), F.lit(1).alias(name))
    return (df.join(marked, date, "left")
            .withColumn(name, F.coalesce(F.col(name), F.lit(0))))


def flag_holidays(daily: DataFrame, holidays: DataFrame, regions=REGION_CODES,
                  date: str = "application_date") -> DataFrame:
    """Add ``is_national_holiday`` and ``is_regional_holiday`` (0/1).

    Both lookups join against distinct dates, so repeated calendar rows never
    repeat output rows; the regional flag excludes national dates, so the two
    flags are never both 1. The row's own state plays no part.
    """
    out = _flag(daily, national_dates(holidays), date, "is_national_holiday")
    out = _flag(out, regional_only_dates(holidays, regions), date, "is_regional_holiday")
    return out.select(*daily.columns, "is_national_holiday", "is_regional_holiday")


def add_calendar_parts(df: DataFrame, date: str = "application_date") -> DataFrame:
    """Add year, month, day, quarter, quarter_end and is_weekend."""
    return df.withColumns(calendar_parts(date))


def expand_date(df: DataFrame, date: str = "application_date") -> DataFrame:
    """Add the thirteen calendar attributes of ``expanded_date_parts``."""
    return df.withColumns(expanded_date_parts(date))


# The state whose holidays a region code stands for.
REGION_STATES = {
    "AP": "ANDHRA PRADESH", "AS": "ASSAM", "BR": "BIHAR", "CG": "CHHATTISGARH", "DL": "DELHI", "GJ": "GUJARAT",
    "HR": "HARYANA", "JH": "JHARKHAND", "KA": "KARNATAKA", "KL": "KERALA", "MH": "MAHARASHTRA", "MP": "MADHYA PRADESH",
    "OD": "ORISSA", "PB": "PUNJAB", "RJ": "RAJASTHAN", "TG": "TELANGANA", "TN": "TAMIL NADU", "TR": "TRIPURA",
    "UK": "UTTARAKHAND", "UP": "UTTAR PRADESH", "WB": "WEST BENGAL",
}


def holiday_lift(clean: DataFrame, holidays: DataFrame, region_states=REGION_STATES) -> DataFrame:
    """How the cases of each segment and state on its own regional holidays compare with
    those on its ordinary days of the same weekdays.

    National holidays are neither. A holiday on a weekday without ordinary days has no
    expected count and is left out. ``lift`` is NULL where nothing is expected.
    """
    states = F.create_map(*[F.lit(x) for pair in region_states.items() for x in pair])
    regional = (holidays.select(F.col(HOLIDAY_DATE).alias("application_date"),
                                F.try_element_at(states, F.upper(F.trim("region"))).alias("state"))
                .where("state IS NOT NULL").distinct().withColumn("_regional", F.lit(True)))
    national = national_dates(holidays).select(F.col(HOLIDAY_DATE).alias("application_date"))
    totals = (clean.groupBy("segment", "state", "application_date").agg(F.sum("case_count").alias("_cases"))
              .withColumn("_weekday", weekday("application_date")))
    days = totals.join(national, "application_date", "left_anti").join(regional, ["application_date", "state"], "left")
    ordinary = F.avg(F.when(F.col("_regional").isNull(), F.col("_cases")))
    # All days of a weekday together: their holidays expect what its ordinary days had.
    by_weekday = days.groupBy("segment", "state", "_weekday").agg(
        ordinary.alias("_expected"), F.count("_regional").alias("_days"), F.sum(F.when(F.col("_regional"), F.col("_cases"))).alias("_actual"))
    met = F.col("_expected").isNotNull() & (F.col("_days") > 0)
    sums = by_weekday.groupBy("segment", "state").agg(
        F.coalesce(F.sum(F.when(met, F.col("_days"))), F.lit(0)).alias("regional_days"),
        F.coalesce(F.sum(F.when(met, F.col("_actual"))), F.lit(0)).alias("actual_cases"),
        F.coalesce(F.sum(F.when(met, F.col("_days") * F.col("_expected"))), F.lit(0.0)).alias("expected_cases"))
    # A state whose days are all national holidays still has its row.
    return (totals.select("segment", "state").distinct().join(sums, ["segment", "state"], "left")
            .fillna(0, ["regional_days", "actual_cases", "expected_cases"])
            .withColumn("lift", F.try_divide("actual_cases", F.when(F.col("expected_cases") != 0, F.col("expected_cases")))))
