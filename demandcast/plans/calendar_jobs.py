"""Calendar, holiday and weather features of the daily series, and the
modelling feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.functions.dates import weekday
from demandcast.functions.numeric import safe_ratio
from demandcast.operators import calendar as cal
from demandcast.operators import weather
from demandcast.plans.history_jobs import clean_history, daily_series
from demandcast.session import table_path
from demandcast.sources.tables import read_table, write_table

FEATURE_COLUMNS = ["is_national_holiday", "is_regional_holiday", "year", "month", "day",
                   "quarter", "quarter_end", "is_weekend", "temperatures", "precipitation"]


def union_calendars(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct holiday dates over the listed region codes."""
    return cal.union_calendars(read_table(spark, source_dir, "holidays"))


def regional_only_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Regional holiday dates that are not national holidays."""
    return cal.regional_only_dates(read_table(spark, source_dir, "holidays"))


def flag_holidays(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily series with national and regional-only holiday flags."""
    return cal.flag_holidays(daily_series(spark, source_dir), read_table(spark, source_dir, "holidays"))


def calendar_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily series with year, month, day, quarter and flag columns."""
    return cal.add_calendar_parts(daily_series(spark, source_dir))


def expand_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily series with thirteen calendar attributes."""
    return cal.expand_date(daily_series(spark, source_dir))


def simulate_weather(spark: SparkSession, source_dir: str, seed: int = 0) -> DataFrame:
    """Seeded daily weather within monthly bounds for each series date."""
    return weather.simulate_weather(daily_series(spark, source_dir),
                                    read_table(spark, source_dir, "weather_ranges"), seed)


def attach_covariates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily series with observed daily weather means."""
    return weather.attach_covariates(daily_series(spark, source_dir),
                                     read_table(spark, source_dir, "weather_daily"))


def minmax_scale(spark: SparkSession, source_dir: str) -> DataFrame:
    """Observed daily weather rescaled onto [-1, 1] per column."""
    return weather.minmax_scale(read_table(spark, source_dir, "weather_daily"),
                                list(weather.WEATHER_NAMES))


def feature_rows(dated: DataFrame, holidays: DataFrame, ranges: DataFrame,
                 seed: int = 0) -> DataFrame:
    """Unscaled features of any (application_date, segment, ...) rows: holiday
    flags, calendar parts and simulated weather. History and horizon rows go
    through this same function."""
    flagged = cal.add_calendar_parts(cal.flag_holidays(dated, holidays))
    draws = weather.simulate_weather(dated, ranges, seed)
    return flagged.join(draws, "application_date", "left")


def feature_table(daily: DataFrame, holidays: DataFrame, ranges: DataFrame,
                  seed: int = 0) -> DataFrame:
    """The modelling table: daily totals (the label) with features, weather
    scaled per segment onto [-1, 1]."""
    raw = feature_rows(daily, holidays, ranges, seed)
    scaled = weather.minmax_scale(raw, list(weather.WEATHER_NAMES), by=["segment"])
    return scaled.select("application_date", "segment", "case_count", *FEATURE_COLUMNS)


def features(spark: SparkSession, source_dir: str) -> DataFrame:
    """The feature table of ``source_dir``, not written."""
    return feature_table(daily_series(spark, source_dir), read_table(spark, source_dir, "holidays"),
                         read_table(spark, source_dir, "weather_ranges"))


def build_feature_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and write the modelling feature table for both segments."""
    return write_table(features(spark, source_dir), table_path(spark, "feature_table", source_dir))


def holiday_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean daily totals on national, regional-only and other days, with the
    ratio to the segment's ordinary days."""
    flagged = flag_holidays(spark, source_dir)
    day_type = (F.when(F.col("is_national_holiday") == 1, F.lit("national"))
                .when(F.col("is_regional_holiday") == 1, F.lit("regional"))
                .otherwise(F.lit("other")))
    means = (flagged.groupBy("segment", day_type.alias("day_type"))
             .agg(F.count(F.lit(1)).alias("days"), F.avg("case_count").alias("mean_cases")))
    other = means.where(F.col("day_type") == "other").select(
        "segment", F.col("mean_cases").alias("_other"))
    return (means.join(F.broadcast(other), "segment", "left")
            .select("segment", "day_type", "days", "mean_cases",
                    safe_ratio("mean_cases", "_other").alias("share_of_other")))


def holiday_lift_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cases on each state's own regional holidays against its ordinary days."""
    return cal.holiday_lift(clean_history(spark, source_dir), read_table(spark, source_dir, "holidays"))


def weekday_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean daily total per segment and weekday, and its ratio to the
    segment's overall daily mean."""
    daily = daily_series(spark, source_dir)
    per_day = (daily.groupBy("segment", weekday("application_date").alias("weekday"))
               .agg(F.count(F.lit(1)).alias("days"), F.avg("case_count").alias("mean_cases")))
    overall = daily.groupBy("segment").agg(F.avg("case_count").alias("_mean"))
    return (per_day.join(F.broadcast(overall), "segment")
            .select("segment", "weekday", "days", "mean_cases",
                    safe_ratio("mean_cases", "_mean").alias("share")))


#: The jobs this module offers, by name.
JOBS = [
    "union_calendars",
    "regional_only_dates",
    "flag_holidays",
    "calendar_parts",
    "expand_date",
    "simulate_weather",
    "attach_covariates",
    "minmax_scale",
    "build_feature_table",
    "holiday_effect",
    "holiday_lift_by_state",
    "weekday_profile",
]
