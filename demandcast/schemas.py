"""Declared schemas of the input tables. Inputs are never schema-inferred."""

from pyspark.sql.types import (
    DateType, DoubleType, IntegerType, LongType, StringType,
    StructField, StructType, TimestampType,
)


def _schema(*fields):
    return StructType([StructField(n, t, True) for n, t in fields])


APPLICATIONS = _schema(
    ("application_date", StringType()), ("segment", IntegerType()),
    ("branch_id", LongType()), ("state", StringType()), ("zone", StringType()),
    ("case_count", LongType()), ("received_at", TimestampType()))

CLEAN_HISTORY = _schema(
    ("application_date", DateType()), ("segment", IntegerType()),
    ("branch_id", LongType()), ("state", StringType()), ("zone", StringType()),
    ("case_count", LongType()), ("received_at", TimestampType()))

DAILY_SERIES = _schema(
    ("application_date", DateType()), ("segment", IntegerType()),
    ("case_count", LongType()))

BRANCHES = _schema(
    ("branch_id", LongType()), ("state", StringType()),
    ("opened_on", DateType()), ("closed_on", DateType()))

TEAMS = _schema(
    ("team_id", LongType()), ("team_name", StringType()),
    ("country", StringType()), ("registered_at", TimestampType()))

SUBMISSIONS = _schema(
    ("submission_id", LongType()), ("team_id", LongType()),
    ("submitted_at", TimestampType()), ("file_name", StringType()))

FORECAST_ROWS = _schema(
    ("submission_id", LongType()), ("id", IntegerType()),
    ("application_date", StringType()), ("segment", IntegerType()),
    ("case_count", DoubleType()))

HORIZON = _schema(
    ("id", IntegerType()), ("application_date", DateType()), ("segment", IntegerType()))

HORIZON_BOUNDS = _schema(
    ("segment", IntegerType()), ("start_date", DateType()), ("end_date", DateType()))

ACTUALS = _schema(
    ("application_date", DateType()), ("segment", IntegerType()),
    ("case_count", LongType()))

HOLIDAYS = _schema(
    ("holiday_date", DateType()), ("region", StringType()),
    ("holiday_name", StringType()))

WEATHER_RANGES = _schema(
    ("name", StringType()), ("year", IntegerType()), ("month", IntegerType()),
    ("low", DoubleType()), ("high", DoubleType()))

WEATHER_DAILY = _schema(
    ("application_date", DateType()), ("temperatures", DoubleType()),
    ("precipitation", DoubleType()))

STATE_PRODUCT = _schema(
    ("state_name", StringType()),
    *[(f"fy_{y}_{(y + 1) % 100:02d}", StringType()) for y in range(2011, 2021)])

LITERACY = _schema(
    ("state_name", StringType()),
    *[(f"rate_{y}", StringType()) for y in range(1951, 2012, 10)],
    ("extra_1", StringType()), ("extra_2", StringType()), ("extra_3", StringType()))

FORECAST = _schema(
    ("id", IntegerType()), ("application_date", DateType()),
    ("segment", IntegerType()), ("case_count", LongType()))

INPUT_SCHEMAS = {
    "applications": APPLICATIONS,
    "branches": BRANCHES,
    "teams": TEAMS,
    "submissions": SUBMISSIONS,
    "forecast_rows": FORECAST_ROWS,
    "horizon": HORIZON,
    "horizon_bounds": HORIZON_BOUNDS,
    "actuals": ACTUALS,
    "holidays": HOLIDAYS,
    "weather_ranges": WEATHER_RANGES,
    "weather_daily": WEATHER_DAILY,
    "state_product": STATE_PRODUCT,
    "literacy": LITERACY,
}

