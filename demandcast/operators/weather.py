"""Weather covariates: seeded draws within monthly bounds, observed daily
values, and min-max scaling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.functions.numeric import hash_uniform, round_half_even

WEATHER_NAMES = ("temperatures", "precipitation")


def simulate_weather(dates: DataFrame, ranges: DataFrame, seed: int = 0,
                     names=WEATHER_NAMES, date: str = "application_date") -> DataFrame:
    """One row per distinct date with a value per name drawn uniformly within
    that month's ``low``..``high`` and rounded to one decimal, halves to even.

    The draw hashes ``seed|name|yyyy-MM-dd`` (see ``hash_uniform``), so a value
    depends only on its date and name, never on partitioning. A month without a
    range for a name gives NULL.
    """
    out = dates.select(date).distinct()
    out = out.withColumns({"_y": F.year(date), "_m": F.month(date)})
    for name in names:
        bounds = (ranges.where(F.col("name") == name)
                  .select(F.col("year").alias("_y"), F.col("month").alias("_m"),
                          F.col("low").alias("_lo"), F.col("high").alias("_hi"))
                  .dropDuplicates(["_y", "_m"]))
        u = hash_uniform(F.lit(str(seed)), F.lit(name), F.date_format(date, "yyyy-MM-dd"))
        out = (out.join(bounds, ["_y", "_m"], "left")
               .withColumn(name, round_half_even(F.col("_lo") + (F.col("_hi") - F.col("_lo")) * u, 1))
               .drop("_lo", "_hi"))
    return out.select(date, *names)


def daily_weather(weather: DataFrame, names=WEATHER_NAMES,
                  date: str = "application_date") -> DataFrame:
    """One row per date: each value is the mean of that date's non-null readings."""
    return weather.groupBy(date).agg(*[F.avg(n).alias(n) for n in names])


def attach_covariates(df: DataFrame, weather: DataFrame, names=WEATHER_NAMES,
                      date: str = "application_date") -> DataFrame:
    """Left-join per-date weather means; row count is unchanged."""
    per_day = daily_weather(weather, names, date)
    return df.join(per_day, date, "left").select(*df.columns, *names)


def minmax_scale(df: DataFrame, columns, lo: float = -1.0, hi: float = 1.0,
                 by=(), fit_on: DataFrame | None = None) -> DataFrame:
    """Map each column linearly onto [lo, hi] with its min and max over non-null
    values, computed per ``by`` group (or over the whole table) on ``fit_on``
    (default ``df``). A constant column maps to ``lo``; NULL stays NULL.

    The statistics are one small aggregate joined back (broadcast), so the
    scaled rows are never gathered into one task.
    """
    source = fit_on if fit_on is not None else df
    stats_cols = []
    for c in columns:
        stats_cols += [F.min(c).alias(f"_min_{c}"), F.max(c).alias(f"_max_{c}")]
    by = list(by)
    stats = source.groupBy(*by).agg(*stats_cols)
    joined = df.join(F.broadcast(stats), by, "left") if by else df.crossJoin(F.broadcast(stats))
    scaled = {}
    for c in columns:
        mn, mx = F.col(f"_min_{c}"), F.col(f"_max_{c}")
        scaled[c] = (F.when(F.col(c).isNull(), F.lit(None).cast("double"))
                     .when(mx == mn, F.lit(lo))
                     .otherwise(F.lit(lo) + (F.col(c) - mn) * F.lit(hi - lo) / (mx - mn)))
    return joined.withColumns(scaled).select(*df.columns)
