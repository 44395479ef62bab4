"""Short-term forecast of daily cases and deaths per location.

Method: an ordinary least-squares line through each location's most recent
``history_days`` of reports (days relative to its last report), extended
``horizon_days`` ahead and floored at zero.  Locations with a single recent
day, or no trend, get that mean as a flat forecast.

Everything is a per-(location, day) aggregate, a window over each location's
daily series (at most one row per day) for its last day, one grouped
aggregate (``regr_slope`` / ``regr_intercept`` are mergeable, so they are
computed partially before the shuffle), and a ``sequence``/``explode`` for the
horizon.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark import schema as S
from panelspark.operators.quality import EPOCH_START


def daily_series(df: DataFrame, day: Column, first_day: dt.date = EPOCH_START,
                 as_of: dt.date | None = None) -> DataFrame:
    """One row per (location, day): the mean of its reports' cases and deaths.

    Repeated rows and appended corrections of the same day are averaged.
    Rows without a day from ``first_day`` to ``as_of`` (default: today) are left out, so that one
    mistyped date does not become a location's last report.
    """
    return (df.select(S.LOCATION, day.alias("day"), S.NEW_CONFIRMED, S.NEW_DECEASED)
            .where(F.col("day").between(F.lit(first_day), F.lit(as_of or dt.date.today())))
            .groupBy(S.LOCATION, "day")
            .agg(F.avg(S.NEW_CONFIRMED).alias("cases"), F.avg(S.NEW_DECEASED).alias("deaths")))


def _line(value: str, at: Column) -> Column:
    slope = F.col(f"{value}_slope")
    intercept = F.col(f"{value}_intercept")
    fitted = F.when(slope.isNotNull() & intercept.isNotNull(), intercept + slope * at) \
        .otherwise(F.col(f"{value}_mean"))
    return F.greatest(fitted, F.lit(0.0))


def forecast_cases(series: DataFrame, horizon_days: int = 14, history_days: int = 28
                   ) -> DataFrame:
    """Forecast per location from a ``(location_key, day, cases, deaths)`` series.

    Returns ``location_key, last_report_date, n_history_days, forecast_date,
    horizon_day, predicted_new_cases, predicted_new_deaths``.
    """
    # A location's series has at most one row per day, so this window is bounded.
    per_location = Window.partitionBy(S.LOCATION)
    recent = (series.withColumn("last_report_date", F.max("day").over(per_location))
              .withColumn("t", F.datediff("day", "last_report_date").cast("double"))
              .where(F.col("t") > F.lit(-history_days)))
    fits = recent.groupBy(S.LOCATION, "last_report_date").agg(
        F.count(F.lit(1)).alias("n_history_days"),
        *[agg for v in ("cases", "deaths") for agg in (
            F.regr_slope(v, "t").alias(f"{v}_slope"),
            F.regr_intercept(v, "t").alias(f"{v}_intercept"),
            F.avg(v).alias(f"{v}_mean"))])
    ahead = fits.withColumn("horizon_day", F.explode(F.sequence(F.lit(1), F.lit(horizon_days))))
    at = F.col("horizon_day").cast("double")
    return ahead.select(
        S.LOCATION, "last_report_date", "n_history_days",
        F.date_add("last_report_date", F.col("horizon_day")).alias("forecast_date"),
        "horizon_day",
        _line("cases", at).alias("predicted_new_cases"),
        _line("deaths", at).alias("predicted_new_deaths"))


def backtest(series: DataFrame, locations: DataFrame, holdout_days: int = 14,
             history_days: int = 28) -> DataFrame:
    """Held-out accuracy of :func:`forecast_cases` per country.

    For every location, its last ``holdout_days`` of reports are held out; the
    forecast is made from the days before and compared with what was
    reported, next to a naive forecast (the last value before the hold-out).
    ``locations`` maps ``location_key`` to ``country_name``.  Returns
    ``country_name, n_locations, n_points, mae_forecast, mae_naive, skill``
    where skill = 1 - mae_forecast / mae_naive (NULL when the naive error is 0).
    """
    per_location = Window.partitionBy(S.LOCATION)
    marked = series.withColumn(
        "_cutoff", F.date_sub(F.max("day").over(per_location), holdout_days))
    history = marked.where(F.col("day") <= F.col("_cutoff")).drop("_cutoff")
    actual = marked.where(F.col("day") > F.col("_cutoff")).select(
        S.LOCATION, "day", F.col("cases").alias("actual"))
    predicted = forecast_cases(history, horizon_days=holdout_days,
                               history_days=history_days).select(
        S.LOCATION, F.col("forecast_date").alias("day"), "predicted_new_cases")
    naive = history.groupBy(S.LOCATION).agg(F.max_by("cases", "day").alias("naive"))
    scored = (actual.join(predicted, [S.LOCATION, "day"])
              .join(naive, S.LOCATION)
              .join(locations, S.LOCATION))
    return (scored.groupBy(S.COUNTRY).agg(
                F.count_distinct(S.LOCATION).alias("n_locations"),
                F.count(F.lit(1)).alias("n_points"),
                F.avg(F.abs(F.col("predicted_new_cases") - F.col("actual"))).alias("mae_forecast"),
                F.avg(F.abs(F.col("naive") - F.col("actual"))).alias("mae_naive"))
            .withColumn("skill", F.lit(1.0) - F.try_divide(F.col("mae_forecast"),
                                                         F.nullif(F.col("mae_naive"), F.lit(0.0)))))


def hot_spots(series: DataFrame, locations: DataFrame, window_days: int = 14, k: int = 20
              ) -> DataFrame:
    """The ``k`` locations whose cases grew most over their last ``window_days``.

    Per location, relative to its last report day L: ``recent_cases`` is the sum
    over (L - window_days, L] and ``prior_cases`` over the window before;
    ``growth`` = recent / prior, NULL when prior is not positive (ranked last).
    Ties by location.  ``locations`` maps ``location_key`` to ``country_name``.
    """
    per_location = Window.partitionBy(S.LOCATION)
    aged = (series.withColumn("last_report_date", F.max("day").over(per_location))
            .withColumn("_age", F.datediff("last_report_date", "day")))
    sums = aged.where(F.col("_age") < 2 * window_days).groupBy(S.LOCATION, "last_report_date").agg(
        F.sum(F.when(F.col("_age") < window_days, F.col("cases")).otherwise(0.0))
        .alias("recent_cases"),
        F.sum(F.when(F.col("_age") >= window_days, F.col("cases")).otherwise(0.0))
        .alias("prior_cases"))
    growth = F.when(F.col("prior_cases") > 0, F.col("recent_cases") / F.col("prior_cases"))
    return (sums.withColumn("growth", growth).join(locations, S.LOCATION, "left")
            .select(S.LOCATION, S.COUNTRY, "last_report_date", "recent_cases", "prior_cases",
                    "growth")
            .orderBy(F.col("growth").desc_nulls_last(), F.col(S.LOCATION).asc())
            .limit(k))
