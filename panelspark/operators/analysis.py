"""The standard analyses over a processed report table.

All of them are single aggregations: Spark computes partial aggregates in
each task before the shuffle, so a country holding a large share of the rows
costs no more than any other.  Top-k rankings keep ``orderBy`` next to
``limit`` so that Spark plans a per-task top-k (``TakeOrderedAndProject``)
instead of a full sort.  Correlations are computed for every mobility column in
one pass instead of one job per column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelspark import schema as S
from panelspark.functions.dates import utc_day


def report_day(df: DataFrame, column: str = S.DATE) -> Column:
    """The report day as ``DATE``: a stored timestamp's UTC calendar day, or the date itself."""
    dtype = df.schema[column].dataType
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return utc_day(column)
    return F.col(column).cast("date")


def _top_countries(df: DataFrame, measure: Column, name: str, k: int) -> DataFrame:
    per_country = df.groupBy(S.COUNTRY).agg(measure.alias(name))
    return per_country.orderBy(F.col(name).desc_nulls_last(),
                               F.col(S.COUNTRY).asc_nulls_first()).limit(k)


def top_countries_cases(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` countries with the largest Σ ``new_confirmed`` (ties by name)."""
    return _top_countries(df, F.sum(S.NEW_CONFIRMED).cast("long"), "total_cases", k)


def top_countries_mortality(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` countries with the highest unweighted mean ``mortality_rate``."""
    return _top_countries(df, F.avg(S.MORTALITY_RATE), "avg_mortality_rate", k)


def top_countries_positivity(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` countries with the highest unweighted mean ``test_positivity_rate``."""
    return _top_countries(df, F.avg(S.POSITIVITY_RATE), "avg_test_positivity_rate", k)


def daily_global(df: DataFrame) -> DataFrame:
    """Worldwide Σ new cases and Σ new deaths per day, in day order (NULL day first)."""
    return (df.groupBy(report_day(df).alias(S.DATE))
            .agg(F.sum(S.NEW_CONFIRMED).cast("long").alias("global_new_cases"),
                 F.sum(S.NEW_DECEASED).cast("long").alias("global_new_deaths"))
            .orderBy(F.col(S.DATE).asc_nulls_first()))


def vaccination_trend(df: DataFrame) -> DataFrame:
    """Worldwide Σ daily and Σ cumulative vaccinations per day, in day order.

    Nothing is carried forward, so the cumulative sum can fall on a day some
    location did not report.
    """
    return (df.groupBy(report_day(df).alias(S.DATE))
            .agg(F.sum(S.NEW_VACCINATED).cast("long").alias("daily_vaccinations"),
                 F.sum(S.CUMULATIVE_VACCINATED).cast("long").alias("total_vaccinations"))
            .orderBy(F.col(S.DATE).asc_nulls_first()))


def country_summary(df: DataFrame) -> DataFrame:
    """Per country: rows, Σ cases, Σ deaths and mean rates (NULLs skipped)."""
    return df.groupBy(S.COUNTRY).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(S.NEW_CONFIRMED).cast("long").alias("total_cases"),
        F.sum(S.NEW_DECEASED).cast("long").alias("total_deaths"),
        F.avg(S.MORTALITY_RATE).alias("avg_mortality_rate"),
        F.avg(S.POSITIVITY_RATE).alias("avg_test_positivity_rate"),
    )


def country_totals(df: DataFrame) -> DataFrame:
    """Σ new cases and Σ new deaths per country, most cases first (ties by name)."""
    return (df.groupBy(S.COUNTRY)
            .agg(F.sum(S.NEW_CONFIRMED).cast("long").alias("total_cases"),
                 F.sum(S.NEW_DECEASED).cast("long").alias("total_deaths"))
            .orderBy(F.desc("total_cases"), S.COUNTRY))


def weekly_country_trend(df: DataFrame) -> DataFrame:
    """Per country and calendar week (starting Monday): new cases and deaths, and
    the change in cases against the country's previous calendar week.

    Rows without a day are left out.  ``cases_change`` and
    ``cases_change_pct`` are NULL when the country has no rows in the week
    before; the percentage is also NULL when that week's cases were 0.
    """
    day = report_day(df)
    weekly = (df.where(day.isNotNull())
              .groupBy(S.COUNTRY, F.date_trunc("week", day).cast("date").alias("week_start"))
              .agg(F.sum(S.NEW_CONFIRMED).cast("long").alias("new_cases"),
                   F.sum(S.NEW_DECEASED).cast("long").alias("new_deaths")))
    # One row per country and week: the window is bounded by the calendar.
    earlier = Window.partitionBy(S.COUNTRY).orderBy("week_start")
    previous_week = F.lag("week_start").over(earlier)
    previous_cases = F.when(F.date_diff("week_start", previous_week) == 7,
                            F.lag("new_cases").over(earlier))
    with_previous = weekly.withColumn("_previous", previous_cases)
    return with_previous.select(
        S.COUNTRY, "week_start", "new_cases", "new_deaths",
        (F.col("new_cases") - F.col("_previous")).alias("cases_change"),
        (F.try_divide(F.col("new_cases") - F.col("_previous"),
                      F.nullif(F.col("_previous"), F.lit(0))) * F.lit(100.0))
        .cast("double").alias("cases_change_pct"))


def pearson(x: Column, y: Column) -> Column:
    """Pearson correlation with NULL for zero variance or fewer than two rows.

    A constant column is told by its bounds: merging partial variances can leave a
    tiny remainder.  ``try_divide`` keeps ANSI mode from raising.
    """
    varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(varies, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)))


def _zero_filled(name: str) -> Column:
    return F.coalesce(F.col(name).cast("double"), F.lit(0.0))


def _unpivot(wide: DataFrame, ids: list[str], names: list[str], value: str,
             value_type: str) -> DataFrame:
    pairs = ", ".join(f"'{n}', `_v{i}`" for i, n in enumerate(names))
    return wide.selectExpr(*[f"`{c}`" for c in ids],
                           f"stack({len(names)}, {pairs}) AS (column_name, {value})"
                           ).withColumn(value, F.col(value).cast(value_type))


def mobility_correlation(df: DataFrame, target: str = S.NEW_CONFIRMED,
                         prefix: str = S.MOBILITY_PREFIX) -> DataFrame:
    """Per ``prefix`` column, in table order: Pearson r of ``target`` with it, NULLs read as 0."""
    names = [c for c in df.columns if c.startswith(prefix)]
    if not names:
        return df.sparkSession.createDataFrame([], "column_name string, correlation double")
    y = _zero_filled(target)
    wide = df.agg(*[pearson(y, _zero_filled(n)).alias(f"_v{i}") for i, n in enumerate(names)])
    return _unpivot(wide, [], names, "correlation", "double")


def mobility_correlation_by_country(df: DataFrame, target: str = S.NEW_CONFIRMED,
                                    prefix: str = S.MOBILITY_PREFIX) -> DataFrame:
    """Per country and ``prefix`` column: the group's rows and Pearson r, NULLs read as 0."""
    names = [c for c in df.columns if c.startswith(prefix)]
    if not names:
        return df.sparkSession.createDataFrame(
            [], "country_name string, column_name string, n_rows bigint, correlation double")
    y = _zero_filled(target)
    wide = df.groupBy(S.COUNTRY).agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[pearson(y, _zero_filled(n)).alias(f"_v{i}") for i, n in enumerate(names)])
    long = _unpivot(wide, [S.COUNTRY, "n_rows"], names, "correlation", "double")
    return long.select(S.COUNTRY, "column_name", "n_rows", "correlation")


# DuckDB statement templates of the analyses over a view named ``{source}``
# (``{day}`` is the expression for the report day).
TOP_COUNTRIES_CASES_TEMPLATE = """
SELECT country_name, CAST(SUM(new_confirmed) AS BIGINT) AS total_cases
FROM {source} GROUP BY country_name
ORDER BY total_cases DESC NULLS LAST, country_name ASC NULLS FIRST LIMIT 10
"""

TOP_COUNTRIES_MORTALITY_TEMPLATE = """
SELECT country_name, AVG(mortality_rate) AS avg_mortality_rate
FROM {source} GROUP BY country_name
ORDER BY avg_mortality_rate DESC NULLS LAST, country_name ASC NULLS FIRST LIMIT 10
"""

TOP_COUNTRIES_POSITIVITY_TEMPLATE = """
SELECT country_name, AVG(test_positivity_rate) AS avg_test_positivity_rate
FROM {source} GROUP BY country_name
ORDER BY avg_test_positivity_rate DESC NULLS LAST, country_name ASC NULLS FIRST LIMIT 10
"""

DAILY_GLOBAL_TEMPLATE = """
SELECT CAST({day} AS DATE) AS date,
       CAST(SUM(new_confirmed) AS BIGINT) AS global_new_cases,
       CAST(SUM(new_deceased) AS BIGINT) AS global_new_deaths
FROM {source} GROUP BY 1 ORDER BY 1 ASC NULLS FIRST
"""

VACCINATION_TREND_TEMPLATE = """
SELECT CAST({day} AS DATE) AS date,
       CAST(SUM(new_persons_vaccinated) AS BIGINT) AS daily_vaccinations,
       CAST(SUM(cumulative_persons_vaccinated) AS BIGINT) AS total_vaccinations
FROM {source} GROUP BY 1 ORDER BY 1 ASC NULLS FIRST
"""

COUNTRY_SUMMARY_TEMPLATE = """
SELECT country_name, COUNT(*) AS n_rows,
       CAST(SUM(new_confirmed) AS BIGINT) AS total_cases,
       CAST(SUM(new_deceased) AS BIGINT) AS total_deaths,
       AVG(mortality_rate) AS avg_mortality_rate,
       AVG(test_positivity_rate) AS avg_test_positivity_rate
FROM {source} GROUP BY country_name
"""

_CORR = ("CASE WHEN stddev_pop(COALESCE({c}, 0)) * stddev_pop(COALESCE(new_confirmed, 0)) = 0 "
         "THEN NULL ELSE covar_pop(COALESCE(new_confirmed, 0), COALESCE({c}, 0)) / "
         "(stddev_pop(COALESCE(new_confirmed, 0)) * stddev_pop(COALESCE({c}, 0))) END")

MOBILITY_CORRELATION_TEMPLATE = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {_CORR.format(c=c)} AS correlation FROM {{source}}"
    for c in S.MOBILITY_COLUMNS)

MOBILITY_CORRELATION_BY_COUNTRY_TEMPLATE = "\nUNION ALL\n".join(
    f"SELECT country_name, '{c}' AS column_name, COUNT(*) AS n_rows, "
    f"{_CORR.format(c=c)} AS correlation FROM {{source}} GROUP BY country_name"
    for c in S.MOBILITY_COLUMNS)

# Expression giving a stored timestamp's UTC day in DuckDB.
STORED_DAY_SQL = "CAST(timezone('UTC', date) AS DATE)"

WEEKLY_COUNTRY_TREND_TEMPLATE = """
WITH w AS (
  SELECT country_name, CAST(date_trunc('week', {day}) AS DATE) AS week_start,
         CAST(SUM(new_confirmed) AS BIGINT) AS new_cases,
         CAST(SUM(new_deceased) AS BIGINT) AS new_deaths
  FROM {source} WHERE {day} IS NOT NULL GROUP BY 1, 2),
p AS (
  SELECT *, CASE WHEN week_start - LAG(week_start) OVER (PARTITION BY country_name ORDER BY week_start) = 7
                 THEN LAG(new_cases) OVER (PARTITION BY country_name ORDER BY week_start) END AS prev
  FROM w)
SELECT country_name, week_start, new_cases, new_deaths, new_cases - prev AS cases_change,
       CASE WHEN prev IS NULL OR prev = 0 THEN NULL
            ELSE CAST(new_cases - prev AS DOUBLE) / prev * 100 END AS cases_change_pct
FROM p
"""
