"""Gap-free daily series without negative counts, and the waves of infection in them."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark import schema as S
from panelspark.operators.clean import clean_rows
from panelspark.operators.quality import EPOCH_START

REPAIRED = (S.NEW_CONFIRMED, S.NEW_DECEASED, S.NEW_TESTED)
#: A wave is over once daily cases have fallen below this share of its peak and risen again by the inverse.
FALL = 0.5
#: A wave's peak has this many daily cases at least, and this share of the country's highest.
LEAST_PEAK = 5.0
LEAST_SHARE = 0.05


def repaired_series(reports: DataFrame, as_of: dt.date, first_day: dt.date = EPOCH_START) -> DataFrame:
    """One row per location and calendar day from its first to its last report, without negative counts.

    The last line of a day counts (highest ``line_no``); a missing day, or a NULL, is 0.  A negative count is a
    correction of earlier days: it is taken off the days before it, latest first.  So no running
    total ever falls, and a location's counts still add up to their reported sum, or to 0 if
    that is negative.  ``reported`` tells days with a line from those filled in.

    A location has one row a day at most, so its windows are bounded by the calendar.
    """
    counted = (*REPAIRED, S.CUMULATIVE_VACCINATED)
    located = reports.where(F.col(S.LOCATION).isNotNull()).select(S.LINE_NO, S.LOCATION, S.DATE, *counted)
    valid = F.col(S.DATE).between(F.lit(first_day), F.lit(as_of))
    last = F.max(F.struct(S.LINE_NO, *counted)).alias("_last")
    days = (clean_rows(located).where(valid).groupBy(S.LOCATION, S.DATE).agg(last)
            .select(S.LOCATION, S.DATE, *(F.col(f"_last.{name}") for name in counted)))

    order = Window.partitionBy(S.LOCATION).orderBy(S.DATE)
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Backwards from the last day: a frame that ends there is summed up anew for every row.
    from_here = (Window.partitionBy(S.LOCATION).orderBy(F.desc(S.DATE))
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    sums = days.withColumns({f"_sum_{name}": F.sum(name).over(so_far) for name in REPAIRED})
    totals = sums.withColumns({f"_total_{name}": F.greatest(F.min(f"_sum_{name}").over(from_here), F.lit(0))
                               for name in REPAIRED})

    def rise(name: str) -> Column:
        return F.col(f"_total_{name}") - F.coalesce(F.lag(f"_total_{name}").over(order), F.lit(0))

    vaccinated = F.greatest(F.max(S.CUMULATIVE_VACCINATED).over(so_far), F.lit(0))
    repaired = totals.select(S.LOCATION, F.col(S.DATE).alias("_reported"), *(rise(name).alias(name) for name in REPAIRED),
                             F.col(f"_total_{S.NEW_CONFIRMED}").alias(S.TOTAL_CASES),
                             vaccinated.alias(S.CUMULATIVE_VACCINATED), F.lead(S.DATE).over(order).alias("_next"))
    # Totals stay as they are on the missing days up to the next report.
    until = F.coalesce(F.date_sub("_next", 1), F.col("_reported"))
    filled = repaired.withColumn(S.DATE, F.explode(F.sequence("_reported", until)))
    reported = F.col(S.DATE) == F.col("_reported")
    return filled.select(S.LOCATION, S.DATE, reported.alias("reported"),
                         *(F.when(reported, F.col(name)).otherwise(F.lit(0)).alias(name) for name in REPAIRED),
                         S.TOTAL_CASES, S.CUMULATIVE_VACCINATED)


def wave_bounds(cases: np.ndarray, fall: float = FALL, least: float = LEAST_PEAK) -> list[tuple[int, int, int]]:
    """First day, peak and last day of each wave in smoothed daily ``cases``.

    After a peak, a new wave begins at the lowest day since, once cases have fallen below ``fall`` times the
    peak and risen again above that lowest day by ``1 / fall``.  Waves meet without gaps; those whose
    peak stays below ``least`` are left out.
    """
    waves, start, peak, low = [], 0, 0, 0
    for day, value in enumerate(cases):
        if value > cases[peak] and cases[low] >= fall * cases[peak]:
            peak = low = day
        elif value <= cases[low]:
            low = day
        elif cases[low] < fall * cases[peak] and value >= least and value * fall > cases[low]:
            waves.append((start, peak, low - 1))
            start, peak = low, day
            low = day
    waves.append((start, peak, len(cases) - 1))
    return [wave for wave in waves if cases[wave[1]] >= least]


def epidemic_waves(daily: DataFrame) -> DataFrame:
    """Waves of infection per country from its ``daily`` cases and deaths (one row per country and day).

    Cases are smoothed over the seven days around each day; see :func:`wave_bounds`.  ``peak_cases`` is the smoothed
    figure on ``peak_date``, and a ``wave`` still running at the country's last day is ``open``.
    """
    def waves(days: pd.DataFrame) -> pd.DataFrame:
        # A country's days, as many as the calendar has.
        days = days.sort_values(S.DATE, ignore_index=True)
        smooth = days[S.NEW_CONFIRMED].rolling(7, center=True, min_periods=1).mean().to_numpy()
        found = [(days[S.COUNTRY][0], number, days[S.DATE][first], days[S.DATE][peak], days[S.DATE][last],
                  days[S.NEW_CONFIRMED][first:last + 1].sum(), days[S.NEW_DECEASED][first:last + 1].sum(),
                  smooth[peak], bool(last == len(days) - 1 and smooth[last] >= FALL * smooth[peak]))
                 for number, (first, peak, last) in enumerate(
                     wave_bounds(smooth, least=max(LEAST_PEAK, LEAST_SHARE * smooth.max())), 1)]
        return pd.DataFrame(found, columns=["country_name", "wave", "start_date", "peak_date", "end_date",
                                            "cases", "deaths", "peak_cases", "open"])

    return daily.select(S.COUNTRY, S.DATE, S.NEW_CONFIRMED, S.NEW_DECEASED).groupBy(S.COUNTRY).applyInPandas(
        waves, "country_name string, wave int, start_date date, peak_date date, end_date date, cases long, "
               "deaths long, peak_cases double, open boolean")
