"""The report transform: clean, deduplicate, running totals and rates.

``clean_transform`` is the heart of every load.  Its plan is two full
shuffles whatever the data skew: the whole-row dedup (partially aggregated
map-side), and the join of rows to their per-(location, day) running totals.
The window itself only sees one row per location and day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from panelspark import schema as S
from panelspark.operators.clean import clean_rows
from panelspark.operators.totals import add_rates, running_total_by_day


def clean_distinct(df: DataFrame, batch_columns: Sequence[str] = ()) -> DataFrame:
    """The cleaned, deduplicated report rows without totals and rates, for jobs that need neither."""
    return clean_rows(df.select(*batch_columns, *S.REPORT_COLUMNS)).dropDuplicates()


def clean_transform(df: DataFrame, batch_columns: Sequence[str] = (), day_rows: str | None = None) -> DataFrame:
    """Clean raw report rows and derive ``total_cases``, ``mortality_rate`` and
    ``test_positivity_rate`` per row.

    Steps: parse the day (invalid text gives NULL), fill NULL counts and
    mobility values with 0 and NULL location or country with ``'Unknown'``,
    collapse rows equal in every cleaned column, then add the running case
    total per location by day and both rates.  ``line_no`` and other
    non-report columns are dropped, except ``batch_columns``: each distinct
    value of those (a drop file name, say) is transformed on its own, so its
    rows are deduplicated and totalled only among themselves.

    Row order and repeated input rows do not change the result.  ``day_rows`` names one more
    column, for how many of the resulting rows share the location and day.
    """
    batch = list(batch_columns)
    totalled = running_total_by_day(clean_distinct(df, batch), keys=[*batch, S.LOCATION], day=S.DATE,
                                     value=S.NEW_CONFIRMED, out=S.TOTAL_CASES, day_rows=day_rows)
    return add_rates(totalled).select(*batch, *S.CLEAN_COLUMNS, *([] if day_rows is None else [day_rows]))


def clean_transform_sql(source: str = "daily_reports", batch_columns: Sequence[str] = ()) -> str:
    """DuckDB statement of :func:`clean_transform` over the view ``source``."""
    batch = "".join(f"{c}, " for c in batch_columns)
    return _CLEAN_TRANSFORM_TEMPLATE.format(source=source, batch=batch)


# DuckDB statement template of the transform (``{source}`` view, ``{batch}`` columns).
_CLEAN_TRANSFORM_TEMPLATE = """
WITH cleaned AS (
  SELECT DISTINCT {batch}
    CASE WHEN regexp_matches(date, '^\\s*[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}\\s*$')
         THEN TRY_CAST(regexp_extract(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AS DATE) END AS date,
    COALESCE(location_key, 'Unknown') AS location_key,
    COALESCE(country_name, 'Unknown') AS country_name,
    COALESCE(new_confirmed, 0) AS new_confirmed,
    COALESCE(new_deceased, 0) AS new_deceased,
    COALESCE(new_recovered, 0) AS new_recovered,
    COALESCE(new_tested, 0) AS new_tested,
    COALESCE(new_persons_vaccinated, 0) AS new_persons_vaccinated,
    COALESCE(cumulative_persons_vaccinated, 0) AS cumulative_persons_vaccinated,
    COALESCE(CASE WHEN isnan(mobility_retail_and_recreation) THEN 0 ELSE mobility_retail_and_recreation END, 0) AS mobility_retail_and_recreation,
    COALESCE(CASE WHEN isnan(mobility_grocery_and_pharmacy) THEN 0 ELSE mobility_grocery_and_pharmacy END, 0) AS mobility_grocery_and_pharmacy,
    COALESCE(CASE WHEN isnan(mobility_parks) THEN 0 ELSE mobility_parks END, 0) AS mobility_parks,
    COALESCE(CASE WHEN isnan(mobility_transit_stations) THEN 0 ELSE mobility_transit_stations END, 0) AS mobility_transit_stations,
    COALESCE(CASE WHEN isnan(mobility_workplaces) THEN 0 ELSE mobility_workplaces END, 0) AS mobility_workplaces,
    COALESCE(CASE WHEN isnan(mobility_residential) THEN 0 ELSE mobility_residential END, 0) AS mobility_residential
  FROM {source}
), totalled AS (
  SELECT *, CAST(SUM(new_confirmed) OVER (
      PARTITION BY {batch}location_key ORDER BY date ASC NULLS FIRST
      RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS total_cases
  FROM cleaned
)
SELECT *,
  CASE WHEN total_cases > 0 THEN CAST(new_deceased AS DOUBLE) / total_cases * 100 ELSE 0.0 END AS mortality_rate,
  CASE WHEN new_tested > 0 THEN CAST(new_confirmed AS DOUBLE) / new_tested * 100 ELSE 0.0 END AS test_positivity_rate
FROM totalled
"""

# DuckDB statement of the transform over a ``daily_reports`` view.
CLEAN_TRANSFORM_SQL = clean_transform_sql()
