"""Column names and schemas of daily per-location reports.

A report row is one location's counts for one day.  Raw rows carry the day as
text and may hold NULLs anywhere; cleaned rows carry the day as a ``DATE`` and
have every count, mobility value and text key filled.
"""

from __future__ import annotations

from pyspark.sql import types as T

DATE = "date"
LOCATION = "location_key"
COUNTRY = "country_name"
LINE_NO = "line_no"
FILE_NAME = "file_name"
FILE_TIME = "file_time"

NEW_CONFIRMED = "new_confirmed"
NEW_DECEASED = "new_deceased"
NEW_RECOVERED = "new_recovered"
NEW_TESTED = "new_tested"
NEW_VACCINATED = "new_persons_vaccinated"
CUMULATIVE_VACCINATED = "cumulative_persons_vaccinated"

TOTAL_CASES = "total_cases"
MORTALITY_RATE = "mortality_rate"
POSITIVITY_RATE = "test_positivity_rate"
IS_LATE = "is_late"

# Daily count columns, in report order.
COUNT_COLUMNS = (
    NEW_CONFIRMED,
    NEW_DECEASED,
    NEW_RECOVERED,
    NEW_TESTED,
    NEW_VACCINATED,
    CUMULATIVE_VACCINATED,
)

MOBILITY_PREFIX = "mobility_"

# Mobility indicators, in report order.
MOBILITY_COLUMNS = (
    "mobility_retail_and_recreation",
    "mobility_grocery_and_pharmacy",
    "mobility_parks",
    "mobility_transit_stations",
    "mobility_workplaces",
    "mobility_residential",
)

TEXT_KEYS = (LOCATION, COUNTRY)

# Report columns as a source delivers them (the day still as text).
REPORT_COLUMNS = (DATE, LOCATION, COUNTRY, *COUNT_COLUMNS, *MOBILITY_COLUMNS)

# Measures that must not be negative after cleaning.
NON_NEGATIVE_MEASURES = (NEW_CONFIRMED, NEW_DECEASED, NEW_TESTED, TOTAL_CASES)

# Columns of a cleaned report row with its derived metrics.
CLEAN_COLUMNS = (*REPORT_COLUMNS, TOTAL_CASES, MORTALITY_RATE, POSITIVITY_RATE)

UNKNOWN = "Unknown"


def _report_fields(date_type: T.DataType) -> list[T.StructField]:
    return (
        [T.StructField(DATE, date_type), T.StructField(LOCATION, T.StringType()),
         T.StructField(COUNTRY, T.StringType())]
        + [T.StructField(c, T.LongType()) for c in COUNT_COLUMNS]
        + [T.StructField(c, T.DoubleType()) for c in MOBILITY_COLUMNS]
    )


# Raw report file: file line number, then the report columns with the day as text.
RAW_REPORT_SCHEMA = T.StructType(
    [T.StructField(LINE_NO, T.LongType())] + _report_fields(T.StringType())
)

# Cleaned report with its derived metrics.
CLEAN_REPORT_SCHEMA = T.StructType(
    _report_fields(T.DateType())
    + [T.StructField(TOTAL_CASES, T.LongType()),
       T.StructField(MORTALITY_RATE, T.DoubleType()),
       T.StructField(POSITIVITY_RATE, T.DoubleType())]
)
