"""Report-day expressions.

Both stay inside Catalyst (no Python), so they are code-generated and can be
pushed into scans where Spark allows it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A report day: four-digit year, two-digit month and day, optional white space around.
_DAY_TEXT = r"^\s*([0-9]{4}-[0-9]{2}-[0-9]{2})\s*$"


def parse_day(text: Column | str) -> Column:
    """Text to ``DATE``: only trimmed ``yyyy-MM-dd`` naming a real calendar day parses.

    Anything else (other layouts, impossible days such as 2021-02-30, empty or
    NULL text) gives NULL instead of failing the job, so bad lines surface in
    the quality reports rather than aborting a load.
    """
    col = F.col(text) if isinstance(text, str) else text
    return F.try_to_date(F.regexp_extract(col, _DAY_TEXT, 1), "yyyy-MM-dd")


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(col) / F.lit(86400)).cast("int"))
