"""Column expressions shared by batch and streaming steps."""

from panelspark.functions.dates import parse_day, utc_day
from panelspark.functions.rates import guarded_rate, unguarded_rate

__all__ = ["parse_day", "utc_day", "guarded_rate", "unguarded_rate"]
