"""Column selection, NULL filling, parsing, row filtering and deduplication.

Every step is a single projection, filter or aggregate, so Catalyst collapses
consecutive steps into one code-generated stage and prunes unused columns down
to the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelspark import schema as S
from panelspark.functions.dates import parse_day, utc_day

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
            T.DoubleType, T.DecimalType)
_FLOATING = (T.FloatType, T.DoubleType)


def numeric_columns(df: DataFrame) -> list[str]:
    """Names of integer, decimal and floating-point columns, in table order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, _NUMERIC)]


def text_columns(df: DataFrame) -> list[str]:
    """Names of string columns, in table order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def select_by_type(df: DataFrame, kind: str = "numeric") -> DataFrame:
    """Keep only the numeric (``kind='numeric'``) or text (``kind='text'``) columns."""
    if kind == "numeric":
        return df.select(*numeric_columns(df))
    if kind == "text":
        return df.select(*text_columns(df))
    raise ValueError(f"kind must be 'numeric' or 'text', not {kind!r}")


def select_by_prefix(df: DataFrame, target: str = S.NEW_CONFIRMED,
                     prefix: str = S.MOBILITY_PREFIX) -> DataFrame:
    """Keep ``target`` first, then every other column whose name starts with ``prefix``.

    The match is case-sensitive; with no match only ``target`` remains.
    """
    matching = [c for c in df.columns if c.startswith(prefix) and c != target]
    return df.select(target, *matching)


def _filled_numeric(df: DataFrame, name: str) -> F.Column:
    dtype = df.schema[name].dataType
    if isinstance(dtype, _FLOATING):
        # NaN counts as missing as well as NULL.
        return F.coalesce(F.nanvl(F.col(name), F.lit(0.0)), F.lit(0.0)).cast(dtype).alias(name)
    return F.coalesce(F.col(name), F.lit(0).cast(dtype)).alias(name)


def fill_numeric_nulls(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Replace NULL (and NaN) by zero in the numeric columns (default: all of them)."""
    targets = set(numeric_columns(df) if columns is None else columns)
    return df.select(*[_filled_numeric(df, c) if c in targets else F.col(c)
                       for c in df.columns])


def fill_text_nulls(df: DataFrame, value: str = S.UNKNOWN,
                    columns: Sequence[str] | None = None) -> DataFrame:
    """Replace NULL by ``value`` in the text columns (default: all of them).

    Empty and blank strings are values, not NULLs, and stay as they are.
    """
    targets = set(text_columns(df) if columns is None else columns)
    return df.select(*[F.coalesce(F.col(c), F.lit(value)).alias(c) if c in targets
                       else F.col(c) for c in df.columns])


def filter_negative(df: DataFrame, column: str = S.NEW_CONFIRMED) -> DataFrame:
    """Rows whose ``column`` is below zero; NULL is not below zero."""
    return df.where(F.col(column) < 0)


def dedup_rows(df: DataFrame, ignore: Sequence[str] = (S.LINE_NO,)) -> DataFrame:
    """One row per distinct row, comparing every column except ``ignore``.

    NULL equals NULL and text compares exactly.  Spark dedups map-side before
    the shuffle, so repeated copies never cross the network twice.
    """
    kept = [c for c in df.columns if c not in set(ignore)]
    return df.select(*kept).dropDuplicates()


def parse_dates(df: DataFrame, text_column: str = S.DATE) -> DataFrame:
    """Per line: ``line_no``, the raw ``date_text`` and its parsed ``date``."""
    return df.select(S.LINE_NO, F.col(text_column).alias("date_text"),
                     parse_day(text_column).alias(S.DATE))


def clean_rows(df: DataFrame) -> DataFrame:
    """Row-wise cleaning of report columns, in one projection.

    The day text becomes a ``DATE`` (NULL when not a valid day), NULL or NaN
    counts and mobility values become 0, and NULL location or country becomes
    ``'Unknown'``.  Text is otherwise kept exactly.  Columns that are not
    report columns (file name, line number, ...) pass through unchanged.
    """
    out = []
    for name in df.columns:
        if name == S.DATE:
            dtype = df.schema[name].dataType
            if isinstance(dtype, T.StringType):
                out.append(parse_day(name).alias(name))
            elif isinstance(dtype, T.TimestampType):
                out.append(utc_day(name).alias(name))
            else:
                out.append(F.col(name).cast("date").alias(name))
        elif name in S.COUNT_COLUMNS or name in S.MOBILITY_COLUMNS:
            out.append(_filled_numeric(df, name))
        elif name in S.TEXT_KEYS:
            out.append(F.coalesce(F.col(name), F.lit(S.UNKNOWN)).alias(name))
        else:
            out.append(F.col(name))
    return df.select(*out)


# DuckDB statement of ``parse_day`` applied to the text column ``{c}``.
PARSE_DAY_SQL_TEMPLATE = (
    "CASE WHEN regexp_matches({c}, '^\\s*[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}\\s*$') "
    "THEN TRY_CAST(regexp_extract({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AS DATE) END")
