"""File sources and sinks for report data."""

from __future__ import annotations

import csv
import datetime as dt
import os
import re
from collections.abc import Mapping, Sequence
from itertools import islice
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelspark import schema as S
from panelspark.session import session_setting


def table_path(tables_dir: str, name: str) -> str:
    """Path of the Parquet file or folder ``name`` inside ``tables_dir``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or folder as stored: rows, NULLs, names, order and types kept."""
    return spark.read.parquet(path)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of ``<name>.parquet`` tables."""
    return read_parquet(spark, table_path(tables_dir, name))


def file_path() -> Column:
    """The file that a row was read from, as readers take it."""
    # The metadata column escapes characters as URLs do, but leaves plus signs as they are.
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))


def relative_name(folder: str) -> Column:
    """Path below ``folder`` of the file that a row was read from."""
    parsed = urlparse(folder)
    location = parsed.netloc + parsed.path if parsed.scheme else os.path.abspath(folder)
    # The scheme and slashes before the location vary ("file:/", "file:///").
    below = "^[^/]*/*" + re.escape(location.strip("/")) + "/(.*)$"
    return F.regexp_extract(file_path(), below, 1)


#: Beyond any file's size: a scan planned with it gives every file a task of its own.
_WHOLE_FILE = str(1 << 50)


PER_FILE = {"recursiveFileLookup": True, "pathGlobFilter": "*.csv*"}


def list_csv(spark: SparkSession, folder: str) -> DataFrame:
    """``file_name`` (below ``folder``), ``file_time`` and ``path`` of every CSV file that is not empty; none is opened."""
    return spark.read.format("binaryFile").options(**PER_FILE).load(folder).select(
        relative_name(folder).alias(S.FILE_NAME), F.col("modificationTime").alias(S.FILE_TIME), file_path().alias("path"))


def _header_lines(spark: SparkSession, path: str | list[str], options: Mapping) -> list[tuple[str, str]]:
    """Every file under ``path`` with its first line; empty files are left out.

    A task opens one file and stops after a line, so the cost grows with the number of files,
    not with their size.  Spark decompresses files by their extension.
    """
    with (session_setting(spark, "spark.sql.files.maxPartitionBytes", _WHOLE_FILE),
          session_setting(spark, "spark.sql.files.openCostInBytes", _WHOLE_FILE)):
        lines = spark.read.options(**options).text(path).select(file_path(), "value")
        return [tuple(row) for row in lines.rdd.mapPartitions(lambda rows: islice(rows, 1)).collect()]


def csv_layouts(spark: SparkSession, path: str | list[str], schema: T.StructType, optional: Sequence[str] = (),
                options: Mapping = {}) -> dict[tuple[str, ...], list[str]]:
    """Group the CSV files under ``path`` by header layout (column names in file order).

    Raises ``ValueError`` when a header does not name exactly the schema's columns;
    ``optional`` ones may be missing.
    """
    expected = set(schema.fieldNames())
    layouts: dict[tuple[str, ...], list[str]] = {}
    for file, header in _header_lines(spark, path, options):
        names = tuple(next(csv.reader([header]), []))
        if set(names) | set(optional) != expected or len(names) != len(set(names)):
            raise ValueError(
                f"CSV header of {file} does not match the declared columns: "
                f"got {list(names)}, expected {schema.fieldNames()}")
        layouts.setdefault(names, []).append(file)
    return layouts


def read_csv(spark: SparkSession, path: str, schema: T.StructType = S.RAW_REPORT_SCHEMA,
             optional: Sequence[str] = (), per_file: bool = False, files: list[str] | None = None) -> DataFrame:
    """Read CSV files with a header and a declared schema, binding columns by name.

    Files are grouped by header layout; each group is read with the declared
    types in its own column order and projected to the schema's order, so a
    file with reordered columns reads the same.  A header naming other columns
    fails the read instead of mislabelling values, and Spark re-checks every
    header against its layout (``enforceSchema`` off) while reading.  The
    declared schema spares the extra pass that type inference needs.  Empty
    text reads as NULL, and so do ``optional`` columns (names of the schema) that a
    file lacks.

    With ``per_file``, folders inside ``path`` are read too, and every row carries its file's
    ``file_name`` (path below ``path``) and ``file_time`` (modification time).  ``files`` narrows the
    read to some files under ``path``.
    """
    options = PER_FILE if per_file else {}
    source = [relative_name(path).alias(S.FILE_NAME),
              F.col("_metadata.file_modification_time").alias(S.FILE_TIME)] if per_file else []
    wanted = path if files is None else files
    layouts = csv_layouts(spark, wanted, schema, optional, options) if wanted else {}
    if not layouts:
        extra = [T.StructField(S.FILE_NAME, T.StringType()), T.StructField(S.FILE_TIME, T.TimestampType())]
        return spark.createDataFrame([], T.StructType((extra if per_file else []) + list(schema)))
    parts = []
    for names, alike in layouts.items():
        layout = T.StructType([schema[n] for n in names])
        parts.append(spark.read.schema(layout).options(**options)
                     .option("header", True)
                     .option("enforceSchema", False)
                     .option("mode", "FAILFAST")
                     .csv(wanted if len(layouts) == 1 else alike)
                     .select(*source, *[F.col(f.name) if f.name in names
                                        else F.lit(None).cast(f.dataType).alias(f.name) for f in schema]))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with a header, inferring column types and keeping column order.

    Inference costs one extra pass over the files; prefer :func:`read_csv`
    for production loads.
    """
    return (spark.read.option("header", True)
            .option("inferSchema", True)
            .option("mode", "FAILFAST")
            .csv(path))


def dated_path(base: str, name: str, run_date: dt.date) -> str:
    """The folder ``<base>/<name>_<yyyyMMdd>`` for a run date."""
    return os.path.join(base, f"{name}_{run_date:%Y%m%d}")


def write_parquet_dated(df: DataFrame, base: str, name: str, run_date: dt.date) -> str:
    """Write ``df`` to ``<base>/<name>_<yyyyMMdd>``, replacing that folder on a rerun.

    Each task writes its own part files; nothing is gathered on one machine.
    Folders of other run dates are untouched.  Returns the folder path.
    """
    path = dated_path(base, name, run_date)
    df.write.mode("overwrite").parquet(path)
    return path
