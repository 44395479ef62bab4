"""Named catalog tables and views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelspark.session import COMPRESSION


def _writer(df: DataFrame, location: str | None, fmt: str = "parquet"):
    writer = df.write.format(fmt).option("compression", COMPRESSION)
    if location is not None:
        writer = writer.option("path", location)
    return writer


def table_exists(spark: SparkSession, name: str) -> bool:
    """Whether the catalog has a table or view called ``name``."""
    return spark.catalog.tableExists(name)


def overwrite_table(df: DataFrame, name: str, location: str | None = None) -> None:
    """Create table ``name`` from ``df``, or replace all its rows and schema."""
    _writer(df, location).mode("overwrite").saveAsTable(name)


def append_table(df: DataFrame, name: str, location: str | None = None) -> None:
    """Append ``df`` to table ``name``, creating it if absent."""
    _writer(df, location).mode("append").saveAsTable(name)


def create_table_if_absent(spark: SparkSession, name: str, schema,
                           location: str | None = None,
                           partition_by: tuple[str, ...] = ()) -> bool:
    """Create an empty table with ``schema`` unless ``name`` exists; True if created.

    An existing table keeps its rows and schema.
    """
    if table_exists(spark, name):
        return False
    empty = spark.createDataFrame([], schema)
    writer = _writer(empty, location).mode("ignore")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)
    return True


def read_named(spark: SparkSession, name: str) -> DataFrame:
    """Read the named table."""
    return spark.table(name)


def register_view(df: DataFrame, view_name: str) -> None:
    """Expose ``df`` to SQL as the temporary view ``view_name``."""
    df.createOrReplaceTempView(view_name)


def sql_over_view(spark: SparkSession, df: DataFrame, view_name: str, query: str,
                  args: dict | None = None) -> DataFrame:
    """Register ``df`` as ``view_name`` and answer ``query`` (optionally parameterised)."""
    register_view(df, view_name)
    return spark.sql(query, args=args)
