"""Parquet tables of the student-information, directory and file systems."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of a data folder, stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def jdbc_scan(spark: SparkSession, url: str, table_or_query: str,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int = 8,
              properties: dict | None = None) -> DataFrame:
    """Read a table or a ``(SELECT ...) alias`` query from a database over JDBC.

    With a numeric ``partition_column`` and bounds the read is split into
    ``num_partitions`` range queries that executors run in parallel; the column
    names come from the result set metadata.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table_or_query)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound))
                  .option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    return reader.load()


# The student-information tables the integration jobs read.
SOURCE_TABLES = ("trans_hist", "name_master", "section_master", "course_hist")


def table_summary(name: str, df: DataFrame) -> DataFrame:
    """One row for a table: its name, column names in order, column count and row count."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), F.lit(",".join(df.columns)).alias("columns"),
        F.lit(len(df.columns)).alias("column_count"), "row_count")


def source_table_read(spark: SparkSession, root: str, tables=SOURCE_TABLES) -> DataFrame:
    """Read each source table and report its column names and row count.

    The per-table counts are unioned into one plan, so a single job scans all
    tables at once, each split over many tasks. A live database is read the
    same way by passing ``jdbc_scan`` results to :func:`table_summary`.
    """
    parts = [table_summary(name, read_table(spark, root, name)) for name in tables]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
