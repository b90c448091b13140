"""The seven course-feed files, as the learning-management system imports them.

Every run writes its files to a folder of its own and then adds one line to the table
``runs``. The newest run listed there is the current one, so a run replaces the files
before it in one step, a crashed run changes nothing, and nothing is ever deleted.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, TimestampNTZType, TimestampType

from campusflow.functions.text import code_key
from campusflow.operators.changes import count_differences
from campusflow.plans.course_feed import (COURSE_FEED_AS_OF, HEADERS, PLACEHOLDER_INSTRUCTOR, PLACEHOLDER_MAILBOX,
                                          course_feed_extracts)
from campusflow.session import stored, work_dir

# Run dates that the registered comparison of two feeds takes, a week apart.
PREVIOUS_RUN, NEXT_RUN = "2024-08-05", "2024-08-12"
#: monotonically_increasing_id() holds the partition above this many bits and the row in it below.
ROW_BITS = 33


def file_name(extract: str) -> str:
    return extract.replace("_", "-") + ".csv"


def csv_field(field: StructField) -> Column:
    """A column as CSV text: quoted only where it must be, NULL empty, spaces kept."""
    text = F.col(field.name).cast("string")
    if isinstance(field.dataType, (TimestampType, TimestampNTZType)):
        text = F.regexp_replace(F.date_format(field.name, "yyyy-MM-dd HH:mm:ss.SSSSSS"), r"\.0{6}$", "")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(text.rlike(r'[,"\r\n]'), quoted).otherwise(text), F.lit(""))


def csv_lines(tables: dict[str, DataFrame]) -> DataFrame:
    """The rows of all tables as CSV text: file_name and record, without headers."""
    return reduce(DataFrame.union, [df.select(F.lit(file_name(name)).alias("file_name"), F.concat_ws(",", *map(csv_field, df.schema)).alias("record"))
                                    for name, df in tables.items()])


def csv_records(tables: dict[str, DataFrame], labels: dict[str, dict[str, str]]) -> DataFrame:
    """The records of one CSV file per table: file_name, position (1 is the header) and record.

    Rows keep their table's order. They are numbered without a global window: each partition
    numbers its own rows, and the partitions' sizes give where each of them begins.
    """
    rows = stored(csv_lines(tables).withColumn("at", F.monotonically_increasing_id()), "csv-records")
    rows = rows.withColumn("part", F.shiftright("at", ROW_BITS))
    earlier = Window.partitionBy("file_name").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("file_name", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
              .select("file_name", "part", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
    numbered = rows.join(starts, ["file_name", "part"]).select(
        "file_name", (F.col("before") + F.col("at") - F.col("first") + 2).alias("position"), "record")
    headers = [(file_name(name), 1, ",".join(labels[name][c] for c in df.columns)) for name, df in tables.items()]
    return rows.sparkSession.createDataFrame(headers, numbered.schema).union(numbered)


def write_course_feed(spark: SparkSession, root: str, out_root: str, as_of=COURSE_FEED_AS_OF,
                      placeholder: int = PLACEHOLDER_INSTRUCTOR, mailbox: str = PLACEHOLDER_MAILBOX) -> DataFrame:
    """Write the seven files of one run date under ``out_root``, in place of an earlier run's; returns their records.

    A file is a folder of text parts that follow one another in name order.
    """
    tables = course_feed_extracts(spark, root, as_of, placeholder, mailbox)
    tables["students"] = tables["students"].orderBy(code_key("last_name").asc_nulls_first())
    records = stored(csv_records(tables, HEADERS), "course-feed-records")
    run = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"

    def write(name: str) -> None:
        (records.where(F.col("file_name") == name).orderBy("position").select("record")
         .write.option("lineSep", "\r\n").text(f"{out_root.rstrip('/')}/{run}/{name}"))

    with ThreadPoolExecutor(len(tables)) as pool:
        list(pool.map(write, map(file_name, tables)))
    spark.createDataFrame([(run, str(as_of))], "run string, as_of string").write.mode("append").parquet(f"{out_root.rstrip('/')}/runs")
    return records


def current_course_feed(spark: SparkSession, out_root: str) -> str:
    """Folder with the files of the newest complete run under ``out_root``."""
    newest = spark.read.parquet(f"{out_root.rstrip('/')}/runs").agg(F.max("run")).first()[0]
    return f"{out_root.rstrip('/')}/{newest}"


def course_feed_bundle_files(spark: SparkSession, root: str, as_of=COURSE_FEED_AS_OF,
                             placeholder: int = PLACEHOLDER_INSTRUCTOR, mailbox: str = PLACEHOLDER_MAILBOX) -> DataFrame:
    """Write the seven course-feed files and return every record in them."""
    return write_course_feed(spark, root, work_dir(spark, "course_feed"), as_of, placeholder, mailbox)


def course_feed_bundle(spark: SparkSession, root: str, as_of=COURSE_FEED_AS_OF) -> DataFrame:
    """Write the seven course-feed files and report the rows in each, without its header."""
    extract = F.translate(F.regexp_replace("file_name", r"\.csv$", ""), "-", "_")
    return (course_feed_bundle_files(spark, root, as_of).groupBy(extract.alias("extract"))
            .agg((F.count("*") - 1).alias("row_count")))


def course_feed_changes(spark: SparkSession, root: str, previous=PREVIOUS_RUN, as_of=NEXT_RUN,
                        placeholder: int = PLACEHOLDER_INSTRUCTOR, mailbox: str = PLACEHOLDER_MAILBOX) -> DataFrame:
    """Records that the files of two run dates hold a different number of times, to check what the receiver adds and removes."""
    old, new = (csv_lines(course_feed_extracts(spark, root, at, placeholder, mailbox)) for at in (previous, as_of))
    return count_differences(old, new)
