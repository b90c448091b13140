"""Payroll drops consumed as they land, each file exactly once.

Each micro-batch takes the payroll files that arrived, minus any file already
consumed (by folder, name and modification time: a streaming deduplication
whose keys live in Spark's state store, so no micro-batch re-reads what
earlier ones consumed), and stores its rows as
``map<header name, value>`` under a folder named by the micro-batch id, with
the column layout it saw. Keeping rows as maps means column names that differ
only in case never collide in storage; the merged view rebuilds the columns
in first-seen order. Each micro-batch also writes its own merged CSV, named
with the run date and the micro-batch id. A micro-batch takes all files that are
waiting: its jobs have as many tasks for one file as for many, and each task
reports to the driver.

Every write lands in a fresh attempt folder and counts once committed, and the
list of consumed files is written last, so a micro-batch replayed after a
restart either finds itself done or starts over without touching an earlier
attempt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from campusflow.functions.dates import as_date
from campusflow.operators.ledger import committed_attempt, committed_children, new_attempt, read_committed, write_attempt
from campusflow.plans.files import PAYROLL_AS_OF, payroll_files
from campusflow.session import case_sensitive, work_dir
from campusflow.sources.landed import csv_row_maps, header_names
from campusflow.sources.sinks import csv_sink
from campusflow.streaming.sources import table_stream

FILE_KEY = ["folder", "file_name", "modified_at"]


def _paths(root: str):
    return {k: f"{root.rstrip('/')}/{k}" for k in ("rows", "layout", "consumed", "merged")}


def payroll_batch_writer(spark: SparkSession, state_root: str, as_of=PAYROLL_AS_OF):
    paths = _paths(state_root)
    day = as_date(as_of).strftime("%Y%m%d")

    def write(batch: DataFrame, epoch: int) -> None:
        bid = f"batch_id={epoch:012d}"
        if committed_attempt(spark, f"{paths['consumed']}/{bid}"):
            return
        drops = batch.select("file_id", "file_name", "folder", "modified_at", "content").persist()
        rows = write_attempt(csv_row_maps(drops), f"{paths['rows']}/{bid}")
        layout = write_attempt(header_names(drops), f"{paths['layout']}/{bid}")
        if drops.limit(1).count():
            own = case_sensitive(spark)
            csv_sink(_aligned(own.read.parquet(rows), own.read.parquet(layout)), new_attempt(f"{paths['merged']}/payroll_{day}_{epoch:012d}"))
        write_attempt(drops.select(*FILE_KEY), f"{paths['consumed']}/{bid}")
        drops.unpersist()

    return write


def _aligned(rows: DataFrame, layout: DataFrame) -> DataFrame:
    """Rows stored as maps with a column for each header name, in first-seen order."""
    names = [r["name"] for r in layout.groupBy("name").agg(F.min(F.struct("file_id", "pos")).alias("f"))
             .orderBy("f").select("name").collect()]
    return rows.select(*[F.col("row")[n].alias(n) for n in names])


def merged_rows(spark: SparkSession, state_root: str) -> DataFrame:
    """All consumed rows with columns aligned by header name, first-seen order."""
    spark = case_sensitive(spark)
    paths = _paths(state_root)
    done = committed_children(spark, paths["consumed"], "batch_id=")
    if not done:
        return spark.createDataFrame([], StructType([]))
    rows = read_committed(spark, paths["rows"], "batch_id=", done)
    layout = read_committed(spark, paths["layout"], "batch_id=", done)
    return _aligned(rows, layout)


def run_payroll_stream(spark: SparkSession, stream: DataFrame, state_root: str, checkpoint: str,
                       as_of=PAYROLL_AS_OF):
    drops = payroll_files(stream).dropDuplicates(FILE_KEY)
    query = (drops.writeStream.foreachBatch(payroll_batch_writer(spark, state_root, as_of))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def payroll_drop_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream landed files through the payroll consumer and return the merged rows."""
    state = work_dir(spark, "payroll_stream")
    run_payroll_stream(spark, table_stream(spark, root, "landed_files"), f"{state}/state", f"{state}/checkpoint")
    return merged_rows(spark, f"{state}/state")
