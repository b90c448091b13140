"""Continuous student-charges export: each transaction id exported once.

Every micro-batch of arriving transactions runs the export rules with one
fixed ``as_of``, removes ids already in the starting ledger or exported by an
earlier micro-batch, and writes its journal lines to a folder named by the
micro-batch id before appending its ledger rows. A micro-batch that is
replayed after a restart finds its committed output and only completes the
ledger, so nothing is lost or exported twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from campusflow.operators.ledger import ChargeExport, committed_attempt
from campusflow.plans.finance import FINANCE_AS_OF, journal_lines
from campusflow.session import work_dir
from campusflow.sources.tables import read_table
from campusflow.streaming.sources import table_stream


def charge_batch_writer(spark: SparkSession, state_root: str, start_ledger: DataFrame, as_of):
    job = ChargeExport(spark, state_root)

    def write(batch: DataFrame, epoch: int) -> None:
        batch_id = f"{epoch:012d}"
        if committed_attempt(spark, job.path("batches", batch_id)):
            job.recover()
            return
        job.run(batch, start_ledger, as_of, batch_id=batch_id, write_csv=True)

    return write


def run_charge_stream(spark: SparkSession, stream: DataFrame, start_ledger: DataFrame, state_root: str,
                      checkpoint: str, as_of=FINANCE_AS_OF):
    """Run the export over ``stream`` until it has consumed what is available."""
    query = (stream.writeStream.foreachBatch(charge_batch_writer(spark, state_root, start_ledger, as_of))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def exported_lines(spark: SparkSession, state_root: str, like: DataFrame) -> DataFrame:
    """Everything the stream exported; empty (with the journal columns) before the first batch."""
    out = ChargeExport(spark, state_root).exported()
    return out if out is not None else journal_lines(like.limit(0))


def student_charges_stream(spark: SparkSession, root: str, as_of=FINANCE_AS_OF) -> DataFrame:
    """Stream the transaction table through the export and return everything it exported."""
    state = work_dir(spark, "charges_stream")
    run_charge_stream(spark, table_stream(spark, root, "trans_hist"), read_table(spark, root, "charge_log"),
                      f"{state}/state", f"{state}/checkpoint", as_of)
    return exported_lines(spark, f"{state}/state", read_table(spark, root, "trans_hist"))
