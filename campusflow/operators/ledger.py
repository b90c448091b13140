"""Export-once protocol for the student-charges export.

An export run has two writes: the batch of journal lines and the ledger rows
that mark those transactions as sent. Without a transaction spanning both,
the order decides what a crash can do. Here the batch is written first, to a
folder of its own, and committed with a ``_SUCCESS`` marker; the ledger rows
are then derived from the committed batch files. Every run first finishes
any committed batch that has no ledger rows yet, so a crash between the two
writes never loses or repeats an export. One writer runs at a time.

Every write goes to a fresh ``attempt=<uuid>`` folder below its batch folder
and counts once Spark has put its ``_SUCCESS`` marker there; readers take the
first committed attempt. A crashed attempt is simply ignored, so a retry never
has to delete or overwrite anything.

State layout under ``state_root``::

    batches/batch_id=<id>/attempt=<uuid>/    journal lines of a run (Parquet)
    ledger/batch_id=<id>/attempt=<uuid>/     tranid, job_time, trandate, import_time
    rejects/batch_id=<id>/attempt=<uuid>/    eligible rows whose account code cannot be mapped
    exports/student_charges_<id>_<yyyyMMdd>.csv/attempt=<uuid>/   the CSV sent onwards, dated by run
    snapshot/      all older ledger rows in one table
    settled/       the batches whose ledger rows the snapshot holds, laid out as above

Every run looks into each folder of ``batches`` and ``ledger``. Once ``COMPACT_AFTER``
have come together, their ledger rows join the snapshot and the folders move to
``settled``, so that a run's cost does not grow with the number of runs before it.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.functions.dates import as_timestamp, ts_lit
from campusflow.functions.finance import reject_reason
from campusflow.operators.file_moves import MoveJournal
from campusflow.operators.versions import VersionedTable
from campusflow.plans.finance import JOURNAL_COLUMNS, daily_runs, eligible, journal_lines, mappable, unexported
from campusflow.plans.files import retention_plan
from campusflow.session import stored
from campusflow.sources.sinks import csv_sink
from campusflow.sources.tables import read_table

LEDGER_COLUMNS = ["tranid", "job_time", "trandate", "import_time"]
EXPORT_RETENTION_DAYS = 5
COMPACT_AFTER = 50


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    _, p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def new_attempt(path: str) -> str:
    """A fresh attempt folder below ``path`` for one write."""
    return f"{path.rstrip('/')}/attempt={uuid.uuid4().hex}"


def write_attempt(df: DataFrame, path: str) -> str:
    """Write ``df`` as Parquet into a new attempt folder below ``path``; returns that folder."""
    target = new_attempt(path)
    df.write.mode("errorifexists").parquet(target)
    return target


def committed_attempt(spark: SparkSession, path: str) -> str | None:
    """The first attempt folder below ``path`` that carries a ``_SUCCESS`` marker, if any."""
    jvm, p, fs = _fs(spark, path)
    if not fs.exists(p):
        return None
    names = sorted(st.getPath().getName() for st in fs.listStatus(p)
                   if st.isDirectory() and st.getPath().getName().startswith("attempt="))
    for name in names:
        if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/{name}/_SUCCESS")):
            return f"{path.rstrip('/')}/{name}"
    return None


def committed_children(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Values of sub-folders ``<prefix><value>`` that hold a committed attempt."""
    _, p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith(prefix) and committed_attempt(spark, f"{path.rstrip('/')}/{name}"):
            out.append(name[len(prefix):])
    return sorted(out)


def read_committed(spark: SparkSession, path: str, prefix: str, values: list[str]) -> DataFrame:
    """The committed attempts of ``<path>/<prefix><value>`` for each value, read as one table."""
    return spark.read.parquet(*[committed_attempt(spark, f"{path.rstrip('/')}/{prefix}{v}") for v in values])


def list_names(spark: SparkSession, path: str) -> list[str]:
    _, p, fs = _fs(spark, path)
    return sorted(st.getPath().getName() for st in fs.listStatus(p)) if fs.exists(p) else []


def ledger_rows(batch: DataFrame, as_of) -> DataFrame:
    return batch.select(F.col("tranid"), F.col("JOB_TIME").alias("job_time"),
                        F.col("trans_dte").alias("trandate"), ts_lit(as_of).alias("import_time"))


class ChargeExport:
    """The export job over a state folder; see the module notes."""

    def __init__(self, spark: SparkSession, state_root: str):
        self.spark = spark
        self.root = state_root.rstrip("/")
        self.snapshot = VersionedTable(spark, f"{self.root}/snapshot")

    def path(self, kind: str, batch_id: str | None = None) -> str:
        return f"{self.root}/{kind}" + (f"/batch_id={batch_id}" if batch_id else "")

    def read(self, kind: str, batch_ids: list[str]) -> DataFrame:
        return read_committed(self.spark, self.path(kind), "batch_id=", batch_ids)

    def own_ledger(self) -> DataFrame | None:
        ids = committed_children(self.spark, self.path("ledger"), "batch_id=")
        parts = [self.read("ledger", ids)] if ids else []
        if self.snapshot.versions():
            parts.append(self.snapshot.read())
        return reduce(DataFrame.unionByName, [part.select(*LEDGER_COLUMNS) for part in parts]) if parts else None

    def compact(self) -> int:
        """Settle the logged batches if there are many; returns how many.

        The snapshot is published first. Until their folders have moved, its rows are in
        the ledger twice, which changes nothing.
        """
        journal = MoveJournal(self.spark, self.root, "compactions")
        last = journal.finish()
        ids = committed_children(self.spark, self.path("ledger"), "batch_id=")
        if len(ids) < COMPACT_AFTER:
            return 0
        self.snapshot.write(self.own_ledger(), (self.snapshot.versions() or [0])[-1], f"ledger up to batch {ids[-1]}")
        moves = [(f"{kind}/batch_id={b}", f"settled/{kind}/batch_id={b}") for b in ids for kind in ("batches", "ledger")]
        journal.commit(self.spark.createDataFrame(moves, "source string, target string"), last, f"{len(ids)} batches")
        journal.finish()
        return len(ids)

    def ledger(self, start_ledger: DataFrame) -> DataFrame:
        own = self.own_ledger()
        base = start_ledger.select(*LEDGER_COLUMNS)
        return base if own is None else base.unionByName(own)

    def batch_as_of(self, batch_id: str):
        meta = self.read("batches", [batch_id]).select("run_as_of").limit(1).collect()
        return meta[0]["run_as_of"] if meta else None

    def export_folder(self, batch_id: str, as_of) -> str:
        return f"{self.root}/exports/student_charges_{batch_id}_{as_timestamp(as_of):%Y%m%d}.csv"

    def write_export(self, batch: DataFrame, batch_id: str, as_of) -> str:
        return csv_sink(batch.select(*JOURNAL_COLUMNS), new_attempt(self.export_folder(batch_id, as_of)),
                        order_by=["JOB_TIME", "tranid"])

    def recover(self, write_csv: bool = True) -> list[str]:
        """Finish committed batches that lack ledger rows; returns their ids.

        Their export file is written again first when its earlier attempt did
        not finish, then the ledger rows are derived from the batch.
        """
        batches = set(committed_children(self.spark, self.path("batches"), "batch_id="))
        logged = set(committed_children(self.spark, self.path("ledger"), "batch_id="))
        done = []
        for b in sorted(batches - logged):
            batch = self.read("batches", [b])
            if write_csv:
                as_of = self.batch_as_of(b)
                if as_of is not None and committed_attempt(self.spark, self.export_folder(b, as_of)) is None:
                    self.write_export(batch, b, as_of)
            rows = batch.select(F.col("tranid"), F.col("JOB_TIME").alias("job_time"),
                                F.col("trans_dte").alias("trandate"), F.col("run_as_of").alias("import_time"))
            write_attempt(rows, self.path("ledger", b))
            done.append(b)
        return done

    def run(self, trans: DataFrame, start_ledger: DataFrame, as_of, batch_id: str | None = None,
            write_csv: bool = True, stop_after_batch: bool = False) -> dict:
        """One export run at ``as_of``. Returns paths and counts of what it wrote.

        ``stop_after_batch`` ends the run between the two writes, the way a
        crash would, so recovery can be exercised.
        """
        recovered = self.recover(write_csv)
        self.compact()
        ts = as_timestamp(as_of)
        batch_id = batch_id or f"{ts:%Y%m%d%H%M%S}-{uuid.uuid4().hex[:8]}"
        ledger = self.ledger(start_ledger)
        candidates = stored(eligible(trans, as_of), "charge-candidates")
        rejects = (candidates.select("appid", "acct_cde", reject_reason("acct_cde").alias("reason"))
                   .filter(F.col("reason").isNotNull()))
        new = unexported(mappable(candidates), ledger, ids_within=candidates)
        lines = journal_lines(new, extra=("trans_dte",))
        # Rejects go first: once the batch is committed, a restart only completes the ledger.
        write_attempt(rejects, self.path("rejects", batch_id))
        batch_path = write_attempt(lines.withColumn("run_as_of", ts_lit(ts)), self.path("batches", batch_id))
        batch = self.spark.read.parquet(batch_path)
        export_path = None
        if write_csv:
            export_path = self.write_export(batch, batch_id, ts)
        if stop_after_batch:
            return {"batch_id": batch_id, "batch": batch_path, "ledger": None,
                    "export": export_path, "recovered": recovered}
        ledger_path = write_attempt(ledger_rows(batch, ts), self.path("ledger", batch_id))
        return {"batch_id": batch_id, "batch": batch_path, "ledger": ledger_path, "export": export_path,
                "recovered": recovered, "rows": batch.count()}

    def exported(self) -> DataFrame | None:
        """All journal lines exported by this state folder's committed batches."""
        folders = [(folder, b) for folder in (self.path("batches"), f"{self.root}/settled/batches") for b in committed_children(self.spark, folder, "batch_id=")]
        if not folders:
            return None
        return self.spark.read.parquet(*[committed_attempt(self.spark, f"{folder}/batch_id={b}") for folder, b in folders]).select(*JOURNAL_COLUMNS)

    def retention(self, as_of, days: int = EXPORT_RETENTION_DAYS) -> DataFrame:
        """Export files labelled expired or kept by the date in their names."""
        folder = f"{self.root}/exports"
        listing = self.spark.createDataFrame([(folder, n) for n in list_names(self.spark, folder)],
                                             "folder string, file_name string")
        return retention_plan(listing, "", as_of, days)

    def retire(self, as_of, days: int = EXPORT_RETENTION_DAYS) -> int:
        """Move export files older than ``days`` to the folder ``retired``; returns how many.

        Their lines stay in the batches, so nothing is exported again.
        """
        journal = MoveJournal(self.spark, self.root, "retirements")
        last = journal.finish()
        expired = self.retention(as_of, days).filter("status = 'expired'")
        moves = stored(expired.select(F.concat(F.lit("exports/"), "file_name").alias("source"), F.concat(F.lit("retired/"), "file_name").alias("target")), "retired-exports")
        if moves.isEmpty():
            return 0
        journal.commit(moves, last, f"exports older than {days} days at {as_of}")
        journal.finish()
        return moves.count()


def export_charges(spark: SparkSession, root: str, state_root: str, as_of, last=None) -> list[str]:
    """Export and log the charges of ``as_of``, or of every nightly run from then to ``last``.

    ``state_root`` is kept from run to run. Export files past their retention are moved out of
    the export folder first. Returns the CSV folders written, one for each run.
    """
    job = ChargeExport(spark, state_root)
    job.retire(as_of)
    trans, ledger = read_table(spark, root, "trans_hist"), read_table(spark, root, "charge_log")
    return [job.run(trans, ledger, at)["export"] for at in daily_runs(as_of, last or as_of)]
