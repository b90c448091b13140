"""The payroll transfer on a folder of real files.

New drops in ``payroll/incoming`` are merged into ``payroll/merged/Payroll_yyyyMMdd.csv``.
The drops then go to ``payroll/archive`` under dated names, with a copy of the merged
rows beside them, and archived files past their retention leave the archive. Merged rows
are written to a draft first. The run counts once its list of moves is published, and the
drafts take their names together with all other moves. A run that broke off before that
left the drops where they were; one that broke off later is completed by the next.

Drops whose name the archive holds already go to ``payroll/discarded``, and expired files
to ``payroll/expired``, each below the number of the run. Emptying those two is left to people.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.functions.dates import as_date
from campusflow.operators.file_moves import MoveJournal
from campusflow.operators.ledger import exists, list_names
from campusflow.plans.files import PAYROLL_ARCHIVE, PAYROLL_INCOMING, merge_drops, payroll_files, transfer_outcomes
from campusflow.session import case_sensitive, stored
from campusflow.sources.landed import files_at
from campusflow.sources.sinks import csv_sink

MERGED = "payroll/merged"
OUTCOME = ["folder", "file_name", "archive_name", "status", "rows_merged"]


def _files(spark: SparkSession, root: str) -> DataFrame:
    """Incoming files with their text, and the names in the archive."""
    incoming = files_at(spark, f"{root}/{PAYROLL_INCOMING}").filter("folder = ''").withColumn("folder", F.lit(PAYROLL_INCOMING))
    # Spark reads no files whose names start with "_"; they are markers without rows.
    names = [(PAYROLL_INCOMING, name) for name in list_names(spark, f"{root}/{PAYROLL_INCOMING}") if name.startswith("_")]
    names += [(PAYROLL_ARCHIVE, name) for name in list_names(spark, f"{root}/{PAYROLL_ARCHIVE}") if not name.startswith(".")]
    return incoming.unionByName(spark.createDataFrame(names, "folder string, file_name string"), allowMissingColumns=True)


def _drafts(spark: SparkSession, root: str, drops: DataFrame, day: str, archived: set[str]) -> list[tuple[str, str]]:
    """Write the merged rows as drafts; returns each draft and the place it is for."""
    taken, name, n = set(list_names(spark, f"{root}/{MERGED}")), f"Payroll_{day}.csv", 0
    while name in taken:
        n += 1
        name = f"Payroll_{n}_{day}.csv"
    merged = stored(merge_drops(drops), "payroll-merged")
    draft, places = f"payroll/drafts/{uuid.uuid4().hex}", [f"{MERGED}/{name}"]
    if name not in archived:
        places.append(f"{PAYROLL_ARCHIVE}/{name}")
    for i, _ in enumerate(places):
        csv_sink(merged, f"{root}/{draft}-{i}")
    return [(f"{draft}-{i}", place) for i, place in enumerate(places)]


def plan_transfer(spark: SparkSession, root: str, as_of, run: int) -> DataFrame | None:
    """What run number ``run`` does with every payroll file below ``root``, and its moves; None if nothing came in."""
    files, day = _files(spark, root), as_date(as_of).strftime("%Y%m%d")
    if files.filter(F.col("folder") == PAYROLL_INCOMING).select("file_name").isEmpty():
        return None
    outcomes = stored(transfer_outcomes(files, as_of), "payroll-outcomes")
    place = (F.when(F.col("status") == "archived", F.concat(F.lit(f"{PAYROLL_ARCHIVE}/"), "archive_name"))
             .when(F.col("status") != "kept", F.concat(F.lit("payroll/"), "status", F.lit(f"/{run}/"), "file_name")))
    moves = outcomes.select(*OUTCOME, F.concat_ws("/", "folder", "file_name").alias("source"), place.alias("target"))
    drops = payroll_files(files)
    if drops.select("file_id").isEmpty():
        return moves
    # The copy in the archive takes the same name, which a drop of this run may hold as well.
    merged = F.col("archive_name").startswith("Payroll_") & F.col("status").isin("archived", "kept", "expired")
    archived = {r.archive_name for r in outcomes.filter(merged).select("archive_name").collect()}
    drafts = spark.createDataFrame(_drafts(spark, root, drops, day, archived), "source string, target string")
    return moves.unionByName(drafts.withColumn("status", F.lit("merged")), allowMissingColumns=True)


def transfer_payroll_folder(spark: SparkSession, root: str, as_of) -> DataFrame | None:
    """Run the transfer of ``as_of`` below ``root``; returns what happened to every file, or None if nothing came in.

    First completes a run that broke off. Of two runs at the same time, one raises
    ``Overtaken`` and moves nothing.
    """
    own, root = case_sensitive(spark), root.rstrip("/")
    journal = MoveJournal(own, root, "payroll/runs")
    last = journal.finish()
    if not exists(own, f"{root}/{PAYROLL_INCOMING}"):
        return None
    moves = plan_transfer(own, root, as_of, last + 1)
    if moves is None:
        return None
    number = journal.commit(moves, last, f"payroll transfer of {as_date(as_of)}")
    journal.finish()
    return journal.lists.read(number).filter("status <> 'merged'").select(*OUTCOME)
