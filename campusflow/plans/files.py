"""Landed-file jobs: payroll drops, export retention, manifests and billing.

Payroll drops are CSV files whose headers differ in order, case and columns;
every data line is aligned to its own file's header by name before the files
are merged, so values never shift columns. Retention and archiving decisions
are computed as tables from the file listing and the dates in file names.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.functions.dates import as_date, filename_date, stamp_filename
from campusflow.functions.text import collapse_spaces
from campusflow.operators.relational import top_k
from campusflow.session import case_sensitive
from campusflow.sources.landed import (csv_lines, csv_rows, file_manifest as manifest_of, in_folder,
                                       under_prefix, visible_files)
from campusflow.sources.sinks import csv_sink
from campusflow.sources.tables import read_table

PAYROLL_INCOMING = "payroll/incoming"
PAYROLL_ARCHIVE = "payroll/archive"
# Run date of the payroll transfer used by the registered queries.
PAYROLL_AS_OF = "2024-10-12"
# Retention of finance exports and archived payroll files, in days.
EXPORT_PREFIX = "exports/finance"
EXPORT_RETENTION_DAYS = 5
PAYROLL_RETENTION_DAYS = 60
RETENTION_AS_OF = "2024-12-31"
# Insurer spelling fixes, applied to names already lower-cased with spaces removed.
INSURER_CORRECTIONS = {"unitedhealtcare": "unitedhealthcare"}
TOP_INSURERS = 10


def _landed(spark, root):
    return read_table(spark, root, "landed_files")


# ---------------------------------------------------------------- payroll

def payroll_files(files: DataFrame) -> DataFrame:
    return visible_files(in_folder(files, PAYROLL_INCOMING))


def merge_drops(drops: DataFrame) -> DataFrame:
    """All data lines of the drops, aligned by header name; duplicates kept."""
    return csv_rows(drops, keep=(), line_no=False)


def payroll_consolidate(spark: SparkSession, root: str) -> DataFrame:
    """Every payroll drop merged into one dataset, columns aligned by header name."""
    return merge_drops(payroll_files(_landed(case_sensitive(spark), root)))


def payroll_header_groups(spark: SparkSession, root: str) -> DataFrame:
    """Files and data rows per distinct header line."""
    drops = payroll_files(_landed(spark, root))
    lines = F.split(F.col("content"), r"\r?\n")
    per_file = drops.select(
        F.element_at(lines, 1).alias("header"),
        F.size(F.filter(F.slice(lines, 2, F.greatest(F.size(lines) - 1, F.lit(0))),
                        lambda x: F.trim(x) != "")).alias("n"))
    return per_file.groupBy("header").agg(F.count(F.lit(1)).alias("files"),
                                         F.sum("n").cast("bigint").alias("data_rows"))


def build_archive_plan(files: DataFrame, as_of) -> DataFrame:
    day = as_date(as_of).strftime("%Y%m%d")
    incoming = in_folder(files, PAYROLL_INCOMING).select(
        "file_name", stamp_filename("file_name", day).alias("archive_name"))
    archived = in_folder(files, PAYROLL_ARCHIVE).select(F.col("file_name").alias("archive_name"),
                                                        F.lit(True).alias("_exists")).distinct()
    return (incoming.join(archived, "archive_name", "left")
            .select("file_name", "archive_name",
                    F.when(F.col("_exists"), F.lit("discard")).otherwise(F.lit("archive")).alias("action")))


def payroll_archive_plan(spark: SparkSession, root: str, as_of=PAYROLL_AS_OF) -> DataFrame:
    """Archive name of each incoming payroll file, and whether that name is already archived."""
    return build_archive_plan(_landed(spark, root), as_of)


def retention_plan(files: DataFrame, prefix: str, as_of, days: int) -> DataFrame:
    """Files under ``prefix`` labelled expired, kept or undated by their name date."""
    cutoff = F.date_sub(F.lit(as_date(as_of)), days)
    fd = filename_date("file_name")
    return (under_prefix(files, prefix)
            .select("folder", "file_name", fd.alias("file_date"))
            .withColumn("status", F.when(F.col("file_date").isNull(), F.lit("undated"))
                        .when(F.col("file_date") < cutoff, F.lit("expired")).otherwise(F.lit("kept"))))


def export_retention_plan(spark: SparkSession, root: str, prefix: str = EXPORT_PREFIX,
                          as_of=RETENTION_AS_OF, days: int = EXPORT_RETENTION_DAYS) -> DataFrame:
    """Dated export files labelled expired or kept for a retention in days."""
    return retention_plan(_landed(spark, root), prefix, as_of, days)


def file_manifest(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """Visible landed files under a folder prefix, with the date in their names."""
    return manifest_of(_landed(spark, root), prefix)


def write_merged_csv(spark: SparkSession, merged: DataFrame, path: str) -> str:
    """Write merged payroll rows as CSV; header names that differ only by case stay apart."""
    previous = spark.conf.get("spark.sql.caseSensitive")
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        return csv_sink(merged, path)
    finally:
        spark.conf.set("spark.sql.caseSensitive", previous)


def transfer_outcomes(files: DataFrame, as_of) -> DataFrame:
    """What a first transfer does with each incoming and archived payroll file, and the rows it merges."""
    incoming = in_folder(files, PAYROLL_INCOMING).select(
        "file_id", "folder", "file_name", stamp_filename("file_name", as_date(as_of).strftime("%Y%m%d")).alias("archive_name"))
    archived = in_folder(files, PAYROLL_ARCHIVE)
    held = archived.select(F.col("file_name").alias("archive_name"), F.lit(True).alias("held")).distinct()
    first = incoming.groupBy("archive_name").agg(F.min("file_name").alias("first_name"))
    discarded = F.col("held") | (F.col("file_name") != F.col("first_name"))
    moved = (incoming.join(first, "archive_name").join(held, "archive_name", "left")
             .join(payroll_line_counts(files), "file_id", "left")
             .select("folder", "file_name", "archive_name", F.when(discarded, "discarded").otherwise("archived").alias("status"),
                     F.coalesce("count", F.lit(0)).cast("bigint").alias("rows_merged")))
    expired = filename_date("file_name") < F.date_sub(F.lit(as_date(as_of)), PAYROLL_RETENTION_DAYS)
    aged = archived.select("folder", "file_name", F.col("file_name").alias("archive_name"),
                           F.when(expired, "expired").otherwise("kept").alias("status"), F.lit(0).cast("bigint").alias("rows_merged"))
    return moved.unionByName(aged if not incoming.isEmpty() else aged.limit(0))


def payroll_transfer_run(spark: SparkSession, root: str, as_of=PAYROLL_AS_OF) -> DataFrame:
    """Outcome of the payroll transfer for every payroll file; no rows when nothing came in."""
    return transfer_outcomes(_landed(spark, root), as_of)


def transfer_payroll(spark: SparkSession, root: str, out_root: str, as_of=PAYROLL_AS_OF) -> str | None:
    """Merge the payroll drops not merged before; returns the merged file's folder, if there were any."""
    own = case_sensitive(spark)
    return run_payroll_transfer(own, _landed(own, root), out_root, as_of)["merged"]


def run_payroll_transfer(spark: SparkSession, files: DataFrame, out_root: str, as_of=PAYROLL_AS_OF,
                         stop_after_list: bool = False) -> dict:
    """Merge drops not merged before into one CSV dated ``as_of`` under ``out_root``.

    Each run first lists its files under ``out_root/_consumed`` with the name of its
    merged file. They count as consumed once that file is complete, which is one atomic
    step, so a run that broke off at any point neither loses nor repeats rows.
    The output lives outside the input folder. Returns the written paths and
    the archive and retention plans for the caller to act on. ``stop_after_list`` ends
    the run before the merged file, the way a crash would.
    """
    day = as_date(as_of).strftime("%Y%m%d")
    drops = payroll_files(files)
    consumed_path = f"{out_root.rstrip('/')}/_consumed"
    taken = set()
    if _exists(spark, f"{consumed_path}/_SUCCESS"):
        listed = spark.read.parquet(consumed_path)
        runs = [r.merged for r in listed.select("merged").distinct().collect()]
        taken = set(runs)
        complete = [name for name in runs if _exists(spark, f"{out_root.rstrip('/')}/{name}/_SUCCESS")]
        done = listed.filter(F.col("merged").isin(complete)).select("folder", "file_name", "modified_at")
        drops = drops.join(done, ["folder", "file_name", "modified_at"], "left_anti")
    drops = drops.cache()
    result = {"merged": None}
    if drops.limit(1).count():
        name, n = f"Payroll_{day}.csv", 0
        while name in taken or _exists(spark, f"{out_root.rstrip('/')}/{name}"):
            n += 1
            name = f"Payroll_{n}_{day}.csv"
        merged_path = f"{out_root.rstrip('/')}/{name}"
        (drops.select("folder", "file_name", "modified_at", F.lit(name).alias("merged"))
         .write.mode("append").partitionBy("merged").parquet(consumed_path))
        if stop_after_list:
            return result
        write_merged_csv(spark, merge_drops(drops), merged_path)
        result["merged"] = merged_path
    drops.unpersist()
    result["archive_plan"] = build_archive_plan(files, as_of)
    result["retention_plan"] = retention_plan(files, PAYROLL_ARCHIVE, as_of, PAYROLL_RETENTION_DAYS)
    return result


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


# ---------------------------------------------------------------- billing

def billing_rows(files: DataFrame, corrections: dict | None = None) -> DataFrame:
    """Cleaned billing lines: normalised insurer and patient, decimal amounts, reject reason."""
    corrections = INSURER_CORRECTIONS if corrections is None else corrections
    rows = csv_rows(in_folder(files, "billing"), columns=["patient_name", "insurer", "billed", "paid"])
    raw_insurer = F.lower(F.regexp_replace(F.col("insurer"), r"\s", ""))
    insurer = raw_insurer
    if corrections:
        table = F.create_map(*[F.lit(x) for kv in corrections.items() for x in kv])
        insurer = F.coalesce(F.try_element_at(table, raw_insurer), raw_insurer)

    def amount(c):
        return F.trim(F.col(c)).try_cast("decimal(19,2)")

    reason = (F.when(F.col("insurer").isNull() | (F.trim("insurer") == ""), F.lit("blank_insurer"))
              .when(F.concat_ws("", F.trim("patient_name"), F.trim("billed"), F.trim("paid")) == "",
                    F.lit("unparsable_line")))
    return rows.select("file_id", "line_no", insurer.alias("insurer"),
                       F.lower(collapse_spaces("patient_name")).alias("patient"),
                       amount("billed").alias("billed"), amount("paid").alias("paid"),
                       reason.alias("reason"))


def build_billing_report(files: DataFrame, corrections: dict | None = None) -> DataFrame:
    good = billing_rows(files, corrections).filter(F.col("reason").isNull())
    billed = F.sum("billed").cast("decimal(38,2)")
    paid = F.sum("paid").cast("decimal(38,2)")
    return (good.groupBy("insurer")
            .agg(F.count_distinct("patient").alias("patients"), billed.alias("billed"), paid.alias("paid"))
            .withColumn("owed", (F.coalesce(F.col("billed"), F.lit(0)) - F.coalesce(F.col("paid"), F.lit(0)))
                        .cast("decimal(38,2)")))


def billing_report(spark: SparkSession, root: str, corrections: dict | None = None) -> DataFrame:
    """Billed, paid and owed per normalised insurer; ``corrections`` maps spellings to insurers."""
    return build_billing_report(_landed(spark, root), corrections)


def billing_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Billing lines left out of the report, with the reason."""
    return billing_rows(_landed(spark, root)).filter(F.col("reason").isNotNull())


def billing_top_insurers(spark: SparkSession, root: str, k: int = TOP_INSURERS,
                         corrections: dict | None = None) -> DataFrame:
    """The k insurers owed the most, ranked."""
    report = build_billing_report(_landed(spark, root), corrections)
    ranked = top_k(report, k, [F.col("owed").desc(), F.col("insurer").asc()])
    return ranked.select(F.col("rank").cast("int").alias("rank"), "insurer", "owed")


def payroll_line_counts(files: DataFrame) -> DataFrame:
    """Data lines per payroll file (diagnostic used by the transfer's tests)."""
    return csv_lines(payroll_files(files)).groupBy("file_id").count()


