"""Grading-period repairs.

Sections of a term need one grading period of each kind. The gap query finds
sections of a term and subterm that have some grading period but not the
wanted kind; the backfill adds a default period to exactly those sections and
is idempotent. The remaining queries are the hand-run fixes: add one row,
correct one close date, and clear the dates of a kind, each returned as the
table's next version with a preview of the rows it changes.
``repair_grade_periods`` stores the clearing and the backfill as one next
version of a kept table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.functions.dates import ts_lit
from campusflow.functions.text import code_key
from campusflow.operators.changes import change_preview, insert_rows, row_changes, update_where
from campusflow.operators.joins import join_not_in
from campusflow.operators.versions import VersionedTable
from campusflow.session import work_dir
from campusflow.sources.tables import read_table

# Term, subterm and kind of grading period repaired by the registered queries.
GAP_YEAR, GAP_TERM, GAP_SUBTERM, GAP_KIND = "2023", "SP", "SP", 1
# Default period added by the backfill.
DEFAULT_OPEN = "2024-02-01 00:00:00"
DEFAULT_CLOSE = "2024-02-12 00:00:00"
CHANGE_USER = "registrar.repair"
CHANGE_JOB = "ManualGradePeriodUpdate"
GRADING_AS_OF = "2024-01-20 09:00:00"
# Fixed values of a new grading-period row.
GRADE_SCALE = 1
CREDIT_TYPE = 13
# Single-section fixes used by the registered queries.
FIX_SECTION = 100000
FIX_KIND = 3
FIX_CLOSE = "2024-02-14 00:00:00"

COLUMNS = ["section_master_appid", "grade_period_def_appid", "grade_period_open_date",
           "grade_period_close_date", "grade_scale_def_appid", "credit_type_def_appid", "grades_entered",
           "sent_open_message", "sent_close_message", "change_user", "change_job", "change_time"]


def new_period_rows(sections: DataFrame, appid_col: str, kind: int, open_date, close_date,
                    change_user: str, as_of) -> DataFrame:
    """Default grading-period rows for the given sections, with the audit stamp."""
    return sections.select(
        F.col(appid_col).cast("bigint").alias("section_master_appid"),
        F.lit(kind).cast("int").alias("grade_period_def_appid"),
        ts_lit(open_date).alias("grade_period_open_date"),
        ts_lit(close_date).alias("grade_period_close_date"),
        F.lit(GRADE_SCALE).cast("int").alias("grade_scale_def_appid"),
        F.lit(CREDIT_TYPE).cast("int").alias("credit_type_def_appid"),
        F.lit(0).cast("int").alias("grades_entered"),
        F.lit(0).cast("int").alias("sent_open_message"),
        F.lit(0).cast("int").alias("sent_close_message"),
        F.lit(change_user).alias("change_user"),
        F.lit(CHANGE_JOB).alias("change_job"),
        ts_lit(as_of).alias("change_time"))


def build_gaps(sections: DataFrame, periods: DataFrame, yr: str, trm: str, subterm: str,
               kind: int) -> DataFrame:
    term = sections.filter((code_key("yr_cde") == yr.upper()) & (code_key("trm_cde") == trm.upper())
                           & (code_key("subterm_cde") == subterm.upper()))
    with_any = term.join(periods.select(F.col("section_master_appid").alias("appid")), "appid", "left_semi")
    kind_rows = periods.filter(F.col("grade_period_def_appid") == kind)
    return join_not_in(with_any.select("appid"), "appid", kind_rows, "section_master_appid") \
        .distinct().select(F.col("appid").alias("APPID"))


def build_backfill(sections: DataFrame, periods: DataFrame, yr=GAP_YEAR, trm=GAP_TERM, subterm=GAP_SUBTERM,
                   kind=GAP_KIND, open_date=DEFAULT_OPEN, close_date=DEFAULT_CLOSE,
                   change_user=CHANGE_USER, as_of=GRADING_AS_OF) -> DataFrame:
    gaps = build_gaps(sections, periods, yr, trm, subterm, kind)
    return new_period_rows(gaps, "APPID", kind, open_date, close_date, change_user, as_of)


def clear_condition(kind: int):
    return (F.col("grade_period_def_appid") == kind) & F.col("grade_period_close_date").isNotNull()


def _periods(spark, root):
    return read_table(spark, root, "grade_periods").select(*COLUMNS)


def grade_period_gaps(spark: SparkSession, root: str, yr: str = GAP_YEAR, trm: str = GAP_TERM,
                      subterm: str = GAP_SUBTERM, kind: int = GAP_KIND) -> DataFrame:
    """Sections of the term and subterm that have periods but lack the kind."""
    return build_gaps(read_table(spark, root, "section_master"), _periods(spark, root), str(yr), trm, subterm, kind)


def grade_period_backfill(spark: SparkSession, root: str, yr: str = GAP_YEAR, trm: str = GAP_TERM,
                          subterm: str = GAP_SUBTERM, kind: int = GAP_KIND, open_date=DEFAULT_OPEN,
                          close_date=DEFAULT_CLOSE, change_user: str = CHANGE_USER, as_of=GRADING_AS_OF) -> DataFrame:
    """Rows to append: a default period of the missing kind for each gap section."""
    return build_backfill(read_table(spark, root, "section_master"), _periods(spark, root), str(yr), trm, subterm,
                          kind, open_date, close_date, change_user, as_of)


def grade_period_add_one(spark: SparkSession, root: str, appid: int = FIX_SECTION, kind: int = FIX_KIND,
                         open_date=DEFAULT_OPEN, close_date=DEFAULT_CLOSE, change_user=CHANGE_USER,
                         as_of=GRADING_AS_OF) -> DataFrame:
    """Next version of the table with one hand-added period."""
    periods = _periods(spark, root)
    one = new_period_rows(spark.range(1).select(F.lit(appid).alias("a")), "a", kind, open_date,
                          close_date, change_user, as_of)
    return insert_rows(periods, one)


def grade_period_close_fix(spark: SparkSession, root: str, appid: int = FIX_SECTION, kind: int = GAP_KIND,
                           close_date=FIX_CLOSE) -> DataFrame:
    """Next version with one section's close date of a kind corrected."""
    periods = _periods(spark, root)
    cond = (F.col("section_master_appid") == appid) & (F.col("grade_period_def_appid") == kind)
    return update_where(periods, cond, {"grade_period_close_date": ts_lit(close_date)})


def grade_period_clear_dates(spark: SparkSession, root: str, kind: int = GAP_KIND) -> DataFrame:
    """Next version with open and close dates cleared on every closed period of a kind."""
    periods = _periods(spark, root)
    return update_where(periods, clear_condition(kind),
                        {"grade_period_open_date": None, "grade_period_close_date": None})


def grade_period_change_preview(spark: SparkSession, root: str, kind: int = GAP_KIND) -> DataFrame:
    """The rows the clear-dates repair would change, before and after."""
    preview = change_preview(_periods(spark, root), clear_condition(kind),
                             {"grade_period_open_date": None, "grade_period_close_date": None},
                             ["section_master_appid", "grade_period_def_appid"])
    return preview.select("section_master_appid", "grade_period_def_appid",
                          F.col("old_grade_period_open_date").alias("old_open"),
                          F.col("old_grade_period_close_date").alias("old_close"),
                          F.col("new_grade_period_open_date").alias("new_open"),
                          F.col("new_grade_period_close_date").alias("new_close"))


def grade_period_repair_audit(spark: SparkSession, root: str, yr: str = GAP_YEAR, trm: str = GAP_TERM,
                              subterm: str = GAP_SUBTERM, kind: int = GAP_KIND, change_user: str = CHANGE_USER,
                              as_of=GRADING_AS_OF) -> DataFrame:
    """Rows that the backfill adds or the date clearing changes, with the audit stamp each then carries.

    Clearing leaves the stamp as it was, so those rows show who changed them before.
    """
    stamp = ["section_master_appid", "grade_period_def_appid", "change_user", "change_job", "change_time"]
    added = grade_period_backfill(spark, root, yr, trm, subterm, kind, change_user=change_user, as_of=as_of)
    cleared = _periods(spark, root).filter(clear_condition(kind))
    return (added.select(F.lit("backfilled").alias("repair"), *stamp)
            .unionByName(cleared.select(F.lit("cleared").alias("repair"), *stamp)))


def repair_changes(sections: DataFrame, periods: DataFrame, yr: str = GAP_YEAR, trm: str = GAP_TERM, subterm: str = GAP_SUBTERM,
                   kind: int = GAP_KIND, open_date=DEFAULT_OPEN, close_date=DEFAULT_CLOSE, change_user: str = CHANGE_USER,
                   as_of=GRADING_AS_OF) -> DataFrame:
    """The rows that a repair run will change, as they are, and those it will add: ``repair`` and the table's columns."""
    added = build_backfill(sections, periods, str(yr), trm, subterm, kind, open_date, close_date, change_user, as_of)
    return (periods.filter(clear_condition(kind)).select(F.lit("cleared").alias("repair"), *COLUMNS)
            .unionByName(added.select(F.lit("backfilled").alias("repair"), *COLUMNS)))


def repair_grade_periods(spark: SparkSession, root: str, table_root: str, yr: str = GAP_YEAR, trm: str = GAP_TERM, subterm: str = GAP_SUBTERM,
                         kind: int = GAP_KIND, open_date=DEFAULT_OPEN, close_date=DEFAULT_CLOSE, change_user: str = CHANGE_USER,
                         as_of=GRADING_AS_OF) -> int:
    """Clear wrong dates and add the missing periods in the table kept under ``table_root``; returns its latest version.

    Both repairs become one version, or neither does. The first run starts the table from
    ``grade_periods`` under ``root``. The rows to be changed and added are stored under
    ``table_root/changes`` before anything is published. A finished run that is repeated with the same
    ``as_of`` changes nothing. Raises ``Overtaken`` if another run got there first, and
    ``VersionedTable.take_back`` undoes a run.
    """
    table = VersionedTable(spark, table_root)
    if not table.versions():
        table.write(_periods(spark, root), 0, "first copy")
    latest = table.versions()[-1]
    label = f"repair of kind {kind} in {yr} {trm} {subterm} as of {as_of}"
    if table.holds(label):
        return latest
    sections, periods = read_table(spark, root, "section_master"), table.read(latest)
    changes = VersionedTable(spark, f"{table_root.rstrip('/')}/changes")
    planned = repair_changes(sections, periods, yr, trm, subterm, kind, open_date, close_date, change_user, as_of)
    listed = changes.read(changes.write(planned, (changes.versions() or [0])[-1], label))
    cleared = update_where(periods, clear_condition(kind), {"grade_period_open_date": None, "grade_period_close_date": None})
    return table.write(insert_rows(cleared, listed.filter("repair = 'backfilled'").drop("repair")), latest, label)


def grade_period_repair_run(spark: SparkSession, root: str, **params) -> DataFrame:
    """The table after a repair run that starts from the stored grading periods."""
    folder = work_dir(spark, "grade-periods")
    repair_grade_periods(spark, root, folder, **params)
    return VersionedTable(spark, folder).read()


def grade_period_version_changes(spark: SparkSession, table_root: str, old: int | None = None, new: int | None = None) -> DataFrame:
    """Rows added, removed and changed between two versions of the table under ``table_root``; by default the last two."""
    table = VersionedTable(spark, table_root)
    new = new or table.versions()[-1]
    return row_changes(table.read(old or max(new - 1, 1)), table.read(new), ["section_master_appid", "grade_period_def_appid"])


def grade_period_repair_changes(spark: SparkSession, root: str, **params) -> DataFrame:
    """What a repair run really changed in the stored grading periods, from comparing the table before and after."""
    folder = work_dir(spark, "grade-periods")
    repair_grade_periods(spark, root, folder, **params)
    return grade_period_version_changes(spark, folder)
