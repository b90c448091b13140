"""Student-account exports to the finance system.

A transaction is exported once: every run selects the eligible transactions
of the trailing calendar month, removes those already recorded in the export
ledger, maps the rest to journal lines and records them. The queries below
are the read-only views of that job (what it would export, what it rejects,
what the ledger says); :mod:`campusflow.operators.ledger` runs the job itself
with its writes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campusflow.functions.dates import as_timestamp, date_shift, shift_months, ts_lit
from campusflow.functions.finance import (debit_credit, reject_reason, restriction,
                                          subsidiary)
from campusflow.functions.text import code_key, concat_skip_null
from campusflow.operators.filters import before_period, code_in, trailing_period
from campusflow.operators.relational import distinct_by_key
from campusflow.sources.tables import read_table

# Source codes of transactions the finance system takes.
EXPORT_SOURCES = ("JL", "CG", "RC", "MS", "TP", "FA", "IV", "VD")
# Posting statuses that mean the transaction has cleared.
EXPORT_STATUSES = ("C", "Y")
# First and last of the missed nightly runs that the catch-up makes good.
CATCH_UP_FIRST, CATCH_UP_LAST = "2024-02-01 02:00:00", "2024-04-30 02:00:00"
# Run time of the read-only queries; the job takes its own.
FINANCE_AS_OF = "2024-11-15 10:00:00"
# Age groups of unpaid charges, oldest first: the age in days at which each begins, and its column.
AGE_GROUPS = ((91, "days_over_90"), (61, "days_61_90"), (31, "days_31_60"), (0, "days_0_30"))

JOURNAL_COLUMNS = [
    "tranid", "subsidiary", "memo", "postingperiod", "trandate", "JOB_TIME", "ACCT_CDE",
    "journalItemLine_account", "journalItemLine_debitAmount", "journalItemLine_creditAmount",
    "journalItemLine_memo", "journalItemLine_studentID", "journalItemLine_term",
    "journalItemLine_department", "journalItemLine_restriction", "journalItemLine_functions",
]


def export_rules(trans: DataFrame) -> DataFrame:
    """Source, status and person tests, without the time window."""
    return trans.filter(code_in("source_cde", EXPORT_SOURCES)
                        & code_in("encumb_gl_trans_st", EXPORT_STATUSES)
                        & F.col("id_num").isNotNull())


def eligible(trans: DataFrame, as_of) -> DataFrame:
    """Transactions the export accepts for ``as_of``, one row per appid."""
    return distinct_by_key(export_rules(trailing_period(trans, "trans_dte", as_of)), "appid")


def mappable(trans: DataFrame) -> DataFrame:
    """Rows whose account code maps (NULL, empty and short codes do)."""
    return trans.filter(reject_reason("acct_cde").isNull())


def journal_lines(trans: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Journal-line form of transactions, in the finance system's column names.

    ``extra`` source columns are carried along after the journal columns.
    """
    debit, credit = debit_credit("trans_amt")
    acct = F.col("acct_cde")
    return trans.select(
        F.col("appid").alias("tranid"),
        subsidiary(acct).alias("subsidiary"),
        concat_skip_null("source_cde", F.col("group_num").cast("string")).alias("memo"),
        F.lit("").alias("postingperiod"),
        F.date_format("trans_dte", "MM/dd/yyyy").alias("trandate"),
        F.col("job_time").alias("JOB_TIME"),
        acct.alias("ACCT_CDE"),
        F.substring(acct, 21, 4).alias("journalItemLine_account"),
        debit.alias("journalItemLine_debitAmount"),
        credit.alias("journalItemLine_creditAmount"),
        F.col("trans_desc").alias("journalItemLine_memo"),
        F.col("id_num").alias("journalItemLine_studentID"),
        concat_skip_null("chg_yr_tran_hist", "chg_trm_tran_hist").alias("journalItemLine_term"),
        F.substring(acct, 16, 4).alias("journalItemLine_department"),
        restriction(acct).alias("journalItemLine_restriction"),
        F.substring(acct, 11, 2).alias("journalItemLine_functions"),
        *extra,
    )


def unexported(candidates: DataFrame, ledger: DataFrame, ids_within: DataFrame | None = None) -> DataFrame:
    """Candidates whose appid has no ledger row.

    The ledger is not pruned by date: an id exported once stays exported even
    if its transaction is later re-dated into the window.

    With ``ids_within``, rows that include all candidates, the ledger is first limited
    to their id range, read by one small aggregate job. Ledger rows outside that range can
    never match, so the answer is the same; but transaction ids grow with time
    and the ledger is appended run by run, so for a one-month window the scan
    skips nearly every Parquet row group. A semi join then keeps only the ids that can
    matter. It lets Spark drop most other ledger rows during the scan, by a Bloom filter of
    those ids, so they are not shuffled whatever their order.
    """
    ids = ledger.select(F.col("tranid").alias("appid"))
    if ids_within is not None:
        low, high = ids_within.agg(F.min("appid"), F.max("appid")).first()
        ids = ids.filter(F.col("appid").between(low, high) if low is not None else F.lit(False))
        ids = ids.join(ids_within.select("appid"), "appid", "left_semi")
    return candidates.join(ids, "appid", "left_anti")


def build_student_charges(trans: DataFrame, ledger: DataFrame, as_of) -> DataFrame:
    """The journal lines a run at ``as_of`` exports, ordered by job time."""
    accepted = export_rules(trailing_period(trans, "trans_dte", as_of))
    new = unexported(mappable(distinct_by_key(accepted, "appid")), ledger, ids_within=accepted)
    return journal_lines(new).orderBy("JOB_TIME", "tranid")


def build_transaction_rejects(trans: DataFrame) -> DataFrame:
    reason = reject_reason("acct_cde")
    return (trans.select("appid", "acct_cde", reason.alias("reason"))
            .filter(F.col("reason").isNotNull()).dropDuplicates(["appid"]))


def daily_runs(first, last) -> list[dt.datetime]:
    """Run times from ``first`` to ``last``, 24 hours apart."""
    first, last = as_timestamp(first), as_timestamp(last)
    return [first + dt.timedelta(days=k) for k in range((last - first).days + 1)] if first <= last else []


def build_catch_up(trans: DataFrame, ledger: DataFrame, first, last) -> DataFrame:
    """Journal lines that the daily runs from ``first`` to ``last`` export, each with the time of its run.

    A run takes transactions older than itself, back to a month. So a transaction goes out
    in the first run after it, and that run follows from its date without trying all runs.
    """
    runs = daily_runs(first, last)
    if not runs:
        runs = [as_timestamp(first)]
        trans = trans.limit(0)
    at = F.col("trans_dte")
    in_reach = trans.filter((at >= ts_lit(shift_months(runs[0], -1))) & (at < ts_lit(runs[-1])))
    new = unexported(mappable(distinct_by_key(export_rules(in_reach), "appid")), ledger)
    days = F.when(at < ts_lit(runs[0]), F.lit(0)).otherwise(F.date_part(F.lit("DAY"), at - ts_lit(runs[0])).cast("int") + 1)
    lines = journal_lines(new.withColumn("run_at", date_shift(ts_lit(runs[0]), "day", days)), extra=("run_at",))
    return lines.select("tranid", "run_at", *JOURNAL_COLUMNS[1:])


def build_account_statement(trans: DataFrame) -> DataFrame:
    """Cleared transactions per person with the running balance after each.

    Balances are summed per person and month, and the months' closing balances are carried
    forward, so that an account with very many transactions is worked on month by month.
    """
    cleared = trans.filter(F.col("id_num").isNotNull() & code_in("encumb_gl_trans_st", EXPORT_STATUSES))
    rows = (distinct_by_key(cleared.select("id_num", "appid", "trans_dte", "trans_desc", "trans_amt"), "appid")
            .withColumn("month", F.trunc(F.col("trans_dte").cast("date"), "month")))
    amount = F.coalesce(F.col("trans_amt"), F.lit(0)).cast("decimal(19,2)")
    earlier = Window.partitionBy("id_num").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    opening = (rows.groupBy("id_num", "month").agg(F.sum(amount).alias("total"))
               .select("id_num", "month", F.sum("total").over(earlier).alias("opening")))
    so_far = Window.partitionBy("id_num", "month").orderBy("trans_dte", "appid").rowsBetween(Window.unboundedPreceding, 0)
    balance = F.coalesce(F.col("opening"), F.lit(0)) + F.sum(amount).over(so_far)
    return (rows.join(opening, ["id_num", "month"])
            .select("id_num", "appid", "trans_dte", "trans_desc", "trans_amt", balance.cast("decimal(38,2)").alias("balance")))


def build_account_aging(trans: DataFrame, as_of) -> DataFrame:
    """What each account owes at ``as_of``, by the age of the charges that are still unpaid.

    Credits pay the oldest charges first, so an age group is touched only once all older
    ones are paid. The unpaid part of a group therefore follows from sums per group, and
    an account's charges never have to be put in order.
    """
    counted = trans.filter(F.col("id_num").isNotNull() & code_in("encumb_gl_trans_st", EXPORT_STATUSES) & (F.col("trans_dte") < ts_lit(as_of)))
    rows = distinct_by_key(counted.select("id_num", "appid", "trans_dte", "trans_amt"), "appid")
    amount, zero = F.col("trans_amt").cast("decimal(19,2)"), F.lit(0).cast("decimal(38,2)")
    age = F.date_diff(ts_lit(as_of).cast("date"), F.col("trans_dte").cast("date"))
    first_days = [first for first, _ in AGE_GROUPS]
    sums = []
    for (first, name), end in zip(AGE_GROUPS, [None, *first_days]):
        in_group = (age >= first) if end is None else (age >= first) & (age < end)
        sums.append(F.coalesce(F.sum(F.when(in_group & (amount > 0), amount)), zero).cast("decimal(38,2)").alias(name))
    totals = rows.groupBy("id_num").agg(F.coalesce(F.sum(amount), zero).cast("decimal(38,2)").alias("owed"), *sums).filter("owed > 0")
    # The rest is owed for the youngest charges, so it is handed out from the youngest group on.
    left, parts = F.col("owed"), []
    for _, name in reversed(AGE_GROUPS):
        parts.append(F.least(F.col(name), F.greatest(left, zero)).cast("decimal(38,2)").alias(name))
        left = (left - F.col(name)).cast("decimal(38,2)")
    return totals.select("id_num", "owed", *parts)


# ------------------------------------------------------------------ queries

def student_account_aging(spark: SparkSession, root: str, as_of=FINANCE_AS_OF) -> DataFrame:
    """What every student account owes at ``as_of``, split by the age of the unpaid charges."""
    return build_account_aging(read_table(spark, root, "trans_hist"), as_of)


def student_charges_export(spark: SparkSession, root: str, as_of=FINANCE_AS_OF) -> DataFrame:
    """Journal lines of eligible, not yet exported transactions at ``as_of``."""
    return build_student_charges(read_table(spark, root, "trans_hist"),
                                 read_table(spark, root, "charge_log"), as_of)


def student_charges_catch_up(spark: SparkSession, root: str, first=CATCH_UP_FIRST, last=CATCH_UP_LAST) -> DataFrame:
    """What the missed nightly exports from ``first`` to ``last`` would have sent, each line with its run."""
    return build_catch_up(read_table(spark, root, "trans_hist"), read_table(spark, root, "charge_log"), first, last)


def student_account_statement(spark: SparkSession, root: str) -> DataFrame:
    """Every student's cleared transactions with the balance after each."""
    return build_account_statement(read_table(spark, root, "trans_hist"))


def eligible_transactions(spark: SparkSession, root: str, as_of=FINANCE_AS_OF) -> DataFrame:
    """Transactions the export rules accept at ``as_of``, before the ledger."""
    rows = eligible(read_table(spark, root, "trans_hist"), as_of)
    return rows.select("appid", "id_num", "trans_dte", "job_time",
                       code_key("source_cde").alias("source_cde"),
                       code_key("encumb_gl_trans_st").alias("encumb_gl_trans_st"),
                       "trans_amt")


def journal_line_mapping(spark: SparkSession, root: str) -> DataFrame:
    """Every mappable transaction of the history in journal-line form."""
    trans = read_table(spark, root, "trans_hist")
    return journal_lines(distinct_by_key(mappable(trans), "appid"))


def transaction_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Transactions whose account code cannot be mapped, with the failing part."""
    return build_transaction_rejects(read_table(spark, root, "trans_hist"))


def ledger_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Ledger ids recorded more than once."""
    return (read_table(spark, root, "charge_log").groupBy("tranid")
            .agg(F.count(F.lit(1)).alias("times"), F.min("import_time").alias("first_import"),
                 F.max("import_time").alias("last_import"))
            .filter(F.col("times") >= 2))


def ledger_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Ledger ids whose transaction is missing from the history."""
    ledger = read_table(spark, root, "charge_log")
    ids = read_table(spark, root, "trans_hist").select(F.col("appid").alias("tranid"))
    return (ledger.join(ids, "tranid", "left_anti").groupBy("tranid")
            .agg(F.count(F.lit(1)).alias("logged"), F.max("import_time").alias("last_import")))


def aged_out_unexported(spark: SparkSession, root: str, as_of=FINANCE_AS_OF) -> DataFrame:
    """Eligible-looking transactions never logged and now past the look-back."""
    trans = read_table(spark, root, "trans_hist")
    old = distinct_by_key(export_rules(before_period(trans, "trans_dte", as_of)), "appid")
    # Subtracted without a zone, so that a change to summer time never shortens a day.
    zoneless = F.col("job_time").cast("timestamp_ntz") - F.col("trans_dte").cast("timestamp_ntz")
    late = F.date_part(F.lit("DAY"), zoneless)
    return (unexported(old, read_table(spark, root, "charge_log"))
            .select("appid", "id_num", "trans_dte", "job_time", late.cast("int").alias("days_late")))


def journal_totals_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Debits and credits by subsidiary and transaction month, for reconciliation."""
    trans = read_table(spark, root, "trans_hist").filter(F.col("acct_cde").isNotNull())
    rows = distinct_by_key(mappable(trans), "appid")
    debit, credit = debit_credit("trans_amt")
    return (rows.select(subsidiary("acct_cde").alias("subsidiary"),
                        F.trunc(F.col("trans_dte").cast("date"), "month").alias("month"),
                        debit.alias("d"), credit.alias("c"))
            .groupBy("subsidiary", "month")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum("d").cast("decimal(38,2)").alias("debit"),
                 F.sum("c").cast("decimal(38,2)").alias("credit")))


def ledger_import_summary(spark: SparkSession, root: str) -> DataFrame:
    """Ledger activity per import day."""
    return (read_table(spark, root, "charge_log")
            .groupBy(F.col("import_time").cast("date").alias("import_date"))
            .agg(F.count(F.lit(1)).alias("entries"),
                 F.count_distinct("tranid").alias("distinct_ids"),
                 F.min("trandate").alias("earliest_trandate"),
                 F.max("trandate").alias("latest_trandate")))


def distinct_transactions(spark: SparkSession, root: str) -> DataFrame:
    """The transaction history with re-extracted copies collapsed."""
    return distinct_by_key(read_table(spark, root, "trans_hist"), "appid", whole_rows=True)

