"""Plan shape checks: filters and column pruning reach the scans, files are split once."""

import contextlib
import io
import re

from campusflow.plans import files, finance, identity


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def _scan(plan: str, table: str) -> str:
    """The formatted-plan block of the scan reading ``table``."""
    return next(b for b in _scans(plan) if f"/{table}.parquet" in b)


def _scans(plan: str) -> list[str]:
    """The numbered detail blocks of the plan's Parquet scans."""
    return [b.strip() for b in plan.split("\n\n") if b.strip().startswith("(") and "Scan parquet" in b]


def test_charge_export_pushes_the_window_and_prunes_columns(spark, sf001):
    plan = _plan(finance.student_charges_export(spark, sf001))
    trans = _scan(plan, "trans_hist")
    assert "GreaterThanOrEqual(trans_dte" in trans and "LessThan(trans_dte" in trans
    assert "IsNotNull(id_num)" in trans
    assert "billing_period_id" not in trans
    ledger = _scan(plan, "charge_log")
    assert "ReadSchema: struct<tranid:bigint>" in ledger
    assert "GreaterThanOrEqual(tranid," in ledger and "LessThanOrEqual(tranid," in ledger


def test_csv_drops_are_split_once_per_file(spark, sf001):
    for df in (files.billing_report(spark, sf001), identity.card_file_rows(spark, sf001),
               files.payroll_consolidate(spark, sf001)):
        plan = _plan(df)
        physical = plan.split("\n\n")[0]
        assert physical.count("Generate") >= 1
        assert plan.count("regexp_extract_all(content#") == 1, plan
        assert all("EqualTo(folder," in b for b in _scans(plan))


def test_charge_export_filters_the_ledger_while_it_is_read(spark, sf001):
    """With tables too large to broadcast, the ledger scan gets a Bloom filter of the accepted ids."""
    large = spark.newSession()
    large.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    large.conf.set("spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold", "0")
    export = finance.student_charges_export(large, sf001)
    assert "might_contain" in _plan(export)
    assert export.collect() == finance.student_charges_export(spark, sf001).collect()


def test_distinct_transactions_shuffles_the_rows_as_they_are(spark, sf001):
    """One shuffle, of the table's own columns only, after each task has dropped its local copies."""
    df = finance.distinct_transactions(spark, sf001)
    plan = _plan(df)
    assert re.findall(r"\) Exchange\nInput \[(\d+)\]", plan) == [str(len(df.columns))]
    tree = plan.split("\n\n")[0]
    assert tree.count("WindowGroupLimit") == 2 and "WindowGroupLimit" in tree[tree.index("Exchange"):]
