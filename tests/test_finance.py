import pytest

from campusflow.plans import finance, finance_sql
from tests.compare import assert_same

CASES = [
    ("student_charges_export", finance.student_charges_export, finance_sql.STUDENT_CHARGES_EXPORT),
    ("eligible_transactions", finance.eligible_transactions, finance_sql.ELIGIBLE_TRANSACTIONS),
    ("journal_line_mapping", finance.journal_line_mapping, finance_sql.JOURNAL_LINE_MAPPING),
    ("transaction_rejects", finance.transaction_rejects, finance_sql.TRANSACTION_REJECTS),
    ("ledger_duplicates", finance.ledger_duplicates, finance_sql.LEDGER_DUPLICATES),
    ("ledger_orphans", finance.ledger_orphans, finance_sql.LEDGER_ORPHANS),
    ("aged_out_unexported", finance.aged_out_unexported, finance_sql.AGED_OUT_UNEXPORTED),
    ("journal_totals_by_month", finance.journal_totals_by_month, finance_sql.JOURNAL_TOTALS_BY_MONTH),
    ("ledger_import_summary", finance.ledger_import_summary, finance_sql.LEDGER_IMPORT_SUMMARY),
    ("student_account_statement", finance.student_account_statement, finance_sql.STUDENT_ACCOUNT_STATEMENT),
    ("student_account_aging", finance.student_account_aging, finance_sql.STUDENT_ACCOUNT_AGING),
    ("distinct_transactions", finance.distinct_transactions, finance_sql.DISTINCT_TRANSACTIONS),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_dir, sf, name, query, sql):
    root = f"{data_dir}/{sf}"
    assert_same(query(spark, root), root, sql)


def test_catch_up_equals_single_runs(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    at = "2024-03-01 02:00:00"
    one = finance.student_charges_catch_up(spark, root, at, at)
    assert sorted(map(repr, one.drop("run_at").collect())) == sorted(map(repr, finance.student_charges_export(spark, root, at).collect()))
    assert finance.student_charges_catch_up(spark, root, at, "2024-02-28 02:00:00").count() == 0
    runs = finance.daily_runs(at, "2024-03-04 03:00:00")
    want, seen = set(), set()
    for run in runs:
        new = {r.tranid for r in finance.student_charges_export(spark, root, run).collect()} - seen
        want |= {(i, run) for i in new}
        seen |= new
    got = finance.student_charges_catch_up(spark, root, at, "2024-03-04 03:00:00").select("tranid", "run_at").collect()
    assert len(runs) == 4 and len(got) == len(want) and {tuple(r) for r in got} == want
