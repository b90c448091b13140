"""Run one job over a data folder and store its result.

    python -m campusflow JOB ROOT OUT [--format csv|parquet] [--param NAME=VALUE ...]
    spark-submit campusflow/__main__.py JOB ROOT OUT ...
    python -m campusflow export_charges ROOT STATE --param as_of=TIME [--param last=TIME]
    python -m campusflow transfer_payroll ROOT STATE --param as_of=DATE
    python -m campusflow repair_grade_periods ROOT TABLE --param as_of=TIME
    python -m campusflow transfer_payroll_folder FOLDER - --param as_of=DATE
    python -m campusflow write_course_feed ROOT FOLDER --param as_of=TIME

ROOT holds one ``<table>.parquet`` per table. OUT must not exist yet: the
result is written there as CSV (with the receiving systems' conventions) or
Parquet. ``export_charges`` and ``transfer_payroll`` send or merge data and log it under STATE,
which is kept from run to run, so that nothing is sent or merged twice. ``repair_grade_periods`` stores the repaired table as the next version under TABLE.
``transfer_payroll_folder`` merges and files away the drops in FOLDER/payroll/incoming; it needs no OUT. Jobs named ``write_...`` store
files with the labels that the receiving system expects; ``write_course_feed`` keeps its folder from run to run. ``--param`` passes keyword arguments as text, such as
``--param as_of=2024-11-15`` or ``--param session=2024FA``; numbers are
converted. Without ``--master`` the master comes from spark-submit.
"""

from __future__ import annotations

import argparse
import sys

from campusflow.operators.ledger import export_charges
from campusflow.plans import badges, course_feed, course_feed_files, directory, files, finance, grading, housing, identity, pages, payroll_folder, requests
from campusflow.session import build_session
from campusflow.sources.sinks import csv_sink
from campusflow.sources.tables import source_table_read

JOBS = {
    "student_charges_export": finance.student_charges_export,
    "student_charges_catch_up": finance.student_charges_catch_up,
    "student_account_statement": finance.student_account_statement,
    "student_account_aging": finance.student_account_aging,
    "eligible_transactions": finance.eligible_transactions,
    "journal_line_mapping": finance.journal_line_mapping,
    "transaction_rejects": finance.transaction_rejects,
    "ledger_duplicates": finance.ledger_duplicates,
    "ledger_orphans": finance.ledger_orphans,
    "aged_out_unexported": finance.aged_out_unexported,
    "journal_totals_by_month": finance.journal_totals_by_month,
    "ledger_import_summary": finance.ledger_import_summary,
    "distinct_transactions": finance.distinct_transactions,
    "students_extract": course_feed.students_extract,
    "faculty_staff_extract": course_feed.faculty_staff_extract,
    "courses_extract": course_feed.courses_extract,
    "terms_extract": course_feed.terms_extract,
    "course_sections_extract": course_feed.course_sections_extract,
    "student_enrollments_extract": course_feed.student_enrollments_extract,
    "instructor_assignments_extract": course_feed.instructor_assignments_extract,
    "course_feed_changes": course_feed_files.course_feed_changes,
    "active_sections": course_feed.active_sections,
    "cross_list_groups": course_feed.cross_list_groups,
    "current_network_ids": course_feed.current_network_ids,
    "sections_without_lead": course_feed.sections_without_lead,
    "enrollment_orphans": course_feed.enrollment_orphans,
    "enrollment_envelopes": course_feed.enrollment_envelopes,
    "badge_export": badges.badge_export,
    "badge_access_requests": badges.badge_access_requests,
    "housing_report": housing.housing_report,
    "housing_sports_lists": housing.housing_sports_lists,
    "housing_without_term": housing.housing_without_term,
    "contact_list": directory.contact_list,
    "group_sizes": directory.group_sizes,
    "access_users_scan": identity.access_users_scan,
    "access_credentials_scan": identity.access_credentials_scan,
    "access_user_page_rejects": identity.access_user_page_rejects,
    "access_users_page": identity.access_users_page,
    "access_users_page_after": identity.access_users_page_after,
    "latest_card_per_email": identity.latest_card_per_email,
    "card_sync": identity.card_sync,
    "card_sync_directory": identity.card_sync_directory,
    "card_sync_directory_misses": identity.card_sync_directory_misses,
    "card_sync_prox_id": identity.card_sync_prox_id,
    "blank_external_ids": identity.blank_external_ids,
    "card_file_rows": identity.card_file_rows,
    "card_provision_requests": identity.card_provision_requests,
    "card_revoke_requests": identity.card_revoke_requests,
    "external_id_backfill_requests": identity.external_id_backfill_requests,
    "external_id_unmatched": identity.external_id_unmatched,
    "duplicate_emails": identity.duplicate_emails,
    "identity_groups": identity.identity_groups,
    "people_system_reconcile": identity.people_system_reconcile,
    "request_follow_up": requests.request_follow_up,
    "response_rejects": requests.response_rejects,
    "request_outcomes": identity.request_outcomes,
    "payroll_consolidate": files.payroll_consolidate,
    "payroll_transfer_run": files.payroll_transfer_run,
    "payroll_header_groups": files.payroll_header_groups,
    "payroll_archive_plan": files.payroll_archive_plan,
    "export_retention_plan": files.export_retention_plan,
    "file_manifest": files.file_manifest,
    "billing_report": files.billing_report,
    "billing_rejects": files.billing_rejects,
    "billing_top_insurers": files.billing_top_insurers,
    "grade_period_gaps": grading.grade_period_gaps,
    "grade_period_backfill": grading.grade_period_backfill,
    "grade_period_clear_dates": grading.grade_period_clear_dates,
    "grade_period_change_preview": grading.grade_period_change_preview,
    "grade_period_repair_run": grading.grade_period_repair_run,
    "grade_period_repair_audit": grading.grade_period_repair_audit,
    "grade_period_repair_changes": grading.grade_period_repair_changes,
    "grade_period_version_changes": grading.grade_period_version_changes,
    "html_table_cells": pages.html_table_cells,
    "grid_decode": pages.grid_decode,
    "grid_extent": pages.grid_extent,
    "grid_rejects": pages.grid_rejects,
    "oversized_grids": pages.oversized_grids,
    "source_table_read": source_table_read,
}

# Jobs that write their own files or keep a state folder, to which each run adds.
RUNS = {
    "follow_up_requests": requests.follow_up_requests,
    "export_charges": export_charges,
    "repair_grade_periods": grading.repair_grade_periods,
    "transfer_payroll_folder": lambda spark, root, out, as_of: payroll_folder.transfer_payroll_folder(spark, root, as_of),
    "transfer_payroll": files.transfer_payroll,
    "write_badge_import": badges.write_badge_import,
    "write_card_sync": identity.write_card_sync,
    "write_contact_list": directory.write_contact_list,
    "write_course_feed": course_feed_files.write_course_feed,
    "write_housing_report": housing.write_housing_report,
}


def _value(text: str):
    for kind in (int, float):
        try:
            return kind(text)
        except ValueError:
            pass
    return text


def parse_args(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="campusflow", description="Run one job and store its result.")
    parser.add_argument("job", choices=sorted(JOBS | RUNS))
    parser.add_argument("root", help="folder with one <table>.parquet per table")
    parser.add_argument("out", help="output folder, which must not exist yet, or state folder")
    parser.add_argument("--format", choices=("csv", "parquet"), default="csv")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--master", default=None)
    return parser.parse_args(argv)


def run(spark, job: str, root: str, out: str, fmt: str = "csv", params: dict | None = None) -> str:
    """Run ``job`` over ``root`` and write its result to ``out``; returns ``out``."""
    if job in RUNS:
        RUNS[job](spark, root, out, **(params or {}))
        return out
    result = JOBS[job](spark, root, **(params or {}))
    if fmt == "csv":
        return csv_sink(result, out)
    result.write.mode("errorifexists").parquet(out)
    return out


def main(argv: list[str] | None = None) -> str:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    params = dict(p.split("=", 1) for p in args.param)
    spark = build_session(args.master)
    return run(spark, args.job, args.root, args.out, args.format, {k: _value(v) for k, v in params.items()})


if __name__ == "__main__":
    print(main())
