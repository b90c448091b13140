import csv
import datetime as dt
import io
from collections import Counter
from pathlib import Path

import pytest

from campusflow.plans import course_feed as cf
from campusflow.plans import course_feed_files as feed_files
from campusflow.plans import course_feed_sql as sql
from tests.compare import assert_same

CASES = [
    ("students_extract", cf.students_extract, sql.STUDENTS_EXTRACT),
    ("faculty_staff_extract", cf.faculty_staff_extract, sql.FACULTY_STAFF_EXTRACT),
    ("courses_extract", cf.courses_extract, sql.COURSES_EXTRACT),
    ("terms_extract", cf.terms_extract, sql.TERMS_EXTRACT),
    ("course_sections_extract", cf.course_sections_extract, sql.COURSE_SECTIONS_EXTRACT),
    ("student_enrollments_extract", cf.student_enrollments_extract, sql.STUDENT_ENROLLMENTS_EXTRACT),
    ("instructor_assignments_extract", cf.instructor_assignments_extract, sql.INSTRUCTOR_ASSIGNMENTS_EXTRACT),
    ("active_sections", cf.active_sections, sql.ACTIVE_SECTIONS),
    ("cross_list_groups", cf.cross_list_groups, sql.CROSS_LIST_GROUPS),
    ("current_network_ids", cf.current_network_ids, sql.CURRENT_NETWORK_IDS),
    ("sections_without_lead", cf.sections_without_lead, sql.SECTIONS_WITHOUT_LEAD),
    ("enrollment_orphans", cf.enrollment_orphans, sql.ENROLLMENT_ORPHANS),
    ("enrollment_envelopes", cf.enrollment_envelopes, sql.ENROLLMENT_ENVELOPES),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,ref", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_dir, sf, name, query, ref):
    root = f"{data_dir}/{sf}"
    assert_same(query(spark, root), root, ref)


def test_files_hold_each_extract(spark, sf001):
    rows = feed_files.course_feed_bundle_files(spark, sf001).collect()
    counts = {r["extract"]: r["row_count"] for r in feed_files.course_feed_bundle(spark, sf001).collect()}
    for name, df in cf.course_feed_extracts(spark, sf001).items():
        mine = sorted((r.position, r.record) for r in rows if r.file_name == feed_files.file_name(name))
        assert [p for p, _ in mine] == list(range(1, len(mine) + 1))
        header, *got = csv.reader(io.StringIO("\r\n".join(r for _, r in mine), newline=""))
        assert header == list(cf.HEADERS[name].values())
        want = [["" if v is None else str(v) for v in r] for r in df.collect()]
        assert sorted(got) == sorted(want) and counts[name] == len(want)
        if name == "students":
            names = [r[1].rstrip(" ").upper() for r in got]
            assert names == sorted(names)


def test_a_run_replaces_the_files_before_it(spark, sf0001, tmp_path):
    out = str(tmp_path)
    feed_files.write_course_feed(spark, sf0001, out, "1990-01-01 00:00:00")
    records = feed_files.write_course_feed(spark, sf0001, out)
    now = Path(feed_files.current_course_feed(spark, out))
    for name in map(feed_files.file_name, cf.HEADERS):
        text = b"".join(p.read_bytes() for p in sorted((now / name).glob("part-*")))
        want = records.where(f"file_name = '{name}'").orderBy("position").collect()
        assert text.decode() == "".join(r.record + "\r\n" for r in want)


def test_csv_fields(spark):
    # Made-up values: only commas, quotes and line breaks call for quotes.
    rows = spark.createDataFrame([(' a ', 'x,"y"', dt.datetime(2024, 1, 2, 3, 4, 5)), (None, "p\nq", dt.datetime(2024, 1, 2, 3, 4, 5, 60))],
                                 "a string, b string, c timestamp_ntz")
    got = feed_files.csv_records({"one_table": rows.coalesce(1), "none": rows.limit(0)}, {k: {"a": "A", "b": "B", "c": "C"} for k in ("one_table", "none")})
    assert sorted(map(tuple, got.collect())) == [
        ("none.csv", 1, "A,B,C"), ("one-table.csv", 1, "A,B,C"),
        ("one-table.csv", 2, ' a ,"x,""y""",2024-01-02 03:04:05'), ("one-table.csv", 3, ',"p\nq",2024-01-02 03:04:05.000060')]


def test_feed_changes_equal_the_difference_of_two_runs(spark, sf0001):
    first, then = "2024-08-05", "2024-08-12"

    def records(at):
        return Counter((r.file_name, r.record) for r in feed_files.course_feed_bundle_files(spark, sf0001, at).collect() if r.position > 1)

    old, new = records(first), records(then)
    want = {k: (old[k], new[k]) for k in old.keys() | new.keys() if old[k] != new[k]}
    got = feed_files.course_feed_changes(spark, sf0001, first, then).collect()
    assert want and {(r.file_name, r.record): (r.old_count, r.new_count) for r in got} == want and len(got) == len(want)
    assert feed_files.course_feed_changes(spark, sf0001, then, then).isEmpty()


def test_extracts_share_one_scan_of_the_sections(spark, sf0001):
    for name, df in cf.course_feed_extracts(spark, sf0001).items():
        assert not [f for f in df.inputFiles() if "section_master" in f], name
