import pytest

from campusflow.plans import directory, grading, housing
from campusflow.plans import reports_sql as sql
from tests.compare import assert_same

CASES = [
    ("grade_period_gaps", grading.grade_period_gaps, sql.GRADE_PERIOD_GAPS),
    ("grade_period_backfill", grading.grade_period_backfill, sql.GRADE_PERIOD_BACKFILL),
    ("grade_period_add_one", grading.grade_period_add_one, sql.GRADE_PERIOD_ADD_ONE),
    ("grade_period_close_fix", grading.grade_period_close_fix, sql.GRADE_PERIOD_CLOSE_FIX),
    ("grade_period_clear_dates", grading.grade_period_clear_dates, sql.GRADE_PERIOD_CLEAR_DATES),
    ("grade_period_change_preview", grading.grade_period_change_preview, sql.GRADE_PERIOD_CHANGE_PREVIEW),
    ("grade_period_repair_audit", grading.grade_period_repair_audit, sql.GRADE_PERIOD_REPAIR_AUDIT),
    ("grade_period_repair_run", grading.grade_period_repair_run, sql.GRADE_PERIOD_REPAIR_RUN),
    ("housing_report", housing.housing_report, sql.HOUSING_REPORT),
    ("housing_sports_lists", housing.housing_sports_lists, sql.HOUSING_SPORTS_LISTS),
    ("housing_without_term", housing.housing_without_term, sql.HOUSING_WITHOUT_TERM),
    ("contact_list", directory.contact_list, sql.CONTACT_LIST),
    ("group_sizes", directory.group_sizes, sql.GROUP_SIZES),
]


@pytest.mark.parametrize("name,query,ref", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, sf, name, query, ref):
    root = f"{data_dir}/{sf}"
    assert_same(query(spark, root), root, ref)


def test_report_files_have_labelled_headers(spark, data_dir, tmp_path):
    from campusflow.sources.sinks import read_csv_output
    root = f"{data_dir}/sf0.01"
    path = directory.write_contact_list(spark, root, str(tmp_path / "contacts"))
    back = read_csv_output(spark, path)
    assert back.columns == ["Name", "Title", "Department", "Office Location", "Email", "Phone Number"]
    want = directory.contact_list(spark, root)
    assert back.count() == want.count()
    def key(x):
        return (x is None, x or "")
    names = sorted((r["Name"] for r in back.collect()), key=key)
    assert names == sorted((r["name"] for r in want.collect()), key=key)
    path = housing.write_housing_report(spark, root, str(tmp_path / "housing"))
    back = read_csv_output(spark, path)
    assert back.columns == ["ID Number", "First Name", "Last Name", "Email Address", "Class Code", "Location",
                            "Session Code", "Room", "Meal Plan", "Sports"]
    assert back.count() == housing.housing_report(spark, root).count()
