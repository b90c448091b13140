import datetime as dt

import pytest

from campusflow.plans import badges, badges_sql
from campusflow.sources.sinks import read_csv_output
from tests.compare import assert_same


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_badge_export_matches_reference_sql(spark, data_dir, sf):
    root = f"{data_dir}/{sf}"
    assert_same(badges.badge_export(spark, root), root, badges_sql.BADGE_EXPORT)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_expired_access_matches_reference_sql(spark, data_dir, sf):
    root = f"{data_dir}/{sf}"
    assert_same(badges.badge_access_expired(spark, root), root, badges_sql.BADGE_ACCESS_EXPIRED)
    requests = badges.badge_access_requests(spark, root)
    assert requests.select("request_key").distinct().count() == requests.count()


def test_import_file_has_the_labels_of_the_access_system(spark, sf001, tmp_path):
    file = read_csv_output(spark, badges.write_badge_import(spark, sf001, str(tmp_path / "badges")))
    assert file.columns == ["First Name", "Last Name", "email", "Remote unlock", "External ID", "Card ID", "Card Type",
                            "Card Format", "Use for gateway", "Facility code"]
    assert file.count() == badges.badge_export(spark, sf001).count()


def _t(day, hour=0):
    return dt.datetime(2024, 2, day, hour)


def test_badge_window_edges(spark):
    # Made-up people, sections and terms for the envelope rules.
    sections = spark.createDataFrame([
        (1, "A1", "2024", "SP", _t(18, 8), _t(20)),       # starts 3 days after the run date
        (2, "B1", "2024", "SP", _t(1), _t(5)),            # earlier course ...
        (3, "B2", "2024", "SP", _t(20), _t(28)),          # ... later course: a gap spans the run date
        (4, "C1", "2024", "SP", _t(1), _t(15, 8)),        # ends exactly at the run date
        (5, "D1", "2024", "TR", _t(1), _t(28)),           # transfer row: never in an envelope
        (6, "E1", "2024", "SP", _t(19), _t(28)),          # starts 3 days + 16 h later: too late
    ], "appid long, crs_cde string, yr_cde string, trm_cde string, first_begin_dte timestamp_ntz, last_end_dte timestamp_ntz")
    course_hist = spark.createDataFrame([
        (1, "A1  ", "2024", "sp", "D"),                # dropped rows count
        (2, "B1", "2024", "SP", None), (2, "B2", "2024", "SP", None),
        (3, "C1", "2024", "SP", None),
        (4, "D1", "2024", "TR", None),
        (5, "E1", "2024", "SP", None),
        (6, "C1", "2024", "SP", None),                 # an employee
        (7, "C1", "2024", "SP", None),                 # no card
        (8, "C1", "2024", "SP", None), (8, "C1", "2024", "SP", None),   # repeated rows
    ], "id_num long, crs_cde string, yr_cde string, trm_cde string, drop_flag string")
    year_terms = spark.createDataFrame([("2024", "SP "), ("2024", "TR")], "yr_cde string, trm_cde string")
    people = spark.createDataFrame([
        (1, "Ann", "Zed", " ANN@X.EDU", "001", "N"), (2, "Bo", "Young", "bo@x.edu", "002", "n "),
        (3, "Cy", None, "cy@x.edu", "003", "N"), (4, "Di", "A", "di@x.edu", "004", "N"),
        (5, "Ed", "B", "ed@x.edu", "005", "N"), (6, "Fay", "C", "fay@x.edu", "006", "Y"),
        (7, "Gus", "D", "gus@x.edu", "", "N"), (8, "Hal", "E", "hal@x.edu", "008", "N"),
    ], "id_num long, first_name string, last_name string, email_address string, prox_id string, "
       "employee_of_colleg string")
    holders = badges.badge_holders(course_hist, sections, year_terms, "2024-02-15 08:00:00")
    rows = badges.badge_rows(people, holders).orderBy("external_id").collect()
    assert [r["external_id"] for r in rows] == [1, 2, 3, 8]
    assert rows[0]["email"] == " ann@x.edu"
    assert (rows[0]["card_id"], rows[0]["facility_code"], rows[0]["use_for_gateway"]) == ("001", 0, "TRUE")
