"""The payroll transfer on made-up drop folders, also when it breaks off."""

import os
from collections import Counter

import pytest
from pyarrow import fs

from campusflow.operators.file_moves import MoveJournal, move_file
from campusflow.operators.ledger import ChargeExport
from campusflow.operators.versions import Overtaken
from campusflow.plans import payroll_folder as pf
from campusflow.session import case_sensitive

DROPS = {"a_20240301.csv": "id,amount\n1,5\n2,6\n", "b.csv": 'amount,id\n"7,5",3\n', "_marker.csv": "", "c.csv": "id\n4\n", "d 1%.csv": "ID\n9\n"}
ARCHIVE = {"c_20241012.csv": "id\n4\n", "old_20240101.csv": "x\n1\n", "new_20241001.csv": "x\n1\n", "undated.csv": ""}


@pytest.fixture
def folder(tmp_path):
    for name, files in (("incoming", DROPS), ("archive", ARCHIVE)):
        (tmp_path / "payroll" / name).mkdir(parents=True)
        for file, text in files.items():
            (tmp_path / "payroll" / name / file).write_text(text)
    return tmp_path


def names(folder, *parts):
    path = folder.joinpath("payroll", *parts)
    return {n for n in os.listdir(path) if not n.startswith(".")} if path.exists() else set()


def merged_rows(spark, folder):
    rows = Counter()
    for name in names(folder, "merged"):
        part = case_sensitive(spark).read.option("header", "true").csv(str(folder / "payroll" / "merged" / name))
        rows.update(tuple(sorted((k, v) for k, v in r.asDict().items() if v is not None)) for r in part.collect())
    return rows


ROWS = Counter({(("amount", "5"), ("id", "1")): 1, (("amount", "6"), ("id", "2")): 1, (("amount", "7,5"), ("id", "3")): 1, (("id", "4"),): 1, (("ID", "9"),): 1})


def settled(spark, folder):
    assert not names(folder, "incoming") and not names(folder, "drafts")
    assert merged_rows(spark, folder) == ROWS
    assert names(folder, "merged") == {"Payroll_20241012.csv"}
    assert names(folder, "archive") == {"a_20240301_20241012.csv", "b_20241012.csv", "_marker_20241012.csv", "c_20241012.csv", "d 1%_20241012.csv", "new_20241001.csv", "undated.csv", "Payroll_20241012.csv"}
    assert names(folder, "discarded", "1") == {"c.csv"} and names(folder, "expired", "1") == {"old_20240101.csv"}


def test_a_run_settles_every_file(spark, folder):
    outcome = {(r.folder.split("/")[1], r.file_name): (r.status, r.rows_merged) for r in pf.transfer_payroll_folder(spark, str(folder), "2024-10-12").collect()}
    assert outcome["incoming", "a_20240301.csv"] == ("archived", 2) and outcome["incoming", "c.csv"] == ("discarded", 1)
    assert outcome["archive", "old_20240101.csv"] == ("expired", 0) and len(outcome) == len(DROPS) + len(ARCHIVE)
    settled(spark, folder)
    assert pf.transfer_payroll_folder(spark, str(folder), "2024-10-12") is None
    (folder / "payroll" / "incoming" / "late.csv").write_text("id\n8\n")
    pf.transfer_payroll_folder(spark, str(folder), "2024-10-12")
    assert merged_rows(spark, folder) == ROWS + Counter({(("id", "8"),): 1})
    assert names(folder, "merged") == {"Payroll_20241012.csv", "Payroll_1_20241012.csv"}


def test_a_run_that_broke_off_is_completed(spark, folder):
    own, root = case_sensitive(spark), str(folder)
    journal = MoveJournal(own, root, "payroll/runs")
    # Broken off before its list was published: only drafts are left behind.
    pf.plan_transfer(own, root, "2024-10-12", 1)
    assert names(folder, "incoming") == set(DROPS) and not names(folder, "merged")
    for name in names(folder, "drafts"):
        (folder / "payroll" / "drafts" / name).rename(folder / name)
    # Broken off after that, with every other move made.
    journal.commit(pf.plan_transfer(own, root, "2024-10-12", 1), 0, "made up")
    moves = journal.lists.read(1).filter("target is not null").select("source", "target").orderBy("source").collect()
    for source, target in moves[::2]:
        move_file(fs.LocalFileSystem(), f"{root}/{source}", f"{root}/{target}")
    with pytest.raises(Overtaken):
        journal.commit(spark.createDataFrame([("a", "b")], "source string, target string"), 0, "late")
    assert pf.transfer_payroll_folder(spark, root, "2024-10-13") is None
    settled(spark, folder)


def test_a_lost_file_is_reported(tmp_path):
    with pytest.raises(FileNotFoundError):
        move_file(fs.LocalFileSystem(), str(tmp_path / "a"), str(tmp_path / "b"))


def test_old_exports_leave_the_export_folder(spark, tmp_path):
    job = ChargeExport(spark, str(tmp_path))
    for name in ("student_charges_a_20240301.csv", "student_charges_b_20240309.csv"):
        (tmp_path / "exports" / name / "attempt=1").mkdir(parents=True)
    assert job.retire("2024-03-10") == 1 and job.retire("2024-03-10") == 0
    assert os.listdir(tmp_path / "exports") == ["student_charges_b_20240309.csv"]
    assert os.listdir(tmp_path / "retired") == ["student_charges_a_20240301.csv"]
