"""Versions of a kept table: one writer wins, repeats add nothing, and a run can be undone."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from campusflow.operators.versions import Overtaken, VersionedTable, publish
from campusflow.plans import grading


def test_only_one_of_many_publishes_a_file(spark, tmp_path):
    (tmp_path / "v").mkdir()
    with ThreadPoolExecutor(8) as pool:
        won = list(pool.map(lambda i: publish(spark, f"{tmp_path}/v/1", f"writer {i}"), range(24)))
    assert won.count(True) == 1
    assert (tmp_path / "v" / "1").read_text() == f"writer {won.index(True)}"
    assert [n for n in os.listdir(tmp_path / "v") if not n.startswith(".")] == ["1"]


def test_the_later_writer_fails_without_a_trace(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    assert table.write(spark.range(3), 0, "first") == 1
    assert table.write(spark.range(5), 1, "second") == 2
    with pytest.raises(Overtaken):
        table.write(spark.range(9), 1, "late")
    assert table.read().count() == 5 and table.read(1).count() == 3
    assert len(os.listdir(tmp_path / "rows")) == 2 and not table.holds("late")
    assert table.take_back(2) == 3
    assert table.read().count() == 3 and table.holds("first") and not table.holds("second")
    with pytest.raises(ValueError):
        table.take_back(2)


def test_grading_repairs_are_stored_once(spark, sf001, tmp_path):
    folder = str(tmp_path / "periods")
    table = VersionedTable(spark, folder)
    gaps = grading.grade_period_gaps(spark, sf001).count()
    assert gaps and grading.repair_grade_periods(spark, sf001, folder) == 2
    before, after = table.read(1), table.read(2)
    assert after.count() == before.count() + gaps
    assert after.filter("grade_period_def_appid = 1 and grade_period_close_date is not null").count() == gaps
    others = "grade_period_def_appid <> 1"
    assert after.filter(others).exceptAll(before.filter(others)).isEmpty() and before.filter(others).exceptAll(after.filter(others)).isEmpty()
    assert grading.repair_grade_periods(spark, sf001, folder) == 2
    listed = VersionedTable(spark, f"{folder}/changes").read()
    assert listed.filter("repair = 'backfilled'").count() == gaps
    # A later run finds no gap left, so it only clears the dates that the first one set.
    assert grading.repair_grade_periods(spark, sf001, folder, as_of="2024-01-21 09:00:00") == 3
    assert table.read().count() == after.count()
    table.take_back(3)
    assert table.read().exceptAll(after).isEmpty()
