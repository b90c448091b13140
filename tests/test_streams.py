import datetime as dt
import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from campusflow.__main__ import run
from campusflow.operators import ledger
from campusflow.operators.changes import read_latest, table_versions, write_next_version
from campusflow.operators.ledger import (ChargeExport, committed_attempt, committed_children, read_committed,
                                         write_attempt)
from campusflow.plans import files as fl
from campusflow.plans import finance, identity
from campusflow.streaming.cards import current_cards, run_card_stream
from campusflow.streaming.charges import exported_lines, run_charge_stream
from campusflow.streaming.payroll import merged_rows, run_payroll_stream
from campusflow.sources.sinks import read_csv_output
from campusflow.streaming.sources import part_stream, table_stream

AS_OF = finance.FINANCE_AS_OF


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def _write_parts(df, folder, parts):
    """Write ``df`` split by ``parts`` (a column expression giving 0..n-1) as separate files, in order."""
    n = df.select(F.max(parts)).first()[0]
    for i in range(n + 1):
        df.filter(parts == i).coalesce(1).write.mode("append").parquet(folder)


def test_export_job_runs_once(spark, sf001, tmp_path):
    trans = spark.read.parquet(f"{sf001}/trans_hist.parquet")
    ledger = spark.read.parquet(f"{sf001}/charge_log.parquet")
    job = ChargeExport(spark, str(tmp_path / "state"))
    first = job.run(trans, ledger, AS_OF)
    want = finance.build_student_charges(trans, ledger, AS_OF)
    assert first["rows"] == want.count() > 0
    csv = spark.read.option("header", "true").csv(first["export"])
    assert csv.count() == first["rows"]
    assert csv.columns == finance.JOURNAL_COLUMNS
    assert job.run(trans, ledger, AS_OF)["rows"] == 0
    logged = spark.read.parquet(first["ledger"])
    assert logged.count() == first["rows"]
    assert logged.select("tranid").distinct().count() == first["rows"]


def test_export_recovers_after_crash_between_writes(spark, sf001, tmp_path):
    trans = spark.read.parquet(f"{sf001}/trans_hist.parquet")
    ledger = spark.read.parquet(f"{sf001}/charge_log.parquet")
    job = ChargeExport(spark, str(tmp_path / "state"))
    crashed = job.run(trans, ledger, AS_OF, stop_after_batch=True)
    assert crashed["ledger"] is None
    again = ChargeExport(spark, str(tmp_path / "state")).run(trans, ledger, AS_OF)
    assert again["recovered"] == [crashed["batch_id"]]
    assert again["rows"] == 0
    exported = job.exported()
    assert exported.count() == exported.select("tranid").distinct().count()
    assert _bag(exported) == _bag(finance.build_student_charges(trans, ledger, AS_OF))


def test_charge_stream_equals_batch_across_restart(spark, sf001, tmp_path):
    trans = spark.read.parquet(f"{sf001}/trans_hist.parquet")
    ledger = spark.read.parquet(f"{sf001}/charge_log.parquet")
    src = str(tmp_path / "src")
    # Repeat a slice of rows in a later file: those ids arrive in two micro-batches.
    _write_parts(trans, src, (F.col("appid") % 3).cast("int"))
    state, ckpt = str(tmp_path / "state"), str(tmp_path / "ckpt")
    run_charge_stream(spark, part_stream(spark, src, trans.schema), ledger, state, ckpt, AS_OF)
    trans.filter(F.col("appid") % 5 == 0).coalesce(1).write.mode("append").parquet(src)
    run_charge_stream(spark, part_stream(spark, src, trans.schema), ledger, state, ckpt, AS_OF)
    got = exported_lines(spark, state, trans)
    assert got.count() == got.select("tranid").distinct().count()
    assert _bag(got) == _bag(finance.build_student_charges(trans, ledger, AS_OF))


def test_charge_stream_takes_all_waiting_files_at_once(spark, sf001, tmp_path):
    trans, log = spark.read.parquet(f"{sf001}/trans_hist.parquet"), spark.read.parquet(f"{sf001}/charge_log.parquet")
    _write_parts(trans, str(tmp_path / "trans_hist.parquet"), (F.col("appid") % 4).cast("int"))
    state = str(tmp_path / "state")
    run_charge_stream(spark, table_stream(spark, str(tmp_path), "trans_hist"), log, state, str(tmp_path / "ckpt"), AS_OF)
    assert len(committed_children(spark, f"{state}/batches", "batch_id=")) == 1
    assert _bag(exported_lines(spark, state, trans)) == _bag(finance.build_student_charges(trans, log, AS_OF))


def test_settled_batches_stay_exported(spark, sf001, tmp_path, monkeypatch):
    monkeypatch.setattr(ledger, "COMPACT_AFTER", 2)
    trans, log = spark.read.parquet(f"{sf001}/trans_hist.parquet"), spark.read.parquet(f"{sf001}/charge_log.parquet")
    job, state = ChargeExport(spark, str(tmp_path)), str(tmp_path)
    # Made-up nights: each sends a part of the transactions together with all that went out before.
    for night in range(5):
        job.run(trans.filter(F.col("appid") % 5 <= night), log, AS_OF, batch_id=f"night{night}", write_csv=False)
        assert len(committed_children(spark, f"{state}/ledger", "batch_id=")) <= 2
    assert len(committed_children(spark, f"{state}/settled/batches", "batch_id=")) == 4
    assert job.run(trans, log, AS_OF, write_csv=False)["rows"] == 0
    assert _bag(job.exported()) == _bag(finance.build_student_charges(trans, log, AS_OF))
    assert job.own_ledger().count() == job.exported().count()


def test_payroll_stream_consumes_each_file_once(spark, sf001, tmp_path):
    files = spark.read.parquet(f"{sf001}/landed_files.parquet")
    src = str(tmp_path / "src")
    _write_parts(files, src, (F.col("file_id") % 4).cast("int"))
    files.filter(F.col("folder") == "payroll/incoming").coalesce(1).write.mode("append").parquet(src)
    state, ckpt = str(tmp_path / "state"), str(tmp_path / "ckpt")
    run_payroll_stream(spark, part_stream(spark, src, files.schema), state, ckpt)
    got = merged_rows(spark, state)
    want = fl.merge_drops(fl.payroll_files(files))
    assert got.columns == want.columns
    assert _bag(got) == _bag(want)
    # Each micro-batch with new files wrote its own merged CSV, named by run date and batch.
    merged = sorted(os.listdir(os.path.join(state, "merged")))
    assert merged and all(n.startswith("payroll_20241012_") for n in merged)
    written = 0
    for name in merged:
        attempt = committed_attempt(spark, os.path.join(state, "merged", name))
        written += read_csv_output(spark, attempt).count()
    assert written == want.count()


def test_payroll_stream_takes_all_waiting_files_at_once(spark, sf001, tmp_path):
    files = spark.read.parquet(f"{sf001}/landed_files.parquet")
    _write_parts(files, str(tmp_path / "landed_files.parquet"), (F.col("file_id") % 4).cast("int"))
    state = str(tmp_path / "state")
    run_payroll_stream(spark, table_stream(spark, str(tmp_path), "landed_files"), state, str(tmp_path / "ckpt"))
    assert len(committed_children(spark, f"{state}/consumed", "batch_id=")) == 1
    assert _bag(merged_rows(spark, state)) == _bag(fl.merge_drops(fl.payroll_files(files)))


def test_crashed_attempts_are_ignored(spark, tmp_path):
    # A made-up crash: an attempt folder holding a partial file and no _SUCCESS marker.
    root = str(tmp_path / "state")
    done = write_attempt(spark.range(3), f"{root}/batch_id=1")
    broken = tmp_path / "state" / "batch_id=2" / "attempt=0"
    broken.mkdir(parents=True)
    (broken / "part-00000.parquet").write_bytes(b"not parquet")
    assert committed_children(spark, root, "batch_id=") == ["1"]
    assert committed_attempt(spark, f"{root}/batch_id=1") == done
    again = write_attempt(spark.range(2), f"{root}/batch_id=2")
    assert committed_children(spark, root, "batch_id=") == ["1", "2"]
    assert read_committed(spark, root, "batch_id=", ["2"]).count() == 2
    assert again != str(broken)


def test_next_version_skips_a_crashed_one(spark, tmp_path):
    table = str(tmp_path / "table")
    write_next_version(spark, spark.range(1), table)
    (tmp_path / "table" / "v=1").mkdir()
    path = write_next_version(spark, spark.range(5), table)
    assert path.endswith("/v=2")
    assert table_versions(spark, table) == [0, 2]
    assert read_latest(spark, table).count() == 5


def test_card_stream_order_does_not_matter(spark, sf001, tmp_path):
    files = spark.read.parquet(f"{sf001}/landed_files.parquet")
    people = spark.read.parquet(f"{sf001}/name_master.parquet")
    src = str(tmp_path / "src")
    _write_parts(files, src, (F.lit(1000) - F.col("file_id")).cast("int") % 3)
    ckpt = str(tmp_path / "ckpt")
    assert current_cards(spark, ckpt, people).isEmpty()
    run_card_stream(part_stream(spark, src, files.schema), ckpt)
    run_card_stream(part_stream(spark, src, files.schema), ckpt)
    got = _bag(current_cards(spark, ckpt, people))
    creds = identity.facility_credentials(files)
    want = _bag(identity.build_prox_updates(creds, people).select("id_num", "credential_id", "new_prox_id"))
    assert got == want


def test_card_stream_follows_moved_and_reassigned_cards(spark, tmp_path):
    # Made-up credentials: 1 moves to another facility, 2 goes from person 8 to person 9.
    def page(file_id, *creds):
        data = [{"id": i, "card": {"cardId": f"c{i}", "facilityCode": place}, "user": {"id": i, "externalId": who}} for i, place, who in creds]
        return file_id, "api/credentials", f"page{file_id}.json", 1, dt.datetime(2024, 1, file_id), json.dumps({"data": data})

    schema = "file_id bigint, folder string, file_name string, size_bytes bigint, modified_at timestamp_ntz, content string"
    people = spark.createDataFrame([(7, None), (8, None), (9, None)], "id_num bigint, prox_id string")
    here = identity.FACILITY
    src, ckpt = str(tmp_path / "src"), str(tmp_path / "ckpt")
    pages = [page(1, (1, here, "7"), (2, here, "8")), page(2, (1, "other", "7"), (2, here, "9"))]
    for one in pages:
        spark.createDataFrame([one], schema).coalesce(1).write.mode("append").parquet(src)
        run_card_stream(part_stream(spark, src, spark.read.parquet(src).schema), ckpt)
    got = [tuple(r) for r in current_cards(spark, ckpt, people).collect()]
    assert got == [(9, 2, "c2")]
    want = identity.build_prox_updates(identity.facility_credentials(spark.createDataFrame(pages, schema)), people)
    assert [(r.id_num, r.credential_id, r.new_prox_id) for r in want.collect()] == got


def test_export_crash_before_batch_keeps_rejects(spark, sf001, tmp_path, monkeypatch):
    trans = spark.read.parquet(f"{sf001}/trans_hist.parquet")
    log = spark.read.parquet(f"{sf001}/charge_log.parquet")
    job = ChargeExport(spark, str(tmp_path / "state"))

    def broken(df, path):
        if "/batches/" in path:
            raise OSError("disk gone")
        return write_attempt(df, path)

    monkeypatch.setattr(ledger, "write_attempt", broken)
    with pytest.raises(OSError):
        job.run(trans, log, AS_OF, batch_id="1")
    monkeypatch.undo()
    assert job.run(trans, log, AS_OF, batch_id="1")["rows"] > 0
    rejects = finance.build_transaction_rejects(finance.eligible(trans, AS_OF))
    assert job.read("rejects", ["1"]).count() == rejects.count()


def test_command_line_export_sends_once(spark, sf001, tmp_path):
    state = str(tmp_path / "state")
    first, last = "2024-03-01 02:00:00", "2024-03-03 02:00:00"
    exports = ledger.export_charges(spark, sf001, state, first, last)
    assert len(exports) == 3
    sent = _bag(ChargeExport(spark, state).exported())
    assert sent == _bag(finance.student_charges_catch_up(spark, sf001, first, last).drop("run_at"))
    run(spark, "export_charges", sf001, state, params={"as_of": first, "last": last})
    assert _bag(ChargeExport(spark, state).exported()) == sent
