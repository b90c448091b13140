import csv
import datetime as dt
import io
import random
from collections import Counter, defaultdict
from decimal import Decimal, InvalidOperation

import duckdb
import pytest
from pyspark.sql import functions as F

from campusflow.functions.dates import filename_date, stamp_filename
from campusflow.plans import files as fl
from campusflow.plans import files_sql as sql
from campusflow.sources.landed import csv_fields, csv_records, csv_rows, files_at, in_folder
from tests.compare import assert_same

CASES = [
    ("file_manifest", fl.file_manifest, sql.FILE_MANIFEST),
    ("export_retention_plan", fl.export_retention_plan, sql.EXPORT_RETENTION_PLAN),
    ("payroll_archive_plan", fl.payroll_archive_plan, sql.PAYROLL_ARCHIVE_PLAN),
    ("payroll_header_groups", fl.payroll_header_groups, sql.PAYROLL_HEADER_GROUPS),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,ref", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_dir, sf, name, query, ref):
    root = f"{data_dir}/{sf}"
    assert_same(query(spark, root), root, ref)


def _landed(root, folder):
    con = duckdb.connect()
    return con.execute(
        f"SELECT file_id, file_name, size_bytes, content FROM '{root}/landed_files.parquet' "
        f"WHERE folder = '{folder}' ORDER BY file_id").fetchall()


def _brute_payroll(root):
    columns, rows = [], []
    for _, name, size, content in _landed(root, "payroll/incoming"):
        if size <= 0 or name.startswith(("_", ".")):
            continue
        reader = csv.reader(io.StringIO(content, newline=""))
        header = next(reader)
        for c in header:
            if c not in columns:
                columns.append(c)
        for rec in reader:
            if not rec or all(not x.strip() for x in rec):
                continue
            rows.append(dict(zip(header, rec)))
    return columns, Counter(tuple(r.get(c) for c in columns) for r in rows)


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
def test_payroll_consolidate_matches_python_csv(spark, data_dir, sf):
    root = f"{data_dir}/{sf}"
    columns, want = _brute_payroll(root)
    got_df = fl.payroll_consolidate(spark, root)
    assert got_df.columns == columns
    got = Counter(tuple(r) for r in got_df.collect())
    assert got == want


def _brute_billing(root):
    per = {}
    for _, _, _, content in _landed(root, "billing"):
        for rec in csv.DictReader(io.StringIO(content, newline="")):
            if not (rec.get("insurer") or "").strip():
                continue
            ins = "".join(rec["insurer"].split()).lower()
            ins = fl.INSURER_CORRECTIONS.get(ins, ins)
            patient = " ".join(rec["patient_name"].split()).lower()

            def amt(v):
                try:
                    return Decimal(v.strip()) if v and v.strip() else None
                except InvalidOperation:
                    return None
            b, p = amt(rec.get("billed")), amt(rec.get("paid"))
            e = per.setdefault(ins, [set(), None, None])
            e[0].add(patient)
            if b is not None:
                e[1] = (e[1] or 0) + b
            if p is not None:
                e[2] = (e[2] or 0) + p
    return {k: (len(v[0]), v[1], v[2], (v[1] or 0) - (v[2] or 0)) for k, v in per.items()}


def test_billing_report_matches_python(spark, sf001):
    want = _brute_billing(sf001)
    got = {r["insurer"]: (r["patients"], r["billed"], r["paid"], r["owed"])
           for r in fl.billing_report(spark, sf001).collect()}
    assert got == want
    top = fl.billing_top_insurers(spark, sf001).collect()
    order = sorted(want, key=lambda k: (-want[k][3], k))[:10]
    assert [r["insurer"] for r in top] == order
    assert [r["rank"] for r in top] == list(range(1, len(order) + 1))


def test_header_alignment_by_name(spark):
    # Two made-up drops whose headers order columns differently.
    files = spark.createDataFrame(
        [(1, "a.csv", 'id,amt\r\n7,1.50\r\n8,"2,5"\r\n\r\n'),
         (2, "b.csv", 'amt,id,x\n3.00,9,q\n"4 ""x""",10,\n')],
        "file_id long, file_name string, content string")
    rows = csv_rows(files, keep=(), line_no=False)
    assert rows.columns == ["id", "amt", "x"]
    got = sorted(tuple(r) for r in rows.collect())
    assert got == sorted([("7", "1.50", None), ("8", "2,5", None), ("9", "3.00", "q"),
                          ("10", '4 "x"', "")])


def test_file_name_dates(spark):
    df = spark.createDataFrame([("a_20240304.csv",), ("a_20240305.csv",), ("a_20240231.csv",),
                                ("readme.txt",), ("x.csv",), ("a_20240301.csv",)], "name string")
    out = {r["name"]: (r["d"], r["s"]) for r in df.select(
        "name", filename_date("name").alias("d"), stamp_filename("name", "20240310").alias("s")).collect()}
    assert out["a_20240304.csv"][0] == dt.date(2024, 3, 4)
    assert out["a_20240231.csv"][0] is None
    assert out["readme.txt"][0] is None
    assert out["a_20240301.csv"][1] == "a_20240301_20240310.csv"
    plan = fl.retention_plan(
        spark.createDataFrame([("e", "a_20240304.csv"), ("e", "a_20240305.csv"), ("e", "notes.txt")],
                              "folder string, file_name string"), "e", "2024-03-10", 5)
    status = {r["file_name"]: r["status"] for r in plan.collect()}
    assert status == {"a_20240304.csv": "expired", "a_20240305.csv": "kept", "notes.txt": "undated"}


def test_payroll_transfer_rerun_adds_nothing(spark, sf001, tmp_path):
    files = spark.read.parquet(f"{sf001}/landed_files.parquet")
    out = str(tmp_path / "payroll")
    first = fl.run_payroll_transfer(spark, files, out, "2024-10-12")
    assert first["merged"] is not None
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        merged = spark.read.option("header", "true").csv(first["merged"])
        assert merged.count() == fl.payroll_consolidate(spark, sf001).count()
    finally:
        spark.conf.set("spark.sql.caseSensitive", "false")
    second = fl.run_payroll_transfer(spark, files, out, "2024-10-12")
    assert second["merged"] is None
    actions = {r["action"] for r in first["archive_plan"].collect()}
    assert actions <= {"archive", "discard"}


def test_payroll_transfer_survives_a_crash(spark, sf001, tmp_path):
    files = spark.read.parquet(f"{sf001}/landed_files.parquet")
    out = str(tmp_path / "payroll")
    assert fl.run_payroll_transfer(spark, files, out, "2024-10-12", stop_after_list=True)["merged"] is None
    merged = fl.transfer_payroll(spark, sf001, out, "2024-10-12")
    assert fl.case_sensitive(spark).read.option("header", "true").csv(merged).count() == fl.payroll_consolidate(spark, sf001).count()
    assert fl.transfer_payroll(spark, sf001, out, "2024-10-13") is None


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_payroll_outcomes(spark, data_dir, sf):
    root = f"{data_dir}/{sf}"
    files = spark.read.parquet(f"{root}/landed_files.parquet").where("folder in ('payroll/incoming', 'payroll/archive')")
    rows = fl.payroll_transfer_run(spark, root).collect()
    assert len(rows) == files.count()
    assert sum(r.rows_merged for r in rows) == fl.payroll_consolidate(spark, root).count()
    held = {r.file_name for r in rows if r.folder.endswith("archive")}
    archived = [r.archive_name for r in rows if r.status == "archived"]
    assert len(set(archived)) == len(archived) and not held & set(archived)
    assert {r.archive_name for r in rows if r.status == "discarded"} <= held | set(archived)
    assert fl.transfer_outcomes(files.where("folder = 'payroll/archive'"), "2024-10-12").count() == 0


def test_files_at_reads_a_drop_folder(spark, tmp_path):
    # Made-up payroll drops with different column orders, a blank line and a quoted comma.
    inbox = tmp_path / "payroll" / "incoming"
    inbox.mkdir(parents=True)
    a = b'employee_id,amount\r\n0000000042,"1,200.00"\r\n\r\n'
    b = b"amount,employee_id,department\n5.00,0000000007,Arts\n"
    (inbox / "a_20240301.csv").write_bytes(a)
    (inbox / "b.csv").write_bytes(b)
    (tmp_path / "notes.txt").write_bytes(b"not a drop\n")
    files = files_at(spark, str(tmp_path))
    got = {(r["folder"], r["file_name"], r["size_bytes"]) for r in files.collect()}
    assert got == {("payroll/incoming", "a_20240301.csv", len(a)), ("payroll/incoming", "b.csv", len(b)),
                   ("", "notes.txt", 11)}
    rows = csv_rows(in_folder(files, "payroll/incoming"), keep=(), line_no=False)
    assert sorted(rows.columns) == ["amount", "department", "employee_id"]
    got_rows = sorted((r["employee_id"], r["amount"], r["department"]) for r in rows.collect())
    assert got_rows == [("0000000007", "5.00", "Arts"), ("0000000042", "1,200.00", None)]
    assert files_at(spark, str(tmp_path), "*.csv").count() == 2
    # A made-up Latin-1 drop: its text is read, not rejected with the whole folder.
    (inbox / "c.csv").write_bytes("employee_id,department\n0000000009,Caf\xe9\n".encode("latin-1"))
    latin = csv_rows(in_folder(files_at(spark, str(tmp_path)), "payroll/incoming"), keep=(), line_no=False)
    assert latin.count() == 3


def test_folder_drops_merge_like_the_table(spark, sf001, tmp_path):
    table = spark.read.parquet(f"{sf001}/landed_files.parquet")
    drops = fl.payroll_files(table).select("folder", "file_name", "content").collect()
    for r in drops:
        target = tmp_path / r["folder"] / r["file_name"]
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(r["content"].encode("utf-8"))
    from_folder = fl.merge_drops(fl.payroll_files(files_at(spark, str(tmp_path))))
    from_table = fl.merge_drops(fl.payroll_files(table))
    assert sorted(from_folder.columns) == sorted(from_table.columns)

    def bag(df):
        return Counter(tuple(sorted(r.asDict().items())) for r in df.collect())
    assert bag(from_folder) == bag(from_table)


def test_payroll_results_can_be_stored(spark, sf001):
    from campusflow.session import stored
    from campusflow.streaming.payroll import payroll_drop_stream

    before = spark.conf.get("spark.sql.caseSensitive")
    for job in (fl.payroll_consolidate, payroll_drop_stream):
        kept = stored(job(spark, sf001), "payroll-test")
        assert kept.count() and {"employee_id", "Employee_ID"} <= set(kept.columns)
    assert spark.conf.get("spark.sql.caseSensitive") == before


def test_quotes_in_any_place_read_as_python_reads_them(spark):
    # Made-up files of random marks, most of them badly quoted.
    draw = random.Random(11)
    texts = ['size,note\n3,5" pipe\n4,ok\n', 'a,b\n"x"y"",2\n"open,\nto the end\n', *("a,b\n" + "".join(draw.choices(['"', '""', ",", "\n", "\r\n", "x", " y", ',"', '",'], k=draw.randint(1, 25))) for _ in range(600))]
    files = spark.createDataFrame(list(enumerate(texts)), "file_id int, content string")
    got = defaultdict(list)
    for r in files.select("file_id", F.posexplode(F.transform(csv_records(F.col("content")), csv_fields)).alias("at", "fields")).orderBy("file_id", "at").collect():
        got[r.file_id].append(r.fields)
    for i, text in enumerate(texts):
        want = [r for r in csv.reader(io.StringIO(text, newline="")) if "".join(r).strip() or len(r) > 1]
        assert [r for r in got[i] if "".join(r).strip() or len(r) > 1] == want, text


def test_an_extra_leading_column_shifts_nothing(spark):
    made_up = [(1, "a.csv", "note,email,Card ID,Card Type\r\nx,a@b.c,0012,\r\n")]  # invented for the test
    rows = csv_rows(spark.createDataFrame(made_up, "file_id long, file_name string, content string"), columns=["email", "Card ID", "Card Type"])
    assert tuple(rows.first())[-3:] == ("a@b.c", "0012", "")
