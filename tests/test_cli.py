from campusflow.__main__ import main, parse_args, run
from campusflow.plans import files, housing
from campusflow.sources.sinks import read_csv_output


def test_cli_writes_a_job_result(spark, sf001, tmp_path):
    out = main(["housing_report", sf001, str(tmp_path / "housing"), "--param", "session=2024FA"])
    assert read_csv_output(spark, out).count() == housing.housing_report(spark, sf001, "2024FA").count()
    path = run(spark, "billing_report", sf001, str(tmp_path / "billing"), "parquet")
    got = sorted(tuple(r) for r in spark.read.parquet(path).collect())
    assert got == sorted(tuple(r) for r in files.billing_report(spark, sf001).collect())
