"""The pipeline keeps clean documents' columns and ends in token files."""

from campusflow.session import stored
from corpus_pipeline import STAGES


def test_stages(spark, sf001):
    docs = first = spark.read.parquet(f"{sf001}/documents.parquet")
    counts = [docs.count()]
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf001), "test-stage")
        counts.append(docs.count())
        assert name == STAGES[-1][0] or docs.columns == first.columns
    assert counts[1] >= 0.97 * counts[0] and counts[1] > counts[2] > counts[3] > counts[4] == counts[5] > 0


def test_odd_documents(spark, data_dir):
    root = f"{data_dir}/odd"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in STAGES:
        assert stage(spark, docs.limit(0), root).count() == 0
        docs = stored(stage(spark, docs, root), "test-stage")
