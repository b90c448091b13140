"""Marginals, probabilities and the sampled token shares."""

import numpy as np
from pyspark.sql import functions as F

from campusflow.llm.mixing import document_mix, mixed_to_targets, rake, sampled_to_targets, with_shares


def test_rake_meets_every_marginal(spark):
    cells = np.random.default_rng(3).integers(1, 900, (5, 3, 4))
    targets = dict(zip(("source", "lang", "topic"), ([.1, .2, .3, .2, .2], [.5, .3, .2], [.25] * 4)))
    rows = [(*map(str, at), int(n)) for at, n in np.ndenumerate(cells)]
    table = spark.createDataFrame(rows, "source string, lang string, topic string, n long")
    fitted = rake(with_shares(table, {k: {str(i): x for i, x in enumerate(v)} for k, v in targets.items()})).toPandas()
    for column, target in targets.items():
        assert np.allclose(fitted.groupby(column).fitted.sum(), target, atol=1e-5)
    rates = 0.3 * cells.sum() * fitted.fitted / fitted.n
    assert len(fitted) == cells.size and rates.max() <= 1 and np.isclose((rates * fitted.n).sum(), 0.3 * cells.sum())


def test_every_source_has_its_own_target(spark):
    docs = spark.range(6000).selectExpr("id AS doc_id", "'one two' AS text", "concat('s', id % 300) AS source", "if(id % 7 < 3, 'en', 'es') AS lang")
    equal = mixed_to_targets(docs).groupBy("source").agg(F.sum(F.col("probability") * F.col("n_tokens")).alias("n")).toPandas().n
    assert len(equal) == 300 and np.allclose(equal, 0.6 * 40, rtol=1e-3)


def test_sample_has_the_target_shares(spark):
    rows = [(i, "one two three four", ("big", "small", None)[min(i % 5, 3) and min(i % 5, 2)], "en" if i % 3 else None) for i in range(12000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    got = mixed_to_targets(docs, {"source": {"big": 0.5, "small": 0.3}, "lang": {"en": 0.5}}, kept=0.3).where("sampled").toPandas()
    assert abs(len(got) - 3600) < 250
    for column, category, share in (("source", "big", 0.5), ("source", "small", 0.3), ("source", "(none)", 0.2), ("lang", "en", 0.5)):
        assert abs((got[column] == category).mean() - share) < 0.03


def test_default_sample_has_the_tempered_shares(spark):
    present = {"source": {"big": 0.9, "small": 0.09, "rare": 0.01}, "lang": {"en": 0.8, "es": 0.2}, "topic": {"prose": 0.95, "table": 0.05}}
    pick = lambda column, at: next(k for k, end in zip(present[column], np.cumsum(list(present[column].values()))) if at < end - 1e-9)
    at = np.random.default_rng(5).permuted(np.tile(np.arange(40000) / 40000, (3, 1)), axis=1)
    rows = [(i, "one two | four" if pick("topic", z) == "table" else "one two three four", pick("source", x), pick("lang", y), pick("topic", z)) for i, (x, y, z) in enumerate(at.T)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, topic string")
    got = sampled_to_targets(docs).toPandas()
    assert abs(len(got) / len(rows) - 0.6) < 0.01
    for column, shares in present.items():
        for category, share in shares.items():
            want = share ** 0.7 / sum(x ** 0.7 for x in shares.values())
            assert abs((got[column] == category).mean() / want - 1) < 0.06, (column, category)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, None, None, 5), (1, "", "s", "en", 5), (None, "a", "s", "en", 5), (3, "b @ c", "s", "en", 5)],
                                 "doc_id long, text string, source string, lang string, topic int")
    assert mixed_to_targets(docs).count() == 4
    kept = sampled_to_targets(docs, kept=1.0)
    assert kept.columns == docs.columns and kept.where("text = 'b @ c'").count() == 1
    assert sampled_to_targets(docs.limit(0)).count() == 0


def test_every_document(spark, sf001):
    got = document_mix(spark, sf001).toPandas()
    assert len(got) == spark.read.parquet(f"{sf001}/documents.parquet").count() and got.probability.between(0, 1).all()
    share = got.n_tokens[got.sampled].sum() / got.n_tokens.sum()
    assert abs(share - 0.6) < 0.08
