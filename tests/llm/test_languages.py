"""Held-out accuracy, and defined answers for odd texts."""

from campusflow.llm.languages import document_languages, identify, in_known_language, train


def test_held_out_accuracy(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    rows = document_languages(spark, sf001).join(labels, "doc_id").collect()
    held = [r for r in rows if r.held_out]
    assert len(rows) == labels.count() and len(held) > 200
    assert sum(r.lang == r.lang_pred for r in held) >= 0.97 * len(held)
    assert all(0 <= r.score <= 1 for r in rows)
    assert sum(r.accepted for r in rows) >= 0.98 * len(rows)


def test_odd_rows(spark, sf001):
    model = train(spark.read.parquet(f"{sf001}/documents.parquet"))
    docs = spark.createDataFrame([(1, None, 1), (2, "", 1), (3, "12 .. 3", 1), (4, "x", 1), (None, "the of and is", 1), (6, "Ж" * 9000, 1)], "doc_id long, text string, score int")
    got = {r.doc_id: r for r in identify(docs, model).collect()}
    assert [got[i].lang_pred for i in (1, 2, 3)] == ["und"] * 3 and got[4].lang_pred in model.names
    assert got[None].lang_pred == "en" and not got[6].accepted
    assert in_known_language(docs, model).columns == docs.columns
    assert {1, 2, 3, 6}.isdisjoint(r.doc_id for r in in_known_language(docs, model).collect())
    assert identify(docs.limit(0), model).count() == 0


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert identify(docs, train(docs)).first().lang_pred == "und"
