"""The stages one after another on the small tables."""

from __future__ import annotations

import pyarrow as pa

import corpus_pipeline


def test_stages_keep_their_promises(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").cache()
    columns, counts = docs.columns, [docs.count()]
    for n, (_, stage) in enumerate(corpus_pipeline.STAGES):
        docs = stage(spark, docs, small).cache()
        counts.append(docs.count())
        if n < 4:
            assert docs.columns == columns
    assert counts[0] > counts[1] > counts[2] == counts[3] == counts[4] > 0
    assert docs.select("doc_id").distinct().count() == counts[4]
    assert docs.groupBy("sequence_id").sum("length").where("`sum(length)` > 1024").count() == 0


def test_rows_without_or_with_equal_ids(spark, small):
    """Made-up ids on real texts: each row is judged by its own text."""
    docs = spark.read.parquet(f"{small}/documents.parquet").selectExpr(
        "if(doc_id % 2 = 0, null, 7L) AS doc_id", "text", "lang", "source", "n_chars", "doc_id AS given_id").cache()
    kept, expected = docs, spark.read.parquet(f"{small}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:2]:
        kept, expected = stage(spark, kept, small), stage(spark, expected, small)
    assert kept.columns == docs.columns
    assert {r.given_id for r in kept.collect()} == {r.doc_id for r in expected.collect()}
    assert kept.where("doc_id is null").count() > 0


def test_texts_reach_python_in_small_batches(spark, small):
    """Also once the stage has returned, as its result is worked out later."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    docs = spark.read.parquet(f"{small}/documents.parquet")

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"rows": [batch.num_rows]})

    for given, most in (("10000", corpus_pipeline.TEXTS_AT_ONCE), ("0", corpus_pipeline.TEXTS_AT_ONCE), ("70", 70)):
        spark.conf.set(name, given)
        try:
            corpus_pipeline.mask_personal_data(spark, docs, small)
            found = spark.range(0, 2_500, 1, 1).mapInArrow(sizes, "rows long").agg({"rows": "max"}).first()[0]
        finally:
            spark.conf.unset(name)
        assert found == most
