"""The stages on the sample tables: each keeps the documents' columns and takes effect."""

import corpus_pipeline


def test_stages_keep_columns_and_take_effect(spark, folder_mid):
    docs = first = spark.read.parquet(f"{folder_mid}/documents.parquet")
    sizes = [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, folder_mid), f"test_{name}")
        sizes.append(docs.count())
        if name != "source_mix":
            assert docs.dtypes == first.dtypes
    assert sizes[0] > sizes[1] > sizes[2] == sizes[3] >= sizes[4] >= sizes[5] > sizes[0] / 2
    assert docs.where("copies NOT IN (1, 2)").count() == 0


def test_odd_documents_and_none(spark, tmp_path):
    """NULL and empty texts, repeated rows, a document without source and columns named like the stages' own."""
    text = lambda k: " ".join(f"word{k * 1000 + i}" for i in range(60))
    rows = [(1, text(1), "a"), (1, text(1), "a"), (2, text(1) + " more", "a"), (3, text(3), None), (4, None, "b"), (5, "", "b"), (6, text(6), "b")]
    docs = spark.createDataFrame([(*r, "x", 1, 2) for r in rows], "doc_id long, text string, source string, copies string, n long, set_id long")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("q1", "what is it"), ("q2", None)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert out.columns == ["doc_id", "text", "source", "n", "set_id", "copies"]
    assert {(r.doc_id, r.text) for r in out.collect()} == {(i, text(i)) for i in (1, 3, 6)}
    docs.limit(0).write.mode("overwrite").parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
