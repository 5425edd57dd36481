"""The classifier chain on labelled sample texts that it has not learned from."""

from reelmetrics.llm.toxicity import chain_labels, score_toxicity, without_toxic


def test_unseen_texts_are_told_apart(spark, folder_mid):
    large = folder_mid.replace("sf0.01", "sf0.1")
    docs, labels = (spark.read.parquet(f"{large}/{t}.parquet") for t in ("documents", "labels"))
    given = chain_labels(labels)
    scored = score_toxicity(docs, given.where("doc_id % 3 <> 0"), ["poor", "toxic"])
    unseen = scored.select("row.doc_id", "probabilities").join(given.where("doc_id % 3 = 0"), "doc_id").cache()
    right = unseen.where("(probabilities[1] > 0.5) = (toxic = 1)").count()
    assert right > 0.98 * unseen.count()


def test_no_labels_keep_all_rows(spark, corpus):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    docs = corpus([(None, None), (1, ""), (1, "")])
    assert sorted(map(str, without_toxic(docs, labels).collect())) == sorted(map(str, docs.collect()))
