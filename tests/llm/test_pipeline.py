"""The stages from documents to training sequences on made-up documents with missing and repeated ids."""

import corpus_pipeline


def test_stages_keep_one_row_of_each_text(spark, prose, tmp_dir):
    texts = [prose(60 + i % 40, i) for i in range(120)]
    junk = prose(80, 500).replace(" ", "### ")  # symbols behind each word, made up
    rows = [(None if i < 10 else i, t, "en", "web") for i, t in enumerate(texts)]
    rows += [*rows, (50, junk, "en", "web")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:3]):
        stage(spark, docs, "").write.parquet(f"{tmp_dir}/{number}")
        docs = spark.read.parquet(f"{tmp_dir}/{number}")
    assert sorted((r.doc_id or 0, r.text) for r in docs.collect()) == sorted((i if i >= 10 else 0, t) for i, t in enumerate(texts))
