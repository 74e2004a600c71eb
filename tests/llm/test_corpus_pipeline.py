from __future__ import annotations

import os

import corpus_pipeline


def test_stages_keep_clean_documents_whole(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = corpus_pipeline.documents(spark, folder)
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:3]:
        before = {r.doc_id for r in docs.collect()}
        docs = stage(spark, docs, folder).cache()
        assert docs.columns == columns
        after = [r.doc_id for r in docs.collect()]
        assert len(after) == len(set(after)) and set(after) <= before
        assert len(after) > 0.5 * len(before), name
    tokens = corpus_pipeline.run(spark, folder)
    assert tokens.columns == [*columns, "token_ids"]
    assert tokens.where("size(token_ids) > 0").count() > 0


def test_odd_rows(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    rows = [(None, None, None, None, None), (1, "", "en", None, 0), (2, "Some plain words, here.", "en", "a", 23), (2, "Some plain words, here.", "en", "a", 23)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for table in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            out = stage(spark, table, folder)
            assert out.columns[:5] == docs.columns
            out.collect()
    assert corpus_pipeline.drop_near_duplicates(spark, docs, folder).count() == 3
