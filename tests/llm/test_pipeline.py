"""Stages of the corpus pipeline on tables with unusual columns."""

import corpus_pipeline


def test_near_copies_of_rows_with_null_and_repeated_ids(spark, tables):
    texts = ["alone on a hill stands an old stone tower", "many ships sail past the northern lights", "he sold seven red apples at the market"]
    rows = [(None, texts[0]), (None, texts[1]), (5, texts[2]), (5, texts[2]), (5, texts[2].upper())]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.without_near_copies(spark, docs, tables).collect()
    assert sorted(r.text.lower() for r in kept) == sorted(texts)


def test_stages_return_the_columns_of_their_input(spark, tables):
    text = "One clear morning the baker opened the door and greeted every neighbour by name."
    names = ["n_words", "failures", "keep_id", "group_size", "kept", "replaced"]
    docs = spark.createDataFrame([(1, text, *"abcdef")], ["doc_id", "text", *names])
    for _, stage in corpus_pipeline.STAGES[:4]:
        assert stage(spark, docs, tables).collect() == docs.collect()


def test_all_stages_take_empty_tables_and_null_texts(spark, tables):
    odd = spark.createDataFrame([(1, None), (None, ""), (3, "a b"), (3, "a b")], "doc_id long, text string")
    for docs in (odd, odd.where("false")):
        for name, stage in corpus_pipeline.STAGES:
            found = stage(spark, docs, tables)
            assert name == "packing" or found.columns == docs.columns
            assert found.count() == {"quality rules": 0, "personal data": 4, "packing": 4}.get(name, 2) * (docs is odd)


def test_the_whole_pipeline_packs_every_kept_document_once(spark, prose, tmp_path):
    prose.write.parquet(f"{tmp_path}/documents.parquet")
    docs = prose
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, str(tmp_path))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).groupBy("doc_id").agg({"length": "sum", "doc_tokens": "max"}).collect()
    assert sorted(r.doc_id for r in pieces) == sorted(r.doc_id for r in docs.collect())
    assert pieces and all(r["sum(length)"] == r["max(doc_tokens)"] for r in pieces)
