import corpus_pipeline


def test_stages_keep_the_columns_and_pack_all_that_is_left(spark, sf0001, documents, odd_documents):
    docs = documents
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, sf0001).checkpoint()
        assert left.schema.names == documents.columns
        assert 0.5 * docs.count() < left.count() <= docs.count()
        docs = left
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf0001)
    assert packed.select("doc_id").distinct().count() == docs.count()
