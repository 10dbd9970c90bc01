import corpora
import corpus_pipeline


def test_stages_take_odd_and_empty_tables(spark):
    for docs in (corpora.odd_docs(spark), corpora.no_docs(spark)):
        for name, stage in corpus_pipeline.STAGES:
            out = stage(spark, docs, "")
            if stage is not corpus_pipeline.pack_sequences:
                assert out.columns == docs.columns, name
            out.count()


def test_clean_documents_reach_the_sequences(spark, data_dir):
    pieces = corpus_pipeline.run(spark, f"{data_dir}/sf0.001")
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    assert 0.5 * docs.count() < pieces.select("doc_id").distinct().count() < docs.count()
