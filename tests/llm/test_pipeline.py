import corpus_pipeline
from tests.llm.corpora import documents, odd_texts


def test_stages_keep_the_columns_and_pack_what_is_left(spark, tmp_path):
    docs = documents(spark, odd_texts(), [("x", None, "y")[i % 3] for i in range(len(odd_texts()))])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    left = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, str(tmp_path))
        assert left.schema == docs.schema, name
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} <= {doc_id for doc_id, _ in odd_texts()}
    assert packed.where("length > 2048").count() == 0 and packed.count() > 0
