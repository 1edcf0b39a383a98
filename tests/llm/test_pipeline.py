import corpus_pipeline

from tests.conftest import data_dir


def test_every_stage_takes_effect(spark):
    folder = data_dir("odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder)
        assert after.columns == docs.columns
        assert after.exceptAll(docs).count() + docs.exceptAll(after).count() > 0
        docs = after
    packed = corpus_pipeline.run(spark, folder)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
