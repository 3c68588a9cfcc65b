import corpus_pipeline
from gaugeflow.llm.passages import repeated_passages


def test_stages_keep_columns_and_take_effect(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    sizes = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, folder).cache()
        assert left.dtypes == docs.dtypes, name
        sizes.append(left.count())
        docs = left
    assert sizes[0] > sizes[1] > sizes[2] >= sizes[3] >= sizes[4] > 0.6 * sizes[0]
    # Where a passage was cut out, what stood before and after it may together repeat other text.
    assert repeated_passages(docs).count() <= 0.005 * sizes[-1]
    packed = corpus_pipeline.run(spark, folder)
    assert packed.select("doc_id").distinct().count() == sizes[-1]
    last = packed.groupBy("sequence_id").agg({"length": "sum", "offset": "max"}).toPandas()
    assert last["sum(length)"].max() <= 2048


def test_odd_and_empty_tables(spark, data_root):
    folder = f"{data_root}/odd"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for table in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            assert stage(spark, table, folder).count() <= max(docs.count() * 20, 0)
