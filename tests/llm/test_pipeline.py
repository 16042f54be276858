import corpus_pipeline


def test_stages_keep_the_columns_and_only_drop_rows(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, sf_small)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
        docs = spark.createDataFrame(docs.toPandas(), docs.schema)
        after = docs.count()
        assert 0 < after <= before, name
        before = after
