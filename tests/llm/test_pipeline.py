import corpus_pipeline


def test_stages_keep_columns_and_the_last_gives_tokens(spark, data_root):
    base = f"{data_root}/sf0.001"
    documents = spark.read.parquet(f"{base}/documents.parquet")
    sizes = [documents.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        previous, documents = documents, stage(spark, documents, base)
        assert documents.columns == previous.columns
        documents = spark.createDataFrame(documents.toPandas(), previous.schema)
        sizes.append(documents.count())
    assert sizes[0] > sizes[1] > sizes[3] > 0
    tokens = corpus_pipeline.STAGES[-1][1](spark, documents, base)
    assert tokens.count() == sizes[-1] and tokens.filter("octet_length(ids) != 4 * n_tokens").isEmpty()


def test_stages_take_tables_without_rows(spark, data_root):
    base = f"{data_root}/sf0.001"
    empty = spark.read.parquet(f"{base}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, base).count() == 0
