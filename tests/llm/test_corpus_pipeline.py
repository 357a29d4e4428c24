import corpus_pipeline


def test_stages_keep_clean_documents_and_columns(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    before = docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, odd)
        assert kept.columns == docs.columns
        assert 0.6 * before < kept.count() < before * 1.001


def test_documents_without_words_of_their_own_go(spark):
    line, other = "a line that several documents have", "words of its own"
    rows = [(1, line), (2, f"{line}\n \n{line}"), (3, f"{line}\n{other}"), (4, ""), (5, None), (6, " ")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_repeated_lines(spark, docs, "")
    assert {(r.doc_id, r.text) for r in kept.collect()} == {(1, line), (3, other), (4, ""), (5, None), (6, " ")}


def test_run_gives_the_mix(spark, sf001):
    got = corpus_pipeline.run(spark, sf001)
    assert got.columns == ["doc_id", "text", "lang", "source", "n_chars", "copy"]
    assert {r.copy for r in got.select("copy").distinct().collect()} <= {1, 2}


def test_empty_table(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf001).count() == 0
