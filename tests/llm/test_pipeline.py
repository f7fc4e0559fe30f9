import corpus_pipeline


def test_tokens_keep_the_random_order(spark):
    rows = [(i, f"text number {i}", "a", "kept") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, _place string")
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    assert mixed.columns[:-1] == docs.columns
    place = mixed.columns[-1]
    want = [r.doc_id for r in sorted(mixed.collect(), key=lambda r: r[place])]
    # The order must not hang on how the rows arrive.
    got = [r.doc_id for r in corpus_pipeline.write_token_ids(spark, mixed.repartition(3, "doc_id"), "").orderBy("start").collect()]
    assert got == want and got != sorted(got)
    repeated = {i for i in got if got.count(i) > 1}
    assert sum(a == b for a, b in zip(got, got[1:])) < len(repeated) / 4


def test_benchmark_copies_with_null_and_repeated_ids(spark, tmp_path):
    passage = " ".join(f"question{i}" for i in range(40))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(None, passage), (None, "clean without id"), (7, f"see {passage}"), (7, "clean with the same id"), (8, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_benchmark_copies(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert {tuple(r) for r in kept.collect()} == {rows[1], rows[3], rows[4]}
