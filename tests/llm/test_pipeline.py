"""The corpus pipeline: every stage keeps the columns, and clean documents reach the end."""

import corpus_pipeline


def test_stages(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet").cache()
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, mid_dir).cache()
        assert kept.columns == docs.columns
        assert kept.exceptAll(docs).count() == 0 and 0.7 * docs.count() < kept.count() < docs.count()
        docs = kept
    good = labels.filter("quality = 1")
    assert docs.join(good, "doc_id").count() > 0.75 * good.count()
    packed = corpus_pipeline.pack_sequences(spark, docs, mid_dir)
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_rows_are_judged_one_by_one(spark, tmp_path):
    # Made-up documents with missing and shared ids.
    prose = [" ".join(f"word{n}x{i}" + "." * (i % 9 == 8) for i in range(80)) for n in range(6)]
    item = " ".join(f"question{i}" for i in range(20))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    def kept(stage, rows):
        found = stage(spark, spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path)).collect()
        return sorted((tuple(r) for r in found), key=str)

    clean = [(None, prose[0]), (1, prose[1]), (2, prose[2])]
    assert kept(corpus_pipeline.drop_benchmark_items, [*clean, (None, item), (1, item)]) == sorted(clean, key=str)
    assert kept(corpus_pipeline.keep_by_rules, [*clean, (None, "# # #"), (1, "# # #")]) == sorted(clean, key=str)
    copies = [(None, prose[2]), (2, prose[2]), (7, prose[2]), (None, prose[0]), (1, prose[1])]
    assert kept(corpus_pipeline.keep_one_of_each_group, [*copies, *clean]) == sorted(clean, key=str)


def test_odd_tables(spark, small_dir):
    # Made-up rows: without a text, with an extra column, and a table without rows.
    rows = [(None, None, "x"), (1, None, "x"), (2, "", None), (3, " ".join(f"word{i}" + "." * (i % 9 == 8) for i in range(90)), "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _row string")
    for _, stage in corpus_pipeline.STAGES[1:-1]:
        assert stage(spark, docs, small_dir).columns == docs.columns
        assert stage(spark, docs.limit(0), small_dir).count() == 0
    assert corpus_pipeline.keep_one_of_each_group(spark, docs, small_dir).count() == 4
    assert corpus_pipeline.keep_by_rules(spark, docs, small_dir).collect() == docs.filter("doc_id = 3").collect()
