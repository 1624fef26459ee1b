"""The corpus pipeline on small and odd tables."""

import corpus_pipeline


def test_stages_keep_the_columns_and_packing_takes_all_that_is_left(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, odd_dir)
        assert left.dtypes == docs.dtypes, name
        docs = left.checkpoint()
        assert 0 < docs.count() <= before, name
        before = docs.count()
    pieces = corpus_pipeline.pack(spark, docs, odd_dir)
    assert pieces.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_a_repeated_row_keeps_its_text_once(spark, odd_dir):
    # Made-up texts: one row twice, and copies of another text without a doc_id.
    first, second, third = (" ".join(f"{word}{i}" for i in range(80)) for word in ("kalo", "misu", "tren"))
    rows = [(1, first), (1, first), (5, second), (None, second), (None, second), (None, third), (None, third)]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    left = corpus_pipeline.drop_near_duplicates(spark, docs, odd_dir)
    left = corpus_pipeline.drop_repeated_passages(spark, left, odd_dir)
    assert sorted((r.text, r.doc_id) for r in left.collect()) == [(first, 1), (second, 5), (third, None)]


def test_rows_with_one_id_are_judged_each_on_its_own(spark, odd_dir):
    # Made-up texts: two ids, one missing, shared by a good text and one that is too short.
    good = " ".join(f"word{i}" for i in range(80))
    rows = [(i, t, "en", "s", len(t), 77) for i in (1, None) for t in (good, "short")]
    schema = "doc_id long, text string, lang string, source string, n_chars long, row_number int"
    docs = spark.createDataFrame(rows, schema)
    left = corpus_pipeline.drop_bad_quality(spark, docs, odd_dir)
    assert left.columns == docs.columns
    assert sorted(map(str, left.collect())) == sorted(str(r) for r in docs.collect() if r.text == good)
    left = corpus_pipeline.drop_near_duplicates(spark, docs, odd_dir)
    assert {(r.text, r.row_number) for r in left.collect()} == {(good, 77), ("short", 77)}
