"""The corpus pipeline and its stages on the smallest documents table and on odd rows."""

import corpus_pipeline

ODD = "doc_id long, text string, lang string, source string, kept string, spans int"


def test_documents_stay_where_no_language_is_given(spark, small_dir):
    rows = [(1, "the cat", None), (2, "12 + 3", None), (3, None, None), (4, "", None), (5, "der Hund", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(map(tuple, corpus_pipeline.keep_languages(spark, docs, small_dir).collect())) == [rows[0], rows[4]]


def test_stages_keep_documents_and_columns(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small_dir)
        assert kept.columns == docs.columns
        docs = spark.createDataFrame(kept.collect(), docs.schema)
        counts.append(docs.count())
    assert counts[0] >= counts[1] > counts[2] >= counts[3] > 0.5 * counts[0]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, small_dir)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {r.doc_id for r in docs.collect()}


def test_odd_rows_pass_all_stages(spark, tmp_path):
    """Documents without an id stay, the table has no n_chars, and two columns are named like results."""
    line = " ".join(f"word{i}" for i in range(40))
    rows = [(1, f"first {line} ä", "en", "a", "k", 1), (2, f"{line} second äöü and a good many other words that stand at the end of this text", "en", None, None, None)]
    rows += [(None, "text without an id", "en", "a", "k", 3), (None, "text without an id", None, "a", "k", 4), (5, None, None, None, "k", 5), (6, line, "en", "a", "k", 6)]
    docs = spark.createDataFrame(rows, ODD)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    passed = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        passed = stage(spark, passed, "")
        assert passed.columns == docs.columns
    left = {(r.doc_id, r.text, r.kept, r.spans) for r in passed.collect()}
    assert left == {(1, rows[0][1], "k", 1), (2, "second äöü and a good many other words that stand at the end of this text", None, None), (None, rows[2][1], "k", 3), (None, rows[2][1], "k", 4)}
    assert corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").distinct().count() == 3


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], ODD).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
