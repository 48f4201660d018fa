"""Every stage over a small corpus made up for the test, and over odd and missing rows."""

from __future__ import annotations

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_stages_on_the_odd_tables_and_on_none(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    seen = [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        columns = docs.columns
        assert stage(spark, docs.limit(0), odd_dir).count() == 0, name
        docs = stage(spark, docs, odd_dir).cache()
        seen.append(docs.count())
        if name != "token ids":
            assert docs.columns == columns
    assert seen == sorted(seen, reverse=True) and seen[-1] > seen[0] / 2


def test_copies_with_a_fifth_of_their_words_added_are_one_document(spark):
    words = [f"w{i}" for i in range(1200)]
    docs = spark.createDataFrame([(1, " ".join(words[:1000])), (2, " ".join(words)), (3, "another text")], "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.keep_one_of_copies(spark, docs, "").collect()) == [1, 3]


def test_documents_without_an_id_are_told_apart_by_their_texts(spark, tmp_path):
    one, two, leak = (" ".join(f"{c}{i}" for i in range(60)) for c in "abc")
    docs = spark.createDataFrame([(None, one), (None, one), (None, two), (7, two), (None, leak), (8, "rest")], "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_copies(spark, docs, "").cache()
    assert {(r.doc_id, r.text) for r in kept.collect()} == {(None, one), (7, two), (None, leak), (8, "rest")}
    assert kept.count() == 4
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = corpus_pipeline.drop_leaked(spark, kept, str(tmp_path)).collect()
    assert {(r.doc_id, r.text) for r in clean} == {(None, one), (7, two), (8, "rest")}


def test_texts_that_share_an_id_and_tables_with_few_columns(spark):
    docs = spark.createDataFrame([(1, "one text", "x"), (1, "quite another text", "x"), (1, "one text", "x")], "doc_id long, text string, key string")
    kept = corpus_pipeline.keep_one_of_copies(spark, docs, "")
    assert sorted(r.text for r in kept.collect()) == ["one text", "quite another text"]
    assert corpus_pipeline.cut_repeats(spark, docs, "").columns == docs.columns


def test_stages_get_few_texts_at_a_time(spark, tmp_path, monkeypatch):
    seen, usual = [], spark.conf.get(corpus_pipeline.BATCH_SETTING)
    spark.createDataFrame([(1, "a text")], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("look", lambda s, docs, _: seen.append(s.conf.get(corpus_pipeline.BATCH_SETTING)) or docs)])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 1
    assert seen == ["2000"] and spark.conf.get(corpus_pipeline.BATCH_SETTING) == usual


def test_repeated_passages_of_short_words_are_cut(spark):
    def words(start, n):
        return " ".join(f"{i:x}" for i in range(start, start + n))

    passage, short = words(0, 51), words(5000, 49)
    texts = [f"{words(100, 80)} {passage} {words(200, 9)}", f"é {passage.upper()}\n{words(300, 70)}", f"{short} {words(400, 30)}", f"{words(500, 30)} {short}", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = [r.text for r in corpus_pipeline.cut_repeats(spark, docs, "").orderBy("doc_id").collect()]
    assert len(passage) < 200
    assert kept == [f"{words(100, 80)}  {words(200, 9)}", f"é \n{words(300, 70)}", *texts[2:]]
