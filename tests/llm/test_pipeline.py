"""The corpus pipeline over a small landed folder, and each stage over odd and empty tables."""

import corpus_pipeline
from tests.llm.rows import documents, empty, prose


def test_decisions_take_effect(spark, tmp_path):
    item = prose(900, 30)
    # The token is made up for the test.
    texts = [prose(i, 120) for i in range(8)]
    texts += [texts[0], "too short", f"{prose(20, 80)} {item} {prose(21, 80)}", f"{prose(22, 60)} token = abcdefabcdef0123 {prose(23, 60)}"]
    documents(spark, texts).drop("size", "found", "quality").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    mixed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = {r["doc_id"] for r in mixed}
    assert ids <= {1, 2, 3, 4, 5, 6, 7, 8, 11, 12} and len(mixed) > 8
    assert all(" ".join(item.split()[:10]) not in r["text"] for r in mixed)
    assert all("abcdefabcdef0123" not in r["text"] for r in mixed)


def test_stages_take_empty_and_odd_tables(spark, tmp_path):
    spark.createDataFrame([(1, None)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for docs in (empty(spark), documents(spark, [None, "", prose(1, 50)])):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            out = stage(spark, docs, str(tmp_path))
            assert out.columns == docs.columns
            assert out.count() <= docs.count()
        assert corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).count() >= 0


def test_rows_with_missing_or_repeated_ids_are_told_apart(spark):
    texts = [prose(i, 200) for i in range(4)]
    rows = [(1, texts[0]), (2, texts[0]), (2, texts[1]), (None, texts[2]), (None, texts[1]), (3, texts[3])]
    docs = spark.createDataFrame([(i, t, "a") for i, t in rows], "doc_id bigint, text string, source string")
    kept = {(r["doc_id"], r["text"]) for r in corpus_pipeline.near_duplicates(spark, docs, "").collect()}
    assert kept == {(1, texts[0]), (2, texts[1]), (None, texts[2]), (3, texts[3])}
    mixed = corpus_pipeline.mix(spark, docs, "").collect()
    taken = [(r["doc_id"], r["text"]) for r in mixed]
    assert set(taken) == set(rows) and max(taken.count(row) for row in rows) == 2
    assert {r["copy"] for r in mixed} == {1, 2}
