"""Stages of the corpus pipeline on small made-up texts."""

import corpus_pipeline


def test_one_row_of_each_group_stays_whatever_the_ids(spark):
    first, second, third = (" ".join(f"{c}{i}" for i in range(40)) for c in "abc")
    docs = spark.createDataFrame(
        [(1, first, "x"), (1, second, "x"), (2, f"{first} end", "x"), (None, third, "x"), (None, third, "x"),
         (None, f"{second} end", "x"), (3, None, "x"), (4, None, "x")], "doc_id long, text string, _row string")
    kept = corpus_pipeline.without_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0, r["text"] or "") for r in kept.collect()) == [
        (0, third), (1, first), (1, second), (3, ""), (4, "")]
