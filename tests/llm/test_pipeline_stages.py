"""Stages of the corpus pipeline keep the columns they get; the personal data are made up."""

from __future__ import annotations

import corpus_pipeline


def test_masking_keeps_columns_whose_names_it_uses_itself(spark):
    rows = [(1, "Write to ann@example.com today.", "mine", 31, 0.5), (2, None, None, None, None),
            (3, "Nothing here.", "own", 13, 1.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string, n_chars int, score double")
    masked = corpus_pipeline.mask_personal_data(spark, docs, "")
    assert masked.schema == docs.schema
    found = {r.doc_id: r for r in masked.collect()}
    assert "ann@example.com" not in found[1].text and found[1].n_chars == len(found[1].text)
    assert tuple(found[3]) == rows[2] and found[1].spans == "mine" and found[2].spans is None


def test_copies_and_near_copies_leave_one_document(spark):
    words = [f"word{k}" for k in range(60)]
    near = [*words[:59], "other"]
    rows = [(1, " ".join(words), 1), (2, " ".join(words), 2), (3, " ".join(near), 3), (4, "alone", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept int")
    once = corpus_pipeline.drop_copies(spark, docs, "")
    assert sorted(map(tuple, once.collect())) == [r for r in rows if r[0] != 1]
    left = corpus_pipeline.drop_near_copies(spark, once, "")
    assert sorted(r.doc_id for r in left.collect()) == [2, 4] and left.columns == docs.columns
