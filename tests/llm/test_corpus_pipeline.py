"""The stages from documents to sequences keep every row that they should."""

import corpus_pipeline

from tests.llm.test_corpus_operators import prose


def test_rows_without_id_or_with_the_same_id_have_their_own_verdict(spark, tmp_path):
    root, fine = str(tmp_path), [prose(k, 100) for k in range(5)]
    spark.createDataFrame([(3, 1, 0)], "doc_id bigint, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    held = [(None, fine[0]), (None, "too short"), (1, fine[1]), (1, fine[2]), (1, "too short"), (2, fine[2]), (3, fine[3]), (3, fine[3]), (4, fine[4])]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in held], "doc_id bigint, text string, n_chars bigint")
    kept = corpus_pipeline.reject_by_rules(spark, docs, root)
    assert kept.columns == docs.columns
    rows = lambda df: sorted(((r.doc_id, r.text) for r in df.collect()), key=str)
    assert rows(kept) == sorted((r for r in held if r[1] != "too short"), key=str)
    assert rows(corpus_pipeline.one_of_each_group(spark, kept, root)) == sorted([(None, fine[0]), (1, fine[1]), (1, fine[2]), (3, fine[3]), (4, fine[4])], key=str)
