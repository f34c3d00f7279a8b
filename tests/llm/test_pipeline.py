"""The pipeline's stages on odd rows. All texts are made up for the tests."""

import corpus_pipeline


def test_one_document_of_each_group_stays(spark):
    first, second, third = (" ".join(f"{name}{i}" for i in range(40)) for name in ("a", "b", "c"))
    rows = [
        (1, first), (2, first.upper()),  # copies with ids of their own
        (2, second), (2, second),  # the same id again: another text, and as a repeated row
        (None, third), (None, third), (7, third),
        (8, None), (9, ""),
    ]
    docs = spark.createDataFrame([(i, text, "clash") for i, text in rows], "doc_id long, text string, hash string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(str, kept.collect())) == sorted(
        map(str, spark.createDataFrame([(1, first, "clash"), (2, second, "clash"), (None, third, "clash"), (8, None, "clash")], docs.schema).collect())
    )
    assert corpus_pipeline.keep_one_of_each_group(spark, docs.limit(0), "").count() == 0


def test_odd_corpus_reaches_tokens(spark, odd):
    tokens = corpus_pipeline.run(spark, odd)
    assert tokens.columns == ["doc_id", "source", "tokens", "n_tokens", "exact"]
    assert tokens.count() > 0 and tokens.where("not exact").count() == 0
