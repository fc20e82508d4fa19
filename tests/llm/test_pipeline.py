"""The stages of the training corpus on documents made up for the tests."""

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_documents_stay_if_there_is_nothing_to_learn_from(spark, tmp_path):
    texts = ["A clean text", "über", "12 + 3 !", "", None] + [f"text number {i}" for i in range(20)]
    docs = spark.createDataFrame([(i, t, None, "s", len(t or "")) for i, t in enumerate(texts)], SCHEMA)
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, *range(5, 25)]
    for name, labels in {"none": [], "null": [(i, None, None) for i in range(25)], "strange": [(i, 1, 1) for i in range(100, 200)]}.items():
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/{name}/labels.parquet")
        assert corpus_pipeline.keep_harmless(spark, docs, f"{tmp_path}/{name}").count() == 25


def test_one_document_of_each_group_stays(spark):
    rng = random.Random(5)
    texts = [" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(60)) for _ in range(5)]
    rows = [(3, texts[0]), (1, texts[0]), (1, texts[0]), (None, texts[0]),  # one group
            (1, texts[1]),  # shares an id with another text
            (None, texts[2]), (None, texts[2]), (None, texts[3]),
            (7, None), (6, ""), (8, texts[4])]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], SCHEMA)
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    want = [(1, texts[0]), (1, texts[1]), (None, texts[2]), (None, texts[3]), (6, ""), (8, texts[4])]
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(want, key=str)
    assert corpus_pipeline.keep_one_of_near_duplicates(spark, docs.limit(0), "").count() == 0
