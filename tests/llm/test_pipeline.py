"""Which documents the corpus pipeline keeps."""

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string"


def test_one_of_each_group_stays_whatever_the_ids(spark):
    # Made-up texts with missing and repeated ids.
    one, two, three = (" ".join(f"{word}{i}" for i in range(40)) for word in ("a", "b", "c"))
    docs = spark.createDataFrame([(None, one, None), (None, one, None), (None, two, None),
                                  (5, three, None), (5, "something else", None),
                                  (6, three, None), (5, three, None)], SCHEMA)
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted([
        (0, one), (0, two), (5, three), (5, "something else")])


def test_texts_of_several_or_unlabelled_languages_stay(spark):
    texts = [(1, "Radio Hotel", "en"), (2, "Radio Hotel", "de"), (3, "Radio Hotel", "fr"),
             (4, "12 345", "en"), (5, None, "en")]
    docs = spark.createDataFrame(texts, SCHEMA)
    kept = corpus_pipeline.keep_known_languages(spark, docs, "").collect()
    assert sorted(r.doc_id for r in kept) == [1, 2, 3]
    unlabelled = docs.selectExpr("doc_id", "text", "CAST(NULL AS string) AS lang")
    assert corpus_pipeline.keep_known_languages(spark, unlabelled, "").count() == 5
