"""The stages one after the other."""

import corpus_pipeline
from statline.session import read_table


def test_stages_keep_clean_documents_and_columns(spark, sf_small):
    docs = read_table(spark, sf_small, "documents")
    count = docs.count()
    for name, apply in corpus_pipeline.STAGES[:-1]:
        after = apply(spark, docs, sf_small).cache()
        assert after.columns == docs.columns
        assert 0.6 * count < after.count() <= docs.count()
        docs = after
    last = corpus_pipeline.STAGES[-1][1](spark, docs, sf_small)
    assert last.count() == docs.count()


def test_near_duplicates_are_dropped_by_row(spark):
    """Repeated rows leave one, and a shared doc_id takes no other text with it."""
    text, other = (" ".join(f"{word}{i}" for i in range(60)) for word in ("red", "blue"))
    rows = [(2, text), (2, text), (1, text), (2, other), (3, "alone"), (3, "alone"), (None, text), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert got.columns == docs.columns
    assert sorted(map(tuple, got.collect()), key=str) == sorted([(1, text), (2, other), (3, "alone"), (None, "no id")], key=str)


def test_texts_pass_through_operators_once(spark):
    """The other columns travel beside the text; all come back in their order."""
    rows = [(1, "one", "a"), (2, None, "b"), (None, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    parted = corpus_pipeline._parted(docs)
    assert parted.columns == ["row", "text"] and parted.schema["row"].dataType.names == ["doc_id", "lang"]
    assert list(map(tuple, corpus_pipeline._joined(parted, docs).collect())) == rows
