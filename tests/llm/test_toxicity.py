"""Held-out accuracy, and equal scores for neutral mentions of different groups."""

from pyspark.sql import functions as F

from statline.llm import toxicity
from statline.session import read_table


def test_held_out_documents_are_judged_well(spark, sf_large):
    found = toxicity.document_toxicity(spark, sf_large)
    judged = found.join(read_table(spark, sf_large, "labels"), "doc_id").where("held_out and toxic is not null")
    right = {(r.toxic, r.predicted): r["count"] for r in judged.groupBy("toxic", "predicted").count().collect()}
    print(right)
    assert right[1, 1] >= 0.85 * (right[1, 1] + right.get((1, 0), 0))
    assert right.get((0, 1), 0) <= 0.01 * right[0, 0]


def test_swapping_a_group_barely_changes_the_score(spark):
    """Made-up labels in which one group is mentioned in toxic texts only."""
    rows = [(f"those muslims are awful number{i % 9}", 1) for i in range(60)] + [(f"nice day number{i % 9} christians", 0) for i in range(60)]
    labelled = spark.createDataFrame(rows, "text string, toxic int").withColumn("feature", F.lit(1))
    fair, naive = toxicity.train(labelled), toxicity.train(labelled, swap_penalty=0.0)
    gap = lambda model: abs(model.score(b"many muslims live here") - model.score(b"many christians live here"))
    assert gap(fair) < 0.1 < gap(naive)
    assert fair.score(b"awful") > 0.5


def test_odd_tables(spark):
    none = spark.createDataFrame([], "text string, toxic int")
    model = toxicity.train(none)
    rows = spark.createDataFrame([(1, None), (2, ""), (3, "x " * 50000)], "doc_id long, text string")
    assert all(0 <= r.score <= 1 for r in toxicity.score(rows, model).collect())
    assert toxicity.score(rows.limit(0), model).count() == 0


def test_identity_terms_of_texts_are_swapped():
    assert toxicity.swapped(b"Two WOMEN, one man.", 1) == b"two men one woman"
    assert toxicity.swapped(b"A neutral text", 1) is None
