"""Clean a document table and turn it into token ids, one operator after the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statline.llm import decontamination, pii, sentencepiece_codec, simhash, toxicity
from statline.session import read_table, stage, unstage


def _parted(docs: DataFrame) -> DataFrame:
    """Each row as its text and one column of all else, so that both pass through an operator unchanged, and the text once."""
    return docs.select(F.struct("*").dropFields("text").alias("row"), "text")


def _joined(parted: DataFrame, docs: DataFrame) -> DataFrame:
    """Rows with the columns of ``docs`` again."""
    return parted.select("row.*", "text").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that are toxic with a probability of one half or more."""
    model = toxicity.train_on_documents(spark, docs, read_table(spark, sf_dir, "labels"))
    return _joined(toxicity.score(_parted(docs), model, carry="row", keep_text=True).where("score < 0.5"), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group, that with the smallest id: 3-word shingles, up to 2 differing bits.

    Rows are told apart even if they share a doc_id: of repeated rows one
    stays, and a different text under the same doc_id is judged on its own.
    """
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.monotonically_increasing_id().alias("nth"))
    rows = stage(spark, docs.select(F.struct("*").alias("row"), key.alias("key")), "numbered-rows")
    groups = simhash.near_duplicates(spark, rows.select(F.col("key.nth").alias("doc_id"), "row.text"), shingle_words=3, radius=2)
    members = groups.join(rows.select("key"), F.col("doc_id") == F.col("key.nth")).select("component_id", "key")
    first = members.groupBy("component_id").agg(F.min("key").alias("first"), F.count("*").alias("n")).where("n > 1")
    later = members.join(first, "component_id").where("key.nth <> first.nth").select(F.col("key.nth").alias("later"))
    return rows.join(later, F.col("key.nth") == F.col("later"), "left_anti").select("row.*")


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold 10 words in a row of a benchmark item."""
    found = decontamination.find_benchmark_passages(_parted(docs), read_table(spark, sf_dir, "benchmark"), window=10, carry="row", keep_text=True)
    return _joined(found.where("n_hit = 0"), docs)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put surrogates for personal data."""
    return pii.replace_personal_data(spark, docs, key="change this key")


def encode_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The SentencePiece ids of each document."""
    return sentencepiece_codec.encode(docs, sentencepiece_codec.read_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark text", drop_benchmark_text),
    ("personal data", replace_personal_data),
    ("token ids", encode_text),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each is written to the checkpoint folder and read by the next."""
    docs = read_table(spark, sf_dir, "documents")
    for i, (name, apply) in enumerate(STAGES[:-1]):
        kept = stage(spark, apply(spark, docs, sf_dir), name.replace(" ", "-"))
        if i:
            unstage(spark, docs)  # nothing reads the stage before again
        docs = kept
    return STAGES[-1][1](spark, docs, sf_dir)
