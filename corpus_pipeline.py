"""Turn the table of documents into training sequences, one stage after another.

Each stage takes (spark, docs, sf_dir), works on all that its predecessor kept, and returns a frame. Its
result is written as Parquet and read again before the next stage begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pasarlytics.llm.outliers import judge_texts
from pasarlytics.llm.packing import pack_documents
from pasarlytics.llm.passages import without_repeats
from pasarlytics.llm.queries import tokenizer_file
from pasarlytics.llm.simhash import near_duplicates
from pasarlytics.session import scratch_path

ROW_KEY = "row_key"


def by_row(docs: DataFrame) -> DataFrame:
    """`docs` with the key of each row as its doc_id, for operators that tell documents apart by that."""
    return docs.withColumn("doc_id", F.col(ROW_KEY))


def drop_odd_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules and look like others of their language and source.

    Ids may be null or repeated, so every row gets a key of its own. It is written with the documents first, since
    it would differ each time that they are read.
    """
    path = scratch_path(spark, "keyed-documents")
    docs.withColumn(ROW_KEY, F.monotonically_increasing_id()).write.parquet(path)
    docs = spark.read.parquet(path)
    kept = judge_texts(by_row(docs)).where("kept").select(F.col("doc_id").alias(ROW_KEY))
    return docs.join(kept, ROW_KEY, "left_semi").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near copies: that with the smallest id, and of equal ids the first."""
    groups = near_duplicates(by_row(docs)).select(F.col("doc_id").alias(ROW_KEY), "component_id")
    first = groups.join(docs.select(ROW_KEY, "doc_id"), ROW_KEY).groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", ROW_KEY))[ROW_KEY].alias(ROW_KEY))
    return docs.join(first, ROW_KEY, "left_semi").select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier row holds; those left without a word go."""
    cut = without_repeats(by_row(docs.withColumn("given_id", F.col("doc_id")))).withColumn("doc_id", F.col("given_id"))
    return cut.where(F.col("text").rlike(r"[^\x20\x09-\x0D]")).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents in sequences of at most 2048 tokens."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), end_id=1)


STAGES = [
    ("quality rules", drop_odd_texts),
    ("near copies", drop_near_copies),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables; return the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
