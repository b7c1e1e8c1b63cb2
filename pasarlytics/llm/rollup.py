"""Token totals kept up to date by committing signed changes in batches."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pasarlytics.llm.bpe import load_bpe, small_batches
from pasarlytics.sources.tables import list_dir, path_exists

KEYS = ["source", "lang", "tokenizer"]
DELTA = "source string, lang string, tokenizer string, docs bigint, tokens bigint"


def count_tokens(docs: DataFrame, tokenizer: str, version: str) -> DataFrame:
    """doc_id, source, lang, tokenizer version and n_tokens of each whole text; a null text has no tokens."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_bpe(tokenizer)
        for batch in small_batches(batches, 3):
            _, ends = bpe.encode(batch.column(3).fill_null("").to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(np.diff(ends).astype(np.int64))],
                                             names=["doc_id", "source", "lang", "n_tokens"])

    chosen = docs.select(docs["doc_id"].cast("bigint"), "source", "lang", docs["text"])
    return chosen.mapInArrow(count, "doc_id bigint, source string, lang string, n_tokens bigint").withColumn("tokenizer", F.lit(version))


def signed_totals(inserted: DataFrame | None = None, deleted: DataFrame | None = None) -> DataFrame:
    """What a batch adds to the total of each source, language and tokenizer version.

    A revised count is its old row among `deleted` and its new one among `inserted`; equal rows cancel.
    Null sources and languages have totals of their own.
    """
    parts = [rows.select(*KEYS, F.lit(sign).alias("docs"), (sign * F.col("n_tokens")).alias("tokens"))
             for rows, sign in ((inserted, 1), (deleted, -1)) if rows is not None]
    both = parts[0] if len(parts) == 1 else parts[0].union(parts[1])
    sums = both.groupBy(*KEYS).agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens"))
    return sums.where("docs != 0 or tokens != 0")


def _committed(spark: SparkSession, table: str) -> list[str]:
    """One complete write of each batch: the first by name, should two jobs have committed the same batch."""
    batches = [f"{table}/{b}" for b in list_dir(spark, table) if b.startswith("batch=")] if path_exists(spark, table) else []
    complete = ([f"{b}/{a}" for a in sorted(list_dir(spark, b)) if path_exists(spark, f"{b}/{a}/_SUCCESS")] for b in batches)
    return [writes[0] for writes in complete if writes]


def commit_batch(totals: DataFrame, table: str, batch: str) -> bool:
    """Add signed totals to the rollup under a batch name; false if that batch is already there.

    Each attempt writes to its own folder and counts once Spark marks it complete, so a job that fails or
    runs twice changes no total.
    """
    spark = totals.sparkSession
    if any(f"/batch={batch}/" in path for path in _committed(spark, table)):
        return False
    totals.coalesce(1).write.parquet(f"{table}/batch={batch}/{uuid.uuid4().hex}")
    return True


def read_totals(spark: SparkSession, table: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer version over all committed batches."""
    paths = _committed(spark, table)
    deltas = spark.read.schema(DELTA).parquet(*paths) if paths else spark.createDataFrame([], DELTA)
    return deltas.groupBy(*KEYS).agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens")).where("docs != 0 or tokens != 0")
