"""Jobs that apply each operator to its whole table and return one comparable row per document or vector."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pasarlytics.llm.bpe import decode_ids, encode_texts
from pasarlytics.llm.context_tree import score_texts
from pasarlytics.llm.licenses import find_licenses
from pasarlytics.llm.outliers import judge_texts
from pasarlytics.llm.packing import pack_documents
from pasarlytics.llm.permutation_index import nearest
from pasarlytics.llm.rollup import commit_batch, count_tokens, read_totals, signed_totals
from pasarlytics.llm.simhash import near_duplicates
from pasarlytics.llm.simple8b import read_token_files, write_token_files
from pasarlytics.session import checkpoint_dir, scratch_path


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The table of texts."""
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def text_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents to keep for training: base rules, then distance from their language and source."""
    return judge_texts(documents(spark, sf_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "distance")


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pieces of all documents in sequences of at most 2048 tokens, with a checksum of each piece's ids."""
    pieces = pack_documents(documents(spark, sf_dir), tokenizer_file("byte_bpe_50k.json"), end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def encoded_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    tokenizer = tokenizer_file("byte_bpe_50k.json")
    decoded = decode_ids(encode_texts(documents(spark, sf_dir), tokenizer), tokenizer)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))


def token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents' token ids to files, read them back and return each document's place and checksum."""
    path = scratch_path(spark, "token-ids")
    write_token_files(documents(spark, sf_dir), tokenizer_file("word_bpe_49k.json"), 2, path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licenses named or granted in every document."""
    return find_licenses(documents(spark, sf_dir))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest embeddings to each hundredth one."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return nearest(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in few bits."""
    return near_duplicates(documents(spark, sf_dir))


def text_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log probability of every document under models that every seventh, by a hash of its id, is held out from."""
    return score_texts(documents(spark, sf_dir), F.crc32(F.col("doc_id").cast("string")) % 7 == 2)


def token_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens by source and language: all documents are added, then those labelled toxic are withdrawn."""
    checkpoint_dir(spark)
    counts = count_tokens(documents(spark, sf_dir), tokenizer_file("byte_bpe_50k.json"), "byte_bpe_50k").checkpoint()
    toxic = spark.read.parquet(f"{sf_dir}/labels.parquet").where("toxic = 1").select("doc_id").distinct()
    table = scratch_path(spark, "token-totals")
    commit_batch(signed_totals(inserted=counts), table, "added")
    commit_batch(signed_totals(deleted=counts.join(toxic, "doc_id", "left_semi")), table, "withdrawn")
    return read_totals(spark, table)
