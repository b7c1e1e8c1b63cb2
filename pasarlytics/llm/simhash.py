"""Near-duplicate texts by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pasarlytics.llm.components import components
from pasarlytics.session import checkpoint_dir

MAX_BITS = 3
SHINGLE = 3
SEED = 42
RUN = 1 << 14
"""Shingles hashed at a time, so that a very long text takes little memory beyond its own."""


def fingerprint(text: bytes, shingle: int = SHINGLE) -> int:
    """64-bit SimHash of a UTF-8 text: each bit is the majority of its word shingles' hashes; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.append(0, ends[:-1] + 1)
    n = max(1, len(words) - shingle + 1)
    digest = xxhash.xxh64_intdigest
    starts, ends, ones = starts[:n], ends[-n:], np.zeros(64, np.int64)
    for i in range(0, n, RUN):
        hashes = [digest(joined[a:b], SEED) for a, b in zip(starts[i : i + RUN].tolist(), ends[i : i + RUN].tolist())]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """doc_id and the fingerprint of each whole text as a long; a null text has no words."""

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint((t.as_py() or "").encode(), shingle) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.array(prints, np.uint64).view(np.int64))],
                                             names=["doc_id", "print"])

    return docs.select(docs["doc_id"].cast("bigint"), docs["text"]).mapInArrow(hash_texts, "doc_id bigint, print bigint")


def code_word(half: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The anchor nearest to each 31-bit value, and the bit (from 1, 0 for none) in which they differ.

    Anchors are the words of the perfect Hamming code: the numbers of their set bits cancel under exclusive or.
    Every value lies within one bit of exactly one anchor.
    """
    syndrome = np.zeros(len(half), np.int64)
    for i in range(1, 32):
        syndrome ^= ((half >> (i - 1)) & 1) * i
    return half ^ np.where(syndrome > 0, 1 << np.maximum(syndrome - 1, 0), 0), syndrome


def anchors(prints: DataFrame, near: bool) -> DataFrame:
    """Post fingerprints under anchors for each half of their bits: columns `anchor` and `print`.

    Two fingerprints that differ in three bits or fewer differ in at most one bit of some half. One of them is
    then posted under its nearest anchor (covering radius 1), the other within two bits of that anchor.
    With `near` a fingerprint goes to every anchor within two bits, else to its nearest.
    """

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch.column(0).to_numpy(zero_copy_only=False)
            for side in (0, 1):
                half = (prints >> (32 * side)) & 0x7FFFFFFF
                home, syndrome = code_word(half)
                found, of = [home], [prints]
                for i in range(1, 32) if near else ():
                    j = i ^ syndrome
                    pair = (syndrome > 0) & (j > i)
                    found.append(half[pair] ^ (1 << (i - 1)) ^ (1 << (j[pair] - 1)))
                    of.append(prints[pair])
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found) | side << 32), pa.array(np.concatenate(of))],
                                                 names=["anchor", "print"])

    return prints.select("print").mapInArrow(post, "anchor bigint, print bigint")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """doc_id, fingerprint and component_id (smallest doc_id reachable) of every text.

    Fingerprints of `shingle`-word sequences link at three or fewer differing bits, and links chain. Equal
    fingerprints are joined to one first, so copies cost one row each. Texts without words, null ones
    included, share the fingerprint 0. Rows that share a doc_id each get a row; other columns are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    own = fingerprints(docs, shingle).checkpoint()
    distinct = own.groupBy("print").agg(F.min("doc_id").alias("first")).checkpoint()
    home = anchors(distinct, near=False).withColumnRenamed("print", "other")
    close = F.bit_count(F.col("print").bitwiseXOR(F.col("other"))) <= MAX_BITS
    links = anchors(distinct, near=True).join(home, "anchor").where(close & (F.col("print") < F.col("other")))
    roots = components(links.select("print", "other"))
    group = roots.join(distinct.withColumnRenamed("print", "node"), "node").groupBy("root").agg(F.min("first").alias("least"))
    least = distinct.join(roots, distinct["print"] == roots["node"], "left").withColumn("root", F.coalesce("root", "print"))
    least = least.join(group, "root", "left").select("print", F.least("first", "least").alias("own_least"), "root")
    root_first = distinct.select(F.col("print").alias("root"), F.col("first").alias("root_first"))
    least = least.join(root_first, "root").select("print", F.least("own_least", "root_first").alias("component_id"))
    return own.join(least, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
