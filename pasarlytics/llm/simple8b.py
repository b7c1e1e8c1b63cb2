"""Store token ids of whole documents in 64-bit words that hold a varying number of ids each.

A word's four highest bits select how its other 60 bits are cut: `COUNTS[s]` values of `BITS[s]` bits,
lowest first. Selector 15 is the escape for a value of more than 60 bits: the word holds its place in a
list of such values. Values are coded in blocks of `BLOCK`; the place of each block's first word is kept, so
that blocks can be decoded apart or all at once. A block's last word may hold zeros beyond its end.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from pasarlytics.llm.bpe import load_bpe, small_batches

COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = 60 // COUNTS
ESCAPE = 15
BLOCK = 1024
FRAME_IDS = 1 << 20
"""A row of a file holds about this many ids, or one longer document."""


class Coded(NamedTuple):
    """Coded values: words, the first word of each block, and values too large for a word."""

    words: np.ndarray
    blocks: np.ndarray
    large: np.ndarray


def pack(values: np.ndarray) -> Coded:
    """Code unsigned 64-bit values; each word takes as many of the next values as fit."""
    n = len(values)
    if not n:
        return Coded(np.zeros(0, np.uint64), np.zeros(0, np.int32), np.zeros(0, np.uint64))
    values = values.astype(np.uint64)
    rows = -(-n // BLOCK)
    held = np.zeros(rows * BLOCK, np.uint64)
    held[:n] = values
    held = held.reshape(rows, BLOCK)
    choice = np.full(held.shape, ESCAPE, np.uint8)
    for s in range(len(COUNTS) - 1, -1, -1):
        fits = np.ones((rows, BLOCK + COUNTS[s]), bool)
        fits[:, :BLOCK] = held < np.uint64(1 << int(BITS[s]))
        if s < len(COUNTS) - 1 and not (choice == s + 1).any():
            break
        width = 1
        while width < COUNTS[s]:
            step = min(width, COUNTS[s] - width)
            fits[:, :-step] &= fits[:, step:]
            width += step
        choice[fits[:, :BLOCK]] = s
    is_large = held >= np.uint64(1 << 60)
    large = held[is_large]
    held[is_large] = np.arange(len(large), dtype=np.uint64)
    size = np.append(COUNTS, [1, 1])[choice]
    end = np.minimum(BLOCK, n - np.arange(rows) * BLOCK)
    at, row, taken = np.zeros(rows, np.int64), np.arange(rows), []
    while len(row):
        taken.append(row * BLOCK + at)
        at = at + size[row, at]
        row, at = row[at < end[row]], at[at < end[row]]
    first = np.sort(np.concatenate(taken))
    selector = choice.reshape(-1)[first]
    words = selector.astype(np.uint64) << np.uint64(60)
    flat = np.append(held.reshape(-1), np.zeros(60, np.uint64))
    stop = (first // BLOCK + 1) * BLOCK
    for s in np.unique(selector).tolist():
        of = np.flatnonzero(selector == s)
        for j in range(COUNTS[s] if s != ESCAPE else 1):
            inside = first[of] + j < stop[of]
            words[of] |= np.where(inside, flat[first[of] + j], np.uint64(0)) << np.uint64(j * BITS[s] if s != ESCAPE else 0)
    return Coded(words, np.searchsorted(first, np.arange(rows) * BLOCK).astype(np.int32), large)


def unpack(coded: Coded, n: int) -> np.ndarray:
    """The `n` values that were coded."""
    words = coded.words
    selector = (words >> np.uint64(60)).astype(np.int64)
    size = np.append(COUNTS, [1, 1])[selector]
    before = np.cumsum(size) - size
    block = np.repeat(np.arange(len(coded.blocks)), np.diff(np.append(coded.blocks, len(words))))
    first = before - before[coded.blocks][block] + block * BLOCK
    stop = np.minimum((block + 1) * BLOCK, n)
    out = np.zeros(n, np.uint64)
    for s in np.unique(selector).tolist():
        of = np.flatnonzero(selector == s)
        if s == ESCAPE:
            out[first[of]] = coded.large[(words[of] & np.uint64((1 << 60) - 1)).astype(np.int64)]
            continue
        mask = np.uint64((1 << int(BITS[s])) - 1)
        for j in range(COUNTS[s]):
            inside = of[first[of] + j < stop[of]]
            out[first[inside] + j] = (words[inside] >> np.uint64(j * BITS[s])) & mask
    return out


FILE_SCHEMA = ("part int, frame int, doc_ids array<bigint>, lengths array<bigint>, n_ids bigint, "
               "words binary, blocks binary, large binary")


def encode_documents(texts: list[str], path: str, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of texts laid end to end, each followed by `end_id`, and each text's number of ids.

    Texts with characters from U+1C80 on go through the tokenizers library itself, whose list of letters
    may be older; the others get the same ids from remembered words.
    """
    bpe = load_bpe(path)
    usual = [t.isascii() or max(t) < "ᲀ" for t in texts]
    ids, ends = bpe.encode([t if u else "" for t, u in zip(texts, usual)])
    if all(usual):
        sizes = np.diff(ends)
        return np.insert(ids, ends[1:], end_id), sizes + 1
    library = Tokenizer.from_file(path)
    library.no_truncation()
    library.no_padding()
    each = [ids[a:b] if u else np.array(library.encode(t, add_special_tokens=False).ids, np.uint32)
            for t, u, a, b in zip(texts, usual, ends[:-1].tolist(), ends[1:].tolist())]
    return np.concatenate([np.append(e, np.uint32(end_id)) for e in each]), np.array([len(e) + 1 for e in each])


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, path: str) -> None:
    """Write the ids of every whole text, followed by `end_id`, to a new folder in ascending doc_id order.

    Parts ascend, and so do frames within a part and documents within a frame. A null text counts as
    empty; rows that share a doc_id stand side by side, and null ids come first. Other columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, frame = TaskContext.get().partitionId(), 0
        for batch in small_batches(batches, 1, most=3 * FRAME_IDS):
            ids, lengths = encode_documents(batch.column(1).fill_null("").to_pylist(), tokenizer, end_id)
            coded = pack(ids)
            lists = (pa.array([x], pa.list_(pa.int64())) for x in (batch.column(0).to_pylist(), lengths))
            yield pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([frame], pa.int32()), *lists, pa.array([len(ids)], pa.int64()),
                 *(pa.array([x.tobytes()], pa.binary()) for x in coded)],
                names=["part", "frame", "doc_ids", "lengths", "n_ids", "words", "blocks", "large"])
            frame += 1

    ordered = docs.select(docs["doc_id"].cast("bigint"), docs["text"]).repartitionByRange("doc_id")
    ordered.sortWithinPartitions("doc_id").mapInArrow(encode, FILE_SCHEMA).write.option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: doc_id, `start` (ids of all documents before it), n_tokens and the ids.

    `ids` is binary: little-endian unsigned 32-bit integers.
    """
    frames = spark.read.schema(FILE_SCHEMA).parquet(path)
    parts = frames.groupBy("part").agg(F.sum("n_ids").alias("n"))
    parts = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("part_start"))
    places = frames.select("part", "frame", "n_ids").join(parts, "part").select(
        "part", "frame",
        (F.col("part_start") + F.sum("n_ids").over(Window.partitionBy("part").orderBy("frame")) - F.col("n_ids")).alias("start"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                coded = Coded(*(np.frombuffer(row[c], t) for c, t in (("words", "<u8"), ("blocks", "<i4"), ("large", "<u8"))))
                ids = unpack(coded, row["n_ids"]).astype("<u4")
                ends = np.cumsum([0, *row["lengths"]])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + ends[:-1], pa.int64()),
                     pa.array(row["lengths"], pa.int64()),
                     pa.array([ids[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])], pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids"])

    return frames.join(places, ["part", "frame"]).mapInArrow(decode, "doc_id bigint, start bigint, n_tokens bigint, ids binary")
