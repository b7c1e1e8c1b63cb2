"""Score whole texts with a context-tree-weighting model of their bytes, beside plain word counts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pasarlytics.llm.blocks import NOT_SPACE, Block, Spans, span_hashes, text_blocks, word_spans
from pasarlytics.session import checkpoint_dir

DEPTH = 4
"""Most bytes of context. A gram is that many bytes and the one they predict."""
END = 0xFF
"""Byte that ends every text; UTF-8 never holds it."""
GROUP_BYTES = 24 << 20
"""Text that one task scores; it is given only the counts of words and grams that this text holds."""


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Natural logarithm of the gamma function for positive values."""
    shift = x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5)
    y = x + 6
    return (y - 0.5) * np.log(y) - y + 0.9189385332046727 + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - np.log(shift)


def kt_log(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log of the Krichevsky-Trofimov probability of a bit sequence with these counts."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1.0) - np.log(np.pi)


def text_grams(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Grams of lower-cased texts, one for each byte and one for the end, and each text's number of them."""
    sizes = np.diff(block.offsets) + 1
    gap = DEPTH + 1
    data = np.zeros(len(block.data) + gap * block.rows, np.uint64)
    start = block.offsets[:-1] + gap * np.arange(block.rows) + DEPTH
    data[np.arange(len(block.data)) + np.repeat(start - block.offsets[:-1], sizes - 1)] = block.data
    data[start + sizes - 1] = END
    grams = np.zeros(len(data), np.uint64)
    for back in range(DEPTH + 1):
        grams[back:] |= data[: len(data) - back] << np.uint64(8 * back)
    keep = np.ones(len(data), bool)
    keep[(start[:, None] - np.arange(1, DEPTH + 1)).reshape(-1)] = False
    return grams[keep], sizes


def word_keys(block: Block) -> tuple[Spans, np.ndarray]:
    """Words of lower-cased texts and their 64-bit hashes."""
    words = word_spans(block, NOT_SPACE)
    return words, span_hashes(block.data, words.start, words.end)


def _bits(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the eight binary decisions of each gram's last byte: the node (1 to 255) and the bit taken."""
    byte = (grams & np.uint64(255)).astype(np.int64)[:, None]
    k = np.arange(8)
    return (1 << k) | (byte >> (8 - k)), (byte >> (7 - k)) & 1


def weigh(grams: np.ndarray, counts: np.ndarray, top: int) -> tuple[np.ndarray, tuple[np.ndarray, ...]]:
    """Mix the estimates of contexts from `top` to DEPTH bytes for distinct grams that share their last `top`.

    Returns the mixed probability of each gram's eight bits, and the shallowest nodes: key (context, then
    node), zeros, ones and weighted log probability.
    """
    node, bit = _bits(grams)
    mixed = below = None
    for depth in range(DEPTH, top - 1, -1):
        context = (grams >> np.uint64(8)) & np.uint64((1 << 8 * depth) - 1)
        keys, of = np.unique((context[:, None] << np.uint64(8)) | node.astype(np.uint64), return_inverse=True)
        of = of.reshape(-1)
        ones = np.bincount(of, (bit * counts[:, None]).reshape(-1), len(keys))
        total = np.bincount(of, np.repeat(counts, 8), len(keys))
        own = kt_log(total - ones, ones)
        estimate = ((np.where(bit == 1, ones[of].reshape(-1, 8), (total - ones)[of].reshape(-1, 8)) + 0.5)
                    / (total[of].reshape(-1, 8) + 1))
        if below is None:
            weighted, mixed = own, estimate
        else:
            deeper = below[0]
            parent = (((deeper >> np.uint64(8)) & np.uint64((1 << 8 * depth) - 1)) << np.uint64(8)) | (deeper & np.uint64(255))
            children = np.bincount(np.searchsorted(keys, parent), below[1], len(keys))
            weighted = np.logaddexp(own, children) - np.log(2)
            share = np.exp(own - np.log(2) - weighted)[of].reshape(-1, 8)
            mixed = share * estimate + (1 - share) * mixed
        below = keys, weighted
    return mixed, (keys, total - ones, ones, weighted)


def gram_scores(counts: DataFrame) -> DataFrame:
    """log10 probability of each gram's last byte: columns gram and value, from columns gram and n (0 if unseen).

    The tree is cut into the subtrees of two bytes of context. What lies above them, at most 256 x 255 + 255
    nodes, is put together from sums and given to all tasks.
    """
    rows = counts.withColumn("pair", F.shiftright("gram", 8).bitwiseAND(0xFFFF))

    def subtree(table: pa.Table) -> pa.Table:
        grams = table.column("gram").to_numpy().astype(np.uint64)
        mixed, (keys, zeros, ones, weighted) = weigh(grams, table.column("n").to_numpy().astype(float), 2)
        bits = pa.ListArray.from_arrays(pa.array(np.arange(0, 8 * len(grams) + 1, 8), pa.int32()), pa.array(mixed.reshape(-1)))
        nodes = pa.nulls(len(keys), pa.list_(pa.float64()))
        blank = np.zeros(len(grams))
        return pa.table({
            "gram": pa.array(np.concatenate([grams, keys]).astype(np.int64)), "bits": pa.chunked_array([bits, nodes]).combine_chunks(),
            **{c: pa.array(np.concatenate([blank, x])) for c, x in (("zeros", zeros), ("ones", ones), ("weighted", weighted))}})

    parts = rows.groupBy("pair").applyInArrow(
        subtree, "gram bigint, bits array<double>, zeros double, ones double, weighted double").checkpoint()
    nodes = parts.where("bits is null").groupBy((F.col("gram").bitwiseAND(0xFFFF)).alias("key")).agg(
        *(F.sum(c).alias(c) for c in ("zeros", "ones", "weighted"))).collect()
    above = np.zeros((2, 1 << 16, 3))
    for r in nodes:
        above[1, r["key"]] = r["zeros"], r["ones"], r["weighted"]
    own = kt_log(above[1, :, 0], above[1, :, 1])
    weighted = np.logaddexp(own, above[1, :, 2]) - np.log(2)
    share = np.exp(own - np.log(2) - weighted)
    root = above[1].reshape(256, 256, 3).sum(0)
    root_own = kt_log(root[:, 0], root[:, 1])
    root_children = weighted.reshape(256, 256).sum(0)
    root_share = np.exp(root_own - np.logaddexp(root_own, root_children))
    tables = [(above[1, :, :2] + 0.5) / (above[1, :, :2].sum(1, keepdims=True) + 1), share,
              (root[:, :2] + 0.5) / (root[:, :2].sum(1, keepdims=True) + 1), root_share]

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one, share_one, zero, share_zero = tables
        for batch in batches:
            grams = batch.column(0).to_numpy(zero_copy_only=False)
            mixed = batch.column(1).flatten().to_numpy().reshape(-1, 8)
            node, bit = _bits(grams.astype(np.uint64))
            key = (grams & 0xFF00)[:, None] | node
            mixed = share_one[key] * one[key, bit] + (1 - share_one[key]) * mixed
            mixed = share_zero[node] * zero[node, bit] + (1 - share_zero[node]) * mixed
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.log10(mixed).sum(1))], names=["gram", "value"])

    return parts.where("bits is not null").select("gram", "bits").mapInArrow(finish, "gram bigint, value double")


class Lookup:
    """Values by 64-bit key for many keys at a time; every key asked for is present."""

    def __init__(self, keys: np.ndarray, values: np.ndarray) -> None:
        order = np.argsort(keys)
        self.keys, self.values = keys[order], values[order]
        self.shift = np.uint64(64 - max(8, int(np.ceil(np.log2(len(keys) + 1))) + 2))
        self.slots = np.zeros(1 << (64 - int(self.shift)), np.int32)
        self.slots[self._slot(self.keys)] = np.arange(len(keys))

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        if not len(keys):
            return np.zeros(0)
        at = self.slots[self._slot(keys)]
        other = np.flatnonzero(self.keys[at] != keys)
        at[other] = np.searchsorted(self.keys, keys[other])
        return self.values[at]


def _distinct(parts: list[np.ndarray], weights: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    keys, n = np.concatenate(parts), np.concatenate(weights)
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(n[order], first) if len(keys) else n


def _runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys = np.sort(keys)
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.diff(np.append(first, len(keys)))


def count_group(texts: pa.Array, learn: np.ndarray) -> pa.Table:
    """Distinct grams and words of a group of texts, with how often the texts to learn from hold them."""
    grams: tuple[list, list] = ([], [])
    words: tuple[list, list] = ([], [])
    for block in text_blocks(texts):
        low = block.lower()
        used = learn[block.first : block.first + block.rows]
        found, sizes = text_grams(low)
        spans, hashes = word_keys(low)
        for into, keys, known in ((grams, found, np.repeat(used, sizes)), (words, hashes, used[spans.row])):
            for part, weight in ((keys[known], 1), (keys[~known], 0)):
                distinct, n = _runs(part)
                into[0].append(distinct)
                into[1].append(n * weight)
    (gram, n), (word, m) = _distinct(*grams), _distinct(*words)
    return pa.table({"is_word": np.repeat([False, True], [len(gram), len(word)]), "key": np.concatenate([gram, word]).view(np.int64),
                     "n": np.concatenate([n, m]).astype(np.int64)})


def score_group(docs: pa.Table, model: pa.Table) -> pa.Table:
    """Sums over each text's words and bytes, looked up in the counts and scores that its group needs."""
    is_word = model.column("is_word").to_numpy()
    keys, values = model.column("key").to_numpy().view(np.uint64), model.column("value").to_numpy()
    words, grams = (Lookup(keys[of], values[of]) for of in (is_word, ~is_word))
    out: list[list[np.ndarray]] = [[], [], [], []]
    for block in text_blocks(docs.column("text").combine_chunks() if docs.num_rows else pa.array([], pa.string())):
        low = block.lower()
        spans, hashes = word_keys(low)
        counts = words(hashes)
        found, sizes = text_grams(low)
        sums = np.append(0, np.cumsum(grams(found)))
        ends = np.append(0, np.cumsum(sizes))
        for into, x in zip(out, (np.bincount(spans.row, minlength=low.rows), np.bincount(spans.row, counts > 0, low.rows),
                                 np.bincount(spans.row, np.log10(counts + 1), low.rows), sums[ends[1:]] - sums[ends[:-1]])):
            into.append(x)
    columns = [np.concatenate(x) if x else np.zeros(0) for x in out]
    return pa.table({"doc_id": docs.column("doc_id"), "held_out": docs.column("held_out"), "words": columns[0].astype(np.int64),
                     "known": columns[1].astype(np.int64), "word_logs": columns[2].astype(float), "score": columns[3].astype(float)})


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score every whole text with models learned from the texts that `held_out` is false for.

    `score` is the log10 probability of the lower-cased bytes and their end. Every byte is eight binary
    decisions; each decision's estimates from contexts of 0 to DEPTH bytes are mixed by the weight the
    corpus gives them. `base_score` adds the smoothed log10 shares of words and one end token per text.

    Texts are dealt over groups of bounded size. A group gets the values of the words and grams that it
    holds and no others, so no task or broadcast grows with the corpus. Null texts count as empty; a null
    `held_out` counts as false; rows that share a doc_id are scored apart; other columns are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    rows = docs.select(docs["doc_id"].cast("bigint"), F.coalesce(docs["text"], F.lit("")).alias("text"),
                       F.coalesce(held_out, F.lit(False)).alias("held_out"))
    size = rows.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    groups = int(size // GROUP_BYTES) + 1
    rows = rows.withColumn("part", F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(groups)))

    def count(table: pa.Table) -> pa.Table:
        counted = count_group(table.column("text").combine_chunks(), ~table.column("held_out").to_numpy())
        part = table.column("part")[0].as_py()
        return counted.append_column("part", pa.array(np.full(counted.num_rows, part)))

    held = rows.groupBy("part").applyInArrow(count, "is_word boolean, key bigint, n bigint, part bigint").checkpoint()
    words = held.where("is_word").select("part", "is_word", "key", F.sum("n").over(Window.partitionBy("key")).cast("double").alias("value"))
    grams = held.where("not is_word")
    scores = gram_scores(grams.groupBy(F.col("key").alias("gram")).agg(F.sum("n").alias("n")))
    grams = grams.join(scores, grams["key"] == scores["gram"]).select("part", "is_word", "key", "value")
    scored = rows.groupBy("part").cogroup(words.union(grams).groupBy("part")).applyInArrow(
        score_group, "doc_id bigint, held_out boolean, words bigint, known bigint, word_logs double, score double")
    known = held.where("is_word and n > 0").groupBy("key").agg(F.sum("n").alias("n"))
    total, distinct = known.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    ends = rows.where(~F.col("held_out")).count()
    total, distinct = total + ends, distinct + (ends > 0)
    tokens = F.col("words") + 1
    base = F.col("word_logs") + float(np.log10(ends + 1)) - tokens * float(np.log10(total + distinct + 1))
    return scored.select("doc_id", "held_out", tokens.alias("n_tokens"), (F.col("known") + int(ends > 0)).alias("n_known"),
                         F.lit(total).cast("bigint").alias("train_tokens"), base.alias("base_score"), "score")
