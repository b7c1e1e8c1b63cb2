"""Approximate nearest neighbours by the order in which vectors see a few pivots."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pasarlytics.session import checkpoint_dir

PIVOTS = 128
PREFIX = 64
"""Nearest pivots that a vector is posted under."""
RERANK_SHARE = 0.1
"""Share of a block's distinct vectors whose true distance is taken, those of the least footrule distance first."""
BLOCK_ROWS = 4096
QUERY_ROWS = 512
INDEX = "ids binary, distinct binary, vectors binary, posting_ends binary, posted binary, ranks binary"


def usable(vectors: DataFrame, id_column: str = "vec_id", column: str = "embedding") -> DataFrame:
    """vec_id and vector of the rows that can be compared: no null, infinite or all-zero vectors."""
    v = F.col(column)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(v.isNotNull() & finite & F.exists(v, lambda x: x != 0)).select(
        F.col(id_column).cast("bigint").alias("vec_id"), v.cast("array<double>").alias("vector"))


def choose_pivots(vectors: DataFrame, n: int = PIVOTS) -> np.ndarray:
    """At most `n` vectors of the most common length, chosen by a hash of their ids: a bounded sample."""
    size = vectors.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if not size:
        return np.zeros((0, 0))
    rows = vectors.where(F.size("vector") == size["size"]).orderBy(F.xxhash64("vec_id"), "vec_id").limit(n).collect()
    return np.array([r["vector"] for r in rows])


def pivot_order(vectors: np.ndarray, pivots: np.ndarray, prefix: int) -> np.ndarray:
    """Each vector's nearest pivots, nearest first."""
    gaps = (pivots**2).sum(1) - 2 * vectors @ pivots.T
    return np.argsort(gaps, axis=1, kind="stable")[:, :prefix]


def _matrix(batch: pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    held = batch.filter(pc.equal(pc.list_value_length(batch.column(1)), width))
    return held.column(0).to_numpy(zero_copy_only=False), held.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def build_index(vectors: DataFrame, pivots: np.ndarray, prefix: int = PREFIX) -> DataFrame:
    """Index blocks of up to BLOCK_ROWS rows. In each, every pivot has a list of the vectors that post it.

    Equal vectors are posted once per block, with the ids of all of them.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, BLOCK_ROWS) for b in batches for i in range(0, b.num_rows, BLOCK_ROWS)):
            ids, rows = _matrix(batch, pivots.shape[1])
            if not len(ids):
                continue
            order = np.argsort(ids, kind="stable")
            distinct, of = np.unique(rows[order], axis=0, return_inverse=True)
            seen = pivot_order(distinct, pivots, prefix)
            by_pivot = np.argsort(seen, axis=None, kind="stable")
            ends = np.append(0, np.cumsum(np.bincount(seen.reshape(-1), minlength=len(pivots))))
            parts = (ids[order].astype("<i8"), of.astype("<i4"), distinct.astype("<f8"), ends.astype("<i4"),
                     (by_pivot // seen.shape[1]).astype("<i4"), (by_pivot % seen.shape[1]).astype("<i4"))
            yield pa.RecordBatch.from_arrays([pa.array([p.tobytes()], pa.binary()) for p in parts],
                                             names=["ids", "distinct", "vectors", "posting_ends", "posted", "ranks"])

    return vectors.mapInArrow(build, INDEX)


def search_block(index: dict[str, bytes], query_ids: np.ndarray, queries: np.ndarray, pivots: np.ndarray,
                 prefix: int, k: int, rerank: float = RERANK_SHARE) -> list[tuple[int, int, float]]:
    """The `k` nearest rows of one index block to each query: (query id, vec_id, Euclidean distance)."""
    ids, of = np.frombuffer(index["ids"], "<i8"), np.frombuffer(index["distinct"], "<i4")
    vectors = np.frombuffer(index["vectors"], "<f8").reshape(-1, pivots.shape[1])
    ends, posted, ranks = (np.frombuffer(index[c], "<i4") for c in ("posting_ends", "posted", "ranks"))
    keep = min(len(vectors), max(20 * k, int(np.ceil(rerank * len(vectors)))))
    members = np.argsort(of, kind="stable")
    starts = np.append(0, np.cumsum(np.bincount(of, minlength=len(vectors))))
    out = []
    for query_id, query, seen in zip(query_ids.tolist(), queries, pivot_order(queries, pivots, prefix)):
        shared = np.zeros(len(vectors), np.int64)
        for rank, pivot in enumerate(seen.tolist()):
            held = slice(ends[pivot], ends[pivot + 1])
            shared[posted[held]] += len(seen) - np.maximum(rank, ranks[held])  # footrule distance is a constant less twice this
        near = np.argpartition(-shared, keep - 1)[:keep]
        distance = np.sqrt(((vectors[near] - query) ** 2).sum(1))
        found: list[tuple[float, int]] = []
        for d, i in sorted(zip(distance.tolist(), near.tolist())):
            if len(found) >= k and d > sorted(found)[k - 1][0]:
                break
            found += [(d, v) for v in ids[members[starts[i] : starts[i + 1]][: k + 1]].tolist() if v != query_id][:k]
        out += [(query_id, v, d) for d, v in sorted(found)[:k]]
    return out


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, id_column: str = "vec_id", column: str = "embedding",
            rerank: float = RERANK_SHARE) -> DataFrame:
    """The `k` nearest vectors found for each query: query_id, rank from 1, vec_id and Euclidean distance `score`.

    Queries come in blocks of about QUERY_ROWS and meet every block of the index; a task holds one of each, and
    passes on `k` rows per query. Null, zero and non-finite vectors take no part, nor do those whose length is
    not the most common one. A query's own id is never its neighbour. Ties go to the smaller vec_id.
    `rerank` is the share of each block's vectors whose true distance is taken; at 1 the search is exact.
    """
    spark = vectors.sparkSession
    checkpoint_dir(spark)
    rows, asked = usable(vectors, id_column, column), usable(queries, id_column, column)
    pivots = choose_pivots(rows)
    result = "query_id bigint, vec_id bigint, score double"
    if not len(pivots):
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    blocks = max(1, -(-asked.count() // QUERY_ROWS))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [_matrix(b, pivots.shape[1]) for b in batches]
        if held:
            yield pa.RecordBatch.from_arrays(
                [pa.array([TaskContext.get().partitionId()]), *(pa.array([np.concatenate(x).tobytes()], pa.binary()) for x in zip(*held))],
                names=["query_block", "query_ids", "queries"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for i in range(b.num_rows) for r in b.slice(i, 1).to_pylist()):
            found = search_block(row, np.frombuffer(row["query_ids"], "<i8"),
                                 np.frombuffer(row["queries"], "<f8").reshape(-1, pivots.shape[1]), pivots, PREFIX, k, rerank)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), (pa.int64(), pa.int64(), pa.float64()))]
                                             if found else [pa.array([], pa.int64()), pa.array([], pa.int64()), pa.array([], pa.float64())],
                                             names=["query_id", "vec_id", "score"])

    packed = asked.repartition(blocks, "vec_id").mapInArrow(gather, "query_block bigint, query_ids binary, queries binary").checkpoint()
    index = build_index(rows, pivots).withColumn("query_block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint"))))
    found = index.join(packed, "query_block").drop("query_block").mapInArrow(search, result)
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
