"""The tree of all beginnings that conversations share, and the tokens that sharing them saves.

A node stands for a sequence of first turns. Spark's ROLLUP over the ids of turns at successive positions groups the
conversations by every beginning at once. A row holds the ids of eight positions; a longer conversation goes on in
further rows, which begin with the key of the node where the row before ended.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pasarlytics.session import checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
WIDTH = 8
#: Ids of this many successive numbers are joined into one text before they are hashed in order.
IDS_PER_PIECE = 256
ID_LENGTH = 32


def turn_blocks(turns: DataFrame, others: DataFrame | None = None) -> DataFrame:
    """Rows of eight turn ids for each conversation: conv_id, block, prior (key of the node before), t0 to t7, end.

    A turn's id is the hash of its role and text, followed by the number of words. `end` is the key of the
    conversation's last node. Texts are hashed before anything is shuffled.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn_id = F.concat(F.md5(F.concat_ws(":", F.length(role), role, text)), F.regexp_count(text, F.lit(WORD)).cast("string"))
    rows = turns.where("conv_id is not null").select("conv_id", F.struct("turn", turn_id.alias("id")).alias("turn"))
    if others is not None:
        rows = rows.unionByName(others.where("conv_id is not null").select("conv_id", F.lit(None).alias("turn")))
    ids = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn"))["id"].alias("ids"))
    last = F.greatest(F.ceil(F.size("ids") / WIDTH) - 1, F.lit(0)).cast("int")
    blocks = ids.select("conv_id", F.transform(F.sequence(F.lit(0), last), lambda b: F.slice("ids", b * WIDTH + 1, WIDTH)).alias("blocks"))
    after = lambda keys, ids: F.concat(keys, F.array(F.when(F.size(ids) > 0, F.md5(F.concat(F.element_at(keys, -1), F.array_join(ids, "")))).otherwise("")))
    keys = F.aggregate("blocks", F.array(F.lit("")), after)
    return (blocks.select("conv_id", "blocks", keys.alias("keys"))
            .select("conv_id", F.element_at("keys", -1).alias("end"), "keys", F.posexplode("blocks").alias("block", "ids"))
            .select("conv_id", "end", "block", F.get("keys", F.col("block")).alias("prior"),
                    *[F.get("ids", F.lit(i)).alias(f"t{i}") for i in range(WIDTH)]))


def roll_up(blocks: DataFrame, measures: str) -> DataFrame:
    """`measures`, SQL aggregates over conversations, of every node: key, parent, depth and words of its last text."""
    ids = [f"t{i}" for i in range(WIDTH)]
    groups = blocks.sparkSession.sql(
        f"SELECT prior, block, {', '.join(ids)}, {WIDTH} - bit_count(grouping_id()) AS level, {measures} "
        f"FROM {{blocks}} GROUP BY prior, block, ROLLUP({', '.join(ids)})", blocks=blocks)
    # A conversation that ends inside a block has null ids behind its last turn; these are no nodes.
    groups = groups.withColumn("last", F.get(F.array(*ids), F.col("level") - 1)).where(
        "last is not null or (level = 0 and block = 0)")
    path = F.concat_ws("", "prior", *ids)
    before = F.substring(path, F.lit(1), F.length(path) - F.length("last"))
    return groups.select(
        F.when(F.col("level") > 0, F.md5(path)).otherwise("").alias("key"),
        F.when(F.col("level") > 1, F.md5(before)).when(F.col("level") == 1, F.col("prior")).alias("parent"),
        (F.col("block") * WIDTH + F.col("level")).cast("long").alias("depth"),
        F.coalesce(F.substring("last", ID_LENGTH + 1, 20).cast("long"), F.lit(0)).alias("words"),
        *groups.columns[WIDTH + 3 : -1])


def _hash_in_order(batches):
    """SHA-256 of each key's pieces, comma-joined; the pieces of a key follow each other."""
    key, digest = None, None
    for batch in batches:
        keys, hashes = [], []
        for next_key, piece in zip(batch["key"].to_pylist(), batch["piece"].to_pylist()):
            if next_key != key:
                if key is not None:
                    keys.append(key)
                    hashes.append(digest.hexdigest())
                key, digest = next_key, hashlib.sha256(piece.encode())
            else:
                digest.update(b"," + piece.encode())
        yield pa.RecordBatch.from_pydict({"key": pa.array(keys, pa.string()), "ends_sha256": pa.array(hashes, pa.string())})
    if key is not None:
        yield pa.RecordBatch.from_pydict({"key": [key], "ends_sha256": [digest.hexdigest()]})


def hash_ends(blocks: DataFrame) -> DataFrame:
    """For each node where conversations end, the SHA-256 of their ids in ascending order, joined by commas.

    The order of the ids leaves their hash to one task for each node, but that task reads joined pieces one by one.
    """
    pieces = (blocks.where("block = 0").groupBy(F.col("end").alias("key"), F.floor(F.col("conv_id") / IDS_PER_PIECE).alias("part"))
              .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("piece")))
    return (pieces.repartition("key").sortWithinPartitions("key", "part").select("key", "piece")
            .mapInArrow(_hash_in_order, "key string, ends_sha256 string"))


def prefix_trie(turns: DataFrame, others: DataFrame | None = None) -> DataFrame:
    """One row for each node of the tree of first turns, from the root, which has none.

    `turns` has conv_id, turn, role and text; turns are ordered by `turn`, null first, equal ones by their content.
    `others` may name conversations that have no turns (or may have none). Null roles and texts are empty;
    rows without conv_id are left out; other columns are ignored. Without conversations there is no node, not even the root.

    Columns: conv_id, the node's smallest member; depth; parent_conv_id; n_convs, its members; n_children; n_leaves, the
    childless nodes in its subtree; saved_tokens, the words that need no second reading in its subtree; ends_sha256, the
    hash of the members that end there.
    """
    checkpoint_dir(turns.sparkSession)
    blocks = turn_blocks(turns, others).checkpoint()
    nodes = roll_up(blocks, "count(*) AS n_convs, min(conv_id) AS conv_id").where("n_convs > 0").checkpoint()
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("key")).agg(F.count("*").alias("n_children"))
    nodes = (nodes.join(children, "key", "left").fillna(0, ["n_children"])
             .withColumn("saved", (F.col("n_convs") - 1) * F.col("words")))
    # The nodes whose smallest member is one conversation are the last ones of its path. So a subtree is made of whole
    # such tails, one for each member, but for the smallest member's tail, which begins at or above the node.
    tail = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    nodes = nodes.withColumn("above", F.coalesce(F.sum("saved").over(tail), F.lit(0)))
    tails = nodes.groupBy("conv_id").agg(F.sum("saved").alias("tail_saved"), F.count_if(F.col("n_children") == 0).alias("tail_leaves"))
    sums = roll_up(blocks.join(tails, "conv_id", "left"),
                   "coalesce(sum(tail_saved), 0) AS subtree_saved, coalesce(sum(tail_leaves), 0) AS n_leaves")
    parents = nodes.where("n_children > 0").select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(sums.select("key", "subtree_saved", "n_leaves"), "key").join(hash_ends(blocks), "key", "left")
            .join(parents, "parent", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                    (F.col("subtree_saved") - F.col("above")).alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
