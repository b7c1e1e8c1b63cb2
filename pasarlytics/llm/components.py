"""Connected components of a large graph, by jobs that each touch a node's own links only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pasarlytics.session import checkpoint_dir


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: columns `node` and `root`, without the roots.

    `links` has two columns of ids. Loops, repeats and nulls change nothing. Each round ties every node's
    larger neighbours, and then its smaller ones, to its least neighbour, until only stars are left. Links
    stay in Spark, and each round is written to the shared checkpoint folder.
    """
    checkpoint_dir(links.sparkSession)
    a, b = links.columns
    pairs = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
    pairs = pairs.where("node > root").distinct().checkpoint()
    seen = None
    while True:
        state = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if state == seen or not state[0]:
            return pairs
        seen = state
        both = pairs.union(pairs.select("root", "node"))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
        pairs = both.where("root > node").join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        pairs = pairs.distinct()
        least = pairs.groupBy("node").agg(F.min("root").alias("least"))
        tied = pairs.join(least, "node").select(F.explode(F.array(
            F.struct("node", F.col("least").alias("root")), F.struct(F.col("root").alias("node"), F.col("least").alias("root")))).alias("p"))
        pairs = tied.select("p.*").where("node > root").distinct().checkpoint()
