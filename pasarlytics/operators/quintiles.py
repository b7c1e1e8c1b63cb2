"""Exact quintile scores from cut keys, without sorting all rows by every scored value.

The rows at four ranks part a ranking into its five scores. They are found by counting: first rows per value, then, among
rows that share the value at a cut, ids per block of numbers, then single numbers in one block. Each row is scored by
comparing it with the keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CUTS = (1, 2, 3, 4)
#: Rows of one block are numbered in one task; there are as many blocks as the rows need.
NUMBERS_PER_BLOCK = 1 << 12


def cut_keys(rows: DataFrame, number: str, values: dict[str, Column], group_by: tuple[str, ...] = ()) -> DataFrame:
    """The (value, number) at each cut of each ranking: columns of `group_by`, feature, cut, value, number.

    With n rows the score of a unique rank is max(1, ceil(5 (rank - 1) / (n - 1))), so score s ends at rank
    1 + floor(s (n - 1) / 5). There are four keys for each group and value, few enough to broadcast.
    """
    keys = [*group_by, "feature"]
    long = rows.select(*group_by, F.col(number).alias("number"), F.explode(F.array(*[
        F.struct(F.lit(name).alias("feature"), value.cast("double").alias("value")) for name, value in values.items()
    ])).alias("v")).select(*group_by, "number", "v.feature", "v.value")
    one = Window.partitionBy(*keys)
    per_value = long.groupBy(*keys, "value").agg(F.count("*").alias("rows"))
    before = F.sum("rows").over(one.orderBy("value")) - F.col("rows")
    place = 1 + F.floor(F.col("cut") * (F.col("all") - 1) / 5) - F.col("before")
    cuts = (per_value.withColumn("before", before).withColumn("all", F.sum("rows").over(one))
            .withColumn("cut", F.explode(F.array(*map(F.lit, CUTS)))).withColumn("place", place).where("place between 1 and rows").select(*keys, "value", "cut", "place"))
    tied = (long.join(F.broadcast(cuts), [*keys, "value"])
            .withColumn("block", F.floor(F.col("number") / NUMBERS_PER_BLOCK)))
    per_block = tied.groupBy(*keys, "cut", "block").agg(F.count("*").alias("rows"), F.first("place").alias("place"))
    before = F.sum("rows").over(Window.partitionBy(*keys, "cut").orderBy("block")) - F.col("rows")
    blocks = (per_block.withColumn("place", F.col("place") - before).where("place between 1 and rows")
              .select(*keys, "cut", "block", "place"))
    last = Window.partitionBy(*keys, "cut").orderBy("number")
    return (tied.drop("place").join(F.broadcast(blocks), [*keys, "cut", "block"])
            .withColumn("at", F.row_number().over(last)).where("at = place").select(*keys, "cut", "value", "number"))


def _key(value: Column, number: Column) -> Column:
    return F.struct(value.cast("double").alias("value"), number.cast("long").alias("number"))


def score_by_cuts(rows: DataFrame, number: str, values: dict[str, Column], group_by: tuple[str, ...] = ()) -> DataFrame:
    """Add a score from 1 to 5 for each of `values`, by its quintile among all rows or among those of a group.

    `number` ranks the rows by their id and settles ties; it must not differ between reads. Values must not be null.
    """
    keys = cut_keys(rows, number, values, group_by)
    names = {(name, c): f"_cut_{name}_{c}" for name in values for c in CUTS}
    at_cut = lambda name, c: F.when((F.col("feature") == name) & (F.col("cut") == c), F.struct("value", "number"))
    wide = keys.groupBy(*group_by).agg(*[F.max(at_cut(*key)).alias(column) for key, column in names.items()])
    if group_by:
        rows = rows.join(F.broadcast(wide), [*group_by])
        cut = {key: F.col(column) for key, column in names.items()}
    else:
        found = wide.first()
        cut = {key: _key(*map(F.lit, found[column] or (None, None))) for key, column in names.items()}
    own = {name: _key(value, F.col(number)) for name, value in values.items()}
    score = lambda name: sum(((own[name] > cut[name, c]).cast("int") for c in CUTS), F.lit(1))
    return rows.select("*", *[score(name).cast("int").alias(name) for name in values]).drop(*names.values())
