"""Streaming jobs over order files arriving in a folder.

Both jobs run with a checkpoint in the shared checkpoint folder and ``availableNow``
triggers, so a stopped job resumes where it left off; their sinks are written in
``foreachBatch`` in a way that makes a replayed micro-batch harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pasarlytics.operators import ingest
from pasarlytics.sources.tables import ORDER_COLUMNS, ORDER_SCHEMA, read_current, read_parts, write_part, write_version

PART_SCHEMA = T.StructType([T.StructField("source_file", T.StringType()), T.StructField("source_row", T.LongType()),
                            *ORDER_SCHEMA.fields])
REVENUE_SCHEMA = T.StructType([
    T.StructField("month", T.StringType()), T.StructField("channel", T.StringType()),
    T.StructField("revenue", T.DecimalType(28, 2))])


def first_per_order(batch: DataFrame) -> DataFrame:
    """Within one micro-batch, the row first by (source_file, source_row) for each order_id.

    An aggregate rather than a window, so copies of one order are combined on the map
    side even when a single order id repeats very often.
    """
    rest = [c for c in batch.columns if c not in ("order_id", "source_file", "source_row")]
    first = F.min(F.struct("source_file", "source_row", *rest)).alias("f")
    return batch.groupBy("order_id").agg(first).select(
        "order_id", F.col("f.source_file").alias("source_file"), F.col("f.source_row").alias("source_row"),
        *[F.col(f"f.{c}").alias(c) for c in rest])


def order_table(spark: SparkSession, base: DataFrame | None, table_dir: str) -> DataFrame:
    """A stored base table plus, for each streamed order, its first row by (source_file, source_row).

    Parts keep where a row came from, so neither the order of files nor the split into batches
    decides which row stands for an order. Orders of the base table keep its rows. Rows without an
    order time are left out.
    """
    parts = read_parts(spark, table_dir, PART_SCHEMA)
    streamed = spark.createDataFrame([], ORDER_SCHEMA) if parts is None else first_per_order(parts).select(*ORDER_COLUMNS)
    whole = streamed
    if base is not None:
        new = streamed.join(ingest.stored_keys_in(base, streamed), "order_id", "left_anti").select(*ORDER_COLUMNS)
        whole = base.select(*ORDER_COLUMNS).unionByName(new)
    return whole.filter(F.col("order_ts").isNotNull())


def append_new_orders(spark: SparkSession, rows_stream: DataFrame, table_dir: str, checkpoint: str) -> None:
    """Append normalised WhatsApp rows as they arrive.

    Each micro-batch writes the first row of each of its orders as one part and reads no stored order. `order_table`
    settles which row counts, so a batch replayed after a failure changes nothing.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        found = first_per_order(ingest.normalize_whatsapp(batch, keep_row=True)).select(*PART_SCHEMA.names).persist()
        if not found.isEmpty():
            write_part(found, table_dir)
        found.unpersist()

    (rows_stream.writeStream.foreachBatch(write_batch)
     .option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


def running_month_revenue(spark: SparkSession, orders_stream: DataFrame, table_dir: str, checkpoint: str) -> None:
    """Maintain spend per (month, channel) as orders stream in; late orders update old months.

    No watermark is set, so no row is ever dropped for lateness; the state holds one row per
    month and channel, which grows with the calendar, not with the orders. Each micro-batch
    emits the changed totals, and the table's next version replaces exactly those keys. The changed
    totals are shuffled before they meet in one file, so each part of the state keeps a task of its own.
    """
    totals = (orders_stream
              .filter(F.col("order_ts").isNotNull() & F.col("user_id").isNotNull() & F.col("channel").isNotNull())
              .groupBy(F.date_format("order_ts", "yyyy-MM").alias("month"), "channel")
              .agg(F.sum(F.coalesce(F.col("amount"), F.lit(0).cast("decimal(18,2)"))).cast("decimal(28,2)")
                   .alias("revenue")))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        current = read_current(spark, table_dir, REVENUE_SCHEMA)
        changed = updated = batch.select("month", "channel", "revenue").repartition(1).persist()
        if current is not None:
            updated = current.join(changed.select("month", "channel"), ["month", "channel"], "left_anti") \
                .unionByName(changed)
        write_version(updated.coalesce(1), table_dir)
        changed.unpersist()

    (totals.writeStream.outputMode("update").foreachBatch(write_batch)
     .option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())
