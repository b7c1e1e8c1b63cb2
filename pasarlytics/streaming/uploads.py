"""Taking in uploaded export files as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pasarlytics.operators.ingest import stored_keys_in
from pasarlytics.operators.uploads import log_of, orders_of
from pasarlytics.sources.exports import LOCK_PREFIX, decode_exports
from pasarlytics.sources.tables import ORDER_COLUMNS, ORDER_SCHEMA, append_rows, read_parts, write_part

FILE_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()), T.StructField("folder", T.StringType()), T.StructField("file_name", T.StringType()),
    T.StructField("uploaded_at", T.TimestampNTZType()), T.StructField("content", T.BinaryType())])
IMPORT_SCHEMA = T.StructType([T.StructField("uploaded_at", T.TimestampNTZType()), T.StructField("file_id", T.LongType()),
                              *ORDER_SCHEMA.fields])


def log_dir(orders_dir: str) -> str:
    """Where the import keeps its log of files: beside the orders."""
    return orders_dir.rstrip("/") + "-log"


def take_in_files(files: DataFrame, orders_dir: str, checkpoint: str) -> None:
    """Decode a stream of files; each batch writes the orders it finds, with the file they come from, and a log.

    The log has a row for each file, with the reason if it gave no orders. No batch looks at orders taken in before, so
    its cost follows its files. A batch that runs again after a failure writes its rows again, which changes no result.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        usable = batch.filter(~F.col("file_name").startswith(LOCK_PREFIX))
        decoded = decode_exports(usable).persist()
        orders = orders_of(decoded).join(usable.select("file_id", "uploaded_at"), "file_id").select(*IMPORT_SCHEMA.names).persist()
        log = log_of(usable, decoded, orders)
        reason = F.when(F.col("status") != "ok", F.coalesce("message", F.lit("no order could be read")))
        append_rows(log.select("file_id", "file_name", "channel", "n_orders", "status", reason.alias("reason"),
                               F.lit(batch_id).cast("long").alias("batch")), log_dir(orders_dir))
        write_part(orders, orders_dir)
        orders.unpersist()
        decoded.unpersist()

    (files.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


def imported_orders(spark: SparkSession, orders_dir: str, stored: DataFrame) -> DataFrame:
    """One row per order taken in and not in ``stored``: that of the file uploaded first, whenever it arrived."""
    parts = read_parts(spark, orders_dir, IMPORT_SCHEMA)
    if parts is None:
        return spark.createDataFrame([], IMPORT_SCHEMA).select("file_id", *ORDER_COLUMNS)
    rest = [c for c in IMPORT_SCHEMA.names if c != "order_id"]
    first = parts.groupBy("order_id").agg(F.min(F.struct(*rest)).alias("first")).select("order_id", "first.*")
    return first.join(stored_keys_in(stored, first), "order_id", "left_anti").select("file_id", *ORDER_COLUMNS)
