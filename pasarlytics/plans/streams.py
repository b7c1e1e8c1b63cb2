"""Streaming jobs over a data folder, run to completion with ``availableNow`` triggers."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from pasarlytics.plans.ingest import WHATSAPP_RAW_SCHEMA
from pasarlytics.session import warehouse_dir
from pasarlytics.sources.order_table import IMPORTED, ORDERS_CONF, current_table, switch_table
from pasarlytics.sources.tables import ORDER_SCHEMA, read_current, read_table, table_path, write_part
from pasarlytics.streaming import orders as streaming
from pasarlytics.streaming import uploads

FILES_PER_BATCH = 1000


def _digest(data_dir: str) -> str:
    return hashlib.md5(data_dir.rstrip("/").encode()).hexdigest()[:12]


def progress_dir(table_dir: str) -> str:
    """Where a stream keeps its progress: beside the table it writes, so that any later session resumes."""
    return table_dir.rstrip("/") + "-progress"


def table_stream(spark: SparkSession, data_dir: str, name: str, schema) -> DataFrame:
    """A table read as a stream with a fixed schema, be it one Parquet file or a folder of them.

    A stream takes a plain path for a folder only. As a pattern, which the last letter in brackets
    makes it, the same path may be either.
    """
    path = table_path(data_dir, name)
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", FILES_PER_BATCH)
            .parquet(f"{path[:-1]}[{path[-1]}]"))


def streaming_append_orders(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Stream the WhatsApp order rows into the order table; restart-safe and append-only.

    The order table is the stored table of ``data_dir`` plus the parts the stream commits.
    """
    table_dir = table_dir or f"{warehouse_dir(spark)}/stream-orders-{_digest(data_dir)}"
    base = read_table(spark, data_dir, "merged_orders", ORDER_SCHEMA)
    rows = table_stream(spark, data_dir, "whatsapp_orders", WHATSAPP_RAW_SCHEMA)
    streaming.append_new_orders(spark, rows, table_dir, progress_dir(table_dir))
    return streaming.order_table(spark, base, table_dir)


def import_uploaded_files(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Take in the export files uploaded since the last run and add their orders to the order table.

    Returns every order that came from files and was not stored otherwise, with the file that gave it. If several files
    hold an order, the one uploaded first counts, also when it arrives last: the imported orders are one folder of the table,
    which each run replaces as a whole. Files that give no orders are logged with the reason and stop nothing.
    """
    table_dir = table_dir or spark.conf.get(ORDERS_CONF, None) or f"{warehouse_dir(spark)}/imported-orders-{_digest(data_dir)}"
    orders_dir, stored_path = table_dir.rstrip("/") + "-files", table_path(data_dir, "merged_orders")
    uploads.take_in_files(table_stream(spark, data_dir, "export_files", uploads.FILE_SCHEMA), orders_dir, progress_dir(orders_dir))
    while True:
        table = current_table(spark, table_dir, stored_path)
        path = write_part(uploads.imported_orders(spark, orders_dir, table.rows(spark, but=IMPORTED)), table_dir)
        if switch_table(spark, table_dir, table, table.folders | {IMPORTED: path}):
            return spark.read.parquet(path)


def streaming_monthly_channel_revenue(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Running spend per month and channel while the order table is read as a stream."""
    table_dir = table_dir or f"{warehouse_dir(spark)}/stream-revenue-{_digest(data_dir)}"
    orders = table_stream(spark, data_dir, "merged_orders", ORDER_SCHEMA)
    streaming.running_month_revenue(spark, orders, table_dir, progress_dir(table_dir))
    current = read_current(spark, table_dir, streaming.REVENUE_SCHEMA)
    return spark.createDataFrame([], streaming.REVENUE_SCHEMA) if current is None else current
