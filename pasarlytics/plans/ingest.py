"""Ingest jobs: normalise the raw exports, merge them into the order table, rebuild it."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pasarlytics.operators import ingest, rfm
from pasarlytics.operators.buyers import segments_with_business
from pasarlytics.plans.reports import stored_orders
from pasarlytics.session import scratch_path, warehouse_dir
from pasarlytics.sources.order_table import ORDERS_CONF, OrderTable, current_table, switch_table
from pasarlytics.sources.tables import (ORDER_SCHEMA, append_rows, read_current, read_table, table_path, write_part,
                                        write_version)


def _text_schema(names: list[str]) -> T.StructType:
    fields = [T.StructField("source_file", T.StringType()), T.StructField("source_row", T.LongType())]
    return T.StructType(fields + [T.StructField(n, T.StringType()) for n in names])


# Raw export tables, read with a fixed all-text schema so a file never changes a column's type.
SHOPEE_RAW_SCHEMA = _text_schema([
    "no_pesanan", "status_pesanan", "status_pembatalan_pengembalian", "alasan_pembatalan",
    "alasan_pengembalian", "waktu_pesanan_dibuat", "nama_produk", "nama_variasi", "harga_awal",
    "harga_setelah_diskon", "jumlah", "total_diskon", "voucher_ditanggung_penjual",
    "ongkos_kirim_dibayar_oleh_pembeli", "total_pembayaran", "username_pembeli", "user_id",
    "kota_kabupaten", "provinsi"])
TIKTOK_RAW_SCHEMA = _text_schema([
    "order_id", "order_status", "created_time", "buyer_username", "variation", "quantity",
    "sku_unit_original_price", "province", "regency_and_city", "cancelation_return_type"])
WHATSAPP_RAW_SCHEMA = _text_schema([
    "no_pesanan", "user_id", "waktu_pesanan_dibuat", "username_pembeli", "total_harga_produk"])

MERGE_LOG_SCHEMA = T.StructType([
    T.StructField("run_ts", T.TimestampNTZType()), T.StructField("source", T.StringType()),
    T.StructField("rejected_null_ids", T.LongType()), T.StructField("added", T.LongType()),
    T.StructField("duplicates", T.LongType()), T.StructField("total", T.LongType())])


def shopee_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw Shopee export lines of a data folder, read with the fixed text schema."""
    return read_table(spark, data_dir, "shopee_order_lines", SHOPEE_RAW_SCHEMA)


def tiktok_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw TikTok Shop export lines of a data folder, read with the fixed text schema."""
    return read_table(spark, data_dir, "tiktok_order_lines", TIKTOK_RAW_SCHEMA)


def whatsapp_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hand-kept WhatsApp order rows of a data folder, read with the fixed text schema."""
    return read_table(spark, data_dir, "whatsapp_orders", WHATSAPP_RAW_SCHEMA)


def normalize_shopee_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """One order per (file, order number) from the raw Shopee lines."""
    return ingest.normalize_shopee(shopee_lines(spark, data_dir))


def normalize_tiktok_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """One order per (file, order id) from the raw TikTok Shop lines, with per-file buyer numbers."""
    return ingest.normalize_tiktok(tiktok_lines(spark, data_dir))


def normalize_whatsapp_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """WhatsApp order rows conformed to the order table, refunds and repeats kept."""
    return ingest.normalize_whatsapp(whatsapp_rows(spark, data_dir))


def upload_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The normalised orders of all three raw exports, without source_file."""
    parts = [normalize_shopee_orders(spark, data_dir), normalize_tiktok_orders(spark, data_dir),
             normalize_whatsapp_orders(spark, data_dir)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.drop("source_file")


def null_id_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: raw lines and rows rejected for a missing order number."""
    s = shopee_lines(spark, data_dir).select("no_pesanan")
    t = tiktok_lines(spark, data_dir).select(F.col("order_id").alias("no_pesanan"))
    w = whatsapp_rows(spark, data_dir).select("no_pesanan")
    ids = s.unionByName(t).unionByName(w)
    trimmed = F.regexp_replace(F.col("no_pesanan"), r"^\s+|\s+$", "")
    return ids.agg(F.count_if(F.col("no_pesanan").isNull() | (trimmed == "")).alias("rejected_null_ids"))


def order_table_dir(spark: SparkSession, data_dir: str) -> str:
    """Folder of the maintained order table: the one that the session names, else one for each source folder."""
    digest = hashlib.md5(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return spark.conf.get(ORDERS_CONF, None) or f"{warehouse_dir(spark)}/orders-{digest}"


def add_upload(spark: SparkSession, data_dir: str, table_dir: str) -> tuple[OrderTable, str | None]:
    """Add the orders of the three exports that are not stored yet, and log the counts.

    Returns the table and the folder of the new orders, None if there are none. Only new rows are written, so an upload
    costs the size of the batch. If another upload was faster, the batch is compared with the table again.
    """
    stored_path = table_path(data_dir, "merged_orders")
    batch = upload_batch(spark, data_dir).persist()
    while True:
        table, added = current_table(spark, table_dir, stored_path), None
        stored = table.rows(spark)
        stats = ingest.merge_stats(batch, stored).first()
        if stats["added"] == 0:
            break
        added = write_part(ingest.merge_orders(batch, stored)[1], table_dir)
        folders = table.folders | {added.rsplit("/", 1)[1]: added}
        if switch_table(spark, table_dir, table, folders):
            table = OrderTable(table.number + 1, folders)
            break
    rejected = null_id_count(spark, data_dir).first()["rejected_null_ids"]
    log = spark.createDataFrame(
        [(dt.datetime.now(), data_dir, rejected, stats["added"], stats["duplicates"], stats["total"])], MERGE_LOG_SCHEMA)
    append_rows(log, table_dir.rstrip("/") + "_merge_log")
    batch.unpersist()
    return table, added


def ingest_upload_batch(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Whole upload job: normalise the three exports, merge them into the order table, log the counts.

    Returns the updated table. A rerun, after a stop or on the same input, finds every order stored and adds nothing.
    """
    table, _ = add_upload(spark, data_dir, table_dir or order_table_dir(spark, data_dir))
    return table.rows(spark).filter(F.col("order_ts").isNotNull())


def refresh_customer_report(spark: SparkSession, data_dir: str, table_dir: str | None = None,
                            report_dir: str | None = None) -> DataFrame:
    """Take in the new exports and publish the customer report from the updated order table.

    One row per customer: username, recency, frequency, monetary, business flag, segment ('B2B' for business accounts)
    and how many of its orders this run added. Unless `table_dir` or the session names a maintained table, the run starts
    from the stored table of `data_dir` and keeps the updated one in a folder of its own.
    """
    table_dir = table_dir or spark.conf.get(ORDERS_CONF, None) or scratch_path(spark, "orders")
    table, added = add_upload(spark, data_dir, table_dir)
    customers = rfm.build_rfm(rfm.order_rows(table.rows(spark))).persist()
    new = (spark.read.schema(ORDER_SCHEMA).parquet(added) if added else table.rows(spark).limit(0))
    uploaded = new.groupBy("user_id").agg(F.count_distinct("order_id").alias("uploaded_orders"))
    report = segments_with_business(customers).join(uploaded, "user_id", "left").select(
        "user_id", "username", "recency", "frequency", F.col("monetary").cast("decimal(28,2)").alias("monetary"), "is_b2b",
        "segment", F.coalesce("uploaded_orders", F.lit(0)).cast("bigint").alias("uploaded_orders"))
    path = write_version(report, report_dir or table_dir.rstrip("/") + "-customer-report")
    customers.unpersist()
    return spark.read.parquet(path)


def merge_new_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the normalised batch into the stored order table and write the result."""
    return ingest_upload_batch(spark, data_dir)


def merge_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows added, rows skipped as already stored, and the resulting total, for the batch."""
    stored = read_table(spark, data_dir, "merged_orders", ORDER_SCHEMA)
    return ingest.merge_stats(upload_batch(spark, data_dir).persist(), stored)


def export_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised orders of every Shopee and TikTok export, with their source file."""
    return normalize_shopee_orders(spark, data_dir).unionByName(normalize_tiktok_orders(spark, data_dir))


def rebuild_orders_from_exports(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Rebuild the order table from every export, the last file winning per order id, and write it."""
    rebuilt = ingest.rebuild_orders(export_orders(spark, data_dir))
    table_dir = table_dir or order_table_dir(spark, data_dir) + "-rebuilt"
    write_version(rebuilt, table_dir)
    return read_current(spark, table_dir, ORDER_SCHEMA)


def reconcile_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Marketplace orders on which the order table and the latest exports disagree, with both amounts."""
    return ingest.reconcile_orders(stored_orders(spark, data_dir), shopee_lines(spark, data_dir), tiktok_lines(spark, data_dir))


def cleaning_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Before / after counts of a rebuild from the Shopee and TikTok exports."""
    exported = export_orders(spark, data_dir).persist()
    return ingest.cleaning_stats(exported, ingest.rebuild_orders(exported))


def reject_bad_order_lines(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Quarantine the raw lines normalisation drops, with the reason, and write them."""
    rejected = ingest.rejected_lines(shopee_lines(spark, data_dir), tiktok_lines(spark, data_dir))
    table_dir = table_dir or order_table_dir(spark, data_dir) + "-quarantine"
    path = write_version(rejected, table_dir)
    return spark.read.parquet(path)


def shopee_short_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The short hashed Shopee customer id of every distinct buyer name in the exports."""
    return ingest.shopee_short_ids(shopee_lines(spark, data_dir))
