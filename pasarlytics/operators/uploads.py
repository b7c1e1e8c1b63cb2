"""Orders from uploaded export files, and what became of each file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pasarlytics.operators import ingest
from pasarlytics.sources import exports


def as_shopee_lines(rows: DataFrame) -> DataFrame:
    """Decoded rows in the shape of raw Shopee lines; each file is a source file of its own."""
    missing = F.lit(None).cast("string")
    return rows.select(
        F.col("file_id").cast("string").alias("source_file"), "source_row",
        F.col("order_id").alias("no_pesanan"), F.col("cancel_marker").alias("status_pembatalan_pengembalian"),
        missing.alias("alasan_pembatalan"), missing.alias("alasan_pengembalian"),
        F.col("order_time").alias("waktu_pesanan_dibuat"), F.col("quantity").alias("jumlah"),
        F.col("unit_price").alias("harga_awal"), F.col("username").alias("username_pembeli"),
        "user_id", F.col("paid_total").alias("total_pembayaran"),
        F.coalesce(F.col("has_paid_total"), F.lit(False)).alias("has_paid_total"))


def as_tiktok_lines(rows: DataFrame) -> DataFrame:
    """Decoded rows in the shape of raw TikTok Shop lines; each file is a source file of its own."""
    return rows.select(
        F.col("file_id").cast("string").alias("source_file"), "source_row", "order_id",
        F.col("order_time").alias("created_time"), F.col("username").alias("buyer_username"),
        "quantity", F.col("unit_price").alias("sku_unit_original_price"),
        "province", F.col("city").alias("regency_and_city"), F.col("cancel_marker").alias("cancelation_return_type"))


def orders_of(decoded: DataFrame) -> DataFrame:
    """Normalised orders of decoded files, with the file_id of each."""
    rows = decoded.filter(F.col("kind") == "row")
    shopee = ingest.normalize_shopee(as_shopee_lines(rows.filter(F.col("channel") == "Shopee")))
    tiktok = ingest.normalize_tiktok(as_tiktok_lines(rows.filter(F.col("channel") == "TikTok")))
    return shopee.unionByName(tiktok).withColumn("file_id", F.col("source_file").cast("bigint")).drop("source_file")


def file_log(files: DataFrame) -> DataFrame:
    """Per non-lock file: channel, orders surviving normalisation, status and message."""
    decoded = exports.decode_exports(files).persist()
    return log_of(files, decoded, orders_of(decoded))


def log_of(files: DataFrame, decoded: DataFrame, orders: DataFrame) -> DataFrame:
    """:func:`file_log` of files whose records and orders are at hand."""
    counts = orders.groupBy("file_id").agg(F.count_distinct("order_id").alias("n_orders"))
    info = decoded.filter(F.col("kind") == "file")
    missing = F.concat_ws(", ", F.when(~F.col("has_order_id"), F.lit("order ID")),
                          F.when((F.col("channel") == "Shopee") & ~F.col("has_quantity"), F.lit("quantity")),
                          F.when((F.col("channel") == "Shopee") & ~F.col("has_unit_price"), F.lit("unit price")))
    is_error = F.col("readable") & (missing != "")
    names = files.select("file_id", "file_name")
    out = info.join(counts, "file_id", "left").join(names, "file_id", "left")
    n = F.coalesce(F.col("n_orders"), F.lit(0)).cast("bigint")
    return out.select(
        "file_id", "file_name", "channel",
        F.when(is_error, F.lit(0).cast("bigint")).otherwise(n).alias("n_orders"),
        F.when(is_error, F.lit("error")).when(n > 0, F.lit("ok")).otherwise(F.lit("empty")).alias("status"),
        F.when(is_error, F.substring(F.concat(F.lit("missing column: "), missing), 1, 100)).alias("message"))
