"""Normalisation, merge and rebuild on small hand-built exports with odd rows.

All export lines, names and order numbers below are made up for the tests.
"""

import datetime as dt

from pyspark.sql import functions as F

from pasarlytics.operators import ingest
from pasarlytics.plans.ingest import SHOPEE_RAW_SCHEMA, TIKTOK_RAW_SCHEMA, WHATSAPP_RAW_SCHEMA
from pasarlytics.sources.tables import ORDER_SCHEMA


def shopee_line(file, row, order, qty, price, *, ts="2024-07-01 10:00", user="alice", paid="Rp 50.000",
                cancel=None, uid=None):
    values = {"source_file": file, "source_row": row, "no_pesanan": order, "jumlah": qty, "harga_awal": price,
              "waktu_pesanan_dibuat": ts, "username_pembeli": user, "total_pembayaran": paid,
              "status_pembatalan_pengembalian": cancel, "user_id": uid}
    return tuple(values.get(f.name) for f in SHOPEE_RAW_SCHEMA.fields)


def test_shopee_order_rollup(spark):
    lines = [
        shopee_line("f1", 1, " A1 ", "2", "Rp 15.000"),
        shopee_line("f1", 2, "A1", "1", "5.000", user=None),
        shopee_line("f1", 3, "A1", "1", "9.000", cancel="Batal"),
        shopee_line("f1", 4, "B2", "dua", "10.000"),            # quantity unreadable: amount 0, dropped
        shopee_line("f1", 5, None, "1", "10.000"),              # no order number: rejected
        shopee_line("f1", 6, "C3", "1", "10.000", paid="0"),    # unpaid: dropped
        shopee_line("f1", 7, "D4", "1", "10.000", ts="-"),      # unreadable time: dropped
        shopee_line("f1", 1, " A1 ", "2", "15000"),             # same file uploaded twice: same line
    ]
    df = spark.createDataFrame(lines, SHOPEE_RAW_SCHEMA)
    out = ingest.normalize_shopee(df).collect()
    assert len(out) == 1
    row = out[0]
    assert (row["order_id"], int(row["amount"]), row["username"], row["channel"]) == ("A1", 35000, "alice", "Shopee")
    assert row["user_id"].startswith("Shope_") and len(row["user_id"]) == 11
    reasons = {(r["source_row"], r["reason"]) for r in ingest.shopee_line_checks(df).filter("reason is not null").collect()}
    assert reasons == {(3, "cancelled"), (5, "missing_order_id"), (6, "unpaid")}


def test_a_copy_without_a_readable_time_loses_no_order(spark):
    lines = [shopee_line("f", 1, "A", "1", "9000", ts="-"), shopee_line("f", 1, "A", "1", "9000", ts="2024-07-01 10:00"),
             shopee_line("f", 1, "B", "1", "-", ts="N/A"), shopee_line("f", 1, "B", "2", "9000", ts="02/07/2024 09:30")]
    got = {r.order_id: (r.order_ts, int(r.amount)) for r in ingest.normalize_shopee(spark.createDataFrame(lines, SHOPEE_RAW_SCHEMA)).collect()}
    assert got == {"A": (dt.datetime(2024, 7, 1, 10), 9000), "B": (dt.datetime(2024, 7, 2, 9, 30), 18000)}


def tiktok_line(file, row, order, user, prov="Bali", city="Kota A", qty="1", price="10000", cancel=None,
                ts="04/08/2024 12:42:40"):
    values = {"source_file": file, "source_row": row, "order_id": order, "buyer_username": user, "province": prov,
              "regency_and_city": city, "quantity": qty, "sku_unit_original_price": price,
              "cancelation_return_type": cancel, "created_time": ts}
    return tuple(values.get(f.name) for f in TIKTOK_RAW_SCHEMA.fields)


def test_tiktok_buyer_numbers_restart_per_file(spark):
    lines = [
        tiktok_line("f1", 1, "\t1001", "b"), tiktok_line("f1", 2, "1002", "a"), tiktok_line("f1", 3, "1003", "b"),
        tiktok_line("f1", 4, "1004", None, prov=None, qty="2", price="45.000"),
        tiktok_line("f2", 1, "2001", "a"), tiktok_line("f1", 5, "1005", "c", cancel="Cancel"),
    ]
    df = spark.createDataFrame(lines, TIKTOK_RAW_SCHEMA)
    got = {r["order_id"]: (r["user_id"], int(r["amount"])) for r in ingest.normalize_tiktok(df).collect()}
    assert got == {"1001": ("TikTok_00001", 10000), "1002": ("TikTok_00002", 10000),
                   "1003": ("TikTok_00001", 10000), "2001": ("TikTok_00001", 10000)}


def test_tiktok_amount_sums_all_lines(spark):
    lines = [tiktok_line("f", 1, "1", "a", qty="2", price="500", ts="N/A"), tiktok_line("f", 1, "1", "a", qty="2", price="500"),
             tiktok_line("f", 2, "1", "a", qty="1", price="45.000")]
    got = ingest.normalize_tiktok(spark.createDataFrame(lines, TIKTOK_RAW_SCHEMA)).collect()
    assert [(int(r.amount), r.order_ts) for r in got] == [(2045, dt.datetime(2024, 8, 4, 12, 42, 40))]


def test_whatsapp_keeps_refunds_and_repeats(spark):
    rows = [("w", 1, "WA1", "WA_1", "2024-07-01 10:00:00", "x", "150.000"),
            ("w", 2, "WA1", "WA_1", "01/07/2024", "x", "Rp 160.000"),
            ("w", 3, "WA2-R", "WA_1", "02/07/2024 09:00:00", "x", "-50.000"),
            ("w", 4, "WA3", "WA_2", "2024-07-01 10:00:00", "y", "0"),
            ("w", 5, None, "WA_2", "2024-07-01 10:00:00", "y", "10.000")]
    df = spark.createDataFrame(rows, WHATSAPP_RAW_SCHEMA)
    got = sorted((r["order_id"], int(r["amount"])) for r in ingest.normalize_whatsapp(df).collect())
    assert got == [("WA1", 150000), ("WA1", 160000), ("WA2-R", -50000)]


def _orders(spark, rows):
    return spark.createDataFrame([(o, dt.datetime(2024, 7, 1), "u", "U1", 1000, ch) for o, ch in rows],
                                 "order_id string, order_ts timestamp_ntz, username string, user_id string, "
                                 "amount int, channel string").select(
        *[F.col(f.name).cast(f.dataType) for f in ORDER_SCHEMA.fields])


def test_merge_keeps_stored_rows_and_is_idempotent(spark):
    stored = _orders(spark, [("A", "Shopee")])
    batch = _orders(spark, [("A", "TikTok"), ("B", "WhatsApp"), ("B", "WhatsApp")])
    merged, inserted = ingest.merge_orders(batch, stored)
    assert sorted((r["order_id"], r["channel"]) for r in merged.collect()) == [
        ("A", "Shopee"), ("B", "WhatsApp"), ("B", "WhatsApp")]
    stats = ingest.merge_stats(batch, stored).first()
    assert (stats["added"], stats["duplicates"], stats["total"]) == (2, 1, 3)
    again, inserted_again = ingest.merge_orders(batch, merged)
    assert inserted_again.count() == 0 and again.count() == 3


def test_rebuild_last_file_wins(spark):
    rows = spark.createDataFrame(
        [("s2.xlsx", "A", "Shopee", 1), ("s1.xlsx", "A", "Shopee", 2), ("t1.xlsx", "A", "TikTok", 3),
         ("s1.xlsx", "B", "Shopee", 4), ("s9.xlsx", "B", "Shopee", 5)],
        "source_file string, order_id string, channel string, amount int")
    rows = rows.select("source_file", "order_id", F.lit(dt.datetime(2024, 1, 1)).cast("timestamp_ntz").alias("order_ts"),
                       F.lit("u").alias("username"), F.lit("U").alias("user_id"),
                       F.col("amount").cast("decimal(18,2)").alias("amount"), "channel")
    got = {r["order_id"]: (r["channel"], int(r["amount"])) for r in ingest.rebuild_orders(rows).collect()}
    assert got == {"A": ("TikTok", 3), "B": ("Shopee", 5)}


def test_fill_order_id_numbers_rows_in_sheet_order(spark):
    rows = spark.createDataFrame([("b.xlsx", 1, "x"), ("a.xlsx", 2, "y"), ("a.xlsx", 1, "z")],
                                 "source_file string, source_row long, username_pembeli string")
    got = {(r["source_file"], r["source_row"]): r["no_pesanan"] for r in ingest.fill_order_id(rows).collect()}
    assert got == {("a.xlsx", 1): "UNK_0", ("a.xlsx", 2): "UNK_1", ("b.xlsx", 1): "UNK_2"}
    with_ids = rows.withColumn("no_pesanan", F.lit("K1"))
    assert ingest.fill_order_id(with_ids).columns == with_ids.columns


def test_upload_job_appends_only_new_orders_and_is_rerunnable(spark, data_root, tmp_dir):
    from pasarlytics.plans import ingest as jobs
    from pasarlytics.sources.tables import committed_parts
    data_dir = f"{data_root}/sf0.001"
    table = f"{tmp_dir}/orders"
    first = jobs.ingest_upload_batch(spark, data_dir, table_dir=table)
    n_first = first.count()
    stats = jobs.merge_stats(spark, data_dir).first()
    assert n_first == stats["total"]
    assert len(committed_parts(spark, table)) == 1
    second = jobs.ingest_upload_batch(spark, data_dir, table_dir=table)
    assert second.count() == n_first
    assert len(committed_parts(spark, table)) == 1


def test_stored_ids_without_a_time_are_not_inserted_again(spark):
    schema = "order_id string, order_ts timestamp_ntz, username string, user_id string, amount decimal(18,2), channel string"
    time = dt.datetime(2024, 5, 1)
    stored = spark.createDataFrame([("A", None, "x", "1", None, "WhatsApp"), ("B", time, "y", "2", None, "WhatsApp")], schema)
    batch = spark.createDataFrame([(i, time, "x", "1", None, "WhatsApp") for i in "ABCC"], schema)
    merged, inserted = ingest.merge_orders(batch, stored)
    assert sorted(r.order_id for r in merged.collect()) == ["B", "C", "C"]
    assert [r.order_id for r in inserted.collect()] == ["C", "C"]
    assert ingest.merge_stats(batch, stored).first() == (2, 2, 3)
