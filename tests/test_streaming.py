"""Streaming ingest survives a stop and restart and does not depend on batch boundaries."""

import datetime as dt
import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from pasarlytics.plans import streams
from pasarlytics.plans.ingest import WHATSAPP_RAW_SCHEMA
from pasarlytics.sources.order_table import current_table
from pasarlytics.sources.tables import ORDER_SCHEMA, read_current, write_version
from pasarlytics.streaming import orders as streaming
from pasarlytics.streaming import uploads


def _write_rows(folder, name, rows):
    cols = [f.name for f in WHATSAPP_RAW_SCHEMA.fields]
    df = pd.DataFrame(rows, columns=cols)
    pq.write_table(pa.Table.from_pandas(df, preserve_index=False), os.path.join(folder, name))


def test_append_orders_restart(spark, tmp_dir):
    src = os.path.join(tmp_dir, "src")
    os.makedirs(src)
    table = os.path.join(tmp_dir, "orders")
    ckpt = os.path.join(tmp_dir, "ckpt")
    stored = spark.createDataFrame([("WA1", dt.datetime(2024, 7, 1), "x", "WA_1", 1000, "WhatsApp")],
                                   "order_id string, order_ts timestamp_ntz, username string, user_id string, "
                                   "amount int, channel string").select(
        *[F.col(f.name).cast(f.dataType) for f in ORDER_SCHEMA.fields])
    # made-up WhatsApp order sheets
    _write_rows(src, "a.parquet", [("a", 1, "WA1", "WA_1", "2024-07-01 10:00:00", "x", "150.000"),
                                   ("a", 2, "WA2", "WA_2", "2024-07-02 10:00:00", "y", "20.000"),
                                   ("a", 3, "WA2", "WA_2", "2024-07-02 10:00:00", "y", "25.000")])
    schema = WHATSAPP_RAW_SCHEMA
    stream = lambda: spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src)
    streaming.append_new_orders(spark, stream(), table, ckpt)
    _write_rows(src, "b.parquet", [("b", 1, "WA3", "WA_3", "03/07/2024", "z", "Rp 30.000"),
                                   ("b", 2, "WA2", "WA_2", "2024-07-02 10:00:00", "y", "99.000")])
    streaming.append_new_orders(spark, stream(), table, ckpt)
    streaming.append_new_orders(spark, stream(), table, ckpt)
    got = sorted((r["order_id"], int(r["amount"])) for r in streaming.order_table(spark, stored, table).collect())
    assert got == [("WA1", 1000), ("WA2", 20000), ("WA3", 30000)]


def test_running_month_revenue_accepts_late_rows(spark, tmp_dir):
    src = os.path.join(tmp_dir, "src")
    os.makedirs(src)
    table, ckpt = os.path.join(tmp_dir, "rev"), os.path.join(tmp_dir, "ckpt")

    def put(name, rows):
        import decimal
        rows = [(o, t, u, i, decimal.Decimal(a), c) for o, t, u, i, a, c in rows]
        df = spark.createDataFrame(rows, "order_id string, order_ts timestamp_ntz, username string, user_id string, "
                                         "amount decimal(18,2), channel string")
        pq.write_table(pa.Table.from_pandas(df.toPandas(), preserve_index=False), os.path.join(src, name),
                       coerce_timestamps="us")

    put("1.parquet", [("A", dt.datetime(2024, 9, 1), "x", "U", 100, "Shopee")])
    stream = lambda: spark.readStream.schema(ORDER_SCHEMA).option("maxFilesPerTrigger", 1).parquet(src)
    streaming.running_month_revenue(spark, stream(), table, ckpt)
    # a late row for an old month arrives after a stop
    put("2.parquet", [("B", dt.datetime(2024, 1, 5), "x", "U", 7, "Shopee"),
                      ("C", dt.datetime(2024, 9, 2), "x", "U", 5, "Shopee")])
    streaming.running_month_revenue(spark, stream(), table, ckpt)
    got = {(r["month"], r["channel"]): int(r["revenue"])
           for r in read_current(spark, table, streaming.REVENUE_SCHEMA).collect()}
    assert got == {("2024-09", "Shopee"): 105, ("2024-01", "Shopee"): 7}


def test_each_part_of_the_revenue_state_has_its_own_task(spark, tmp_dir, monkeypatch):
    tasks = []

    def write(df, table_dir):
        path = write_version(df, table_dir)
        tracker = spark.sparkContext.statusTracker()
        for job in tracker.getJobIdsForGroup(spark.sparkContext.getLocalProperty("spark.jobGroup.id")):
            tasks.extend(s.numTasks for s in map(tracker.getStageInfo, tracker.getJobInfo(job).stageIds) if s)
        return path

    monkeypatch.setattr(streaming, "write_version", write)
    spark.createDataFrame([("A", dt.datetime(2024, 9, 1), "x", "U", None, "Shopee")], ORDER_SCHEMA).coalesce(1).write.parquet(f"{tmp_dir}/src")
    streaming.running_month_revenue(spark, spark.readStream.schema(ORDER_SCHEMA).parquet(f"{tmp_dir}/src"), f"{tmp_dir}/rev", f"{tmp_dir}/ckpt")
    assert max(tasks) == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_uploaded_files_in_any_order_and_batches(spark, tmp_dir):
    """The files are made up; an earlier upload that arrives last replaces the row of a later one."""
    shopee = lambda *rows: "\n".join(["No. Pesanan,Waktu Pesanan Dibuat,Username (Pembeli),Jumlah,Harga Awal,User ID", *rows]).encode()
    files = [
        (1, "shopee", "july.csv", dt.datetime(2024, 8, 1), shopee("A,2024-07-01 10:00,ani,1,5000,", "S,2024-07-01 10:00,ani,1,5000,")),
        (2, "shopee", "again.csv", dt.datetime(2024, 8, 2), shopee("A,2024-07-01 10:00,ani,1,7000,", "B,2024-07-02 10:00,budi,2,1000,U7")),
        (3, "tiktok", "t.csv", dt.datetime(2024, 8, 1), b"Order ID,Created Time,Buyer Username,Quantity,SKU Unit Original Price,Province\n"
                                                        b"9,04/08/2024 12:00:00,cici,1,300,Bali\nB,04/08/2024 12:00:00,cici,1,300,Bali\n"),
        (4, "shopee", "~$july.csv", dt.datetime(2024, 8, 1), b"x"), (5, "shopee", "broken.xlsx", dt.datetime(2024, 8, 1), b"PK"),
        (6, "shopee", "part.csv", dt.datetime(2024, 8, 1), b"Jumlah\n1\n")]
    stored = spark.createDataFrame([("S", None, None, None, None, None)], ORDER_SCHEMA)
    results = []
    for n, batches in enumerate([[files], [files[1:2], files[2:], files[:1]]]):
        folder = f"{tmp_dir}/{n}"
        stored.write.parquet(f"{folder}/merged_orders.parquet")
        for batch in batches:
            spark.createDataFrame(batch, uploads.FILE_SCHEMA).write.mode("append").parquet(f"{folder}/export_files.parquet")
            got = streams.import_uploaded_files(spark, folder, f"{folder}/orders")
        again = streams.import_uploaded_files(spark, folder, f"{folder}/orders")
        assert sorted(map(str, got.collect())) == sorted(map(str, again.collect()))
        results.append({(r.order_id, r.file_id, int(r.amount), r.channel) for r in again.collect()})
        log = {r.file_id: r.reason for r in spark.read.parquet(uploads.log_dir(f"{folder}/orders-files")).collect()}
        assert log == {1: None, 2: None, 3: None, 5: "no order could be read", 6: "missing column: order ID, unit price"}
        table = current_table(spark, f"{folder}/orders", f"{folder}/merged_orders.parquet").rows(spark)
        assert sorted(r.order_id for r in table.collect()) == ["9", "A", "B", "S"]
    assert results[0] == results[1] == {("A", 1, 5000, "Shopee"), ("B", 3, 300, "TikTok"), ("9", 3, 300, "TikTok")}


def test_table_streams_alike_from_one_file_and_from_a_folder(spark, sf0001, tmp_dir):
    folder = os.path.join(tmp_dir, "data")
    for name in ("merged_orders", "whatsapp_orders"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(5).write.parquet(f"{folder}/{name}.parquet")
    for job in (streams.streaming_append_orders, streams.streaming_monthly_channel_revenue):
        one = job(spark, sf0001, f"{tmp_dir}/one-{job.__name__}")
        many = job(spark, folder, f"{tmp_dir}/many-{job.__name__}")
        assert one.count() and sorted(map(str, one.collect())) == sorted(map(str, many.collect()))
