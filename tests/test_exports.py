"""Decoding uploaded export files: encodings, headers, workbooks and bad files.

All file contents below are made up for the tests.
"""

import datetime as dt
import glob
import io
import tracemalloc
import zipfile

from pasarlytics.plans.files import file_log, latest_per_month
from pasarlytics.sources import exports


def xlsx_bytes(rows, shared=False):
    def cell(ref, v):
        if v is None:
            return ""
        if shared:
            return f'<c r="{ref}" t="s"><v>{strings.index(v)}</v></c>'
        return f'<c r="{ref}" t="inlineStr"><is><t>{v}</t></is></c>'
    strings = sorted({v for r in rows for v in r if v is not None})
    body = "".join(
        f'<row r="{i + 1}">' + "".join(cell(f"{chr(65 + j)}{i + 1}", v) for j, v in enumerate(r)) + "</row>"
        for i, r in enumerate(rows))
    ns = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{ns}" xmlns:r="http://schemas.openxmlformats.org/'
                   'officeDocument/2006/relationships"><sheets><sheet name="s" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/'
                   '2006/relationships"><Relationship Id="rId1" Type="worksheet" Target="worksheets/data.xml"/>'
                   '</Relationships>')
        z.writestr("xl/worksheets/data.xml", f'<worksheet xmlns="{ns}"><sheetData>{body}</sheetData></worksheet>')
        if shared:
            z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{ns}">' + "".join(f"<si><t>{s}</t></si>" for s in strings)
                       + "</sst>")
    return buf.getvalue()


def test_csv_encodings_and_headers():
    bom = "﻿ No. Pesanan ,Jumlah,Harga Awal,Jumlah,Username (Pembeli)\r\n240101AAA,2,Rp 15.000,9,josé\r\n,,,,\r\n"
    grid = exports.read_grid("a.csv", bom.encode("utf-8"))
    info, rows = exports.canonical_rows(1, "Shopee", grid)
    assert info["has_order_id"] and info["has_quantity"] and info["has_unit_price"]
    assert rows == [{"kind": "row", "file_id": 1, "channel": "Shopee", "source_row": 1, "order_id": "240101AAA",
                     "order_time": None, "username": "josé", "quantity": "2", "unit_price": "Rp 15.000",
                     "cancel_marker": None, "paid_total": None, "user_id": None, "province": None, "city": None,
                     "has_paid_total": False}]
    latin = "Order ID,Buyer Username,Quantity\n1,jos\xe9,1\n".encode("latin-1")
    _, rows = exports.canonical_rows(2, "TikTok", exports.read_grid("b.csv", latin))
    assert rows[0]["username"] == "jos\xe9"


def test_xlsx_inline_and_shared_strings_reordered_columns():
    for shared in (False, True):
        data = xlsx_bytes([["Username (Pembeli)", "Harga Awal", "Jumlah", "No. Pesanan"],
                           ["budi", "10.000", "1", "240101BBB"], [None, None, None, None],
                           ["ani", "5.000", "3", "240101CCC"]], shared=shared)
        _, rows = exports.canonical_rows(3, "Shopee", exports.read_grid("c.xlsx", data))
        assert [(r["source_row"], r["order_id"], r["username"], r["quantity"]) for r in rows] == [
            (1, "240101BBB", "budi", "1"), (2, "240101CCC", "ani", "3")]


def test_large_workbooks_are_read_row_by_row():
    data = xlsx_bytes([["No. Pesanan", "Jumlah"]] + [[f"A{i}", "1"] for i in range(40_000)])
    tracemalloc.start()
    records = exports.decode_file(1, "Shopee", "big.xlsx", data)
    assert sum(r["kind"] == "row" for r in records) == 40_000
    assert tracemalloc.get_traced_memory()[1] < 3_000_000
    tracemalloc.stop()


def test_a_file_that_breaks_off_yields_no_rows():
    whole = xlsx_bytes([["No. Pesanan"], ["A1"], ["A2"]])
    out = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(whole)) as old, zipfile.ZipFile(out, "w") as new:
        for name in old.namelist():
            new.writestr(name, old.read(name)[:-40] if name.endswith("data.xml") else old.read(name))
    assert [r["readable"] for r in exports.decode_file(1, "Shopee", "cut.xlsx", out.getvalue())] == [False]


def test_bad_files(spark):
    files = spark.createDataFrame([
        (1, "shopee", "~$lock.xlsx", dt.datetime(2024, 7, 1), b"\x00\x01"),
        (2, "tiktok", "empty.csv", dt.datetime(2024, 7, 2), b""),
        (3, "shopee", "broken.xlsx", dt.datetime(2024, 7, 3), b"PK\x03\x04 not really a zip"),
        (4, "shopee", "noid.csv", dt.datetime(2024, 7, 4), b"Jumlah,Harga Awal\n1,2\n"),
        (5, "shopee", "ok.csv", dt.datetime(2024, 7, 5),
         b"No. Pesanan,Waktu Pesanan Dibuat,Username (Pembeli),Jumlah,Harga Awal\nA,2024-07-05 10:00,x,1,Rp 5.000\n"),
    ], "file_id long, folder string, file_name string, uploaded_at timestamp_ntz, content binary")
    log = {r["file_id"]: (r["status"], r["n_orders"], r["message"]) for r in file_log(files).collect()}
    assert set(log) == {2, 3, 4, 5}
    assert log[2][0] == "empty" and log[3][0] == "empty"
    assert log[4][0] == "error" and "order ID" in log[4][2]
    assert log[5] == ("ok", 1, None)
    archive = {(r["channel"], r["month"]): r["file_id"] for r in latest_per_month(files).collect()}
    assert archive == {("Shopee", 7): 5, ("TikTok", 7): 2}


def test_discover_exports_from_folders(spark, tmp_dir):
    import os
    shop, tik = os.path.join(tmp_dir, "shopee"), os.path.join(tmp_dir, "tiktok")
    os.makedirs(shop)
    os.makedirs(tik)
    with open(os.path.join(shop, "Order.all.202407.csv"), "wb") as fh:
        fh.write(b"No. Pesanan,Jumlah,Harga Awal\nA1,1,5000\n")
    with open(os.path.join(shop, "~$Order.all.202407.xlsx"), "wb") as fh:
        fh.write(b"\x00lock")
    with open(os.path.join(shop, "notes.txt"), "wb") as fh:
        fh.write(b"not an export")
    with open(os.path.join(tik, "orders.xlsx"), "wb") as fh:
        fh.write(xlsx_bytes([["Order ID", "Quantity"], ["99", "1"]]))
    found = exports.discover_exports(spark, {"shopee": shop, "tiktok": tik})
    names = sorted((r["folder"], r["file_name"]) for r in found.collect())
    assert names == [("shopee", "Order.all.202407.csv"), ("tiktok", "orders.xlsx")]
    rows = exports.decode_exports(found).filter("kind = 'row'").collect()
    assert sorted((r["channel"], r["order_id"]) for r in rows) == [("Shopee", "A1"), ("TikTok", "99")]


def test_archive_keeps_latest_upload_per_month_across_runs(spark, tmp_dir):
    from pasarlytics.plans import files as jobs
    table = f"{tmp_dir}/archive"
    first = spark.createDataFrame([
        (1, "shopee", "a.csv", dt.datetime(2024, 7, 1), b"one"), (2, "shopee", "b.csv", dt.datetime(2024, 8, 1), b"two"),
    ], "file_id long, folder string, file_name string, uploaded_at timestamp_ntz, content binary")
    second = spark.createDataFrame([
        (3, "shopee", "c.csv", dt.datetime(2024, 7, 20), b"three"),
        (4, "shopee", "~$c.csv", dt.datetime(2024, 7, 30), b"lock"),
    ], "file_id long, folder string, file_name string, uploaded_at timestamp_ntz, content binary")
    for batch in (first, second, second, first):
        jobs.add_to_archive(batch, table)
    assert len(glob.glob(f"{table}/*/channel=*/year=*/month=*/*.parquet")) == 3
    got = {(r["month"], r["file_id"], bytes(r["content"])) for r in jobs.read_archive(spark, table).collect()}
    assert got == {(7, 3, b"three"), (8, 2, b"two")}


def test_file_log_drops_unpaid_lines_only_when_the_file_has_paid_totals(spark):
    with_total = (b"No. Pesanan,Waktu Pesanan Dibuat,Username (Pembeli),Jumlah,Harga Awal,Total Pembayaran\n"
                  b"A,2024-07-05 10:00,x,1,5000,0\nB,2024-07-05 11:00,y,1,5000,Rp 5.000\n")
    without = (b"No. Pesanan,Waktu Pesanan Dibuat,Username (Pembeli),Jumlah,Harga Awal\n"
               b"A,2024-07-05 10:00,x,1,5000\nB,2024-07-05 11:00,y,1,5000\n")
    files = spark.createDataFrame([(1, "shopee", "t.csv", dt.datetime(2024, 7, 5), with_total),
                                   (2, "shopee", "n.csv", dt.datetime(2024, 7, 5), without)],
                                  "file_id long, folder string, file_name string, uploaded_at timestamp_ntz, content binary")
    log = {r["file_id"]: r["n_orders"] for r in file_log(files).collect()}
    assert log == {1: 1, 2: 2}
