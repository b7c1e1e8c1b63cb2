"""Decoding uploaded export files (CSV or XLSX bytes) into text rows on the executors.

Each uploaded file is one row of a ``(file_id, folder, file_name, content)`` table; the
files are spread over tasks and each task decodes its files with the Python standard
library (``csv``, ``zipfile`` and an XML parser), so no spreadsheet library is needed.
A task emits one 'file' record per file (what its header holds) and one 'row' record
per data line, under canonical column names.
"""

from __future__ import annotations

import codecs
import csv
import io
import re
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Canonical columns and the export header names that feed them, first present wins.
COLUMN_ALIASES = {
    "order_id": ["No. Pesanan", "Order ID", "No Pesanan", "Nomor Pesanan"],
    "order_time": ["Waktu Pesanan Dibuat", "Order Creation Time", "Waktu Transaksi", "Created Time"],
    "username": ["Username (Pembeli)", "Pembeli", "Nama Pembeli", "Buyer Username", "Username"],
    "quantity": ["Jumlah", "Jumlah Produk di Pesan", "Jumlah Produk Di Pesan", "Jumlah Produk Dipesan", "Qty",
                 "Quantity"],
    "unit_price": ["Harga Awal", "Harga Awal Produk", "SKU Unit Original Price"],
}
# Columns with one name only. The paid total is that of the whole order, repeated on each line.
EXTRA_COLUMNS = {"paid_total": "Total Pembayaran", "user_id": "User ID", "province": "Province", "city": "Regency and City"}
# Cancel or return marker columns; a line's marker is the first non-empty of these.
CANCEL_COLUMNS = ["Status Pembatalan/ Pengembalian", "Status Pembatalan/Pengembalian", "Alasan Pembatalan",
                  "Alasan Pengembalian", "Cancelation/Return Type"]
CANONICAL = ["order_id", "order_time", "username", "quantity", "unit_price", "cancel_marker"]
FOLDER_CHANNEL = {"shopee": "Shopee", "tiktok": "TikTok"}
LOCK_PREFIX = "~$"
PIECE = 1 << 20
ROWS_PER_FRAME = 5000

DECODED_SCHEMA = ("kind string, file_id long, channel string, source_row long, order_id string, order_time string, "
                  "username string, quantity string, unit_price string, cancel_marker string, paid_total string, "
                  "user_id string, province string, city string, "
                  "readable boolean, has_order_id boolean, has_quantity boolean, has_unit_price boolean, "
                  "has_paid_total boolean")

_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"


def text_encoding(data: bytes) -> str:
    """UTF-8 (a byte-order mark dropped), else Latin-1, which accepts any bytes; read in pieces."""
    decoder = codecs.getincrementaldecoder("utf-8-sig")()
    try:
        for start in range(0, len(data), PIECE):
            decoder.decode(data[start : start + PIECE])
        decoder.decode(b"", final=True)
        return "utf-8-sig"
    except UnicodeDecodeError:
        return "latin-1"


def csv_lines(data: bytes) -> Iterator[list[str | None]]:
    """Cells of each line of a CSV file; empty cells are None."""
    for row in csv.reader(io.TextIOWrapper(io.BytesIO(data), text_encoding(data), newline="")):
        yield [c if c != "" else None for c in row]


def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _elements(zf: zipfile.ZipFile, part: str, tag: str) -> Iterator[ET.Element]:
    """Elements of one kind in a part of a workbook; each is given up once the next is asked for."""
    with zf.open(part) as file:
        parents = []
        for event, element in ET.iterparse(file, events=("start", "end")):
            if event == "start":
                parents.append(element)
                continue
            parents.pop()
            if element.tag == f"{_NS}{tag}":
                yield element
                if parents:
                    parents[-1].clear()


def _first_sheet(zf: zipfile.ZipFile) -> str:
    """Path of the first worksheet inside a workbook."""
    if {"xl/workbook.xml", "xl/_rels/workbook.xml.rels"} <= set(zf.namelist()):
        first = ET.fromstring(zf.read("xl/workbook.xml")).find(f"{_NS}sheets/{_NS}sheet")
        for rel in ET.fromstring(zf.read("xl/_rels/workbook.xml.rels")) if first is not None else ():
            if rel.get("Id") == first.get(f"{_REL_NS}id"):
                target = rel.get("Target").lstrip("/")
                return target if target.startswith("xl/") else "xl/" + target
    return "xl/worksheets/sheet1.xml"


def xlsx_lines(data: bytes) -> Iterator[list[str | None]]:
    """Cell text of each row of the first worksheet, sparse cells filled with None.

    Rows are read one by one. Only the workbook's list of shared strings is held, each distinct text once.
    """
    zf = zipfile.ZipFile(io.BytesIO(data))
    shared: list[str] = []
    if "xl/sharedStrings.xml" in zf.namelist():
        shared = ["".join(t.text or "" for t in si.iter(f"{_NS}t")) for si in _elements(zf, "xl/sharedStrings.xml", "si")]
    for row in _elements(zf, _first_sheet(zf), "row"):
        cells: dict[int, str | None] = {}
        for pos, c in enumerate(row.iter(f"{_NS}c")):
            if c.get("t") == "inlineStr":
                val = "".join(t.text or "" for t in c.iter(f"{_NS}t"))
            else:
                v = c.find(f"{_NS}v")
                val = None if v is None else v.text
                if c.get("t") == "s" and val is not None:
                    val = shared[int(val)]
            cells[_col_index(c.get("r")) if c.get("r") else pos] = val if val != "" else None
        yield [cells.get(i) for i in range(max(cells, default=-1) + 1)]


def read_lines(file_name: str, data: bytes) -> Iterator[list[str | None]]:
    """Cells of each line of an export, the header first. A file that cannot be decoded raises an error on the way."""
    if data[:2] == b"PK" or file_name.lower().endswith((".xlsx", ".xlsm")):
        return xlsx_lines(data)
    return csv_lines(data)


def read_grid(file_name: str, data: bytes) -> list[list[str | None]] | None:
    """The cells of a whole small file, or None when it cannot be decoded."""
    try:
        return list(read_lines(file_name, data))
    except Exception:
        return None


def canonical_lines(file_id: int, channel: str, lines: Iterator[list[str | None]] | None) -> Iterator[dict]:
    """The file record, then each data row, of one decoded file under canonical column names."""
    header = next(lines, None) if lines is not None else None
    info = {"kind": "file", "file_id": file_id, "channel": channel, "readable": header is not None}
    first_pos: dict[str, int] = {}
    for i, h in enumerate(header or []):
        first_pos.setdefault((h or "").strip(), i)
    pick = {canon: next((first_pos[a] for a in aliases if a in first_pos), None)
            for canon, aliases in COLUMN_ALIASES.items()}
    cancel_pos = [first_pos[c] for c in CANCEL_COLUMNS if c in first_pos]
    has_paid = EXTRA_COLUMNS["paid_total"] in first_pos
    yield info | {"has_order_id": pick["order_id"] is not None, "has_quantity": pick["quantity"] is not None,
                  "has_unit_price": pick["unit_price"] is not None, "has_paid_total": has_paid}
    if pick["order_id"] is None:
        return
    pick |= {name: first_pos.get(column) for name, column in EXTRA_COLUMNS.items()}
    n = 0
    for line in lines:
        if not any(v is not None and v != "" for v in line):
            continue
        n += 1
        cell = lambda i: line[i] if i is not None and i < len(line) else None
        marker = next((cell(i) for i in cancel_pos if cell(i) not in (None, "")), None)
        yield {"kind": "row", "file_id": file_id, "channel": channel, "source_row": n,
               **{name: cell(i) for name, i in pick.items()}, "cancel_marker": marker, "has_paid_total": has_paid}


def canonical_rows(file_id: int, channel: str, grid: list[list[str | None]] | None) -> tuple[dict, list[dict]]:
    """(file record, data rows) of one decoded file under canonical column names."""
    info, *rows = canonical_lines(file_id, channel, iter(grid) if grid is not None else None)
    return info, rows


def decode_file(file_id: int, channel: str, file_name: str, data: bytes) -> Iterator[dict]:
    """Records of one file. It is read to its end first, since a file that breaks off must not yield any rows."""
    try:
        for _ in read_lines(file_name, data):
            pass
        lines = read_lines(file_name, data)
    except Exception:
        lines = None
    return canonical_lines(file_id, channel, lines)


def _decode_batches(batches):
    cols = [c.split()[0] for c in DECODED_SCHEMA.split(", ")]
    for pdf in batches:
        for rec in pdf.itertuples(index=False):
            channel = FOLDER_CHANNEL.get(str(rec.folder).lower(), str(rec.folder))
            records = decode_file(int(rec.file_id), channel, rec.file_name, bytes(rec.content))
            # frames of bounded size keep a task's memory from growing with the rows of a file
            while some := list(islice(records, ROWS_PER_FRAME)):
                yield pd.DataFrame([[r.get(c) for c in cols] for r in some], columns=cols, dtype=object)


# Files decoded per task; few per partition keeps Arrow batches of file contents small.
FILES_PER_TASK = 8


def decode_exports(files: DataFrame) -> DataFrame:
    """Decode every non-lock file into 'file' and 'row' records (see ``DECODED_SCHEMA``).

    Files are hash-partitioned by file_id into partitions of about ``FILES_PER_TASK``
    files, so decoding spreads over tasks; one file is the unit of work, since a file
    must be read whole to know its header.
    """
    usable = files.filter(~F.col("file_name").startswith(LOCK_PREFIX))
    n_files = usable.select("file_id").count()
    parts = max(1, -(-n_files // FILES_PER_TASK))
    return (usable.select("file_id", "folder", "file_name", "content")
            .repartition(parts, "file_id")
            .mapInPandas(_decode_batches, DECODED_SCHEMA))


def discover_exports(spark, dirs_by_channel: dict[str, str]) -> DataFrame:
    """Uploaded export files found in one folder per channel, as an ``export_files``-shaped table.

    Reads ``*.csv`` and ``*.xls*`` files with the ``binaryFile`` source (content stays
    on the executors), skips '~$' lock files, and tags each file with its folder's
    channel key. file_id is a stable hash of the path.
    """
    out = None
    for folder, path in dirs_by_channel.items():
        files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.{csv,xls*}")
                 .option("recursiveFileLookup", "true").load(path))
        files = files.select(
            F.xxhash64("path").alias("file_id"), F.lit(folder).alias("folder"),
            F.regexp_extract("path", r"([^/]+)$", 1).alias("file_name"),
            F.col("modificationTime").cast("timestamp_ntz").alias("uploaded_at"), "content")
        files = files.filter(~F.col("file_name").startswith(LOCK_PREFIX))
        out = files if out is None else out.unionByName(files)
    return out
