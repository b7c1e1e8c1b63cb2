"""Normalising raw channel exports into orders, merging them into the order table,
rebuilding the table from exports, and the bookkeeping around it.

Raw lines arrive as text with ``source_file`` and ``source_row``. A file uploaded twice
under the same name repeats its ``(source_file, source_row)`` lines. Shopee orders take such
copies as one line.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pasarlytics.functions.ids import numbered_id, short_customer_id
from pasarlytics.functions.parsing import (SHOPEE_TIME_FORMATS, TIKTOK_TIME_FORMATS, WHATSAPP_TIME_FORMATS,
                                           parse_decimal, parse_int, parse_money, parse_time, strip_ws)
from pasarlytics.operators.ranking import unique_rank
from pasarlytics.sources.tables import ORDER_COLUMNS

AMOUNT = "decimal(18,2)"
NORMALIZED_COLUMNS = ["source_file", *ORDER_COLUMNS]
SHOPEE_MARKERS = ["status_pembatalan_pengembalian", "alasan_pembatalan", "alasan_pengembalian"]
TIKTOK_MARKERS = ["cancelation_return_type"]
# Stand-in for a missing part of a TikTok buyer identity (username, province, city).
MISSING_IDENTITY = "KOSONG"


def _trimmed_id(col: str) -> Column:
    s = strip_ws(F.col(col))
    return F.when(s != "", s)


def _any_not_null(cols: list[str]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNotNull()
    return cond


def shopee_line_checks(lines: DataFrame, check_paid: bool = True) -> DataFrame:
    """Shopee lines with the trimmed ``order_id`` and the ``reason`` a line is dropped (null if kept).

    ``check_paid=False`` skips the unpaid check, for exports without a paid-total column;
    lines with a boolean ``has_paid_total`` column are checked only where it is true.
    """
    reason = (F.when(F.col("order_id").isNull(), F.lit("missing_order_id"))
              .when(_any_not_null(SHOPEE_MARKERS), F.lit("cancelled")))
    if check_paid:
        unpaid = parse_money(F.col("total_pembayaran")) == 0
        if "has_paid_total" in lines.columns:
            unpaid = unpaid & F.col("has_paid_total")
        reason = reason.when(unpaid, F.lit("unpaid"))
    return lines.withColumn("order_id", _trimmed_id("no_pesanan")).withColumn("reason", reason)


def tiktok_line_checks(lines: DataFrame) -> DataFrame:
    """TikTok lines with the trimmed ``order_id`` and the drop ``reason`` (null if kept)."""
    return (lines.withColumn("order_id", _trimmed_id("order_id"))
            .withColumn("reason",
                        F.when(F.col("order_id").isNull(), F.lit("missing_order_id"))
                        .when(_any_not_null(TIKTOK_MARKERS), F.lit("cancelled"))))


def _first_by_row(value: str, formats: tuple[str, ...] = ()) -> Column:
    """The first non-null value in line order; among copies of a line a readable time first, then the smaller text."""
    unreadable = parse_time(F.col(value), formats).isNull() if formats else F.lit(False)
    key = F.struct(F.col("source_row"), unreadable.alias("_u"), F.col(value).alias("_v"))
    return F.min(F.when(F.col(value).isNotNull(), key))["_v"]


def _finish_orders(orders: DataFrame, formats: tuple[str, ...], channel: str) -> DataFrame:
    return (orders.withColumn("order_ts", parse_time(F.col("ts_raw"), formats))
            .filter(F.col("order_ts").isNotNull() & F.col("username").isNotNull() & (F.col("amount") > 0))
            .withColumn("amount", F.col("amount").cast(AMOUNT))
            .withColumn("channel", F.lit(channel))
            .select(*NORMALIZED_COLUMNS))


def normalize_shopee(lines: DataFrame, check_paid: bool = True) -> DataFrame:
    """One order per (source_file, order_id) from raw Shopee lines.

    Drops lines without an order number, cancelled or returned lines, and lines of unpaid
    orders. Amount is the sum of quantity x unit price. Time, username and customer id are
    the first non-null values in line order; without a supplied id the customer id is the
    short hash of the username. Orders without time or username, or with amount <= 0, go.
    """
    kept = shopee_line_checks(lines, check_paid).filter(F.col("reason").isNull())
    kept = kept.select(
        "source_file", "order_id", "source_row",
        (parse_int(F.col("jumlah")) * parse_money(F.col("harga_awal"))).alias("line_value"),
        F.col("waktu_pesanan_dibuat").alias("ts_raw"), F.col("username_pembeli").alias("username"),
        F.col("user_id").alias("uid"))
    # Copies of a line count once, with the largest value of any; hash partitioning by order serves both steps.
    copies = kept.repartition("source_file", "order_id").groupBy("source_file", "order_id", "source_row").agg(
        F.max("line_value").alias("line_value"), _first_by_row("ts_raw", SHOPEE_TIME_FORMATS).alias("ts_raw"),
        F.min("username").alias("username"), F.min("uid").alias("uid"))
    orders = copies.groupBy("source_file", "order_id").agg(
        F.sum("line_value").alias("amount"), _first_by_row("ts_raw").alias("ts_raw"),
        _first_by_row("username").alias("username"), _first_by_row("uid").alias("uid"))
    orders = orders.withColumn("user_id", F.coalesce(F.col("uid"), short_customer_id(F.col("username"), "Shope")))
    return _finish_orders(orders, SHOPEE_TIME_FORMATS, "Shopee")


def shopee_purchases(lines: DataFrame) -> DataFrame:
    """Each product that a customer bought (user_id, product), from the lines of orders that `normalize_shopee` returns.

    Products are told apart by name, without white space around it; lines without a name don't count.
    """
    name = F.regexp_replace("nama_produk", r"^\s+|\s+$", "")
    named = shopee_line_checks(lines).filter(F.col("reason").isNull() & (name != "")).select("source_file", "order_id", name.alias("product"))
    orders = normalize_shopee(lines).select("source_file", "order_id", "user_id")
    return named.join(orders, ["source_file", "order_id"]).select("user_id", "product").distinct()


def tiktok_buyer_numbers(lines: DataFrame) -> DataFrame:
    """Per file, number the distinct (username, province, city) buyers 1, 2, ... by first line.

    Missing parts read as a placeholder. The numbering is a distributed rank within each
    file, so one large file is spread over many tasks.
    """
    firsts = lines.groupBy("source_file", "b_user", "b_prov", "b_city").agg(
        F.min("source_row").alias("first_row"))
    return unique_rank(firsts, [F.col("first_row").asc()], rank_col="buyer_no", group_by=["source_file"])


def normalize_tiktok(lines: DataFrame) -> DataFrame:
    """One order per (source_file, order_id) from raw TikTok Shop lines.

    Drops lines without an order id and cancelled or returned lines. The amount sums quantity x unit
    price, plain decimals (bad values 0), over all lines, repeated ones too. The customer id is 'TikTok_nnnnn', the buyer
    number of the order's first line within its file; numbers restart in every file.
    """
    kept = tiktok_line_checks(lines).filter(F.col("reason").isNull())
    kept = kept.select(
        "source_file", "order_id", "source_row",
        (parse_decimal(F.col("quantity"), 18, 2) * parse_decimal(F.col("sku_unit_original_price"), 18, 2))
        .alias("line_value"),
        F.col("created_time").alias("ts_raw"), F.col("buyer_username").alias("username"),
        F.coalesce(F.col("buyer_username"), F.lit(MISSING_IDENTITY)).alias("b_user"),
        F.coalesce(F.col("province"), F.lit(MISSING_IDENTITY)).alias("b_prov"),
        F.coalesce(F.col("regency_and_city"), F.lit(MISSING_IDENTITY)).alias("b_city"))
    numbers = tiktok_buyer_numbers(kept)
    with_no = kept.join(numbers.select("source_file", "b_user", "b_prov", "b_city", "buyer_no"),
                        ["source_file", "b_user", "b_prov", "b_city"], "left")
    with_no = with_no.withColumn("uid", numbered_id(F.col("buyer_no"), "TikTok"))
    orders = with_no.groupBy("source_file", "order_id").agg(
        F.sum("line_value").alias("amount"), _first_by_row("ts_raw", TIKTOK_TIME_FORMATS).alias("ts_raw"),
        _first_by_row("username").alias("username"), _first_by_row("uid").alias("user_id"))
    return _finish_orders(orders, TIKTOK_TIME_FORMATS, "TikTok")


def normalize_whatsapp(rows: DataFrame, keep_row: bool = False) -> DataFrame:
    """Conform hand-kept WhatsApp order rows (one row per order, no roll-up).

    Rows without an order number are rejected; rows without a readable time or a username,
    or with amount 0, are dropped. Negative amounts (refunds) and orders typed twice stay.
    """
    r = rows.withColumn("order_id", _trimmed_id("no_pesanan")).filter(F.col("order_id").isNotNull())
    r = r.select(
        "source_file", *(["source_row"] if keep_row else []), "order_id",
        parse_time(F.col("waktu_pesanan_dibuat"), WHATSAPP_TIME_FORMATS).alias("order_ts"),
        F.col("username_pembeli").alias("username"), "user_id",
        parse_money(F.col("total_harga_produk")).cast(AMOUNT).alias("amount"),
        F.lit("WhatsApp").alias("channel"))
    return r.filter(F.col("order_ts").isNotNull() & F.col("username").isNotNull() & (F.col("amount") != 0))


def rejected_lines(shopee_lines: DataFrame, tiktok_lines: DataFrame) -> DataFrame:
    """Every raw line normalisation drops, with channel, position, trimmed order id and reason."""
    cols = ["channel", "source_file", "source_row", "order_id", "reason"]
    s = shopee_line_checks(shopee_lines).filter(F.col("reason").isNotNull()).withColumn("channel", F.lit("Shopee"))
    t = tiktok_line_checks(tiktok_lines).filter(F.col("reason").isNotNull()).withColumn("channel", F.lit("TikTok"))
    return s.select(*cols).unionByName(t.select(*cols))


def shopee_short_ids(shopee_lines: DataFrame) -> DataFrame:
    """The short hashed Shopee customer id of every distinct buyer name (null as one row)."""
    names = shopee_lines.select(F.col("username_pembeli").alias("username")).distinct()
    return names.withColumn("user_id", short_customer_id(F.col("username"), "Shope"))


# ------------------------------------------------------------------ merge

def stored_keys_in(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Distinct stored order ids that also occur in the batch; rows without an order time count too."""
    return stored.select("order_id").join(batch.select("order_id"), "order_id", "left_semi").distinct()


def merge_orders(batch: DataFrame, stored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Insert batch orders whose order_id is not stored; stored rows win and stay unchanged.

    Returns (merged table, inserted rows). ``stored`` is the whole stored table: rows without an
    order time keep their ids from being inserted again, but do not appear in the merged table.
    Batch rows repeating each other are all inserted; merging the same batch again inserts nothing.
    """
    batch = batch.select(*ORDER_COLUMNS)
    inserted = batch.join(stored_keys_in(stored, batch), "order_id", "left_anti").select(*ORDER_COLUMNS)
    return stored.filter(F.col("order_ts").isNotNull()).select(*ORDER_COLUMNS).unionByName(inserted), inserted


def merge_stats(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """One row: batch rows added, batch rows skipped as already stored, resulting total."""
    hits = stored_keys_in(stored, batch).withColumn("_hit", F.lit(True))
    flagged = (batch.select("order_id").join(hits, "order_id", "left")
               .select(F.lit(True).alias("_batch"), F.col("_hit").isNotNull().alias("_hit")))
    timed = stored.filter(F.col("order_ts").isNotNull())
    rows = flagged.unionByName(timed.select(F.lit(False).alias("_batch"), F.lit(False).alias("_hit")))
    counts = rows.agg(F.count_if(F.col("_batch") & ~F.col("_hit")).alias("added"),
                      F.count_if(F.col("_batch") & F.col("_hit")).alias("duplicates"),
                      F.count_if(~F.col("_batch")).alias("_stored"))
    return counts.select("added", "duplicates", (F.col("_stored") + F.col("added")).alias("total"))


def rebuild_orders(normalized: DataFrame, channel_order: tuple[str, ...] = ("Shopee", "TikTok")) -> DataFrame:
    """One row per order_id from normalized export orders: the row of the last file wins.

    Files are ordered by channel (``channel_order``), then by file name. One shuffle on
    order_id; each group holds only the copies of one order.
    """
    rank = F.lit(len(channel_order))
    for i, ch in reversed(list(enumerate(channel_order))):
        rank = F.when(F.col("channel") == ch, F.lit(i)).otherwise(rank)
    winner = F.max(F.struct(rank.alias("_r"), F.col("source_file").alias("_f"),
                            *[F.col(c) for c in ORDER_COLUMNS if c != "order_id"]))
    return normalized.groupBy("order_id").agg(winner.alias("w")).select(
        "order_id", *[F.col(f"w.{c}").alias(c) for c in ORDER_COLUMNS if c != "order_id"])


def reconcile_orders(stored: DataFrame, shopee_lines: DataFrame, tiktok_lines: DataFrame) -> DataFrame:
    """Exported orders whose amount in their last file differs from the stored one.

    An order's last file is the last that has a line of it, cancelled lines too; Shopee files come before TikTok files,
    each by name. 'missing' orders are not stored, 'void' ones are stored but yield no order in that file any more,
    'changed' ones have another amount; all stored rows of an order count together. Each order is reduced to its last file
    before the two sides meet.
    """
    amount = lambda col: F.col(col).cast("decimal(28,2)")
    files = []
    for place, lines, orders in ((0, shopee_line_checks(shopee_lines), normalize_shopee(shopee_lines)),
                                 (1, tiktok_line_checks(tiktok_lines), normalize_tiktok(tiktok_lines))):
        named = lines.filter(F.col("order_id").isNotNull()).withColumn("amount", F.lit(None))
        files += [rows.select("order_id", F.struct(F.lit(place).alias("place"), "source_file", amount("amount").alias("amount"))
                              .alias("file")) for rows in (named, orders)]
    # Of a file's rows the greatest is the one with the order's amount, if the file yields the order.
    exported = reduce(DataFrame.unionByName, files).groupBy("order_id").agg(F.max("file").alias("file"))
    known = (stored.filter(F.col("order_ts").isNotNull()).groupBy("order_id")
             .agg(F.sum(F.coalesce(F.col("amount"), F.lit(0))).cast("decimal(28,2)").alias("stored_amount")))
    both = exported.join(known, "order_id", "left").select(
        "order_id", "file.source_file", "stored_amount", F.col("file.amount").alias("exported_amount"))
    zero = F.lit(0).cast("decimal(28,2)")
    return both.filter(~F.col("stored_amount").eqNullSafe(F.col("exported_amount"))).select(
        "order_id", "source_file",
        F.when(F.col("stored_amount").isNull(), "missing").when(F.col("exported_amount").isNull(), "void")
        .otherwise("changed").alias("status"), "stored_amount", "exported_amount",
        (F.coalesce("exported_amount", zero) - F.coalesce("stored_amount", zero)).cast("decimal(28,2)").alias("difference"))


def cleaning_stats(before: DataFrame, after: DataFrame) -> DataFrame:
    """Before / after / removed counts of rows, null times, null usernames, zero amounts, repeated ids."""
    def measure(df: DataFrame, side: str) -> DataFrame:
        m = df.agg(F.count(F.lit(1)).alias("total_rows"),
                   F.count_if(F.col("order_ts").isNull()).alias("null_time"),
                   F.count_if(F.col("username").isNull()).alias("null_username"),
                   F.count_if(F.coalesce(F.col("amount") == 0, F.lit(True))).alias("zero_amount"),
                   (F.count(F.lit(1)) - F.count_distinct("order_id")).alias("duplicate_ids"))
        names = ["total_rows", "null_time", "null_username", "zero_amount", "duplicate_ids"]
        return m.select(F.explode(F.array(*[
            F.struct(F.lit(n).alias("metric"), F.col(n).cast("bigint").alias(side)) for n in names])).alias("x")
        ).select("x.*")
    b, a = measure(before, "before"), measure(after, "after")
    return b.join(a, "metric").withColumn("removed", F.col("before") - F.col("after"))


def fill_order_id(rows: DataFrame, order_col: str = "no_pesanan") -> DataFrame:
    """Give rows of a sheet without an order-number column ids 'UNK_<n>', n = 0, 1, ... in
    (source_file, source_row) order; sheets that have the column are returned unchanged.

    The numbering is the distributed unique rank, so no single task sees every row.
    """
    if order_col in rows.columns:
        return rows
    ranked = unique_rank(rows, [F.col("source_file").asc(), F.col("source_row").asc()], rank_col="_n")
    return ranked.withColumn(order_col, F.concat(F.lit("UNK_"), (F.col("_n") - 1).cast("string"))).drop("_n")
