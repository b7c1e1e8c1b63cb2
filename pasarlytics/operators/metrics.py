"""Sales and retention aggregates over the order table.

All functions take rows from :func:`pasarlytics.operators.rfm.order_rows` (except where
noted) and date bounds as calendar dates, inclusive at both ends.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pasarlytics.operators.buyers import buyer_name
from pasarlytics.operators.rfm import B2B_THRESHOLD, day_after, day_start, in_dates

DEC = "decimal(28,2)"


def _safe_div(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def _zero_dec() -> Column:
    return F.lit(0).cast(DEC)


def sales_kpis(orders: DataFrame, start, end, threshold: int = B2B_THRESHOLD) -> DataFrame:
    """Rows, customers, revenue, mean order value and consumer / business split of a range.

    Business customers are judged on their in-range spend. One shuffle on user_id,
    then a global aggregate over one row per customer.
    """
    per_user = (orders.filter(in_dates(F.col("order_ts"), start, end))
                .groupBy("user_id").agg(F.count(F.lit(1)).alias("n_rows"), F.sum("spend").alias("spend")))
    g = per_user.agg(
        F.coalesce(F.sum("n_rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("customers"),
        F.coalesce(F.sum("spend"), _zero_dec()).cast(DEC).alias("revenue"),
        F.count_if(F.col("spend") >= F.lit(threshold)).alias("b2b_customers"))
    return g.select(
        "rows", "customers", "revenue",
        _safe_div(F.col("revenue"), F.col("rows")).alias("avg_order_value"),
        (F.col("customers") - F.col("b2b_customers")).alias("b2c_customers"),
        "b2b_customers",
        _safe_div(100 * (F.col("customers") - F.col("b2b_customers")), F.col("customers")).alias("b2c_share"),
        _safe_div(100 * F.col("b2b_customers"), F.col("customers")).alias("b2b_share"))


def monthly_channel_revenue(orders: DataFrame, start, end) -> DataFrame:
    """Spend per calendar month ('yyyy-MM') and channel; null channels and empty months absent."""
    return (orders.filter(in_dates(F.col("order_ts"), start, end) & F.col("channel").isNotNull())
            .groupBy(F.date_format("order_ts", "yyyy-MM").alias("month"), "channel")
            .agg(F.sum("spend").cast(DEC).alias("revenue")))


def channel_mix(orders: DataFrame, start, end, unknown_label: str = "Unknown") -> DataFrame:
    """Distinct orders, spend and share of orders per channel; a null channel is reported as unknown."""
    per = (orders.filter(in_dates(F.col("order_ts"), start, end))
           .withColumn("channel", F.coalesce(F.col("channel"), F.lit(unknown_label)))
           .groupBy("channel")
           .agg(F.count_distinct("order_id").alias("orders"), F.sum("spend").cast(DEC).alias("revenue")))
    # The share's denominator spans the aggregated rows, one per channel.
    all_orders = F.sum("orders").over(Window.partitionBy())
    return per.select("channel", "orders", "revenue",
                      _safe_div(100 * F.col("orders"), all_orders).alias("order_share"))


def repeat_rate(orders: DataFrame, start, end) -> DataFrame:
    """Share of the range's buyers with 2+ distinct orders in all history up to the range end."""
    per_user = (orders.filter(F.col("order_ts") < day_after(end))
                .groupBy("user_id")
                .agg(F.count_distinct("order_id").alias("n_orders"),
                     F.max(in_dates(F.col("order_ts"), start, end)).alias("active")))
    g = per_user.agg(F.count_if(F.col("active")).alias("buyers"),
                     F.count_if(F.col("active") & (F.col("n_orders") >= 2)).alias("repeat_buyers"))
    return g.select("buyers", "repeat_buyers",
                    _safe_div(100 * F.col("repeat_buyers"), F.col("buyers")).alias("repeat_rate"))


def monthly_repeat_rate(orders: DataFrame, start, end, threshold: int = B2B_THRESHOLD) -> DataFrame:
    """Per month of the range: buyers, new and repeat buyers, repeat split by business status.

    History runs to the end of each month, even past the range end. Each distinct order is
    counted once, in the first month it appears; cumulative orders and spend are running
    sums over a customer's months (a window partitioned by customer over at most one row
    per month, so a heavy buyer does not make a heavy window).
    """
    end_d = dt.date.fromisoformat(end) if isinstance(end, str) else end
    last_month_end = (dt.date(end_d.year + (end_d.month == 12), end_d.month % 12 + 1, 1))
    hist = (orders.filter(F.col("order_ts") < day_start(last_month_end))
            .withColumn("month", F.trunc(F.col("order_ts").cast("date"), "month")))
    first_seen = (hist.groupBy("user_id", "order_id").agg(F.min("month").alias("month"))
                  .groupBy("user_id", "month").agg(F.count(F.lit(1)).alias("new_orders")))
    monthly = (hist.groupBy("user_id", "month")
               .agg(F.sum("spend").alias("spend"),
                    F.max(in_dates(F.col("order_ts"), start, end)).alias("active")))
    w = Window.partitionBy("user_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    running = (monthly.join(first_seen, ["user_id", "month"], "left")
               .withColumn("cum_orders", F.sum(F.coalesce(F.col("new_orders"), F.lit(0))).over(w))
               .withColumn("cum_spend", F.sum("spend").over(w))
               .filter(F.col("active")))
    is_rep = F.col("cum_orders") >= 2
    per_month = running.groupBy(F.date_format("month", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count_if(is_rep).alias("repeat_buyers"),
        F.count_if(is_rep & (F.col("cum_spend") >= F.lit(threshold))).alias("repeat_b2b"))
    return per_month.select(
        "month", "buyers", (F.col("buyers") - F.col("repeat_buyers")).alias("new_buyers"),
        "repeat_buyers", (F.col("repeat_buyers") - F.col("repeat_b2b")).alias("repeat_b2c"), "repeat_b2b",
        F.bround(_safe_div(100 * F.col("repeat_buyers"), F.col("buyers")), 2).alias("repeat_rate"))


def repeat_revenue_contribution(orders: DataFrame, start, end) -> DataFrame:
    """One-time versus repeat buyers within the range, plus a total row; always three rows."""
    per_user = (orders.filter(in_dates(F.col("order_ts"), start, end))
                .groupBy("user_id").agg(F.count_distinct("order_id").alias("n"), F.sum("spend").alias("spend")))
    one, rep = F.col("n") == 1, F.col("n") >= 2
    g = per_user.agg(
        F.count_if(one).alias("c_one"), F.count_if(rep).alias("c_rep"), F.count(F.lit(1)).alias("c_all"),
        F.coalesce(F.sum(F.when(one, F.col("spend"))), _zero_dec()).cast(DEC).alias("r_one"),
        F.coalesce(F.sum(F.when(rep, F.col("spend"))), _zero_dec()).cast(DEC).alias("r_rep"),
        F.coalesce(F.sum("spend"), _zero_dec()).cast(DEC).alias("r_all"))
    rows = F.explode(F.array(*[
        F.struct(F.lit(label).alias("buyer_type"), F.col(c).alias("customers"), F.col(r).alias("revenue"))
        for label, c, r in (("one_time", "c_one", "r_one"), ("repeat", "c_rep", "r_rep"), ("total", "c_all", "r_all"))
    ])).alias("x")
    out = g.select(rows, "c_all", "r_all").select("x.*", "c_all", "r_all")
    return out.select(
        "buyer_type", "customers",
        _safe_div(100 * F.col("customers"), F.col("c_all")).alias("customer_share"),
        "revenue",
        _safe_div(F.col("revenue"), F.col("customers")).alias("revenue_per_customer"),
        _safe_div(100 * F.col("revenue"), F.col("r_all")).alias("revenue_share"))


def dataset_summary(orders: DataFrame) -> DataFrame:
    """Rows, first and last calendar date, distinct customers of rows with an order time."""
    o = orders.filter(F.col("order_ts").isNotNull())
    return o.agg(F.count(F.lit(1)).alias("rows"),
                 F.to_date(F.min("order_ts")).alias("first_date"),
                 F.to_date(F.max("order_ts")).alias("last_date"),
                 F.count_distinct("user_id").alias("customers"))


def channel_counts(orders: DataFrame) -> DataFrame:
    """Rows (not distinct orders) per non-null channel."""
    return (orders.filter(F.col("order_ts").isNotNull() & F.col("channel").isNotNull())
            .groupBy("channel").agg(F.count(F.lit(1)).alias("rows")))


def filter_orders(orders: DataFrame, channel: str | None = None, pattern: str | None = None,
                  start=None, end=None) -> DataFrame:
    """Search rows by channel, case-insensitive username regex and date range; rows unchanged."""
    cond = F.col("order_ts").isNotNull() & in_dates(F.col("order_ts"), start, end)
    if channel is not None:
        cond = cond & (F.col("channel") == F.lit(channel))
    if pattern is not None:
        cond = cond & F.col("username").rlike("(?i)" + pattern)
    return orders.filter(cond)


def explore_customers(customers: DataFrame, pattern: str | None = None, kind: str | None = None,
                      segment: str | None = None) -> DataFrame:
    """Customer rows filtered by business status ('b2b' / 'b2c'), segment and username regex."""
    cond = F.lit(True)
    if kind == "b2b":
        cond = cond & F.col("is_b2b")
    elif kind == "b2c":
        cond = cond & ~F.col("is_b2b")
    if segment is not None:
        cond = cond & (F.col("segment") == F.lit(segment))
    if pattern is not None:
        cond = cond & F.col("username").rlike("(?i)" + pattern)
    return customers.filter(cond)


def shared_customer_ids(orders: DataFrame, threshold: int = B2B_THRESHOLD) -> DataFrame:
    """Customer ids under which several buyers order, with the spend of all and of the largest one.

    Names that differ only in case or in outer white space are one buyer; rows without a name are left out. `false_b2b`
    marks ids that reach the business threshold only because several buyers are added together. Totals are taken per
    buyer first, so an id with very many orders is combined before it meets in one task.
    """
    named = orders.withColumn("buyer", buyer_name(F.col("username"))).filter(F.col("buyer").isNotNull())
    per_buyer = named.groupBy("user_id", "buyer").agg(F.sum("spend").alias("spend"))
    shared = per_buyer.groupBy("user_id").agg(
        F.count("*").alias("buyers"), F.sum("spend").cast("decimal(28,2)").alias("monetary"),
        F.max("spend").cast("decimal(28,2)").alias("top_buyer_spend")).filter(F.col("buyers") >= 2)
    per_id = named.groupBy("user_id").agg(F.count_distinct("order_id").alias("orders"))
    false_b2b = (F.col("monetary") >= F.lit(threshold)) & (F.col("top_buyer_spend") < F.lit(threshold))
    return shared.join(per_id, "user_id").select(
        "user_id", "buyers", "orders", "monetary", "top_buyer_spend", false_b2b.alias("false_b2b"))
