"""Sales, retention, customer and business-account reports over the stored order table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pasarlytics.operators import b2b, buyers, metrics, rfm
from pasarlytics.operators.rfm import B2B_THRESHOLD
from pasarlytics.functions.segments import segment_label
from pasarlytics.plans.params import REPORT_END, REPORT_START
from pasarlytics.session import warehouse_dir
from pasarlytics.sources.order_table import ORDERS_CONF, current_table
from pasarlytics.sources.tables import load_orders as _load, read_table, table_path, write_version

ORDERS_TABLE = "merged_orders"


def stored_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the order table that have an order time.

    Where the session names a maintained table, that is read, so every report follows the uploads.
    """
    path, maintained = table_path(data_dir, ORDERS_TABLE), spark.conf.get(ORDERS_CONF, None)
    if maintained:
        return current_table(spark, maintained, path).rows(spark).filter(F.col("order_ts").isNotNull())
    return _load(spark, path)


def customer_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored orders with a time and a customer id, with ``spend`` (null amount as 0)."""
    return rfm.order_rows(stored_orders(spark, data_dir))


# ------------------------------------------------------------------ order table

def load_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the stored order table that have an order time, unchanged (repeats and nulls kept)."""
    return stored_orders(spark, data_dir)


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and time span of the stored order table: rows, first and last date, customers."""
    return metrics.dataset_summary(stored_orders(spark, data_dir))


def channel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows (not distinct orders) per channel of the stored order table."""
    return metrics.channel_counts(stored_orders(spark, data_dir))


def filter_orders(spark: SparkSession, data_dir: str, channel: str = "Shopee", pattern: str = "manis",
                  start: str = REPORT_START, end: str = REPORT_END) -> DataFrame:
    """Stored orders of one channel whose username matches a case-insensitive pattern, in a date range."""
    return metrics.filter_orders(stored_orders(spark, data_dir), channel, pattern, start, end)


# ------------------------------------------------------------------ sales

def sales_kpis(spark: SparkSession, data_dir: str, start: str = REPORT_START, end: str = REPORT_END,
               threshold: int = B2B_THRESHOLD) -> DataFrame:
    """Headline figures of a date range: rows, customers, revenue, mean order value, consumer / business split."""
    return metrics.sales_kpis(customer_orders(spark, data_dir), start, end, threshold)


def monthly_channel_revenue(spark: SparkSession, data_dir: str, start: str = REPORT_START,
                            end: str = REPORT_END) -> DataFrame:
    """Spend per calendar month and channel over a date range."""
    return metrics.monthly_channel_revenue(customer_orders(spark, data_dir), start, end)


def channel_mix(spark: SparkSession, data_dir: str, start: str = REPORT_START, end: str = REPORT_END) -> DataFrame:
    """Distinct orders, spend and share of orders per channel over a date range."""
    return metrics.channel_mix(customer_orders(spark, data_dir), start, end)


def repeat_rate(spark: SparkSession, data_dir: str, start: str = REPORT_START, end: str = REPORT_END) -> DataFrame:
    """Share of a range's buyers with two or more orders in all history up to the range end."""
    return metrics.repeat_rate(customer_orders(spark, data_dir), start, end)


def monthly_repeat_rate(spark: SparkSession, data_dir: str, start: str = REPORT_START, end: str = REPORT_END,
                        threshold: int = B2B_THRESHOLD) -> DataFrame:
    """Per month of a range: buyers, new and repeat buyers (consumer / business) and repeat rate."""
    return metrics.monthly_repeat_rate(customer_orders(spark, data_dir), start, end, threshold)


def repeat_revenue_contribution(spark: SparkSession, data_dir: str, start: str = REPORT_START,
                                end: str = REPORT_END) -> DataFrame:
    """Customers and revenue of one-time versus repeat buyers within a range, with a total."""
    return metrics.repeat_revenue_contribution(customer_orders(spark, data_dir), start, end)


# ------------------------------------------------------------------ customers

def build_rfm(spark: SparkSession, data_dir: str, threshold: int = B2B_THRESHOLD) -> DataFrame:
    """Per customer over all history: recency, frequency, monetary, latest-order details, business flag."""
    return rfm.build_rfm(customer_orders(spark, data_dir), threshold=threshold)


def explore_customers(spark: SparkSession, data_dir: str, pattern: str | None = "jaya", kind: str | None = None,
                      segment: str | None = None, threshold: int = B2B_THRESHOLD) -> DataFrame:
    """Customer RFM rows by a case-insensitive username pattern, kind ('b2b' or 'b2c') and consumer segment."""
    customers = build_rfm(spark, data_dir, threshold)
    if segment is not None:
        customers = customers.join(quintile_scores(spark, data_dir, threshold).select("user_id", "segment"), "user_id")
    found = metrics.explore_customers(customers, pattern, kind, segment)
    return found.select("user_id", "username", "recency", "frequency", "monetary", "is_b2b")


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers of each first month still buy in every later month, and what they have spent."""
    return buyers.retention_cohorts(customer_orders(spark, data_dir))


def named_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored orders with a time and the `buyer` behind their username, null if there is none."""
    return stored_orders(spark, data_dir).withColumn("buyer", buyers.buyer_name(F.col("username")))


def unify_customers(spark: SparkSession, data_dir: str, table_dir: str | None = None,
                    threshold: int = B2B_THRESHOLD) -> DataFrame:
    """One record per buyer across channels and ids, written as a table beside two others.

    `links` tells which buyer each stored user_id and username belongs to; `unnamed` holds the rows without a username,
    whose number is in `unnamed_count`.
    """
    table_dir = table_dir or f"{warehouse_dir(spark)}/unified-customers"
    orders = named_orders(spark, data_dir)
    write_version(orders.filter(F.col("buyer").isNotNull()).select("user_id", "username", "buyer").distinct(), f"{table_dir}/links")
    unnamed = spark.read.parquet(write_version(orders.filter(F.col("buyer").isNull()).drop("buyer"), f"{table_dir}/unnamed"))
    write_version(unnamed.agg(F.count("*").alias("rows")), f"{table_dir}/unnamed_count")
    return spark.read.parquet(write_version(buyers.unify_customers(orders, threshold), f"{table_dir}/customers"))


def trace_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each feedback or suggestion the order it follows and the segment of the customer who gave it."""
    customers = buyers.segments_with_business(build_rfm(spark, data_dir).persist())
    return buyers.trace_feedback(read_table(spark, data_dir, "feedback"), named_orders(spark, data_dir), customers)


def shared_customer_ids(spark: SparkSession, data_dir: str, threshold: int = B2B_THRESHOLD) -> DataFrame:
    """Customer ids that stand for several buyers, and which of them only look like business accounts."""
    return metrics.shared_customer_ids(customer_orders(spark, data_dir), threshold)


def quintile_scores(spark: SparkSession, data_dir: str, threshold: int = B2B_THRESHOLD) -> DataFrame:
    """Per consumer: r / f / m scores 1-5 by rank quintiles, fm score and segment name."""
    scored = rfm.consumer_quintile_segments(customer_orders(spark, data_dir), threshold)
    return scored.select("user_id", "r_score", "f_score", "m_score", "fm_score", "segment")


def segment_summary_of(customers: DataFrame, segments: DataFrame) -> DataFrame:
    """Customers and mean R, F, M (2 decimals, half to even) per consumer segment, plus a B2B row.

    ``customers`` is a build_rfm table; ``segments`` maps consumer user_id to segment.
    """
    means = [F.count(F.lit(1)).alias("customers"),
             F.avg("recency").alias("r"), F.avg("frequency").alias("f"), F.avg("monetary").alias("m")]
    seg = (customers.filter(~F.col("is_b2b")).join(segments.select("user_id", "segment"), "user_id")
           .groupBy("segment").agg(*means))
    biz = customers.filter(F.col("is_b2b")).agg(*means).select(F.lit("B2B").alias("segment"), "*")
    out = seg.unionByName(biz)
    return out.select(
        "segment", "customers",
        F.coalesce(F.bround(F.col("r"), 2), F.lit(0.0)).cast("double").alias("avg_recency"),
        F.coalesce(F.bround(F.col("f"), 2), F.lit(0.0)).cast("double").alias("avg_frequency"),
        F.coalesce(F.bround(F.col("m"), 2), F.lit(0)).cast("double").alias("avg_monetary"))


def segment_summary(spark: SparkSession, data_dir: str, threshold: int = B2B_THRESHOLD) -> DataFrame:
    """Customers and mean R, F, M per consumer quintile segment, plus one business-account row."""
    orders = customer_orders(spark, data_dir)
    customers = rfm.build_rfm(orders, threshold=threshold).persist()
    scored = rfm.score_quintiles(customers.filter(~F.col("is_b2b")))
    return segment_summary_of(customers, scored)


def rfm_direct_scores(spark: SparkSession, data_dir: str, min_buyers: int = 10) -> DataFrame:
    """Buyers grouped by username, scored on raw quintiles without clustering or B2B split."""
    o = (stored_orders(spark, data_dir).filter(F.col("username").isNotNull())
         .withColumn("spend", F.coalesce(F.col("amount"), F.lit(0).cast("decimal(18,2)"))))
    per = o.groupBy("username").agg(
        F.max("order_ts").alias("last_order_ts"), F.count_distinct("order_id").alias("frequency"),
        F.sum("spend").alias("monetary"),
        F.max(F.struct("order_ts", "order_id", "user_id", "channel")).alias("last"))
    per = per.select("*", F.col("last.order_id").alias("last_order_id"), F.col("last.user_id").alias("user_id"),
                     F.col("last.channel").alias("last_channel")).drop("last")
    per = (per.withColumn("recency", rfm.whole_days(rfm.snapshot_of(o), F.col("last_order_ts")))
           .filter(F.col("monetary") > 0))
    per = rfm.rank_buckets(per, "username", {"r_bucket": F.col("recency"), "f_bucket": F.col("frequency"),
                                             "m_bucket": F.col("monetary")}, count_col="_n")
    per = per.filter(F.col("_n") >= min_buyers)
    per = (per.withColumn("r_score", (6 - F.col("r_bucket")).cast("int"))
           .withColumn("f_score", F.col("f_bucket")).withColumn("m_score", F.col("m_bucket")))
    fm = (F.col("f_score") + F.col("m_score")) / F.lit(2.0)
    return per.select(
        "username", "recency", "frequency", F.col("monetary").cast("decimal(28,2)").alias("monetary"),
        "user_id", "last_order_id", "last_channel", "last_order_ts", "r_score", "f_score", "m_score",
        segment_label(F.col("r_score"), fm).alias("segment"))


# ------------------------------------------------------------------ business accounts

def b2b_profile(spark: SparkSession, data_dir: str, start: str = REPORT_START, end: str = REPORT_END,
                threshold: int = B2B_THRESHOLD) -> DataFrame:
    """Business accounts by in-range spend: count and total, mean, largest and smallest spend."""
    return b2b.b2b_profile(customer_orders(spark, data_dir), start, end, threshold)


def b2b_by_channel(spark: SparkSession, data_dir: str, start: str = REPORT_START, end: str = REPORT_END,
                   threshold: int = B2B_THRESHOLD) -> DataFrame:
    """Business accounts by in-range spend, grouped by each account's last channel, whole rupiah."""
    return b2b.b2b_by_channel(customer_orders(spark, data_dir), start, end, threshold)


def b2b_active_accounts(spark: SparkSession, data_dir: str, start: str = REPORT_START, end: str = REPORT_END,
                        threshold: int = B2B_THRESHOLD) -> DataFrame:
    """Business accounts active in a range with in-range RFM and new / existing type."""
    return b2b.b2b_active_accounts(customer_orders(spark, data_dir), start, end, threshold)


def b2b_type_summary(spark: SparkSession, data_dir: str, start: str = REPORT_START, end: str = REPORT_END,
                     threshold: int = B2B_THRESHOLD) -> DataFrame:
    """Existing, new and total active business accounts: counts, repeat, orders, revenue, means."""
    return b2b.b2b_type_summary(b2b_active_accounts(spark, data_dir, start, end, threshold))


def b2b_roster(spark: SparkSession, data_dir: str, start: str = REPORT_START, end: str = REPORT_END,
               threshold: int = B2B_THRESHOLD) -> DataFrame:
    """Every account at the business threshold by the range end, with all-history RFM and activity."""
    return b2b.b2b_roster(customer_orders(spark, data_dir), start, end, threshold)


def b2b_coverage(spark: SparkSession, data_dir: str, start: str = REPORT_START, end: str = REPORT_END,
                 threshold: int = B2B_THRESHOLD) -> DataFrame:
    """Ever, active and inactive business accounts with mean recency, frequency and monetary."""
    return b2b.b2b_coverage(b2b_roster(spark, data_dir, start, end, threshold))


def b2b_acquisition(spark: SparkSession, data_dir: str, threshold: int = B2B_THRESHOLD) -> DataFrame:
    """Accounts whose all-history spend reaches the threshold, counted by month of first purchase."""
    return b2b.b2b_acquisition(customer_orders(spark, data_dir), threshold)
