"""Buyers behind customer ids: whom an order, a record or several ids belong to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pasarlytics.functions.parsing import strip_ws
from pasarlytics.operators import rfm
from pasarlytics.operators.history import BUSINESS, month_name, month_number


def buyer_name(username: Column) -> Column:
    """A username without outer white space and case; null if nothing is left."""
    name = F.lower(strip_ws(username))
    return F.when(name != "", name)


def segments_with_business(customers: DataFrame) -> DataFrame:
    """A build_rfm table with each customer's segment; business accounts have one of their own."""
    scored = rfm.score_quintiles(customers.filter(~F.col("is_b2b"))).select("user_id", "segment")
    return customers.join(scored, "user_id", "left").withColumn(
        "segment", F.when(F.col("is_b2b"), F.lit(BUSINESS)).otherwise(F.col("segment")))


def unify_customers(orders: DataFrame, threshold: int = rfm.B2B_THRESHOLD) -> DataFrame:
    """One row per buyer over all their ids and channels: ids, channels, RFM values, segment and former business status.

    ``orders`` are rows of the order table with a time and a `buyer`. `was_b2b` tells whether one of the buyer's ids is a
    business account when orders are added up per id. Ids and channels are made distinct before they are counted, so a
    buyer with very many orders is combined early.
    """
    customers = rfm.build_rfm(rfm.order_rows(orders.filter(F.col("buyer").isNotNull()).withColumn("user_id", F.col("buyer"))),
                              threshold=threshold).persist()
    spend = rfm.order_rows(orders).groupBy("user_id").agg(F.sum("spend").alias("spend"))
    business = spend.select("user_id", (F.col("spend") >= F.lit(threshold)).alias("was_b2b"))
    named = orders.filter(F.col("buyer").isNotNull())
    ids = (named.filter(F.col("user_id").isNotNull()).select("buyer", "user_id").distinct().join(business, "user_id")
           .groupBy("buyer").agg(F.count("*").alias("user_ids"), F.max("was_b2b").alias("was_b2b")))
    channels = (named.filter(F.col("channel").isNotNull()).select("buyer", "channel").distinct()
                .groupBy("buyer").agg(F.count("*").alias("channels")))
    out = segments_with_business(customers).withColumnRenamed("user_id", "buyer").join(ids, "buyer", "left").join(channels, "buyer", "left")
    return out.select("buyer", F.coalesce("user_ids", F.lit(0)).cast("bigint").alias("user_ids"),
                      F.coalesce("channels", F.lit(0)).cast("bigint").alias("channels"), "recency", "frequency",
                      F.col("monetary").cast("decimal(28,2)").alias("monetary"), "is_b2b", "segment",
                      F.coalesce("was_b2b", F.lit(False)).alias("was_b2b"))


def trace_feedback(records: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per feedback record the latest order of the same buyer by that day, and the customer's segment.

    ``customers`` maps user_id to segment. Refunds are no orders here. Only a buyer's last order of each day can be the
    answer, so orders are reduced to these before records and orders meet in order of time.
    """
    last = F.max(F.struct("order_ts", "order_id", "user_id")).alias("last")
    days = (rfm.order_rows(orders).filter((F.col("spend") >= 0) & F.col("buyer").isNotNull())
            .groupBy("buyer", F.to_date("order_ts").alias("day")).agg(last).withColumn("record_id", F.lit(None).cast("bigint")))
    asked = records.select(buyer_name(F.col("username")).alias("buyer"), F.col("date").alias("day"), "record_id").filter(
        F.col("buyer").isNotNull())
    so_far = Window.partitionBy("buyer").orderBy("day", F.col("record_id").asc_nulls_first())
    found = (days.unionByName(asked, allowMissingColumns=True).withColumn("last", F.last("last", ignorenulls=True).over(so_far))
             .filter(F.col("record_id").isNotNull() & F.col("last").isNotNull()).select("record_id", "last.*"))
    return (records.join(found, "record_id", "left").drop("username").join(customers.select("user_id", "segment"), "user_id", "left")
            .select("record_id", "kind", "user_id", "order_id", "order_ts",
                    F.date_diff("date", F.to_date("order_ts")).alias("days_since"), "segment"))


def retention_cohorts(orders: DataFrame) -> DataFrame:
    """Customers by the month of their first order, and in each later month how many buy and what they spend.

    ``orders`` must come from :func:`pasarlytics.operators.rfm.order_rows`. They are combined per customer and month first;
    the rest is a table of months by months.
    """
    monthly = orders.groupBy("user_id", month_number(F.col("order_ts")).alias("month")).agg(F.sum("spend").alias("spend"))
    firsts = monthly.withColumn("cohort", F.min("month").over(Window.partitionBy("user_id")))
    sums = firsts.groupBy("cohort", "month").agg(F.count("*").alias("active"), F.sum("spend").alias("revenue")).persist()
    last = sums.agg(F.max("month").alias("m")).first()["m"]
    grid = sums.filter(F.col("month") == F.col("cohort")).select(
        "cohort", F.col("active").alias("customers"), F.explode(F.sequence("cohort", F.lit(last).cast("int"))).alias("month"))
    full = grid.join(sums, ["cohort", "month"], "left").fillna(0, ["active"]).withColumn(
        "revenue", F.coalesce("revenue", F.lit(0)).cast("decimal(28,2)"))
    so_far = F.sum("revenue").over(Window.partitionBy("cohort").orderBy("month")).cast("double")
    return full.select(
        month_name(F.col("cohort")).alias("cohort_month"), (F.col("month") - F.col("cohort")).cast("int").alias("months_since"),
        "customers", "active", (100 * F.col("active") / F.col("customers")).alias("retention"), "revenue",
        (so_far / F.col("customers")).alias("revenue_per_customer"))
