"""Every customer's segment at each month end, and the spells in which it stays the same."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pasarlytics.operators.quintiles import score_by_cuts
from pasarlytics.operators.ranking import unique_rank
from pasarlytics.operators.rfm import B2B_THRESHOLD, scored_values, whole_days, with_segment

BUSINESS = "B2B"


def month_number(ts: Column) -> Column:
    """Months since year 0, so that successive months differ by one."""
    return (F.year(ts) * 12 + F.month(ts) - 1).cast("int")


def month_name(number: Column) -> Column:
    """'yyyy-MM' of a month number."""
    return F.format_string("%04d-%02d", F.floor(number / 12).cast("int"), number % 12 + 1)


def monthly_customers(orders: DataFrame) -> DataFrame:
    """Per month end and customer with an order by then: number, recency, frequency and monetary up to that day.

    Running totals are taken over the months in which a customer bought; each such row then stands for all months up to
    the next one. An order counts in the month where it first appears. `number` ranks customers by user_id.
    """
    rows = orders.withColumn("month", month_number(F.col("order_ts")))
    spend = rows.groupBy("user_id", "month").agg(F.sum("spend").alias("spend"), F.max("order_ts").alias("last"))
    firsts = (rows.groupBy("user_id", "order_id").agg(F.min("month").alias("month")).groupBy("user_id", "month")
              .agg(F.count("order_id").alias("orders")))
    bought = spend.join(firsts, ["user_id", "month"], "left")
    numbers = unique_rank(rows.select("user_id").distinct(), [F.col("user_id").asc()], rank_col="number")
    so_far = Window.partitionBy("user_id").orderBy("month")
    last = rows.agg(F.max("month").alias("m")).first()["m"]
    until_next = F.explode(F.sequence("month", F.coalesce(F.col("next") - 1, F.lit(last).cast("int"))))
    # The latest order of anyone by each month end; this table has one row per calendar month.
    by_time = Window.orderBy("month")
    latest = (rows.groupBy("month").agg(F.max("order_ts").alias("latest"))
              .select("month", F.max("latest").over(by_time).alias("latest"), F.lead("month").over(by_time).alias("next"))
              .withColumn("month", until_next).drop("next"))
    totals = (bought.join(numbers, "user_id")
              .select("user_id", "number", "month", F.sum("spend").over(so_far).cast("decimal(28,2)").alias("monetary"),
                      F.sum(F.coalesce("orders", F.lit(0))).over(so_far).alias("frequency"),
                      F.max("last").over(so_far).alias("last"), F.lead("month").over(so_far).alias("next"))
              .withColumn("month", until_next))
    snapshot = F.col("latest") + F.expr("INTERVAL 1 DAY")
    return totals.join(F.broadcast(latest), "month").select(
        "month", "user_id", "number", "frequency", "monetary", whole_days(snapshot, F.col("last")).alias("recency"))


def segment_spells(orders: DataFrame, threshold: int = B2B_THRESHOLD) -> DataFrame:
    """Per customer the runs of months with one segment: segment, from_month, to_month, months, previous_segment.

    ``orders`` must come from :func:`pasarlytics.operators.rfm.order_rows`. At each month end a customer whose spend so far
    reaches the threshold is a business account, the others are scored among each other, all months in one pass.
    """
    customers = monthly_customers(orders).persist()
    business = F.col("monetary") >= F.lit(threshold)
    scored = with_segment(score_by_cuts(customers.filter(~business), "number", scored_values(), ("month",)))
    segments = scored.select("user_id", "month", "segment").unionByName(
        customers.filter(business).select("user_id", "month", F.lit(BUSINESS).alias("segment")))
    by_month = Window.partitionBy("user_id").orderBy("month")
    before = F.lag("segment").over(by_month)
    changes = (segments.select("user_id", "month", "segment", before.alias("previous_segment"),
                               F.max("month").over(Window.partitionBy("user_id")).alias("last"))
               .filter(F.col("previous_segment").isNull() | (F.col("previous_segment") != F.col("segment"))))
    end = F.coalesce(F.lead("month").over(by_month) - 1, F.col("last"))
    return changes.withColumn("end", end).select(
        "user_id", "segment", month_name(F.col("month")).alias("from_month"), month_name(F.col("end")).alias("to_month"),
        (F.col("end") - F.col("month") + 1).cast("int").alias("months"), "previous_segment")
