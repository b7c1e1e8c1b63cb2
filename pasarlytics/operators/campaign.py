"""Segment migration between two cut-offs and voucher-campaign evaluation.

Segments at a cut-off are the per-consumer quintile segments computed on orders up to
the end of that day, so both reports are deterministic and need no clustering.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pasarlytics.functions.segments import SEGMENT_ACTIONS, SEGMENT_PRIORITY, segment_rank
from pasarlytics.operators import rfm
from pasarlytics.operators.rfm import B2B_THRESHOLD, day_after

DEC = "decimal(28,2)"
MIGRATION_STATUSES = ("New", "Same", "Upgrade", "Downgrade")
NEW_LABEL = "New Customer"


def segments_at(orders: DataFrame, cutoff: dt.date | str, threshold: int = B2B_THRESHOLD) -> DataFrame:
    """Consumer quintile segments (user_id, segment, scores, RFM) on orders up to the end of ``cutoff``."""
    upto = orders.filter(F.col("order_ts") < day_after(cutoff))
    return rfm.consumer_quintile_segments(upto, threshold)


def segment_migration(base: DataFrame, current: DataFrame) -> DataFrame:
    """Each current consumer as New, Same, Upgrade (better rank) or Downgrade.

    Consumers who became business accounts are not current consumers and are absent.
    """
    b = base.select("user_id", F.col("segment").alias("base_segment"))
    c = current.select("user_id", F.col("segment").alias("current_segment"))
    out = c.join(b, "user_id", "left")
    status = (F.when(F.col("base_segment").isNull(), F.lit("New"))
              .when(F.col("base_segment") == F.col("current_segment"), F.lit("Same"))
              .when(segment_rank(F.col("current_segment")) < segment_rank(F.col("base_segment")), F.lit("Upgrade"))
              .otherwise(F.lit("Downgrade")))
    return out.select("user_id", "base_segment", "current_segment", status.alias("status"))


def transition_matrix(migration: DataFrame) -> DataFrame:
    """Counts and row percentages from each base label (or 'New Customer') to each current segment.

    Zero-filled over the labels present: one row per base label is pivoted over the
    current segment names present (at most 12 names, the segment catalogue) and unpivoted
    back, so absent pairs come out as 0.
    """
    m = migration.withColumn("base_label", F.coalesce(F.col("base_segment"), F.lit(NEW_LABEL)))
    counts = m.groupBy("base_label", "current_segment").agg(F.count(F.lit(1)).alias("customers"))
    currents = sorted(r[0] for r in counts.select("current_segment").distinct().collect())
    if not currents:
        return counts.select("base_label", "current_segment", F.col("customers").cast("bigint"),
                             F.lit(0.0).alias("row_pct"))
    wide = counts.groupBy("base_label").pivot("current_segment", currents).agg(F.sum("customers"))
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("current_segment"),
                                         F.coalesce(F.col(f"`{c}`"), F.lit(0)).cast("bigint").alias("customers"))
                                for c in currents])).alias("x")
    long = wide.select("base_label", cells).select("base_label", "x.*")
    row_total = F.sum("customers").over(Window.partitionBy("base_label"))
    return long.select("base_label", "current_segment", "customers",
                       (100.0 * F.col("customers") / row_total).alias("row_pct"))


def migration_counts(migration: DataFrame) -> DataFrame:
    """Exactly four rows: customers per migration status, 0 when none."""
    g = migration.agg(*[F.count_if(F.col("status") == s).alias(s) for s in MIGRATION_STATUSES])
    return g.select(F.explode(F.array(*[
        F.struct(F.lit(s).alias("status"), F.col(s).alias("customers")) for s in MIGRATION_STATUSES]))
        .alias("x")).select("x.*")


def track_customers(migration: DataFrame, current_rfm: DataFrame, statuses=("New", "Upgrade", "Downgrade"),
                    segment: str | None = None, pattern: str | None = None) -> DataFrame:
    """Migrated consumers with username and current recency, frequency and monetary."""
    m = migration.filter(F.col("status").isin(*statuses))
    if segment is not None:
        m = m.filter(F.col("current_segment") == segment)
    out = m.join(current_rfm.select("user_id", "username", "recency", "frequency", "monetary"), "user_id", "left")
    if pattern is not None:
        out = out.filter(F.col("username").rlike("(?i)" + pattern))
    return out.select("user_id", "username", "base_segment", "current_segment", "status", "recency", "frequency",
                      "monetary")


def priority_targets(current: DataFrame, segments=("At Risk", "Loyal Customers")) -> DataFrame:
    """Size, priority and checklist actions of the campaign segments that have consumers."""
    spark = current.sparkSession
    catalog = spark.createDataFrame(
        [(s, SEGMENT_PRIORITY[s], SEGMENT_ACTIONS.get(s, [])) for s in segments],
        "segment string, priority string, actions array<string>")
    sizes = current.filter(F.col("segment").isin(*segments)).groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"))
    return sizes.join(F.broadcast(catalog), "segment").select("segment", "customers", "priority", "actions")


# ------------------------------------------------------------------ voucher campaign

def month_bounds(month: str) -> tuple[dt.date, dt.date]:
    """First and last calendar date of a 'yyyy-MM' month."""
    first = dt.date.fromisoformat(month + "-01")
    nxt = dt.date(first.year + (first.month == 12), first.month % 12 + 1, 1)
    return first, nxt - dt.timedelta(days=1)


def audience_tag(segment: Column) -> Column:
    """'loyal' for any segment naming Loyal (Potential Loyalist too), 'at_risk', else 'other'."""
    return (F.when(segment.contains("Loyal"), F.lit("loyal"))
            .when(segment == "At Risk", F.lit("at_risk")).otherwise(F.lit("other")))


def campaign_audience(base: DataFrame) -> DataFrame:
    """Three rows: baseline consumers per voucher tag (0 when none)."""
    tagged = base.withColumn("tag", audience_tag(F.col("segment")))
    tags = ("loyal", "at_risk", "other")
    g = tagged.agg(*[F.count_if(F.col("tag") == t).alias(t) for t in tags])
    return g.select(F.explode(F.array(*[
        F.struct(F.lit(t).alias("tag"), F.col(t).alias("customers")) for t in tags])).alias("x")).select("x.*")


def voucher_list(consumers: DataFrame, percent: dict[str, int]) -> DataFrame:
    """Consumers whose audience tag earns a voucher: user_id, username, last_channel, segment, voucher_pct."""
    tag = audience_tag(F.col("segment"))
    due = reduce(lambda other, item: F.when(tag == item[0], F.lit(item[1])).otherwise(other), percent.items(), F.lit(None))
    return (consumers.select("user_id", "username", "last_channel", "segment", due.cast("int").alias("voucher_pct"))
            .filter(F.col("voucher_pct").isNotNull()))


def campaign_ledger(orders: DataFrame, eval_month: str) -> DataFrame:
    """Per customer: spend through the evaluation month and over all history, orders through the month, and orders
    and revenue inside it.

    Rows are combined per order first, so orders are counted without repeating every row for each distinct count,
    and a customer with very many orders is spread over tasks.
    """
    first, last = month_bounds(eval_month)
    ts = F.col("order_ts")
    through = ts < day_after(last)
    in_e = through & (ts >= rfm.day_start(first))
    zero = F.lit(0).cast(DEC)
    per_order = orders.groupBy("user_id", "order_id").agg(
        F.sum("spend").alias("spend"), F.coalesce(F.sum(F.when(through, F.col("spend"))), zero).alias("spend_through"),
        F.sum(F.when(in_e, F.col("spend"))).alias("spend_e"), F.max(through).alias("through"), F.max(in_e).alias("in_e"),
        F.min(F.when(in_e & F.col("username").isNotNull(), F.struct("order_ts", "order_id", "username"))).alias("named"))
    return per_order.groupBy("user_id").agg(
        F.sum("spend").alias("spend_all"), F.sum("spend_through").cast(DEC).alias("spend_through"),
        F.count_if("through").alias("orders_through"), F.count_if("in_e").alias("orders_e"),
        F.sum("spend_e").cast(DEC).alias("revenue_e"), F.min("named")["username"].alias("username_e"))


def b2b_graduates(base: DataFrame, ledger: DataFrame, threshold: int = B2B_THRESHOLD) -> DataFrame:
    """Baseline consumers whose spend through the evaluation month reaches the threshold."""
    return (base.select("user_id", F.col("segment").alias("base_segment"))
            .join(ledger.select("user_id", F.col("spend_through").alias("spend")), "user_id")
            .filter(F.col("spend") >= F.lit(threshold)))


def campaign_cohorts(base: DataFrame, ledger: DataFrame, threshold: int = B2B_THRESHOLD) -> DataFrame:
    """Evaluation-month consumer buyers (whole-history spend below the threshold) by cohort.

    Baseline consumers keep their voucher tag; the rest are 'new_repeat' (2+ orders through
    the month) or 'first_time'. Orders and revenue count the evaluation month only.
    """
    buyers = ledger.filter((F.col("orders_e") > 0) & (F.col("spend_all") < F.lit(threshold)))
    tagged = buyers.join(base.select("user_id", audience_tag(F.col("segment")).alias("tag")), "user_id", "left")
    cohort = F.coalesce(F.col("tag"), F.when(F.col("orders_through") >= 2, F.lit("new_repeat"))
                        .otherwise(F.lit("first_time")))
    return tagged.select("user_id", F.col("username_e").alias("username"), cohort.alias("cohort"),
                         F.col("orders_e").alias("orders"), F.col("revenue_e").alias("revenue"))


def voucher_effectiveness(cohorts: DataFrame, month_orders: DataFrame, rates: dict[str, float]) -> DataFrame:
    """Per cohort and in total: customers, distinct orders, revenue, voucher cost and net revenue.

    'loyal', 'at_risk', 'new_repeat' and 'first_time' always appear, 'other' only when it
    has buyers; the total row sums the cohorts. ``month_orders`` are the evaluation-month
    order rows, joined to the cohorts on user_id to count each cohort's distinct orders.
    """
    spark = cohorts.sparkSession
    fixed = ("loyal", "at_risk", "new_repeat", "first_time")
    labels = spark.createDataFrame([(c, i, float(rates.get(c, 0.0))) for i, c in enumerate((*fixed, "other"))],
                                   "cohort string, _pos int, _rate double")
    per = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("customers"),
                                        F.sum("revenue").cast(DEC).alias("revenue"))
    ords = (month_orders.select("user_id", "order_id").join(cohorts.select("user_id", "cohort"), "user_id")
            .groupBy("cohort").agg(F.count_distinct("order_id").alias("orders")))
    out = (F.broadcast(labels).join(per, "cohort", "left").join(ords, "cohort", "left")
           .select("cohort", "_pos", F.coalesce(F.col("customers"), F.lit(0)).cast("bigint").alias("customers"),
                   F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"),
                   F.coalesce(F.col("revenue"), F.lit(0)).cast(DEC).alias("revenue"),
                   (F.coalesce(F.col("revenue"), F.lit(0)).cast("double") * F.col("_rate")).alias("discount")))
    # at most five rows, read again for the total row
    out = out.filter(F.col("cohort").isin(*fixed) | (F.col("customers") > 0)).persist()
    total = out.agg(F.lit("total").alias("cohort"), F.lit(99).alias("_pos"), F.sum("customers").alias("customers"),
                    F.sum("orders").alias("orders"), F.sum("revenue").cast(DEC).alias("revenue"),
                    F.sum("discount").alias("discount"))
    out = out.unionByName(total)
    return (out.withColumn("net_revenue", F.col("revenue").cast("double") - F.col("discount"))
            .select("cohort", "customers", "orders", "revenue", "discount", "net_revenue"))


def campaign_profitability(effectiveness: DataFrame, cogs_rate: float) -> DataFrame:
    """Profit and margins of the campaign from the total row of :func:`voucher_effectiveness`."""
    t = effectiveness.filter(F.col("cohort") == "total")
    revenue = F.col("revenue").cast("double")
    net = revenue - F.col("discount")
    cogs = revenue * F.lit(cogs_rate)
    profit = net - cogs
    return t.select(
        revenue.alias("revenue"), F.col("discount").alias("discount"), net.alias("net_revenue"),
        cogs.alias("cogs"), profit.alias("profit"), F.lit(round(100.0 - 100.0 * cogs_rate, 10)).alias("margin_before"),
        F.when(net != 0, 100.0 * profit / net).otherwise(F.lit(0.0)).alias("margin_after"),
        (profit > 0).alias("profitable"))


def excluded_b2b_repeat(ledger: DataFrame, threshold: int = B2B_THRESHOLD) -> DataFrame:
    """Evaluation-month buyers with spend through the month at the threshold and 2+ orders."""
    return ledger.agg(F.count_if((F.col("orders_e") > 0) & (F.col("spend_through") >= F.lit(threshold))
                                 & (F.col("orders_through") >= 2)).alias("buyers"))
