"""Segment migration and voucher campaign reports."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pasarlytics.operators import campaign, history, ingest, predictions, rfm
from pasarlytics.operators.rfm import B2B_THRESHOLD
from pasarlytics.plans.params import (AT_RISK_VOUCHER_RATE, CAMPAIGN_BASELINE_MONTH, CAMPAIGN_MONTH, COGS_RATE,
                                      LOYAL_VOUCHER_RATE, MIGRATION_LOOKBACK_DAYS)
from pasarlytics.plans.ingest import shopee_lines
from pasarlytics.plans.reports import customer_orders
from pasarlytics.session import warehouse_dir
from pasarlytics.sources.tables import write_version


# ------------------------------------------------------------------ migration

def migration_cutoffs(orders: DataFrame, lookback_days: int = MIGRATION_LOOKBACK_DAYS) -> tuple[dt.date, dt.date]:
    """(baseline, current) cut-off dates: last order date minus ``lookback_days``, and the last order date."""
    last = orders.agg(F.to_date(F.max("order_ts")).alias("d")).first()["d"]
    return last - dt.timedelta(days=lookback_days), last


def _migration(spark: SparkSession, data_dir: str, base_day: dt.date | str | None = None,
               current_day: dt.date | str | None = None, threshold: int = B2B_THRESHOLD):
    orders = customer_orders(spark, data_dir)
    if base_day is None or current_day is None:
        default_base, default_current = migration_cutoffs(orders)
        base_day, current_day = base_day or default_base, current_day or default_current
    # the two cut-offs are independent fits; their eager steps (snapshot, numbering) overlap
    with ThreadPoolExecutor(max_workers=2) as pool:
        base_job = pool.submit(campaign.segments_at, orders, base_day, threshold)
        current_job = pool.submit(campaign.segments_at, orders, current_day, threshold)
        base, current = base_job.result(), current_job.result()
    # current segments feed both the migration and the per-customer details, so keep them
    current = current.persist()
    return current, campaign.segment_migration(base, current).persist()


def segment_migration(spark: SparkSession, data_dir: str, base_day: dt.date | str | None = None,
                      current_day: dt.date | str | None = None, threshold: int = B2B_THRESHOLD) -> DataFrame:
    """Each current consumer as New, Same, Upgrade or Downgrade between two days, by default the last and 90 days before."""
    return _migration(spark, data_dir, base_day, current_day, threshold)[1]


def transition_matrix(spark: SparkSession, data_dir: str, base_day: dt.date | str | None = None,
                      current_day: dt.date | str | None = None, threshold: int = B2B_THRESHOLD) -> DataFrame:
    """Counts and row percentages of consumers from each baseline segment to each current one."""
    return campaign.transition_matrix(_migration(spark, data_dir, base_day, current_day, threshold)[1])


def migration_counts(spark: SparkSession, data_dir: str, base_day: dt.date | str | None = None,
                     current_day: dt.date | str | None = None, threshold: int = B2B_THRESHOLD) -> DataFrame:
    """Consumers per migration status; always the four statuses."""
    return campaign.migration_counts(_migration(spark, data_dir, base_day, current_day, threshold)[1])


def track_customers(spark: SparkSession, data_dir: str, base_day: dt.date | str | None = None,
                    current_day: dt.date | str | None = None, statuses: tuple[str, ...] = ("New", "Upgrade", "Downgrade"),
                    segment: str | None = None, pattern: str | None = None, threshold: int = B2B_THRESHOLD) -> DataFrame:
    """Consumers who changed segment, with username and current recency, frequency, monetary.

    They can be narrowed to some statuses, to one current segment and to usernames that match a pattern.
    """
    current, migration = _migration(spark, data_dir, base_day, current_day, threshold)
    return campaign.track_customers(migration, current, statuses, segment, pattern)


def priority_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, priority and checklist actions of the At Risk and Loyal Customers segments."""
    return campaign.priority_targets(rfm.consumer_quintile_segments(customer_orders(spark, data_dir)))


def segment_history(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Every customer's segment at each month end, as spells; written as the segment history table."""
    path = write_version(history.segment_spells(customer_orders(spark, data_dir)),
                         table_dir or f"{warehouse_dir(spark)}/segment-history")
    return spark.read.parquet(path)


# ------------------------------------------------------------------ voucher campaign

def voucher_list(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Every consumer due a campaign voucher, with its percentage and the channel on which to reach them.

    Written as one list per channel, with one of its own for consumers without a channel. All lists of a run
    appear together, once the last is written.
    """
    consumers = rfm.consumer_quintile_segments(customer_orders(spark, data_dir))
    due = campaign.voucher_list(consumers, {tag: round(100 * rate) for tag, rate in VOUCHER_RATES.items()})
    path = write_version(due.withColumn("list", F.coalesce(F.nullif("last_channel", F.lit("")), F.lit("no channel"))),
                         table_dir or f"{warehouse_dir(spark)}/voucher-lists", partition_by=["list"])
    return spark.read.parquet(path).drop("list")


def recommend_products(spark: SparkSession, data_dir: str,
                       segments: tuple[str, ...] = ("At Risk", "Loyal Customers")) -> DataFrame:
    """Up to three products for every consumer of some segments, judged by what buyers of the same products also bought."""
    consumers = rfm.consumer_quintile_segments(customer_orders(spark, data_dir)).filter(F.col("segment").isin(*segments))
    return predictions.recommend_products(ingest.shopee_purchases(shopee_lines(spark, data_dir)), consumers.select("user_id", "segment"))


def predict_buyers(spark: SparkSession, data_dir: str, month: str = CAMPAIGN_MONTH, earlier_months: int = 3) -> DataFrame:
    """How likely each consumer orders in a month, learned from the months before it, and who did."""
    months = [campaign.month_bounds(month)]
    for _ in range(earlier_months):
        months.append(campaign.month_bounds((months[-1][0] - dt.timedelta(days=1)).strftime("%Y-%m")))
    return predictions.predict_buyers(customer_orders(spark, data_dir), months[0], months[1:])


def _orders_until(spark: SparkSession, data_dir: str, month: str) -> DataFrame:
    return customer_orders(spark, data_dir).filter(rfm.in_dates(F.col("order_ts"), None, campaign.month_bounds(month)[1]))


def _campaign(spark: SparkSession, data_dir: str, baseline_month: str, eval_month: str, until_month: bool = False):
    orders = _orders_until(spark, data_dir, eval_month) if until_month else customer_orders(spark, data_dir)
    _, base_end = campaign.month_bounds(baseline_month)
    base = campaign.segments_at(orders, base_end)
    ledger = campaign.campaign_ledger(orders, eval_month)
    return orders, base, ledger


def campaign_audience(spark: SparkSession, data_dir: str, baseline_month: str = CAMPAIGN_BASELINE_MONTH,
                      eval_month: str = CAMPAIGN_MONTH) -> DataFrame:
    """Baseline consumers targeted by the loyal and at-risk vouchers, and the rest."""
    _, base, _ = _campaign(spark, data_dir, baseline_month, eval_month)
    return campaign.campaign_audience(base)


def b2b_graduates(spark: SparkSession, data_dir: str, baseline_month: str = CAMPAIGN_BASELINE_MONTH,
                  eval_month: str = CAMPAIGN_MONTH) -> DataFrame:
    """Baseline consumers whose spend through the evaluation month reaches the business threshold."""
    _, base, ledger = _campaign(spark, data_dir, baseline_month, eval_month, until_month=True)
    return campaign.b2b_graduates(base, ledger)


def campaign_cohorts(spark: SparkSession, data_dir: str, baseline_month: str = CAMPAIGN_BASELINE_MONTH,
                     eval_month: str = CAMPAIGN_MONTH) -> DataFrame:
    """Evaluation-month consumer buyers by cohort, with their orders and revenue in the month."""
    _, base, ledger = _campaign(spark, data_dir, baseline_month, eval_month)
    return campaign.campaign_cohorts(base, ledger)


def retained_customers(spark: SparkSession, data_dir: str, baseline_month: str = CAMPAIGN_BASELINE_MONTH,
                       eval_month: str = CAMPAIGN_MONTH) -> DataFrame:
    """Returning baseline consumers who bought in the evaluation month, with their cohort."""
    cohorts = campaign_cohorts(spark, data_dir, baseline_month, eval_month)
    return cohorts.filter(F.col("cohort").isin("loyal", "at_risk", "other"))


VOUCHER_RATES = {"loyal": LOYAL_VOUCHER_RATE, "at_risk": AT_RISK_VOUCHER_RATE}


def voucher_effectiveness(spark: SparkSession, data_dir: str, baseline_month: str = CAMPAIGN_BASELINE_MONTH,
                          eval_month: str = CAMPAIGN_MONTH) -> DataFrame:
    """Per cohort and in total: customers, orders, revenue, voucher cost, net revenue."""
    orders, base, ledger = _campaign(spark, data_dir, baseline_month, eval_month)
    # cohorts feed both the per-cohort totals and the distinct-order count
    cohorts = campaign.campaign_cohorts(base, ledger).persist()
    first, last = campaign.month_bounds(eval_month)
    month_orders = (orders.filter(rfm.in_dates(F.col("order_ts"), first, last))
                    .select("user_id", "order_id").distinct())
    return campaign.voucher_effectiveness(cohorts, month_orders, VOUCHER_RATES)


def campaign_profitability(spark: SparkSession, data_dir: str, baseline_month: str = CAMPAIGN_BASELINE_MONTH,
                           eval_month: str = CAMPAIGN_MONTH, cogs_rate: float = COGS_RATE) -> DataFrame:
    """Profit and margins of the voucher campaign at the given cost-of-goods rate."""
    eff = voucher_effectiveness(spark, data_dir, baseline_month, eval_month)
    return campaign.campaign_profitability(eff, cogs_rate)


def excluded_b2b_repeat(spark: SparkSession, data_dir: str, eval_month: str = CAMPAIGN_MONTH) -> DataFrame:
    """Evaluation-month buyers left out of the campaign as repeat business accounts."""
    return campaign.excluded_b2b_repeat(campaign.campaign_ledger(_orders_until(spark, data_dir, eval_month), eval_month))
