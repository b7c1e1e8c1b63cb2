"""Business (B2B) account analytics.

An account is a customer whose spend reaches the threshold; which spend (in range, up to
a cut-off, or all history) depends on the report, as documented per function. Every
report derives from one conditional per-customer aggregate, so history is scanned and
shuffled on user_id once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pasarlytics.operators.rfm import (B2B_THRESHOLD, day_after, day_start, first_non_null,
                                       in_dates, last_non_null, whole_days)

DEC = "decimal(28,2)"


def _zero() -> Column:
    return F.lit(0).cast(DEC)


def in_range_spend(orders: DataFrame, start, end) -> DataFrame:
    """Per customer: in-range spend and last in-range channel (latest row with a channel)."""
    return (orders.filter(in_dates(F.col("order_ts"), start, end))
            .groupBy("user_id")
            .agg(F.sum("spend").alias("spend"),
                 last_non_null("channel", "order_ts", "order_id").alias("channel")))


def b2b_profile(orders: DataFrame, start, end, threshold: int = B2B_THRESHOLD) -> DataFrame:
    """Accounts by in-range spend: count, total, mean, largest and smallest spend (zeros if none)."""
    acc = in_range_spend(orders, start, end).filter(F.col("spend") >= F.lit(threshold))
    g = acc.agg(F.count(F.lit(1)).alias("accounts"),
                F.sum("spend").alias("t"), F.avg(F.col("spend").cast("double")).alias("a"),
                F.max("spend").alias("mx"), F.min("spend").alias("mn"))
    return g.select("accounts",
                    F.coalesce(F.col("t"), _zero()).cast(DEC).alias("total_spend"),
                    F.coalesce(F.col("a"), F.lit(0.0)).alias("avg_spend"),
                    F.coalesce(F.col("mx"), _zero()).cast(DEC).alias("max_spend"),
                    F.coalesce(F.col("mn"), _zero()).cast(DEC).alias("min_spend"))


def b2b_by_channel(orders: DataFrame, start, end, threshold: int = B2B_THRESHOLD) -> DataFrame:
    """Accounts by in-range spend, grouped by each account's last in-range channel, whole rupiah."""
    acc = in_range_spend(orders, start, end).filter(
        (F.col("spend") >= F.lit(threshold)) & F.col("channel").isNotNull())
    dec0 = "decimal(28,0)"
    return acc.groupBy("channel").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.bround(F.sum("spend"), 0).cast(dec0).alias("total_spend"),
        F.bround(F.avg("spend"), 0).cast(dec0).alias("avg_spend"),
        F.bround(F.max("spend"), 0).cast(dec0).alias("max_spend"),
        F.bround(F.min("spend"), 0).cast(dec0).alias("min_spend"))


def account_ledger(orders: DataFrame, start, end) -> DataFrame:
    """Per customer over all history: spend before, in and through the range, in-range and
    all-history RFM inputs, first order date and usernames. The shared input of B3-B6."""
    ts = F.col("order_ts")
    in_r = in_dates(ts, start, end)
    through = ts < day_after(end)
    before = ts < day_start(start)
    in_key = F.struct("order_ts", "order_id", F.col("username").alias("_v"))
    return orders.groupBy("user_id").agg(
        F.coalesce(F.sum(F.when(before, F.col("spend"))), _zero()).cast(DEC).alias("spend_before"),
        F.coalesce(F.sum(F.when(through, F.col("spend"))), _zero()).cast(DEC).alias("spend_through"),
        F.coalesce(F.sum(F.when(in_r, F.col("spend"))), _zero()).cast(DEC).alias("spend_in"),
        F.count_distinct(F.when(in_r, F.col("order_id"))).alias("orders_in"),
        F.max(F.when(in_r, ts)).alias("last_in"),
        F.min(F.when(in_r & F.col("username").isNotNull(), in_key))["_v"].alias("username_in"),
        F.count_distinct("order_id").alias("orders_all"),
        F.sum("spend").cast(DEC).alias("spend_all"),
        F.max(ts).alias("last_all"),
        F.min(ts).alias("first_ts"),
        first_non_null("username", "order_ts", "order_id").alias("username_all"))


def _account_type(threshold: int) -> Column:
    return F.when(F.col("spend_before") < F.lit(threshold), F.lit("new")).otherwise(F.lit("existing"))


def b2b_active_accounts(orders: DataFrame, start, end, threshold: int = B2B_THRESHOLD) -> DataFrame:
    """Accounts with an in-range order whose spend up to the range end reaches the threshold.

    In-range RFM (recency to midnight after ``end``), spend before and through the range,
    first order date, repeat flag, and 'new' (crossed the threshold during the range) or
    'existing'.
    """
    led = account_ledger(orders.filter(in_dates(F.col("order_ts"), None, end)), start, end).filter(
        F.col("last_in").isNotNull() & (F.col("spend_through") >= F.lit(threshold)))
    return led.select(
        "user_id", F.col("username_in").alias("username"),
        whole_days(day_after(end), F.col("last_in")).alias("recency"),
        F.col("orders_in").alias("frequency"), F.col("spend_in").alias("monetary"),
        "spend_before", "spend_through", F.to_date("first_ts").alias("first_date"),
        (F.col("orders_in") >= 2).alias("is_repeat"), _account_type(threshold).alias("account_type"))


def b2b_type_summary(active: DataFrame) -> DataFrame:
    """Existing, new and total active accounts; exactly three rows, zeros when empty."""
    def part(cond: Column, prefix: str):
        return [F.count_if(cond).alias(f"{prefix}_accounts"),
                F.count_if(cond & F.col("is_repeat")).alias(f"{prefix}_repeat"),
                F.coalesce(F.sum(F.when(cond, F.col("frequency"))), F.lit(0)).cast("bigint").alias(f"{prefix}_orders"),
                F.coalesce(F.sum(F.when(cond, F.col("monetary"))), _zero()).cast(DEC).alias(f"{prefix}_revenue"),
                F.avg(F.when(cond, F.col("recency"))).alias(f"{prefix}_rec")]
    is_new = F.col("account_type") == "new"
    g = active.agg(*part(~is_new, "existing"), *part(is_new, "new"), *part(F.lit(True), "total"))
    rows = F.explode(F.array(*[
        F.struct(F.lit(p).alias("account_type"), F.col(f"{p}_accounts").alias("accounts"),
                 F.col(f"{p}_repeat").alias("repeat"), F.col(f"{p}_orders").alias("orders"),
                 F.col(f"{p}_revenue").alias("revenue"), F.col(f"{p}_rec").alias("rec"))
        for p in ("existing", "new", "total")])).alias("x")
    out = g.select(rows).select("x.*")
    return out.select(
        "account_type", "accounts", "repeat", (F.col("accounts") - F.col("repeat")).alias("single"),
        "orders", "revenue",
        F.coalesce(F.try_divide(F.col("revenue").cast("double"), F.col("accounts").cast("double")),
                   F.lit(0.0)).alias("avg_spend"),
        F.coalesce(F.bround(F.col("rec"), 1), F.lit(0.0)).alias("avg_recency"))


def b2b_roster(orders: DataFrame, start, end, threshold: int = B2B_THRESHOLD) -> DataFrame:
    """Every account whose spend up to the range end reaches the threshold, with all-history RFM.

    Recency runs from the latest order (even after the range) to midnight after ``end``,
    so it can be negative.
    """
    led = account_ledger(orders, start, end).filter(F.col("spend_through") >= F.lit(threshold))
    return led.select(
        "user_id", F.col("username_all").alias("username"),
        whole_days(day_after(end), F.col("last_all")).alias("recency"),
        F.col("orders_all").alias("frequency"), F.col("spend_all").alias("monetary"),
        F.col("last_in").isNotNull().alias("is_active"), _account_type(threshold).alias("account_type"))


def b2b_coverage(roster: DataFrame) -> DataFrame:
    """Ever, active and inactive account counts with mean recency, frequency and monetary."""
    return roster.agg(
        F.count(F.lit(1)).alias("ever"), F.count_if(F.col("is_active")).alias("active"),
        F.count_if(~F.col("is_active")).alias("inactive"),
        F.avg(F.col("recency").cast("double")).alias("avg_recency"),
        F.avg(F.col("frequency").cast("double")).alias("avg_frequency"),
        F.avg(F.col("monetary").cast("double")).alias("avg_monetary"))


def b2b_acquisition(orders: DataFrame, threshold: int = B2B_THRESHOLD) -> DataFrame:
    """Accounts by all-history spend, counted by the month ('yyyy-MM') of their first order."""
    per = orders.groupBy("user_id").agg(F.sum("spend").alias("spend"), F.min("order_ts").alias("first_ts"))
    return (per.filter(F.col("spend") >= F.lit(threshold))
            .groupBy(F.date_format("first_ts", "yyyy-MM").alias("month"))
            .agg(F.count(F.lit(1)).alias("accounts")))
