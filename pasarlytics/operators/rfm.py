"""Per-customer recency / frequency / monetary features and quintile scoring."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pasarlytics.functions.segments import segment_label
from pasarlytics.operators.quintiles import score_by_cuts
from pasarlytics.operators.ranking import unique_rank

# Customers whose spend reaches this many rupiah are business (B2B) accounts.
B2B_THRESHOLD = 300_000

MICROS_PER_DAY = 86_400_000_000

# Orders of customers with this many rows are combined before they are shuffled.
BUSY_ROWS = 1_000_000


def order_rows(orders: DataFrame) -> DataFrame:
    """Orders usable for customer analytics: with an order time and a customer id.

    ``spend`` is the amount with null read as 0; every row counts in spend, while
    order counts use distinct order ids.
    """
    return (orders.filter(F.col("order_ts").isNotNull() & F.col("user_id").isNotNull())
            .withColumn("spend", F.coalesce(F.col("amount"), F.lit(0).cast("decimal(18,2)"))))


def ts_literal(value: dt.datetime) -> Column:
    """A zone-less timestamp literal, independent of the session and process time zones."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def day_start(d: dt.date | str) -> Column:
    """Midnight starting a calendar date, as a zone-less timestamp literal."""
    d = dt.date.fromisoformat(d) if isinstance(d, str) else d
    return ts_literal(dt.datetime(d.year, d.month, d.day))


def day_after(d: dt.date | str) -> Column:
    """Midnight starting the day after a calendar date (exclusive range end)."""
    d = dt.date.fromisoformat(d) if isinstance(d, str) else d
    return day_start(d + dt.timedelta(days=1))


def in_dates(ts: Column, start: dt.date | str | None, end: dt.date | str | None) -> Column:
    """Calendar-date range, inclusive at both ends, as a pushable range on the timestamp."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (ts >= day_start(start))
    if end is not None:
        cond = cond & (ts < day_after(end))
    return cond


def whole_days(later: Column, earlier: Column) -> Column:
    """Whole days from ``earlier`` to ``later``, floored (negative when reversed)."""
    micros = F.timestamp_diff("MICROSECOND", earlier, later)
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int")


def first_non_null(value: str, *order: str) -> Column:
    """Value of the earliest row (by ``order``) among rows where ``value`` is not null."""
    key = F.struct(*[F.col(c) for c in order], F.col(value).alias("_v"))
    return F.min(F.when(F.col(value).isNotNull(), key))["_v"]


def last_non_null(value: str, *order: str) -> Column:
    """Value of the latest row (by ``order``) among rows where ``value`` is not null."""
    key = F.struct(*[F.col(c) for c in order], F.col(value).alias("_v"))
    return F.max(F.when(F.col(value).isNotNull(), key))["_v"]


def snapshot_of(orders: DataFrame) -> Column:
    """Latest order time + 1 day, the default reference point of recency, as a literal.

    One global maximum (partial per task, then merged) is the only value brought to the
    driver; a table without orders gives a null snapshot.
    """
    return snapshot_after(orders.agg(F.max("order_ts").alias("m")).first()["m"])


def snapshot_after(latest: dt.datetime | None) -> Column:
    """One day after the latest order time, as a literal."""
    if latest is None:
        return F.lit(None).cast("timestamp_ntz")
    return ts_literal(latest + dt.timedelta(days=1))


def latest_and_busy(orders: DataFrame) -> tuple[dt.datetime | None, list[str]]:
    """The latest order time, and the customers with BUSY_ROWS rows or more."""
    each = orders.groupBy("user_id").agg(F.max("order_ts").alias("latest"), F.count(F.lit(1)).alias("rows"))
    found = each.agg(F.max("latest").alias("latest"),
                     F.collect_list(F.when(F.col("rows") >= BUSY_ROWS, F.col("user_id"))).alias("busy")).first()
    return found["latest"], found["busy"]


def per_customer(orders: DataFrame, busy: list[str], aggregate: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``aggregate`` of ``orders``, which groups them by user_id and perhaps more.

    Most customers have few orders, so combining them before a shuffle only makes rows wider. They are shuffled once, as
    they are. The orders of ``busy`` customers would crowd one task; these are combined first and spread by order.
    """
    if not busy:
        return aggregate(orders.repartition("user_id"))
    is_busy = F.col("user_id").isin(busy)
    return aggregate(orders.filter(~is_busy).repartition("user_id")).unionByName(aggregate(orders.filter(is_busy)))


def build_rfm(orders: DataFrame, snapshot: Column | None = None,
              threshold: int = B2B_THRESHOLD, extra_aggs: dict[str, Column] | None = None) -> DataFrame:
    """One row per user_id: username, recency, frequency, monetary and latest-order details.

    ``orders`` must come from :func:`order_rows`. ``snapshot`` defaults to the latest
    order time + 1 day; recency is whole days (floored) from the customer's latest order
    to it. See :func:`per_customer` for how orders are shuffled.
    """
    aggs = [
        first_non_null("username", "order_ts", "order_id").alias("username"),
        F.max("order_ts").alias("last_order_ts"),
        F.min("order_ts").alias("first_order_ts"),
        F.count_distinct("order_id").alias("frequency"),
        F.sum("spend").alias("monetary"),
        F.max(F.struct("order_ts", "order_id"))["order_id"].alias("last_order_id"),
        last_non_null("channel", "order_ts", "order_id").alias("last_channel"),
    ]
    for name, agg in (extra_aggs or {}).items():
        aggs.append(agg.alias(name))
    latest, busy = latest_and_busy(orders)
    per_user = per_customer(orders, busy, lambda rows: rows.groupBy("user_id").agg(*aggs))
    snap = snapshot_after(latest) if snapshot is None else snapshot
    out = (per_user
           .withColumn("recency", whole_days(snap, F.col("last_order_ts")))
           .withColumn("is_b2b", F.col("monetary") >= F.lit(threshold)))
    cols = ["user_id", "username", "recency", "frequency", "monetary", "first_order_ts",
            "last_order_ts", "last_order_id", "last_channel", "is_b2b", *(extra_aggs or {})]
    return out.select(*cols)


def rank_buckets(df: DataFrame, key: str, values: dict[str, Column], count_col: str | None = None) -> DataFrame:
    """Add one quintile bucket (1-5) for each of `values`, ranked ascending with ties settled by ``key``.

    The rows are numbered in order of ``key`` once; the buckets then need counts only. ``count_col``, if given,
    receives the number of rows.
    """
    numbered = unique_rank(df, [F.col(key).asc()], rank_col="_number", count_col=count_col)
    return score_by_cuts(numbered, "_number", values).drop("_number")


def scored_values() -> dict[str, Column]:
    """What the three scores rank, ascending."""
    return {"r_score": -F.col("recency"), "f_score": F.col("frequency"), "m_score": F.col("monetary")}


def score_quintiles(customers: DataFrame, key: str = "user_id") -> DataFrame:
    """Add r_score, f_score, m_score (1-5), fm_score and segment to an RFM table.

    Recency ranks descending (stalest first, score 1), frequency and monetary ascending; ties go by ``key``.
    A rank becomes a score by cutting 1..n into five equal intervals.
    """
    return with_segment(rank_buckets(customers, key, scored_values()))


def with_segment(scored: DataFrame) -> DataFrame:
    """Add fm_score and the segment name to rows with their three scores."""
    out = scored.withColumn("fm_score", (F.col("f_score") + F.col("m_score")) / F.lit(2.0))
    return out.withColumn("segment", segment_label(F.col("r_score"), F.col("fm_score")))


def consumer_quintile_segments(orders: DataFrame, threshold: int = B2B_THRESHOLD) -> DataFrame:
    """Per consumer (spend below the threshold): quintile scores and segment over ``orders``."""
    rfm = build_rfm(orders, threshold=threshold)
    consumers = rfm.filter(~F.col("is_b2b"))
    return score_quintiles(consumers)
