"""Predicted buyers and recommended products."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from pasarlytics.operators.predictions import recommend_products
from pasarlytics.plans import campaign
from pasarlytics.plans.ingest import shopee_lines
from pasarlytics.operators.ingest import shopee_purchases


def brute_force(bought, consumers):
    owners, owned = {}, {}
    for user, product in bought:
        owners.setdefault(product, set()).add(user)
        owned.setdefault(user, set()).add(product)
    rows = set()
    for user, segment in consumers:
        mine = owned.get(user, set())
        scores = [(-round(sum(len(owners[p] & owners[q]) / math.sqrt(len(owners[p]) * len(owners[q])) for q in mine), 6), p)
                  for p in owners if p not in mine]
        rows |= {(user, i, p, -s, segment) for i, (s, p) in enumerate(sorted(x for x in scores if x[0] < 0)[:3], 1)}
    return rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_recommendations_equal_brute_force(spark, data_root, folder):
    bought = shopee_purchases(shopee_lines(spark, f"{data_root}/{folder}")).persist()
    consumers = bought.select("user_id").distinct().withColumn("segment", F.lit("At Risk"))
    twice = bought.union(bought)
    got = {(r.user_id, r["rank"], r["product"], r.score, r.segment) for r in recommend_products(twice, consumers).collect()}
    want = brute_force([tuple(r) for r in bought.collect()], [tuple(r) for r in consumers.collect()])
    assert {r[:2] for r in got} == {r[:2] for r in want}
    assert {(*r[:2], round(r[3], 5)) for r in got} == {(*r[:2], round(r[3], 5)) for r in want}


def share_in_order(rows, value):
    """Share of pairs of a buyer and another in which the buyer has the higher value; equal ones count half."""
    yes, no = ([value(r) for r in rows if r.bought is b] for b in (True, False))
    return sum((a > b) + (a == b) / 2 for a in yes for b in no) / (len(yes) * len(no))


def test_scores_tell_buyers_apart_and_fit_their_share(spark, sf001):
    orders = campaign.customer_orders(spark, sf001).where(F.col("order_ts") < F.lit(dt.date(2024, 9, 1)))
    counts = {r.user_id: r.n for r in orders.groupBy("user_id").agg(F.count_distinct("order_id").alias("n")).collect()}
    rows = campaign.predict_buyers(spark, sf001).collect()
    assert len({r.user_id for r in rows}) == len(rows) and all(0 <= r.score <= 1 for r in rows)
    assert share_in_order(rows, lambda r: r.score) >= share_in_order(rows, lambda r: counts[r.user_id]) - 0.03
    bought = sum(r.bought for r in rows) / len(rows)
    assert abs(sum(r.score for r in rows) / len(rows) - bought) <= bought / 4


def test_odd_orders_are_scored(spark, data_root):
    assert all(r.score is not None and r.bought is not None for r in campaign.predict_buyers(spark, f"{data_root}/odd").collect())


def test_orders_are_shuffled_once_for_all_months(spark, sf001, capsys):
    campaign.predict_buyers(spark, sf001).explain()
    assert capsys.readouterr().out.split("== Initial Plan ==")[-1].count("Exchange") == 1
