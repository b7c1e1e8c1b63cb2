"""What customers are likely to do next: whether they order again, and which products suit them."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pasarlytics.operators.rfm import B2B_THRESHOLD, latest_and_busy, per_customer

SIGNS = ["orders", "recent_orders", "days_since_order"]
RECENT_DAYS = 90


def buyer_signs(orders: DataFrame, months: list[tuple[dt.date, dt.date]], threshold: int = B2B_THRESHOLD) -> DataFrame:
    """For each of ``months``, by its place in the list, the consumers known before its first day.

    Columns: month, user_id, signs of interest from orders before that day, and ``bought`` from the first day to the last.
    Consumers are customers whose spend before that day is below ``threshold``. Counts and days are taken as logarithms.
    All months are counted in one pass over the orders.
    """
    per_order, per_user, found = [], [], []
    for i, (first, last) in enumerate(months):
        before = F.col("order_ts") < F.lit(first)
        recent = before & (F.col("order_ts") >= F.lit(first - dt.timedelta(days=RECENT_DAYS)))
        after = ~before & (F.col("order_ts") < F.lit(last + dt.timedelta(days=1)))
        per_order += [F.max(before).alias(f"before{i}"), F.max(recent).alias(f"recent{i}"), F.max(after).alias(f"after{i}"),
                      F.max(F.when(before, F.col("order_ts"))).alias(f"last_ts{i}"), F.sum(F.when(before, F.col("spend"))).alias(f"spend{i}")]
        per_user += [F.count_if(f"before{i}").alias(f"n{i}"), F.count_if(f"recent{i}").alias(f"n_recent{i}"),
                     F.max(f"last_ts{i}").alias(f"last_ts{i}"), F.sum(f"spend{i}").alias(f"spend{i}"), F.max(f"after{i}").alias(f"bought{i}")]
        found.append(F.struct(
            F.lit(i).alias("month"), F.log1p(f"n{i}").alias("orders"), F.log1p(f"n_recent{i}").alias("recent_orders"),
            F.log1p(F.date_diff(F.lit(first), f"last_ts{i}")).alias("days_since_order"), F.col(f"bought{i}").alias("bought"),
            ((F.col(f"n{i}") > 0) & (F.col(f"spend{i}") < threshold)).alias("consumer")))
    needed = orders.filter(F.col("order_ts") < F.lit(max(last for _, last in months) + dt.timedelta(days=1)))
    each = per_customer(needed, latest_and_busy(needed)[1], lambda rows: rows.groupBy("user_id", "order_id").agg(*per_order)
                        .groupBy("user_id").agg(*per_user))
    return each.select("user_id", F.explode(F.array(*found)).alias("found")).select("user_id", "found.*").filter("consumer").drop("consumer")


def predict_buyers(orders: DataFrame, month: tuple[dt.date, dt.date], earlier: list[tuple[dt.date, dt.date]],
                   threshold: int = B2B_THRESHOLD) -> DataFrame:
    """Per consumer the estimated probability ``score`` of an order in ``month``, and whether there is one.

    A logistic regression learns from all consumers of the ``earlier`` months, so no order from ``month`` on
    influences a score. Without earlier consumers every score is 0.
    """
    # the fit reads its rows several times
    signs = buyer_signs(orders, [month, *earlier], threshold).persist()
    consumers, known = signs.filter("month = 0"), signs.filter("month > 0")
    known = VectorAssembler(inputCols=SIGNS, outputCol="signs").transform(known.withColumn("label", F.col("bought").cast("double")))
    if known.isEmpty():
        return consumers.select("user_id", F.lit(0.0).alias("score"), "bought")
    model = LogisticRegression(featuresCol="signs", labelCol="label").fit(known)
    logit = sum((F.col(s) * float(w) for s, w in zip(SIGNS, model.coefficients)), F.lit(float(model.intercept)))
    return consumers.select("user_id", (1 / (1 + F.exp(-logit))).alias("score"), "bought")


def recommend_products(bought: DataFrame, consumers: DataFrame, most: int = 3) -> DataFrame:
    """Up to ``most`` products for each of ``consumers`` (user_id, segment), judged by what buyers of theirs also bought.

    ``bought`` has user_id and product; repeats don't matter. Two products are as similar as the cosine between their
    sets of buyers; a product's score is the sum of its similarities to those bought. Customers who bought the same
    products count and are scored together, so the work follows the number of different baskets.
    """
    baskets = bought.groupBy("user_id").agg(F.sort_array(F.collect_set("product")).alias("basket"))
    kinds = baskets.groupBy("basket").agg(F.count("*").alias("buyers"))
    one = kinds.select("basket", "buyers", F.explode("basket").alias("product"))
    total = one.groupBy("product").agg(F.sum("buyers").alias("total"))
    pairs = one.select("buyers", "product", F.explode("basket").alias("other")).where("product != other").groupBy(
        "product", "other").agg(F.sum("buyers").alias("both"))
    similar = pairs.join(total, "product").join(total.select(F.col("product").alias("other"), F.col("total").alias("other_total")), "other")
    similar = similar.select("product", "other", (F.col("both") / F.sqrt(F.col("total") * F.col("other_total"))).alias("similarity"))
    wanted = consumers.join(baskets, "user_id")
    scores = wanted.select("basket").distinct().withColumn("product", F.explode("basket")).join(similar, "product").where(
        ~F.array_contains("basket", F.col("other"))).groupBy("basket", "other").agg(F.round(F.sum("similarity"), 6).alias("score"))
    order = Window.partitionBy("basket").orderBy(F.desc("score"), "other")
    best = scores.where("score > 0").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return wanted.join(best, "basket").select("user_id", "rank", F.col("other").alias("product"), "score", "segment")
