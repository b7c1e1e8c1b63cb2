"""The distributed unique rank equals a single-machine sort."""

import random

from pyspark.sql import functions as F

from pasarlytics.operators.quintiles import NUMBERS_PER_BLOCK, score_by_cuts
from pasarlytics.operators.ranking import unique_rank


def test_unique_rank_matches_sorted_order_with_heavy_ties(spark):
    rng = random.Random(7)
    rows = [(f"u{i:05d}", rng.choice([1, 1, 1, 2, 3, 50]), rng.random()) for i in range(3000)]
    df = spark.createDataFrame(rows, "user_id string, freq int, x double").repartition(13)
    ranked = unique_rank(df, [F.col("freq").desc(), F.col("user_id").asc()], rank_col="rk", count_col="n")
    got = {r["user_id"]: (r["rk"], r["n"]) for r in ranked.collect()}
    want = sorted(rows, key=lambda t: (-t[1], t[0]))
    assert {u: rk for u, (rk, _) in got.items()} == {t[0]: i + 1 for i, t in enumerate(want)}
    assert {n for _, n in got.values()} == {3000}


def test_unique_rank_within_groups(spark):
    rng = random.Random(3)
    # one group holds most rows, as a hot file would
    rows = [("big" if rng.random() < 0.7 else f"f{rng.randint(0, 9)}", i) for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, v int")
    ranked = unique_rank(df, [F.col("v").asc()], rank_col="rk", group_by=["g"], count_col="n")
    got = {(r["g"], r["v"]): (r["rk"], r["n"]) for r in ranked.collect()}
    by_group = {}
    for g, v in sorted(rows, key=lambda t: t[1]):
        by_group.setdefault(g, []).append(v)
    for g, vs in by_group.items():
        for i, v in enumerate(vs):
            assert got[(g, v)] == (i + 1, len(vs))


def test_scores_by_cut_keys_equal_scores_of_sorted_ranks(spark):
    rng = random.Random(11)
    # numbers lie far apart, so that ties reach over several blocks; the groups have 1, 2 and many rows
    rows = [(0 if i == 0 else 1 if i < 3 else 2 + i % 2, i * NUMBERS_PER_BLOCK // 300, rng.choice([1, 1, 1, 2, 9]), rng.random())
            for i in range(4000)]
    df = spark.createDataFrame(rows, "g int, number long, freq int, x double")
    values = {"f": F.col("freq"), "d": -F.col("x")}

    def want(some):
        out = {}
        for name, value in (("f", lambda r: r[2]), ("d", lambda r: -r[3])):
            for i, r in enumerate(sorted(some, key=lambda r: (value(r), r[1]))):
                out.setdefault(r[1], []).append(max(1, -(-5 * i // (len(some) - 1))) if len(some) > 1 else 1)
        return out

    assert {r.number: [r.f, r.d] for r in score_by_cuts(df, "number", values).collect()} == want(rows)
    grouped = {r.number: [r.f, r.d] for r in score_by_cuts(df, "number", values, ("g",)).collect()}
    assert grouped == {k: v for g in range(4) for k, v in want([r for r in rows if r[0] == g]).items()}
