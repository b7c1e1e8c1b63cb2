"""Robust multivariate outliers: texts whose shape departs from most texts of their language and source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pasarlytics.llm.text_stats import text_counts
from pasarlytics.session import checkpoint_dir

FEATURES = ("word_length", "symbols", "variety")
SPREAD_FLOOR = (0.05, 0.3, 0.02)
"""Least standard deviation of each feature, so that a feature which is constant in most texts has a scale."""

CORE_SHARE = 0.5
STEPS = 5
MIN_GROUP = 100
CUTOFF = 30.0
"""Squared distance of a rejected text: about one in a million of a chi-squared variable with three degrees."""

_PAIRS = [(i, j) for i in range(3) for j in range(i, 3)]
_CONSISTENCY = 2.46
"""Covariance of a three-dimensional normal over that of its central half, nearly."""


def shape_features() -> list[Column]:
    """The transformed statistic vector of a text, from the columns of `text_counts`.

    Constants added above and below pull very short texts towards an ordinary value, since few words
    say little. A text's length, numbers, addresses and names do not count against it.
    """
    n = F.col("n_words")
    return [
        F.log((F.col("word_chars") + 100) / (n + 20)).alias("word_length"),
        F.log1p(100 * F.col("n_symbols") / (n + 20)).alias("symbols"),
        (F.log(F.col("n_distinct_words") + 1.0) / F.log(n + 2.0)).alias("variety"),
    ]


def _distance(centre: str = "centre", precision: str = "precision") -> Column:
    gaps = [F.col(f) - F.col(centre)[i] for i, f in enumerate(FEATURES)]
    return sum((gaps[i] * gaps[j] * F.col(precision)[k] * (1 if i == j else 2) for k, (i, j) in enumerate(_PAIRS)),
               F.lit(0.0))


def _precision(cov: list[Column]) -> Column:
    """Upper triangle of the inverse of a symmetric 3 x 3 matrix, given as its upper triangle."""
    a, b, c, d, e, f = cov
    det = a * (d * f - e * e) - b * (b * f - c * e) + c * (b * e - c * d)
    return F.array(*(x / det for x in (d * f - e * e, c * e - b * f, b * e - c * d, a * f - c * c, b * c - a * e, a * d - b * b)))


def core_estimates(stats: DataFrame, groups: list[str], steps: int = STEPS) -> DataFrame:
    """Minimum-covariance-determinant centre and precision matrix of FEATURES for each group.

    Starts from medians and quartile ranges. Each step finds the half of a group's rows that lie nearest and
    estimates anew from these; that never raises the determinant, and odd rows do not count while they are
    the smaller half. A last step estimates from all rows within CUTOFF. Rows are summed by
    distance band before they are shuffled, so a group may hold any share of all rows. The band that
    the cut falls in counts in part. Null group values form a group.
    """
    quartiles = [F.percentile_approx(f, [0.25, 0.5, 0.75], 1000) for f in FEATURES]
    spread = [F.pow((q[2] - q[0]) / 1.349, 2) + floor**2 for q, floor in zip(quartiles, SPREAD_FLOOR)]
    fit = stats.groupBy(*groups).agg(
        F.count("*").alias("group_rows"), F.array(*(q[1] for q in quartiles)).alias("centre"),
        F.array(*(1 / spread[i] if i == j else F.lit(0.0) for i, j in _PAIRS)).alias("precision")).checkpoint()
    before = Window.partitionBy(*groups).orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    for share, consistency in [(CORE_SHARE, _CONSISTENCY)] * steps + [(1.0, 1.0)]:
        near = join_groups(stats, fit, groups).withColumn("band", F.floor(8 * F.log2(_distance() + 0.01)))
        near = near if share < 1 else near.where(_distance() <= CUTOFF)
        bands = near.groupBy(*groups, "band").agg(
            F.first("group_rows").alias("group_rows"), F.count("*").alias("n"),
            *(F.sum(f).alias(f"s{i}") for i, f in enumerate(FEATURES)),
            *(F.sum(F.col(FEATURES[i]) * F.col(FEATURES[j])).alias(f"q{i}{j}") for i, j in _PAIRS))
        room = F.col("group_rows") * share - F.coalesce(F.sum("n").over(before), F.lit(0))
        part = F.greatest(F.lit(0.0), F.least(F.lit(1.0), room / F.col("n")))
        core = bands.withColumn("part", part).groupBy(*groups).agg(
            F.first("group_rows").alias("group_rows"), F.sum(F.col("n") * F.col("part")).alias("n"),
            *(F.sum(F.col(c) * F.col("part")).alias(c) for c in [*(f"s{i}" for i in range(3)), *(f"q{i}{j}" for i, j in _PAIRS)]))
        mean = [F.col(f"s{i}") / F.col("n") for i in range(3)]
        cov = [(F.greatest(F.lit(0.0), v) if i == j else v) * consistency + (SPREAD_FLOOR[i] ** 2 if i == j else 0.0)
               for i, j in _PAIRS for v in [F.col(f"q{i}{j}") / F.col("n") - mean[i] * mean[j]]]
        fit = core.select(*groups, "group_rows", F.array(*mean).alias("centre"), _precision(cov).alias("precision")).checkpoint()
    return fit


def join_groups(rows: DataFrame, fit: DataFrame, groups: list[str]) -> DataFrame:
    """Give each row its group's estimates; null group values are equal."""
    other = fit.select(*(F.col(g).alias(f"__{g}") for g in groups), "group_rows", "centre", "precision")
    same = [rows[g].eqNullSafe(other[f"__{g}"]) for g in groups]
    return rows.join(other, same).drop(*(f"__{g}" for g in groups))


def judge_texts(docs: DataFrame, cutoff: float = CUTOFF, min_group: int = MIN_GROUP) -> DataFrame:
    """Counts, squared robust distance and verdict for every text.

    `docs` needs doc_id, text, lang and source; other columns are ignored. Columns returned: doc_id, lang,
    source, the counts, base_failed, distance and kept. A text fails the base rules with fewer than 20
    words (so do null and empty texts) or with over 30 % of its words in repeated passages. The others are
    kept unless they lie beyond `cutoff` from the centre of their language and source. Where fewer than
    `min_group` such texts share both, those of the language decide, and below that number all texts.
    A null language or source is a group of its own. Repeated rows are judged alike; an empty table
    gives an empty result.
    """
    checkpoint_dir(docs.sparkSession)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    stats = text_counts(docs, ["doc_id", "lang", "source"]).withColumn("base_failed", failed)
    stats = stats.select("*", *shape_features()).checkpoint()
    levels = F.explode(F.array(*(F.struct(F.lit(depth).alias("depth"), lang.alias("g_lang"), source.alias("g_source"))
                                 for depth, lang, source in ((2, F.col("lang"), F.col("source")),
                                                             (1, F.col("lang"), F.lit(None)), (0, F.lit(None), F.lit(None))))))
    groups = ["depth", "g_lang", "g_source"]
    sizes = stats.where(~F.col("base_failed")).groupBy("lang", "source").agg(F.count("*").alias("n"))
    sizes = sizes.withColumn("in_lang", F.sum("n").over(Window.partitionBy("lang")))
    level = F.when(F.col("n") >= min_group, 2).when(F.col("in_lang") >= min_group, 1).otherwise(0)
    fit = core_estimates(stats.where(~F.col("base_failed")).select(*FEATURES, levels.alias("g")).select(*FEATURES, "g.*"), groups)
    fit = fit.withColumnRenamed("group_rows", "core_rows")
    chosen = sizes.select(F.col("lang").alias("for_lang"), F.col("source").alias("for_source"), level.alias("level"))
    chosen = chosen.join(fit, (F.col("level") == F.col("depth"))
                         & ((F.col("level") < 1) | F.col("for_lang").eqNullSafe(F.col("g_lang")))
                         & ((F.col("level") < 2) | F.col("for_source").eqNullSafe(F.col("g_source"))))
    chosen = chosen.select("for_lang", "for_source", "centre", "precision")
    judged = stats.join(chosen, stats["lang"].eqNullSafe(chosen["for_lang"])
                        & stats["source"].eqNullSafe(chosen["for_source"]), "left")
    distance = F.when(~F.col("base_failed"), _distance())
    return judged.withColumn("distance", distance).select(
        *(c for c in stats.columns if c not in FEATURES), "distance",
        (~F.col("base_failed") & F.coalesce(F.col("distance") <= cutoff, F.lit(False))).alias("kept"))
