"""Operational tables of the shop's app: activity events, campaign checklists, feedback records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pasarlytics.functions.segments import SEGMENT_ACTIONS
from pasarlytics.operators.rfm import in_dates

NO_ACTIONS_LABEL = "Belum ada"


def query_activity(log: DataFrame, start=None, end=None, user: str | None = None) -> DataFrame:
    """Events of one app user (exact name) on calendar dates start..end, newest first."""
    cond = in_dates(F.col("ts"), start, end)
    if user is not None:
        cond = cond & (F.col("user") == F.lit(user))
    return log.filter(cond).orderBy(F.col("ts").desc())


def checklist_progress(actions: DataFrame, last_n: int = 20) -> DataFrame:
    """Latest ``last_n`` checklist saves with their completed actions in catalogue order.

    A save is a distinct (ts, segment, user); a save stored twice counts once. Completed
    actions are the distinct done actions, ordered by the segment's checklist and joined
    with ', ' ('Belum ada' when none). Only the newest saves are kept (a top-k report).
    """
    spark = actions.sparkSession
    catalog = spark.createDataFrame(
        [(seg, a, i) for seg, acts in SEGMENT_ACTIONS.items() for i, a in enumerate(acts)],
        "segment string, action string, pos int")
    done = (actions.filter(F.col("done")).select("ts", "segment", "user", "action").distinct()
            .join(F.broadcast(catalog), ["segment", "action"], "left"))
    per_save_done = done.groupBy("ts", "segment", "user").agg(
        F.array_sort(F.collect_list(F.struct(F.coalesce(F.col("pos"), F.lit(1_000_000)).alias("p"),
                                             F.col("action").alias("a")))).alias("acts"))
    saves = actions.select("ts", "segment", "user").distinct()
    latest = saves.orderBy(F.col("ts").desc(), F.col("segment").asc(), F.col("user").asc()).limit(last_n)
    out = latest.join(per_save_done, ["ts", "segment", "user"], "left")
    names = F.transform(F.coalesce(F.col("acts"), F.array()), lambda x: x["a"])
    return out.select(
        "ts", "segment", "user",
        F.when(F.size(names) > 0, F.array_join(names, ", ")).otherwise(F.lit(NO_ACTIONS_LABEL)).alias("completed"),
        F.size(names).cast("int").alias("n_actions"))


def valid_feedback(records: DataFrame) -> DataFrame:
    """Records with a username and a text that are non-empty after trimming white space."""
    def filled(c):
        return F.col(c).isNotNull() & (F.regexp_replace(F.col(c), r"^\s+|\s+$", "") != "")
    return records.filter(filled("username") & filled("text"))


def delete_records(records: DataFrame, ids: DataFrame) -> DataFrame:
    """Records whose record_id is not in ``ids`` (an anti join, so ids can be any size)."""
    return records.join(ids.select("record_id").distinct(), "record_id", "left_anti")
