"""Jobs over the app's activity log, saved checklists and feedback records."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pasarlytics.operators import logs
from pasarlytics.session import warehouse_dir
from pasarlytics.sources.tables import append_rows, read_appendable, read_current, read_table, write_version

FEEDBACK_SCHEMA = T.StructType([
    T.StructField("record_id", T.LongType()), T.StructField("kind", T.StringType()),
    T.StructField("date", T.DateType()), T.StructField("username", T.StringType()),
    T.StructField("channel", T.StringType()), T.StructField("text", T.StringType()),
    T.StructField("recorded_by", T.StringType()), T.StructField("recorded_at", T.TimestampNTZType())])


def query_activity(spark: SparkSession, data_dir: str, user: str = "staff", start: str = "2024-10-01",
                   end: str = "2024-12-31") -> DataFrame:
    """Activity events of one app user within a date range, newest first."""
    return logs.query_activity(read_table(spark, data_dir, "activity_log"), start, end, user)


def checklist_progress(spark: SparkSession, data_dir: str, last_n: int = 20) -> DataFrame:
    """Latest checklist saves with their completed actions in catalogue order."""
    return logs.checklist_progress(read_table(spark, data_dir, "checklist_actions"), last_n)


def records_dir(spark: SparkSession, data_dir: str) -> str:
    """Location of the maintained feedback records tables for a source folder."""
    digest = hashlib.md5(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{warehouse_dir(spark)}/feedback-{digest}"


def append_feedback(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Append the submitted records that have a username and a text to the records table.

    A records table not yet written reads as empty. Records already in the table (by
    record_id) are not appended again, so a rerun adds nothing.
    """
    table_dir = table_dir or records_dir(spark, data_dir) + "-appended"
    submitted = logs.valid_feedback(read_table(spark, data_dir, "feedback", FEEDBACK_SCHEMA))
    stored = read_appendable(spark, table_dir, FEEDBACK_SCHEMA)
    fresh = submitted.join(stored.select("record_id"), "record_id", "left_anti")
    append_rows(fresh, table_dir)
    return read_appendable(spark, table_dir, FEEDBACK_SCHEMA)


def delete_feedback_records(spark: SparkSession, data_dir: str, recorded_by: str = "admin.cs",
                            before: str = "2024-08-01", table_dir: str | None = None) -> DataFrame:
    """Remove chosen records (by record_id) and write the table's next version."""
    table_dir = table_dir or records_dir(spark, data_dir) + "-edited"
    current = read_current(spark, table_dir, FEEDBACK_SCHEMA)
    records = current if current is not None else read_table(spark, data_dir, "feedback", FEEDBACK_SCHEMA)
    chosen = records.filter((F.col("recorded_by") == recorded_by) & (F.col("date") < F.lit(before).cast("date")))
    path = write_version(logs.delete_records(records, chosen), table_dir)
    return spark.read.schema(FEEDBACK_SCHEMA).parquet(path)
