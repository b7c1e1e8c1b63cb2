"""Jobs over uploaded export files and published report files."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pasarlytics.operators import rfm
from pasarlytics.operators.uploads import file_log
from pasarlytics.plans.reports import customer_orders
from pasarlytics.session import warehouse_dir
from pasarlytics.sources import exports
from pasarlytics.sources.tables import append_rows, read_parts, read_table, write_part

READ_COLUMNS = ["file_id", "channel", "source_row", "order_id", "order_time", "username", "quantity", "unit_price",
                "cancel_marker"]


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "export_files")


def read_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text rows of every uploaded CSV or XLSX export under canonical column names."""
    decoded = exports.decode_exports(_files(spark, data_dir))
    return decoded.filter(F.col("kind") == "row").select(*READ_COLUMNS)


def ingest_file_log(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Per uploaded file: channel, orders it yields, ok / empty / error; appended to the ingest log."""
    log = file_log(_files(spark, data_dir)).persist()
    digest = hashlib.md5(data_dir.rstrip("/").encode()).hexdigest()[:12]
    append_rows(log.withColumn("logged_at", F.localtimestamp()),
                table_dir or f"{warehouse_dir(spark)}/ingest-log-{digest}")
    return log


ARCHIVE_COLUMNS = ["channel", "year", "month", "file_id", "file_name", "uploaded_at", "content"]
ARCHIVE_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()), T.StructField("file_name", T.StringType()),
    T.StructField("uploaded_at", T.TimestampNTZType()), T.StructField("content", T.BinaryType()),
    T.StructField("channel", T.StringType()), T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType())])


def _channel_of_folder():
    mapping = F.create_map(*[x for k, v in exports.FOLDER_CHANNEL.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(mapping, F.lower(F.col("folder"))), F.col("folder"))


def keyed_uploads(files: DataFrame) -> DataFrame:
    """Uploaded non-lock files keyed by channel and the year and month of their upload."""
    return (files.filter(~F.col("file_name").startswith(exports.LOCK_PREFIX))
            .select(_channel_of_folder().alias("channel"), F.year("uploaded_at").alias("year"),
                    F.month("uploaded_at").alias("month"), "file_id", "file_name", "uploaded_at", "content"))


def latest_of(keyed: DataFrame) -> DataFrame:
    """Per (channel, year, month): the latest upload, ties to the larger file_id.

    The winner is chosen on small columns only; its content is then fetched by key, so
    file contents are not carried through the aggregation.
    """
    keys = ["channel", "year", "month"]
    winners = keyed.groupBy(*keys).agg(F.max(F.struct("uploaded_at", "file_id")).alias("w")).select(
        *keys, F.col("w.file_id").alias("file_id"), F.col("w.uploaded_at").alias("uploaded_at"))
    return (keyed.join(winners, [*keys, "file_id", "uploaded_at"], "left_semi")
            .dropDuplicates([*keys, "file_id"]).select(*ARCHIVE_COLUMNS))


def latest_per_month(files: DataFrame) -> DataFrame:
    """One file per (channel, year, month of upload): the latest upload, ties to the larger file_id."""
    return latest_of(keyed_uploads(files))


def archive_raw_exports(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Keep one raw export per channel and month; a later upload replaces the earlier one.

    Only months whose latest upload is not archived yet are written, each as one file of a new part, so a second equal
    run writes nothing. The archive is the latest upload per month over all parts; superseded copies are not deleted.
    """
    digest = hashlib.md5(data_dir.rstrip("/").encode()).hexdigest()[:12]
    table_dir = table_dir or f"{warehouse_dir(spark)}/raw-archive-{digest}"
    add_to_archive(_files(spark, data_dir), table_dir)
    return read_archive(spark, table_dir)


def add_to_archive(files: DataFrame, table_dir: str) -> None:
    """Write the latest upload of each month that the archive lacks or holds an earlier one of."""
    keys = ["channel", "year", "month"]
    held = read_archive(files.sparkSession, table_dir).select(*keys, F.struct("uploaded_at", "file_id").alias("held"))
    newer = (latest_per_month(files).join(held, keys, "left")
             .filter(F.col("held").isNull() | (F.struct("uploaded_at", "file_id") > F.col("held")))
             .select(*ARCHIVE_COLUMNS).repartition(*keys).persist())
    if not newer.isEmpty():
        write_part(newer, table_dir, partition_by=keys)
    newer.unpersist()


def read_archive(spark: SparkSession, table_dir: str) -> DataFrame:
    """The archive: the latest upload per (channel, year, month) over all committed parts."""
    parts = read_parts(spark, table_dir, ARCHIVE_SCHEMA, partitioned=True)
    if parts is None:
        return spark.createDataFrame([], ARCHIVE_SCHEMA).select(*ARCHIVE_COLUMNS)
    return latest_of(parts.select(*ARCHIVE_COLUMNS))


def id_text(col: str):
    """ID column as report text: null gives '', a whole number written as a float loses '.0'."""
    s = F.col(col).cast("string")
    return F.coalesce(F.regexp_replace(s, r"^(-?\d+)\.0$", "$1"), F.lit(""))


def export_report_text_ids(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the customer RFM table as CSV with its ID columns as text."""
    table = rfm.build_rfm(customer_orders(spark, data_dir)).select(
        id_text("user_id").alias("user_id"), "username", "recency", "frequency", "monetary",
        id_text("last_order_id").alias("last_order_id")).persist()
    out_dir = out_dir or f"{warehouse_dir(spark)}/reports/customer_rfm-{uuid.uuid4().hex[:12]}"
    table.write.mode("errorifexists").option("header", True).option("emptyValue", "").csv(out_dir)
    return table
