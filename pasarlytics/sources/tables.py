"""Reading the stored tables and writing versioned, append-only or partitioned ones.

Tables a job rewrites (the order table, a records table) are kept as a folder of
versions: every write goes to a new ``v_<millis>_<id>`` sub-folder and becomes
current once Spark's job commit has written its ``_SUCCESS`` marker. Readers pick
the newest committed version, so a job stopped half-way leaves the table as it
was, and nothing is ever deleted by the library.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ORDER_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("order_ts", T.TimestampNTZType()),
    T.StructField("username", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("amount", T.DecimalType(18, 2)),
    T.StructField("channel", T.StringType()),
])
ORDER_COLUMNS = [f.name for f in ORDER_SCHEMA.fields]


def table_path(data_dir: str, name: str) -> str:
    """Path of a named Parquet table in a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               schema: T.StructType | str | None = None) -> DataFrame:
    """Read one Parquet table of a data folder, optionally with a fixed schema."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def load_orders(spark: SparkSession, path: str) -> DataFrame:
    """The stored order table with its fixed schema, rows without an order time dropped.

    The predicate is on the bare column, so it reaches the Parquet scan.
    """
    return spark.read.schema(ORDER_SCHEMA).parquet(path).filter(F.col("order_ts").isNotNull())


def empty_frame(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """An empty DataFrame with the given schema."""
    return spark.createDataFrame([], schema)


# ---------------------------------------------------------------- file system

def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, on any Hadoop-compatible file system."""
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath))


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder (empty if it does not exist)."""
    fs, hpath, _ = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath)]


# ---------------------------------------------------------------- versions

def committed_versions(spark: SparkSession, table_dir: str) -> list[str]:
    """Committed version folders of a versioned table, oldest first."""
    names = sorted(n for n in list_dir(spark, table_dir) if n.startswith("v_"))
    return [n for n in names if path_exists(spark, f"{table_dir}/{n}/_SUCCESS")]


def current_version(spark: SparkSession, table_dir: str) -> str | None:
    """Path of the newest committed version of a versioned table, or None."""
    versions = committed_versions(spark, table_dir)
    return f"{table_dir.rstrip('/')}/{versions[-1]}" if versions else None


def read_current(spark: SparkSession, table_dir: str, schema: T.StructType) -> DataFrame | None:
    """The newest committed version of a versioned table, or None if it has none."""
    path = current_version(spark, table_dir)
    if path is None:
        return None
    return spark.read.schema(schema).parquet(path)


def write_version(df: DataFrame, table_dir: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version; it becomes current when the write commits."""
    name = f"v_{int(time.time() * 1000):015d}_{uuid.uuid4().hex[:8]}"
    path = f"{table_dir.rstrip('/')}/{name}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def committed_parts(spark: SparkSession, table_dir: str) -> list[str]:
    """Committed append parts (``part_<millis>_<id>`` folders with ``_SUCCESS``), oldest first."""
    names = sorted(n for n in list_dir(spark, table_dir) if n.startswith("part_"))
    return [f"{table_dir.rstrip('/')}/{n}" for n in names if path_exists(spark, f"{table_dir}/{n}/_SUCCESS")]


def read_parts(spark: SparkSession, table_dir: str, schema: T.StructType,
               partitioned: bool = False) -> DataFrame | None:
    """All committed append parts of a table as one frame, or None if there are none.

    Unpartitioned parts are read in one scan. Parts written with ``partitionBy`` each
    have their own partition folders, so they are read one by one (partition columns
    recovered from the folder names) and unioned.
    """
    parts = committed_parts(spark, table_dir)
    if not parts:
        return None
    if not partitioned:
        return spark.read.schema(schema).parquet(*parts)
    frames = [spark.read.schema(schema).option("basePath", p).parquet(p) for p in parts]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def write_part(df: DataFrame, table_dir: str, partition_by: list[str] | None = None) -> str:
    """Append ``df`` as a new part; it becomes visible when Spark's job commit writes ``_SUCCESS``.

    Only the new rows are written, so an append costs the size of the batch, not of the
    table, and a failed write leaves no visible rows.
    """
    path = f"{table_dir.rstrip('/')}/part_{int(time.time() * 1000):015d}_{uuid.uuid4().hex[:8]}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def append_rows(df: DataFrame, table_dir: str) -> None:
    """Append rows to a plain append-only Parquet table (created if absent)."""
    df.write.mode("append").parquet(table_dir)


def read_appendable(spark: SparkSession, table_dir: str, schema: T.StructType) -> DataFrame:
    """An append-only table; a table not yet written reads as empty."""
    if not path_exists(spark, table_dir) or not any(
            n.endswith(".parquet") for n in list_dir(spark, table_dir)):
        return empty_frame(spark, schema)
    return spark.read.schema(schema).parquet(table_dir)
