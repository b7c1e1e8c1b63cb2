"""The order table that uploads change: Parquet folders under one name, switched as a whole.

A table's folder holds numbered lists. The highest number tells which Parquet folders make up the table now; it may
name the table that uploads started from, which is never changed. A job writes its rows first and then the next list,
whose name can be taken only once. So readers see all of an upload or nothing, a stopped job leaves no rows behind, and
of two jobs at the same time one has to look again.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pasarlytics.sources.tables import ORDER_SCHEMA, list_dir, write_part

#: Session setting: the folder of the order table that all uploads add to and all reports read.
ORDERS_CONF = "pasarlytics.orders.dir"
STORED, IMPORTED = "stored", "imported"


@dataclass(frozen=True)
class OrderTable:
    """One state of the table: its number, and its Parquet folders by what they hold."""

    number: int
    folders: dict[str, str]

    def rows(self, spark: SparkSession, but: str | None = None) -> DataFrame:
        """All rows, also those without an order time, which keep their ids taken; without those of folder `but`."""
        return spark.read.schema(ORDER_SCHEMA).parquet(*[path for name, path in self.folders.items() if name != but])


def _list_name(number: int) -> str:
    return f"orders-{number:09d}.json"


def current_table(spark: SparkSession, table_dir: str, stored_path: str) -> OrderTable:
    """The newest state of the table; before the first upload that is the stored table alone."""
    names = [n for n in list_dir(spark, table_dir) if n.startswith("orders-") and n.endswith(".json")]
    if not names:
        return OrderTable(0, {STORED: stored_path})
    newest = max(names)
    text = spark.read.text(f"{table_dir.rstrip('/')}/{newest}", wholetext=True).first()["value"]
    return OrderTable(int(newest[len("orders-"):-len(".json")]), json.loads(text))


def switch_table(spark: SparkSession, table_dir: str, seen: OrderTable, folders: dict[str, str]) -> bool:
    """Make `folders` the table's next state. False if another job has changed the table since `seen`."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    hadoop = jvm.org.apache.hadoop.fs
    draft = hadoop.Path(f"{table_dir.rstrip('/')}/draft-{uuid.uuid4().hex}")
    final = hadoop.Path(draft.getParent(), _list_name(seen.number + 1))
    out = draft.getFileSystem(conf).create(draft, False)
    out.write(bytearray(json.dumps(folders, indent=1).encode()))
    out.close()
    # This kind of renaming refuses a name that exists; a plain one may overwrite it on a local file system.
    context = hadoop.FileContext.getFileContext(draft.getFileSystem(conf).getUri(), conf)
    refuse = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
    try:
        context.rename(draft, final, refuse)
    except Exception as error:
        if draft.getFileSystem(conf).exists(final):
            return False
        raise error
    return True


def compact_table(spark: SparkSession, table_dir: str, stored_path: str) -> OrderTable:
    """Write the stored rows and all uploads as one folder in order of time; imported rows stay apart.

    Many small uploads slow down readers. Folders that are no longer named are left to the owner of the file system.
    """
    while True:
        seen = current_table(spark, table_dir, stored_path)
        path = write_part(seen.rows(spark, but=IMPORTED).repartitionByRange("order_ts", "order_id"), table_dir)
        folders = {STORED: path} | {n: p for n, p in seen.folders.items() if n == IMPORTED}
        if switch_table(spark, table_dir, seen, folders):
            return OrderTable(seen.number + 1, folders)
