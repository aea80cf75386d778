"""Readers for a data directory with one ``<table>.parquet`` file or directory per table."""

from pyspark.sql import DataFrame, SparkSession

from pairday.operators.orders import filter_archived_orders
from pairday.schemas import RECORD_ID, TABLE_SCHEMAS
from pairday.storage import Folder


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, using its schema from ``TABLE_SCHEMAS`` if one is defined."""
    reader = (
        spark.read.schema(TABLE_SCHEMAS[name]) if name in TABLE_SCHEMAS else spark.read
    )
    return reader.parquet(table_path(data_dir, name))


def read_for_decoding(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of encoded orders, repartitioning if the scan would leave most cores idle.

    Orders compress so well that a few megabytes of Parquet take seconds to decode.
    """
    df = read_table(spark, data_dir, name)
    if not Folder(spark, table_path(data_dir, name)).is_read_by_few_tasks():
        return df
    id_cols = [column for column in df.columns if column in (*RECORD_ID, "payload_id")]
    return df.repartition(spark.sparkContext.defaultParallelism, *id_cols)


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived orders without deduplicating them."""
    return filter_archived_orders(read_table(spark, data_dir, "order_history"))
