"""Catalog tables: create, drop, list, describe, load, scan and count.

Tables are Parquet tables in the session catalog.  Their data lives in a new
folder below the shared root, so a re-created table never sees an earlier
table's files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import new_folder


def _ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def drop_table(spark: SparkSession, table: str) -> None:
    """Drop ``table``; no error when it does not exist."""
    spark.sql(f"DROP TABLE IF EXISTS {_ident(table)}")


def create_table(spark: SparkSession, table: str, columns_ddl: str, partition_by: str | None = None) -> bool:
    """Create an empty Parquet table unless it exists; True if created."""
    if spark.catalog.tableExists(table):
        return False
    location = new_folder(spark, f"table-{table}")
    divided = f"PARTITIONED BY ({_ident(partition_by)}) " if partition_by else ""
    spark.sql(f"CREATE TABLE {_ident(table)} ({columns_ddl}) USING parquet {divided}LOCATION '{location}'")
    return True


def list_tables(spark: SparkSession, pattern: str | None = None) -> DataFrame:
    """``namespace, tableName, isTemporary`` for the current database, only
    the names matching ``pattern`` (``*`` and ``|`` wildcards) when given."""
    if pattern is None:
        return spark.sql("SHOW TABLES")
    return spark.sql("SHOW TABLES LIKE '" + pattern.replace("'", "") + "'")


def describe_table(spark: SparkSession, table: str) -> DataFrame:
    """``col_name, data_type`` for each column of ``table``."""
    return spark.sql(f"DESCRIBE TABLE {_ident(table)}").select("col_name", "data_type")


def load_into(table: str, rows: DataFrame) -> None:
    """Append ``rows`` to ``table``, matching columns by position as INSERT does."""
    rows.write.insertInto(table)


def scan_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.table(table)


def count_rows(df: DataFrame) -> DataFrame:
    """One row: ``row_count``, the number of rows of ``df``."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def sum_by_key(df: DataFrame, group_col: str, sum_col: str) -> DataFrame:
    """Per distinct ``group_col`` (nulls form one group): 64-bit sum of
    ``sum_col`` as ``key_sum`` and ``row_count``; partial sums are combined
    map-side before the shuffle."""
    return df.groupBy(group_col).agg(
        F.sum(F.col(sum_col).cast("long")).alias("key_sum"), F.count(F.lit(1)).alias("row_count")
    )


def format_kv(df: DataFrame, key_col: str = "key", value_col: str = "value") -> DataFrame:
    """``text`` = ``Key: <key>, Value: <value>``, printing null as ``null``."""
    return df.select(F.format_string("Key: %s, Value: %s", F.col(key_col), F.col(value_col)).alias("text"))
