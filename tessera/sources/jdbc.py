"""Tables held by another SQL system, read over JDBC.

A table is read as parallel range reads on a numeric column: the bounds come
from one ``min``/``max`` query, and Spark issues one range query per
partition.  Rows whose split column is null are read by the first partition,
so none are lost.  Queries run on the remote system; only their rows travel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _props(user: str | None, password: str | None, driver: str | None) -> dict[str, str]:
    props = {}
    if user is not None:
        props["user"] = user
    if password is not None:
        props["password"] = password
    if driver is not None:
        props["driver"] = driver
    return props


def remote_query(spark: SparkSession, url: str, query: str, user: str | None = None, password: str | None = None,
                 driver: str | None = None) -> DataFrame:
    """Rows of ``query`` run by the remote system (one connection)."""
    return spark.read.format("jdbc").option("url", url).option("query", query).options(
        **_props(user, password, driver)
    ).load()


def remote_count(spark: SparkSession, url: str, table: str, user: str | None = None, password: str | None = None,
                 driver: str | None = None) -> DataFrame:
    """One row ``row_count``: ``select count(1)`` run by the remote system."""
    rows = remote_query(spark, url, f"select count(1) as row_count from {table}", user, password, driver)
    return rows.selectExpr("cast(row_count as bigint) as row_count")


def partitioned_table(spark: SparkSession, url: str, table: str, split_column: str, partitions: int,
                      user: str | None = None, password: str | None = None, driver: str | None = None) -> DataFrame:
    """All rows of ``table``, read as ``partitions`` parallel ranges of ``split_column``."""
    bounds = remote_query(
        spark, url, f"select min({split_column}) as lo, max({split_column}) as hi from {table}", user, password, driver
    ).first()
    props = _props(user, password, driver)
    if bounds is None or bounds[0] is None:
        return spark.read.jdbc(url, table, properties=props)
    lo, hi = int(bounds[0]), int(bounds[1])
    return spark.read.jdbc(
        url, table, column=split_column, lowerBound=lo, upperBound=hi + 1,
        numPartitions=max(1, partitions), properties=props,
    )
