"""Date-partitioned folders (``.../dt=YYYY-MM-DD/...``).

Reading a date range filters on the partition column, so Spark prunes whole
folders from the file listing: files of other days are never opened.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DATE_COLUMN = "dt"


def day_of_path(path_col: str = "file_path", column: str = DATE_COLUMN) -> F.Column:
    """The ``YYYY-MM-DD`` day named by a ``dt=`` folder in a path, or null."""
    return F.nullif(F.regexp_extract(F.col(path_col), rf"(?:^|/){column}=([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})(?:/|$)", 1), F.lit(""))


def write_by_day(rows: DataFrame, root: str, path_col: str = "file_path", column: str = DATE_COLUMN) -> None:
    """Save ``rows`` as Parquet under ``root/dt=<day>/`` by the day in their path.

    Each task writes the days it holds, with no shuffle, so one busy day is
    written by many tasks rather than one.
    """
    rows.withColumn(column, day_of_path(path_col, column)).write.mode("errorifexists").partitionBy(column).parquet(root)


def read_date_range(spark: SparkSession, root: str, first_day: str, last_day: str, fmt: str = "parquet",
                    column: str = DATE_COLUMN) -> DataFrame:
    """Rows of the ``dt=`` folders from ``first_day`` to ``last_day`` inclusive."""
    lo, hi = dt.date.fromisoformat(first_day), dt.date.fromisoformat(last_day)
    if hi < lo:
        raise ValueError("last_day is before first_day")
    df = spark.read.format(fmt).option("basePath", root).load(root)
    return df.where(F.col(column).cast("date").between(F.lit(lo), F.lit(hi))).drop(column)
