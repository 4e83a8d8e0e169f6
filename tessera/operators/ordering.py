"""Global ordering with a dense position column, without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the rows are range-partitioned and sorted (a distributed sort), each
row is tagged with its partition and its index inside the partition, and the
partition sizes (one small row per partition) are turned into starting
offsets.  The tagged rows are checkpointed to the shared checkpoint folder
first, so both uses of them see the same partitioning even after a task or an
executor is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import shared_root

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def with_position(df: DataFrame, order: list[Column | str], name: str = "pos") -> DataFrame:
    """Sort ``df`` by ``order`` and add ``name``, numbering rows from 1.

    Ties are numbered in an unspecified but stable order; give a total order
    when positions must be reproducible.
    """
    shared_root(df.sparkSession)
    cols = df.columns
    tagged = (
        df.orderBy(*order)
        .withColumn("_row_id", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_row_id"), _LOCAL_BITS))
        .withColumn("_local", F.col("_row_id").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
        .drop("_row_id")
        .checkpoint(eager=True)
    )
    # One row per partition: bounded by the partition count, not by the data.
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    return (
        tagged.join(F.broadcast(starts), "_part")
        .select((F.col("_start") + F.col("_local") + 1).cast("bigint").alias(name), *cols)
    )


def running_totals(df: DataFrame, group: str, order: list[str], value: str, total: str = "running_total") -> DataFrame:
    """``df`` with ``position``, from 1 within its ``group``, and the sum of ``value`` up to and including each row.

    ``group`` and ``order`` columns together give a total order and are never
    null.  Rows are divided by range, so a group that holds a third of them
    spreads over many tasks; each then adds what came before it.
    """
    shared_root(df.sparkSession)
    ranged = df.repartitionByRange(group, *order).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    so_far = Window.partitionBy("_part", group).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("_n", F.count(F.lit(1)).over(so_far)).withColumn("_sum", F.sum(value).over(so_far))
    earlier = Window.partitionBy("_group").orderBy("_in").rowsBetween(Window.unboundedPreceding, -1)
    pieces = ranged.groupBy(F.col("_part").alias("_in"), F.col(group).alias("_group")).agg(
        F.count(F.lit(1)).alias("_rows"), F.sum(value).alias("_total")
    )
    # Only a group that began in an earlier partition has something before it: at most one in each partition.
    before = pieces.select("_in", "_group", F.sum("_rows").over(earlier).alias("_n0"), F.sum("_total").over(earlier).alias("_sum0"))
    joined = local.join(
        F.broadcast(before.where("_n0 is not null")), (F.col("_part") == F.col("_in")) & (F.col(group) == F.col("_group")), "left"
    )
    return joined.select(
        *df.columns,
        (F.col("_n") + F.coalesce("_n0", F.lit(0))).alias("position"),
        (F.col("_sum") + F.coalesce("_sum0", F.lit(0))).alias(total),
    )


def with_next(df: DataFrame, group: list[str], order: str, name: str) -> DataFrame:
    """``df`` with the next greater ``order`` value of the same ``group`` as ``name``; null for the last one.

    ``order`` values are distinct within a group, and no column is null.  Rows
    are divided by range, so the rows of a large group spread over many tasks.
    """
    shared_root(df.sparkSession)
    ranged = df.repartitionByRange(*group, order).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    local = ranged.withColumn("_next", F.lead(order).over(Window.partitionBy("_part", *group).orderBy(order)))
    # What follows the last row of a partition is the first one of the next: one row for each partition.
    firsts = ranged.groupBy("_part").agg(F.min(F.struct(*group, order)).alias("_first"))
    following = firsts.select("_part", F.lead("_first").over(Window.orderBy("_part")).alias("_after"))
    same = F.struct(*group) == F.struct(*(F.col(f"_after.{g}").alias(g) for g in group))
    return local.join(F.broadcast(following), "_part").select(
        *df.columns, F.coalesce("_next", F.when(same, F.col(f"_after.{order}"))).alias(name)
    )
