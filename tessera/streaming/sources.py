"""Stream sources: lines arriving as files, tables replayed as a feed, topics.

All sources are Structured Streaming DataFrames.  Progress (which files or
offsets have been read) lives in the query's checkpoint, so a stopped query
resumes where it left off without reading anything twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.ordering import with_position

# Spark's row schema for records read from a message log.
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)


def text_lines_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
                      strip_cr: bool = False) -> DataFrame:
    """Newline-delimited UTF-8 text from files arriving in ``folder``: one
    row per line (``line``), empty lines included, without the LF that ends it.
    With ``strip_cr`` a CR before the LF belongs to the line end, not the line."""
    reader = spark.readStream.format("text").option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder).select((F.regexp_replace("value", "\r\\z", "") if strip_cr else F.col("value")).alias("line"))


def socket_lines_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a TCP text server (for interactive use; not fault tolerant)."""
    return spark.readStream.format("socket").option("host", host).option("port", port).load().withColumnRenamed(
        "value", "line"
    )


def table_files_stream(spark: SparkSession, folder: str, schema: T.StructType | str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows of Parquet files arriving in ``folder``."""
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)


def number_feed(table: DataFrame, order_col: str, rows_per_batch: int, cycles: int = 1) -> DataFrame:
    """``table`` numbered in ``order_col`` order into batches of
    ``rows_per_batch`` rows: ``batch_no`` = rank // rows_per_batch.

    With ``cycles`` above 1 the table is fed that many times in a row (a
    ``cycle`` column is added); a batch never spans two cycles, so the last
    batch of a cycle may be short.  The numbering is a distributed sort (see
    :func:`with_position`), so feeding a table of any size never ranks it in
    one task.
    """
    if rows_per_batch < 1 or cycles < 1:
        raise ValueError("rows_per_batch and cycles must be at least 1")
    ranked = with_position(table, [F.col(order_col).asc()], "_rank")
    in_cycle = F.floor((F.col("_rank") - 1) / F.lit(rows_per_batch)).cast("bigint")
    if cycles == 1:
        return ranked.withColumn("batch_no", in_cycle).drop("_rank")
    rows = ranked.count()
    per_cycle = -(-rows // rows_per_batch)
    repeated = ranked.withColumn("cycle", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(cycles - 1).cast("bigint"))))
    return repeated.withColumn("batch_no", F.col("cycle") * F.lit(per_cycle) + in_cycle).drop("_rank")


def stage_feed(feed: DataFrame, folder: str, batch_col: str, chunks: int) -> None:
    """Write a feed as Parquet files arriving in ``batch_col`` order.

    The feed is cut into ``chunks`` consecutive ranges of ``batch_col``,
    written one after another, so files appear in the folder in batch order
    (as they would from a live source).  Every file holds whole batches, so a
    file-stream query never splits a batch between micro-batches; how many
    files a range has follows its size.
    """
    quantiles = [i / chunks for i in range(1, chunks)]
    edges = feed.agg(F.percentile_approx(batch_col, quantiles, 10_000).alias("q")).first()["q"] if quantiles else []
    edges = sorted({e for e in (edges or []) if e is not None})
    lower = None
    for upper in edges + [None]:
        cond = F.lit(True)
        if lower is not None:
            cond = cond & (F.col(batch_col) > F.lit(lower))
        if upper is not None:
            cond = cond & (F.col(batch_col) <= F.lit(upper))
        part = feed.where(cond)
        part.repartition(batch_col).sortWithinPartitions(batch_col).write.mode("append").parquet(folder)
        lower = upper


def topics_stream(spark: SparkSession, topics: list[str], source: str = "kafka", path: str | None = None,
                  **options: str) -> DataFrame:
    """Records of ``topics`` (exact names) from the earliest position.

    With ``source="kafka"`` the broker connector is used (``options`` carry
    ``kafka.bootstrap.servers`` and the like).  Any other source is a file
    format holding records in the message-log row schema under ``path``,
    which lets the same job run over an exported log.
    """
    if source == "kafka":
        reader = spark.readStream.format("kafka").option("subscribe", ",".join(topics)).option(
            "startingOffsets", "earliest"
        )
        for k, v in options.items():
            reader = reader.option(k, v)
        return reader.load()
    if path is None:
        raise ValueError("a file-backed topic source needs a path")
    reader = spark.readStream.schema(TOPIC_SCHEMA).format(source)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load(path).where(F.col("topic").isin(topics))


def rate_draws(spark: SparkSession, draws: int, partitions: int | None = None) -> DataFrame:
    """A stream of ``draws`` sequence numbers (``value`` from 0) in one micro-batch."""
    reader = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", draws)
    if partitions:
        reader = reader.option("numPartitions", partitions)
    return reader.load().select(F.col("value").cast("bigint").alias("value"))
