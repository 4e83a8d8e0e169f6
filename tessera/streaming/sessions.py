"""Sessions of accounts over a stream of import lines that never closes.

A record may arrive at any time, and a late one can join two sessions.  So no
session is kept as such: the state holds, for each account and half hour, the
first and last event time and the number of records.  Records of one half hour
are never more than 30 minutes apart, so they always share a session, and
sessions follow from these few rows whenever they are asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.functions.times import parse_instant
from tessera.streaming.jobs import batch_folder_sink, start_query, state_settings

EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
GAP = "30 minutes"


def timed_records(lines: DataFrame) -> DataFrame:
    """``account, event_time, digest`` of the ``line`` rows that have a readable event time."""
    parts = F.split("line", "\t", 3)
    time = F.get(parts, 1)
    return lines.where(parse_instant(time, EVENT_TIME_FORMAT).isNotNull()).select(
        F.get(parts, 0).alias("account"),
        # The filter leaves only times that a cast reads as well, which costs much less than parsing them again.
        F.concat(time, F.lit("Z")).try_cast("timestamp").alias("event_time"),
        F.unhex(F.md5(F.encode("line", "UTF-8"))).alias("digest"),
    )


def start_account_activity(lines: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
                           state_partitions: int | None = None) -> StreamingQuery:
    """Keep what :func:`account_sessions` needs of delimited ``line`` rows with an account and an event time.

    Lines without a readable time are left out.  Equal lines count once,
    however far apart they arrive: 16 bytes of each line stay in the state.
    Counting starts inside each task, so a busy account is no bottleneck.
    """
    activity = (
        timed_records(lines).dropDuplicates(["digest"])
        .groupBy("account", F.window("event_time", GAP).alias("slot"))
        .agg(F.min("event_time").alias("first"), F.max("event_time").alias("last"), F.count(F.lit(1)).alias("records"))
    )
    return start_query(activity, checkpoint, batch_folder_sink(out), mode="update", trigger=trigger,
                       settings=state_settings(lines.sparkSession, state_partitions))


def account_sessions(spark: SparkSession, checkpoint: str) -> DataFrame:
    """``account, session_start, session_end, records`` of all lines read so far.

    A session ends where more than 30 minutes pass without a record.  An
    account has at most 48 rows of state a day, however many records it has.
    """
    state = spark.read.format("statestore").load(checkpoint)
    slots = state.select("key.account", F.col("value.min").alias("first"), F.col("value.max").alias("last"),
                         F.col("value.count").alias("records"))
    in_time = Window.partitionBy("account").orderBy("first")
    pause = F.col("first") - F.lag("last").over(in_time)
    begins = F.coalesce(pause > F.expr(f"INTERVAL {GAP}"), F.lit(True))
    numbered = slots.withColumn("begins", begins).withColumn("session", F.count_if("begins").over(in_time))
    return numbered.groupBy("account", "session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("records").alias("records")
    ).drop("session")
