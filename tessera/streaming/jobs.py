"""Streaming jobs: per-batch and running word counts, maps, unions, sinks.

Transformations are the same column expressions as the batch jobs.  Sinks
write each micro-batch to a folder named after its batch id with overwrite,
so a batch that is delivered again after a failure replaces its own output
instead of doubling it (``foreachBatch`` is at-least-once).
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState

from tessera.functions.codec import utf8_text
from tessera.functions.tokens import tokens
from tessera.operators.ordering import with_position
from tessera.operators.text import batch_word_counts
from tessera.session import session_settings

OFFSET_BLOCK, OFFSET_LANES = 1_000, 16


def start_query(df: DataFrame, checkpoint: str, sink: Callable[[DataFrame, int], None], mode: str = "append",
                trigger: dict | None = None, name: str | None = None,
                settings: dict[str, str] | None = None) -> StreamingQuery:
    """Start ``df`` as a checkpointed query whose micro-batches go to ``sink``;
    by default it processes what is available now and stops."""
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(sink)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    with session_settings(df.sparkSession, settings or {}):
        return writer.start()


def state_settings(spark: SparkSession, state_partitions: int | None = None) -> dict[str, str]:
    """Settings for a stateful query: RocksDB state unless the session chose a
    provider (running counts grow with the vocabulary and never expire, so
    they must not have to fit in executor memory), and optionally the number
    of state partitions, which is fixed by the query's first run."""
    settings = {}
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        settings[key] = ROCKSDB_PROVIDER
    if state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    return settings


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a query started with an ``availableNow`` trigger to finish."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def batch_folder_sink(out: str, preview_rows: int = 0, fmt: str = "parquet") -> Callable[[DataFrame, int], None]:
    """Sink writing each micro-batch to ``out/epoch=<id>`` (overwrite).

    With ``preview_rows`` the first rows of each batch are also printed.
    """

    def sink(batch: DataFrame, epoch_id: int) -> None:
        target = f"{out}/epoch={epoch_id}"
        batch.write.mode("overwrite").format(fmt).save(target)
        if preview_rows:
            # Read back from the written batch rather than computing it again.
            batch.sparkSession.read.format(fmt).load(target).show(preview_rows, truncate=False)

    return sink


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _print_rows(rows) -> None:
    import sys

    for row in rows:
        print("\t".join("null" if v is None else str(v) for v in row), file=sys.stderr)


def print_sink(out: str, text_col: str, prefix: str = "") -> Callable[[DataFrame, int], None]:
    """Sink printing every record on the executors (one line per record on
    standard error, so it lands in the executor logs) and saving the batch
    under ``out/epoch=<id>``."""

    def emit(rows) -> None:
        import sys

        for row in rows:
            print(f"{prefix}{row[text_col]}", file=sys.stderr)

    def sink(batch: DataFrame, epoch_id: int) -> None:
        folder = f"{out}/epoch={epoch_id}"
        batch.write.mode("overwrite").parquet(folder)
        batch.sparkSession.read.schema(batch.schema).parquet(folder).select(text_col).foreachPartition(emit)

    return sink


def add_suffix(stream: DataFrame, text_col: str = "line", suffix: str = "!", out_col: str = "excl_sentence") -> DataFrame:
    """Append ``suffix`` to each sentence."""
    return stream.withColumn(out_col, F.concat(F.col(text_col), F.lit(suffix)))


def union_streams(streams: list[DataFrame]) -> DataFrame:
    """One stream holding every row of ``streams`` (duplicates kept)."""
    merged = streams[0]
    for s in streams[1:]:
        merged = merged.unionByName(s)
    return merged


def rebalance(stream: DataFrame, partitions: int, key: str | None = None) -> DataFrame:
    """Spread each micro-batch over ``partitions`` tasks, evenly or by ``key``."""
    return stream.repartition(partitions, key) if key else stream.repartition(partitions)


def spread_evenly(stream: DataFrame, tasks: int, id_col: str) -> DataFrame:
    """Deal records to ``tasks`` tasks by a hash of their unique ``id_col`` and add the ``task`` each went to.

    The shares are even however few records arrive at a time and whatever
    they contain; dealing in turn would begin anew with every batch.
    """
    task = F.pmod(F.xxhash64(id_col), F.lit(tasks)).cast("int")
    return stream.withColumn("task", task).repartitionById(tasks, "task")


def match_requests(stream: DataFrame, requests: DataFrame, text_col: str = "line", words_col: str = "words") -> DataFrame:
    """``request_id`` and the columns of ``stream`` for each line that contains all words of a request.

    Words are split at spaces and compared exactly.  Each request waits under
    its longest word, which is seldom the most common one, and a line that has
    it is compared with the whole request.  So no state is kept, and a line's
    matches leave in the micro-batch in which it arrives.
    """
    asked = requests.select("request_id", F.array_distinct(tokens(F.col(words_col), "space_nonempty")).alias("_asked"))
    longest = F.array_max(F.transform("_asked", lambda w: F.struct(F.length(w).alias("n"), w.alias("word"))))
    waiting = asked.where(F.size("_asked") > 0).withColumn("_word", longest["word"])
    found = stream.withColumn("_found", F.array_distinct(tokens(F.col(text_col), "space_nonempty")))
    met = found.select("*", F.explode("_found").alias("_word")).join(waiting, "_word")
    return met.where(F.size(F.array_except("_asked", "_found")) == 0).select("request_id", *stream.columns)


def batch_counts(batch: DataFrame, batch_col: str, text_col: str = "line", mode: str = "space") -> DataFrame:
    """Word counts inside one micro-batch, grouped by the batch column."""
    return batch_word_counts(batch, batch_col, text_col, mode)


def start_batch_word_counts(stream: DataFrame, out: str, checkpoint: str, batch_col: str = "batch_id",
                            preview_rows: int = 10, trigger: dict | None = None) -> StreamingQuery:
    """Count space-split words within each batch; nothing carries over.

    Each micro-batch is counted on its own and written to
    ``out/epoch=<id>``; the first ``preview_rows`` counts are printed.
    """

    def sink(batch: DataFrame, epoch_id: int) -> None:
        target = f"{out}/epoch={epoch_id}"
        batch_counts(batch, batch_col).write.mode("overwrite").parquet(target)
        if preview_rows:
            # The first counts are read back from the written batch, not recomputed.
            batch.sparkSession.read.parquet(target).show(preview_rows, truncate=False)

    return start_query(stream, checkpoint, sink, trigger=trigger)


def start_partition_text_sink(stream: DataFrame, out: str, checkpoint: str, batch_col: str = "batch_id",
                              trigger: dict | None = None) -> StreamingQuery:
    """Per-batch word counts handed to one writer per partition as
    ``word : count`` lines, saved under ``out/epoch=<id>``."""

    def sink(batch: DataFrame, epoch_id: int) -> None:
        counts = batch_counts(batch, batch_col)
        lines = counts.select(
            F.col(batch_col), F.concat(F.col("word"), F.lit(" : "), F.col("count").cast("string")).alias("text")
        )
        lines.write.mode("overwrite").parquet(f"{out}/epoch={epoch_id}")

    return start_query(stream, checkpoint, sink, trigger=trigger)


def start_preview(stream: DataFrame, out: str, checkpoint: str, batch_col: str = "batch_id", rows: int = 10,
                  order_col: str = "seq", trigger: dict | None = None) -> StreamingQuery:
    """Show at most ``rows`` rows of each batch (rows sharing ``batch_col``),
    printing them and saving them under ``out/epoch=<id>``."""

    def sink(batch: DataFrame, epoch_id: int) -> None:
        # row_number() <= rows is planned with a partial group limit before the
        # shuffle, so a huge batch sends at most `rows` rows per task onwards.
        first = Window.partitionBy(batch_col).orderBy(order_col)
        shown = batch.withColumn("_n", F.row_number().over(first)).where(F.col("_n") <= rows).drop("_n")
        target = f"{out}/epoch={epoch_id}"
        shown.write.mode("overwrite").parquet(target)
        # Printed by the executors, so no batch passes through the driver.
        batch.sparkSession.read.parquet(target).foreachPartition(_print_rows)

    return start_query(stream, checkpoint, sink, trigger=trigger)


def number_rows(table: DataFrame, order_col: str) -> DataFrame:
    """``table`` with ``row_index`` from 0 in ``order_col`` order (distributed sort)."""
    return with_position(table, [F.col(order_col).asc()], "_pos").withColumn(
        "row_index", F.col("_pos") - 1
    ).drop("_pos")


def draw_rows(draws: DataFrame, numbered: DataFrame, n: int, seed: int) -> DataFrame:
    """For each draw (``value`` from a rate source) one row of ``numbered``
    chosen uniformly with replacement: ``draw_no`` plus that row's columns.

    The choice is a seeded hash of the draw number modulo ``n``, so a rerun
    with the same seed draws the same rows.  The table side is joined like
    any static table: broadcast only if adaptive execution finds it small.
    """
    if n < 1:
        raise ValueError("cannot draw from an empty table")
    picks = draws.select(
        F.col("value").alias("draw_no"),
        F.pmod(F.xxhash64(F.col("value"), F.lit(seed)), F.lit(n)).alias("row_index"),
    )
    return picks.join(numbered, "row_index").drop("row_index")


def start_running_word_counts(stream: DataFrame, out: str, checkpoint: str, text_col: str = "line",
                              mode: str = "space_nonempty", trigger: dict | None = None,
                              state_partitions: int | None = None) -> StreamingQuery:
    """Keep a cumulative 64-bit count per word across all batches.

    The counts are state of a streaming aggregation, saved in the checkpoint
    (see :func:`state_settings`); each batch emits the words whose counts
    changed to ``out/epoch=<id>``.
    """
    words = stream.select(F.explode(tokens(F.col(text_col), mode)).alias("word"))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    return start_query(counts, checkpoint, batch_folder_sink(out), mode="update", trigger=trigger,
                       settings=state_settings(stream.sparkSession, state_partitions))


def running_counts_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """``word, count``: the current state of a running word count, read from its checkpoint."""
    state = spark.read.format("statestore").load(checkpoint)
    return state.select(F.col("key.word").alias("word"), F.col("value.count").alias("count"))


def lookup_counts(counts: DataFrame, requests: DataFrame, id_col: str = "request_id", words_col: str = "words",
                  mode: str = "space_nonempty") -> DataFrame:
    """``request_id, position, word, count`` for every word of every request;
    words never counted answer 0."""
    asked = requests.select(
        F.col(id_col).alias("request_id"), F.posexplode(tokens(F.col(words_col), mode)).alias("position", "word")
    ).withColumn("position", F.col("position").cast("int"))
    return asked.join(counts, "word", "left").select(
        "request_id", "position", "word", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")
    )


def start_lateness_by_minute(stream: DataFrame, out: str, checkpoint: str, sent_col: str = "sent_at",
                             arrived_col: str = "arrived_at", late_after_ms: int = 60_000,
                             trigger: dict | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Per arrival minute: ``lines`` and ``late_lines`` (sent more than
    ``late_after_ms`` before they arrived), as an event-time window on the
    arrival time.

    Every minute stays open, at one small row of state, so lines that are read
    out of order count however late they come.  Updated minutes are
    written after each batch; :func:`latest_minute_counts` reads the result.
    """
    late = (F.unix_millis(F.col(arrived_col)) - F.unix_millis(F.col(sent_col))) > F.lit(late_after_ms)
    per_minute = (
        stream.groupBy(F.window(F.col(arrived_col), "1 minute"))
        .agg(F.count(F.lit(1)).alias("lines"), F.count_if(late).alias("late_lines"))
        .select(F.unix_millis(F.col("window.start")).alias("minute_start_ms"), "lines", "late_lines")
    )
    return start_query(per_minute, checkpoint, batch_folder_sink(out), mode="update", trigger=trigger,
                       settings=state_settings(stream.sparkSession, state_partitions))


def latest_minute_counts(spark: SparkSession, out: str) -> DataFrame:
    """Final counts per minute from the updates written by
    :func:`start_lateness_by_minute`; counts only grow, so the latest update
    of a minute is its largest."""
    updates = spark.read.parquet(out)
    return updates.groupBy("minute_start_ms").agg(F.max("lines").alias("lines"), F.max("late_lines").alias("late_lines"))


def start_hourly_word_counts(stream: DataFrame, out: str, checkpoint: str, time_col: str = "sent_at",
                             text_col: str = "line", trigger: dict | None = None,
                             state_partitions: int | None = None) -> StreamingQuery:
    """Keep a count per word and UTC hour of ``time_col``, however late a line arrives.

    Each batch emits the counts it changed; :func:`trending_words` ranks the state.
    """
    words = stream.select(time_col, F.explode(tokens(F.col(text_col), "space_nonempty")).alias("word"))
    counts = words.groupBy(F.window(time_col, "1 hour"), "word").agg(F.count(F.lit(1)).alias("count"))
    return start_query(counts, checkpoint, batch_folder_sink(out), mode="update", trigger=trigger,
                       settings=state_settings(stream.sparkSession, state_partitions))


def trending_words(spark: SparkSession, checkpoint: str, k: int = 10) -> DataFrame:
    """``hour_start, rank, word, count``: the ``k`` most frequent words of each hour, ties in byte order."""
    counts = spark.read.format("statestore").load(checkpoint).select(
        F.col("key.window.start").alias("hour_start"), F.col("key.word").alias("word"), F.col("value.count").alias("count")
    )
    order = Window.partitionBy("hour_start").orderBy(F.desc("count"), "word")
    ranked = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("hour_start", "rank", "word", "count")


def start_latest_values(records: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
                        state_partitions: int | None = None) -> StreamingQuery:
    """Keep the record of greatest offset per topic, partition and key; records without a key are left out.

    Repeated records change nothing.  :func:`latest_values` reads the table.
    """
    keyed = records.where(F.col("key").isNotNull())
    latest = keyed.groupBy("topic", "partition", "key").agg(F.max(F.struct("offset", "value")).alias("latest"))
    return start_query(latest, checkpoint, batch_folder_sink(out), mode="update", trigger=trigger,
                       settings=state_settings(records.sparkSession, state_partitions))


def latest_values(spark: SparkSession, checkpoint: str) -> DataFrame:
    """``topic, partition, key, offset, value`` of every key whose latest value isn't null."""
    state = spark.read.format("statestore").load(checkpoint)
    return state.select("key.topic", "key.partition", "key.key", "value.max.offset", "value.max.value").where(
        F.col("value").isNotNull()
    )


def topic_records_as_text(records: DataFrame) -> DataFrame:
    """``topic, partition, offset, key, value`` with key and value decoded from UTF-8."""
    return records.select(
        "topic", "partition", "offset",
        utf8_text(F.col("key")).alias("key"), utf8_text(F.col("value")).alias("value"),
    )


def _unseen(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Rows whose ``place`` no earlier row had; the state holds the places seen as ranges."""
    starts, ends = (np.array(x, dtype=np.int64) for x in (state.get if state.exists else ([], [])))
    for rows in batches:
        places, first = np.unique(rows["place"].to_numpy(), return_index=True)
        before = np.searchsorted(starts, places, side="right") - 1
        new = before < 0
        new[~new] = places[~new] >= ends[before[~new]]
        yield rows.iloc[np.sort(first[new])].drop(columns=["lane", "place"])
        # Each new place is a range of its own; ranges that touch become one.
        starts, ends = (np.sort(np.concatenate([x, places[new] + i])) for i, x in enumerate((starts, ends)))
        gap = starts[1:] > ends[:-1]
        starts, ends = starts[np.append(True, gap)[: len(starts)]], ends[np.append(gap, True)[: len(ends)]]
    state.update((starts.tolist(), ends.tolist()))


def each_record_once(records: DataFrame) -> DataFrame:
    """``records`` of a stream without those whose topic, partition and offset came before, at any time.

    The offsets seen are kept as ranges, so the state of a partition grows with
    the gaps in its offsets and not with its records.  Blocks of offsets are
    dealt to lanes, which spread a busy partition over tasks.
    """
    block, within = F.floor(F.col("offset") / OFFSET_BLOCK), F.pmod(F.col("offset"), F.lit(OFFSET_BLOCK))
    laned = records.withColumn("lane", F.pmod(block, F.lit(OFFSET_LANES)).cast("int")).withColumn(
        "place", (F.floor(block / OFFSET_LANES) * OFFSET_BLOCK + within).cast("bigint")
    )
    return laned.groupBy("topic", "partition", "lane").applyInPandasWithState(
        _unseen, records.schema, "starts array<long>, ends array<long>", "append", "NoTimeout"
    )


def start_topic_copy(records: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
                     state_partitions: int | None = None, repeats: bool = True) -> StreamingQuery:
    """Consume topic records as text.

    With ``repeats`` each record is kept once per (topic, partition, offset)
    even when the log delivers it again, however late.  A broker delivers each
    offset once and needs no such check.
    """
    once = each_record_once(records) if repeats else records
    return start_query(topic_records_as_text(once), checkpoint, batch_folder_sink(out), trigger=trigger,
                       settings=state_settings(records.sparkSession, state_partitions))


def start_topic_word_counts(records: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
                            state_partitions: int | None = None, repeats: bool = True) -> StreamingQuery:
    """Running word counts over the values of topic records; see :func:`start_topic_copy` for ``repeats``."""
    once = each_record_once(records) if repeats else records
    text = once.select(utf8_text(F.col("value")).alias("line")).where(F.col("line").isNotNull())
    return start_running_word_counts(text, out, checkpoint, trigger=trigger, state_partitions=state_partitions)


def publish_records(lines: DataFrame, topic: str, sink: str = "kafka", path: str | None = None, **options: str) -> None:
    """Publish each line as a keyless record of ``topic``.

    With the broker connector the producer waits for all replicas
    (``kafka.acks=all``) and does not retry, so a failed send fails the job.
    Any other ``sink`` is a file format that receives the records in the
    message-log row schema.
    """
    records = lines.select(
        F.lit(topic).alias("topic"), F.lit(None).cast("binary").alias("key"), F.encode(F.col("line"), "UTF-8").alias("value")
    )
    if sink == "kafka":
        writer = records.write.format("kafka").option("kafka.acks", "all").option("kafka.retries", "0")
        for k, v in options.items():
            writer = writer.option(k, v)
        writer.save()
        return
    if path is None:
        raise ValueError("a file-backed topic sink needs a path")
    records.write.mode("append").format(sink).save(path)


def start_stream_import(stream: DataFrame, table: str, families: list[str], rejects: str, checkpoint: str,
                        opts=None, trigger: dict | None = None) -> StreamingQuery:
    """Import delimited lines (``file_path, line_offset, line``) as they
    arrive: each micro-batch is appended to cell table ``table`` and its
    bad lines are written to ``rejects/epoch=<id>``.

    The ingest clock is fixed for the stream, so a resent line maps to the
    same cell.  A batch replayed after a failure is applied once.  Changes are
    merged as the stream goes on, so their number stays bounded.
    """
    from tessera.operators import cells as cellops
    from tessera.operators import ingest

    opts = opts or ingest.ImportOptions()
    spec = opts.key_spec()
    if opts.family not in families:
        raise ValueError(f"family {opts.family!r} is not declared for table {table}")
    spark = stream.sparkSession
    cellops.create_cell_table(spark, table, families)
    feed = hashlib.md5(checkpoint.encode("utf-8")).hexdigest()[:12]

    def sink(batch: DataFrame, epoch_id: int) -> None:
        annotated = ingest.annotate(batch, spec, opts.ingest_ms)
        ingest.import_annotated(annotated, table, opts, f"{rejects}/epoch={epoch_id}", feed=(feed, epoch_id))
        cellops.tidy(spark, table)

    return start_query(stream, checkpoint, sink, trigger=trigger)
