"""Streaming jobs over small staged feeds, including restarts from checkpoints."""

from __future__ import annotations

import os
from collections import Counter

import pandas as pd
from pyspark.sql import functions as F

from tessera.functions.times import parse_instant
from tessera.streaming import jobs, sessions, sources

SENTENCES = [
    "the cow jumped over the moon",
    "the man went to the store and bought some candy",
    "four score and seven years ago",
    "how many apples can you eat",
]
FEED_SCHEMA = "seq long, line string, batch_no long"


def _feed(spark, lines, rows_per_batch=3):
    table = spark.createDataFrame(list(enumerate(lines)), "seq long, line string")
    return sources.number_feed(table, "seq", rows_per_batch)


def test_fixed_batches_number_rows_in_threes(spark):
    rows = _feed(spark, SENTENCES * 2).orderBy("seq").collect()
    assert [r.batch_no for r in rows] == [0, 0, 0, 1, 1, 1, 2, 2]


def test_cycles_never_share_a_batch(spark):
    table = spark.createDataFrame(list(enumerate(SENTENCES)), "seq long, line string")
    rows = sources.number_feed(table, "seq", 3, cycles=2).orderBy("batch_no", "seq").collect()
    assert [(r.cycle, r.batch_no, r.seq) for r in rows] == [
        (0, 0, 0), (0, 0, 1), (0, 0, 2), (0, 1, 3), (1, 2, 0), (1, 2, 1), (1, 2, 2), (1, 3, 3)
    ]


def test_running_counts_survive_a_restart(spark, scratch_dir):
    feed = _feed(spark, SENTENCES * 2)
    folder, out, ck = (os.path.join(scratch_dir, p) for p in ("in", "out", "ck"))
    for wave in (feed.where("batch_no < 2"), feed.where("batch_no >= 2")):
        sources.stage_feed(wave, folder, "batch_no", 2)
        stream = sources.table_files_stream(spark, folder, FEED_SCHEMA, max_files_per_trigger=1)
        jobs.run_to_end(jobs.start_running_word_counts(stream, out, ck))
    counts = {r.word: r["count"] for r in jobs.running_counts_state(spark, ck).collect()}
    assert len(counts) == 24 and counts["the"] == 8 and counts["and"] == 4 and counts["cow"] == 2
    requests = spark.createDataFrame([(1, "cat dog the man"), (2, "THE  the")], "request_id long, words string")
    answers = sorted(tuple(r) for r in jobs.lookup_counts(jobs.running_counts_state(spark, ck), requests).collect())
    assert answers == [(1, 0, "cat", 0), (1, 1, "dog", 0), (1, 2, "the", 8), (1, 3, "man", 2),
                       (2, 0, "THE", 0), (2, 1, "the", 8)]


def test_batch_counts_do_not_carry_over(spark, scratch_dir):
    table = spark.createDataFrame(
        [(0, 0, "a b"), (1, 0, " a"), (2, 1, "a"), (3, 1, "")], "seq long, batch_id long, line string"
    )
    folder, out, ck = (os.path.join(scratch_dir, p) for p in ("in", "out", "ck"))
    sources.stage_feed(table, folder, "batch_id", 2)
    stream = sources.table_files_stream(spark, folder, "seq long, batch_id long, line string", 1)
    jobs.run_to_end(jobs.start_batch_word_counts(stream, out, ck, preview_rows=0))
    got = sorted(tuple(r) for r in spark.read.parquet(out).select("batch_id", "word", "count").collect())
    assert got == [(0, "", 1), (0, "a", 2), (0, "b", 1), (1, "", 1), (1, "a", 1)]


def test_text_source_reads_each_file_once(spark, scratch_dir):
    folder, out, ck = (os.path.join(scratch_dir, p) for p in ("in", "out", "ck"))
    os.makedirs(folder)
    for i, body in enumerate(["x\n\ny\n", "z\n", "w\r\n"]):
        with open(os.path.join(folder, f"f{i}.txt"), "w", encoding="utf-8", newline="") as fh:
            fh.write(body)
        stream = sources.text_lines_stream(spark, folder, strip_cr=True)
        jobs.run_to_end(jobs.start_query(stream, ck, jobs.batch_folder_sink(out)))
    assert sorted(r.line for r in spark.read.parquet(out).collect()) == ["", "w", "x", "y", "z"]


def test_union_keeps_duplicates(spark, scratch_dir):
    streams = []
    for name in ("a", "b", "c"):
        folder = os.path.join(scratch_dir, name)
        rows = spark.createDataFrame([(name, 0, "i love learning spark"), (name, 0, "aaa bbb ccc spark")],
                                     "stream_id string, batch_id long, line string")
        sources.stage_feed(rows, folder, "batch_id", 1)
        streams.append(sources.table_files_stream(spark, folder, "stream_id string, batch_id long, line string"))
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    jobs.run_to_end(jobs.start_batch_word_counts(jobs.union_streams(streams), out, ck, preview_rows=0))
    counts = {r.word: r["count"] for r in spark.read.parquet(out).collect()}
    assert counts["spark"] == 6 and counts["love"] == 3


def test_sampling_is_uniform_and_repeatable(spark, scratch_dir):
    n, draws = 50, 20000
    table = spark.createDataFrame([(i, f"s{i}") for i in range(n)], "seq long, line string")
    numbered = jobs.number_rows(table, "seq")
    results = []
    for run in ("one", "two"):
        out, ck = os.path.join(scratch_dir, run), os.path.join(scratch_dir, "ck-" + run)
        sampled = jobs.add_suffix(jobs.draw_rows(sources.rate_draws(spark, draws), numbered, n, 7))
        jobs.run_to_end(jobs.start_query(sampled, ck, jobs.batch_folder_sink(out)))
        results.append(sorted((r.draw_no, r.excl_sentence) for r in spark.read.parquet(out).collect()))
    assert results[0] == results[1] and len(results[0]) == draws
    hist = Counter(s for _, s in results[0])
    assert set(hist) <= {f"s{i}!" for i in range(n)}
    p = 1 / n
    bound = 4 * (p * (1 - p) / draws) ** 0.5
    assert all(abs(c / draws - p) <= bound for c in hist.values())
    # A fixed subset of the entries (the first ten) is drawn in proportion too.
    share = sum(hist[f"s{i}!"] for i in range(10)) / draws
    assert abs(share - 0.2) <= 4 * (0.2 * 0.8 / draws) ** 0.5


def test_topic_records_are_decoded_and_deduplicated(spark, scratch_dir):
    log = os.path.join(scratch_dir, "log")
    rows = [
        (None, b"a b", "test", 0, 0), (None, b"a b", "test", 0, 0), (b"k", b"\xffa", "connect-test", 1, 0),
        (None, b"c", "Test", 0, 0), (None, None, "test", 0, 1),
    ]
    df = spark.createDataFrame(
        [(bytearray(k) if k else None, bytearray(v) if v else None, t, p, o) for k, v, t, p, o in rows],
        "key binary, value binary, topic string, partition int, offset long",
    ).withColumn("timestamp", F.to_timestamp(F.lit("2016-12-21 00:00:00")))
    df.write.parquet(log)
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    stream = sources.topics_stream(spark, ["connect-test", "test"], source="parquet", path=log)
    jobs.run_to_end(jobs.start_topic_copy(stream, out, ck))
    got = sorted((r.topic, r.partition, r.offset, r.key, r.value) for r in spark.read.parquet(out).collect())
    assert [g[:3] for g in got] == [("connect-test", 1, 0), ("test", 0, 0), ("test", 0, 1)]
    assert got[0][3] == "k" and got[0][4].endswith("a") and "�" in got[0][4]
    assert got[2][4] is None


def test_rebalance_by_key_keeps_a_key_in_one_partition(spark):
    rows = [(f"feed_{i % 3}", i, f"line {i}") for i in range(300)]
    df = spark.createDataFrame(rows, "stream_id string, seq long, line string")
    by_key = jobs.rebalance(df, 8, "stream_id").withColumn("pid", F.spark_partition_id())
    assert by_key.rdd.getNumPartitions() == 8
    spread = {r.stream_id: r.n for r in by_key.groupBy("stream_id").agg(F.countDistinct("pid").alias("n")).collect()}
    assert spread == {"feed_0": 1, "feed_1": 1, "feed_2": 1}
    even = jobs.rebalance(df, 8).withColumn("pid", F.spark_partition_id())
    sizes = [r["count"] for r in even.groupBy("pid").count().collect()]
    # Round robin from each input partition: sizes differ by at most one row per input partition.
    assert len(sizes) == 8 and max(sizes) - min(sizes) <= df.rdd.getNumPartitions()
    assert sorted(tuple(r) for r in even.drop("pid").collect()) == sorted(rows)


def test_latest_values_follow_offsets_and_deletions(spark, scratch_dir):
    folder, out, ck = (os.path.join(scratch_dir, p) for p in ("log", "out", "ck"))
    rows = [  # key, value, partition, offset
        ("a", "old", 0, 0), ("a", "new", 0, 2), ("b", "x", 0, 1), ("c", "", 1, 0), (None, "no key", 0, 3),
        ("b", None, 0, 4), ("a", "old", 0, 0), ("a", "elsewhere", 1, 1), ("", "empty key", 0, 5),
    ]
    for wave in (rows[:5], rows[5:]):
        log = spark.createDataFrame(wave, "key string, value string, partition int, offset long").select(
            F.col("key").cast("binary"), F.col("value").cast("binary"), F.lit("t").alias("topic"), "partition", "offset",
            F.timestamp_millis(F.lit(0)).alias("timestamp"),
        )
        log.write.mode("append").parquet(folder)
        jobs.run_to_end(jobs.start_latest_values(sources.topics_stream(spark, ["t"], "parquet", folder), out, ck))
    got = {(r.partition, bytes(r.key), r.offset, bytes(r.value)) for r in jobs.latest_values(spark, ck).collect()}
    assert got == {(0, b"a", 2, b"new"), (1, b"c", 0, b""), (1, b"a", 1, b"elsewhere"), (0, b"", 5, b"empty key")}


def test_trending_words_count_late_lines_in_their_hour(spark, scratch_dir):
    folder, out, ck = (os.path.join(scratch_dir, p) for p in ("in", "out", "ck"))
    hour = 3_600_000
    for wave in ([(0, "b a a"), (hour, "c"), (5 * hour, "d")], [(hour - 1, "b c"), (2 * hour, " ")]):
        lines = spark.createDataFrame(wave, "ms long, line string").select(F.timestamp_millis("ms").alias("sent_at"), "line")
        lines.write.mode("append").parquet(folder)
        stream = sources.table_files_stream(spark, folder, "sent_at timestamp, line string")
        jobs.run_to_end(jobs.start_hourly_word_counts(stream, out, ck))
    top = jobs.trending_words(spark, ck, k=2).select(F.unix_millis("hour_start"), "rank", "word", "count")
    assert sorted(tuple(r) for r in top.collect()) == [
        (0, 1, "a", 2), (0, 2, "b", 2), (hour, 1, "c", 1), (5 * hour, 1, "d", 1)
    ]


def test_records_are_processed_by_the_task_they_report(spark, scratch_dir):
    folder, out, ck = (os.path.join(scratch_dir, p) for p in ("in", "out", "ck"))
    for wave in range(3):
        spark.range(wave * 400, wave * 400 + 400).select(F.col("id").alias("seq"), F.lit("same").alias("line")).write.mode("append").parquet(folder)
    stream = sources.table_files_stream(spark, folder, "seq long, line string", max_files_per_trigger=2)
    spread = jobs.spread_evenly(stream, 3, "seq").withColumn("partition", F.spark_partition_id())
    jobs.run_to_end(jobs.start_query(spread, ck, jobs.batch_folder_sink(out)))
    shares = spark.read.parquet(out).groupBy("task", "partition").count().collect()
    assert sorted((r.task, r.partition) for r in shares) == [(0, 0), (1, 1), (2, 2)]
    assert sum(r["count"] for r in shares) == 1200 and all(330 < r["count"] < 470 for r in shares)


def test_seen_offsets_are_kept_as_ranges():
    class State:
        exists, get = False, None

        def update(self, value):
            self.exists, self.get = True, value

    state, kept = State(), []
    for places in ([0, 1, 2, 2], [5, 1, 7], [], [3, 4, 5], [6, 9, 6]):
        rows = pd.DataFrame({"lane": 0, "place": pd.Series(places, dtype="int64"), "value": [f"{p}" for p in places]})
        kept += [list(r["value"]) for r in jobs._unseen(("t", 0, 0), iter([rows]), state)]
    assert kept == [["0", "1", "2"], ["5", "7"], [], ["3", "4"], ["6", "9"]]
    assert state.get == ([0, 9], [8, 10])


def test_a_long_topic_leaves_little_state(spark, scratch_dir):
    log, out, ck = (os.path.join(scratch_dir, p) for p in ("log", "out", "ck"))
    for first in (0, 30_000, 10_000):  # the last wave repeats records of the others
        records = spark.range(first, first + 30_000).select(
            F.lit(None).cast("binary").alias("key"), F.encode(F.col("id").cast("string"), "UTF-8").alias("value"),
            F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"), F.timestamp_millis(F.lit(0)).alias("timestamp"),
        )
        records.write.mode("append").parquet(log)
        jobs.run_to_end(jobs.start_topic_copy(sources.topics_stream(spark, ["t"], "parquet", log), out, ck))
    copied = spark.read.parquet(out)
    assert copied.count() == copied.select("offset").distinct().count() == 60_000
    state = spark.read.format("statestore").load(ck)
    assert state.count() == jobs.OFFSET_LANES


def test_event_times_are_parsed_once_and_strictly(spark):
    read = ["2024-02-29 23:59:59", "0000-01-01 00:00:00", "0001-01-01 00:00:00", "1582-10-10 12:00:00", "1969-12-31 23:59:59", "9999-12-31 23:59:59"]
    unread = [
        "2023-02-29 00:00:00", "2024-01-01 24:00:00", "2024-01-01 00:00:60", "2024-1-1 00:00:00", "2024-01-01", "2024-01-01T00:00:00",
        " 2024-01-01 00:00:00", "2024-01-01 00:00:00 ", "2024-01-01 00:00:00.5", "2024-01-01 00:00:00Z", "+2024-01-01 00:00:00", "12024-01-01 00:00:00",
        "2024-01-\u0660\u0661 00:00:00", "", "x",
    ]
    # Made-up import lines: with and without fields after the time, an empty account, and lines that lack the time.
    texts = [f"a\t{t}" for t in read + unread] + [f"\t{read[0]}\t\tx\ty", f"a\t{read[0]}\t", "a", "", None]
    lines = spark.createDataFrame([(t,) for t in texts], "line string")
    found = sessions.timed_records(lines)
    same_time = F.col("event_time") == parse_instant(F.get(F.split("line", "\t"), 1), sessions.EVENT_TIME_FORMAT)
    digests = lines.withColumn("digest", F.unhex(F.md5(F.encode("line", "UTF-8"))))
    rows = found.join(digests, "digest").select("account", "line", same_time.alias("same")).collect()
    assert sorted((r.account, r.line) for r in rows) == sorted([("a", f"a\t{t}") for t in read] + [("", texts[-5]), ("a", texts[-4])])
    assert all(r.same for r in rows)
    assert found._jdf.queryExecution().optimizedPlan().toString().count("gettimestamp") == 1


def test_a_late_record_joins_two_sessions(spark, scratch_dir):
    """Made-up account lines, read in two runs of one stream."""
    day = "2016-12-10"
    waves = [
        [f"a\t{day} 10:00:00\tx", f"a\t{day} 10:50:00\tx", f"a\t{day} 10:00:00\tx", f"b\t{day} 10:29:59", f"b\t{day} 10:59:59"],
        [f"a\t{day} 10:25:00\tlate", f"a\t{day} 10:50:00\tx", f"b\t{day} 11:30:00", f"\t{day} 23:59:59\t", "a\t2016-02-30 10:00:00", "a", ""],
    ]
    folder, out, ck = (os.path.join(scratch_dir, p) for p in ("in", "out", "ck"))
    seen = []
    for wave in waves:
        spark.createDataFrame([(x,) for x in wave] + [(None,)], "line string").write.mode("append").parquet(folder)
        stream = sources.table_files_stream(spark, folder, "line string", max_files_per_trigger=1)
        jobs.run_to_end(sessions.start_account_activity(stream, out, ck))
        found = sessions.account_sessions(spark, ck).collect()
        seen.append(sorted((r.account, f"{r.session_start:%H:%M:%S}", f"{r.session_end:%H:%M:%S}", r.records) for r in found))
    assert seen[0] == [("a", "10:00:00", "10:00:00", 1), ("a", "10:50:00", "10:50:00", 1), ("b", "10:29:59", "10:59:59", 2)]
    assert seen[1] == [
        ("", "23:59:59", "23:59:59", 1), ("a", "10:00:00", "10:50:00", 3), ("b", "10:29:59", "10:59:59", 2), ("b", "11:30:00", "11:30:00", 1)
    ]
