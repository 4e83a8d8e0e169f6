"""Input at the edges: long runs of separators, invalid JSON, clock changes, old topic records."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from tessera.functions.fields import split_dropping_trailing
from tessera.functions.times import millis_to_time, time_reformat, time_to_millis
from tessera.streaming import jobs, sources


def test_splitting_takes_linear_time(spark):
    lines = spark.createDataFrame([("a" + " " * 80_000 + "b",), ("a" + "::" * 40_000 + "b",)], "line string")
    start = time.perf_counter()
    sizes = lines.select(F.size(split_dropping_trailing(F.col("line"), " ")), F.size(split_dropping_trailing(F.col("line"), "::")))
    assert [tuple(r) for r in sizes.collect()] == [(80_001, 1), (1, 40_001)]
    assert time.perf_counter() - start < 10


@pytest.mark.parametrize("text,sep,fields", [
    ("", "::", [""]), ("::", "::", []), ("a::::b::::", "::", ["a", "", "b"]), ("::a", "::", ["", "a"]),
    ("", "|", [""]), ("||", "|", []), ("a||b||", "|", ["a", "", "b"]), ("a.b.", ".", ["a", "b"]),
])
def test_trailing_empty_fields_are_dropped(spark, text, sep, fields):
    got = spark.createDataFrame([(text,)], "line string").select(split_dropping_trailing(F.col("line"), sep)).first()[0]
    assert got == fields


# Made-up lines: whether each is one JSON object.
JSON_LINES = {
    '{"name": "a"}': True, ' {"name": "b"} ': True, "": False, "  ": False, '{"name": "c"': False,
    '{"name": "d"} trailing': False, '{"name": "e"}{"name": "f"}': False, '{"name": "g"},{"name": "h"}': False,
    "[1]": False, "1": False, '{"name":"a"},{"name":"b"}]': False, '{"name":"a"},2] junk': False, '{"name":"a"}]': False,
    '{"name":"a"},"z":1} junk': False, '{"name":"a"}}': False, '{"name":"i","z":{"v":[0]}}\t': True,
}


def test_times_ignore_the_session_at_clock_changes(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # Half past each hour around the end of daylight saving time in New York.
        hours = [dt.datetime(2016, 11, 6, h, 30, tzinfo=dt.timezone.utc) for h in range(3, 9)]
        rows = spark.createDataFrame([(str(int(h.timestamp() * 1000)), f"{h:%Y-%m-%d %H:%M}") for h in hours], "ms string, t string")
        made = rows.select(
            "t", millis_to_time(F.col("ms"), "yyyy-MM-dd HH:mm").alias("a"),
            time_reformat(F.col("t"), "yyyy-MM-dd HH:mm", "HH:mm dd.MM.yyyy").alias("b"),
        ).collect()
        assert [r.a for r in made] == [r.t for r in made]
        assert [r.b for r in made] == [f"{h:%H:%M %d.%m.%Y}" for h in hours]
        huge = spark.createDataFrame([("99999999999999999",)], "ms string")
        assert huge.select(millis_to_time(F.col("ms"), "yyyy")).first()[0] == "99999999999999999"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_years_have_four_digits_and_no_sign(spark):
    texts = ["+12016-12-10 00:00:00", "-2016-12-10 00:00:00", "12016-12-10 00:00:00", "2016-12-10 00:00:00", "2016-12-10 00:00:00\n"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in rows.select(time_to_millis(F.col("t"), "yyyy-MM-dd HH:mm:ss")).collect()]
    assert got == [*texts[:3], "1481328000000", texts[4]]
    literal = spark.createDataFrame([("20161210T05",)], "t string").select(time_to_millis(F.col("t"), "yyyyMMdd'T'HH"))
    assert literal.first()[0] == "1481346000000"


def test_old_topic_records_are_kept(spark, scratch_dir):
    log, out, ck = (os.path.join(scratch_dir, p) for p in ("log", "out", "ck"))
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    for partition, day in ((0, 20), (1, 9), (0, 20)):  # the last one repeats the first
        row = (None, b"x", "test", partition, 0, dt.datetime(2016, 12, day))
        spark.createDataFrame([row], schema).write.mode("append").parquet(log)
        jobs.run_to_end(jobs.start_topic_copy(sources.topics_stream(spark, ["test"], source="parquet", path=log), out, ck))
    assert sorted((r.partition, r.offset) for r in spark.read.parquet(out).collect()) == [(0, 0), (1, 0)]


def test_records_are_spread_evenly_one_at_a_time(spark):
    rows = [jobs.spread_evenly(spark.createDataFrame([(i, "same")], "seq long, line string"), 2, "seq").first().task for i in range(40)]
    assert 8 <= sum(rows) <= 32
