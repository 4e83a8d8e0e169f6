"""Column transforms: field splitting, digit masks, byte shifts, escapes, times, row keys."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.functions import codec, masks, times
from tessera.functions.fields import leading_field, second_field, split_dropping_trailing
from tessera.functions.rowkeys import KeySpec
from tessera.operators import ingest


def _one(spark, expr, value, schema="c string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first().r


@pytest.mark.parametrize(
    "line,fields",
    [("a\tb\tc", ["a", "b", "c"]), ("a\t\tc\t\t", ["a", "", "c"]), ("", [""]), ("\t\t", []), ("\ta", ["", "a"])],
)
def test_split_drops_trailing_empty_fields(spark, line, fields):
    assert _one(spark, split_dropping_trailing(F.col("c"), "\t"), line) == fields


def test_split_with_regex_metacharacter_is_literal(spark):
    assert _one(spark, split_dropping_trailing(F.col("c"), "|"), "a|b||") == ["a", "b"]
    assert _one(spark, split_dropping_trailing(F.col("c"), "a.b"), "1a.b2axb3") == ["1", "2axb3"]


def test_first_and_second_field(spark):
    df = spark.createDataFrame([("a\tb\tc",), ("a\tb",), ("a",), ("",)], "c string")
    rows = df.select(leading_field(F.col("c")).alias("f0"), second_field(F.col("c")).alias("f1")).collect()
    assert [(r.f0, r.f1) for r in rows] == [("a", "b"), ("a", "b"), ("a", None), ("", None)]


@pytest.mark.parametrize(
    "value,masked",
    [("0123456789", "8374012596"), ("12-3", "37\u00004"), (" ", ""), ("", ""), (None, None), ("1２", "3\u0000")],
)
def test_mask_digits(spark, value, masked):
    assert _one(spark, masks.mask_digits(F.col("c")), value) == masked


def test_unmask_inverts_mask_for_digits(spark):
    assert _one(spark, masks.unmask_digits(masks.mask_digits(F.col("c"))), "0123456789") == "0123456789"
    assert _one(spark, masks.unmask_digits(F.col("c")), "8374012596") == "0123456789"


def test_shift_covers_all_256_bytes(spark):
    data = bytes(range(256))
    shifted = _one(spark, codec.shift_bytes(F.col("c"), 3), bytearray(data), "c binary")
    assert bytes(shifted) == bytes((b + 3) % 256 for b in data)
    back = _one(spark, codec.restore_bytes(codec.shift_bytes(F.col("c"), 3), 3), bytearray(data), "c binary")
    assert bytes(back) == data


@pytest.mark.parametrize("text,value", [("abc", b"def"), ("", b""), (None, None)])
def test_obfuscate_text(spark, text, value):
    got = _one(spark, codec.obfuscate_text(F.col("c"), 3), text)
    assert (bytes(got) if got is not None else None) == value


def test_restore_decodes_invalid_utf8_with_replacement(spark):
    stored = bytes((b + 3) % 256 for b in b"a\xffb")
    got = _one(spark, codec.utf8_text(codec.restore_bytes(F.col("c"), 3)), bytearray(stored), "c binary")
    assert got.startswith("a") and got.endswith("b") and "�" in got


def test_escape_binary(spark):
    assert _one(spark, codec.escape_binary(F.col("c")), bytearray(b"37\x004"), "c binary") == "37\\x004"
    assert _one(spark, codec.escape_binary(F.col("c")), bytearray(b"a\\b\xff "), "c binary") == "a\\x5Cb\\xFF "
    assert _one(spark, codec.escape_binary(F.col("c")), bytearray(b""), "c binary") == ""


def test_md5_upper(spark):
    assert _one(spark, codec.md5_hex_upper(F.col("c")), "") == "D41D8CD98F00B204E9800998ECF8427E"


@pytest.mark.parametrize(
    "value,millis",
    [
        ("2016-12-21 16:05:00", "1482336300000"),
        ("2016-02-30 00:00:00", "2016-02-30 00:00:00"),
        ("2016-12-1 16:05:00", "2016-12-1 16:05:00"),
        ("2016-12-21T16:05:00", "2016-12-21T16:05:00"),
        ("2016-12-21 16:05:00.5", "2016-12-21 16:05:00.5"),
        (" 2016-12-21 16:05:00", " 2016-12-21 16:05:00"),
        ("junk", "junk"),
        (None, None),
    ],
)
def test_time_to_millis(spark, value, millis):
    assert _one(spark, times.time_to_millis(F.col("c"), "yyyy-MM-dd HH:mm:ss"), value) == millis


def test_time_functions_ignore_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert _one(spark, times.time_to_millis(F.col("c"), "yyyy-MM-dd HH:mm:ss"), "2016-12-21 16:05:00") == "1482336300000"
        assert _one(spark, times.millis_to_time(F.col("c"), "yyyyMMddHHmmss"), "1482336300000") == "20161221160500"
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


@pytest.mark.parametrize("value,out", [("1482336300000", "20161221160500"), ("x", "x"), ("12.5", "12.5")])
def test_millis_to_time(spark, value, out):
    assert _one(spark, times.millis_to_time(F.col("c"), "yyyyMMddHHmmss"), value) == out


def test_time_reformat(spark):
    expr = times.time_reformat(F.col("c"), "yyyy-MM-dd HH:mm:ss", "yyyyMMddHHmmss")
    assert _one(spark, expr, "2016-12-21 16:05:00") == "20161221160500"
    assert _one(spark, expr, "2016-02-30 00:00:00") == "2016-02-30 00:00:00"


# A record made up for the key tests; its MD5 is given in the key vectors below.
RECORD = "12345\t2016-12-21 16:05:00\tabc"
H = "72275F5A59C0ED0359BB4C3DF376B030"


@pytest.mark.parametrize(
    "indexes,strategies,key",
    [
        ("0,ts", "r,", f"54321|1700000000000|{H}"),
        ("0", "o", f"37401|{H}"),
        ("0,2", ",r", f"37401|cba|{H}"),
        ("2,0", "r", f"cba|12345|{H}"),
        ("2", "o", f"\u0000\u0000\u0000|{H}"),
        ("0,1", ["r", "ls|yyyy-MM-dd HH:mm:ss"], f"54321|1482336300000|{H}"),
        ("2", ["ls|yyyy-MM-dd HH:mm:ss"], f"abc|{H}"),
        ("1", ["ss|yyyy-MM-dd HH:mm:ss|yyyyMMddHHmmss"], f"20161221160500|{H}"),
        ("3", "r", None),
        ("4", "r", None),
    ],
)
def test_row_keys(spark, indexes, strategies, key):
    spec = KeySpec.parse(indexes, strategies)
    df = spark.createDataFrame([("f", 0, RECORD)], "file_path string, line_offset long, line string")
    assert ingest.annotate(df, spec, 1_700_000_000_000).first().row_key == key


@pytest.mark.parametrize("indexes,strategies", [("", None), ("x", None), ("0", "zz"), ("0", ["ls"]), ("0", "r,o")])
def test_malformed_key_specs_are_rejected(indexes, strategies):
    with pytest.raises(ValueError):
        KeySpec.parse(indexes, strategies)


def test_empty_line_has_a_default_key_and_tabs_only_is_bad(spark):
    spec = KeySpec.parse("0,ts", "r,")
    df = spark.createDataFrame([("f", 0, ""), ("f", 1, "\t\t")], "file_path string, line_offset long, line string")
    rows = ingest.annotate(df, spec, 1_700_000_000_000).orderBy("line_offset").collect()
    assert rows[0].row_key == "|1700000000000|D41D8CD98F00B204E9800998ECF8427E" and not rows[0].bad
    assert rows[1].row_key is None and rows[1].bad


def test_default_cell_value(spark):
    df = spark.createDataFrame([("f", 0, RECORD)], "file_path string, line_offset long, line string")
    opts = ingest.ImportOptions()
    cell = ingest.to_cells(ingest.annotate(df, opts.key_spec(), opts.ingest_ms), opts).first()
    assert bytes(cell.value) == b"45678\x0c5349045054#49=38=33\x0cdef"
    assert cell.family == "cf" and bytes(cell.qualifier) == b"" and cell.ts == 1_700_000_000_000


def test_bad_lines_and_strict_mode(spark):
    spec = KeySpec.parse([0, 1, 2], ["o", "ls|yyyy-MM-dd HH:mm:ss", "r"])
    # Import lines made up for the test: two good, three lacking a key field.
    rows = [("f", 0, RECORD), ("f", 30, "a\tb"), ("f", 34, "\t\t"), ("f", 37, ""), ("f", 38, "x\ty\tz\t")]
    df = spark.createDataFrame(rows, "file_path string, line_offset long, line string")
    annotated = ingest.annotate(df, spec, 0)
    rejects = ingest.bad_lines(annotated).orderBy("line_offset").collect()
    assert [(r.line_offset, r.reason) for r in rejects] == [(30, "missing_field"), (34, "missing_field"), (37, "missing_field")]
    good = annotated.where("NOT bad").count()
    assert good + len(rejects) == len(rows)
    with pytest.raises(Exception):
        ingest.bad_lines(annotated, strict=True).collect()
    with pytest.raises(Exception):
        ingest.fail_on_bad_lines(annotated).count()


def test_counters_count_lines_and_bad_lines(spark):
    opts = ingest.ImportOptions()
    rows = [("f", 0, RECORD), ("f", 30, "\t\t"), ("f", 33, ""), ("f", 34, RECORD)]
    df = spark.createDataFrame(rows, "file_path string, line_offset long, line string")
    observed, obs = ingest.counters(ingest.annotate(df, opts.key_spec(), opts.ingest_ms))
    observed.write.format("noop").mode("overwrite").save()
    assert obs.get == {"lines_read": 4, "bad_lines": 1}
