"""Property tests: round trips and invariants over generated values."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.functions import codec, masks
from tessera.functions.fields import split_dropping_trailing
from tessera.functions.rowkeys import KeySpec
from tessera.operators import ingest
from tessera.operators import text as textops

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
TEXT = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=40)


@SETTINGS
@given(st.lists(TEXT, min_size=1, max_size=40))
def test_obfuscation_round_trips(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "c string")
    back = df.select(codec.utf8_text(codec.restore_bytes(codec.obfuscate_text(F.col("c"), 3), 3)).alias("r"))
    assert [r.r for r in back.collect()] == values


@SETTINGS
@given(st.lists(st.text(alphabet="0123456789", min_size=1, max_size=20), min_size=1, max_size=40))
def test_unmask_restores_masked_digits(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "c string")
    back = df.select(masks.unmask_digits(masks.mask_digits(F.col("c"))).alias("r"))
    assert [r.r for r in back.collect()] == values


@SETTINGS
@given(st.lists(st.text(alphabet="ab \t", max_size=12), min_size=1, max_size=40))
def test_field_split_matches_python(spark, values):
    def python_split(v):
        parts = v.split("\t")
        while parts and parts[-1] == "":
            parts.pop()
        return [""] if v == "" else parts

    df = spark.createDataFrame([(v,) for v in values], "c string")
    got = [r.f for r in df.select(split_dropping_trailing(F.col("c"), "\t").alias("f")).collect()]
    assert got == [python_split(v) for v in values]


@SETTINGS
@given(st.lists(st.text(alphabet="ab \t\n\x0b　", max_size=12), min_size=1, max_size=40))
def test_word_counts_sum_to_token_count(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "line string")
    for mode, python_tokens in (
        ("whitespace", lambda v: [t for t in re.split("[ \t\n\r\f]+", v) if t]),
        ("space_nonempty", lambda v: [t for t in v.split(" ") if t]),
    ):
        counts = {r.word: r["count"] for r in textops.word_counts(df, "line", mode).collect()}
        expected = {}
        for v in values:
            for t in python_tokens(v):
                expected[t] = expected.get(t, 0) + 1
        assert counts == expected


@SETTINGS
@given(st.lists(st.text(alphabet="1\t", max_size=6), min_size=1, max_size=40))
def test_accepted_plus_rejected_is_everything(spark, values):
    rows = [("f", i, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "file_path string, line_offset long, line string")
    annotated = ingest.annotate(df, KeySpec.parse([0, 1], ["r", ""]), 0)
    good = annotated.where("NOT bad").count()
    bad = ingest.bad_lines(annotated).count()
    assert good + bad == len(values)
