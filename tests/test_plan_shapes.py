"""Physical plans: filters and projections reach the scans, and no Python runs per row."""

from __future__ import annotations

import os

import pytest

from tessera.operators import cells as cellops
from tessera.plans import import_jobs, record_jobs, text_jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "job",
    [text_jobs.word_counts, text_jobs.count_matching, text_jobs.tokenize, record_jobs.people, record_jobs.json_scan,
     import_jobs.build_row_keys, import_jobs.obfuscate_payload, import_jobs.time_to_millis, import_jobs.mask_digits],
)
def test_row_work_stays_on_the_jvm(spark, sf001, capsys, job):
    plan = _plan(job(spark, sf001), capsys)
    assert not [n for n in PYTHON_NODES if n in plan]


def test_word_count_reads_one_column_and_aggregates_partially(spark, sf001, capsys):
    plan = _plan(text_jobs.word_counts(spark, sf001), capsys)
    assert "ReadSchema: struct<line:string>" in plan
    assert "partial_count" in plan


def test_literal_filter_reaches_the_scan(spark, sf001, capsys):
    plan = _plan(text_jobs.filter_contains(spark, sf001), capsys)
    assert "StringContains(line,spark)" in plan


def test_row_get_pushes_the_key_to_the_scan(spark, capsys):
    table = "cells_plan_case"
    cellops.drop_cell_table(spark, table)
    cellops.create_cell_table(spark, table, ["cf"])
    puts = spark.createDataFrame(
        [(bytearray(f"r{i}".encode()), "cf", bytearray(b"q"), 1, bytearray(b"v"), 0) for i in range(20)],
        "row_key binary, family string, qualifier binary, ts long, value binary, batch_id int",
    )
    cellops.apply_changes(spark, table, puts=puts)
    plan = _plan(cellops.get_row_in_table(spark, table, b"r3"), capsys)
    assert "EqualTo(row_key," in plan
    assert [bytes(r.row_key) for r in cellops.get_row_in_table(spark, table, b"r3").collect()] == [b"r3"]
    cellops.drop_cell_table(spark, table)


def test_newest_version_is_reduced_before_the_shuffle(spark, sf001, capsys):
    puts = spark.read.parquet(os.path.join(sf001, "cell_puts.parquet"))
    plan = _plan(cellops.newest_versions(puts, "batch_id"), capsys)
    assert "partial_max" in plan
