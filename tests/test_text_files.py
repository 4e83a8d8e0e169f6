"""Text files: writing line files, reading lines with byte offsets, globs, dated folders."""

from __future__ import annotations

import os

import pandas as pd
import pyarrow as pa
import pytest
from tessera.sources.dated import read_date_range, write_by_day

LINES_SCHEMA = "file_path string, line_offset long, line string"


def test_date_range_prunes_folders(spark, scratch_dir, capsys):
    rows = [(f"/landing/dt=2016-12-{d:02d}/f.tsv", 0, f"line {d}") for d in range(1, 31)]
    rows.append(("/landing/dt=2016-12-15/f.tsv", 0, "line 15"))
    root = os.path.join(scratch_dir, "by-day")
    write_by_day(spark.createDataFrame(rows, LINES_SCHEMA), root)
    got = read_date_range(spark, root, "2016-12-10", "2016-12-20")
    assert sorted(r.line for r in got.collect()) == sorted([f"line {d}" for d in range(10, 21)] + ["line 15"])
    capsys.readouterr()
    got.explain()
    plan = capsys.readouterr().out
    assert "PartitionFilters: [isnotnull(dt" in plan
