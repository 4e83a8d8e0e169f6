"""Cell tables: the put, get, scan, delete and drop sequence on a small table."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tessera.operators import cells as cellops

PUT_SCHEMA = "row_key binary, family string, qualifier binary, ts long, value binary, batch_id int"


def _puts(spark, rows):
    return spark.createDataFrame(
        [(bytearray(r), f, bytearray(q), ts, bytearray(v), b) for r, f, q, ts, v, b in rows], PUT_SCHEMA
    )


def _apply(spark, table, rows, families=("cf",)):
    accepted, rejected = cellops.split_by_family(_puts(spark, rows), list(families))
    cellops.apply_changes(spark, table, puts=accepted)
    return rejected.count()


def _keys(df):
    return [bytes(r.row_key) for r in df.collect()]


def test_the_location_of_a_table_is_found_without_a_job(spark):
    table = "cells_located"
    cellops.drop_cell_table(spark, table)
    cellops.create_cell_table(spark, table, ["cf"])
    spark.sparkContext.setJobGroup("location", "look up a table's folder")
    try:
        assert "/cells-cells_located-" in cellops.table_location(spark, table)
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("location")
        spark.range(3).where("id > 1").collect()
        assert spark.sparkContext.statusTracker().getJobIdsForGroup("location")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        spark.sparkContext.setLocalProperty("spark.job.description", None)


def test_cell_table_sequence(spark):
    table = "cells_case"
    cellops.drop_cell_table(spark, table)
    assert cellops.create_cell_table(spark, table, ["cf"])
    _apply(spark, table, [(b"row2", "cf", b"ddd", 1, b"abc", 0)])
    assert cellops.read_cells(spark, table).count() == 1
    _apply(spark, table, [(b"row2", "cf", b"ddd", 2, b"xyz", 1)])
    cells = cellops.read_cells(spark, table).collect()
    assert len(cells) == 1 and bytes(cells[0].value) == b"xyz"
    _apply(spark, table, [(b"row1", "cf", b"a", 3, b"p", 2), (b"row10", "cf", b"a", 3, b"q", 2), (b"row2", "cf", b"eee", 3, b"r", 2)])
    scanned = cellops.scan(cellops.read_cells(spark, table)).orderBy("pos")
    assert _keys(scanned) == [b"row1", b"row10", b"row2", b"row2"]
    assert [r.pos for r in scanned.collect()] == [1, 2, 3, 4]
    current = cellops.read_cells(spark, table)
    assert cellops.get_row_in_table(spark, table, b"row2").count() == 2
    assert cellops.get_row_in_table(spark, table, b"nope").count() == 0
    wanted = spark.createDataFrame([(bytearray(b"row2"),), (bytearray(b"row2"),), (bytearray(b"x"),)], "row_key binary")
    assert sorted(_keys(cellops.get_rows_in_table(spark, table, wanted))) == [b"row2", b"row2"]
    assert sorted(_keys(cellops.scan_range(current, b"row1", b"row2"))) == [b"row1", b"row10"]
    assert _apply(spark, table, [(b"row3", "zz", b"a", 4, b"z", 3)]) == 1
    assert cellops.read_cells(spark, table).count() == 4
    assert not cellops.create_cell_table(spark, table, ["cf"])
    assert cellops.read_cells(spark, table).count() == 4
    cellops.apply_changes(spark, table, deletes=spark.createDataFrame([(bytearray(b"row2"),)], "row_key binary"))
    assert sorted(_keys(cellops.read_cells(spark, table))) == [b"row1", b"row10"]
    keys = spark.createDataFrame([(bytearray(b"row1"),), (bytearray(b"nope"),)], "row_key binary")
    cellops.apply_changes(spark, table, deletes=keys)
    assert _keys(cellops.read_cells(spark, table)) == [b"row10"]
    cellops.apply_changes(spark, table, deletes=keys)
    assert _keys(cellops.read_cells(spark, table)) == [b"row10"]
    assert cellops.drop_cell_table(spark, table) is True
    assert cellops.drop_cell_table(spark, table) is True
    assert not cellops.table_exists(spark, table)


def test_newest_wins_with_ties(spark):
    rows = [
        (b"k", "cf", b"q", 5, b"old", 0),
        (b"k", "cf", b"q", 7, b"a", 1),
        (b"k", "cf", b"q", 7, b"b", 0),
        (b"k", "cf", b"q", 7, b"c", 1),
        (b"k", "cf", b"", 1, b"empty-qualifier", 0),
        (b"k", "cf", b"q", 6, b"late", 9),
    ]
    newest = {bytes(r.qualifier): bytes(r.value) for r in cellops.newest_versions(_puts(spark, rows), "batch_id").collect()}
    assert newest == {b"q": b"c", b"": b"empty-qualifier"}


def test_upsert_is_idempotent(spark):
    rows = [(b"k1", "cf", b"q", 1, b"x", 0), (b"k2", "cf", b"q", 2, b"\xff", 0), (b"k2", "cf", b"q", 2, b"\x00", 0)]
    puts = _puts(spark, rows)
    once = cellops.upsert(spark.createDataFrame([], cellops.CELL_SCHEMA), puts)
    twice = cellops.upsert(once, puts)

    def as_set(df):
        return sorted((bytes(r.row_key), bytes(r.value)) for r in df.collect())

    assert as_set(once) == as_set(twice) == [(b"k1", b"x"), (b"k2", b"\xff")]


def test_binary_order_is_unsigned(spark):
    rows = [(b"\xff", "cf", b"", 1, b"", 0), (b"row", "cf", b"", 1, b"", 0), (b"\x00", "cf", b"", 1, b"", 0)]
    scanned = cellops.scan(cellops.newest_versions(_puts(spark, rows))).orderBy("pos")
    assert _keys(scanned) == [b"\x00", b"row", b"\xff"]


def test_export_escapes_keys(spark):
    rows = [(b"37\x004", "cf", b"\xffz", 1, b"ok\xff", 0)]
    out = cellops.export(cellops.newest_versions(_puts(spark, rows))).first()
    assert (out.row, out.family, out.qualifier) == ("37\\x004", "cf", "\\xFFz")
    assert out.value.startswith("ok") and "�" in out.value


def test_rejects_undeclared_families_case_sensitively(spark):
    rows = [(b"a", "cf", b"", 1, b"", 0), (b"a", "CF", b"", 1, b"", 0), (b"a", "zz", b"", 1, b"", 0)]
    accepted, rejected = cellops.split_by_family(_puts(spark, rows), ["cf", "meta"])
    assert accepted.count() == 1 and sorted(r.family for r in rejected.collect()) == ["CF", "zz"]


def test_create_requires_a_family(spark):
    with pytest.raises(ValueError):
        cellops.create_cell_table(spark, "cells_none", [])


def _values(df):
    return {bytes(r.row_key): bytes(r.value) for r in df.collect()}


def _files(spark, table):
    return {r.f for r in spark.table(table).select(F.input_file_name().alias("f")).distinct().collect()}


def test_a_change_adds_files_and_leaves_earlier_results_readable(spark):
    table = "cells_append_case"
    cellops.drop_cell_table(spark, table)
    cellops.create_cell_table(spark, table, ["cf"])
    cellops.apply_changes(spark, table, puts=_puts(spark, [(f"r{i}".encode(), "cf", b"q", 1, b"v", 0) for i in range(40)]))
    files, held = _files(spark, table), cellops.read_cells(spark, table)
    cellops.apply_changes(spark, table, puts=_puts(spark, [(b"r7", "cf", b"q", 1, b"a", 0)]))
    cellops.apply_changes(spark, table, deletes=spark.createDataFrame([(bytearray(b"r8"),)], "row_key binary"))
    assert files < _files(spark, table)
    now = _values(cellops.read_cells(spark, table))
    # With equal times the later put wins, though its value is smaller.
    assert len(now) == 39 and now[b"r7"] == b"a" and b"r8" not in now
    # A deleted row can be put again, even with an older time.
    cellops.apply_changes(spark, table, puts=_puts(spark, [(b"r8", "cf", b"q", 0, b"again", 0)]))
    now = _values(cellops.read_cells(spark, table))
    assert now[b"r8"] == b"again"
    assert cellops.compact(spark, table) and not cellops.compact(spark, table)
    assert _values(cellops.read_cells(spark, table)) == now
    cellops.apply_changes(spark, table, puts=_puts(spark, [(b"r9", "cf", b"q", 1, b"b", 0)]))
    assert _values(cellops.read_cells(spark, table)) == now | {b"r9": b"b"}
    assert _values(held) == {f"r{i}".encode(): b"v" for i in range(40)}
    cellops.drop_cell_table(spark, table)


def test_a_change_of_a_feed_is_applied_once(spark):
    table = "cells_label_case"
    cellops.drop_cell_table(spark, table)
    cellops.create_cell_table(spark, table, ["cf"])
    puts = _puts(spark, [(b"k", "cf", b"q", 1, b"v", 0)])
    assert cellops.apply_changes(spark, table, puts=puts, feed=("feed", 0))
    cellops.apply_changes(spark, table, deletes=puts)
    assert not cellops.apply_changes(spark, table, puts=puts, feed=("feed", 0))
    assert _values(cellops.read_cells(spark, table)) == {}
    with pytest.raises(ValueError):
        cellops.apply_changes(spark, table, puts=puts, feed=("a-b", 0))
    cellops.drop_cell_table(spark, table)


def test_reapplying_a_change_leaves_the_table_as_it_was(spark):
    table = "cells_idempotent_case"
    cellops.drop_cell_table(spark, table)
    cellops.create_cell_table(spark, table, ["cf"])
    rows = [(f"k{i % 7}".encode(), "cf", f"q{i % 3}".encode(), i % 5, f"v{i}".encode(), i % 2) for i in range(60)]
    keys = spark.createDataFrame([(bytearray(b"k3"),), (bytearray(b"k5"),)], "row_key binary")

    def state():
        return sorted((bytes(r.row_key), bytes(r.qualifier), r.ts, bytes(r.value))
                      for r in cellops.read_cells(spark, table).collect())

    cellops.apply_changes(spark, table, puts=_puts(spark, rows), deletes=keys)
    first = state()
    cellops.apply_changes(spark, table, puts=_puts(spark, rows), deletes=keys)
    assert state() == first
    expected = {}
    for r, _f, q, ts, v, b in rows:
        if r in (b"k3", b"k5"):
            continue
        best = expected.get((r, q))
        if best is None or (ts, b, v) > best:
            expected[(r, q)] = (ts, b, v)
    assert first == sorted((r, q, ts, v) for (r, q), (ts, _b, v) in expected.items())
    cellops.drop_cell_table(spark, table)


def _plan(df, capsys):
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_small_changes_leave_the_base_where_it_is(spark, capsys):
    table = "cells_base_case"
    cellops.drop_cell_table(spark, table)
    cellops.create_cell_table(spark, table, ["cf"])
    cellops.apply_changes(spark, table, puts=_puts(spark, [(f"r{i:02}".encode(), "cf", b"q", 5, b"v", 0) for i in range(50)]))
    cellops.compact(spark, table)
    rows = [(b"r07", "cf", b"q", 5, b"a", 0), (b"r08", "cf", b"q", 4, b"old", 0), (b"r99", "cf", b"q", 1, b"new", 0)]
    cellops.apply_changes(spark, table, puts=_puts(spark, rows))
    cells = cellops.read_cells(spark, table)
    # The part of the plan that holds the untouched cells has a broadcast join right above the scan of the base.
    tree = _plan(cells, capsys).split("(1)")[0]
    untouched = tree[tree.index("Union") :].split("HashAggregate")[0]
    assert "BroadcastHashJoin LeftAnti" in untouched and " Exchange" not in untouched
    expected = {f"r{i:02}".encode(): b"v" for i in range(50)} | {b"r07": b"a", b"r99": b"new"}
    assert _values(cells) == expected
    cellops.apply_changes(spark, table, deletes=spark.createDataFrame([(bytearray(b"r08"),), (bytearray(b"r99"),)], "row_key binary"))
    cellops.apply_changes(spark, table, puts=_puts(spark, [(b"r08", "cf", b"z", 0, b"back", 0)]))
    expected = {k: v for k, v in expected.items() if k not in (b"r08", b"r99")} | {b"r08": b"back"}
    assert _values(cellops.read_cells(spark, table)) == expected
    cellops.join_changes(spark, table)
    assert len(cellops._partitions(spark, table)[1]) == 2
    assert _values(cellops.read_cells(spark, table)) == expected
    cellops.compact(spark, table)
    assert _values(cellops.read_cells(spark, table)) == expected
    cellops.drop_cell_table(spark, table)


def test_lookups_open_only_files_that_can_hold_their_keys(spark):
    table = "cells_lookup_case"
    cellops.drop_cell_table(spark, table)
    cellops.create_cell_table(spark, table, ["cf"])
    cellops.apply_changes(spark, table, puts=_puts(spark, [(f"r{i:04}".encode(), "cf", b"q", 5, b"v", 0) for i in range(4000)]))
    previous = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    cellops.compact(spark, table)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", previous)
    assert len(cellops.read_cells(spark, table).inputFiles()) > 4
    wanted = spark.createDataFrame([(bytearray(k),) for k in (b"r0001", b"r0002", b"r0002", b"zz")], "row_key binary")
    found = cellops.get_rows_in_table(spark, table, wanted)
    assert len(found.inputFiles()) == 1 and sorted(_keys(found)) == [b"r0001", b"r0002"]
    cellops.apply_changes(spark, table, puts=_puts(spark, [(b"zz", "cf", b"q", 5, b"v", 0), (b"r0002", "cf", b"q", 6, b"w", 0)]))
    found = cellops.get_rows_in_table(spark, table, wanted)
    assert _values(found) == {b"r0001": b"v", b"r0002": b"w", b"zz": b"v"}
    cellops.drop_cell_table(spark, table)


def test_changes_of_a_feed_stay_few_and_count_once(spark):
    table = "cells_tidy_case"
    cellops.drop_cell_table(spark, table)
    cellops.create_cell_table(spark, table, ["cf"])
    for number in range(9):
        puts = _puts(spark, [(f"r{i}".encode(), "cf", b"q", number, b"%d" % number, 0) for i in range(number, 12)])
        assert cellops.apply_changes(spark, table, puts=puts, feed=("feed", number))
        cellops.tidy(spark, table, most_changes=3)
        assert len(cellops._partitions(spark, table)[1]) <= 3
        assert not cellops.apply_changes(spark, table, puts=puts, feed=("feed", number))
        assert cellops.apply_changes(spark, table, deletes=puts.limit(0), feed=("other", number))
    assert _values(cellops.read_cells(spark, table)) == {f"r{i}".encode(): b"%d" % min(i, 8) for i in range(12)}
    cellops.drop_cell_table(spark, table)


def test_dropping_removes_the_data(spark):
    table = "cells_drop_case"
    cellops.drop_cell_table(spark, table)
    cellops.create_cell_table(spark, table, ["cf"])
    _apply(spark, table, [(b"k", "cf", b"", 1, b"v", 0)])
    folder = cellops.table_location(spark, table).removeprefix("file:")
    assert os.path.isdir(folder)
    assert cellops.drop_cell_table(spark, table) and not os.path.exists(folder)
