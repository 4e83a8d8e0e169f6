"""Running totals, next values and merged files where one group spreads over many partitions."""

from __future__ import annotations

from pyspark.sql import functions as F

from tessera.operators import cells as cellops
from tessera.operators.ordering import running_totals, with_next
from tessera.plans import cell_jobs
from tessera.session import own_folders


def test_running_totals_of_a_dominant_group(spark):
    # Seven rows in ten belong to one group.
    rows = [("hot" if i % 10 < 7 else f"g{i % 50}", i, i % 7 - 3) for i in range(3000)]
    frame = spark.createDataFrame(rows, "g string, t long, v long")
    got = {(r.g, r.t): (r.position, r.running_total) for r in running_totals(frame.repartition(6), "g", ["t"], "v").collect()}
    seen, expected = {}, {}
    for g, t, v in rows:
        n, total = seen.get(g, (0, 0))
        seen[g] = expected[(g, t)] = (n + 1, total + v)
    assert got == expected


def test_next_value_across_partitions(spark):
    rows = [("hot" if i % 10 < 7 else f"g{i % 50}", "q", i) for i in range(2000)]
    got = {(r.g, r.t): r.after for r in with_next(spark.createDataFrame(rows, "g string, h string, t long"), ["g", "h"], "t", "after").collect()}
    last, expected = {}, {}
    for g, _, t in reversed(rows):
        expected[(g, t)], last[g] = last.get(g), t
    assert got == expected


def test_region_files_hold_one_region_each_in_order(spark, sf001):
    before = set(own_folders("regions-"))
    regions = cell_jobs.region_files(spark, sf001).collect()
    (root,) = set(own_folders("regions-")) - before
    assert max(r.cells for r in regions) - min(r.cells for r in regions) <= 1
    stored = spark.read.parquet(root).select("region", "row_key", F.input_file_name().alias("file"), F.monotonically_increasing_id().alias("at"))
    keys = {}
    for r in stored.orderBy("at").collect():
        keys.setdefault((r.region, r.file), []).append(bytes(r.row_key))
    assert all(k == sorted(k) for k in keys.values())


def test_a_synced_copy_equals_its_source(spark, sf001):
    first = cell_jobs.cells_sync(spark, sf001)
    assert {r.change for r in first.select("change").distinct().collect()} == {"added", "changed", "removed"}
    assert cellops.sync_table(spark, cell_jobs.USER_CELLS, cell_jobs.USER_CELLS_COPY).count() == 0


def test_history_gives_any_past_state(spark, sf001):
    puts = spark.read.parquet(f"{sf001}/cell_puts.parquet").where("family in ('cf', 'meta')")
    middle = puts.agg(F.percentile_approx("ts", 0.5)).first()[0]
    past = cellops.as_of(cell_jobs.cells_history(spark, sf001), middle)
    expected = cellops.newest_versions(puts.where(F.col("ts") <= middle), "batch_id")
    assert past.exceptAll(expected).count() == expected.exceptAll(past).count() == 0
