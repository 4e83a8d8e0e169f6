"""Jobs over the wide-column table ``user_cells`` built from ``cell_puts``,
and the bulk import into ``import_cells`` from ``import_lines``."""

from __future__ import annotations

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.codec import restore_bytes, utf8_text
from tessera.operators import cells as cellops
from tessera.operators import ingest
from tessera.operators.ordering import with_position
from tessera.plans.import_jobs import IMPORT_CELLS_SQL
from tessera.session import new_folder
from tessera.sources.tables import read_table

USER_CELLS = "user_cells"
IMPORT_CELLS = "import_cells"
USER_CELLS_COPY = "user_cells_copy"
USER_ROWS = "user_rows"
USER_ROW_CELLS = {
    "cf_name": ("cf", b"name"), "cf_a": ("cf", b"a"), "cf_v": ("cf", b"v"), "meta_name": ("meta", b"name"),
}
STRICT_INGEST_MS = 1_700_000_060_000


def declared_families(spark: SparkSession, data_dir: str, table: str) -> list[str]:
    return cellops.declared_families_from(read_table(spark, data_dir, "cell_families"), table)


def _fresh_table(spark: SparkSession, data_dir: str, table: str, like: str | None = None) -> list[str]:
    families = declared_families(spark, data_dir, like or table)
    # The earlier table's files stay, so results read from it remain readable.
    cellops.drop_cell_table(spark, table, purge=False)
    cellops.create_cell_table(spark, table, families)
    return families


def apply_puts(spark: SparkSession, table: str, puts: DataFrame, families: list[str]) -> str:
    """Upsert ``puts`` into ``table``; rejected puts are saved and their folder returned."""
    accepted, rejected = cellops.split_by_family(puts, families)
    rejects_folder = new_folder(spark, f"cell-rejects-{table}")
    rejected.write.mode("errorifexists").parquet(rejects_folder)
    cellops.apply_changes(spark, table, puts=accepted, order_col="batch_id")
    return rejects_folder


def user_cells_after_puts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``user_cells`` re-created empty, with every put of ``cell_puts`` applied."""
    families = _fresh_table(spark, data_dir, USER_CELLS)
    apply_puts(spark, USER_CELLS, read_table(spark, data_dir, "cell_puts"), families)
    return cellops.read_cells(spark, USER_CELLS)


def cells_put(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells of ``user_cells`` after all puts: newest version per cell."""
    return user_cells_after_puts(spark, data_dir)


def cells_delete_row(spark: SparkSession, data_dir: str, key: bytes = b"row00") -> DataFrame:
    """Cells left after removing row ``key``."""
    user_cells_after_puts(spark, data_dir)
    keys = spark.createDataFrame([(bytearray(key),)], "row_key binary")
    cellops.apply_changes(spark, USER_CELLS, deletes=keys)
    return cellops.read_cells(spark, USER_CELLS)


def cells_delete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells left after removing every row listed in ``row_deletes``."""
    user_cells_after_puts(spark, data_dir)
    cellops.apply_changes(spark, USER_CELLS, deletes=read_table(spark, data_dir, "row_deletes"))
    return cellops.read_cells(spark, USER_CELLS)


def cells_get(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells of the rows requested in ``row_deletes`` (used as a list of lookups)."""
    user_cells_after_puts(spark, data_dir)
    return cellops.get_rows_in_table(spark, USER_CELLS, read_table(spark, data_dir, "row_deletes"))


def cells_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """All cells numbered in byte order of row key, family and qualifier."""
    return cellops.scan(user_cells_after_puts(spark, data_dir))


def cells_scan_range(spark: SparkSession, data_dir: str, start: bytes = b"row01", stop: bytes = b"row02") -> DataFrame:
    """Cells with ``start <= row_key < stop``, numbered in key order."""
    return cellops.scan_range(user_cells_after_puts(spark, data_dir), start, stop)


def cells_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable dump of all cells."""
    return cellops.export(user_cells_after_puts(spark, data_dir))


def cells_as_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """``user_cells`` as view ``user_rows`` for SQL: a row per row key, a column per mapped cell."""
    cellops.as_rows(user_cells_after_puts(spark, data_dir), USER_ROW_CELLS).createOrReplaceTempView(USER_ROWS)
    return spark.table(USER_ROWS)


def cells_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create ``user_cells`` if absent (twice, to show it is left alone) and list its families."""
    families = declared_families(spark, data_dir, USER_CELLS)
    cellops.create_cell_table(spark, USER_CELLS, families)
    cellops.create_cell_table(spark, USER_CELLS, families)
    return cellops.families_frame(spark, USER_CELLS)


def cells_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop ``user_cells`` and its data, twice; one row ``dropped``."""
    cellops.create_cell_table(spark, USER_CELLS, declared_families(spark, data_dir, USER_CELLS))
    first = cellops.drop_cell_table(spark, USER_CELLS)
    second = cellops.drop_cell_table(spark, USER_CELLS)
    gone = not cellops.table_exists(spark, USER_CELLS)
    return spark.createDataFrame([(bool(first and second and gone),)], "dropped boolean")


def cell_table_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create ``user_cells`` if absent, apply all puts, delete requested rows."""
    families = declared_families(spark, data_dir, USER_CELLS)
    cellops.drop_cell_table(spark, USER_CELLS, purge=False)
    cellops.create_cell_table(spark, USER_CELLS, families)
    accepted, rejected = cellops.split_by_family(read_table(spark, data_dir, "cell_puts"), families)
    rejected.write.mode("errorifexists").parquet(new_folder(spark, f"cell-rejects-{USER_CELLS}"))
    # One change holds both the puts and the deletes.
    cellops.apply_changes(spark, USER_CELLS, puts=accepted, deletes=read_table(spark, data_dir, "row_deletes"),
                          order_col="batch_id")
    return cellops.read_cells(spark, USER_CELLS)


# ---- bulk import into import_cells ------------------------------------------


def import_lines_into_cells(spark: SparkSession, data_dir: str, lines: DataFrame,
                            opts: ingest.ImportOptions | None = None) -> ingest.ImportResult:
    """Import ``lines`` into a re-created, empty ``import_cells``."""
    opts = opts or ingest.ImportOptions()
    families = declared_families(spark, data_dir, IMPORT_CELLS)
    opts.key_spec()
    if opts.family not in families:
        raise ValueError(f"family {opts.family!r} is not declared for {IMPORT_CELLS}")
    cellops.drop_cell_table(spark, IMPORT_CELLS, purge=False)
    return ingest.run_import(spark, lines, IMPORT_CELLS, opts, families, new_folder(spark, "import-rejects"))


def strict_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells of ``import_cells`` after an import, and a second one a minute later that accepts no bad line.

    If any line is bad the second import fails before it changes the table.
    """
    lines = read_table(spark, data_dir, "import_lines")
    import_lines_into_cells(spark, data_dir, lines)
    strict = ingest.ImportOptions(skip_bad_lines=False, ingest_ms=STRICT_INGEST_MS)
    families = declared_families(spark, data_dir, IMPORT_CELLS)
    try:
        ingest.run_import(spark, lines, IMPORT_CELLS, strict, families, new_folder(spark, "import-rejects"))
    except PySparkException as failure:
        if ingest.BAD_LINE not in str(failure):
            raise
    return cellops.read_cells(spark, IMPORT_CELLS)


def import_restore_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import ``import_lines``, scan ``import_cells`` and restore every value to its line."""
    import_lines_into_cells(spark, data_dir, read_table(spark, data_dir, "import_lines"))
    scanned = cellops.read_cells(spark, IMPORT_CELLS)
    return scanned.select(utf8_text(restore_bytes(F.col("value"), 3)).alias("line"))


def region_files(spark: SparkSession, data_dir: str, regions: int = 16) -> DataFrame:
    """Divide ``import_cells`` into even key ranges and write each as sorted files of its own; one row per region.

    Positions come from a distributed sort, so the ranges are even whatever keys share their beginnings.
    """
    lines = read_table(spark, data_dir, "import_lines")
    import_lines_into_cells(spark, data_dir, lines)
    ranked = with_position(cellops.read_cells(spark, IMPORT_CELLS), ["row_key"], "pos")
    n = ranked.count()
    # Region i begins at rank floor(i * n / regions); pos is one more than the rank.
    region = F.expr(f"(pos * {regions} - 1) div {max(n, 1)}")
    folder = new_folder(spark, "regions")
    placed = ranked.withColumn("region", region.cast("int")).drop("pos")
    placed.repartitionByRange("region", "row_key").sortWithinPartitions("region", "row_key").write.partitionBy("region").parquet(folder)
    stored = spark.read.schema(placed.schema).parquet(folder).groupBy("region").agg(
        F.min("row_key").alias("first"), F.count(F.lit(1)).alias("cells"), F.sum(F.octet_length("value")).alias("value_bytes")
    )
    # One row for each region.
    order, nothing = Window.orderBy("region"), F.lit(bytearray(b""))
    return stored.select(
        "region",
        F.when(F.row_number().over(order) == 1, nothing).otherwise(F.col("first")).alias("start_key"),
        F.coalesce(F.lead("first").over(order), nothing).alias("stop_key"),
        "cells",
        "value_bytes",
    )


def cells_sync(spark: SparkSession, data_dir: str, last_batch: int = 4) -> DataFrame:
    """Bring a copy of ``user_cells`` that ends with batch ``last_batch`` up to date; one row per cell that differed."""
    families = declared_families(spark, data_dir, USER_CELLS)
    puts = read_table(spark, data_dir, "cell_puts")
    _fresh_table(spark, data_dir, USER_CELLS_COPY, USER_CELLS)
    apply_puts(spark, USER_CELLS_COPY, puts.where(F.col("batch_id") <= last_batch), families)
    user_cells_after_puts(spark, data_dir)
    cellops.apply_changes(spark, USER_CELLS, deletes=read_table(spark, data_dir, "row_deletes"))
    return cellops.sync_table(spark, USER_CELLS, USER_CELLS_COPY)


def cells_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each cell of ``user_cells`` and the time span in which it was current, saved in key order."""
    accepted, _ = cellops.split_by_family(read_table(spark, data_dir, "cell_puts"), declared_families(spark, data_dir, USER_CELLS))
    folder = new_folder(spark, "cells-history")
    cellops.history(accepted).write.parquet(folder)
    return spark.read.parquet(folder)


# ---- DuckDB SQL stating each result (tables registered as views under their names) ----

# Newest version per cell among puts to declared families.
USER_CELLS_SQL = r"""
SELECT row_key, family, qualifier, ts, value FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier
                               ORDER BY ts DESC, batch_id DESC, value DESC) AS rn
  FROM cell_puts
  WHERE family IN (SELECT family FROM cell_families WHERE table_name = 'user_cells'))
WHERE rn = 1
"""

CELLS_DELETE_ROW_SQL = "SELECT * FROM (" + USER_CELLS_SQL + ") WHERE row_key <> 'row00'::BLOB"

CELLS_DELETE_ROWS_SQL = (
    "SELECT * FROM (" + USER_CELLS_SQL + ") c WHERE NOT EXISTS (SELECT 1 FROM row_deletes d WHERE d.row_key = c.row_key)"
)

CELLS_GET_SQL = (
    "SELECT * FROM (" + USER_CELLS_SQL + ") c WHERE EXISTS (SELECT 1 FROM row_deletes d WHERE d.row_key = c.row_key)"
)

CELLS_SCAN_SQL = (
    "SELECT row_number() OVER (ORDER BY row_key, encode(family), qualifier)::BIGINT AS pos, * FROM ("
    + USER_CELLS_SQL + ")"
)

CELLS_SCAN_RANGE_SQL = (
    "SELECT row_number() OVER (ORDER BY row_key, encode(family), qualifier)::BIGINT AS pos, * FROM ("
    + USER_CELLS_SQL + ") WHERE row_key >= 'row01'::BLOB AND row_key < 'row02'::BLOB"
)

CELLS_AS_TABLE_SQL = (
    "SELECT row_key, max(value) FILTER (family = 'cf' AND qualifier = 'name'::BLOB) AS cf_name, "
    "max(value) FILTER (family = 'cf' AND qualifier = 'a'::BLOB) AS cf_a, "
    "max(value) FILTER (family = 'cf' AND qualifier = 'v'::BLOB) AS cf_v, "
    "max(value) FILTER (family = 'meta' AND qualifier = 'name'::BLOB) AS meta_name "
    "FROM (" + USER_CELLS_SQL + ") GROUP BY row_key"
)

CELLS_CREATE_SQL = "SELECT table_name, family FROM cell_families WHERE table_name = 'user_cells'"

CELLS_DROP_SQL = "SELECT true AS dropped"

IMPORT_RESTORE_SQL = r"""
SELECT DISTINCT line FROM import_lines WHERE NOT (line <> '' AND rtrim(line, chr(9)) = '')
"""

REGION_FILES_SQL = (
    "WITH cells AS (SELECT *, row_number() OVER (ORDER BY row_key) - 1 AS rank, count(*) OVER () AS n FROM ("
    + IMPORT_CELLS_SQL + r""")),
bounds AS (SELECT i, i * n // 16 AS low, (i + 1) * n // 16 AS high FROM range(16) r(i), (SELECT count(*) AS n FROM cells)),
regions AS (
  SELECT i::INTEGER AS region, min(row_key) AS first, count(*)::BIGINT AS cells, sum(octet_length(value))::BIGINT AS value_bytes
  FROM bounds JOIN cells ON rank >= low AND rank < high GROUP BY i)
SELECT region, CASE WHEN row_number() OVER (ORDER BY region) = 1 THEN ''::BLOB ELSE first END AS start_key,
       coalesce(lead(first) OVER (ORDER BY region), ''::BLOB) AS stop_key, cells, value_bytes
FROM regions
"""
)

CELLS_SYNC_SQL = (
    "WITH old AS (" + USER_CELLS_SQL.replace("FROM cell_puts", "FROM (SELECT * FROM cell_puts WHERE batch_id <= 4)")
    + "), new AS (" + CELLS_DELETE_ROWS_SQL + r""")
SELECT row_key, family, qualifier,
       CASE WHEN old.ts IS NULL THEN 'added' WHEN new.ts IS NULL THEN 'removed' ELSE 'changed' END AS change,
       old.ts AS old_ts, old.value AS old_value, new.ts AS new_ts, new.value AS new_value
FROM old FULL JOIN new USING (row_key, family, qualifier)
WHERE old.ts IS NULL OR new.ts IS NULL OR old.ts <> new.ts OR old.value <> new.value
"""
)

CELLS_HISTORY_SQL = r"""
SELECT row_key, family, qualifier, ts, lead(ts) OVER (PARTITION BY row_key, family, qualifier ORDER BY ts) AS valid_to, value
FROM (SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier, ts ORDER BY batch_id DESC, value DESC) AS rn
      FROM cell_puts WHERE family IN (SELECT family FROM cell_families WHERE table_name = 'user_cells'))
WHERE rn = 1
"""
