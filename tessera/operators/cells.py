"""Wide-column cell tables on Parquet: create, upsert, delete, get, scan, export.

A cell table holds sparse cells ``row_key binary, family string, qualifier
binary, ts bigint, value binary``; a cell is identified by (row_key, family,
qualifier) and keeps only its newest version.  The table is a catalog table
over Parquet whose declared families are a table property.

A change appends: its puts and the keys of its deleted rows are written to
folders of their own and then added to the table as a partition, which makes
the change visible as a whole.  No file is ever rewritten, so a change costs
what it holds and not what the table holds, a failed attempt leaves nothing
that readers see, and results read earlier stay readable.

:func:`compact` merges all changes into a base: one copy of the table, sorted
by cell key, with an index of the keys in each file.  Reading takes the base as
it is and merges only the cells that later changes touch, so the base isn't
shuffled while changes are small.  :func:`tidy` keeps the number of changes
bounded.  One process at a time may change a table; any number may read it.

The set-at-a-time transforms (:func:`upsert`, :func:`delete_rows`,
:func:`get_rows`, :func:`scan`, ...) work on any DataFrame of cells; the
``*_in_table`` functions and :func:`apply_changes` work on a catalog table.
"""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Callable

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.codec import escape_binary, utf8_text
from tessera.operators.ordering import with_next, with_position
from tessera.session import new_folder, own_folders, remove_own_folder

CELL_KEY = ["row_key", "family", "qualifier"]
CELL_COLUMNS = ["row_key", "family", "qualifier", "ts", "value"]
CELL_SCHEMA = T.StructType(
    [
        T.StructField("row_key", T.BinaryType()),
        T.StructField("family", T.StringType()),
        T.StructField("qualifier", T.BinaryType()),
        T.StructField("ts", T.LongType()),
        T.StructField("value", T.BinaryType()),
    ]
)
FAMILIES_PROPERTY = "cell.families"

# Stored versions carry their order within a change; ids of changes sort in the order of the changes.
_STORED_DDL = (
    "row_key BINARY, family STRING, qualifier BINARY, ts BIGINT, value BINARY, seq BIGINT, "
    "change STRING, removed BOOLEAN"
)
# "." sorts after "-": merged changes follow what they merge and precede the next change.
_JOINED, _BASE = ".joined-", ".merged-"
_RANGES = "_key-ranges"  # readers of tables skip names with a leading underscore
_FEED_PROPERTY = "cell.applied."
MOST_CHANGES = 16
MOST_INDEXED_LOOKUPS = 1_000
_STORED_BEFORE_PUTS = -(1 << 62)


def _quote_ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_text(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


# ---- table metadata ----------------------------------------------------------


def declared_families_from(families: DataFrame, table: str) -> list[str]:
    """Families a catalogue DataFrame (table_name, family) declares for ``table``."""
    # Families are part of a table's definition, like its columns, and are kept in its metadata.
    rows = families.where(F.col("table_name") == table).select("family").distinct().collect()
    return sorted(r.family for r in rows)


def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table)


def create_cell_table(spark: SparkSession, table: str, families: list[str]) -> bool:
    """Create ``table`` with ``families`` unless it exists; True if created.

    An existing table keeps its families and cells.
    """
    if not families:
        raise ValueError("a cell table needs at least one family")
    if table_exists(spark, table):
        return False
    location = new_folder(spark, f"cells-{table}")
    declared = ",".join(sorted(set(families)))
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_quote_ident(table)} ({_STORED_DDL}) USING parquet "
        f"PARTITIONED BY (change, removed) LOCATION {_quote_text(location)} "
        f"TBLPROPERTIES ({_quote_text(FAMILIES_PROPERTY)} = {_quote_text(declared)})"
    )
    return True


def table_families(spark: SparkSession, table: str) -> list[str]:
    """Declared families of an existing cell table."""
    rows = spark.sql(f"SHOW TBLPROPERTIES {_quote_ident(table)} ({_quote_text(FAMILIES_PROPERTY)})").collect()
    return [f for f in rows[0]["value"].split(",") if f] if rows else []


def table_location(spark: SparkSession, table: str) -> str:
    # A filter in Spark would start a job for these few rows, and every change of a table asks for them.
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_quote_ident(table)}").collect()
    return next(r.data_type for r in rows if r.col_name == "Location")


def families_frame(spark: SparkSession, table: str) -> DataFrame:
    """``table_name, family``: one row per declared family of ``table``."""
    rows = [(table, f) for f in table_families(spark, table)]
    return spark.createDataFrame(rows, "table_name string, family string")


def drop_cell_table(spark: SparkSession, table: str, purge: bool = True) -> bool:
    """Drop ``table``; True when dropped or already absent.

    With ``purge`` the table's folder is removed too when this process
    created it; folders of earlier incarnations of the table are left for
    readers that may still hold them.
    """
    try:
        location = table_location(spark, table) if table_exists(spark, table) else None
        spark.sql(f"DROP TABLE IF EXISTS {_quote_ident(table)}")
    except PySparkException as failure:
        logging.getLogger(__name__).warning("table %s was not dropped: %s", table, failure)
        return False
    if purge and location:
        for folder in own_folders(f"cells-{table}-"):
            if location.rstrip("/").endswith(folder.rsplit("/", 1)[-1]):
                remove_own_folder(folder)
    return True


def _partitions(spark: SparkSession, table: str) -> tuple[str | None, list[str]]:
    """The partition of the base, if there is one, and ``change=<id>/removed=<flag>`` of every later change, oldest first."""
    found = sorted(r[0] for r in spark.sql(f"SHOW PARTITIONS {_quote_ident(table)}").collect())
    bases = [i for i, p in enumerate(found) if _BASE in p]
    # What precedes the last base is merged in it, and about to leave the table.
    return (found[bases[-1]], found[bases[-1] + 1 :]) if bases else (None, found)


def _change_of(partition: str) -> str:
    return partition.split("/")[0].removeprefix("change=")


def _stored(spark: SparkSession, location: str, partitions: list[str]) -> DataFrame:
    if not partitions:
        return spark.createDataFrame([], _STORED_DDL)
    reader = spark.read.schema(_STORED_DDL).option("basePath", location)
    return reader.parquet(*(f"{location}/{p}" for p in partitions))


def _changes(spark: SparkSession, location: str, partitions: list[str]) -> tuple[DataFrame, DataFrame | None]:
    """Versions put by changes and not removed by a later one; and the row keys that changes removed, if any."""
    removals = [p for p in partitions if p.endswith("removed=true")]
    versions = _stored(spark, location, [p for p in partitions if p not in removals])
    if not removals:
        return versions, None
    removed = _stored(spark, location, removals).groupBy("row_key").agg(F.max("change").alias("_removed_by"))
    versions = versions.join(removed, "row_key", "left").where(
        F.col("_removed_by").isNull() | (F.col("change") > F.col("_removed_by"))
    )
    return versions.drop("_removed_by"), removed.select("row_key")


def _merged(base: DataFrame | None, versions: DataFrame, removed: DataFrame | None) -> DataFrame:
    """``base``, one version per cell, after later changes.

    Only cells with a later version are merged; the planner broadcasts their keys when they are few.
    """
    if base is None:
        return newest_versions(versions, "change", "seq")
    if removed is not None:
        base = base.join(removed, "row_key", "left_anti")
    touched = versions.select(*CELL_KEY).distinct()
    rivals = base.join(touched, CELL_KEY, "left_semi").unionByName(versions)
    untouched = base.join(touched, CELL_KEY, "left_anti").select(*CELL_COLUMNS)
    return untouched.unionByName(newest_versions(rivals, "change", "seq"))


def read_cells(spark: SparkSession, table: str) -> DataFrame:
    """Cells of ``table`` as of this call; later changes don't affect the result.

    Filters on the row key reach the stored files.
    """
    location, (base, changes) = table_location(spark, table), _partitions(spark, table)
    stored = _stored(spark, location, [base]) if base else None
    if base and not changes:
        return stored.select(*CELL_COLUMNS)
    return _merged(stored, *_changes(spark, location, changes))


# ---- set-at-a-time transforms ------------------------------------------------


def split_by_family(puts: DataFrame, families: list[str]) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) puts; family names compare case-sensitively."""
    declared = F.col("family").isin(families) if families else F.lit(False)
    accepted = puts.where(declared)
    rejected = puts.where(~declared | F.col("family").isNull())
    return accepted, rejected


def newest_versions(cells: DataFrame, *order_cols: str) -> DataFrame:
    """One row per cell: greatest ts, then greatest ``order_cols``, then the
    greatest value in unsigned byte order.

    A grouped ``max`` over a struct is used rather than a ranking window, so
    each task reduces its own versions before the shuffle: a cell written
    millions of times never gathers its versions in one task.
    """
    versions = cells.select(*CELL_KEY, F.struct("ts", *order_cols, "value").alias("_v"))
    newest = versions.groupBy(*CELL_KEY).agg(F.max("_v").alias("_v"))
    return newest.select(*CELL_KEY, F.col("_v.ts").alias("ts"), F.col("_v.value").alias("value"))


def history(puts: DataFrame, order_col: str = "batch_id") -> DataFrame:
    """Every version of each cell with ``valid_to``, the time of the next one, or null for the newest.

    Of several puts of a cell at one time the latest counts, then the greatest value.
    """
    versions = puts.groupBy(*CELL_KEY, "ts").agg(F.max(F.struct(order_col, "value")).alias("_v"))
    dated = with_next(versions, CELL_KEY, "ts", "valid_to")
    return dated.select(*CELL_KEY, "ts", "valid_to", F.col("_v.value").alias("value"))


def as_of(versions: DataFrame, ts: int) -> DataFrame:
    """The cells that were current at ``ts``, from a :func:`history`."""
    current = (F.col("ts") <= ts) & (F.col("valid_to").isNull() | (F.col("valid_to") > ts))
    return versions.where(current).select(*CELL_COLUMNS)


def _with_seq(puts: DataFrame, order_col: str | None) -> DataFrame:
    seq = F.col(order_col) if order_col else F.lit(0)
    return puts.select(*CELL_COLUMNS, seq.cast("long").alias("seq"))


def upsert(current: DataFrame, puts: DataFrame, order_col: str | None = "batch_id") -> DataFrame:
    """Cells after applying ``puts`` to ``current``; on equal ts a put beats
    the stored cell, later puts beat earlier ones, then the greater value."""
    stored = current.select(*CELL_COLUMNS, F.lit(_STORED_BEFORE_PUTS).cast("long").alias("seq"))
    return newest_versions(stored.unionByName(_with_seq(puts, order_col)), "seq")


def delete_rows(cells: DataFrame, keys: DataFrame, key_col: str = "row_key") -> DataFrame:
    """Cells whose row key equals none of ``keys``; unknown keys are ignored.

    Keys are de-duplicated first; the join shuffles both sides on the row key
    (adaptive execution may broadcast the keys when they turn out small, and
    splits a skewed row key across tasks).
    """
    doomed = keys.select(F.col(key_col).alias("row_key")).where(F.col("row_key").isNotNull()).distinct()
    return cells.join(doomed, "row_key", "left_anti")


def delete_row(cells: DataFrame, key: bytes) -> DataFrame:
    """Cells of every row except ``key`` (compared byte for byte)."""
    return cells.where(F.col("row_key") != F.lit(bytearray(key)))


def get_rows(cells: DataFrame, keys: DataFrame, key_col: str = "row_key") -> DataFrame:
    """All cells of the requested rows; a key requested twice is answered once."""
    wanted = keys.select(F.col(key_col).alias("row_key")).where(F.col("row_key").isNotNull())
    return cells.join(wanted, "row_key", "left_semi")


def get_row(cells: DataFrame, key: bytes) -> DataFrame:
    """All cells of one row; the equality filter reaches the Parquet scan."""
    return cells.where(F.col("row_key") == F.lit(bytearray(key)))


def scan(cells: DataFrame) -> DataFrame:
    """All cells numbered by ``pos`` in unsigned byte order of the cell key."""
    return with_position(cells, [F.col(c).asc() for c in CELL_KEY], "pos").select("pos", *CELL_COLUMNS)


def scan_range(cells: DataFrame, start: bytes | None, stop: bytes | None) -> DataFrame:
    """Cells with ``start <= row_key < stop`` (either bound may be open), numbered by ``pos``."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("row_key") >= F.lit(bytearray(start)))
    if stop is not None:
        cond = cond & (F.col("row_key") < F.lit(bytearray(stop)))
    return scan(cells.where(cond))


def as_rows(cells: DataFrame, mapping: dict[str, tuple[str, bytes]]) -> DataFrame:
    """One row per row key, with a column for each mapped cell (family, qualifier).

    A missing cell gives null.  Each task reduces its own cells before the shuffle.
    """
    columns = [
        F.max(F.when((F.col("family") == family) & (F.col("qualifier") == F.lit(bytearray(qualifier))), F.col("value")))
        .alias(name)
        for name, (family, qualifier) in mapping.items()
    ]
    return cells.groupBy("row_key").agg(*columns)


def export(cells: DataFrame) -> DataFrame:
    """Readable dump: key parts with ``\\xHH`` escapes, value as UTF-8 text."""
    return cells.select(
        escape_binary(F.col("row_key")).alias("row"),
        escape_binary(F.encode(F.col("family"), "UTF-8")).alias("family"),
        escape_binary(F.col("qualifier")).alias("qualifier"),
        F.col("ts"),
        utf8_text(F.col("value")).alias("value"),
    )


# ---- table operations --------------------------------------------------------


def get_row_in_table(spark: SparkSession, table: str, key: bytes) -> DataFrame:
    """Cells of one row of ``table``."""
    return get_row(read_cells(spark, table), key)


def _files_with(spark: SparkSession, location: str, base: str, keys: DataFrame) -> DataFrame:
    """The base's files whose key range holds one of ``keys``."""
    ranges = spark.read.parquet(f"{location}/{_RANGES}/{_change_of(base)}")
    held = (F.col("row_key") >= F.col("first_key")) & (F.col("row_key") <= F.col("last_key"))
    files = [r.file for r in ranges.join(F.broadcast(keys), held, "left_semi").select("file").collect()]
    reader = spark.read.schema(_STORED_DDL).option("basePath", location)
    return reader.parquet(*(f"{location}/{base}/{name}" for name in files)) if files else _stored(spark, location, [])


def get_rows_in_table(spark: SparkSession, table: str, keys: DataFrame, key_col: str = "row_key") -> DataFrame:
    """Cells of the requested rows of ``table``; a key requested twice is answered once.

    For up to ``MOST_INDEXED_LOOKUPS`` keys, only those files of the base are
    opened that can hold them; more keys are joined with the whole table.
    """
    location, (base, changes) = table_location(spark, table), _partitions(spark, table)
    wanted = keys.select(F.col(key_col).alias("row_key")).where(F.col("row_key").isNotNull()).distinct()
    few = wanted.limit(MOST_INDEXED_LOOKUPS + 1).collect() if base else []
    if not base or len(few) > MOST_INDEXED_LOOKUPS:
        return get_rows(read_cells(spark, table), keys, key_col)
    wanted = spark.createDataFrame(few, "row_key binary")
    stored = get_rows(_files_with(spark, location, base, wanted), wanted)
    versions, removed = _changes(spark, location, changes)
    return _merged(stored, get_rows(versions, wanted), removed).select(*CELL_COLUMNS)


def _add_partitions(spark: SparkSession, table: str, partitions: list[str]) -> None:
    spark.sql(f"ALTER TABLE {_quote_ident(table)} ADD {' '.join(map(_spec, partitions))}")


def _spec(partition: str) -> str:
    return f"PARTITION (change = '{_change_of(partition)}', removed = {partition.rsplit('=', 1)[1]})"


def _feed_of(change: str) -> tuple[str, int] | None:
    """The feed and number in the id of a change that has them."""
    found = re.match(r"\d+-(\w+)\.(\d+)-", change, re.ASCII)
    return (found[1], int(found[2])) if found else None


def _last_applied(spark: SparkSession, table: str, changes: list[str]) -> dict[str, int]:
    """The greatest number applied of every feed, from the table's properties and its changes."""
    rows = spark.sql(f"SHOW TBLPROPERTIES {_quote_ident(table)}").collect()
    last = {r.key.removeprefix(_FEED_PROPERTY): int(r.value) for r in rows if r.key.startswith(_FEED_PROPERTY)}
    for feed, number in filter(None, (_feed_of(_change_of(p)) for p in changes)):
        last[feed] = max(number, last.get(feed, -1))
    return last


def add_change(spark: SparkSession, table: str, write: Callable[[str], list[str]], feed: tuple[str, int] | None = None) -> bool:
    """Make what ``write`` puts into a new folder a change of ``table``.

    ``write`` gets the folder's path and returns which of its parts count:
    ``removed=false`` for puts, ``removed=true`` for the keys of deleted rows.
    ``feed`` is a name (ASCII letters, digits and ``_``) and a number that grows
    with each change of that feed.  A number that isn't above the last one
    applied is left out and gives False, so a stream may hand over a batch
    again after a failure.
    """
    base, changes = _partitions(spark, table)
    if feed:
        if not re.fullmatch(r"\w+", feed[0], re.ASCII):
            raise ValueError(f"feed {feed[0]!r} has other characters than letters, digits and _")
        if feed[1] <= _last_applied(spark, table, changes).get(feed[0], -1):
            return False
    newest = _change_of(changes[-1] if changes else base) if changes or base else "0" * 12
    source = f"{feed[0]}.{feed[1]}" if feed else ""
    change = f"change={int(newest[:12]) + 1:012d}-{source}-{uuid.uuid4().hex[:12]}"
    parts = write(f"{table_location(spark, table)}/{change}")
    if parts:
        _add_partitions(spark, table, [f"{change}/{part}" for part in parts])
    return bool(parts)


def puts_writer(puts: DataFrame, order_col: str | None):
    """A Parquet writer of ``puts`` whose Bloom filters let lookups skip files that lack a key."""
    return _with_seq(puts, order_col).write.option("parquet.bloom.filter.enabled#row_key", "true")


def apply_changes(
    spark: SparkSession, table: str, puts: DataFrame | None = None, deletes: DataFrame | None = None,
    order_col: str | None = "batch_id", key_col: str = "row_key", feed: tuple[str, int] | None = None,
) -> bool:
    """Apply ``puts`` (newest wins per cell), then remove the rows listed in ``deletes``.

    Only the change itself is written, by the tasks that compute it.  See
    :func:`add_change` for ``feed`` and the result.  The caller checks families first.
    """

    def write(folder: str) -> list[str]:
        if puts is not None:
            puts_writer(puts, order_col).parquet(f"{folder}/removed=false")
        if deletes is not None:
            doomed = deletes.select(F.col(key_col).alias("row_key")).where(F.col("row_key").isNotNull()).distinct()
            doomed.write.parquet(f"{folder}/removed=true")
        return ["removed=false"] * (puts is not None) + ["removed=true"] * (deletes is not None)

    return add_change(spark, table, write, feed)


def differences(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row per cell that differs: the cell, ``change`` and its times and values in both.

    ``change`` is ``added``, ``removed`` or ``changed``.
    """
    sides = [
        df.select(*CELL_KEY, F.col("ts").alias(f"{side}_ts"), F.col("value").alias(f"{side}_value"))
        for side, df in (("old", old), ("new", new))
    ]
    joined = sides[0].join(sides[1], CELL_KEY, "full")
    equal = (F.col("old_ts") == F.col("new_ts")) & (F.col("old_value") == F.col("new_value"))
    change = F.when(F.col("old_ts").isNull(), "added").when(F.col("new_ts").isNull(), "removed").otherwise("changed")
    return joined.where(~F.coalesce(equal, F.lit(False))).select(
        *CELL_KEY, change.alias("change"), "old_ts", "old_value", "new_ts", "new_value"
    )


def sync_table(spark: SparkSession, source: str, copy: str) -> DataFrame:
    """Make ``copy`` hold the cells of ``source`` and return the :func:`differences` there were.

    Changes remove whole rows: a row that lost a cell is removed, and what is left of it put again.
    """
    current, folder = read_cells(spark, source), new_folder(spark, "cell-differences")
    differences(read_cells(spark, copy), current).write.parquet(folder)
    found = spark.read.parquet(folder)
    # A cell that went back in time would lose against the stored one, so its row is written anew too.
    rewritten = found.where((F.col("change") == "removed") | (F.col("new_ts") <= F.col("old_ts"))).select("row_key").distinct()
    apply_changes(spark, copy, deletes=rewritten)
    changed = found.where("new_ts IS NOT NULL").join(rewritten, "row_key", "left_anti")
    changed = changed.select(*CELL_KEY, F.col("new_ts").alias("ts"), F.col("new_value").alias("value"))
    apply_changes(spark, copy, puts=changed.unionByName(get_rows(current, rewritten)), order_col=None)
    return found


def _replace(spark: SparkSession, table: str, old: list[str], new: list[str]) -> None:
    """Put ``new`` partitions in the place of ``old`` ones; the feeds of these are remembered."""
    applied = ", ".join(f"'{_FEED_PROPERTY}{feed}' = '{n}'" for feed, n in _last_applied(spark, table, old).items())
    if applied:
        spark.sql(f"ALTER TABLE {_quote_ident(table)} SET TBLPROPERTIES ({applied})")
    _add_partitions(spark, table, new)
    spark.sql(f"ALTER TABLE {_quote_ident(table)} DROP IF EXISTS {', '.join(map(_spec, old))}")


def compact(spark: SparkSession, table: str) -> bool:
    """Merge all changes so far into a new base; False if there is nothing to merge.

    The base is in range partitions, so a row that holds a third of all cells
    is spread over many files, and key lookups and key-range scans skip most
    of them.  The files of what was merged stay for readers that hold them.
    """
    base, changes = _partitions(spark, table)
    if not changes:
        return False
    location, change = table_location(spark, table), f"{_change_of(changes[-1])[:12]}{_BASE}{uuid.uuid4().hex[:12]}"
    new = f"change={change}/removed=false"
    cells = read_cells(spark, table).repartitionByRange(*CELL_KEY).sortWithinPartitions(*CELL_KEY)
    cells.write.parquet(f"{location}/{new}")
    ranges = _stored(spark, location, [new]).groupBy(F.col("_metadata.file_name").alias("file"))
    ranges = ranges.agg(F.min("row_key").alias("first_key"), F.max("row_key").alias("last_key"))
    ranges.write.parquet(f"{location}/{_RANGES}/{change}")
    _replace(spark, table, ([base] if base else []) + changes, [new])
    return True


def join_changes(spark: SparkSession, table: str) -> None:
    """Merge the changes since the last compaction into one, without touching the base."""
    _, changes = _partitions(spark, table)
    location, id_ = table_location(spark, table), f"change={_change_of(changes[-1])[:12]}{_JOINED}"
    versions, removed = _changes(spark, location, changes)
    # Removals come first, as a change of their own: they concern the base, not the puts that outlived them.
    new = [f"{id_}1-{uuid.uuid4().hex[:12]}/removed=false"]
    puts_writer(newest_versions(versions, "change", "seq"), None).parquet(f"{location}/{new[0]}")
    if removed is not None:
        new.append(f"{id_}0-{uuid.uuid4().hex[:12]}/removed=true")
        removed.write.parquet(f"{location}/{new[1]}")
    _replace(spark, table, changes, new)


def tidy(spark: SparkSession, table: str, most_changes: int = MOST_CHANGES) -> None:
    """Keep the number of changes at ``most_changes`` or less.

    Changes are joined with each other, and with the base once they hold half
    as many versions.  So a version is rewritten a number of times that grows
    with the logarithm of the table, however many changes there are.
    """
    base, changes = _partitions(spark, table)
    if len(changes) <= most_changes:
        return
    location = table_location(spark, table)
    recent, stored = (_stored(spark, location, p).count() for p in (changes, [base] if base else []))
    if 2 * recent >= stored:
        compact(spark, table)
    else:
        join_changes(spark, table)
