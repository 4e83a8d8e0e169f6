"""Bulk import of delimited lines into a cell table.

Each line becomes one cell: the composite row key of
:mod:`tessera.functions.rowkeys`, one family, an empty qualifier, the job's
ingest clock as timestamp, and the whole line as value (shifted byte by byte
when payload obfuscation is on).  A line that lacks a key field is bad: it is
written to a rejects output with its file, offset and reason, or fails the job
in strict mode.  Lines read and bad lines are reported as job counters.

The spec and the family are checked on the driver before any data is read.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tessera.functions.codec import obfuscate_text
from tessera.functions.rowkeys import KeySpec
from tessera.operators import cells as cellops
from tessera.session import session_settings

BAD_LINE = "bad import line at "  # how the failure of a strict import begins
BAD_REASON = "missing_field"
_REJECTS = "file_path string, line_offset long, line string"
_PLACE = ["file_path", "line_offset", "line"]


@dataclass(frozen=True)
class ImportOptions:
    """Import settings; the defaults are those of a plain line import."""

    key_fields: str | list = "0,ts"
    strategies: str | list | None = "r,"
    field_separator: str = "\t"
    separator_is_regex: bool = False
    key_separator: str = "|"
    family: str = "cf"
    value_shift: int | None = 3  # None stores the line's bytes unchanged
    charset: str = "UTF-8"
    skip_bad_lines: bool = True
    ingest_ms: int = 1_700_000_000_000
    tz: str = "UTC"

    def key_spec(self) -> KeySpec:
        return KeySpec.parse(
            self.key_fields, self.strategies, self.field_separator, self.key_separator,
            self.separator_is_regex, self.tz,
        )


def annotate(lines: DataFrame, spec: KeySpec, ingest_ms: int, text_col: str = "line") -> DataFrame:
    """Lines with their ``row_key`` (null when bad) and ``bad`` flag."""
    fields = spec.fields_of(F.col(text_col))
    with_fields = lines.withColumn("_fields", fields)
    return with_fields.select(
        *lines.columns,
        spec.key(F.col(text_col), F.col("_fields"), ingest_ms).alias("row_key"),
        spec.is_bad(F.col("_fields")).alias("bad"),
    ).drop("_fields")


def bad_lines(annotated: DataFrame, strict: bool = False) -> DataFrame:
    """``file_path, line_offset, line, reason`` for each bad line.

    In strict mode evaluating the result fails at the first bad line.
    """
    rejected = annotated.where(F.col("bad")).select("file_path", "line_offset", "line", F.lit(BAD_REASON).alias("reason"))
    if strict:
        message = F.concat(F.lit(BAD_LINE), F.col("file_path"), F.lit(":"), F.col("line_offset").cast("string"))
        rejected = rejected.where(F.raise_error(message).isNull())
    return rejected


def fail_on_bad_lines(annotated: DataFrame) -> DataFrame:
    """``annotated`` with a check that fails the job at any bad line."""
    message = F.concat(F.lit(BAD_LINE), F.col("file_path"), F.lit(":"), F.col("line_offset").cast("string"))
    return annotated.where(F.when(F.col("bad"), F.raise_error(message)).otherwise(F.lit(True)))


def _cell_columns(opts: ImportOptions, text_col: str = "line") -> dict[str, Column]:
    value = F.encode(F.col(text_col), opts.charset)
    if opts.value_shift is not None:
        value = obfuscate_text(F.col(text_col), opts.value_shift, opts.charset)
    return {
        "row_key": F.encode(F.col("row_key"), "UTF-8"),
        "family": F.lit(opts.family),
        "qualifier": F.lit(bytearray(b"")),
        "ts": F.lit(opts.ingest_ms).cast("long"),
        "value": value,
    }


def to_cells(annotated: DataFrame, opts: ImportOptions, text_col: str = "line") -> DataFrame:
    """Cells for the good lines of ``annotated``."""
    return annotated.where(~F.col("bad")).select(*(c.alias(name) for name, c in _cell_columns(opts, text_col).items()))


def counters(annotated: DataFrame, name: str = "import") -> tuple[DataFrame, Observation]:
    """Attach job counters ``lines_read`` and ``bad_lines`` to ``annotated``.

    The counts are collected from the tasks of the next action that runs the
    returned DataFrame to completion.  Only one successful attempt per task
    contributes, so retried tasks do not count twice.
    """
    obs = Observation(name)
    observed = annotated.observe(
        obs, F.count(F.lit(1)).alias("lines_read"), F.count_if(F.col("bad")).alias("bad_lines")
    )
    return observed, obs


@dataclass
class ImportResult:
    table: str
    rejects_path: str
    lines_read: int
    bad_lines: int


def import_annotated(
    annotated: DataFrame, table: str, opts: ImportOptions, rejects_path: str, feed: tuple[str, int] | None = None
) -> dict[str, int]:
    """Add the good lines of ``annotated`` to ``table``, write the bad ones to ``rejects_path`` and return the counters.

    One job reads the lines and writes cells and rejects to neighbouring
    folders.  The few rejects are then written again, in their own form, where
    the caller wants them.  In strict mode the job fails at a bad line, before
    the table changes.  ``feed`` names a batch that may come again (see
    :func:`tessera.operators.cells.add_change`); nothing is read if it does.
    """
    spark = annotated.sparkSession
    observed, obs = counters(annotated if opts.skip_bad_lines else fail_on_bad_lines(annotated), f"import-{uuid.uuid4().hex}")
    good = ~F.col("bad")
    columns = _cell_columns(opts)
    placed = observed.select(
        *(F.when(good, value).alias(name) for name, value in columns.items()),
        F.when(good, 0).cast("bigint").alias("seq"),
        *(F.when(~good, F.col(name)).alias(name) for name in _PLACE),
        F.when(good, "false").otherwise("rejected").alias("removed"),
    )
    found: dict[str, int] = {}

    def write(folder: str) -> list[str]:
        # Two open files for each task, so that its rows need no sorting.
        with session_settings(spark, {"spark.sql.maxConcurrentOutputFileWriters": "2"}):
            writer = placed.write.partitionBy("removed").option("parquet.bloom.filter.enabled#row_key", "true")
            writer.parquet(folder)
        found.update(obs.get)
        rejected = spark.createDataFrame([], _REJECTS)
        if found["bad_lines"]:
            rejected = spark.read.schema(_REJECTS).parquet(f"{folder}/removed=rejected")
        rejects = rejected.select(*_PLACE, F.lit(BAD_REASON).alias("reason"))
        rejects.write.mode("overwrite" if feed else "errorifexists").parquet(rejects_path)
        return ["removed=false"] if found["lines_read"] > found["bad_lines"] else []

    cellops.add_change(spark, table, write, feed)
    return found


def run_import(
    spark: SparkSession, lines: DataFrame, table: str, opts: ImportOptions, families: list[str],
    rejects_path: str,
) -> ImportResult:
    """Import ``lines`` (``file_path, line_offset, line``) into cell table ``table``.

    ``families`` are the families declared for the table; the import fails
    before reading anything if ``opts.family`` is not one of them.  The table
    is created when absent.  Bad lines go to Parquet at ``rejects_path``.
    """
    spec = opts.key_spec()
    if opts.family not in families:
        raise ValueError(f"family {opts.family!r} is not declared for table {table}")
    cellops.create_cell_table(spark, table, families)
    found = import_annotated(annotate(lines, spec, opts.ingest_ms), table, opts, rejects_path)
    return ImportResult(table, rejects_path, found["lines_read"], found["bad_lines"])
