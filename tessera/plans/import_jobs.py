"""Jobs over delimited import records (``import_lines``) and stored cells
(``cell_puts``): field splitting, key building, column transforms, counters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import codec, fields, masks, times
from tessera.functions.rowkeys import KeySpec
from tessera.operators import catalog, ingest
from tessera.operators.ordering import running_totals
from tessera.session import new_folder
from tessera.sources.dated import day_of_path
from tessera.sources.tables import read_table

EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
COMPACT_TIME_FORMAT = "yyyyMMddHHmmss"


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "import_lines")


def split_fields(spark: SparkSession, data_dir: str, sep: str = "\t", width: int = 5) -> DataFrame:
    """Field count and fields 0 to ``width - 1`` of each record."""
    arr = fields.split_dropping_trailing(F.col("line"), sep)
    return _lines(spark, data_dir).select(
        "file_path", "line_offset",
        F.size(arr).cast("int").alias("field_count"),
        *[F.get(arr, i).alias(f"f{i}") for i in range(width)],
    )


def fingerprint_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """MD5 of each record's UTF-8 bytes as 32 upper-case hex digits."""
    return _lines(spark, data_dir).select("file_path", "line_offset", codec.md5_hex_upper(F.col("line")).alias("md5"))


def reverse_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field 0 and its reversal by code point."""
    account = fields.leading_field(F.col("line"))
    return _lines(spark, data_dir).select(
        "file_path", "line_offset", account.alias("account"), F.reverse(account).alias("reversed")
    )


def mask_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field 0 with the fixed digit substitution applied."""
    account = fields.leading_field(F.col("line"))
    return _lines(spark, data_dir).select(
        "file_path", "line_offset", account.alias("account"), masks.mask_digits(account).alias("masked")
    )


def unmask_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field 0 with the inverse digit substitution applied."""
    account = fields.leading_field(F.col("line"))
    return _lines(spark, data_dir).select(
        "file_path", "line_offset", account.alias("account"), masks.unmask_digits(account).alias("unmasked")
    )


def time_to_millis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field 1 as epoch milliseconds (UTC), or unchanged if it doesn't read."""
    event_time = fields.second_field(F.col("line"))
    return _lines(spark, data_dir).select(
        "file_path", "line_offset", event_time.alias("event_time"),
        times.time_to_millis(event_time, EVENT_TIME_FORMAT, "UTC").alias("millis"),
    )


def time_reformat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field 1 rewritten to ``yyyyMMddHHmmss`` (UTC), or unchanged if it doesn't read."""
    event_time = fields.second_field(F.col("line"))
    return _lines(spark, data_dir).select(
        "file_path", "line_offset", event_time.alias("event_time"),
        times.time_reformat(event_time, EVENT_TIME_FORMAT, COMPACT_TIME_FORMAT, "UTC").alias("reformatted"),
    )


def millis_to_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell timestamps formatted as ``yyyyMMddHHmmss`` in UTC."""
    puts = read_table(spark, data_dir, "cell_puts")
    return puts.select("ts", times.millis_to_time(F.col("ts"), COMPACT_TIME_FORMAT, "UTC").alias("formatted"))


def obfuscate_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's UTF-8 bytes shifted by 3 modulo 256."""
    return _lines(spark, data_dir).select(
        "file_path", "line_offset", codec.obfuscate_text(F.col("line"), 3).alias("value")
    )


def restore_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored cell values shifted back by 3 and decoded as UTF-8."""
    puts = read_table(spark, data_dir, "cell_puts")
    restored = codec.restore_bytes(F.col("value"), 3)
    return puts.select(
        "row_key", "family", "qualifier", "ts",
        restored.alias("restored_bytes"), codec.utf8_text(restored).alias("restored"),
    )


# Key spec of the build_row_keys job: three fields, each with its own strategy.
ROW_KEY_FIELDS = [0, 1, 2]
ROW_KEY_STRATEGIES = ["o", "ls|" + EVENT_TIME_FORMAT, "r"]


def build_row_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Composite key ``masked|millis|reversed|MD5`` per record; null for bad records."""
    spec = KeySpec.parse(ROW_KEY_FIELDS, ROW_KEY_STRATEGIES, "\t", "|")
    annotated = ingest.annotate(_lines(spark, data_dir), spec, ingest_ms=0)
    return annotated.select("file_path", "line_offset", "row_key")


def import_bad_lines(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Records lacking key field 0, 1 or 2, with file, offset and reason."""
    spec = KeySpec.parse(ROW_KEY_FIELDS, ROW_KEY_STRATEGIES, "\t", "|")
    annotated = ingest.annotate(_lines(spark, data_dir), spec, ingest_ms=0)
    rejects = ingest.bad_lines(annotated, strict=strict)
    folder = new_folder(spark, "import-rejects")
    rejects.write.mode("errorifexists").parquet(folder)
    return spark.read.parquet(folder)


def import_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """``lines_read, bad_lines`` of a default import, gathered as job counters."""
    opts = ingest.ImportOptions()
    annotated = ingest.annotate(_lines(spark, data_dir), opts.key_spec(), opts.ingest_ms)
    observed, obs = ingest.counters(annotated)
    ingest.bad_lines(observed).write.mode("errorifexists").parquet(new_folder(spark, "import-rejects"))
    metrics = obs.get
    return spark.createDataFrame(
        [(int(metrics["lines_read"]), int(metrics["bad_lines"]))], "lines_read long, bad_lines long"
    )


IMPORT_RECORDS = "import_records"
_RECORD_COLUMNS = (
    "file_path STRING, line_offset BIGINT, account STRING, event_time TIMESTAMP, channel STRING, "
    "amount DECIMAL(18,2), note STRING, event_day DATE"
)


def typed_records(lines: DataFrame, keep: tuple[str, ...] = ("file_path", "line_offset")) -> DataFrame:
    """Lines as typed records, with ``line`` and a ``reason`` where time or amount can't be read.

    Lines that agree in the ``keep`` columns are one record.
    """
    parts = F.split("line", "\t", 5)
    amount = F.get(parts, 3)
    records = lines.dropDuplicates(list(keep)).select(
        *(name for name in keep if name != "line"),
        F.get(parts, 0).alias("account"),
        times.parse_instant(F.get(parts, 1), EVENT_TIME_FORMAT).alias("event_time"),
        F.get(parts, 2).alias("channel"),
        F.when(amount.rlike(r"\A-?[0-9]{1,16}\.[0-9]{2}\z"), amount).try_cast("decimal(18,2)").alias("amount"),
        F.get(parts, 4).alias("note"),
        F.get(parts, 1).substr(1, 10).try_cast("date").alias("event_day"),
        "line",
    )
    reason = F.when(F.col("event_time").isNull(), "event_time").when(F.col("amount").isNull(), "amount")
    return records.withColumn("reason", reason)


def import_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table ``import_records``, re-created from the import lines and divided by event day.

    Lines whose time or amount can't be read go to a quarantine folder with file, offset and reason.
    """
    records = typed_records(_lines(spark, data_dir))
    records.where("reason IS NOT NULL").select("file_path", "line_offset", "line", "reason").write.parquet(
        new_folder(spark, "import-quarantine")
    )
    catalog.drop_table(spark, IMPORT_RECORDS)
    catalog.create_table(spark, IMPORT_RECORDS, _RECORD_COLUMNS, partition_by="event_day")
    good = records.where("reason IS NULL").drop("line", "reason")
    # Few files a day; adaptive execution splits a day that is too large for one task.
    catalog.load_into(IMPORT_RECORDS, good.hint("rebalance", F.col("event_day")))
    return catalog.scan_table(spark, IMPORT_RECORDS)


def late_import_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose event time (field 1, read strictly in UTC) falls on a day
    before the ``dt=`` folder they arrived in: ``file_path, line_offset,
    event_time, folder_day, days_late``."""
    event_time = fields.second_field(F.col("line"))
    stamped = _lines(spark, data_dir).select(
        "file_path", "line_offset", event_time.alias("event_time"),
        F.to_date(day_of_path("file_path")).alias("folder_day"),
        F.to_date(F.convert_timezone(None, F.lit("UTC"), times.parse_instant(event_time, EVENT_TIME_FORMAT).cast("timestamp_ntz"))).alias("event_day"),
    )
    return stamped.select(
        "file_path", "line_offset", "event_time", "folder_day",
        F.datediff("folder_day", "event_day").alias("days_late"),
    ).where(F.col("days_late") > 0)


def resent_import_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose exact text was first received at another place: ``file_path,
    line_offset`` of the resent copy and ``first_file_path, first_line_offset``
    of the first arrival (smallest path, then offset, in byte order).  Rows
    repeated at the same file and offset are copies of one arrival, not resends.

    The first arrival per text is a grouped minimum, reduced inside each task
    before the shuffle; the join back on the text is split by adaptive
    execution when one text (such as the empty line) is very common.
    """
    lines = _lines(spark, data_dir).select("file_path", "line_offset", "line")
    first = lines.groupBy("line").agg(F.min(F.struct("file_path", "line_offset")).alias("_first"))
    joined = lines.join(first, "line")
    resent = joined.where(
        (F.col("file_path") != F.col("_first.file_path")) | (F.col("line_offset") != F.col("_first.line_offset"))
    )
    return resent.select(
        "file_path", "line_offset",
        F.col("_first.file_path").alias("first_file_path"), F.col("_first.line_offset").alias("first_line_offset"),
    )


def import_amounts_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel (field 2, lower case, trailing spaces removed): ``records``
    with a readable amount (field 3 as a decimal with two places) and their
    ``amount_total``.  Records lacking those fields or with an unreadable
    amount are left out.  The few channels are summed inside each task before
    the shuffle."""
    arr = fields.split_dropping_trailing(F.col("line"), "\t")
    parsed = _lines(spark, data_dir).select(
        F.lower(F.rtrim(F.get(arr, 2))).alias("channel"),
        F.get(arr, 3).try_cast("decimal(18,2)").alias("amount"),
    ).where(F.col("channel").isNotNull() & F.col("amount").isNotNull())
    return parsed.groupBy("channel").agg(
        F.count(F.lit(1)).alias("records"), F.sum("amount").cast("decimal(28,2)").alias("amount_total")
    )


def account_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account's records in time order, each with the running total of the amounts.

    A line received again counts once.  Records of one second stand in byte order of their lines.
    """
    records = typed_records(_lines(spark, data_dir), keep=("line",)).where("reason IS NULL")
    totals = running_totals(records.select("account", "event_time", "line", "amount"), "account", ["event_time", "line"], "amount")
    return totals.select("account", "position", "event_time", "amount", F.col("running_total").cast("decimal(38,2)").alias("running_total"))


def profile_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each field of the import lines: how often it is filled, how many values it has, and the most frequent one.

    Values are counted inside each task before they are shuffled, so a value
    that most lines share costs no more than others.
    """
    lines = _lines(spark, data_dir).select("file_path", "line_offset", "line").dropDuplicates(["file_path", "line_offset"])
    # A line of separators alone has no field; it gives one row without a position.
    values = lines.select(F.posexplode_outer(fields.split_dropping_trailing(F.col("line"), "\t")).alias("field", "value"))
    counts = values.groupBy("field", "value").agg(F.count(F.lit(1)).alias("n"))
    filled = F.col("value") != ""
    top = F.min(F.when(filled, F.struct((-F.col("n")).alias("less"), "value")))
    by_field = counts.groupBy("field").agg(
        F.coalesce(F.sum(F.when(filled, F.col("n"))), F.lit(0)).alias("filled"),
        F.coalesce(F.sum(F.when(~filled, F.col("n"))), F.lit(0)).alias("empty"),
        F.sum("n").alias("lines"), F.count_if(filled).alias("distinct_values"), top.alias("top"),
    )
    # One row for each field: every line has the first field or none.
    every = F.sum(F.when(F.coalesce("field", F.lit(0)) == 0, F.col("lines"))).over(Window.partitionBy())
    return by_field.withColumn("every", every).where("field IS NOT NULL").select(
        "field", "filled", "empty", (F.col("every") - F.col("filled") - F.col("empty")).alias("missing"), "distinct_values",
        F.col("top.value").alias("top_value"), F.coalesce(-F.col("top.less"), F.lit(0)).cast("bigint").alias("top_count"),
    )


# ---- DuckDB SQL stating each result (tables registered as views under their names) ----

# Fields split at each TAB with trailing empty fields dropped.
_FIELDS_SQL = r"""
SELECT *, CASE WHEN line = '' THEN ['']
               WHEN rtrim(line, chr(9)) = '' THEN []::VARCHAR[]
               ELSE string_split(rtrim(line, chr(9)), chr(9)) END AS f
FROM import_lines
"""

SPLIT_FIELDS_SQL = (
    "SELECT file_path, line_offset, len(f)::INTEGER AS field_count, f[1] AS f0, f[2] AS f1, f[3] AS f2, f[4] AS f3, "
    "f[5] AS f4 FROM (" + _FIELDS_SQL + ")"
)

FINGERPRINT_SQL = "SELECT file_path, line_offset, upper(md5(line)) AS md5 FROM import_lines"

# Field 0: text before the first TAB.
_ACCOUNT_SQL = "SELECT file_path, line_offset, split_part(line, chr(9), 1) AS account FROM import_lines"

REVERSE_KEYS_SQL = (
    "SELECT file_path, line_offset, account, "
    "array_to_string(list_reverse(regexp_extract_all(account, '(?s).')), '') AS reversed FROM (" + _ACCOUNT_SQL + ")"
)

# Strict read of yyyy-MM-dd HH:mm:ss: the shape is checked before parsing.
_EVENT_TIME_SQL = r"""
SELECT file_path, line_offset, event_time,
       CASE WHEN regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN try_strptime(event_time, '%Y-%m-%d %H:%M:%S') END AS parsed
FROM (SELECT file_path, line_offset,
             CASE WHEN contains(line, chr(9)) THEN split_part(line, chr(9), 2) END AS event_time
      FROM import_lines)
"""

TIME_TO_MILLIS_SQL = (
    "SELECT file_path, line_offset, event_time, coalesce(CAST(epoch_ms(parsed) AS VARCHAR), event_time) AS millis "
    "FROM (" + _EVENT_TIME_SQL + ")"
)

TIME_REFORMAT_SQL = (
    "SELECT file_path, line_offset, event_time, coalesce(strftime(parsed, '%Y%m%d%H%M%S'), event_time) AS reformatted "
    "FROM (" + _EVENT_TIME_SQL + ")"
)

MILLIS_TO_TIME_SQL = "SELECT ts, strftime(epoch_ms(ts), '%Y%m%d%H%M%S') AS formatted FROM cell_puts"

IMPORT_BAD_LINES_SQL = (
    "SELECT file_path, line_offset, line, 'missing_field' AS reason FROM (" + _FIELDS_SQL + ") WHERE len(f) < 3"
)

IMPORT_COUNTERS_SQL = (
    "SELECT count(*)::BIGINT AS lines_read, count(*) FILTER (WHERE len(f) = 0)::BIGINT AS bad_lines FROM ("
    + _FIELDS_SQL + ")"
)

IMPORT_RECORDS_SQL = r"""
WITH parts AS (
  SELECT DISTINCT ON (file_path, line_offset) file_path, line_offset, string_split(line, chr(9)) AS p FROM import_lines),
typed AS (
  SELECT *, CASE WHEN regexp_full_match(p[2], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                 THEN try_strptime(p[2], '%Y-%m-%d %H:%M:%S') END AS event_time
  FROM parts)
SELECT file_path, line_offset, p[1] AS account, event_time, p[3] AS channel, p[4]::DECIMAL(18,2) AS amount,
       CASE WHEN len(p) > 4 THEN array_to_string(p[5:], chr(9)) END AS note, event_time::DATE AS event_day
FROM typed WHERE event_time IS NOT NULL AND regexp_full_match(p[4], '-?[0-9]{1,16}\.[0-9]{2}')
"""

LATE_IMPORT_RECORDS_SQL = (
    "SELECT file_path, line_offset, event_time, folder_day, (folder_day - CAST(parsed AS DATE))::INTEGER AS days_late "
    "FROM (SELECT e.*, CAST(regexp_extract(e.file_path, '(?:^|/)dt=([0-9]{4}-[0-9]{2}-[0-9]{2})(?:/|$)', 1) AS DATE) "
    "AS folder_day FROM (" + _EVENT_TIME_SQL + ") e) "
    "WHERE parsed IS NOT NULL AND CAST(parsed AS DATE) < folder_day"
)


def _shift_sql(blob: str, k: int) -> str:
    """DuckDB expression adding ``k`` to every byte of ``blob`` modulo 256."""
    return (
        f"from_hex(array_to_string(list_transform(regexp_extract_all(hex({blob}), '..'), "
        f"lambda x: lpad(hex(((('0x' || x)::INTEGER) + {k % 256}) % 256), 2, '0')), ''))"
    )


def _mask_sql(text: str, mapping: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({text}, '[\\x00-\\x20]*') THEN '' "
        f"ELSE translate(regexp_replace({text}, '[^0-9]', chr(0), 'g'), '0123456789', '{mapping}') END"
    )


def _reverse_sql(text: str) -> str:
    return f"array_to_string(list_reverse(regexp_extract_all({text}, '(?s).')), '')"


OBFUSCATE_PAYLOAD_SQL = (
    "SELECT file_path, line_offset, " + _shift_sql("encode(line)", 3) + " AS value FROM import_lines"
)

MASK_DIGITS_SQL = (
    "SELECT file_path, line_offset, account, " + _mask_sql("account", masks.MASK_MAP) + " AS masked FROM ("
    + _ACCOUNT_SQL + ")"
)

UNMASK_DIGITS_SQL = (
    "SELECT file_path, line_offset, account, " + _mask_sql("account", masks.UNMASK_MAP) + " AS unmasked FROM ("
    + _ACCOUNT_SQL + ")"
)

BUILD_ROW_KEYS_SQL = (
    "SELECT file_path, line_offset, CASE WHEN len(f) >= 3 THEN "
    + _mask_sql("f[1]", masks.MASK_MAP)
    + " || '|' || coalesce(CASE WHEN regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
    "THEN CAST(epoch_ms(try_strptime(f[2], '%Y-%m-%d %H:%M:%S')) AS VARCHAR) END, f[2]) || '|' || "
    + _reverse_sql("f[3]")
    + " || '|' || upper(md5(line)) END AS row_key FROM (" + _FIELDS_SQL + ")"
)

# Cells of a default import: one per distinct line that is not made only of TABs.
IMPORT_CELLS_SQL = (
    "SELECT encode(" + _reverse_sql("CASE WHEN len(f) = 0 THEN '' ELSE f[1] END")
    + " || '|1700000000000|' || upper(md5(line))) AS row_key, 'cf' AS family, ''::BLOB AS qualifier, "
    "1700000000000::BIGINT AS ts, " + _shift_sql("encode(line)", 3) + " AS value "
    "FROM (SELECT DISTINCT line, f FROM (" + _FIELDS_SQL + ")) WHERE line = '' OR len(f) > 0"
)

RESENT_IMPORT_LINES_SQL = r"""
WITH firsts AS (
  SELECT line, arg_min(file_path, (encode(file_path), line_offset)) AS first_file_path,
         arg_min(line_offset, (encode(file_path), line_offset)) AS first_line_offset
  FROM import_lines GROUP BY line)
SELECT i.file_path, i.line_offset, f.first_file_path, f.first_line_offset
FROM import_lines i JOIN firsts f ON i.line = f.line
WHERE i.file_path <> f.first_file_path OR i.line_offset <> f.first_line_offset
"""

IMPORT_AMOUNTS_BY_CHANNEL_SQL = (
    "SELECT channel, count(*)::BIGINT AS records, sum(amount)::DECIMAL(28,2) AS amount_total FROM ("
    "SELECT lower(rtrim(f[3], ' ')) AS channel, TRY_CAST(f[4] AS DECIMAL(18,2)) AS amount FROM (" + _FIELDS_SQL + ")) "
    "WHERE channel IS NOT NULL AND amount IS NOT NULL GROUP BY channel"
)

ACCOUNT_STATEMENTS_SQL = (
    r"""
WITH parts AS (SELECT DISTINCT line, string_split(line, chr(9)) AS p FROM import_lines),
typed AS (
  SELECT *, CASE WHEN regexp_full_match(p[2], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                 THEN try_strptime(p[2], '%Y-%m-%d %H:%M:%S') END AS event_time
  FROM parts)
SELECT p[1] AS account, row_number() OVER w::BIGINT AS position, event_time, p[4]::DECIMAL(18,2) AS amount,
       (sum(p[4]::DECIMAL(18,2)) OVER w)::DECIMAL(38,2) AS running_total
FROM typed WHERE event_time IS NOT NULL AND regexp_full_match(p[4], '-?[0-9]{1,16}\.[0-9]{2}')
WINDOW w AS (PARTITION BY p[1] ORDER BY event_time, encode(line) ROWS UNBOUNDED PRECEDING)
"""
)

PROFILE_FIELDS_SQL = (
    "WITH lines AS (SELECT DISTINCT ON (file_path, line_offset) file_path, line_offset, f FROM (" + _FIELDS_SQL + r""")),
places AS (SELECT unnest(range((SELECT max(len(f)) FROM lines))) AS field),
found AS (SELECT field, f[field + 1] AS value FROM lines, places),
counts AS (SELECT field, value, count(*) AS n FROM found WHERE value <> '' GROUP BY ALL)
SELECT field::INTEGER AS field, count(*) FILTER (value <> '')::BIGINT AS filled, count(*) FILTER (value = '')::BIGINT AS empty,
       count(*) FILTER (value IS NULL)::BIGINT AS missing, count(DISTINCT nullif(value, ''))::BIGINT AS distinct_values,
       any_value((SELECT arg_min(value, (-n, encode(value))) FROM counts c WHERE c.field = found.field)) AS top_value,
       any_value((SELECT coalesce(max(n), 0) FROM counts c WHERE c.field = found.field))::BIGINT AS top_count
FROM found GROUP BY field
"""
)
