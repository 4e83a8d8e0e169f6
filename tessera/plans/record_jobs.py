"""Jobs over person records: comma-separated lines (``people_lines``) and
JSON lines (``people_json``), plus the catalog jobs over ``kv_pairs``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators import catalog
from tessera.session import new_folder
from tessera.sources.records import infer_json_schema, parse_json, parse_people
from tessera.sources.tables import read_table

TEENS_SQL = "SELECT name FROM people WHERE age >= 13 AND age <= 19"
PERSON_JSON_SCHEMA = "name string, age bigint, address struct<city:string,state:string>"
FLAT_JSON_SCHEMA = "name string, age bigint, address struct<city:string,state:string,zip:string>"


def people(spark: SparkSession, data_dir: str) -> DataFrame:
    """``name, age`` parsed from every line; a malformed line fails the job."""
    return parse_people(read_table(spark, data_dir, "people_lines"))


def filter_range(spark: SparkSession, data_dir: str, lo: int = 13, hi: int = 19) -> DataFrame:
    """People with ``lo <= age <= hi``: ``name, age``."""
    return people(spark, data_dir).where(F.col("age").between(lo, hi))


def _teen_names(spark: SparkSession, records: DataFrame) -> DataFrame:
    records.createOrReplaceTempView("people")
    return spark.sql(TEENS_SQL).select(F.format_string("Name: %s", "name").alias("text"))


def people_text_teens(spark: SparkSession, data_dir: str) -> DataFrame:
    """``Name: <name>`` for people aged 13 to 19, queried through SQL."""
    return _teen_names(spark, people(spark, data_dir))


def parquet_round_trip(spark: SparkSession, records: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``records`` as Parquet to a new folder (failing if it exists) and read it back."""
    folder = folder or new_folder(spark, "people-parquet")
    records.write.mode("errorifexists").parquet(folder)
    return spark.read.parquet(folder)


def parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed people saved as Parquet and loaded back with their schema."""
    return parquet_round_trip(spark, people(spark, data_dir))


def people_parquet_teens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The teens query over people saved as Parquet and read back."""
    return _teen_names(spark, parquet_round_trip(spark, people(spark, data_dir)))


def _json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "people_json")


def json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """JSON people flattened: name, age, city, state, zip, and the raw line
    in ``corrupt_record`` when it is not a JSON object."""
    parsed = parse_json(_json_lines(spark, data_dir), FLAT_JSON_SCHEMA, corrupt_col="corrupt_record",
                        keep=["file_path", "line_offset"])
    return parsed.select(
        "file_path", "line_offset", "name", "age",
        F.col("address.city").alias("city"), F.col("address.state").alias("state"),
        F.col("address.zip").alias("zip"), "corrupt_record",
    )


def json_from_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """JSON strings parsed with a given nested schema; ``ok`` marks valid objects."""
    parsed = parse_json(_json_lines(spark, data_dir), PERSON_JSON_SCHEMA, corrupt_col="_bad")
    return parsed.select("name", "age", "address", F.col("_bad").isNull().alias("ok"))


def project_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """``name`` and ``address.city`` of each JSON person."""
    parsed = parse_json(_json_lines(spark, data_dir), PERSON_JSON_SCHEMA)
    return parsed.select("name", F.col("address.city").alias("city"))


def people_json_teens(spark: SparkSession, data_dir: str) -> DataFrame:
    """``Name: <name>`` for JSON people aged 13 to 19, with an inferred schema."""
    lines = _json_lines(spark, data_dir)
    schema = infer_json_schema(lines)
    records = parse_json(lines, schema)
    return _teen_names(spark, records)


def people_nested_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """``Name: <name>, City: <city>`` for every JSON line; missing parts print ``null``.

    The nested schema of the parsed records is printed first.
    """
    parsed = parse_json(_json_lines(spark, data_dir), PERSON_JSON_SCHEMA)
    parsed.printSchema()
    return parsed.select(F.format_string("Name: %s, City: %s", "name", F.col("address.city")).alias("text"))


def table_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """``col_name, data_type`` of the JSON people read with an inferred schema,
    as ``DESCRIBE`` reports them for a view over the records."""
    lines = _json_lines(spark, data_dir)
    schema = infer_json_schema(lines)
    corrupt = "_corrupt_record" if "_corrupt_record" in schema.fieldNames() else None
    records = parse_json(lines, schema, corrupt_col=corrupt)
    records.createOrReplaceTempView("people_records")
    return spark.sql("DESCRIBE people_records").select("col_name", "data_type")


# ---- catalog table kv(key int, value string) over kv_pairs -----------------

KV_TABLE = "kv"
KV_COLUMNS = "key INT, value STRING"


def _kv_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "kv_pairs")


def catalog_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recreate ``kv``, list and describe it, load ``kv_pairs`` and count its rows."""
    catalog.drop_table(spark, KV_TABLE)
    catalog.create_table(spark, KV_TABLE, KV_COLUMNS)
    listed = [r.tableName for r in catalog.list_tables(spark, KV_TABLE).collect()]
    if KV_TABLE not in listed:
        raise RuntimeError("table kv is not listed after creation")
    described = [(r.col_name, r.data_type) for r in catalog.describe_table(spark, KV_TABLE).collect()]
    if described != [("key", "int"), ("value", "string")]:
        raise RuntimeError(f"table kv has unexpected columns {described}")
    catalog.load_into(KV_TABLE, _kv_pairs(spark, data_dir).select("key", "value"))
    return catalog.count_rows(catalog.scan_table(spark, KV_TABLE))


def table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """``kv`` (re-created empty) loaded with the ``kv_pairs`` rows whose value is not null."""
    catalog.drop_table(spark, KV_TABLE)
    catalog.create_table(spark, KV_TABLE, KV_COLUMNS)
    _kv_pairs(spark, data_dir).createOrReplaceTempView("kv_source")
    spark.sql(f"INSERT INTO {KV_TABLE} SELECT key, value FROM kv_source WHERE value IS NOT NULL")
    return catalog.scan_table(spark, KV_TABLE).select("key", "value")


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """``row_count`` of ``kv_pairs``."""
    return catalog.count_rows(_kv_pairs(spark, data_dir))


def sum_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per value of ``kv_pairs``: 64-bit sum of key and row count."""
    return catalog.sum_by_key(_kv_pairs(spark, data_dir), "value", "key").select("value", "key_sum", "row_count")


def format_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """``Key: <key>, Value: <value>`` for every ``kv_pairs`` row."""
    return catalog.format_kv(_kv_pairs(spark, data_dir))


# ---- DuckDB SQL stating each result (tables registered as views under their names) ----

# Person lines: name = field 0, age = field 1 trimmed of characters up to U+0020.
PEOPLE_SQL = r"""
SELECT string_split(line, ',')[1] AS name,
       CAST(regexp_replace(string_split(line, ',')[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) AS age
FROM people_lines
"""

FILTER_RANGE_SQL = "SELECT name, age FROM (" + PEOPLE_SQL + ") WHERE age BETWEEN 13 AND 19"

TEEN_NAMES_SQL = "SELECT 'Name: ' || name AS text FROM (" + PEOPLE_SQL + ") WHERE age BETWEEN 13 AND 19"

# JSON person fields; a line that is not a JSON object reads as all nulls.
_JSON_FIELDS = r"""
SELECT file_path, line_offset, line, j IS NOT NULL AS ok,
       j->>'$.name' AS name, CAST(j->>'$.age' AS BIGINT) AS age,
       j->>'$.address.city' AS city, j->>'$.address.state' AS state, j->>'$.address.zip' AS zip,
       json_type(j, '$.address') AS address_type
FROM (SELECT *, CASE WHEN json_valid(line) THEN (CASE WHEN json_type(line) = 'OBJECT' THEN line END) END AS j
      FROM people_json)
"""

JSON_SCAN_SQL = (
    "SELECT file_path, line_offset, name, age, city, state, zip, CASE WHEN ok THEN NULL ELSE line END AS corrupt_record FROM ("
    + _JSON_FIELDS + ")"
)

PROJECT_NESTED_SQL = "SELECT name, city FROM (" + _JSON_FIELDS + ")"

JSON_TEENS_SQL = (
    "SELECT 'Name: ' || coalesce(name, 'null') AS text FROM (" + _JSON_FIELDS + ") WHERE age BETWEEN 13 AND 19"
)

NESTED_CITY_SQL = (
    "SELECT 'Name: ' || coalesce(name, 'null') || ', City: ' || coalesce(city, 'null') AS text FROM (" + _JSON_FIELDS + ")"
)

JSON_FROM_STRINGS_SQL = (
    "SELECT name, age, CASE WHEN address_type = 'OBJECT' THEN {'city': city, 'state': state} END AS address, ok FROM ("
    + _JSON_FIELDS + ")"
)

KV_COUNT_SQL = "SELECT count(*)::BIGINT AS row_count FROM kv_pairs"

TABLE_LOAD_SQL = "SELECT key, value FROM kv_pairs WHERE value IS NOT NULL"

SUM_BY_KEY_SQL = "SELECT value, sum(key)::BIGINT AS key_sum, count(*)::BIGINT AS row_count FROM kv_pairs GROUP BY value"

FORMAT_ROWS_SQL = "SELECT 'Key: ' || key || ', Value: ' || coalesce(value, 'null') AS text FROM kv_pairs"
