"""Person records from text, Parquet and JSON; catalog tables."""

from __future__ import annotations

import pytest

from tessera.operators import catalog
from tessera.plans import record_jobs

# Person lines made up for the tests.
PEOPLE = ["Ana, 12", "Bo, 13", "Cy,19,extra", "Di, 20", " Ed ,\t014 ", "Fa,+15", "Gi,-1"]


def _lines(spark, lines):
    return spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "line_offset long, line string")


def test_catalog_table_lifecycle(spark):
    catalog.drop_table(spark, "kv_case")
    catalog.drop_table(spark, "kv_case")
    assert catalog.create_table(spark, "kv_case", "key INT, value STRING")
    assert not catalog.create_table(spark, "kv_case", "key INT, value STRING")
    assert "kv_case" in [r.tableName for r in catalog.list_tables(spark).collect()]
    assert [(r.col_name, r.data_type) for r in catalog.describe_table(spark, "kv_case").collect()] == [
        ("key", "int"), ("value", "string")
    ]
    assert catalog.count_rows(spark.table("kv_case")).first().row_count == 0
    catalog.load_into("kv_case", spark.createDataFrame([(1, "a"), (2, "b"), (2, None)], "key int, value string"))
    assert catalog.count_rows(spark.table("kv_case")).first().row_count == 3
    catalog.drop_table(spark, "kv_case")


def test_format_and_sum(spark):
    df = spark.createDataFrame([(1, "a"), (-2, None), (3, ""), (4, "a")], "key int, value string")
    assert sorted(r.text for r in catalog.format_kv(df).collect()) == [
        "Key: -2, Value: null", "Key: 1, Value: a", "Key: 3, Value: ", "Key: 4, Value: a"
    ]
    sums = {r.value: (r.key_sum, r.row_count) for r in catalog.sum_by_key(df, "value", "key").collect()}
    assert sums == {"a": (5, 2), None: (-2, 1), "": (3, 1)}


def test_table_describe_lists_the_inferred_columns(spark, sf001):
    import os

    lines = spark.read.parquet(os.path.join(sf001, "people_json.parquet"))
    by_reader = spark.read.json(lines.select("line").rdd.map(lambda r: r[0])).schema
    got = {(r.col_name, r.data_type) for r in record_jobs.table_describe(spark, sf001).collect()}
    assert got == {(f.name, f.dataType.simpleString()) for f in by_reader.fields}
