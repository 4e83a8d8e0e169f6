"""Each job over the test tables equals the DuckDB SQL that states its result."""

from __future__ import annotations

import os

import pytest

from compare import differences
from tessera.plans import cell_jobs, import_jobs, record_jobs, text_jobs

CASES = [
    (text_jobs.word_counts, text_jobs.WORD_COUNT_SQL),
    (text_jobs.word_count_space, text_jobs.SPACE_WORD_COUNT_SQL),
    (text_jobs.line_match_counts, text_jobs.LINE_MATCH_COUNTS_SQL),
    (text_jobs.tokenize, text_jobs.TOKENIZE_SQL),
    (text_jobs.filter_contains, text_jobs.FILTER_CONTAINS_SQL),
    (text_jobs.count_matching, text_jobs.COUNT_MATCHING_SQL),
    (text_jobs.sort_by_key, text_jobs.SORT_BY_KEY_SQL),
    (text_jobs.top_words, text_jobs.TOP_WORDS_SQL),
    (text_jobs.inverted_index, text_jobs.INVERTED_INDEX_SQL),
    (text_jobs.file_write_read, text_jobs.FILE_WRITE_READ_SQL),
    (record_jobs.people, record_jobs.PEOPLE_SQL),
    (record_jobs.parquet_sink, record_jobs.PEOPLE_SQL),
    (record_jobs.filter_range, record_jobs.FILTER_RANGE_SQL),
    (record_jobs.people_text_teens, record_jobs.TEEN_NAMES_SQL),
    (record_jobs.people_parquet_teens, record_jobs.TEEN_NAMES_SQL),
    (record_jobs.json_scan, record_jobs.JSON_SCAN_SQL),
    (record_jobs.project_nested, record_jobs.PROJECT_NESTED_SQL),
    (record_jobs.people_json_teens, record_jobs.JSON_TEENS_SQL),
    (record_jobs.people_nested_city, record_jobs.NESTED_CITY_SQL),
    (record_jobs.json_from_strings, record_jobs.JSON_FROM_STRINGS_SQL),
    (record_jobs.catalog_table, record_jobs.KV_COUNT_SQL),
    (record_jobs.count_rows, record_jobs.KV_COUNT_SQL),
    (record_jobs.table_load, record_jobs.TABLE_LOAD_SQL),
    (record_jobs.sum_by_key, record_jobs.SUM_BY_KEY_SQL),
    (record_jobs.format_rows, record_jobs.FORMAT_ROWS_SQL),
    (import_jobs.import_records, import_jobs.IMPORT_RECORDS_SQL),
    (import_jobs.split_fields, import_jobs.SPLIT_FIELDS_SQL),
    (import_jobs.fingerprint_rows, import_jobs.FINGERPRINT_SQL),
    (import_jobs.reverse_keys, import_jobs.REVERSE_KEYS_SQL),
    (import_jobs.time_to_millis, import_jobs.TIME_TO_MILLIS_SQL),
    (import_jobs.time_reformat, import_jobs.TIME_REFORMAT_SQL),
    (import_jobs.millis_to_time, import_jobs.MILLIS_TO_TIME_SQL),
    (import_jobs.import_bad_lines, import_jobs.IMPORT_BAD_LINES_SQL),
    (import_jobs.import_counters, import_jobs.IMPORT_COUNTERS_SQL),
    (import_jobs.late_import_records, import_jobs.LATE_IMPORT_RECORDS_SQL),
    (import_jobs.resent_import_lines, import_jobs.RESENT_IMPORT_LINES_SQL),
    (import_jobs.import_amounts_by_channel, import_jobs.IMPORT_AMOUNTS_BY_CHANNEL_SQL),
    (import_jobs.obfuscate_payload, import_jobs.OBFUSCATE_PAYLOAD_SQL),
    (import_jobs.mask_digits, import_jobs.MASK_DIGITS_SQL),
    (import_jobs.unmask_digits, import_jobs.UNMASK_DIGITS_SQL),
    (import_jobs.build_row_keys, import_jobs.BUILD_ROW_KEYS_SQL),
    (cell_jobs.cells_put, cell_jobs.USER_CELLS_SQL),
    (cell_jobs.cells_delete_row, cell_jobs.CELLS_DELETE_ROW_SQL),
    (cell_jobs.cells_delete_rows, cell_jobs.CELLS_DELETE_ROWS_SQL),
    (cell_jobs.cells_get, cell_jobs.CELLS_GET_SQL),
    (cell_jobs.cells_scan, cell_jobs.CELLS_SCAN_SQL),
    (cell_jobs.cells_scan_range, cell_jobs.CELLS_SCAN_RANGE_SQL),
    (cell_jobs.cells_as_table, cell_jobs.CELLS_AS_TABLE_SQL),
    (cell_jobs.cells_create, cell_jobs.CELLS_CREATE_SQL),
    (cell_jobs.cells_drop, cell_jobs.CELLS_DROP_SQL),
    (cell_jobs.cell_table_maintenance, cell_jobs.CELLS_DELETE_ROWS_SQL),
    (import_jobs.account_statements, import_jobs.ACCOUNT_STATEMENTS_SQL),
    (import_jobs.profile_fields, import_jobs.PROFILE_FIELDS_SQL),
    (text_jobs.merge_small_files, text_jobs.MERGE_SMALL_FILES_SQL),
    (text_jobs.search_files, text_jobs.SEARCH_FILES_SQL),
    (cell_jobs.region_files, cell_jobs.REGION_FILES_SQL),
    (cell_jobs.cells_history, cell_jobs.CELLS_HISTORY_SQL),
    (cell_jobs.cells_sync, cell_jobs.CELLS_SYNC_SQL),
    (cell_jobs.import_restore_roundtrip, cell_jobs.IMPORT_RESTORE_SQL),
]

DATASETS = ["sf0.01", "odd"]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_equals_sql(spark, data_root, dataset, job, sql):
    folder = os.path.join(data_root, dataset)
    if not os.path.isdir(folder):
        folder = os.path.join(os.path.dirname(data_root.rstrip("/")), dataset)
    if not os.path.isdir(folder):
        pytest.skip(f"no {dataset} tables")
    assert differences(job(spark, folder), folder, sql) == []
