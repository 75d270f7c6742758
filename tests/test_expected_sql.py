"""Every query with an expected-result statement agrees with DuckDB on the stored tables."""

import pytest

from kvtally.plans import jobs as j
from kvtally.plans import log_queries as l
from kvtally.plans import queries as q
from kvtally.plans import store_jobs as t
from kvtally.streaming import quarantine as b
from kvtally.streaming import upserts as u
from tests.conftest import assert_same_as_sql

CASES = [
    (q.factorial_table_query, q.FACTORIAL_TABLE_SQL),
    (q.select_values_query, q.SELECT_VALUES_SQL),
    (q.key_by_string_query, q.KEY_BY_STRING_SQL),
    (q.distinct_values_query, q.DISTINCT_VALUES_SQL),
    (q.value_counts_query, q.VALUE_COUNTS_SQL),
    (q.join_on_key_query, q.JOIN_ON_KEY_SQL),
    (q.with_factorial_query, q.WITH_FACTORIAL_SQL),
    (q.value_counts_per_table_query, q.VALUE_COUNTS_PER_TABLE_SQL),
    (q.factorial_table_per_table_query, q.FACTORIAL_TABLE_PER_TABLE_SQL),
    (q.missing_values_per_table_query, q.MISSING_VALUES_PER_TABLE_SQL),
    (q.top_values_per_table_query, q.TOP_VALUES_PER_TABLE_SQL),
    (q.table_profile_query, q.TABLE_PROFILE_SQL),
    (q.format_tuples_query, q.FORMAT_TUPLES_SQL),
    (j.factorial_job_query, j.FACTORIAL_LINES_SQL),
    (j.value_counts_job_query, j.COUNT_LINES_SQL),
    (j.run_all_query, j.RUN_ALL_SQL),
    (j.write_text_query, j.FACTORIAL_LINES_SQL),
    (j.write_text_per_table_query, j.COUNT_LINES_SQL),
    (j.replace_output_query, j.REPLACE_OUTPUT_SQL),
    (j.scan_table_query, "SELECT num_key, num_val FROM big_numbers"),
    (j.scan_table_family_query, "SELECT table_id, num_key, num_val FROM num_arrays"),
    (j.reset_tables_query, "SELECT num_key, num_val FROM big_numbers"),
    (j.read_insert_dump_query, j.READ_INSERT_DUMP_SQL),
    (j.load_dump_query, j.LOAD_DUMP_SQL),
    (j.dump_quarantine_query, j.DUMP_QUARANTINE_SQL),
    (q.generate_numbers_query, q.GENERATE_NUMBERS_SQL),
    (q.generate_table_family_query, q.GENERATE_TABLE_FAMILY_SQL),
    (j.load_and_run_query, j.LOAD_AND_RUN_SQL),
    (j.write_insert_dump_query, j.WRITE_INSERT_DUMP_SQL),
    (j.copy_keyspace_query, j.COPY_KEYSPACE_SQL),
    (j.validate_writes_query, j.VALIDATE_WRITES_SQL),
    (j.load_keyed_query, j.LOAD_KEYED_SQL),
    (j.upsert_writes_query, j.UPSERT_WRITES_SQL),
    (j.refresh_factorial_table_query, j.REFRESH_FACTORIAL_TABLE_SQL),
    (u.stream_load_writes_query, u.STREAM_LOAD_WRITES_SQL),
    (u.stream_value_counts_per_table_query, u.STREAM_VALUE_COUNTS_PER_TABLE_SQL),
    (b.write_quarantine_stream_query, l.WRITE_QUARANTINE_STREAM_SQL),
    (l.key_history_query, l.KEY_HISTORY_SQL),
    (l.daily_value_counts_query, l.DAILY_VALUE_COUNTS_SQL),
    (l.hot_keys_query, l.HOT_KEYS_SQL),
    (l.table_profile_after_upsert_query, l.TABLE_PROFILE_AFTER_UPSERT_SQL),
    (l.reconcile_dump_query, l.RECONCILE_DUMP_SQL),
    (t.run_stored_keyspace_query, t.RUN_STORED_KEYSPACE_SQL),
    (t.roll_back_store_query, t.ROLL_BACK_STORE_SQL),
    (t.revert_writes_query, t.REVERT_WRITES_SQL),
    (t.incremental_dump_query, t.INCREMENTAL_DUMP_SQL),
    (t.migrate_keyspace_query, t.MIGRATE_KEYSPACE_SQL),
    (t.write_effects_query, t.WRITE_EFFECTS_SQL),
    (t.table_agreement_query, t.TABLE_AGREEMENT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_expected_sql(spark, data_dir, query, sql):
    folder = f"{data_dir}/sf0.001"
    assert_same_as_sql(query(spark, folder), sql, folder)
