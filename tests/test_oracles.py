"""Each query with a SQL statement of its result is compared with DuckDB
running that statement over the same Parquet tables."""

import pytest

import oracle
from loadbay.accounts import field_jobs as fj, quality_jobs as qj, report_jobs as rj

CASES = [
    (fj.copy_status, fj.COPY_STATUS_SQL),
    (fj.parse_salary, fj.PARSE_SALARY_SQL),
    (fj.parse_account_number, fj.PARSE_ACCOUNT_NUMBER_SQL),
    (fj.map_value_tier, fj.MAP_VALUE_TIER_SQL),
    (fj.build_batch_key, fj.BUILD_BATCH_KEY_SQL),
    (fj.build_batch_key_separated, fj.BUILD_BATCH_KEY_SEPARATED_SQL),
    (fj.apply_custom_converter, fj.APPLY_CUSTOM_CONVERTER_SQL),
    (fj.account_status_codes, fj.ACCOUNT_STATUS_CODES_SQL),
    (fj.map_feed, fj.MAP_FEED_SQL),
    (fj.project_entity, fj.PROJECT_ENTITY_SQL),
    (fj.validate_required, fj.VALIDATE_REQUIRED_SQL),
    (fj.filter_valid, fj.FILTER_VALID_SQL),
    (fj.lookup_policy, fj.LOOKUP_POLICY_SQL),
    (fj.lookup_policy_unique, fj.LOOKUP_POLICY_UNIQUE_SQL),
    (fj.resolve_lookups, fj.RESOLVE_LOOKUPS_SQL),
    (fj.stage_rows, fj.STAGE_ROWS_SQL),
    (fj.increment_retry, fj.INCREMENT_RETRY_SQL),
    (fj.read_table, fj.READ_TABLE_SQL),
    (fj.source_with_fallback, fj.SOURCE_WITH_FALLBACK_SQL),
    (qj.quarantine_feed_rows, qj.QUARANTINE_FEED_ROWS_SQL),
    (qj.field_error_counts, qj.FIELD_ERROR_COUNTS_SQL),
    (qj.reject_unknown_actions, qj.REJECT_UNKNOWN_ACTIONS_SQL),
    (qj.unknown_option_labels, qj.UNKNOWN_OPTION_LABELS_SQL),
    (qj.orphan_policy_numbers, qj.ORPHAN_POLICY_NUMBERS_SQL),
    (qj.ambiguous_policy_numbers, qj.AMBIGUOUS_POLICY_NUMBERS_SQL),
    (qj.lookup_miss_candidates, qj.LOOKUP_MISS_CANDIDATES_SQL),
    (qj.batch_key_collisions, qj.BATCH_KEY_COLLISIONS_SQL),
    (qj.salary_rounding_audit, qj.SALARY_ROUNDING_AUDIT_SQL),
    (qj.repeated_feed_lines, qj.REPEATED_FEED_LINES_SQL),
    (qj.feed_column_profile, qj.FEED_COLUMN_PROFILE_SQL),
    (rj.updates_to_unknown_accounts, rj.UPDATES_TO_UNKNOWN_ACCOUNTS_SQL),
    (rj.policy_mismatch_accounts, rj.POLICY_MISMATCH_ACCOUNTS_SQL),
    (rj.salary_change_outliers, rj.SALARY_CHANGE_OUTLIERS_SQL),
    (rj.inactive_policy_changes, rj.INACTIVE_POLICY_CHANGES_SQL),
    (rj.run_log_summary, rj.RUN_LOG_SUMMARY_SQL),
    (rj.policy_account_counts, rj.POLICY_ACCOUNT_COUNTS_SQL),
    (rj.last_change_per_account, rj.LAST_CHANGE_PER_ACCOUNT_SQL),
    (rj.account_status_transitions, rj.ACCOUNT_STATUS_TRANSITIONS_SQL),
    (rj.changes_per_policy, rj.CHANGES_PER_POLICY_SQL),
    (rj.top_policies_by_changes, rj.TOP_POLICIES_BY_CHANGES_SQL),
    (rj.late_changes, rj.LATE_CHANGES_SQL),
    (rj.salary_by_product_rollup, rj.SALARY_BY_PRODUCT_ROLLUP_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_sql(spark, dataset, query, sql):
    from folders import data_root
    data_dir = f"{data_root()}/{dataset}"
    cols, got = oracle.spark_rows(query(spark, data_dir))
    expected = oracle.sql_rows(oracle.duck(data_dir), sql, cols)
    assert got == expected, oracle.diff(expected, got)
