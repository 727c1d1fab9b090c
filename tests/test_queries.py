"""Check that every query with an exact result matches its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from cardloom.catalog import get_all_queries
from cardloom.plans import sql as star_sql
from cardloom.plans import star
from cardloom.plans.clients import identity, profiles, segments
from cardloom.plans.clients import sql as clients_sql
from cardloom.plans.fraud import (
    exports,
    network,
    report,
    revisions,
    signals,
    single_rules,
    tuning,
)
from cardloom.plans.fraud import sql as fraud_sql
from cardloom.plans.history import as_of, timelines
from cardloom.plans.history import sql as history_sql
from cardloom.plans.loading import (
    backfill,
    daily,
    deliveries,
    dimensions,
    facts,
    increment,
    reset,
    restart,
    rollback,
    staging,
    upkeep,
)
from cardloom.plans.loading import sql as loading_sql
from cardloom.plans.offices import intake, load
from cardloom.plans.offices import sql as offices_sql
from cardloom.plans.quality import constraints, feed, profile
from cardloom.plans.quality import sql as quality_sql
from cardloom.plans.scoring import anomalies, model
from cardloom.plans.traffic import active_cards, turnover
from cardloom.plans.traffic import sql as traffic_sql
from cardloom.streaming import client_versions, folder_watch, sequence_alerts, totals
from cardloom.streaming import facts as streamed_facts
from cardloom.streaming import sql as streaming_sql
from tests.support import assert_same_rows, run_sql

SQL_BY_QUERY = {
    backfill.warehouse_backfill: loading_sql.WAREHOUSE_BACKFILL_SQL,
    daily.daily_load_report: loading_sql.DAILY_LOAD_REPORT_SQL,
    dimensions.dim_clients_upsert: loading_sql.DIM_CLIENTS_UPSERT_SQL,
    dimensions.dim_accounts_upsert: loading_sql.DIM_ACCOUNTS_UPSERT_SQL,
    dimensions.dim_cards_upsert: loading_sql.DIM_CARDS_UPSERT_SQL,
    dimensions.dim_terminals_upsert: loading_sql.DIM_TERMINALS_UPSERT_SQL,
    dimensions.client_history_capture: loading_sql.CLIENT_HISTORY_CAPTURE_SQL,
    dimensions.account_history_capture: loading_sql.ACCOUNT_HISTORY_CAPTURE_SQL,
    dimensions.card_history_capture: loading_sql.CARD_HISTORY_CAPTURE_SQL,
    dimensions.terminal_history_capture: loading_sql.TERMINAL_HISTORY_CAPTURE_SQL,
    dimensions.update_capture_images: loading_sql.UPDATE_CAPTURE_IMAGES_SQL,
    facts.fact_append: loading_sql.FACT_APPEND_SQL,
    facts.fact_merge_corrections: loading_sql.FACT_MERGE_CORRECTIONS_SQL,
    facts.fact_deduplicate: loading_sql.FACT_DEDUPLICATE_SQL,
    facts.feed_fact_reconciliation: loading_sql.FEED_FACT_RECONCILIATION_SQL,
    increment.warehouse_increment_load: loading_sql.WAREHOUSE_INCREMENT_LOAD_SQL,
    reset.warehouse_reset: loading_sql.WAREHOUSE_RESET_SQL,
    restart.load_restart_recovery: loading_sql.LOAD_RESTART_RECOVERY_SQL,
    deliveries.delivery_ledger_load: loading_sql.DELIVERY_LEDGER_LOAD_SQL,
    rollback.warehouse_rollback: loading_sql.WAREHOUSE_ROLLBACK_SQL,
    staging.landing_replace: loading_sql.LANDING_REPLACE_SQL,
    staging.increment_staging: loading_sql.INCREMENT_STAGING_SQL,
    staging.increment_mark_ledger: loading_sql.INCREMENT_MARK_LEDGER_SQL,
    staging.increment_late_recovery: loading_sql.INCREMENT_LATE_RECOVERY_SQL,
    upkeep.dim_missing_members: loading_sql.DIM_MISSING_MEMBERS_SQL,
    upkeep.unloaded_transactions: loading_sql.UNLOADED_TRANSACTIONS_SQL,
    intake.extract_file_intake: offices_sql.EXTRACT_FILE_INTAKE_SQL,
    intake.extract_parse_typed: offices_sql.EXTRACT_PARSE_TYPED_SQL,
    intake.extract_parse_rejects: offices_sql.EXTRACT_PARSE_REJECTS_SQL,
    load.extract_files_to_warehouse: offices_sql.EXTRACT_FILES_TO_WAREHOUSE_SQL,
    load.extract_files_to_report: offices_sql.EXTRACT_FILES_TO_REPORT_SQL,
    constraints.check_not_null: quality_sql.CHECK_NOT_NULL_SQL,
    constraints.check_stored_nulls: quality_sql.CHECK_STORED_NULLS_SQL,
    constraints.check_unique_keys: quality_sql.CHECK_UNIQUE_KEYS_SQL,
    constraints.check_foreign_keys: quality_sql.CHECK_FOREIGN_KEYS_SQL,
    constraints.check_text_length: quality_sql.CHECK_TEXT_LENGTH_SQL,
    feed.feed_quarantine: quality_sql.FEED_QUARANTINE_SQL,
    feed.feed_attribute_conflicts: quality_sql.FEED_ATTRIBUTE_CONFLICTS_SQL,
    star.fact_star_join: star_sql.FACT_STAR_JOIN_SQL,
    as_of.fact_as_of_join: history_sql.FACT_AS_OF_JOIN_SQL,
    as_of.warehouse_snapshot_as_of: history_sql.WAREHOUSE_SNAPSHOT_AS_OF_SQL,
    as_of.card_ownership_periods: history_sql.CARD_OWNERSHIP_PERIODS_SQL,
    timelines.client_timeline: history_sql.CLIENT_TIMELINE_SQL,
    timelines.client_change_log: history_sql.CLIENT_CHANGE_LOG_SQL,
    timelines.client_history_compaction: history_sql.CLIENT_HISTORY_COMPACTION_SQL,
    timelines.history_interval_audit: history_sql.HISTORY_INTERVAL_AUDIT_SQL,
    exports.report_append_export: fraud_sql.REPORT_APPEND_EXPORT_SQL,
    network.compromised_terminals: fraud_sql.COMPROMISED_TERMINALS_SQL,
    network.fraud_risk_propagation: fraud_sql.FRAUD_RISK_PROPAGATION_SQL,
    report.fraud_report: fraud_sql.FRAUD_REPORT_SQL,
    report.fraud_report_as_of: fraud_sql.FRAUD_REPORT_AS_OF_SQL,
    report.report_summary: fraud_sql.REPORT_SUMMARY_SQL,
    report.fraud_cases: fraud_sql.FRAUD_CASES_SQL,
    revisions.city_hop_late_revisions: fraud_sql.CITY_HOP_LATE_REVISIONS_SQL,
    signals.card_velocity_alerts: fraud_sql.CARD_VELOCITY_ALERTS_SQL,
    signals.double_charges: fraud_sql.DOUBLE_CHARGES_SQL,
    signals.spend_after_phone_change: fraud_sql.SPEND_AFTER_PHONE_CHANGE_SQL,
    single_rules.rule_expired_passport: fraud_sql.RULE_EXPIRED_PASSPORT_SQL,
    single_rules.rule_expired_account: fraud_sql.RULE_EXPIRED_ACCOUNT_SQL,
    single_rules.rule_city_hop: fraud_sql.RULE_CITY_HOP_SQL,
    single_rules.rule_decline_run: fraud_sql.RULE_DECLINE_RUN_SQL,
    tuning.rule_backtest: fraud_sql.RULE_BACKTEST_SQL,
    tuning.city_hop_limit_sweep: fraud_sql.CITY_HOP_LIMIT_SWEEP_SQL,
    identity.client_fuzzy_duplicates: clients_sql.CLIENT_FUZZY_DUPLICATES_SQL,
    identity.client_identity_groups: clients_sql.CLIENT_IDENTITY_GROUPS_SQL,
    profiles.client_activity_profile: clients_sql.CLIENT_ACTIVITY_PROFILE_SQL,
    profiles.expiry_watchlist: clients_sql.EXPIRY_WATCHLIST_SQL,
    turnover.turnover_rollup: traffic_sql.TURNOVER_ROLLUP_SQL,
    client_versions.stream_client_versions: streaming_sql.STREAM_CLIENT_VERSIONS_SQL,
    streamed_facts.stream_fact_ingest: streaming_sql.STREAM_FACT_INGEST_SQL,
    folder_watch.folder_watch_report: streaming_sql.FOLDER_WATCH_REPORT_SQL,
    sequence_alerts.stream_city_hop: streaming_sql.STREAM_CITY_HOP_SQL,
    sequence_alerts.stream_decline_run: streaming_sql.STREAM_DECLINE_RUN_SQL,
    totals.stream_terminal_hours: streaming_sql.STREAM_TERMINAL_HOURS_SQL,
    totals.stream_expiry_alerts: streaming_sql.STREAM_EXPIRY_ALERTS_SQL,
}
# Approximate and ML-based queries, which are tested separately.
QUERIES_WITHOUT_SQL = [
    profile.approx_feed_profile,
    profile.approx_busiest_keys,
    anomalies.transaction_anomaly_scores,
    model.fraud_score_model,
    segments.client_segments,
    active_cards.approx_active_cards,
    turnover.approx_amount_quantiles,
]
# These queries detect patterns that occur only in the large sample.
SPARSE_RESULT_QUERIES = [signals.double_charges]


def name_of(parameter):
    return getattr(parameter, "__name__", None)


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected queries concurrently, since they are latency-bound on small tables."""

    def run_query(query, location):
        return query(spark, location).toArrow()

    selected_cases = [
        (item.callspec.params["query"], item.callspec.params["tables"])
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (query, tables): pool.submit(run_query, query, request.getfixturevalue(tables))
        for query, tables in selected_cases
    }
    pool.shutdown(cancel_futures=True)


def test_all_catalog_queries_are_covered():
    assert {*SQL_BY_QUERY, *QUERIES_WITHOUT_SQL} == set(get_all_queries().values())


@pytest.mark.parametrize(
    ("query", "tables"),
    [
        (query, tables)
        for query in SQL_BY_QUERY
        for tables in (
            "large_sample" if query in SPARSE_RESULT_QUERIES else "sample",
            "odd",
            "empty",
        )
    ],
    ids=name_of,
)
def test_query_matches_reference_sql(request, results, query, tables):
    expected = run_sql(request.getfixturevalue(tables), SQL_BY_QUERY[query])
    actual = results[query, tables].result()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)
    assert (
        tables == "empty" or expected.num_rows
    ), "the tables do not exercise this query"


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("query", QUERIES_WITHOUT_SQL, ids=name_of)
def test_queries_without_reference_sql_accept_empty_tables(results, query, tables):
    assert results[query, tables].result().num_rows == 0
