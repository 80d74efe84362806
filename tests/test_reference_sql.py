"""Every query with reference SQL returns exactly what the SQL returns, at sf0.01."""

from __future__ import annotations

import pytest

from ferryline.plans import audit, metering, routing, runs, traffic, verify
from tests.reference import compare

CASES = {
    "topic_scan": (routing.topic_scan, routing.TOPIC_SCAN_SQL),
    "target_readback": (routing.target_readback, routing.TARGET_READBACK_SQL),
    "decode_errors": (routing.decode_errors, routing.DECODE_ERRORS_SQL),
    "validate_route_key": (routing.validate_route_key, routing.VALIDATE_ROUTE_KEY_SQL),
    "route_open": (routing.route_open, routing.ROUTE_OPEN_SQL),
    "route_job": (routing.route_job, routing.ROUTE_JOB_SQL),
    "target_partition_skew": (routing.target_partition_skew, routing.TARGET_PARTITION_SKEW_SQL),
    "route_closed_job": (routing.route_closed_job, routing.ROUTE_CLOSED_JOB_SQL),
    "filter_by_value": (routing.filter_by_value, routing.FILTER_BY_VALUE_SQL),
    "clone_fanout": (routing.clone_fanout, routing.CLONE_FANOUT_SQL),
    "key_distribution": (routing.key_distribution, routing.KEY_DISTRIBUTION_SQL),
    "topic_message_stats": (routing.topic_message_stats, routing.TOPIC_MESSAGE_STATS_SQL),
    "hot_topics_top_k": (routing.hot_topics_top_k, routing.HOT_TOPICS_TOP_K_SQL),
    "routing_accounting": (routing.routing_accounting, routing.ROUTING_ACCOUNTING_SQL),
    "dropped_by_key": (routing.dropped_by_key, routing.DROPPED_BY_KEY_SQL),
    "route_vs_readback": (routing.route_vs_readback, routing.ROUTE_VS_READBACK_SQL),
    "resume_route_job": (routing.resume_route_job, routing.RESUME_ROUTE_JOB_SQL),
    "config_route_job": (routing.config_route_job, routing.CONFIG_ROUTE_JOB_SQL),
    "tag_sides": (verify.tag_sides, verify.TAG_SIDES_SQL),
    "verify_job": (verify.verify_job, verify.VERIFY_JOB_SQL),
    "verify_parity_job": (verify.verify_parity_job, verify.VERIFY_PARITY_JOB_SQL),
    "reconcile_multiset": (verify.reconcile_multiset, verify.RECONCILE_MULTISET_SQL),
    "reconcile_parity": (verify.reconcile_parity, verify.RECONCILE_PARITY_SQL),
    "duplicate_deliveries": (verify.duplicate_deliveries, verify.DUPLICATE_DELIVERIES_SQL),
    "parity_blind_spots": (verify.parity_blind_spots, verify.PARITY_BLIND_SPOTS_SQL),
    "lost_messages": (verify.lost_messages, verify.LOST_MESSAGES_SQL),
    "latest_status": (verify.latest_status, verify.LATEST_STATUS_SQL),
    "status_lines": (verify.status_lines, verify.STATUS_LINES_SQL),
    "running_verdict": (verify.running_verdict, verify.RUNNING_VERDICT_SQL),
    "verify_all_topics": (verify.verify_all_topics, verify.VERIFY_ALL_TOPICS_SQL),
    "misrouted_messages": (verify.misrouted_messages, verify.MISROUTED_MESSAGES_SQL),
    "misroute_matrix": (verify.misroute_matrix, verify.MISROUTE_MATRIX_SQL),
    "source_duplicates": (verify.source_duplicates, verify.SOURCE_DUPLICATES_SQL),
    "order_preservation": (verify.order_preservation, verify.ORDER_PRESERVATION_SQL),
    "event_time_lateness": (audit.event_time_lateness, audit.EVENT_TIME_LATENESS_SQL),
    "producer_report": (audit.producer_report, audit.PRODUCER_REPORT_SQL),
    "route_strict_job": (runs.route_strict_job, runs.ROUTE_STRICT_JOB_SQL),
    "target_repair_job": (runs.target_repair_job, runs.TARGET_REPAIR_JOB_SQL),
    "source_rebuild_job": (runs.source_rebuild_job, runs.SOURCE_REBUILD_JOB_SQL),
    "peak_minutes": (traffic.peak_minutes, traffic.PEAK_MINUTES_SQL),
    "producer_silences": (traffic.producer_silences, traffic.PRODUCER_SILENCES_SQL),
    "target_conflicts": (traffic.target_conflicts, traffic.TARGET_CONFLICTS_SQL),
    "in_flight_report": (metering.in_flight_report, metering.IN_FLIGHT_REPORT_SQL),
    "repeated_records": (audit.repeated_records, audit.REPEATED_RECORDS_SQL),
    "offset_gaps": (audit.offset_gaps, audit.OFFSET_GAPS_SQL),
    "topic_catalog": (audit.topic_catalog, audit.TOPIC_CATALOG_SQL),
    "resume_positions": (audit.resume_positions, audit.RESUME_POSITIONS_SQL),
    "offset_regressions": (audit.offset_regressions, audit.OFFSET_REGRESSIONS_SQL),
    "orphan_commits": (audit.orphan_commits, audit.ORPHAN_COMMITS_SQL),
    "consumer_lag_history": (audit.consumer_lag_history, audit.CONSUMER_LAG_HISTORY_SQL),
    "probe_totals": (metering.probe_totals, metering.PROBE_TOTALS_SQL),
    "unmatched_probes": (metering.unmatched_probes, metering.UNMATCHED_PROBES_SQL),
    "idle_sessions": (metering.idle_sessions, metering.IDLE_SESSIONS_SQL),
    "burst_profile": (metering.burst_profile, metering.BURST_PROFILE_SQL),
    "measure_job": (metering.measure_job, metering.MEASURE_JOB_SQL),
    "caught_up_points": (metering.caught_up_points, metering.CAUGHT_UP_POINTS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_equals_reference_sql(spark, small, name):
    fn, sql = CASES[name]
    only_spark, only_sql = compare(fn(spark, small), sql, small)
    assert not only_spark and not only_sql, (list(only_spark.items())[:3], list(only_sql.items())[:3])
