"""Registry of the jobs and long-running streams available from the command line."""

from faultboard.plans.alarms.causes import (
    alarm_co_occurrence,
    first_out_alarms,
    knock_on_alarms,
)
from faultboard.plans.alarms.chains import alarm_families, alarm_root_cause_rank
from faultboard.plans.alarms.nuisance import alarm_floods, chattering_alarms
from faultboard.plans.alarms.outages import (
    standing_alarms_at_handover,
    station_downtime,
    station_reliability,
)
from faultboard.plans.alarms.wording import (
    alarm_spelling_variants,
    alarm_template_counts,
)
from faultboard.plans.audits.runs import digest_restatement, run_coverage_audit
from faultboard.plans.audits.sources import (
    arrival_delays,
    silent_lines,
    source_quality_report,
)
from faultboard.plans.counts.by_source import (
    alarm_counts_by_station,
    multi_station_rejects,
    press_reject_counts,
    station_unique_units,
)
from faultboard.plans.counts.combined import (
    combined_faults_aligned,
    fault_rollup,
    hourly_fault_counts,
    station_totals_full,
)
from faultboard.plans.counts.estimates import (
    approx_clear_time_quantiles,
    approx_top_faults,
    approx_unique_failed_units,
)
from faultboard.plans.ingest.alarm_feed import alarm_feed_ingest
from faultboard.plans.ingest.alarm_table import alarm_changes_merge
from faultboard.plans.ingest.end_to_end import raw_to_report_run
from faultboard.plans.ingest.hourly_table import (
    hourly_counts_corrections,
    hourly_counts_incremental,
)
from faultboard.plans.ingest.press_listing import press_file_ingest
from faultboard.plans.models.end_test import end_test_failure_model
from faultboard.plans.models.forecast import fault_count_forecast
from faultboard.plans.models.priority import alarm_priority_model
from faultboard.plans.models.profiles import station_fault_profiles
from faultboard.plans.models.strokes import (
    press_curve_anomalies,
    press_reject_classifier,
)
from faultboard.plans.presses.curves import press_curve_features
from faultboard.plans.presses.rejects import (
    press_reject_control_chart,
    press_reject_preceding_alarm,
    press_reject_streaks,
)
from faultboard.plans.reports.all_stations import (
    all_station_digest,
    all_station_shift_summary,
)
from faultboard.plans.reports.hourly import (
    digest_text_tables,
    station_pareto_per_line_hour,
    top_faults_per_line_hour,
)
from faultboard.plans.reports.live import fault_digest_run, shift_summary_run
from faultboard.plans.reports.messages import all_station_messages, digest_messages
from faultboard.plans.reports.replay import digest_replay, shift_replay
from faultboard.plans.reports.teams import configured_digests
from faultboard.plans.trends.changes import (
    fault_spikes,
    new_and_returning_faults,
    shift_over_shift_change,
)
from faultboard.plans.trends.ranking import (
    chronic_top_faults,
    fault_hour_of_day_profile,
    fault_pareto_cumulative,
)
from faultboard.plans.units.flow import line_bottlenecks, unit_build_records
from faultboard.plans.units.genealogy import (
    failed_unit_root_lots,
    fault_origin_counts,
    hourly_fault_origins,
    lot_containment,
)
from faultboard.plans.units.quality import (
    escaped_rejects,
    first_pass_yield,
    parameter_capability,
)
from faultboard.plans.units.rates import retest_recoveries, shift_fault_rates
from faultboard.plans.units.readings import end_test_correlations, parameter_drift
from faultboard.streaming.alarms import (
    AlarmBursts,
    FirstDeliveries,
    OpenAlarmBoard,
    stream_alarm_bursts,
    stream_alarm_dedup,
    stream_open_alarms,
)
from faultboard.streaming.counts import (
    DigestArchive,
    HourlyCounts,
    ShiftTotals,
    stream_digest,
    stream_hourly_fault_counts,
    stream_shift_counts,
)
from faultboard.streaming.floods import FloodAlerts, stream_flood_alerts
from faultboard.streaming.late import ClosingCounts, stream_late_alarms
from faultboard.streaming.rejects import RejectFollowUp, stream_reject_end_tests

JOBS = {
    job.__name__: job
    for job in (
        fault_digest_run,
        shift_summary_run,
        all_station_digest,
        all_station_shift_summary,
        digest_text_tables,
        station_pareto_per_line_hour,
        top_faults_per_line_hour,
        digest_replay,
        shift_replay,
        digest_messages,
        all_station_messages,
        configured_digests,
        alarm_counts_by_station,
        multi_station_rejects,
        press_reject_counts,
        station_unique_units,
        combined_faults_aligned,
        fault_rollup,
        hourly_fault_counts,
        station_totals_full,
        approx_clear_time_quantiles,
        approx_top_faults,
        approx_unique_failed_units,
        alarm_feed_ingest,
        press_file_ingest,
        alarm_changes_merge,
        hourly_counts_corrections,
        hourly_counts_incremental,
        raw_to_report_run,
        silent_lines,
        arrival_delays,
        source_quality_report,
        digest_restatement,
        run_coverage_audit,
        chronic_top_faults,
        fault_hour_of_day_profile,
        fault_pareto_cumulative,
        fault_spikes,
        new_and_returning_faults,
        shift_over_shift_change,
        alarm_spelling_variants,
        alarm_template_counts,
        alarm_floods,
        chattering_alarms,
        standing_alarms_at_handover,
        station_downtime,
        station_reliability,
        alarm_co_occurrence,
        first_out_alarms,
        knock_on_alarms,
        alarm_families,
        alarm_root_cause_rank,
        press_reject_control_chart,
        press_reject_preceding_alarm,
        press_reject_streaks,
        press_curve_features,
        escaped_rejects,
        first_pass_yield,
        parameter_capability,
        retest_recoveries,
        shift_fault_rates,
        failed_unit_root_lots,
        fault_origin_counts,
        lot_containment,
        hourly_fault_origins,
        line_bottlenecks,
        unit_build_records,
        parameter_drift,
        end_test_correlations,
        fault_count_forecast,
        press_curve_anomalies,
        press_reject_classifier,
        alarm_priority_model,
        end_test_failure_model,
        station_fault_profiles,
        stream_digest,
        stream_hourly_fault_counts,
        stream_shift_counts,
        stream_late_alarms,
        stream_alarm_bursts,
        stream_alarm_dedup,
        stream_open_alarms,
        stream_reject_end_tests,
        stream_flood_alerts,
    )
}

STREAMS = {
    "stream_digest": DigestArchive,
    "stream_hourly_fault_counts": HourlyCounts,
    "stream_shift_counts": ShiftTotals,
    "stream_late_alarms": ClosingCounts,
    "stream_alarm_bursts": AlarmBursts,
    "stream_alarm_dedup": FirstDeliveries,
    "stream_open_alarms": OpenAlarmBoard,
    "stream_reject_end_tests": RejectFollowUp,
    "stream_flood_alerts": FloodAlerts,
}
