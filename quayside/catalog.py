"""Registry of the jobs exposed by the CLI."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from quayside.plans.facts import berthing, cargo, current, dashboards, exports, updates
from quayside.plans.intake import fetches, files, links
from quayside.plans.loads import (
    checked,
    delivered,
    folder,
    portal,
    resumable,
    strict,
    yearly,
)
from quayside.plans.models import forecast, predictions, segments
from quayside.plans.quality import consistency, keys, values
from quayside.plans.reports import berthings as berthing_reports
from quayside.plans.reports import cargo as cargo_reports
from quayside.plans.steps import building, checking, reading, reporting, writing
from quayside.plans.traffic import calls, commodities, estimates, networks, waiting
from quayside.streaming import berthings as berthing_streams
from quayside.streaming import cargo as cargo_streams
from quayside.streaming import landing, live, monitoring

Job = Callable[..., DataFrame]

GROUPS: dict[str, tuple[Job, ...]] = {
    "Loads": (
        portal.portal_load,
        checked.checked_portal_load,
        checked.checked_list_load,
        folder.checked_folder_load,
        strict.strict_feed_load,
        yearly.load_years,
        delivered.berthing_fact_from_files,
        delivered.cargo_fact_from_files,
        delivered.report_from_files,
        resumable.resume_load,
        resumable.load_restart,
    ),
    "Facts": (
        berthing.berthing_fact,
        cargo.cargo_fact,
        cargo.container_totals,
        updates.reload_cargo_year,
        updates.fact_year_reload,
        updates.refresh_cargo_fact,
        updates.cargo_fact_refresh,
        current.berthing_fact_upsert,
        current.duration_history,
        dashboards.star_schema_load,
        dashboards.cargo_commodity_bridge,
        dashboards.dashboard_sample,
        exports.berthing_fact_csv_append,
        exports.cargo_fact_indexed_export,
        exports.fact_database_append,
    ),
    "Reports": (
        berthing_reports.monthly_berthing_report,
        berthing_reports.report_from_store,
        berthing_reports.report_by_scopes,
        berthing_reports.report_restatement,
        berthing_reports.report_year_over_year,
        berthing_reports.geography_rollup,
        cargo_reports.monthly_cargo_report,
        cargo_reports.top_commodities,
        cargo_reports.port_productivity,
        cargo_reports.origin_destination_flows,
    ),
    "Intake": (
        links.page_links,
        links.download_links,
        links.link_changes,
        links.archive_manifest,
        fetches.delivery_reconciliation,
        fetches.landing_triage,
        fetches.landing_unpack,
        fetches.archive_records,
        files.open_schema_scan,
        files.header_drift,
        files.bad_record_quarantine,
    ),
    "Quality": (
        values.malformed_value_quarantine,
        values.column_profile,
        keys.join_loss_audit,
        keys.repeated_key_audit,
        consistency.container_weight_check,
        consistency.duration_check,
        consistency.geography_conflicts,
        consistency.late_filing_profile,
    ),
    "Traffic": (
        waiting.waiting_percentiles,
        waiting.waiting_outliers,
        waiting.rolling_waiting_time,
        calls.berth_occupancy,
        calls.port_queue_peaks,
        calls.vessel_legs,
        commodities.commodity_pairs,
        commodities.commodity_itemsets,
        estimates.approx_commodity_reach,
        estimates.approx_weight_quantiles,
        estimates.approx_busiest_routes,
        networks.port_rank,
        networks.port_reach,
        networks.berth_networks,
        networks.trade_communities,
    ),
    "Models": (
        predictions.waiting_time_model,
        predictions.berth_time_model,
        predictions.net_weight_imputation,
        forecast.berthing_forecast,
        segments.berth_segments,
    ),
    "Streams": (
        live.run_stream,
        landing.stream_landing_intake,
        berthing_streams.stream_berthing_fact,
        berthing_streams.stream_monthly_report,
        cargo_streams.stream_cargo_fact,
        cargo_streams.stream_cargo_dedup,
        monitoring.stream_overdue_durations,
        monitoring.stream_daily_port_activity,
    ),
    "Single stages": (
        reading.extract_links,
        reading.extract_links_scoped,
        reading.strip_leading_dots,
        reading.prefix_url,
        reading.build_manifest,
        reading.url_file_name,
        reading.is_archive,
        reading.scan_landing,
        reading.scan_zip,
        reading.scan_typed,
        reading.format_year_name,
        reading.replace_decimal_comma,
        reading.parse_number,
        building.project_columns,
        building.join_cargo_period,
        building.item_code_lists,
        building.item_weight_sums,
        building.join_cargo_items,
        building.is_containerised,
        building.cargo_contents_beside_items,
        building.cargo_contents,
        building.net_weight,
        building.commodity_codes,
        building.union_years,
        reporting.berthings_in_scope,
        reporting.berthings_in_years,
        reporting.monthly_measures,
        reporting.monthly_counts,
        reporting.monthly_means,
        reporting.report_by_union,
        reporting.report_with_headings,
        reporting.report_order,
        writing.cargo_fact_csv_append,
        writing.indexed_berthing_fact,
        writing.log_listed_links,
        writing.berthing_fact_database_append,
        writing.stored_fact_audit,
        writing.stored_fact_flags,
        checking.check_links,
        checking.check_files,
        checking.check_facts,
        checking.load_outcome,
    ),
}

JOBS = {job.__name__: job for group in GROUPS.values() for job in group}
