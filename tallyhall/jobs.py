"""Job registry, keyed by name. Each job takes a SparkSession and a source, and returns a DataFrame."""

from tallyhall.audit.activity import active_users_approx
from tallyhall.audit.reviews import access_review, approver_coverage
from tallyhall.catalog.lineage import dead_models, failed_test_impact, model_build_order
from tallyhall.catalog.listings import unused_objects_report, waste_dry_run
from tallyhall.estate.addresses import building_registry_match
from tallyhall.estate.buildings import (
    building_area_per_fte,
    building_attributes_wide,
    building_rent_area_breakdown,
)
from tallyhall.estate.leases import (
    lease_expiry_schedule,
    lease_monthly_rent,
    sublease_chains,
)
from tallyhall.estate.staffing import org_fte_rollup
from tallyhall.estate.warehouse import property_warehouse_copy
from tallyhall.exports.dimensions import (
    dim_accounts,
    dim_common,
    dim_cost_centres,
    dim_products,
    dim_state_accounts,
    dim_tasks,
    full_length_accounts_export,
    hierarchy_export_run,
)
from tallyhall.exports.imports import (
    export_key_collisions,
    planning_import_rejects,
    planning_import_upsert,
)
from tallyhall.exports.line_files import (
    csv_lines,
    upload_chunk_plan,
    upload_chunks,
    upload_rehearsal,
)
from tallyhall.exports.period_balances import ledger_period_balance
from tallyhall.exports.sizes import extract_row_count
from tallyhall.invoices.authority import approval_authority_check
from tallyhall.invoices.controls import open_payables_ageing, self_approved_invoices
from tallyhall.invoices.matching import (
    duplicate_invoices,
    invoice_ledger_reconciliation,
    invoice_order_match,
)
from tallyhall.invoices.queues import invoice_queue_times
from tallyhall.invoices.suppliers import supplier_spend_classes
from tallyhall.learning.account_suggestion import invoice_account_suggestion
from tallyhall.learning.payment_risk import late_payment_risk
from tallyhall.learning.postings import unusual_postings
from tallyhall.learning.spending import spend_forecast
from tallyhall.ledger.balances import (
    account_hierarchy_rollup,
    state_account_year_to_date,
    trial_balance,
)
from tallyhall.ledger.closing import late_postings
from tallyhall.ledger.controls import posting_validity, unlisted_account_strings
from tallyhall.ledger.intervals import hot_refresh
from tallyhall.ledger.members import hierarchy_conflicts, used_members_or_unknown
from tallyhall.ledger.volumes import (
    frequent_postings_approx,
    ledger_profile_approx,
    ledger_volume_anomalies,
)
from tallyhall.monitoring.deadlines import job_duration_quantiles, poll_deadline
from tallyhall.monitoring.jobs import job_latest_state, load_gate, run_outcome
from tallyhall.monitoring.logs import (
    failure_digest,
    run_summary,
    status_log_load,
    summary_digest,
)
from tallyhall.monitoring.retries import job_retry_report
from tallyhall.planning.exchange import csv_round_trip
from tallyhall.planning.landing import load_plan_files
from tallyhall.planning.loads import budget_forecast_load, tertial_forecast_load
from tallyhall.planning.revisions import forecast_revisions, raw_run_diff
from tallyhall.planning.variance import budget_variance_by_org_level
from tallyhall.plans.access_control import access_control_run
from tallyhall.plans.account_model import account_model_run
from tallyhall.plans.accounting import accounting_nightly_run
from tallyhall.plans.audit_log import audit_log_run
from tallyhall.plans.database_copy import database_copy_run
from tallyhall.plans.estate import (
    property_feed_load,
    property_nightly_run,
    staffing_run,
)
from tallyhall.plans.invoices import invoice_nightly_run
from tallyhall.plans.purchasing import purchasing_run
from tallyhall.plans.reporting import reporting_run
from tallyhall.quality.drift import feed_schema_drift
from tallyhall.quality.freshness import load_delay_quantiles, source_freshness
from tallyhall.quality.results import failure_incidents, quality_alerts, quality_report
from tallyhall.quality.scans import authority_scan_check
from tallyhall.quality.suites import table_tests
from tallyhall.streaming.audit import audit_sessions_stream, failed_login_stream
from tallyhall.streaming.invoices import invoice_posting_stream
from tallyhall.streaming.ledger import (
    hot_ledger_details_refresh,
    hot_refresh_stream,
    hot_vouchers_refresh,
    period_balance_stream,
    voucher_party_links_refresh,
)
from tallyhall.streaming.monitors import poll_deadline_stream, quality_alerts_stream
from tallyhall.structures.hierarchies import hierarchy_flatten
from tallyhall.structures.history import member_history, member_snapshot_merge

JOBS = {
    job.__name__: job
    for job in (
        dim_accounts,
        dim_cost_centres,
        dim_products,
        dim_tasks,
        dim_common,
        dim_state_accounts,
        full_length_accounts_export,
        hierarchy_export_run,
        export_key_collisions,
        planning_import_rejects,
        planning_import_upsert,
        csv_lines,
        upload_chunk_plan,
        upload_chunks,
        upload_rehearsal,
        ledger_period_balance,
        extract_row_count,
        csv_round_trip,
        budget_forecast_load,
        load_plan_files,
        tertial_forecast_load,
        raw_run_diff,
        forecast_revisions,
        budget_variance_by_org_level,
        access_control_run,
        account_model_run,
        accounting_nightly_run,
        audit_log_run,
        database_copy_run,
        property_feed_load,
        property_nightly_run,
        staffing_run,
        invoice_nightly_run,
        purchasing_run,
        reporting_run,
        audit_sessions_stream,
        failed_login_stream,
        invoice_posting_stream,
        hot_ledger_details_refresh,
        hot_vouchers_refresh,
        voucher_party_links_refresh,
        hot_refresh_stream,
        period_balance_stream,
        poll_deadline_stream,
        quality_alerts_stream,
        trial_balance,
        late_postings,
        account_hierarchy_rollup,
        state_account_year_to_date,
        posting_validity,
        unlisted_account_strings,
        hot_refresh,
        used_members_or_unknown,
        hierarchy_conflicts,
        ledger_volume_anomalies,
        ledger_profile_approx,
        frequent_postings_approx,
        open_payables_ageing,
        self_approved_invoices,
        approval_authority_check,
        invoice_order_match,
        invoice_ledger_reconciliation,
        duplicate_invoices,
        invoice_queue_times,
        supplier_spend_classes,
        building_registry_match,
        building_area_per_fte,
        building_attributes_wide,
        building_rent_area_breakdown,
        sublease_chains,
        lease_monthly_rent,
        lease_expiry_schedule,
        org_fte_rollup,
        property_warehouse_copy,
        hierarchy_flatten,
        member_history,
        member_snapshot_merge,
        poll_deadline,
        job_duration_quantiles,
        job_latest_state,
        load_gate,
        run_outcome,
        failure_digest,
        summary_digest,
        run_summary,
        status_log_load,
        job_retry_report,
        feed_schema_drift,
        source_freshness,
        load_delay_quantiles,
        quality_alerts,
        quality_report,
        failure_incidents,
        authority_scan_check,
        table_tests,
        model_build_order,
        failed_test_impact,
        dead_models,
        unused_objects_report,
        waste_dry_run,
        active_users_approx,
        access_review,
        approver_coverage,
        invoice_account_suggestion,
        late_payment_risk,
        unusual_postings,
        spend_forecast,
    )
}
