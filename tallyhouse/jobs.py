"""Job registry. Each job takes a SparkSession and an input directory, and returns a DataFrame."""

from tallyhouse.controls import (
    audits,
    defects,
    layer_reports,
    tie_outs,
    violations,
    volumes,
)
from tallyhouse.forecasts import churn_risk, claim_risk, demand, runoff
from tallyhouse.plans import (
    adhoc,
    assurance,
    build,
    comparison,
    csv_exchange,
    drills,
    kpi_marts,
    order_files,
    publication,
    refresh,
    rekey,
    release,
    restatement,
    snapshot,
    staged,
    star_schema,
    upsert,
)
from tallyhouse.reports import (
    customers,
    dashboard,
    estimates,
    margins,
    membership,
    retention,
    revenue,
    value,
    warranty,
)
from tallyhouse.streaming import claims as claim_streams
from tallyhouse.streaming import customers as customer_streams
from tallyhouse.streaming import deliveries as delivery_streams
from tallyhouse.streaming import orders as order_streams
from tallyhouse.streaming import subscriptions as subscription_streams

JOBS_BY_TOPIC = {
    "Builds, merges and file exchange": (
        adhoc.adhoc_query,
        assurance.control_suite,
        build.warehouse_build,
        comparison.migration_reconcile,
        comparison.reconcile_order_builds,
        csv_exchange.export_csv,
        csv_exchange.seed_load,
        drills.warehouse_rebuild_blocked,
        drills.warehouse_build_resume,
        kpi_marts.mart_revenue_summary,
        kpi_marts.mart_subscription_metrics,
        kpi_marts.mart_warranty_rate,
        order_files.order_csv_load,
        publication.warehouse_catalog,
        refresh.warehouse_incremental_refresh,
        rekey.late_customer_rekey,
        release.gross_margin_gate,
        restatement.revenue_mart_restatement,
        snapshot.customer_snapshot_merge,
        staged.staging_views,
        staged.dedup_order_replays,
        staged.dedup_event_replays,
        staged.right_censor,
        star_schema.lookup_dimensions,
        star_schema.dim_date,
        star_schema.dim_customer,
        star_schema.fct_orders,
        star_schema.fct_subscription_events,
        star_schema.fct_returns_warranty,
        upsert.fct_orders_upsert,
    ),
    "Controls and audits": (
        audits.price_cost_audit,
        audits.cost_claims,
        audits.subscription_sequence_audit,
        audits.customer_load_audit,
        audits.audit_sample,
        defects.defect_census,
        defects.defect_trend,
        defects.inject_defects,
        defects.inject_source_defects,
        layer_reports.staging_controls,
        layer_reports.dimension_key_controls,
        layer_reports.fact_controls,
        layer_reports.mart_controls,
        violations.check_not_null,
        violations.check_unique,
        violations.check_relationship,
        violations.check_accepted_values,
        violations.check_positive,
        violations.check_totals_reconcile,
        violations.check_mrr_ties,
        tie_outs.revenue_tie_out,
        tie_outs.mrr_tie_out,
        volumes.order_volume_monitor,
    ),
    "Reports": (
        customers.customers_from_orders,
        customers.customer_base_profile,
        customers.orders_as_of_version,
        customers.revenue_by_customer_geo,
        customers.upgrade_paths,
        customers.repeat_purchase_rate,
        value.customer_value_to_date,
        value.cohort_lifetime_value,
        value.revenue_concentration,
        dashboard.headline_counters,
        dashboard.kpi_trends,
        dashboard.annual_revenue_mix,
        dashboard.daily_kpis_to_date,
        estimates.approx_distinct_buyers,
        estimates.approx_customer_spend_quantiles,
        estimates.approx_heavy_customers,
        margins.margin_by_geo,
        margins.margin_by_channel_product,
        margins.discount_margin_bridge,
        margins.margin_after_warranty_cost,
        membership.segment_subscription_metrics,
        membership.ratable_subscription_revenue,
        membership.attach_rate_by_cohort,
        retention.subscription_spans,
        retention.churn_hazard,
        retention.cohort_retention,
        retention.member_roll_forward,
        revenue.segment_revenue_growth,
        revenue.price_volume_mix,
        revenue.net_revenue_after_refunds,
        revenue.shipment_date_revenue,
        warranty.claim_lag_profile,
        warranty.warranty_maturity,
        warranty.cohort_warranty_rate,
        warranty.warranty_reserve,
        warranty.warranty_rate_by_product,
    ),
    "Forecasts and scores": (
        churn_risk.churn_risk_model,
        claim_risk.claim_risk_model,
        demand.growth_and_seasonality,
        demand.revenue_forecast,
        runoff.mrr_runoff_projection,
    ),
    "Streams": (
        claim_streams.stream_claim_matching,
        customer_streams.stream_customer_history,
        delivery_streams.stream_delivery_controls,
        order_streams.stream_order_ingest,
        order_streams.stream_monthly_revenue,
        subscription_streams.stream_subscription_metrics,
        subscription_streams.stream_subscriber_state,
    ),
}

JOBS = {job.__name__: job for jobs in JOBS_BY_TOPIC.values() for job in jobs}
