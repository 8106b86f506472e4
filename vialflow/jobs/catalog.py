"""Named jobs of the library, for the command line and for scheduling.

Every job takes ``(spark, source_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from . import analytics, audit, conformed, governed, history, publishing, quality, scans, star, streams

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "bronze_clinical_trial_sites": streams.bronze_clinical_trial_sites,
    "bronze_drug_products": streams.bronze_drug_products,
    "bronze_distribution_centers": streams.bronze_distribution_centers,
    "bronze_drug_batches": streams.bronze_drug_batches,
    "bronze_shipments": streams.bronze_shipments,
    "bronze_adverse_events": streams.bronze_adverse_events,
    "bronze_inventory_snapshots": streams.bronze_inventory_snapshots,
    "silver_clinical_trial_sites": streams.silver_clinical_trial_sites,
    "silver_drug_products": streams.silver_drug_products,
    "silver_distribution_centers": streams.silver_distribution_centers,
    "silver_drug_batches": streams.silver_drug_batches,
    "silver_shipments": streams.silver_shipments,
    "silver_adverse_events": streams.silver_adverse_events,
    "silver_inventory_snapshots": streams.silver_inventory_snapshots,
    "silver_rule_metrics_stream": streams.silver_rule_metrics_stream,
    "dedup_by_key": conformed.dedup_by_key,
    "expectation_metrics": conformed.expectation_metrics,
    "dim_date": star.dim_date,
    "dim_site": star.dim_site,
    "dim_product": star.dim_product,
    "dim_distribution_center": star.dim_distribution_center,
    "fact_batch_release": star.fact_batch_release,
    "fact_shipment": star.fact_shipment,
    "fact_adverse_event": star.fact_adverse_event,
    "fact_inventory_snapshot": star.fact_inventory_snapshot,
    "gold_batch_quality_summary": star.gold_batch_quality_summary,
    "gold_supply_chain_kpis": star.gold_supply_chain_kpis,
    "gold_safety_signal_summary": star.gold_safety_signal_summary,
    "safety_vs_release_ranking": star.safety_vs_release_ranking,
    "star_slice": analytics.star_slice,
    "measure_batch_release_rate": analytics.measure_batch_release_rate,
    "measure_avg_days_to_release": analytics.measure_avg_days_to_release,
    "measure_excursion_rate": analytics.measure_excursion_rate,
    "measure_sae_rate": analytics.measure_sae_rate,
    "measure_on_time_shipments": analytics.measure_on_time_shipments,
    "measure_inventory_below_reorder": analytics.measure_inventory_below_reorder,
    "measure_sae_rate_yoy": analytics.measure_sae_rate_yoy,
    "kpi_cube": analytics.kpi_cube,
    "gold_summary_history": history.gold_summary_history,
    "report_shipment_trend": analytics.report_shipment_trend,
    "report_excursion_by_dc": analytics.report_excursion_by_dc,
    "report_reorder_alerts": analytics.report_reorder_alerts,
    "report_reorder_alerts_by_region": analytics.report_reorder_alerts_by_region,
    "report_batch_quality": analytics.report_batch_quality,
    "report_rejected_batches": analytics.report_rejected_batches,
    "report_sae_trend": analytics.report_sae_trend,
    "report_event_type_breakdown": analytics.report_event_type_breakdown,
    "report_product_event_detail": analytics.report_product_event_detail,
    "report_site_performance": analytics.report_site_performance,
    "dq_completeness": quality.dq_completeness,
    "dq_uniqueness": quality.dq_uniqueness,
    "dq_referential_integrity": quality.dq_referential_integrity,
    "dq_freshness": quality.dq_freshness,
    "dq_suite": quality.dq_suite,
    "dq_results_log": quality.dq_results_log,
    "dq_gate": quality.dq_gate,
    "dq_freshness_max_age": quality.dq_freshness_max_age,
    "dq_monthly_history": quality.dq_monthly_history,
    "run_health_summary": quality.run_health_summary,
    "column_mask": governed.column_mask_view,
    "row_filter": governed.row_filter_view,
    "column_tags": governed.column_tags,
    "governed_views": governed.governed_views,
    "access_review": governed.access_review,
    "governed_export": governed.governed_export,
    "landing_reconciliation": audit.landing_reconciliation,
    "record_change_log": audit.record_change_log,
    "gold_source_trace": audit.gold_source_trace,
    "batch_site_trace": audit.batch_site_trace,
    "registry_site_crossref": audit.registry_site_crossref,
    "csv_landing_sink": scans.csv_landing_sink,
    "csv_typed_scan": scans.csv_typed_scan,
    "csv_extensionless_scan": scans.csv_extensionless_scan,
    "json_lines_raw_scan": scans.json_lines_raw_scan,
    "versioned_export": history.versioned_export,
    "export_tables": publishing.export_tables,
    "register_external_table": publishing.register_external_table,
    "serving_views": publishing.serving_views,
    "gold_data_dictionary": publishing.gold_data_dictionary,
    "full_refresh": streams.full_refresh_job,
}
