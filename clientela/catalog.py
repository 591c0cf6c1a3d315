"""Registry of all jobs that run on a directory of input tables, keyed by job name."""

from clientela.plans.audits import columns, combinations, estimates, suspect_rows
from clientela.plans.curation import customers, publishing, repairs
from clientela.plans.identity import master_records, same_person, twins
from clientela.plans.loading import (
    campaign_job,
    checked_export,
    collection_sync,
    csv_exports,
    raw_collection,
)
from clientela.plans.models import audience, findings, predictions, spending
from clientela.plans.reports import (
    campaigns,
    channels,
    comparisons,
    marketing_view,
    rankings,
    segments,
    standard_summaries,
)
from clientela.plans.updates import drift, history, sales, stored_customers
from clientela.streaming import alerts, arriving_files, current_records

_JOBS = (
    campaign_job.run_campaign_job,
    checked_export.publish_checked_export,
    csv_exports.ingest_campaign_csv,
    csv_exports.csv_faulty_lines,
    csv_exports.csv_field_kinds,
    raw_collection.land_raw_collection,
    raw_collection.read_raw_collection,
    raw_collection.collection_field_audit,
    raw_collection.reconcile_files_with_collection,
    collection_sync.sync_raw_collection,
    customers.load_typed_customers,
    customers.curate_customers,
    publishing.export_curated_csv,
    publishing.export_curated_collection,
    publishing.store_curated_by_year,
    repairs.blank_inconsistent_values,
    repairs.impute_income_by_segment,
    repairs.collapse_rare_categories,
    repairs.translate_by_dictionary,
    columns.audit_missing_values,
    columns.audit_constant_columns,
    columns.audit_category_values,
    columns.audit_table_shapes,
    columns.missing_value_patterns,
    columns.dropped_rows_bias,
    estimates.approx_distinct_by_column,
    estimates.approx_quantiles_by_education,
    estimates.approx_frequent_values,
    suspect_rows.missing_income_rows,
    suspect_rows.missing_income_preview,
    suspect_rows.missing_income_share_by_status,
    suspect_rows.other_status_customers,
    suspect_rows.income_outliers,
    combinations.unusual_customer_records,
    same_person.near_twin_pairs,
    same_person.same_person_clusters,
    same_person.probable_same_person,
    twins.twin_customers,
    twins.merge_twin_customers,
    twins.repeated_id_conflicts,
    master_records.build_customer_master,
    campaigns.campaign_acceptance_by_income_band,
    campaigns.campaign_overlap,
    campaigns.frequent_trait_sets,
    channels.top_store_buyers_by_education,
    channels.heavy_site_buyers,
    channels.heavy_site_buyers_preview,
    channels.heavy_site_buyers_by_age_band,
    marketing_view.marketing_sql_report,
    marketing_view.registrations_by_year,
    rankings.number_rows_in_age_band,
    rankings.spend_rank_in_age_band,
    rankings.top_spenders_per_segment,
    rankings.rfm_scores,
    rankings.spend_concentration,
    segments.segment_cube,
    segments.count_by_custom_bands,
    segments.product_mix_by_household,
    segments.registration_trend,
    standard_summaries.count_by_income,
    standard_summaries.count_by_education,
    standard_summaries.count_by_status_before_collapse,
    standard_summaries.count_by_status,
    standard_summaries.count_by_birth_year,
    standard_summaries.count_by_age_band,
    standard_summaries.count_by_income_band,
    standard_summaries.registrations_by_day,
    standard_summaries.registrations_by_quarter,
    standard_summaries.campaigns_accepted_levels,
    standard_summaries.campaigns_by_status_education,
    standard_summaries.children_by_birth_year_education,
    standard_summaries.channel_totals_by_status,
    standard_summaries.spend_profile_by_education,
    standard_summaries.headline_findings,
    standard_summaries.write_summary_report,
    comparisons.findings_beyond_group_size,
    history.customer_segment_history,
    history.income_band_migration,
    history.approx_active_customers,
    sales.daily_sales_from_updates,
    drift.monthly_update_drift,
    stored_customers.upsert_customer_updates,
    stored_customers.refresh_curated_customers,
    findings.discover_notable_segments,
    predictions.response_propensity,
    predictions.profit_by_score_cutoff,
    predictions.predict_missing_income,
    audience.build_campaign_audience,
    spending.spend_segments,
    spending.spend_segment_profiles,
    spending.lookalike_customers,
    spending.measure_correlations,
    spending.spend_drivers,
    alerts.stream_missing_income_monitor,
    alerts.stream_twin_alerts,
    arriving_files.stream_curate_files,
    current_records.stream_latest_customers,
    current_records.stream_spend_by_education,
)

JOBS = {job.__name__: job for job in _JOBS}
