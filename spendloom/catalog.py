"""Registry of the reports, models and jobs that can be run by name on a table directory."""

from spendloom.jobs import (
    catchup,
    consolidate,
    corrections,
    daily,
    export,
    extract,
    load,
    manifest,
    snapshot,
    star,
    warehouse,
)
from spendloom.models import (
    beneficiaries,
    forecast,
    outlier_flag,
    premium,
    price_paths,
    suspicious,
)
from spendloom.plans import (
    landing,
    lineage,
    markets,
    names,
    page_checks,
    prices,
    quality,
    reshaping,
    spending,
    words,
)
from spendloom.streaming import follow, ingest, monitors, records, totals

QUERIES = {
    query.__name__: query
    for query in (
        daily.daily_spending_run,
        extract.land_new_pages,
        extract.landing_gap_backfill,
        load.spending_incremental_load,
        load.spending_first_load,
        load.spending_append_load,
        load.spending_load_changes,
        snapshot.published_compaction,
        snapshot.snapshot_upsert_changes,
        corrections.lost_load_repair,
        corrections.bad_page_retraction,
        export.snapshot_export,
        catchup.snapshot_version_expiry,
        manifest.manifest_update,
        manifest.manifest_import,
        consolidate.landing_zone_compaction,
        warehouse.warehouse_models_build,
        star.spending_star_schema,
        landing.landed_file_listing,
        landing.resume_offset,
        landing.pending_files,
        landing.run_report,
        landing.offset_coverage,
        page_checks.landed_page_scan,
        page_checks.landed_page_validation,
        page_checks.source_revision_check,
        page_checks.duplicate_pages,
        page_checks.schema_drift_report,
        lineage.manifest_regressions,
        lineage.file_processing_lag,
        lineage.snapshot_history,
        lineage.lost_load_audit,
        reshaping.unpivot_years,
        reshaping.typed_long_rows,
        reshaping.unpivot_discovered_years,
        reshaping.pivot_to_wide,
        reshaping.exact_decimal_snapshot,
        quality.cast_loss_report,
        quality.duplicate_key_audit,
        quality.overall_reconciliation,
        quality.derived_figures_check,
        quality.published_column_profile,
        spending.spending_rollup,
        spending.top_drugs_by_year,
        spending.drug_yearly_growth,
        spending.spending_pareto,
        spending.approx_distinct_drugs,
        markets.market_concentration,
        markets.market_entries_exits,
        markets.manufacturer_overlap,
        prices.price_volume_split,
        prices.chained_price_index,
        prices.sustained_price_rises,
        prices.brand_generic_savings,
        prices.unit_price_outliers,
        prices.approx_price_quantiles,
        names.product_name_variants,
        names.drug_families,
        names.manufacturer_name_clusters,
        words.word_count,
        words.approx_frequent_words,
        ingest.stream_file_ingest,
        follow.stream_source_landing,
        records.stream_keep_max,
        records.stream_record_dedup,
        totals.stream_manufacturer_totals,
        monitors.stream_daily_landing_volume,
        monitors.stream_overdue_files,
        premium.manufacturer_price_premium,
        outlier_flag.outlier_flag_model,
        forecast.spending_forecast,
        beneficiaries.beneficiary_imputation,
        price_paths.price_path_clusters,
        suspicious.suspicious_record_scores,
    )
}
