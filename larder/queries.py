"""Registry of queries that can be run by name. Each takes a SparkSession and a data directory and returns a DataFrame."""

from larder.gold.dimensions import bridge_tables, dim_list_members, dim_product
from larder.gold.fact import fact_nutrition
from larder.gold.fact_refresh import fact_incremental_refresh
from larder.gold.stale_fact import fact_on_stored_dims
from larder.gold.wide import product_wide_table
from larder.history.backfill import sightings_point_in_time, snapshot_backfill
from larder.history.changes import (
    grade_transitions,
    ingredient_reformulations,
    snapshot_change_feed,
)
from larder.history.repair import history_integrity_check, history_repair
from larder.history.retire import snapshot_retire_missing
from larder.history.snapshots import snap_list_members, snap_products
from larder.history.timeline import grade_mix_by_month, products_as_of
from larder.ingest.file_audit import list_landed_files, load_file_audit
from larder.ingest.landing import crawl_pages_to_bronze
from larder.ingest.loading import load_bronze_to_raw, load_rejected_records
from larder.ingest.replay import replay_quarantine
from larder.ingest.retry_audit import crawl_retry_audit
from larder.learning.gaps import (
    impute_missing_energy,
    predict_missing_grades,
    suggest_categories,
)
from larder.learning.segments import nutrition_segments
from larder.matching.barcodes import barcode_conflicts, product_identity_clusters
from larder.matching.brands import (
    brand_families,
    brand_merge_map,
    brand_spellings,
    brand_typo_pairs,
)
from larder.matching.categories import category_ancestors
from larder.matching.countries import dim_country_harmonized, harmonize_countries
from larder.matching.recipes import similar_products
from larder.plans.build import schema_tests, warehouse_build
from larder.plans.daily import daily_catalogue_run
from larder.plans.steps import live_monitors, load_then_build
from larder.quality.cleaning_audit import (
    accent_map_parity,
    cleaning_impact,
    dropped_characters,
    staging_row_outcomes,
)
from larder.quality.duplicates import duplicate_check_report
from larder.quality.layers import layer_counts
from larder.quality.loads import catalogue_growth, late_rows_report, load_quality_by_day
from larder.quality.plausibility import barcode_validation, impossible_nutrition
from larder.quality.profile import approx_heavy_keys, raw_column_profile
from larder.quality.relationships import relationship_tests
from larder.reports.alternatives import healthier_alternatives
from larder.reports.brands import brand_nutrition_per_product, report_nutrition_by_brand
from larder.reports.categories import (
    approx_nutrition_quantiles,
    lowest_sugar_by_category,
    nutrition_cube,
    nutrition_outliers,
)
from larder.reports.countries import (
    approx_distinct_products,
    country_assortment_overlap,
    grade_mix_by_country,
)
from larder.reports.ingredients import ingredient_frequency, ingredient_pairs
from larder.reports.products import fact_fanout_profile, report_products_by_grade
from larder.silver.golden import product_golden_record
from larder.silver.labels import parse_ingredient_tree
from larder.silver.members import stg_list_members
from larder.silver.products import stg_products
from larder.silver.upsert import upsert_staged_products
from larder.streaming.brands import stream_brand_nutrition
from larder.streaming.crawls import stream_crawl_health, stream_crawl_sessions
from larder.streaming.files import stream_bronze_load
from larder.streaming.monitors import stream_duplicate_monitor, stream_new_members
from larder.streaming.products import stream_product_history, stream_staged_products

QUERIES_BY_AREA = {
    "plans": (
        daily_catalogue_run,
        warehouse_build,
        schema_tests,
        load_then_build,
        live_monitors,
    ),
    "silver": (
        stg_products,
        stg_list_members,
        upsert_staged_products,
        product_golden_record,
        parse_ingredient_tree,
    ),
    "history": (
        snap_products,
        snap_list_members,
        snapshot_backfill,
        snapshot_retire_missing,
        snapshot_change_feed,
        products_as_of,
        sightings_point_in_time,
        history_integrity_check,
        history_repair,
        grade_transitions,
        grade_mix_by_month,
        ingredient_reformulations,
    ),
    "gold": (
        dim_product,
        dim_list_members,
        bridge_tables,
        fact_nutrition,
        fact_incremental_refresh,
        fact_on_stored_dims,
        product_wide_table,
    ),
    "quality": (
        duplicate_check_report,
        layer_counts,
        relationship_tests,
        staging_row_outcomes,
        cleaning_impact,
        accent_map_parity,
        dropped_characters,
        raw_column_profile,
        load_quality_by_day,
        late_rows_report,
        catalogue_growth,
        approx_heavy_keys,
        barcode_validation,
        impossible_nutrition,
    ),
    "reports": (
        report_products_by_grade,
        report_nutrition_by_brand,
        fact_fanout_profile,
        brand_nutrition_per_product,
        nutrition_cube,
        grade_mix_by_country,
        lowest_sugar_by_category,
        nutrition_outliers,
        healthier_alternatives,
        country_assortment_overlap,
        ingredient_frequency,
        ingredient_pairs,
        approx_distinct_products,
        approx_nutrition_quantiles,
    ),
    "matching": (
        brand_spellings,
        barcode_conflicts,
        harmonize_countries,
        product_identity_clusters,
        brand_families,
        category_ancestors,
        similar_products,
        brand_typo_pairs,
        brand_merge_map,
        dim_country_harmonized,
    ),
    "learning": (
        predict_missing_grades,
        impute_missing_energy,
        suggest_categories,
        nutrition_segments,
    ),
    "streaming": (
        stream_bronze_load,
        stream_staged_products,
        stream_product_history,
        stream_new_members,
        stream_brand_nutrition,
        stream_duplicate_monitor,
        stream_crawl_health,
        stream_crawl_sessions,
    ),
}

QUERIES = {
    query.__name__: query for queries in QUERIES_BY_AREA.values() for query in queries
}
