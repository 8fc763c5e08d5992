"""Compare each SQL-expressible query with its DuckDB reference on typical and edge-case data."""

import pytest

from dialworth.queries import (
    catalog,
    cleaning,
    distributions,
    exports,
    filling,
    preparation,
    profiling,
    validation,
)
from tests.comparison import assert_matches_sql, explain_plan

QUERIES_WITH_SQL = [
    (exports.ingest_listing_csv, exports.INGESTED_LINES_SQL),
    (exports.infer_csv_types, exports.CSV_TYPES_SQL),
    (exports.stream_clean_listing_csv, exports.PLAUSIBLE_LINES_SQL),
    (exports.export_quality_report, exports.EXPORT_QUALITY_SQL),
    (validation.check_required_fields, validation.REQUIRED_FIELDS_SQL),
    (validation.parse_request_records, validation.REQUEST_RECORDS_SQL),
    (validation.audit_request_warnings, validation.REQUEST_WARNINGS_SQL),
    (validation.unseen_level_report, validation.UNSEEN_LEVELS_SQL),
    (validation.stream_request_outcomes, validation.HOURLY_OUTCOMES_SQL),
    (validation.check_blank_fields, validation.BLANK_FIELDS_SQL),
    (validation.coerce_form_numbers, validation.FORM_NUMBERS_SQL),
    (validation.check_entry_options, validation.INVALID_OPTIONS_SQL),
    (validation.check_entry_limits, validation.ENTRY_LIMITS_SQL),
    (validation.reconcile_form_options, validation.OPTION_COVERAGE_SQL),
    (profiling.profile_listings, profiling.COLUMN_SUMMARY_SQL),
    (profiling.stream_listing_profile, profiling.NUMERIC_PROFILE_SQL),
    (profiling.column_sizes, profiling.COLUMN_SIZES_SQL),
    (profiling.column_type_census, profiling.TYPE_SUMMARY_SQL),
    (profiling.head_tail_rows, profiling.HEAD_AND_TAIL_SQL),
    (profiling.top_priced_listings, profiling.MOST_EXPENSIVE_LISTINGS_SQL),
    (profiling.missing_summary, profiling.MISSING_SUMMARY_SQL),
    (profiling.missing_map, profiling.MISSING_MAP_SQL),
    (profiling.column_cardinality, profiling.CARDINALITY_SQL),
    (profiling.numeric_quantiles, profiling.QUANTILES_SQL),
    (profiling.correlation_matrix, profiling.CORRELATIONS_SQL),
    (profiling.numeric_skewness, profiling.SKEWNESS_SQL),
    (profiling.target_distribution, profiling.PRICE_SHARES_SQL),
    (profiling.means_by_target, profiling.MEANS_BY_PRICE_SQL),
    (profiling.text_value_counts, profiling.TEXT_FREQUENCIES_SQL),
    (profiling.oversize_diameter_counts, profiling.OVERSIZE_DIAMETERS_SQL),
    (profiling.group_median_prices, profiling.GROUP_MEDIAN_PRICES_SQL),
    (distributions.numeric_histograms, distributions.HISTOGRAMS_SQL),
    (distributions.auto_histogram, distributions.AUTOMATIC_HISTOGRAMS_SQL),
    (distributions.kernel_density, distributions.DENSITY_CURVES_SQL),
    (distributions.price_weight_grid, distributions.PRICE_WEIGHT_GRID_SQL),
    (cleaning.outlier_bounds, cleaning.OUTLIER_BOUNDS_SQL),
    (cleaning.iqr_outliers, cleaning.FENCE_OUTLIERS_SQL),
    (cleaning.zscore_outliers, cleaning.DIAMETER_OUTLIERS_SQL),
    (cleaning.staged_outlier_review, cleaning.STAGED_OUTLIERS_SQL),
    (cleaning.rule_violations, cleaning.RULE_VIOLATIONS_SQL),
    (cleaning.drop_rule_violations, cleaning.PLAUSIBLE_LISTINGS_SQL),
    (cleaning.missing_after_rules, cleaning.MISSING_AFTER_RULES_SQL),
    (cleaning.cleaning_funnel, cleaning.CLEANING_FUNNEL_SQL),
    (cleaning.drop_missing_rows, cleaning.COMPLETE_LISTINGS_SQL),
    (filling.fill_constants, filling.DEFAULT_TEXT_FILL_SQL),
    (filling.fill_mean, filling.MEAN_FILL_SQL),
    (filling.fill_median, filling.MEDIAN_FILL_SQL),
    (filling.fill_mode, filling.MODE_FILL_SQL),
    (filling.fill_by_category, filling.CATEGORY_FILL_SQL),
    (filling.fill_group_medians, filling.GROUP_MEDIAN_FILL_SQL),
    (filling.chained_gap_repair, filling.CHAINED_FILL_SQL),
    (filling.fitted_group_imputer, filling.TRAINED_FILL_SQL),
    (filling.fitted_imputer_with_fallback, filling.FALLBACK_FILL_SQL),
    (filling.lookup_comparable_price, filling.COMPARABLE_PRICES_SQL),
    (preparation.split_train_test, preparation.SPLIT_ASSIGNMENTS_SQL),
    (preparation.price_segments, preparation.PRICE_SEGMENTS_SQL),
    (preparation.segment_summary, preparation.SEGMENT_SUMMARY_SQL),
    (preparation.prepare_research_table, preparation.RESEARCH_TABLE_SQL),
    (preparation.prepare_training_set, preparation.TRAINING_SET_SQL),
    (preparation.dummy_encode, preparation.DUMMY_INDICATORS_SQL),
    (preparation.one_hot_encode, preparation.ENTRY_SLOTS_SQL),
    (preparation.standard_scale, preparation.STANDARD_SCORES_SQL),
    (preparation.research_feature_matrix, preparation.RESEARCH_FEATURES_SQL),
    (preparation.assemble_model_features, preparation.MODEL_FEATURES_SQL),
    (catalog.publish_brand_catalog, catalog.BRAND_CARDS_SQL),
    (catalog.category_rollup, catalog.CATEGORY_ROLLUP_SQL),
    (catalog.category_listing_positions, catalog.LISTING_POSITIONS_SQL),
    (catalog.category_price_summary, catalog.CATEGORY_PRICES_SQL),
    (catalog.link_keys, catalog.LINK_KEYS_SQL),
]

parametrize_queries = pytest.mark.parametrize(
    ("query", "sql"),
    QUERIES_WITH_SQL,
    ids=[query.__name__ for query, _ in QUERIES_WITH_SQL],
)


@parametrize_queries
def test_matches_sql_with_scalable_plan_on_typical_data(
    spark, small_folder, query, sql
):
    result_df = query(spark, small_folder)
    physical_plan = explain_plan(result_df)
    for unscalable_operator in (
        "CartesianProduct",
        "NestedLoopJoin",
        "BatchEvalPython",
    ):
        assert unscalable_operator not in physical_plan
    assert_matches_sql(result_df, sql, small_folder)


@parametrize_queries
def test_matches_sql_on_edge_case_data(spark, odd_folder, query, sql):
    assert_matches_sql(query(spark, odd_folder), sql, odd_folder)
