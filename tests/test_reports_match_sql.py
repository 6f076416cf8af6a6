"""Tests that every batch report expressible in SQL matches its reference query."""

import pytest

from pricewright.plans import (
    baseline,
    baseline_sql,
    catalog,
    catalog_sql,
    dumps,
    dumps_sql,
    encoding,
    encoding_sql,
    insights,
    insights_sql,
    profiles,
    profiles_sql,
    quotes,
    quotes_sql,
    rules_text,
    rules_text_sql,
    samples,
    samples_sql,
    selection,
    selection_sql,
    studies,
    studies_sql,
    vocabulary,
    vocabulary_sql,
)
from tests.support import assert_matches_sql

SQL_BY_REPORT = {
    studies.price_completeness_job: studies_sql.PRICE_COMPLETENESS,
    studies.vocabulary_profile_job: studies_sql.CREATURE_VOCABULARY,
    dumps.scan_json_lines: dumps_sql.RECORDS_OF_LINES,
    dumps.scan_json_array: dumps_sql.RECORDS_OF_ARRAYS,
    dumps.dump_schema_profile: dumps_sql.JSON_PATHS,
    dumps.dump_load_job: dumps_sql.LOAD_OUTCOMES,
    catalog.catalog_validation: catalog_sql.RULE_VIOLATIONS,
    catalog.catalog_upsert: catalog_sql.MERGED_CATALOG,
    catalog.legality_changes: catalog_sql.LEGALITY_CHANGES,
    catalog.join_on_key: catalog_sql.NAME_MATCHES,
    selection.filter_eligible: selection_sql.ELIGIBLE_CARDS,
    selection.eligibility_funnel: selection_sql.ELIGIBILITY_FUNNEL,
    selection.filter_contains_ci: selection_sql.CREATURES_IN_ANY_CASE,
    selection.project_columns: selection_sql.EXPLORATION_FIELDS,
    selection.project_by_prefix: selection_sql.COLOR_FLAGS_OF_ALL_CARDS,
    selection.extract_nested_numeric: selection_sql.EURO_PRICES,
    selection.flatten_struct: selection_sql.FLAT_PRICES,
    selection.drop_all_null_rows: selection_sql.CARDS_WITH_A_NUMERIC_INPUT,
    selection.dropna_cast_numeric: selection_sql.DOLLAR_PRICES,
    profiles.column_means: profiles_sql.COLUMN_MEANS,
    profiles.null_counts: profiles_sql.MISSING_PRICES,
    profiles.all_null_row_count: profiles_sql.CARDS_WITHOUT_PRICES,
    profiles.valid_percent: profiles_sql.VALID_PRICES,
    profiles.valid_percent_by_set: profiles_sql.VALID_PRICES_BY_SET,
    vocabulary.tokenize_letters: vocabulary_sql.TYPE_LINE_TOKENS,
    vocabulary.array_value_counts: vocabulary_sql.KEYWORD_COUNTS,
    vocabulary.token_counts: vocabulary_sql.TOKEN_COUNTS,
    vocabulary.sort_by_frequency: vocabulary_sql.TYPE_WORDS_BY_FREQUENCY,
    vocabulary.count_frequent_values: vocabulary_sql.FREQUENT_TERM_COVERAGE,
    vocabulary.top_k_values: vocabulary_sql.TOP_TERMS,
    vocabulary.vocabulary_refresh: vocabulary_sql.VOCABULARY_CHANGES,
    vocabulary.feature_drift: vocabulary_sql.FEATURE_DRIFT,
    samples.head_rows: samples_sql.FIRST_CARDS,
    encoding.clean_integer_text: encoding_sql.PARSED_STATS,
    encoding.impute_mean: encoding_sql.IMPUTED_COSTS,
    encoding.impute_constant: encoding_sql.IMPUTED_RANKS,
    encoding.impute_numeric: encoding_sql.IMPUTED_NUMBERS,
    encoding.impute_integer_text: encoding_sql.IMPUTED_STATS,
    encoding.fixed_vocab_flags: encoding_sql.COLOR_FLAGS,
    encoding.none_of_flag: encoding_sql.COLORLESS_FLAGS,
    encoding.struct_value_flags: encoding_sql.LEGALITY_FLAGS,
    encoding.top_k_array_flags: encoding_sql.KEYWORD_FLAGS,
    encoding.top_k_token_flags: encoding_sql.TYPE_FLAGS,
    encoding.string_index: encoding_sql.RARITY_INDEXES,
    encoding.one_hot_encode: encoding_sql.RARITY_INDICATORS,
    encoding.feature_layout: encoding_sql.FEATURE_LAYOUT,
    encoding.assemble_features: encoding_sql.CARD_FEATURES,
    encoding.encode_new_records: encoding_sql.UPDATE_FEATURES,
    baseline.eval_rmse: baseline_sql.RMSE_BY_RARITY,
    baseline.eval_r2: baseline_sql.OVERALL_R2,
    baseline.regression_metrics: baseline_sql.METRICS_BY_SET,
    baseline.rounded_residuals: baseline_sql.ROUNDED_RESIDUALS,
    rules_text.rules_text_weights: rules_text_sql.TERM_WEIGHTS,
    insights.feature_price_correlation: insights_sql.FEATURE_PRICE_CORRELATION,
    insights.keyword_price_premium: insights_sql.KEYWORD_PRICE_PREMIUM,
    insights.price_distribution: insights_sql.PRICE_DISTRIBUTION,
    insights.frequent_trait_sets: insights_sql.FREQUENT_TRAIT_SETS,
    quotes.price_label_refresh: quotes_sql.REFRESHED_LABELS,
    quotes.point_in_time_labels: quotes_sql.POINT_IN_TIME_LABELS,
    quotes.price_outliers: quotes_sql.PRICE_OUTLIERS,
}

parametrize_reports = pytest.mark.parametrize(
    "report", SQL_BY_REPORT, ids=lambda report: report.__name__
)


@parametrize_reports
def test_report_matches_sql_on_sample_data(spark, sample_dir, report):
    assert_matches_sql(report(spark, sample_dir), sample_dir, SQL_BY_REPORT[report])


@parametrize_reports
@pytest.mark.usefixtures("small_groups_are_heavy")
def test_report_matches_sql_on_edge_cases_with_hot_keys(spark, awkward_dir, report):
    assert_matches_sql(report(spark, awkward_dir), awkward_dir, SQL_BY_REPORT[report])
