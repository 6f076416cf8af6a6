"""Catalog profiling: column statistics and price completeness."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright import cards
from pricewright.functions.text import words
from pricewright.operators import profiling
from pricewright.operators.sketches import approx_distinct_terms
from pricewright.sources.tables import read_table


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalog column's position, data type and counts of present and missing values."""
    return profiling.profile_columns(cards.read_cards(spark, data_dir))


def column_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the numeric features and the label over eligible cards, ignoring missing values."""
    eligible_df = cards.read_eligible_cards(spark, data_dir)
    features = [cards.CMC, cards.POWER, cards.TOUGHNESS, cards.POPULARITY]
    numeric_df = eligible_df.select(
        *[feature.parsed(eligible_df).alias(feature.name) for feature in features],
        "price"
    )
    return profiling.column_means(numeric_df, numeric_df.columns)


def price_completeness(records: DataFrame, *group_cols: str) -> DataFrame:
    """Run ``profiling.completeness`` on every price field, with the field name in ``price_key``."""
    profile = profiling.completeness(
        records, profiling.field_missing_conditions(records, "prices"), group_cols
    )
    return profile.withColumnRenamed("field_name", "price_key")


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each price field."""
    return price_completeness(cards.read_cards(spark, data_dir)).select(
        "price_key", "missing"
    )


def all_null_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cards whose price fields are all missing."""
    return price_completeness(cards.read_cards(spark, data_dir)).agg(
        F.max("rows").alias("cards"), F.max("empty_rows").alias("empty_cards")
    )


def valid_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each price field's non-null percentage among cards with at least one price."""
    return price_completeness(cards.read_cards(spark, data_dir)).select(
        "price_key", "valid_pct"
    )


def valid_percent_by_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile price completeness per set, to find the sets with missing prices."""
    catalog = cards.read_cards(spark, data_dir).fillna(cards.NONE_LABEL, ["set_code"])
    set_names = read_table(spark, data_dir, "card_sets").select("set_code", "set_name")
    return (
        price_completeness(catalog, "set_code")
        .join(set_names, "set_code", "left")
        .select(
            "set_code",
            "price_key",
            "set_name",
            F.col("rows").alias("cards"),
            "missing",
            F.col("empty_rows").alias("empty_cards"),
            "valid_pct",
        )
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of names, type lines, keywords and rules text tokens per rarity."""
    terms_by_kind = {
        "name": F.array("name"),
        "type_line": F.array("type_line"),
        "keyword": F.col("keywords"),
        "rules_token": words(F.col("oracle_text")),
    }
    is_total = F.col("is_total")
    return approx_distinct_terms(
        cards.read_cards(spark, data_dir), "rarity", terms_by_kind
    ).select(
        F.when(is_total, "all").otherwise("rarity").alias("scope"),
        F.when(is_total, cards.ALL_LABEL).otherwise(F.col("rarity")).alias("rarity"),
        "kind",
        "occurrences",
        "distinct_estimate",
    )
