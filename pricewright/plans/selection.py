"""Row filters and column projections on the catalog."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright import cards
from pricewright.ml.families import fit_families, with_feature_columns
from pricewright.operators import projection
from pricewright.operators.validation import filter_funnel


def filter_eligible(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the priced, physical, single-faced creatures used for modelling."""
    eligible_df = cards.modelling_rows(cards.read_cards(spark, data_dir))
    return eligible_df.select(
        "id",
        "name",
        "type_line",
        "power",
        "toughness",
        "edhrec_rank",
        "rarity",
        "price",
    )


def eligibility_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cards removed by each condition of the eligibility filter."""
    conditions = {
        "priced": cards.price_text().isNotNull(),
        **cards.creature_conditions(),
        "numeric_price": cards.price_text().isNull() | cards.price().isNotNull(),
    }
    return filter_funnel(cards.read_cards(spark, data_dir), conditions)


def filter_contains_ci(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exploration fields of all creatures, matching the type case-insensitively."""
    return _exploration_view(
        cards.filter_all_creatures(cards.read_cards(spark, data_dir))
    )


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the exploration fields from the full catalog."""
    return _exploration_view(cards.read_cards(spark, data_dir))


def _exploration_view(catalog: DataFrame) -> DataFrame:
    """Flatten the exploration fields: arrays joined by '|', and EUR and USD prices as strings."""

    def join_array(col_name: str) -> Column:
        return F.array_join(col_name, "|")

    return (
        projection.select_columns(catalog, ["id", *cards.EXPLORATION_FIELDS])
        .withColumns(
            {
                name: join_array(name)
                for name in ("color_identity", "keywords", "produced_mana")
            }
        )
        .select("*", "prices.eur", "prices.usd")
        .drop("prices")
    )


def project_by_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the color flag columns by prefix, excluding raw array columns with the same prefix."""
    catalog = cards.read_cards(spark, data_dir)
    encoded_df = with_feature_columns(
        catalog, fit_families(catalog, [cards.COLOR, cards.IDENTITY])
    )
    return projection.select_by_prefix(
        encoded_df,
        ["color_", "identity_"],
        exclude=["color_identity", "color_indicator"],
        keep=["id"],
    )


def extract_nested_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each card's nested EUR price as a number, or null if it is missing or invalid."""
    catalog = cards.read_cards(spark, data_dir)
    return projection.with_nested_number(catalog, "price", "prices", "eur").select(
        "id", "price"
    )


def flatten_struct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the ``prices`` struct into one column per field, dropping cards with no prices."""
    catalog = cards.read_cards(spark, data_dir)
    return projection.flatten(catalog, "prices", keep=["id"], drop_empty=True)


def drop_all_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the cards whose numeric model inputs are all missing."""
    input_cols = ["cmc", "power", "toughness", "edhrec_rank"]
    non_empty_df = projection.drop_empty_rows(
        cards.read_cards(spark, data_dir), input_cols
    )
    return non_empty_df.select("id", "name", "type_line")


def dropna_cast_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the USD prices as numbers, dropping missing and invalid values."""
    return projection.nested_numbers(
        cards.read_cards(spark, data_dir), "prices", "usd", keep=["id"]
    )
