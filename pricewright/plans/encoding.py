"""Feature encoding steps for eligible cards, each exposed as a DataFrame for inspection."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright import cards
from pricewright.functions.columns import array_literal
from pricewright.ml.encoder import (
    FEATURES_COLUMN,
    FeatureEncoder,
    FeatureModel,
    layout,
    build_layout_table,
    explode_nonzero_slots,
)
from pricewright.ml.families import (
    FeatureFamily,
    Flags,
    ListFlags,
    fit_families,
    with_feature_columns,
)
from pricewright.session import new_shared_path
from pricewright.sources.tables import read_table


def _feature_columns(
    spark: SparkSession, data_dir: str, *families: FeatureFamily
) -> DataFrame:
    """Fit feature families on the eligible cards and return ``id`` plus one column per slot."""
    df = cards.read_eligible_cards(spark, data_dir)
    return with_feature_columns(df, fit_families(df, families), keep=["id"])


def clean_integer_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every card's power and toughness as integers; values with non-digits become null."""
    catalog = cards.read_cards(spark, data_dir)
    stats = [cards.POWER, cards.TOUGHNESS]
    return catalog.select(
        "id", *[stat.parsed(catalog).alias(stat.name) for stat in stats]
    )


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the eligible cards' missing mana costs with the mean."""
    return _feature_columns(spark, data_dir, cards.CMC)


def impute_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the eligible cards' missing popularity ranks with zero."""
    return _feature_columns(spark, data_dir, cards.POPULARITY)


def impute_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing costs with the mean and missing ranks with zero, and flag imputed costs."""
    df = cards.read_eligible_cards(spark, data_dir)
    cost, rank = fit_families(df, [cards.CMC, cards.POPULARITY])
    return df.select(
        "id",
        cost.filled(df).alias("cmc"),
        cost.parsed(df).isNull().alias("cmc_filled"),
        rank.filled(df).alias("edhrec_rank"),
    )


def impute_integer_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse power and toughness as integers, imputing the truncated mean if invalid or missing."""
    df = cards.read_eligible_cards(spark, data_dir)
    stats = fit_families(df, [cards.POWER, cards.TOUGHNESS])
    return df.select(
        "id",
        *[stat.parsed(df).alias(f"{stat.name}_parsed") for stat in stats],
        *[stat.filled(df).alias(stat.name) for stat in stats],
    )


def fixed_vocab_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multi-hot encode colors and color identity, and flag colorless cards."""
    return _feature_columns(
        spark, data_dir, cards.COLOR, cards.IDENTITY, cards.COLORLESS
    )


def none_of_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the eligible cards that have none of the five colors, regardless of color identity."""
    return _feature_columns(spark, data_dir, cards.COLORLESS)


def struct_value_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each play format as a flag that is true when its status is exactly 'legal'."""
    return _feature_columns(spark, data_dir, cards.LEGALITY)


def top_k_array_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a vocabulary of the most frequent keywords and list each card's matches."""
    return _active_flags(
        cards.read_eligible_cards(spark, data_dir), cards.KEYWORD, "keyword"
    )


def top_k_token_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a vocabulary of the most frequent type line tokens and list each card's matches."""
    return _active_flags(
        cards.read_eligible_cards(spark, data_dir), cards.TYPE, "token"
    )


def _active_flags(df: DataFrame, family: ListFlags, term_column: str) -> DataFrame:
    """Multi-hot encode ``family`` and return one row per card and matching vocabulary term."""
    encoder = FeatureEncoder([family]).fit(df)
    terms = array_literal(slot.term for slot in encoder.slots)
    slot = F.col("slot")
    nonzero_slots = explode_nonzero_slots(encoder.transform(df), "id")
    return nonzero_slots.select(
        "id", (slot + 1).alias("rank_no"), terms[slot].alias(term_column)
    )


def string_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the eligible cards' rarities by descending frequency, starting at 0."""
    df = cards.read_eligible_cards(spark, data_dir)
    (rarity,) = fit_families(df, [cards.RARITY])
    return df.select("id", "rarity", rarity.index().alias("rarity_index"))


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the rarity of cards and updates, with an extra slot for unseen values."""
    df = cards.read_eligible_cards(spark, data_dir)
    card_rows = df.select(
        F.lit("card").alias("origin"), F.col("id").alias("row_id"), "rarity"
    )
    updates = read_table(spark, data_dir, "card_updates")
    update_rows = updates.select(F.lit("update"), "update_id", "rarity").distinct()
    encoder = FeatureEncoder([cards.RARITY]).fit(card_rows)
    bits = vector_to_array(FEATURES_COLUMN).cast("array<int>").cast("array<string>")
    return encoder.transform(card_rows.union(update_rows)).select(
        *card_rows.columns,
        encoder.families[0].index().alias("rarity_index"),
        F.array_join(bits, "").alias("one_hot"),
    )


def feature_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the feature family and term for each slot of the feature vector."""
    flags = [family for family in cards.FEATURES if isinstance(family, Flags)]
    fitted = {
        family.name: family
        for family in fit_families(cards.read_eligible_cards(spark, data_dir), flags)
    }
    return build_layout_table(
        spark, layout([fitted.get(family.name, family) for family in cards.FEATURES])
    )


def assemble(df: DataFrame) -> tuple[FeatureModel, DataFrame]:
    """Fit all features on eligible cards; return the encoder and ``id, name, features, price``."""
    encoder = FeatureEncoder(cards.FEATURES).fit(df)
    return encoder, encoder.transform(df).select("id", "name", FEATURES_COLUMN, "price")


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full feature vector of every eligible card, and list its non-zero slots."""
    _, encoded = assemble(cards.read_eligible_cards(spark, data_dir))
    return explode_nonzero_slots(encoded, "id")


def encode_new_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit an encoder on the catalog, save and reload it, then encode the updated creatures."""
    encoder_path = f"{output or new_shared_path(spark, 'features')}/encoder"
    FeatureEncoder(cards.FEATURES).fit(cards.read_eligible_cards(spark, data_dir)).save(
        encoder_path
    )
    encoder = FeatureModel.load(encoder_path)
    input_columns = dict.fromkeys(family.column for family in encoder.families)
    updates = cards.creatures(
        cards.filter_non_deleted(read_table(spark, data_dir, "card_updates"))
    )
    return explode_nonzero_slots(
        encoder.transform(updates.select("update_id", *input_columns).distinct()),
        "update_id",
    )
