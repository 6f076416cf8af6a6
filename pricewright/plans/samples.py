"""Reproducible previews, samples and splits of the catalog."""

from pyspark.sql import DataFrame, SparkSession

from pricewright import cards
from pricewright.ml.training import split_name
from pricewright.operators import sampling


def head_rows(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Return the first ``n`` cards ordered by id."""
    preview_df = cards.read_cards(spark, data_dir).select(
        "id", "name", "type_line", "rarity", "prices.eur"
    )
    return sampling.head(preview_df, n, ["id"])


def sample_n(
    spark: SparkSession, data_dir: str, n: int = 20, seed: int = cards.SEED
) -> DataFrame:
    """Return a random sample of exactly ``n`` creatures for inspection."""
    creatures = cards.filter_all_creatures(cards.read_cards(spark, data_dir))
    return sampling.sample(creatures.select("id", "name", "type_line"), n, ["id"], seed)


def shuffle_rows(
    spark: SparkSession, data_dir: str, seed: int = cards.SEED
) -> DataFrame:
    """Assign each card a position in a random permutation of the catalog."""
    return sampling.shuffle(
        cards.read_cards(spark, data_dir).select("id", "name"), ["id"], seed
    )


def train_test_split(
    spark: SparkSession, data_dir: str, seed: int = cards.SEED
) -> DataFrame:
    """Return each eligible card's assignment in the 80/20 train/test split used by the models."""
    eligible_df = cards.read_eligible_cards(spark, data_dir)
    return eligible_df.select("id", "price", split_name("id", seed).alias("split_name"))
