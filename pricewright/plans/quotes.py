"""Price labels and summary statistics derived from the quote history.

Quotes can be heavily skewed towards one card, so nothing here collects a card's quotes into a
single task without checking their count first.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright import cards
from pricewright.functions.columns import field, unpivot_columns
from pricewright.functions.numbers import finite_number
from pricewright.operators.fixed_effects import fit_period_effects
from pricewright.operators.joins import as_of_join, lookup_join
from pricewright.operators.projection import field_names
from pricewright.operators.quantiles import with_group_median
from pricewright.operators.sketches import approx_quantiles
from pricewright.session import checkpoint, new_shared_path
from pricewright.sources.keyed_table import KeyedTable
from pricewright.sources.tables import read_table

# A quote is an outlier if it differs from its card's median by more than this factor, provided the
# card has at least MIN_QUOTES_FOR_MEDIAN quotes.
OUTLIER_FACTOR = 4
MIN_QUOTES_FOR_MEDIAN = 5
PRICE_PERCENTILES = (1, 25, 50, 75, 90, 99)


def _read_usable_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return cards.usable_quotes(read_table(spark, data_dir, "price_quotes"))


def refresh_labels(path: str, catalog: DataFrame, quotes: DataFrame) -> DataFrame:
    """Upsert each card's latest valid quote into the table at ``path``, and label ``catalog``.

    Cards without a valid quote fall back to their catalog price. A stored quote is only replaced by
    a newer one, so batches can arrive out of order or be replayed. No catalog data is stored, so
    the catalog may change between runs.
    """
    table = KeyedTable(catalog.sparkSession, path, ["id"], cards.QUOTE_ORDER)
    table.upsert(cards.usable_quotes(quotes).withColumnRenamed("card_id", "id"))
    labels = catalog.select("id", cards.price().alias("old_price")).join(
        table.read(), "id", "left"
    )
    price = F.coalesce("price", "old_price").alias("price")
    return labels.select("id", "old_price", price, "quote_id", "quoted_at")


def price_label_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update each card's price label from its latest valid quote, stored in ``<output>/labels``."""
    path = f"{output or new_shared_path(spark, 'labels')}/labels"
    quotes = read_table(spark, data_dir, "price_quotes")
    return refresh_labels(path, cards.read_cards(spark, data_dir), quotes)


def point_in_time_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each card version with the latest price quoted at or before its ``changed_at``."""
    updates = cards.filter_non_deleted(read_table(spark, data_dir, "card_updates"))
    versions = updates.select("update_id", "card_id", "changed_at").distinct()
    updated_ids = updates.select("card_id").distinct()
    quotes = lookup_join(
        _read_usable_quotes(spark, data_dir), updated_ids, "card_id", "left_semi"
    )
    return as_of_join(versions, quotes, ["card_id"], "changed_at", cards.QUOTE_ORDER)


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier quotes, far enough from their card's median price to distort its label."""
    quotes = checkpoint(_read_usable_quotes(spark, data_dir).distinct())
    price, median = F.col("price"), F.col("median")
    return (
        with_group_median(quotes, ["card_id"], "price")
        .filter(F.col("rows") >= MIN_QUOTES_FOR_MEDIAN)
        .filter((price > OUTLIER_FACTOR * median) | (OUTLIER_FACTOR * price < median))
        .select(
            "quote_id", "card_id", "quoted_at", "price", median.alias("median_price")
        )
    )


def market_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily price index (first day = 100), controlling for which cards were quoted."""
    quotes = _read_usable_quotes(spark, data_dir).filter(F.col("price") > 0).distinct()
    quotes_by_card_day = quotes.groupBy(
        "card_id", F.col("quoted_at").cast("date").alias("quote_day")
    )
    observations = quotes_by_card_day.agg(F.avg(F.log("price")).alias("log_price"))
    return fit_period_effects(observations, "card_id", "quote_day", "log_price").select(
        "quote_day",
        F.col("observations").alias("cards"),
        (100 * F.exp("effect")).alias("price_index"),
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of every price field over the full quote history, in one pass."""
    quotes = read_table(spark, data_dir, "price_quotes")
    price_cols = {
        key: field(quotes, "prices", key) for key in field_names(quotes, "prices")
    }
    raw_prices = quotes.select(
        unpivot_columns(price_cols).alias("price_key", "text")
    ).filter(F.col("text").isNotNull())
    parsed_prices = raw_prices.withColumn("price", finite_number(F.col("text")))
    return approx_quantiles(parsed_prices, ["price_key"], "price", PRICE_PERCENTILES)
