"""Analyses of price by card attribute, and of card similarity."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright import cards
from pricewright.functions.columns import tagged_terms
from pricewright.ml.encoder import FeatureEncoder
from pricewright.ml.importance import label_correlations
from pricewright.ml.training import prepare_training_data
from pricewright.ml.unsupervised import cluster, find_frequent_itemsets
from pricewright.operators.joins import lookup_join
from pricewright.operators.quantiles import describe_histogram
from pricewright.operators.similarity import find_nearest_neighbours
from pricewright.plans.encoding import assemble
from pricewright.sources.tables import read_table

CLUSTERS = 12
COMPARABLES = 5
# Prices within this factor of each other can be added and subtracted without losing the smaller one
# to floating-point rounding.
MAGNITUDE_BAND = 256.0


def feature_price_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model feature's correlation with price."""
    encoder, encoded_df = assemble(cards.read_eligible_cards(spark, data_dir))
    return label_correlations(encoded_df, encoder.slots, "price")


def keyword_price_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean price of cards with and without each keyword, per rarity.

    Cards without a keyword are never materialized: their totals are the rarity's totals minus the
    keyword's. The subtraction is done per magnitude band, so that one very large price cannot cause
    small ones to be lost to floating-point rounding.
    """
    band = F.coalesce(
        F.floor(F.log(MAGNITUDE_BAND, F.abs("price"))), F.lit(-1_000)
    ).alias("band")
    eligible_df = cards.read_eligible_cards(spark, data_dir).select(
        "rarity", "price", "keywords", band
    )

    def aggregate_by_band(df: DataFrame, output_col: str, *keys: str) -> DataFrame:
        totals = F.struct(F.count("*").alias("cards"), F.sum("price").alias("sum"))
        bands = df.groupBy(*keys, "band").agg(totals.alias("totals")).groupBy(*keys)
        return bands.agg(
            F.map_from_entries(F.collect_list(F.struct("band", "totals"))).alias(
                output_col
            )
        )

    def subtract_totals(_: Column, total: Column, subtotal: Column) -> Column:
        difference = F.struct(
            *[(total[name] - subtotal[name]).alias(name) for name in ("cards", "sum")]
        )
        return F.when(subtotal.isNull(), total).when(
            subtotal["cards"] < total["cards"], difference
        )

    def compute_count_and_mean(bands: Column, suffix: str) -> list[Column]:
        totals = F.array_compact(F.map_values(bands))
        count = F.aggregate(
            totals, F.lit(0).cast("long"), lambda acc, band: acc + band["cards"]
        )
        total = F.aggregate(totals, F.lit(0.0), lambda acc, band: acc + band["sum"])
        return [
            count.alias(f"cards_{suffix}"),
            F.try_divide(total, count).alias(f"mean_{suffix}"),
        ]

    exploded_df = eligible_df.withColumn(
        "keyword", F.explode(F.array_distinct(F.array_compact("keywords")))
    )
    keyword_totals = aggregate_by_band(exploded_df, "holders", "rarity", "keyword")
    return lookup_join(
        keyword_totals, aggregate_by_band(eligible_df, "all", "rarity"), "rarity"
    ).select(
        "rarity",
        "keyword",
        *compute_count_and_mean(F.col("holders"), "with"),
        *compute_count_and_mean(
            F.map_zip_with("all", "holders", subtract_totals), "without"
        ),
    )


def price_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the skewed prices by rarity and set type, with subtotals and exact quantiles."""
    set_types = read_table(spark, data_dir, "card_sets").select("set_code", "set_type")
    eligible_df = lookup_join(
        cards.read_eligible_cards(spark, data_dir), set_types, "set_code", "left"
    )
    group_cols = ["rarity", "set_type"]
    histogram = (
        eligible_df.fillna(cards.NONE_LABEL, ["set_type"])
        .groupBy(*group_cols, "price")
        .count()
    )
    scopes = {
        "both": group_cols,
        "rarity": ["rarity"],
        "set_type": ["set_type"],
        "all": [],
    }
    grouping_sets = [[*keys, "price"] for keys in scopes.values()]
    subtotals = histogram.groupingSets(grouping_sets, "price", *group_cols).agg(
        F.lit(list(scopes))[F.grouping_id()].alias("scope"),
        F.sum("count").alias("count"),
    )
    summary_df = describe_histogram(
        subtotals, ["scope", *group_cols], "price", [50, 90, 99]
    )
    return summary_df.fillna(cards.ALL_LABEL, group_cols).withColumnsRenamed(
        {"rows": "cards", "mean": "mean_price", "min": "min_price", "max": "max_price"}
    )


def comparable_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each unpriced creature's nearest priced neighbours by trait similarity."""
    catalog = cards.read_cards(spark, data_dir)
    priced_df = cards.eligible(catalog)
    unpriced_df = cards.creatures(catalog).filter(F.col("price").isNull())
    traits = tagged_terms(
        {
            "rarity": F.array("rarity"),
            "color": F.col("colors"),
            **cards.vocabulary_terms(),
        }
    )
    neighbours = find_nearest_neighbours(
        unpriced_df, priced_df, "id", traits, COMPARABLES
    )
    prices = priced_df.select(F.col("id").alias("neighbour"), "price")
    return lookup_join(neighbours, prices, "neighbour").select(
        "id",
        "rank_no",
        F.col("neighbour").alias("comparable_id"),
        "price",
        "similarity",
    )


def card_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster eligible cards by their features, to compare prices among similar cards."""
    eligible_df = cards.read_eligible_cards(spark, data_dir)
    encoder = FeatureEncoder(cards.FEATURES).fit(eligible_df)
    clustered_df = cluster(
        prepare_training_data(eligible_df, encoder, "id", "price"), CLUSTERS
    )
    return clustered_df.select("id", "price", "cluster_no", "squared_distance")


def frequent_trait_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of colors, keywords and type words.

    The minimum support is five cards or 1% of eligible cards, whichever is greater.
    """
    traits = {
        "color": F.col("colors"),
        "keyword": F.col("keywords"),
        "type": F.array_remove(cards.type_line_words(), "Creature"),
    }
    eligible_df = cards.read_eligible_cards(spark, data_dir)
    return find_frequent_itemsets(
        eligible_df, tagged_terms(traits), min_rows=5, min_percent=1
    ).select(
        F.array_join("items", "|").alias("traits"),
        F.size("items").alias("trait_count"),
        F.col("rows").alias("cards"),
    )
