"""Random forest diagnostics: error analysis, feature importance, explanations and backtesting."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright import cards
from pricewright.functions.columns import coalesce_to_empty_array, unpivot_columns
from pricewright.functions.numbers import iso_date
from pricewright.ml import importance, metrics
from pricewright.ml.explanation import explain_forest
from pricewright.ml.training import predict_held_out
from pricewright.plans.forest import train_forest, train_on_all
from pricewright.session import run_concurrently, create_local_dataframe, spread

BACKTEST_YEARS = 3
BACKTEST_SCHEMA = (
    "id bigint, release_year int, price double, train_cards bigint, prediction double"
)


def _bucketize(value: Column, mid_cutoff: float, high_cutoff: float) -> Column:
    return (
        F.when(value >= high_cutoff, "high")
        .when(value >= mid_cutoff, "mid")
        .otherwise("low")
    )


def forest_error_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the test error by price, rules text length and keyword count."""
    buckets = {
        "price": _bucketize(F.col("price"), 1, 5),
        "text": _bucketize(F.length("oracle_text"), 1, 101),
        "keywords": _bucketize(
            F.size(F.array_compact(coalesce_to_empty_array(F.col("keywords")))), 1, 2
        ),
    }
    bucketed = cards.read_eligible_cards(spark, data_dir).withColumn(
        "bands", F.struct(*[bucket.alias(name) for name, bucket in buckets.items()])
    )
    data, forest = train_forest(bucketed, "bands")
    bucket_columns = {name: F.col("bands")[name] for name in buckets}
    unpivoted = unpivot_columns(bucket_columns).alias("dimension", "band")
    scored = predict_held_out(data.rows, forest).select(
        "price", "prediction", unpivoted
    )
    return scored.groupBy("dimension", "band").agg(
        F.count("*").alias("cards"),
        F.avg("price").alias("mean_price"),
        F.count("prediction").alias("test_cards"),
        metrics.rmse("price").alias("rmse"),
        metrics.bias("price").alias("bias"),
    )


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature family's permutation importance for the forest on the test set."""
    data, forest = train_forest(cards.read_eligible_cards(spark, data_dir))
    return importance.permutation_importance(
        forest, data.test, data.encoder.slots, "id", "price", cards.SEED
    )


def prediction_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each creature's predicted price into per-feature contributions in euros.

    A card's contributions sum to its prediction minus the baseline, the forest's mean price.
    """
    catalog = cards.read_cards(spark, data_dir)
    data, forest = train_forest(cards.eligible(catalog))
    creatures = data.encoder.transform(spread(cards.creatures(catalog)))
    return explain_forest(forest, creatures, data.encoder.slots, "id")


def release_year_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the latest release years, scoring each with a model trained only on prior years."""
    year = F.col("release_year")
    df = (
        cards.read_eligible_cards(spark, data_dir)
        .withColumn("release_year", F.year(iso_date(F.col("released_at"))))
        .filter(year.isNotNull())
    )
    # Safe to collect: years have four digits, so the row count is bounded.
    cards_per_year = dict(df.groupBy(year).count().collect())

    def backtest(test_year: int) -> DataFrame:
        model = train_on_all(df.filter(year < test_year))
        train_count = sum(
            count for yr, count in cards_per_year.items() if yr < test_year
        )
        scored = model.transform(df.filter(year == test_year))
        return scored.select("id", year, "price", F.lit(train_count), "prediction")

    results = run_concurrently(
        spark, backtest, sorted(cards_per_year)[1:][-BACKTEST_YEARS:]
    )
    return reduce(
        DataFrame.union, results, create_local_dataframe(spark, [], BACKTEST_SCHEMA)
    )
