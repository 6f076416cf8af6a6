"""The baseline that any price model must beat: the mean price per rarity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright import cards
from pricewright.ml import metrics
from pricewright.ml.regressors import with_group_mean


def with_baseline(df: DataFrame) -> DataFrame:
    """Add a ``prediction`` column with the mean price of all input cards of the same rarity."""
    return with_group_mean(df, "rarity", "price")


def _read_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_baseline(cards.read_eligible_cards(spark, data_dir))


def eval_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline's root mean squared error for each rarity."""
    by_rarity = _read_scored(spark, data_dir).groupBy("rarity")
    return by_rarity.agg(
        F.count("*").alias("cards"), metrics.rmse("price").alias("rmse")
    )


def eval_r2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute R-squared, the proportion of price variance explained by rarity alone."""
    scored = _read_scored(spark, data_dir)
    return scored.agg(F.count("*").alias("cards"), metrics.r2("price").alias("r2"))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline's RMSE and R-squared, overall and for each set."""
    scored = _read_scored(spark, data_dir).fillna(cards.NONE_LABEL, ["set_code"])
    metrics_df = scored.rollup("set_code").agg(
        F.count("*").alias("cards"),
        metrics.rmse("price").alias("rmse"),
        metrics.r2("price").alias("r2"),
    )
    scope = F.when(F.col("set_code").isNull(), "all").otherwise("set")
    return metrics_df.select(scope.alias("scope"), "*").fillna(
        cards.ALL_LABEL, ["set_code"]
    )


def rounded_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's baseline prediction and residual, rounded to the cent."""
    rounded = metrics.with_rounded_residuals(_read_scored(spark, data_dir), "price")
    return rounded.select("id", "name", "price", "prediction", "difference")


def rmse_bootstrap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 95% interval for the baseline's RMSE, which a few expensive cards dominate."""
    residual = F.col("price") - F.col("prediction")
    interval = metrics.bootstrap_rmse_interval(
        _read_scored(spark, data_dir), residual, cards.SEED
    )
    return interval.withColumnRenamed("rows", "cards")
