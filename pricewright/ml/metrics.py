"""Regression metrics and bootstrap confidence intervals."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.functions.draws import random_long
from pricewright.functions.numbers import round_decimal

BUCKET_WIDTH = 0.001


def rmse(label: str, prediction: str = "prediction") -> Column:
    """Return an aggregate expression for root mean squared error, ignoring null predictions."""
    return F.sqrt(_mean_squared_error(label, prediction))


def r2(label: str, prediction: str = "prediction") -> Column:
    """Return an aggregate expression for 1 - MSE / label variance; null for a constant label."""
    scored_label = F.when(F.col(prediction).isNotNull(), F.col(label))
    unexplained = F.try_divide(
        _mean_squared_error(label, prediction), F.var_pop(scored_label)
    )
    return F.when(F.min(scored_label) < F.max(scored_label), 1 - unexplained)


def bias(label: str, prediction: str = "prediction") -> Column:
    """Return an aggregate expression for mean signed error; positive means overprediction."""
    return F.avg(F.col(prediction) - F.col(label))


def _mean_squared_error(label: str, prediction: str) -> Column:
    error = F.col(prediction) - F.col(label)
    return F.avg(error * error)


def with_rounded_residuals(
    scored_df: DataFrame, label: str, decimals: int = 2
) -> DataFrame:
    """Round ``prediction`` before computing the residual ``difference`` so they sum to the label."""
    rounded_df = scored_df.withColumn(
        "prediction", round_decimal(F.col("prediction"), decimals)
    )
    return rounded_df.withColumn(
        "difference", round_decimal(F.col(label) - F.col("prediction"), decimals)
    )


def score_models(
    scored_df: DataFrame, label: str, prediction_cols: Sequence[str]
) -> DataFrame:
    """Evaluate several prediction columns in one pass and return ``model, rows, rmse, r2``."""
    scores = [
        F.struct(
            F.lit(name).alias("model"),
            F.count(name).alias("rows"),
            rmse(label, name).alias("rmse"),
            r2(label, name).alias("r2"),
        )
        for name in prediction_cols
    ]
    return scored_df.agg(F.array(*scores).alias("scores")).select(F.inline("scores"))


def bootstrap_rmse_interval(
    df: DataFrame,
    error: Column,
    seed: int,
    confidence: float = 0.95,
    num_resamples: int = 2_000,
) -> DataFrame:
    """Bootstrap a confidence interval for the RMSE of precomputed errors.

    Returns one row of ``rows, rmse, lower_rmse, upper_rmse``.

    Uses the Poisson bootstrap: each row's count in a resample is drawn independently with mean 1,
    so all resamples are computed in one pass. Squared errors within 0.1% of each other are bucketed
    at their mean and sampled together, so the sampling cost does not grow with the row count.
    """

    def resample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = np.zeros(num_resamples + 1, np.int64)
        totals = np.zeros(num_resamples + 1)
        for batch in batches:
            for bucket_mse, num_rows, bucket_seed in zip(*batch.to_pydict().values()):
                counts = np.random.default_rng(bucket_seed).poisson(
                    num_rows, num_resamples + 1
                )
                counts[0] = num_rows
                sizes += counts
                totals += bucket_mse * counts
        yield pa.record_batch(
            {"resample": np.arange(num_resamples + 1), "size": sizes, "total": totals}
        )

    squared_error = error * error
    buckets = df.filter(error.isNotNull()).groupBy(
        F.floor(F.log(squared_error) / BUCKET_WIDTH).alias("pool")
    )
    seed_expr = F.shiftrightunsigned(random_long(["pool"], seed, "bootstrap"), 1)
    rmse_df = (
        buckets.agg(F.avg(squared_error).alias("squared"), F.count("*").alias("rows"))
        .select("squared", "rows", seed_expr.alias("draw"))
        .mapInArrow(resample, "resample bigint, size bigint, total double")
        .groupBy("resample")
        .agg(
            F.sum("size").alias("size"),
            F.sqrt(F.try_divide(F.sum("total"), F.sum("size"))).alias("rmse"),
        )
    )
    # Resample 0 is the original data.
    is_original = F.col("resample") == 0
    tail_probability = (1 - confidence) / 2
    resampled_rmse = F.when(~is_original, F.col("rmse"))
    return rmse_df.agg(
        F.coalesce(F.max(F.when(is_original, F.col("size"))), F.lit(0)).alias("rows"),
        F.max(F.when(is_original, F.col("rmse"))).alias("rmse"),
        F.percentile(resampled_rmse, tail_probability).alias("lower_rmse"),
        F.percentile(resampled_rmse, 1 - tail_probability).alias("upper_rmse"),
    )
