"""Lasso feature selection over a term vocabulary of any size."""

from collections.abc import Mapping

from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.functions.columns import tagged_terms
from pricewright.ml.encoder import FEATURES_COLUMN
from pricewright.session import checkpoint, create_local_dataframe

NO_LIMIT = 2**31 - 1


def fit_term_lasso(
    df: DataFrame, terms_by_kind: Mapping[str, Column], label: Column, penalty: float
) -> DataFrame:
    """Fit a lasso on unscaled 0/1 term flags and return ``kind, term, rows, weight, intercept``.

    Minimises half the mean squared error plus ``penalty`` times the sum of absolute weights.

    A flag can have a non-zero weight only if its rows' residuals sum to ``penalty`` times the total
    row count. By Cauchy-Schwarz, that requires a relative document frequency of at least
    penalty^2 / label variance. Rarer flags are excluded from the fit and assigned a weight of 0.
    This does not affect the result and keeps the model size bounded as the data grows.
    """
    train_df = checkpoint(
        df.select(tagged_terms(terms_by_kind).alias("flags"), label.alias("label"))
    )
    counts_df = (
        train_df.select(F.explode("flags").alias("flag")).groupBy("flag").count()
    )
    intercept, variance = train_df.agg(F.avg("label"), F.var_pop("label")).first()
    weights = []
    if variance and penalty**2 < variance:
        vectorizer = CountVectorizer(
            inputCol="flags",
            outputCol=FEATURES_COLUMN,
            minDF=penalty**2 / variance,
            vocabSize=NO_LIMIT,
        ).fit(train_df)
        if vocabulary := vectorizer.vocabulary:
            lasso = LinearRegression(
                regParam=penalty,
                elasticNetParam=1.0,
                standardization=False,
                maxIter=500,
                tol=1e-8,
            ).fit(vectorizer.transform(train_df))
            weights = [
                (flag, weight)
                for flag, weight in zip(vocabulary, lasso.coefficients.toArray())
                if weight
            ]
            intercept = lasso.intercept
    kind_and_term = F.split("flag", ":", 2)
    weights_df = create_local_dataframe(
        df.sparkSession, weights, "flag string, weight double"
    )
    return counts_df.join(weights_df, "flag", "left").select(
        kind_and_term[0].alias("kind"),
        kind_and_term[1].alias("term"),
        F.col("count").alias("rows"),
        F.coalesce("weight", F.lit(0.0)).alias("weight"),
        F.lit(intercept).cast("double").alias("intercept"),
    )
