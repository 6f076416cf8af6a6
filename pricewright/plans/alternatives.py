"""Alternatives to the random forest price model, and a comparison on a shared test set."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright import cards
from pricewright.ml import regressors
from pricewright.ml.encoder import build_layout_table
from pricewright.ml.lasso import fit_term_lasso
from pricewright.ml.metrics import score_models
from pricewright.ml.training import predict_held_out
from pricewright.plans.encoding import assemble
from pricewright.plans.forest import hold_out_cards
from pricewright.session import checkpoint, run_concurrently, new_shared_path
from pricewright.sources.reports import write_report

LASSO_PENALTY = 0.001


def linear_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ridge regression on price and return each feature's coefficient in euros."""
    encoder, encoded = assemble(cards.read_eligible_cards(spark, data_dir))
    ridge = regressors.fit_ridge(checkpoint(encoded.drop("id", "name")), "price")
    weights = build_layout_table(
        spark, encoder.slots, weight=ridge.coefficients.toArray()
    )
    return weights.withColumn("intercept", F.lit(ridge.intercept))


def boosted_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict prices with gradient-boosted trees instead of the random forest."""
    data = hold_out_cards(cards.read_eligible_cards(spark, data_dir))
    model = regressors.boosted_trees("price").fit(data.train)
    return model.transform(data.rows).select("id", "price", "held_out", "prediction")


def log_price_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the random forest on log prices so a few expensive cards do not dominate the fit."""
    df = cards.read_eligible_cards(spark, data_dir).withColumn(
        "log_price", F.log("price")
    )
    # log(0) is undefined. Drop zero prices after encoding so the features match the other models.
    data = hold_out_cards(df, "log_price")
    data = replace(data, rows=data.rows.filter(F.col("price") > 0))
    scored = regressors.forest("log_price").fit(data.train).transform(data.rows)
    return scored.select(
        "id", "price", "held_out", F.exp("prediction").alias("prediction")
    )


def lasso_keyword_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select keywords with a lasso on log price, controlling for rarity, instead of by frequency."""
    df = cards.read_eligible_cards(spark, data_dir).filter(F.col("price") > 0)
    term_columns = {"rarity": F.array("rarity"), "keyword": F.col("keywords")}
    weights = fit_term_lasso(df, term_columns, F.log("price"), LASSO_PENALTY)
    return weights.withColumnRenamed("rows", "cards")


def model_comparison(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare four price models on the same test set.

    Writes RMSE and R-squared to ``<output>/metrics`` and the best model to ``<output>/model``.
    """
    output = output or new_shared_path(spark, "comparison")
    data = hold_out_cards(cards.read_eligible_cards(spark, data_dir), "rarity")
    trainers = {
        "by_rarity": lambda train: regressors.fit_group_means(train, "rarity", "price"),
        "by_linear": lambda train: regressors.fit_ridge(train, "price"),
        "by_forest": regressors.forest("price").fit,
        "by_boosting": regressors.boosted_trees("price").fit,
    }
    models = dict(
        zip(
            trainers,
            run_concurrently(spark, lambda fit: fit(data.train), trainers.values()),
        )
    )
    scored = data.rows
    for name, model in models.items():
        scored = predict_held_out(scored, model, name)
    scored = checkpoint(scored.select("id", "price", "held_out", *models))

    metrics_df = write_report(
        f"{output}/metrics", score_models(scored, "price", list(models))
    )
    rmse_by_model = {row.model: row.rmse or 0.0 for row in metrics_df.collect()}
    best_name = min(models, key=rmse_by_model.get)
    data.with_encoder(models[best_name]).save(f"{output}/model")
    return scored.withColumn("best_model", F.lit(best_name))
