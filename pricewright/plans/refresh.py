"""End-to-end refresh: merge new data, retrain, and promote the new model if it performs better."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright import cards
from pricewright.ml.encoder import FEATURES_COLUMN
from pricewright.ml.metrics import score_models
from pricewright.ml.training import predict_held_out, split_name
from pricewright.plans.catalog import merge_catalog
from pricewright.plans.forest import train_forest
from pricewright.plans.quotes import refresh_labels
from pricewright.session import checkpoint, run_concurrently, new_shared_path
from pricewright.sources.folders import add_version, latest_version
from pricewright.sources.tables import read_table


def current_model_path(spark: SparkSession, output: str) -> str | None:
    """Return the path of the current model version under ``output``, or None if there is none."""
    return latest_version(spark, f"{output}/models")


def model_refresh_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge updates and quotes, retrain, and promote the new model if its RMSE is lower.

    ``output`` holds the ``catalog``, the ``labels``, the versioned ``models`` (the latest is the
    current one) and each run's ``metrics``. The first run bootstraps them from the cards table.
    Every step is atomic, so an interrupted run is safe to retry.

    Both models are evaluated on the same held-out cards. The split depends only on the card id, so
    no model version has been trained on them.
    """
    output = output or new_shared_path(spark, "refresh")
    initial_catalog = cards.read_cards(spark, data_dir)
    catalog = merge_catalog(
        f"{output}/catalog",
        read_table(spark, data_dir, "card_updates"),
        initial_catalog,
    )
    quotes = read_table(spark, data_dir, "price_quotes")
    labels = refresh_labels(f"{output}/labels", catalog, quotes).select(
        "id", "price", "quote_id"
    )
    creatures = (
        cards.creatures(catalog).select("id", *cards.MODELLING_FIELDS).drop("price")
    )
    examples = checkpoint(
        creatures.join(labels.filter(F.col("price").isNotNull()), "id")
    )

    def load_or_bootstrap_model() -> PipelineModel:
        if current_model_path(spark, output) is None:
            add_version(
                spark, f"{output}/models", _train(cards.eligible(initial_catalog)).save
            )
        return PipelineModel.load(current_model_path(spark, output))

    model_factories = {
        "old_prediction": load_or_bootstrap_model,
        "new_prediction": lambda: _train(examples),
    }
    models = dict(
        zip(
            model_factories,
            run_concurrently(
                spark, lambda factory: factory(), model_factories.values()
            ),
        )
    )
    split_df = examples.withColumn("held_out", split_name("id", cards.SEED) == "test")
    # Score only the test rows: a model encodes every input row, even if its prediction is unused.
    test_df = split_df.filter(F.col("held_out"))
    train_df = split_df.filter(~F.col("held_out"))
    for prediction_col, model in models.items():
        test_df = predict_held_out(test_df, model, prediction_col).drop(FEATURES_COLUMN)
    scored_df = test_df.unionByName(train_df, allowMissingColumns=True)
    scored_df = checkpoint(
        scored_df.select("id", "price", "quote_id", "held_out", *models)
    )

    metrics = score_models(scored_df, "price", list(models))
    saved_metrics = spark.read.parquet(
        add_version(spark, f"{output}/metrics", metrics.write.parquet)
    )
    rmse_by_model = {row.model: row.rmse or 0.0 for row in saved_metrics.collect()}
    promoted = rmse_by_model["new_prediction"] < rmse_by_model["old_prediction"]
    if promoted:
        add_version(spark, f"{output}/models", models["new_prediction"].save)
    return scored_df.withColumn("promoted", F.lit(promoted))


def _train(examples: DataFrame) -> PipelineModel:
    holdout, forest = train_forest(examples)
    return holdout.with_encoder(forest)
