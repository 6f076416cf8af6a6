"""Training, tuning and inference for the random forest price model."""

from functools import reduce
from itertools import product
from statistics import fmean

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright import cards
from pricewright.ml import metrics, regressors
from pricewright.ml.encoder import FeatureEncoder, build_layout_table
from pricewright.ml.intervals import fit_intervals
from pricewright.ml.training import (
    Holdout,
    prepare_training_data,
    create_holdout,
    split_name,
)
from pricewright.ml.tuning import cross_validate
from pricewright.operators.ordering import with_row_number
from pricewright.operators.sampling import assign_random_split, sample
from pricewright.session import (
    checkpoint,
    run_concurrently,
    new_shared_path,
    create_local_dataframe,
)
from pricewright.sources.reports import write_report

REPORT_ROWS = 20
TUNING_TREES = (20, 100)
TUNING_DEPTHS = (5, 10)
PRICING_FOLDS = (1, 2, 3, 4, 5)


def hold_out_cards(rows: DataFrame, *keep: str) -> Holdout:
    """Encode eligible cards and hold out the 20% test set shared by all price models."""
    return create_holdout(rows, cards.FEATURES, "id", ["price", *keep], cards.SEED)


def train_forest(rows: DataFrame, *keep: str) -> tuple[Holdout, PipelineModel]:
    """Train the random forest on eligible cards, excluding the 20% test set."""
    holdout = hold_out_cards(rows, *keep)
    return holdout, regressors.forest("price").fit(holdout.train)


def train_on_all(rows: DataFrame) -> PipelineModel:
    """Fit the encoder and the random forest on all eligible cards, with no holdout."""
    encoder = FeatureEncoder(cards.FEATURES).fit(rows)
    forest = regressors.forest("price").fit(
        prepare_training_data(rows, encoder, "id", "price")
    )
    return PipelineModel([encoder, *forest.stages])


def forest_fit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train the forest and return its feature importances.

    The forest is saved with its encoder to ``<output>/model``.
    """
    holdout, forest = train_forest(cards.read_eligible_cards(spark, data_dir))
    holdout.with_encoder(forest).save(
        f"{output or new_shared_path(spark, 'forest')}/model"
    )
    regressor, _ = forest.stages
    return build_layout_table(
        spark, holdout.encoder.slots, importance=regressor.featureImportances.toArray()
    )


def predict_creature_prices(catalog: DataFrame, model_path: str) -> DataFrame:
    """Add a saved model's ``prediction`` to every creature, priced or not. Supports streaming."""
    return PipelineModel.load(model_path).transform(cards.creatures(catalog))


def forest_predict(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save the forest, then score all creatures and write ``<output>/predictions``."""
    output = output or new_shared_path(spark, "forest")
    catalog = cards.read_cards(spark, data_dir)
    holdout, forest = train_forest(cards.eligible(catalog))
    holdout.with_encoder(forest).save(f"{output}/model")
    split_col = F.when(F.col("price").isNull(), "unpriced").otherwise(
        split_name("id", cards.SEED)
    )
    predictions = predict_creature_prices(catalog, f"{output}/model").select(
        "id", "price", split_col.alias("split_name"), "prediction"
    )
    return write_report(f"{output}/predictions", predictions)


def sample_predictions(scored_df: DataFrame, key: str) -> DataFrame:
    """Sample ``REPORT_ROWS`` scored rows, with prediction and difference rounded to the cent."""
    return metrics.with_rounded_residuals(
        sample(scored_df, REPORT_ROWS, [key], cards.SEED), "price"
    )


def prediction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 20 random held-out cards with their actual and predicted prices."""
    holdout, forest = train_forest(cards.read_eligible_cards(spark, data_dir), "name")
    sample_df = sample_predictions(forest.transform(holdout.test), "id")
    return sample_df.select(
        "draw_no", "id", "name", "price", "prediction", "difference"
    )


def mispriced_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank eligible cards from underpriced to overpriced using out-of-fold predictions.

    Each of five random folds is scored by a forest trained on the other four. If all cards fall
    into one fold, there is no training data, so prediction, difference and rank are null.
    """
    eligible_df = cards.read_eligible_cards(spark, data_dir).withColumn(
        "fold_no",
        assign_random_split(
            dict.fromkeys(PRICING_FOLDS, 1), ["id"], cards.SEED, "fold"
        ),
    )
    fold_col = F.col("fold_no")
    folds = [row.fold_no for row in eligible_df.select(fold_col).distinct().collect()]
    if len(folds) < 2:
        null_col_types = {
            "prediction": "double",
            "difference": "double",
            "rank_no": "bigint",
        }
        null_cols = [
            F.lit(None).cast(dtype).alias(name)
            for name, dtype in null_col_types.items()
        ]
        return eligible_df.select("id", "name", "price", fold_col, *null_cols)
    encoder = FeatureEncoder(cards.FEATURES).fit(eligible_df)
    eligible_df = prepare_training_data(
        eligible_df, encoder, "id", "name", "price", "fold_no"
    )

    def predict_fold(test_fold: int) -> DataFrame:
        forest = regressors.forest("price").fit(
            eligible_df.filter(fold_col != test_fold)
        )
        return checkpoint(
            forest.transform(eligible_df.filter(fold_col == test_fold)).drop("features")
        )

    scored_df = reduce(DataFrame.union, run_concurrently(spark, predict_fold, folds))
    residuals = scored_df.withColumn("difference", F.col("price") - F.col("prediction"))
    return with_row_number(residuals, "rank_no", ["difference", "id"])


def prediction_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 90% prediction interval for the price of each held-out card."""
    holdout = hold_out_cards(cards.read_eligible_cards(spark, data_dir))
    model = fit_intervals(
        regressors.forest("price"), holdout.train, "id", "price", cards.SEED
    )
    aliases = {
        "prediction": "prediction",
        "lower": "lower_price",
        "upper": "upper_price",
    }
    return model.transform(holdout.rows).select(
        *["id", "price", "held_out"],
        *[
            F.when(F.col("held_out"), F.col(name)).alias(alias)
            for name, alias in aliases.items()
        ],
    )


def forest_tuning(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Tune tree count and depth by cross-validation and save the best model to ``<output>/model``.

    Only the best model is evaluated on the test set, alongside a baseline that always predicts the
    training mean.
    """
    holdout = hold_out_cards(cards.read_eligible_cards(spark, data_dir))
    estimators = {
        params: regressors.forest("price", *params)
        for params in product(TUNING_TREES, TUNING_DEPTHS)
    }
    cv_rmses = cross_validate(estimators, holdout.train, "id", "price", cards.SEED)
    best_params = min(cv_rmses, key=lambda params: (fmean(cv_rmses[params]), params))

    forest = estimators[best_params].fit(holdout.train)
    holdout.with_encoder(forest).save(
        f"{output or new_shared_path(spark, 'tuning')}/model"
    )
    scored_df = forest.transform(holdout.test).withColumn(
        "mean", holdout.train.agg(F.avg("price")).scalar()
    )
    test_rmses = scored_df.agg(
        metrics.rmse("price"), metrics.rmse("price", "mean")
    ).first()
    return create_local_dataframe(
        spark,
        [
            (
                *params,
                *rmses,
                fmean(rmses),
                params == best_params,
                *(test_rmses if params == best_params else (None, None)),
            )
            for params, rmses in cv_rmses.items()
        ],
        "num_trees int, max_depth int, fold1_rmse double, fold2_rmse double, fold3_rmse double,"
        " cv_rmse double, is_best boolean, test_rmse double, baseline_rmse double",
    )
