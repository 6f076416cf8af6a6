"""Features extracted from the rules text, which the base price model does not use."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright import cards
from pricewright.functions.text import lower_words
from pricewright.ml import regressors
from pricewright.ml.families import NumericFeature, WordFlags
from pricewright.ml.metrics import score_models
from pricewright.ml.training import create_holdout, predict_held_out
from pricewright.ml.unsupervised import compute_topic_distributions
from pricewright.operators.frequencies import tf_idf
from pricewright.session import checkpoint, run_concurrently, new_shared_path, spread
from pricewright.sources.reports import write_report

TOPICS = 8
TEXT_FEATURES = (
    WordFlags("rules_word", "oracle_text", top_k=100, ignore_case=True, buckets=128),
    NumericFeature("rules_length", "rules_length", fill=0),
)


def _terms() -> Column:
    return lower_words(F.col("oracle_text"))


def rules_text_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weights for the terms in each eligible card's rules text."""
    weights = tf_idf(cards.read_eligible_cards(spark, data_dir), "id", _terms())
    return weights.withColumnRenamed("row_count", "card_count")


def rules_text_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a topic model on the rules text and return each card's topic distribution as features."""
    return compute_topic_distributions(
        spread(cards.read_cards(spark, data_dir)), "id", _terms(), TOPICS
    )


def rules_text_price_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train forests with and without text features and write their metrics to ``<output>/metrics``.

    Every word sets a binary feature: the most frequent words have their own, and the rest are
    hashed into shared buckets. The word count is also a feature.
    """
    eligible_df = cards.read_eligible_cards(spark, data_dir).withColumn(
        "rules_length", F.size(_terms())
    )
    feature_sets = {
        "base_prediction": cards.FEATURES,
        "text_prediction": cards.FEATURES + TEXT_FEATURES,
    }

    def fit_and_predict(prediction_col: str) -> DataFrame:
        holdout = create_holdout(
            eligible_df, feature_sets[prediction_col], "id", ["price"], cards.SEED
        )
        return predict_held_out(
            holdout.rows, regressors.forest("price").fit(holdout.train), prediction_col
        )

    base_predictions, text_predictions = run_concurrently(
        spark, fit_and_predict, feature_sets
    )
    joined_df = base_predictions.join(
        text_predictions.select("id", "text_prediction").hint("merge"), "id"
    )
    scored_df = checkpoint(joined_df.select("id", "price", "held_out", *feature_sets))
    output = output or new_shared_path(spark, "rules-text")
    write_report(
        f"{output}/metrics", score_models(scored_df, "price", list(feature_sets))
    )
    return scored_df
