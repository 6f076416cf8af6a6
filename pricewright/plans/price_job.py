"""End-to-end price job: parse raw JSON, train a random forest, and write metrics and a report."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright import cards
from pricewright.ml import regressors
from pricewright.ml.families import FeatureFamily
from pricewright.ml.metrics import score_models
from pricewright.ml.training import create_holdout, predict_held_out
from pricewright.operators.frequencies import term_counts
from pricewright.operators.ordering import with_row_number
from pricewright.operators.projection import field_names
from pricewright.plans.dumps import unpack_dump_lines
from pricewright.plans.forest import sample_predictions
from pricewright.schemas import MODELLING_RECORD
from pricewright.session import checkpoint, new_shared_path, spread
from pricewright.sources import json_dumps
from pricewright.sources.reports import write_report, write_reports
from pricewright.sources.tables import read_table


@dataclass(frozen=True)
class PriceRun:
    """The trained model, every record with its held-out prediction, and the written reports."""

    model: PipelineModel
    predictions: DataFrame
    metrics: DataFrame
    report: DataFrame


def run_price_job(
    spark: SparkSession,
    dump_path: str,
    output: str,
    fit_on: Literal["all", "train"] = "all",
) -> PriceRun:
    """Train and evaluate the random forest price model on a JSON Lines dump.

    Writes the test RMSE and R-squared to ``<output>/metrics``, and 20 random held-out cards with
    their predictions to ``<output>/report``.
    """
    records = _parse_and_materialize(
        json_dumps.line_records(json_dumps.read_lines(spark, dump_path))
    )
    return _train_and_report(records, [], cards.FEATURES, output, fit_on)


def run_study_to_model(
    spark: SparkSession, exports: DataFrame | str, output: str
) -> PriceRun:
    """Run the price job on JSON arrays in any layout, deriving vocabulary sizes from the data.

    The keyword and type vocabularies are sized to the number of frequent terms among the exported
    creatures. Writes ``<output>/unreadable_files`` in addition to the ``run_price_job`` reports.
    """
    bodies = json_dumps.read_export_bodies(spark, exports)
    records = _parse_and_materialize(json_dumps.classify_bodies(bodies))
    write_report(
        f"{output}/unreadable_files", json_dumps.unreadable_files(records, exports)
    )
    counts = term_counts(cards.filter_all_creatures(records), cards.vocabulary_terms())
    frequent_counts = (
        counts.filter(F.col("occurrences") >= cards.MIN_FREQUENT_COUNT)
        .groupBy("kind")
        .count()
    )
    vocab_sizes = dict.fromkeys(cards.vocabulary_terms(), 0) | dict(
        frequent_counts.collect()
    )
    families = [
        replace(f, top_k=vocab_sizes[f.name]) if f.name in vocab_sizes else f
        for f in cards.FEATURES
    ]
    return _train_and_report(
        records, bodies.drop("body").columns, families, output, "all"
    )


def price_model_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the price job on the archived dump and return per-record predictions with the metrics."""
    dump_path = unpack_dump_lines(spark, data_dir)
    run = run_price_job(spark, dump_path, output or new_shared_path(spark, "price-job"))
    return run.predictions.select(
        "id", "name", "price", "held_out", "prediction", *_metric_columns(run)
    )


def study_to_model_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Derive vocabulary sizes from the archived exports, then train and evaluate a forest."""
    exports = spread(read_table(spark, data_dir, "dump_files"))
    run = run_study_to_model(
        spark, exports, output or new_shared_path(spark, "study-to-model")
    )
    encoder = run.model.stages[0]
    families = {family.name: family for family in encoder.families}
    return run.predictions.select(
        *["file_id", "id", "name", "price", "held_out", "prediction"],
        F.lit(families[cards.KEYWORD.name].top_k).cast("long").alias("top_keywords"),
        F.lit(families[cards.TYPE.name].top_k).cast("long").alias("top_types"),
        F.lit(len(encoder.slots)).alias("slots"),
        *_metric_columns(run),
    )


def _parse_and_materialize(raw_df: DataFrame) -> DataFrame:
    """Parse and checkpoint the model's fields, with JSON objects as maps and a ``content`` hash."""
    hashed_df = raw_df.withColumn("content", F.xxhash64("record"))
    return checkpoint(json_dumps.parse_records(hashed_df, MODELLING_RECORD))


def _train_and_report(
    records: DataFrame,
    source_cols: Sequence[str],
    families: Sequence[FeatureFamily],
    output: str,
    fit_on: Literal["all", "train"],
) -> PriceRun:
    """Train on the eligible records, with a flag for every legality format found in any record.

    Ids can be missing or duplicated, so the train/test split is keyed on the content hash and the
    row number among duplicates. This key does not depend on how records are split across files.
    """
    legality = replace(cards.LEGALITY, terms=tuple(field_names(records, "legalities")))
    families = [legality if family == cards.LEGALITY else family for family in families]
    eligible_df = cards.modelling_rows(records, keep=["id", "content", *source_cols])
    eligible_df = with_row_number(
        eligible_df, "copy_no", ["id", *source_cols], by=["content"]
    )
    eligible_df = eligible_df.withColumn("row_key", F.xxhash64("content", "copy_no"))
    holdout = create_holdout(
        eligible_df,
        families,
        "row_key",
        [*source_cols, "id", "name", "price"],
        cards.SEED,
        fit_on,
    )
    forest = regressors.forest("price").fit(holdout.train)
    predictions = checkpoint(predict_held_out(holdout.rows, forest).drop("features"))
    sample_df = sample_predictions(predictions.filter("held_out"), "row_key")
    reports = {
        "metrics": score_models(predictions, "price", ["prediction"]).drop("model"),
        "report": sample_df.select(
            "draw_no", "name", "price", "prediction", "difference"
        ),
    }
    return PriceRun(
        holdout.with_encoder(forest), predictions, **write_reports(output, reports)
    )


def _metric_columns(run: PriceRun) -> list[Column]:
    metrics = run.metrics.first()
    return [F.lit(metrics[name]).cast("double").alias(name) for name in ("rmse", "r2")]
