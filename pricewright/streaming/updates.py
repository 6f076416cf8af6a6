"""Streaming jobs for card updates, which may be duplicated or arrive arbitrarily late."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright import cards, schemas
from pricewright.operators.frequencies import compare_counts
from pricewright.operators.history import latest_per_key
from pricewright.plans.forest import predict_creature_prices, train_on_all
from pricewright.session import checkpoint, new_shared_path
from pricewright.sources.folders import write_if_absent
from pricewright.sources.keyed_table import KeyedTable
from pricewright.sources.tables import stream_table
from pricewright.streaming import sinks
from pricewright.streaming.repeats import deduplicate_events

KEYWORD_COUNTS_SCHEMA = "keyword string, occurrences bigint"
CARD_BUCKETS = 32


def _stream_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "card_updates", schemas.CARD_UPDATES)


def track_card_state(updates: DataFrame, output: str) -> DataFrame:
    """Upsert each card's latest update, including deletions, into ``<output>/card_state``.

    The table only replaces a row with a newer update, so no streaming state is needed.
    """
    spark = updates.sparkSession
    table = KeyedTable(spark, f"{output}/card_state", ["card_id"], cards.UPDATE_ORDER)
    sinks.run_available_now(
        spark,
        sinks.foreach_batch_writer(
            updates, output, "card_state", lambda batch, _: table.upsert(batch)
        ),
    )
    return table.read(schema=updates.schema.toDDL())


def stream_card_state(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a table of each card's latest state from the update stream."""
    state = track_card_state(
        _stream_updates(spark, data_dir), output or new_shared_path(spark, "state")
    )
    return state.select(
        "card_id",
        "update_id",
        "changed_at",
        "is_deleted",
        "name",
        "type_line",
        "rarity",
        "prices.eur",
    )


def track_keyword_counts(
    updates: DataFrame, output: str, num_buckets: int = CARD_BUCKETS
) -> DataFrame:
    """Incrementally maintain keyword counts for current creatures in ``<output>/keyword_counts``.

    Each batch subtracts the counts of its cards' previous versions and adds those of the new ones,
    so other cards are never recounted. Versions are stored in ``num_buckets`` buckets, and a batch
    reads only the buckets that contain its cards.
    """
    spark = updates.sparkSession
    versions = updates.select(
        "card_id", *cards.UPDATE_ORDER, "is_deleted", "type_line", "keywords"
    )
    version_schema = versions.schema.toDDL()
    versions_table = KeyedTable(
        spark, f"{output}/card_keywords", ["card_id"], cards.UPDATE_ORDER, num_buckets
    )
    counts_table = KeyedTable(spark, f"{output}/keyword_counts", ["keyword"])

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch = checkpoint(latest_per_key(batch, ["card_id"], cards.UPDATE_ORDER))
        previous_versions = checkpoint(
            versions_table.read(schema=version_schema, matching=batch)
        )
        latest_versions = latest_per_key(
            batch.unionByName(previous_versions), ["card_id"], cards.UPDATE_ORDER
        )
        count_comparison = compare_counts(
            cards.filter_all_creatures(cards.filter_non_deleted(previous_versions)),
            cards.filter_all_creatures(cards.filter_non_deleted(latest_versions)),
            {"keyword": F.col("keywords")},
        )
        deltas = count_comparison.select(
            F.col("term").alias("keyword"),
            (F.col("new_count") - F.col("old_count")).alias("occurrences"),
        )
        # Write the counts first: once the versions are upserted, a replay would compute zero deltas.
        sinks.add_to_totals(
            counts_table, deltas.filter(F.col("occurrences") != 0), batch_id
        )
        versions_table.upsert(batch, unique=True)

    sinks.run_available_now(
        spark,
        sinks.foreach_batch_writer(versions, output, "keyword_counts", process_batch),
    )
    return counts_table.read(schema=KEYWORD_COUNTS_SCHEMA).filter(
        F.col("occurrences") > 0
    )


def stream_keyword_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain creature keyword counts as cards are inserted, updated and deleted."""
    counts = track_keyword_counts(
        _stream_updates(spark, data_dir), output or new_shared_path(spark, "keywords")
    )
    return counts.withColumn(
        "is_frequent", F.col("occurrences") >= cards.MIN_FREQUENT_COUNT
    )


def score_updates(updates: DataFrame, model_path: str, output: str) -> DataFrame:
    """Score new or updated creatures with a saved model and append the results to ``<output>/scores``."""
    predictions = predict_creature_prices(cards.filter_non_deleted(updates), model_path)
    scores = deduplicate_events(
        predictions.select("update_id", "card_id", "price", "prediction"), "update_id"
    )
    sinks.run_available_now(
        updates.sparkSession, sinks.append_writer(scores, output, "scores")
    )
    return sinks.read_append_table(scores, output, "scores")


def stream_price_scoring(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict prices for creatures in the update stream with the random forest in ``<output>/model``.

    The first run trains the model on the full catalog. Later runs reuse it, so scores are comparable.
    """
    output = output or new_shared_path(spark, "scores")

    def train_and_save_model(path: str) -> None:
        train_on_all(cards.read_eligible_cards(spark, data_dir)).save(path)

    model_path = write_if_absent(spark, f"{output}/model", train_and_save_model)
    return score_updates(_stream_updates(spark, data_dir), model_path, output)
