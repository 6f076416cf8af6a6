"""Streaming jobs for price quotes. Each quote is counted once, even if it is late or duplicated."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright import cards, schemas
from pricewright.functions.columns import array_literal
from pricewright.functions.numbers import percent
from pricewright.operators.joins import lookup_join
from pricewright.operators.profiling import field_missing_conditions
from pricewright.plans.baseline import with_baseline
from pricewright.session import checkpoint, new_shared_path, settings
from pricewright.sources.folders import write_if_absent
from pricewright.sources.keyed_table import KeyedTable
from pricewright.sources.tables import stream_table
from pricewright.streaming import sinks
from pricewright.streaming.repeats import ARROW_BATCH_CONF, deduplicate_events

LATENESS_THRESHOLD = timedelta(hours=24)
DAILY_GAPS_SCHEMA = (
    "quote_day date, price_key string, late_quotes bigint, quotes bigint, missing bigint,"
    " empty_quotes bigint"
)
WINDOW_DAYS = 7
WINDOW_ERRORS_SCHEMA = (
    "window_start date, quotes bigint, squared_error double, absolute_error double"
)


def _stream_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "price_quotes", schemas.PRICE_QUOTES)


def _quote_day() -> Column:
    return F.col("quoted_at").cast("date").alias("quote_day")


def track_price_completeness(quotes: DataFrame, output: str) -> DataFrame:
    """Maintain daily completeness counts in ``daily_gaps`` and append late quotes to ``late_quotes``.

    One query writes both. Each micro-batch is aggregated to its late quotes and a count per day and
    combination of missing prices, so the prices of on-time quotes are never shuffled.
    """
    spark = quotes.sparkSession
    totals_table = KeyedTable(spark, f"{output}/daily_gaps", ["quote_day", "price_key"])
    missing_conditions = field_missing_conditions(quotes, "prices")
    is_late = F.col("received_at") > F.col("quoted_at") + LATENESS_THRESHOLD
    flagged_quotes = quotes.select(
        "quote_id",
        _quote_day(),
        F.array(*missing_conditions.values()).alias("gaps"),
        F.when(is_late, F.struct("*")).alias("late"),
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        group_counts = checkpoint(batch.groupBy("quote_day", "gaps", "late").count())
        is_on_time = F.col("late").isNull()
        late_quotes = group_counts.filter(~is_on_time).select("late.*")
        write_if_absent(
            spark,
            f"{output}/late_quotes/batch_id={batch_id}",
            late_quotes.write.parquet,
        )
        metric_conditions = {
            "late_quotes": ~is_on_time,
            "quotes": is_on_time,
            "missing": is_on_time & F.col("is_missing"),
            "empty_quotes": is_on_time & F.array_min("gaps"),
        }
        exploded_flags = F.explode(
            F.map_from_arrays(array_literal(missing_conditions), "gaps")
        )
        daily_groups = group_counts.select(
            "*", exploded_flags.alias("price_key", "is_missing")
        ).groupBy(*totals_table.keys)
        aggs = [
            F.sum(condition.cast("int") * F.col("count")).alias(name)
            for name, condition in metric_conditions.items()
        ]
        sinks.add_to_totals(totals_table, daily_groups.agg(*aggs), batch_id)

    unique_quotes = deduplicate_events(flagged_quotes, "quote_id")
    sinks.run_available_now(
        spark,
        sinks.foreach_batch_writer(unique_quotes, output, "daily_gaps", process_batch),
    )
    valid_pct = percent(
        F.col("quotes") - F.col("missing"), F.col("quotes") - F.col("empty_quotes")
    )
    return totals_table.read(schema=DAILY_GAPS_SCHEMA).withColumn(
        "valid_pct", valid_pct
    )


def stream_price_completeness(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Monitor the daily completeness of each price field in the quote stream."""
    output = output or new_shared_path(spark, "quote-completeness")
    return track_price_completeness(_stream_quotes(spark, data_dir), output)


def track_daily_prices(quotes: DataFrame, output: str) -> DataFrame:
    """Upsert price aggregates per card and day into ``<output>/daily_prices``, including late quotes.

    The stored aggregates can be merged with new quotes, so the only streaming state is the set of
    quote IDs used for deduplication.
    """
    spark = quotes.sparkSession
    keys = ["card_id", "quote_day"]
    merge_aggs = [
        F.sum("quotes").alias("quotes"),
        F.min("first_quote").alias("first_quote"),
        F.max("last_quote").alias("last_quote"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
        F.sum("price_sum").alias("price_sum"),
    ]
    unique_quotes = deduplicate_events(cards.usable_quotes(quotes), "quote_id")
    writer = sinks.upsert_writer(
        unique_quotes, output, "daily_prices", keys, merge_aggs, _aggregate_daily_quotes
    )
    with settings(spark, ARROW_BATCH_CONF):
        sinks.run_available_now(spark, writer)
    return sinks.read_upsert_table(
        _aggregate_daily_quotes(unique_quotes), output, "daily_prices", keys, merge_aggs
    ).select(
        *keys,
        "quotes",
        F.col("first_quote.price").alias("first_price"),
        F.col("last_quote.price").alias("last_price"),
        "min_price",
        "max_price",
        (F.col("price_sum") / F.col("quotes")).alias("mean_price"),
    )


def _aggregate_daily_quotes(quotes: DataFrame) -> DataFrame:
    sortable_quote = F.struct(*cards.QUOTE_ORDER, "price")
    return quotes.groupBy("card_id", _quote_day()).agg(
        F.count("*").alias("quotes"),
        F.min(sortable_quote).alias("first_quote"),
        F.max(sortable_quote).alias("last_quote"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.sum("price").alias("price_sum"),
    )


def stream_daily_prices(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate the quote stream into one price record per card and day."""
    return track_daily_prices(
        _stream_quotes(spark, data_dir), output or new_shared_path(spark, "daily")
    )


def track_prediction_errors(
    quotes: DataFrame, predictions: DataFrame, output: str
) -> DataFrame:
    """Compute the RMSE and MAE of predictions against quotes over sliding seven-day windows.

    ``predictions`` has the columns ``card_id, prediction``. ``<output>/window_errors`` stores running
    sums, so late quotes can be added incrementally. Each micro-batch is pre-aggregated by day before
    each day is exploded into its seven windows.
    """
    spark = quotes.sparkSession
    totals_table = KeyedTable(spark, f"{output}/window_errors", ["window_start"])

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        error = F.col("prediction") - F.col("price")
        day = F.col("quote_day")
        # The batch is read several times. Dropping quote_id, its partitioning key, makes it smaller
        # and lets Spark recognize the scans as identical and reuse their shuffles.
        batch = checkpoint(batch.select("card_id", _quote_day(), "price"))
        batch_predictions = predictions.join(
            batch.select("card_id").distinct(), "card_id", "left_semi"
        )
        daily_errors = (
            lookup_join(batch, batch_predictions, "card_id")
            .groupBy("quote_day")
            .agg(
                F.count("*").alias("quotes"),
                F.sum(error * error).alias("squared_error"),
                F.sum(F.abs(error)).alias("absolute_error"),
            )
        )
        window_starts = F.explode(F.sequence(F.date_sub(day, WINDOW_DAYS - 1), day))
        window_groups = daily_errors.withColumn("window_start", window_starts).groupBy(
            "window_start"
        )
        window_sums = window_groups.agg(
            *[F.sum(name).alias(name) for name in daily_errors.columns[1:]]
        )
        sinks.add_to_totals(totals_table, window_sums, batch_id)

    unique_quotes = deduplicate_events(cards.usable_quotes(quotes), "quote_id")
    with settings(spark, ARROW_BATCH_CONF):
        sinks.run_available_now(
            spark,
            sinks.foreach_batch_writer(
                unique_quotes, output, "window_errors", process_batch
            ),
        )
    return totals_table.read(schema=WINDOW_ERRORS_SCHEMA).select(
        "window_start",
        "quotes",
        F.sqrt(F.col("squared_error") / F.col("quotes")).alias("rmse"),
        (F.col("absolute_error") / F.col("quotes")).alias("mae"),
    )


def stream_error_monitor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Monitor baseline prediction error against live quotes over sliding seven-day windows.

    The first run saves the predictions to ``<output>/baseline``, and later runs reuse them.
    """
    output = output or new_shared_path(spark, "errors")

    def write_baseline(path: str) -> None:
        baseline = with_baseline(cards.read_eligible_cards(spark, data_dir))
        baseline.select(F.col("id").alias("card_id"), "prediction").write.parquet(path)

    predictions = spark.read.parquet(
        write_if_absent(spark, f"{output}/baseline", write_baseline)
    )
    return track_prediction_errors(_stream_quotes(spark, data_dir), predictions, output)
