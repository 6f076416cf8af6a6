"""Exploratory profiling of raw JSON exports, used to choose the price label and the vocabulary.

Each study takes a directory of JSON array files, or a DataFrame with one file's contents per row in
``body``. It writes its reports to ``output`` and returns them keyed by name.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright import cards
from pricewright.functions.numbers import percent
from pricewright.operators import frequencies
from pricewright.operators.projection import nested_numbers
from pricewright.operators.sampling import sample
from pricewright.schemas import record_schema
from pricewright.session import checkpoint, new_shared_path, spread
from pricewright.sources import json_dumps
from pricewright.sources.json_schema import profile_fields, materialize_variants
from pricewright.sources.reports import write_reports
from pricewright.sources.tables import read_table


def study_price_completeness(
    spark: SparkSession, exports: DataFrame | str, output: str
) -> dict[str, DataFrame]:
    """Measure the completeness of each price type to help choose a label.

    Reports ``completeness`` per price type, the type and non-null count of all ``fields``, ten
    ``sample_records`` as JSON and ten ``sample_usd_prices``. Fields and price types are exploded
    into rows before counting, so there is no restriction on their names or number.
    """
    raw_records, source_cols = _read_raw_records(spark, exports)
    parsed = materialize_variants(raw_records)
    records = parsed.select(
        *source_cols,
        F.try_variant_get("record", "$.prices", "map<string, string>").alias("prices")
    )
    has_price = F.exists(F.map_values("prices"), lambda price: price.isNotNull())
    total_count, priced_count = records.agg(F.count("*"), F.count_if(has_price)).first()
    total_count = F.lit(total_count).cast("long")
    priced_count = F.lit(priced_count)
    prices = records.select(F.explode("prices").alias("price_key", "text"))
    completeness = prices.groupBy("price_key").agg(
        total_count.alias("records"),
        (total_count - F.count("text")).alias("missing"),
        (total_count - priced_count).alias("empty_records"),
        percent(F.count("text"), priced_count).alias("valid_pct"),
    )
    sampled_records = sample(parsed, 10, source_cols, cards.SEED)
    usd_prices = nested_numbers(records, "prices", "usd", keep=source_cols)
    reports = {
        "completeness": completeness,
        "fields": profile_fields(parsed).withColumn(
            "missing", total_count - F.col("present")
        ),
        "sample_records": sampled_records.withColumn("record", F.to_json("record")),
        "sample_usd_prices": sample(usd_prices, 10, source_cols, cards.SEED),
    }
    return write_reports(output, reports)


def study_vocabulary(
    spark: SparkSession, exports: DataFrame | str, output: str
) -> dict[str, DataFrame]:
    """Count the creature type words and keywords that are frequent enough to encode.

    Reports the ranked ``terms`` of both kinds, and twenty ``sample_creatures``.
    """
    raw_records, source_cols = _read_raw_records(spark, exports)
    records = json_dumps.parse_records(
        raw_records, record_schema(*cards.EXPLORATION_FIELDS)
    )
    creatures = checkpoint(cards.filter_all_creatures(records))
    ranked = frequencies.top_terms(
        frequencies.term_counts(creatures, cards.vocabulary_terms())
    )
    is_frequent = F.col("occurrences") >= cards.MIN_FREQUENT_COUNT
    totals = ranked.groupBy("kind").agg(F.count_if(is_frequent).alias("frequent_terms"))
    reports = {
        # Safe to broadcast: there is one total for each of the two term kinds.
        "terms": ranked.join(F.broadcast(totals), "kind"),
        "sample_creatures": sample(creatures, 20, source_cols, cards.SEED),
    }
    return write_reports(output, reports)


def _read_raw_records(
    spark: SparkSession, exports: DataFrame | str
) -> tuple[DataFrame, list[str]]:
    """Return the exported records as JSON strings, and the columns that identify each record."""
    raw_records = json_dumps.array_records(
        json_dumps.read_export_bodies(spark, exports)
    )
    return raw_records, raw_records.drop("record").columns


def price_completeness_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report the missing count and valid percentage of each price type in the archived exports."""
    exports = spread(read_table(spark, data_dir, "dump_files"))
    output = output or new_shared_path(spark, "completeness")
    return study_price_completeness(spark, exports, output)["completeness"]


def vocabulary_profile_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report ranked counts of creature type words and keywords in the archived exports."""
    exports = spread(read_table(spark, data_dir, "dump_files"))
    return study_vocabulary(
        spark, exports, output or new_shared_path(spark, "vocabulary")
    )["terms"]
