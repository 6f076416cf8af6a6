"""Term frequencies, vocabulary selection and drift for the catalog's words and keywords."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright import cards
from pricewright.functions.columns import is_missing, unpivot_columns
from pricewright.functions.text import words
from pricewright.operators import frequencies
from pricewright.operators.sketches import approx_frequent_terms
from pricewright.plans.catalog import apply_updates
from pricewright.session import checkpoint
from pricewright.sources.tables import read_table

MIN_COUNTS = (1, 10, cards.MIN_FREQUENT_COUNT, 500)


def tokenize_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each type line into one row per word, with its 1-based position."""
    tokens = F.posexplode(cards.type_line_words()).alias("place", "token")
    exploded = cards.read_cards(spark, data_dir).select("id", tokens)
    return exploded.select("id", (F.col("place") + 1).alias("token_no"), "token")


def array_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and rank the keywords of the eligible cards."""
    eligible = cards.read_eligible_cards(spark, data_dir)
    counts = frequencies.term_and_row_counts(eligible, {"keyword": F.col("keywords")})
    return frequencies.top_terms(counts).select(
        F.col("term").alias("keyword"),
        "occurrences",
        F.col("rows").alias("cards"),
        "rank_no",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in all type lines and rules texts."""
    tokens_by_column = {
        name: words(F.col(name)) for name in ("type_line", "oracle_text")
    }
    counts = frequencies.term_and_row_counts(
        cards.read_cards(spark, data_dir), tokens_by_column
    )
    return counts.withColumnsRenamed(
        {"kind": "column_name", "term": "token", "rows": "cards"}
    )


def sort_by_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the tokens in creature type lines by descending frequency."""
    creatures = cards.filter_all_creatures(cards.read_cards(spark, data_dir))
    ranked = frequencies.top_terms(
        frequencies.term_counts(creatures, {"type": cards.type_line_words()})
    )
    return ranked.select(
        "rank_no", F.col("term").alias("token"), "occurrences"
    ).orderBy("rank_no")


def count_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report keyword and type word vocabulary size and coverage at each minimum count."""
    kinds = cards.vocabulary_terms()
    counts = frequencies.term_counts(
        cards.filter_all_creatures(cards.read_cards(spark, data_dir)), kinds
    )
    return frequencies.frequent_term_coverage(counts, list(kinds), MIN_COUNTS)


def top_k_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the model's vocabularies: the top keywords and type words, and all colors."""
    df = cards.read_eligible_cards(spark, data_dir)
    counts = frequencies.term_counts(
        df, {**cards.vocabulary_terms(), "color": F.col("colors")}
    )
    sizes = {
        "keyword": cards.KEYWORD.top_k,
        "type": cards.TYPE.top_k,
        "color": frequencies.ALL,
    }
    top_terms = frequencies.top_terms_by_kind(counts, sizes)
    return top_terms.select("kind", F.col("rank_no").cast("int"), "term", "occurrences")


def vocabulary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare keyword counts and vocabulary membership before and after applying the updates."""
    catalog = cards.read_cards(spark, data_dir)
    required_cols = ["digital", "card_faces", "type_line", "prices", "keywords"]
    updated = apply_updates(
        catalog.select("id", *required_cols),
        read_table(spark, data_dir, "card_updates"),
    )
    counts = checkpoint(
        frequencies.compare_counts(
            cards.eligible(catalog),
            cards.eligible(updated),
            {"keyword": F.col("keywords")},
        )
    )
    unpivoted = unpivot_columns({"old": F.col("old_count"), "new": F.col("new_count")})
    nonzero = counts.select("term", unpivoted.alias("kind", "occurrences")).filter(
        "occurrences > 0"
    )
    status = (
        F.when(F.count("*") == 2, "stays")
        .when(F.max("kind") == "new", "enters")
        .otherwise("leaves")
    )
    grouped_top_terms = frequencies.top_terms(nonzero, cards.KEYWORD.top_k).groupBy(
        "term"
    )
    # Safe to broadcast: at most 2 * top_k keywords have a status.
    statuses = F.broadcast(grouped_top_terms.agg(status.alias("status")))
    return counts.join(statuses, "term", "left").select(
        F.col("term").alias("keyword"),
        "old_count",
        "new_count",
        F.coalesce("status", F.lit("outside")).alias("status"),
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between the catalog and incoming records, as a retraining signal."""
    baseline = cards.read_eligible_cards(spark, data_dir)
    updates = cards.eligible(
        cards.filter_non_deleted(read_table(spark, data_dir, "card_updates"))
    )
    incoming = updates.select(
        "update_id", "rarity", "cmc", "keywords", "type_line"
    ).distinct()
    # Adding zero normalizes -0.0 to 0.0, so equal costs cast to the same string.
    cost = F.when(~is_missing(baseline, "cmc"), F.col("cmc") + 0.0).cast("string")
    features = {
        "rarity": F.array("rarity"),
        "cmc": F.array(cost),
        **cards.vocabulary_terms(),
    }
    return frequencies.term_drift(baseline, incoming, features).withColumnRenamed(
        "kind", "feature"
    )


def approx_frequent_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the frequent tokens in the rules texts without counting every rare token.

    Tokens with at least 0.2% of all occurrences are always reported; those under 0.1% never are.
    """
    catalog = cards.read_cards(spark, data_dir)
    frequent_terms = approx_frequent_terms(
        catalog, words(F.col("oracle_text")), min_share=0.0015, error=0.0004
    )
    return frequent_terms.withColumnsRenamed({"term": "token", "total": "total_tokens"})
