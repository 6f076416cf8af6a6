"""Term frequency counts and rankings for arrays and text, scalable to any vocabulary size.

A *count table* has the columns ``kind, term, occurrences``. Terms rank by descending count, then in
code point order, so a vocabulary never depends on how the data is partitioned.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.functions.columns import map_literal, unpivot_columns
from pricewright.functions.numbers import percent
from pricewright.operators.joins import lookup_join
from pricewright.operators.ordering import top_per_group, with_row_number
from pricewright.session import checkpoint, create_local_dataframe

ALL = -1


def frequency_order() -> list[Column]:
    """Return the sort order for ranking terms: count descending, then term ascending."""
    return [F.desc("occurrences"), F.asc("term")]


def explode_terms(
    df: DataFrame, kinds: Mapping[str, Column], keep: Sequence[str] = ()
) -> DataFrame:
    """Explode several arrays in one scan, one row per non-null element: ``*keep, kind, term``."""
    return (
        df.select(*keep, unpivot_columns(kinds).alias("kind", "terms"))
        .select(*keep, "kind", F.explode("terms").alias("term"))
        .filter(F.col("term").isNotNull())
    )


def term_counts(df: DataFrame, kinds: Mapping[str, Column]) -> DataFrame:
    """Count occurrences of each non-null term per kind, including duplicates within a row."""
    return (
        explode_terms(df, kinds)
        .groupBy("kind", "term")
        .agg(F.count("*").alias("occurrences"))
    )


def term_and_row_counts(df: DataFrame, kinds: Mapping[str, Column]) -> DataFrame:
    """Like ``term_counts``, but also count the ``rows`` that contain each term.

    Terms are deduplicated within each row, which avoids shuffling a row key for a distinct count.
    """
    raw_and_distinct = unpivot_columns(
        {False: F.col("terms"), True: F.array_distinct("terms")}
    )
    return (
        df.select(unpivot_columns(kinds).alias("kind", "terms"))
        .select("kind", raw_and_distinct.alias("is_distinct", "terms"))
        .select("kind", "is_distinct", F.explode("terms").alias("term"))
        .filter(F.col("term").isNotNull())
        .groupBy("kind", "term")
        .agg(
            F.count_if(~F.col("is_distinct")).alias("occurrences"),
            F.count_if("is_distinct").alias("rows"),
        )
    )


def top_terms(counts: DataFrame, k: int = ALL) -> DataFrame:
    """Add ``rank_no`` within each kind and keep the top ``k`` terms, or every term for ``ALL``."""
    if k == ALL:
        return with_row_number(
            checkpoint(counts), "rank_no", frequency_order(), by=["kind"]
        )
    return top_per_group(counts, ["kind"], frequency_order(), k)


def top_terms_by_kind(counts: DataFrame, limits: Mapping[str, int]) -> DataFrame:
    """Like ``top_terms``, but with a separate ``k`` for each kind."""
    kind = F.col("kind")
    unlimited_kinds = [name for name, limit in limits.items() if limit == ALL]
    limit = map_literal(limits, "int")[kind]
    if not unlimited_kinds:
        return top_per_group(counts, ["kind"], frequency_order(), limit)
    # Both rankings read the checkpointed counts, so the source table is scanned only once.
    counts = checkpoint(counts)
    limited_df = top_per_group(
        counts.filter(~kind.isin(unlimited_kinds)), ["kind"], frequency_order(), limit
    )
    unlimited_df = with_row_number(
        counts.filter(kind.isin(unlimited_kinds)),
        "rank_no",
        frequency_order(),
        by=["kind"],
    )
    return limited_df.unionByName(unlimited_df)


def frequent_term_coverage(
    counts: DataFrame, kinds: Sequence[str], min_counts: Sequence[int]
) -> DataFrame:
    """Count the ``terms`` that meet each ``min_count``, and their ``covered_pct`` of the kind."""
    # Placeholder rows keep kinds with no terms in the result without affecting the counts.
    placeholders = create_local_dataframe(
        counts.sparkSession, [(kind,) for kind in kinds], "kind string"
    )
    occurrences = F.col("occurrences")
    threshold_stats = [
        F.struct(
            F.lit(min_count).alias("min_count"),
            F.count_if(occurrences >= min_count).alias("terms"),
            percent(
                F.sum(F.when(occurrences >= min_count, occurrences).otherwise(0)),
                F.sum(occurrences),
            ).alias("covered_pct"),
        )
        for min_count in min_counts
    ]
    per_kind = counts.unionByName(placeholders, allowMissingColumns=True).groupBy(
        "kind"
    )
    return per_kind.agg(F.array(*threshold_stats).alias("levels")).select(
        "kind", F.inline("levels")
    )


def compare_counts(
    old_df: DataFrame, new_df: DataFrame, kinds: Mapping[str, Column]
) -> DataFrame:
    """Compare term counts between two tables: ``kind, term, old_count, new_count``."""
    terms = explode_terms(old_df, kinds).withColumn("is_new", F.lit(False))
    terms = terms.union(explode_terms(new_df, kinds).withColumn("is_new", F.lit(True)))
    return terms.groupBy("kind", "term").agg(
        F.count_if(~F.col("is_new")).alias("old_count"),
        F.count_if("is_new").alias("new_count"),
    )


def term_drift(
    old_df: DataFrame, new_df: DataFrame, kinds: Mapping[str, Column]
) -> DataFrame:
    """Measure the drift in each kind's term distribution between two tables.

    Returns each side's occurrences, the ``unseen_values`` found only on the new side and their
    ``unseen_count``, and the total variation ``distance``, which is null if a side has no terms.
    """
    placeholders = create_local_dataframe(
        old_df.sparkSession,
        [(kind, None, 0, 0) for kind in kinds],
        "kind string, term string, old_count bigint, new_count bigint",
    )
    counts = checkpoint(compare_counts(old_df, new_df, kinds)).union(placeholders)
    totals = counts.groupBy("kind").agg(
        F.sum("old_count").alias("old_total"), F.sum("new_count").alias("new_total")
    )
    is_unseen = (F.col("old_count") == 0) & (F.col("new_count") > 0)
    share_diff = F.try_divide("old_count", "old_total") - F.try_divide(
        "new_count", "new_total"
    )
    # Safe to broadcast: the totals have one row per requested kind.
    return (
        counts.join(F.broadcast(totals), "kind")
        .groupBy("kind")
        .agg(
            F.sum("old_count").alias("old_count"),
            F.sum("new_count").alias("new_count"),
            F.count_if(is_unseen).alias("unseen_values"),
            F.sum(F.when(is_unseen, F.col("new_count")).otherwise(0)).alias(
                "unseen_count"
            ),
            (F.sum(F.abs(share_diff)) / 2).alias("distance"),
        )
    )


def tf_idf(df: DataFrame, key: str, terms: Column) -> DataFrame:
    """Compute TF-IDF for each row's distinct terms: ``key, term, term_count, row_count, weight``.

    The weight is ``term_count * ln((N + 1) / (row_count + 1))``, where N is the total row count.
    Term frequencies are computed within each row, so only the vocabulary is aggregated across tasks.
    """
    sorted_terms = F.col("ordered")
    run_starts = F.col("starts")
    start_markers = F.transform(
        sorted_terms,
        lambda term, i: F.when(~term.eqNullSafe(F.get(sorted_terms, i - 1)), i),
    )
    runs = F.transform(
        run_starts,
        lambda start, i: F.struct(
            sorted_terms[start].alias("term"),
            (F.coalesce(F.get(run_starts, i + 1), F.size(sorted_terms)) - start).alias(
                "term_count"
            ),
        ),
    )
    term_frequencies = (
        df.select(key, F.sort_array(terms).alias("ordered"))
        .withColumn("starts", F.array_compact(start_markers))
        .select(key, F.inline(runs))
    )
    doc_frequencies = term_counts(df, {"term": F.array_distinct(terms)}).select(
        "term", F.col("occurrences").alias("row_count")
    )
    total_rows = df.agg(F.count("*")).scalar()
    weight = F.col("term_count") * F.log((total_rows + 1) / (F.col("row_count") + 1))
    return lookup_join(term_frequencies, doc_frequencies, "term").select(
        key, "term", "term_count", "row_count", weight.alias("weight")
    )
