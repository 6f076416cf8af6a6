"""Feature importance measures: label correlation and permutation importance."""

from collections.abc import Sequence
from itertools import groupby

from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.functions.columns import unpivot_columns
from pricewright.ml.encoder import (
    FEATURES_COLUMN,
    Slot,
    build_layout_table,
    stored_entries,
)
from pricewright.ml.metrics import rmse
from pricewright.operators.sampling import shuffle
from pricewright.session import create_local_dataframe

ALL_ROWS_SLOT = -1
UNSHUFFLED = ""


def label_correlations(
    encoded_df: DataFrame, slots: Sequence[Slot], label: str
) -> DataFrame:
    """Return each slot's ``mean`` and Pearson ``correlation`` with the label (null if constant).

    Only non-zero entries are aggregated, in a single pass. The statistics are then adjusted
    analytically for the zeros, which make up most of the matrix.
    """
    sentinel_entry = F.struct(
        F.lit(ALL_ROWS_SLOT).alias("slot"), F.lit(1.0).alias("value")
    )
    entries_df = encoded_df.select(
        label,
        F.inline(
            F.array_append(stored_entries(F.col(FEATURES_COLUMN)), sentinel_entry)
        ),
    )
    stats_df = (
        entries_df.filter(F.col("value") != 0)
        .groupBy("slot")
        .agg(
            F.count("*").alias("rows"),
            F.avg("value").alias("mean"),
            F.var_pop("value").alias("variance"),
            (F.min("value") < F.max("value")).alias("varies"),
            F.covar_pop("value", label).alias("covariance"),
            F.avg(label).alias("label_mean"),
            F.var_pop(label).alias("label_variance"),
            (F.min(label) < F.max(label)).alias("label_varies"),
        )
    )
    stats_by_slot = {row.slot: row for row in stats_df.collect()}
    overall = stats_by_slot.pop(ALL_ROWS_SLOT)
    means = [0.0] * len(slots)
    correlations = [None] * len(slots)
    for slot, stats in stats_by_slot.items():
        density = stats.rows / overall.rows
        means[slot] = density * stats.mean
        if overall.label_varies and (stats.varies or stats.rows < overall.rows):
            variance = density * (stats.variance + (1 - density) * stats.mean**2)
            covariance = density * (
                stats.covariance + stats.mean * (stats.label_mean - overall.label_mean)
            )
            correlation = covariance / (variance * overall.label_variance) ** 0.5
            correlations[slot] = max(-1.0, min(1.0, correlation))
    return build_layout_table(
        encoded_df.sparkSession, slots, mean=means, correlation=correlations
    )


def permutation_importance(
    model: Model,
    test_df: DataFrame,
    slots: Sequence[Slot],
    key: str,
    label: str,
    seed: int,
) -> DataFrame:
    """Evaluate a model with each family's slots permuted as a block across the test rows.

    Returns ``family, slots, base_rmse, shuffled_rmse``. Two independent global shuffles pair each
    row one-to-one with a donor row that supplies the permuted values. All families are then scored
    in one pass.
    """
    features = F.col(FEATURES_COLUMN)
    base_df = shuffle(test_df.select(key, label, features.alias("own")), [key], seed)
    donor_df = shuffle(
        test_df.select(key, features.alias("donor")), [key], seed + 1
    ).drop(key)
    # Force a sort-merge join: Spark estimates size from the compressed source files and would
    # otherwise broadcast all the vectors.
    paired_df = base_df.join(donor_df.hint("merge"), "row_no").select(
        label, *[vector_to_array(name).alias(name) for name in ("own", "donor")]
    )

    blocks = {
        family: list(block)
        for family, block in groupby(slots, lambda slot: slot.family)
    }
    variants = {UNSHUFFLED: F.col("own")}
    for family, block in blocks.items():
        start, end = block[0].slot, block[-1].slot + 1
        variants[family] = F.concat(
            F.slice("own", 1, start),
            F.slice("donor", start + 1, end - start),
            F.slice("own", end + 1, len(slots) - end),
        )
    permuted_df = paired_df.select(
        label, unpivot_columns(variants).alias("family", "values")
    )
    scored_df = model.transform(
        permuted_df.withColumn(FEATURES_COLUMN, array_to_vector("values"))
    )
    rmse_by_family = dict(scored_df.groupBy("family").agg(rmse(label)).collect())
    return create_local_dataframe(
        test_df.sparkSession,
        [
            (
                name,
                len(blocks[name]),
                rmse_by_family.get(UNSHUFFLED),
                rmse_by_family.get(name),
            )
            for name in blocks
        ],
        "family string, slots int, base_rmse double, shuffled_rmse double",
    )
