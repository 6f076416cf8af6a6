"""Deterministic previews, samples, shuffles and splits.

``keys`` must uniquely identify a row. Random values depend only on the seed and those keys.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewright.functions.draws import random_fraction, random_long
from pricewright.operators.ordering import Order, with_row_number


def head(df: DataFrame, n: int, order: Order, name: str = "row_no") -> DataFrame:
    """Return the first ``n`` rows, numbered from 1. Each task emits at most ``n`` rows."""
    first_rows = df.orderBy(*order).limit(n)
    return first_rows.select(
        F.row_number().over(Window.orderBy(*order)).alias(name), "*"
    )


def sample(df: DataFrame, n: int, keys: Sequence[str], seed: int) -> DataFrame:
    """Sample exactly ``n`` rows without replacement, or all if there are fewer; adds ``draw_no``."""
    return head(df, n, [random_long(keys, seed, "sample"), *keys], "draw_no")


def shuffle(
    df: DataFrame, keys: Sequence[str], seed: int, name: str = "row_no"
) -> DataFrame:
    """Add each row's 1-based position in a uniformly random permutation of the table."""
    return with_row_number(df, name, [random_long(keys, seed, "shuffle"), *keys])


def assign_random_split(
    weights: Mapping[object, float],
    keys: Sequence[str],
    seed: int,
    purpose: str = "split",
) -> Column:
    """Assign each row to a named split, with probability proportional to the split's weight.

    Assignments are stable as the table grows. Splits for different purposes are independent.
    """
    total = sum(weights.values())
    if total <= 0 or min(weights.values()) < 0:
        raise ValueError("weights must not be negative, and one must be positive")
    random_value = random_fraction(keys, seed, purpose)
    bounds_reached = [
        (random_value >= bound / total).cast("int")
        for bound in accumulate(weights.values())
    ]
    return F.lit(list(weights))[sum(bounds_reached[:-1], F.lit(0))]
