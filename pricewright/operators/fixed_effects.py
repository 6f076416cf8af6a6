"""Two-way fixed effects regression: estimate period effects while controlling for entities.

Demeaning by entity removes the entity effects exactly and leaves normal equations with one unknown
per period. These are solved by matrix-free preconditioned conjugate gradient: each iteration is one
pass in which tasks compute the matrix-vector product entity by entity. Memory is therefore linear,
not quadratic, in the number of periods.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.operators.joins import lookup_join
from pricewright.session import checkpoint, create_local_dataframe

# The preconditioner exactly solves a coarse system over this many spans of consecutive periods.
# With at most this many periods, the solver converges in one iteration.
SPANS = 512
ENTITIES_PER_BLOCK = 1_024
TOLERANCE = 1e-11

# Computes a block's partial sum from (entity indices, period indices, values, counts per entity).
PartialSumFn = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def fit_period_effects(
    df: DataFrame, entity_col: str, period_col: str, value_col: str
) -> DataFrame:
    """Fit value = entity effect + period effect by least squares; one observation per pair at most.

    Returns ``period, observations, effect``. The effect is relative to the first period, and null
    for periods not connected to it through shared entities. The size of the data collected to the
    driver, and of each entity's group, depends only on the number of periods.
    """
    spark = df.sparkSession
    period_field = f"{period_col} {dict(df.dtypes)[period_col]}"
    df = checkpoint(df.select(entity_col, period_col, value_col))
    periods = df.groupBy(period_col).count().orderBy(period_col).collect()
    effects = []
    if periods:
        indexed_periods = [(row[0], i) for i, row in enumerate(periods)]
        period_index_df = create_local_dataframe(
            spark, indexed_periods, f"{period_field}, at int"
        )
        panels = lookup_join(df, period_index_df, period_col).groupBy(entity_col)
        observations = F.collect_list(F.struct("at", value_col)).alias("cells")
        panels = checkpoint(panels.agg(observations).select("cells"))
        components = _find_connected_components(panels, len(periods))
        levels = _solve(panels, components)
        effects = [
            None if component else float(level - levels[0])
            for level, component in zip(levels, components)
        ]
    return create_local_dataframe(
        spark,
        [(*row, effect) for row, effect in zip(periods, effects)],
        f"{period_field}, observations bigint, effect double",
    )


def _solve(panels: DataFrame, components: np.ndarray) -> np.ndarray:
    """Solve for the period levels, identified only up to a constant per connected component."""
    num_periods = len(components)
    num_spans = min(len(components), SPANS)
    span_ids = np.arange(num_periods) * num_spans // num_periods

    def sum_demeaned(entities, periods, values, lengths) -> np.ndarray:
        return np.bincount(
            periods,
            values - (np.bincount(entities, values) / lengths)[entities],
            num_periods,
        )

    def compute_system_terms(entities, periods, values, lengths) -> np.ndarray:
        span_counts = np.bincount(
            entities * num_spans + span_ids[periods], minlength=len(lengths) * num_spans
        )
        span_counts = span_counts.reshape(-1, num_spans)
        coarse = (
            np.diag(span_counts.sum(axis=0)) - (span_counts.T / lengths) @ span_counts
        )
        diagonal = np.bincount(periods, 1 - 1 / lengths[entities], num_periods)
        return np.concatenate(
            [sum_demeaned(entities, periods, values, lengths), diagonal, coarse.ravel()]
        )

    def matvec(vector: np.ndarray) -> np.ndarray:
        return _sum_over_entities(
            panels,
            num_periods,
            lambda entities, periods, _, n: sum_demeaned(
                entities, periods, vector[periods], n
            ),
        )

    sums = _sum_over_entities(
        panels, 2 * num_periods + num_spans**2, compute_system_terms
    )
    rhs, diagonal, coarse = np.split(sums, [num_periods, 2 * num_periods])
    coarse_inverse = np.linalg.pinv(
        coarse.reshape(num_spans, num_spans), 1e-13, hermitian=True
    )

    def precondition(residual: np.ndarray) -> np.ndarray:
        within_spans = _demean_by_group(
            _demean_by_group(residual, span_ids) / np.maximum(diagonal, 0.5), span_ids
        )
        return (coarse_inverse @ np.bincount(span_ids, residual))[
            span_ids
        ] + within_spans

    levels = np.zeros(num_periods)
    direction = np.zeros(num_periods)
    prev_rho = 1.0
    residual = _demean_by_group(rhs, components)
    abs_tolerance = TOLERANCE * max(np.linalg.norm(residual), TOLERANCE)
    while np.linalg.norm(residual) > abs_tolerance:
        preconditioned = precondition(residual)
        rho = residual @ preconditioned
        direction = preconditioned + rho / prev_rho * direction
        product = matvec(direction)
        step_size = rho / (direction @ product)
        levels += step_size * direction
        residual, prev_rho = (
            _demean_by_group(residual - step_size * product, components),
            rho,
        )
    return levels


def _demean_by_group(values: np.ndarray, groups: np.ndarray) -> np.ndarray:
    return values - np.bincount(groups, values)[groups] / np.bincount(groups)[groups]


def _sum_over_entities(
    panels: DataFrame, size: int, partial_sum_fn: PartialSumFn
) -> np.ndarray:
    """Sum a vector over all entities, shuffling only each partition's non-zero entries."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            for start in range(0, batch.num_rows, ENTITIES_PER_BLOCK):
                block = batch["cells"].slice(start, ENTITIES_PER_BLOCK)
                periods, values = (
                    field.to_numpy() for field in block.flatten().flatten()
                )
                lengths = block.value_lengths().to_numpy()
                total += partial_sum_fn(
                    np.repeat(np.arange(len(block)), lengths), periods, values, lengths
                )
        yield pa.record_batch({"at": np.flatnonzero(total), "part": total[total != 0]})

    sums_df = (
        panels.mapInArrow(sum_partition, "at bigint, part double")
        .groupBy("at")
        .sum("part")
    )
    return np.bincount(
        *(column.to_numpy() for column in sums_df.toArrow().columns), size
    )


def _find_connected_components(panels: DataFrame, num_periods: int) -> np.ndarray:
    """Map each period to the earliest one connected to it by shared entities, using union-find."""

    def union(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        while (is_disjoint := roots[a] != roots[b]).any():
            a = roots[a[is_disjoint]]
            b = roots[b[is_disjoint]]
            np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
            while (roots[roots] != roots).any():
                roots = roots[roots]
        return roots

    def find_local_components(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        roots = np.arange(num_periods)
        for batch in batches:
            roots = union(roots, *(column.to_numpy() for column in batch.columns))
        yield pa.record_batch({"a": np.arange(num_periods), "b": roots})

    edges_df = panels.select(F.col("cells")[0]["at"], F.explode("cells.at")).toDF(
        "a", "b"
    )
    root_edges = (
        edges_df.mapInArrow(find_local_components, "a bigint, b bigint")
        .filter("a != b")
        .distinct()
        .toArrow()
    )
    return union(
        np.arange(num_periods), *(column.to_numpy() for column in root_edges.columns)
    )
