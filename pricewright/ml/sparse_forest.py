"""Random forest regression for large datasets where most features take their most common value.

The algorithm is the standard one: a Poisson bootstrap sample per tree, a random third of the
features per node, and the split that most reduces the squared error. Each level of all trees is one
Spark job, in which row blocks build label histograms per node and bin, which are shuffled by node.
Rows in a feature's default (most frequent) bin are skipped; that bin's sum is derived by
subtracting the other bins from the node total.

Node ``n`` of level ``d`` has the children ``n`` and ``n + 2**d``. A weighted count and its label
sum are packed into the real and imaginary parts of a complex number, so one addition updates both.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from types import SimpleNamespace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, SparkContext, StorageLevel
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.ml.blocks import (
    sparse_entry_columns,
    flatten_sparse_entries,
    to_blocks,
)
from pricewright.ml.encoder import explode_nonzero_slots
from pricewright.ml.forest_model import build_forest_model
from pricewright.operators.ordering import with_running_totals
from pricewright.session import checkpoint, run_concurrently

# Depth is capped because each task allocates memory for all 2**depth nodes of every tree.
MAX_DEPTH = 12
BINS = 32
ROWS_PER_BLOCK = 100_000
MIN_BLOCKS = 8
NODE_GROUPS_PER_BLOCK = 8
# Sized so that a chunk's node IDs and weights fit in the CPU cache.
ROWS_PER_CHUNK = 512
# Above this many nodes per level, a per-row split lookup is cheaper than splitting row bitsets.
MAX_ROW_SETS = 64
NO_SPLIT = -1


class TrainingPlan(NamedTuple):
    """State broadcast to all tasks: hyperparameters, feature bins and the levels grown so far.

    A level stores each split, per tree and node, as ``slot * BINS + bin`` of the last left bin.
    """

    trees: int
    slots_per_node: int
    bootstrap: bool
    seed: int
    thresholds: np.ndarray
    usual_bins: np.ndarray
    levels: tuple[np.ndarray, ...] = ()


class BinnedBlock(NamedTuple):
    """A block's labels, per-tree row weights, and per-feature row indices of non-default bins."""

    number: int
    labels: np.ndarray
    weights: np.ndarray
    unusual: list[dict[int, np.ndarray]]


def grow_forest(
    estimator: RandomForestRegressor, train: DataFrame, rows: int, num_features: int
) -> RandomForestRegressionModel:
    """Fit a random forest on ``rows`` vectors of ``num_features`` continuous or ordinal features.

    ``estimator`` supplies the label column, tree count, depth, seed, bootstrap flag and feature
    subset strategy ('auto' or 'all'). Sampling depends on the seed and the layout of ``train``.
    """
    size = estimator.getNumTrees(), estimator.getMaxDepth()
    ((plan, moments),) = _grow_forests(estimator, [size], train, rows, num_features)
    splits = [(level // BINS, plan.thresholds.ravel()[level]) for level in plan.levels]
    return build_forest_model(
        train.sparkSession, estimator, num_features, splits, moments
    )


def evaluate_forest_sizes(
    estimator: RandomForestRegressor,
    sizes: Sequence[tuple[int, int]],
    train: DataFrame,
    rows: int,
    num_features: int,
    test: DataFrame,
    ends: Sequence[float],
) -> list[float]:
    """Return the RMSE on ``test`` for each ``(num_trees, max_depth)`` pair in ``sizes``.

    Forests are trained as in ``grow_forest``, and predictions are clipped to the bounds in
    ``ends``. All forests are scored in a single pass over the test blocks.
    """
    sc = train.sparkSession.sparkContext
    fitted = _grow_forests(estimator, sizes, train, rows, num_features)
    forests = [
        (_broadcast_plan(sc, plan), sc.broadcast(label_sum / np.maximum(weight, 1)))
        for plan, (_, weight, label_sum, _) in fitted
    ]
    unweighted_plan = fitted[0][0]._replace(trees=0)
    blocks = _blocks(test, estimator.getLabelCol(), test.count(), unweighted_plan)
    count, *squared_errors = blocks.map(
        partial(_sum_squared_errors, forests, ends)
    ).reduce(np.add)
    return np.sqrt(np.divide(squared_errors, count)).tolist()


def _grow_forests(
    estimator: RandomForestRegressor,
    sizes: Sequence[tuple[int, int]],
    train: DataFrame,
    rows: int,
    num_features: int,
) -> list[tuple[TrainingPlan, np.ndarray]]:
    """Return the fitted plan and leaf moments for each ``(num_trees, max_depth)`` pair.

    Rows are binned and packed once. Sampling is independent of the maximum depth, so a shallow
    forest reuses the top levels of the deepest forest with the same number of trees.
    """
    # Sorting puts the greatest depth for each tree count last, so the dict keeps it.
    max_depths = dict(sorted(sizes))
    base_plan = TrainingPlan(
        max(max_depths),
        {"auto": -(-num_features // 3), "all": num_features}[
            estimator.getFeatureSubsetStrategy()
        ],
        estimator.getBootstrap(),
        estimator.getSeed(),
        *_find_bins(train, rows, num_features),
    )
    blocks = _blocks(train, estimator.getLabelCol(), rows, base_plan)

    def with_moments(plan: TrainingPlan) -> tuple[TrainingPlan, np.ndarray]:
        shared = _broadcast_plan(blocks.context, plan)
        moments = (
            blocks.flatMap(partial(_compute_leaf_moments, shared))
            .reduceByKey(np.add)
            .collectAsMap()
        )
        return plan, np.stack([moments[tree] for tree in range(plan.trees)], axis=1)

    blocks.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        levels = {
            num_trees: _grow_trees_by_level(
                blocks, base_plan._replace(trees=num_trees), depth
            )
            for num_trees, depth in max_depths.items()
        }
        return [
            with_moments(
                base_plan._replace(trees=num_trees, levels=levels[num_trees][:depth])
            )
            for num_trees, depth in sizes
        ]
    finally:
        blocks.unpersist()


def _blocks(df: DataFrame, label_col: str, rows: int, plan: TrainingPlan) -> RDD:
    """Partition ``rows`` examples into blocks of bounded size, binned according to ``plan``."""
    num_partitions = max(MIN_BLOCKS, -(-rows // ROWS_PER_BLOCK))
    indexed_df = df.select(
        F.monotonically_increasing_id().alias("row_no"),
        F.col(label_col).cast("double").alias("label"),
        *sparse_entry_columns(),
    )
    partitioned_df = indexed_df.repartition(
        num_partitions, "row_no"
    ).sortWithinPartitions("row_no")
    return to_blocks(
        partitioned_df,
        partial(_build_blocks, _broadcast_plan(df.sparkSession.sparkContext, plan)),
    )


def _grow_trees_by_level(
    blocks: RDD, plan: TrainingPlan, max_depth: int
) -> tuple[np.ndarray, ...]:
    """Choose splits level by level, until ``max_depth`` or until no split has a positive gain."""
    num_partitions = blocks.getNumPartitions()
    for depth in range(max_depth):
        shared = _broadcast_plan(blocks.context, plan)
        histograms = blocks.flatMap(
            partial(_compute_histograms, shared, num_partitions * NODE_GROUPS_PER_BLOCK)
        )
        best_splits = (
            histograms.groupByKey(num_partitions)
            .values()
            .map(partial(_find_best_splits, shared))
        )
        level = np.full(plan.trees << depth, NO_SPLIT)
        for nodes, splits in best_splits.collect():
            level[nodes] = splits
        if (level == NO_SPLIT).all():
            break
        plan = plan._replace(levels=(*plan.levels, level.reshape(plan.trees, -1)))
    return plan.levels


def _broadcast_plan(sc: SparkContext, plan: TrainingPlan) -> Broadcast:
    """Broadcast a plan's fields without its class, which executors may be unable to import."""
    return sc.broadcast(SimpleNamespace(**plan._asdict()))


def _find_bins(
    train: DataFrame, rows: int, num_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each feature's bin upper bounds and its default bin.

    Each distinct value gets its own bin; high-cardinality features use quantile bins instead.
    """
    value_col, count = "feature_value", F.col("count")
    value_counts = checkpoint(
        explode_nonzero_slots(train).groupBy("slot", value_col).count()
    )
    slot_stats = value_counts.groupBy("slot").agg(
        F.count("*").alias("values"), F.sum(count).alias("cells")
    )
    ranked_df = with_running_totals(
        value_counts, {"rank": count}, [value_col], ["slot"]
    )

    def quantile_index(rank: Column) -> Column:
        return F.floor(rank * (BINS - 1) / F.col("cells") + 0.5)

    is_quantile = quantile_index(F.col("rank")) > quantile_index(F.col("rank") - count)
    candidates_df = ranked_df.join(F.broadcast(slot_stats), "slot").filter(
        (F.col("values") < BINS) | is_quantile
    )
    counts = [{} for _ in range(num_features)]
    zero_counts = [rows] * num_features
    for row in candidates_df.collect():
        counts[row.slot][row[value_col]], zero_counts[row.slot] = (
            row["count"],
            rows - row.cells,
        )
    thresholds = np.full((num_features, BINS), np.inf)
    default_bins = np.zeros(num_features, int)
    for slot, count_by_value in enumerate(counts):
        count_by_value[0.0] = zero_counts[slot]
        bin_values = np.sort(list(count_by_value))
        thresholds[slot, : len(bin_values) - 1] = (
            bin_values[:-1] / 2 + bin_values[1:] / 2
        )
        default_bins[slot] = np.argmax([count_by_value[value] for value in bin_values])
    return thresholds, default_bins


def _build_blocks(
    shared: Broadcast, number: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[BinnedBlock]:
    plan = shared.value
    parts = [
        (batch["label"].to_numpy(False), *flatten_sparse_entries(batch))
        for batch in batches
    ]
    if not parts:
        return
    labels, sizes, slots, values = map(np.concatenate, zip(*parts))
    if not (np.isfinite(labels).all() and np.isfinite(values).all()):
        raise ValueError("labels and features must be finite")
    entry_rows = np.arange(len(labels)).repeat(sizes)
    non_default_rows = []
    for slot, entry_indices in enumerate(
        _indices_by_group(slots, len(plan.thresholds))
    ):
        thresholds = plan.thresholds[slot]
        bins = np.full(len(labels), thresholds.searchsorted(0), np.uint8)
        bins[entry_rows[entry_indices]] = thresholds.searchsorted(values[entry_indices])
        rows = np.flatnonzero(bins != int(plan.usual_bins[slot])).astype(np.int32)
        bins = bins[rows]
        non_default_rows.append(
            {int(bin_idx): rows[bins == bin_idx] for bin_idx in np.unique(bins)}
        )
    weights = np.ones((plan.trees, len(labels)), np.uint8)
    if plan.bootstrap:
        rng = np.random.default_rng([plan.seed, 0, number])
        for tree in range(plan.trees):
            weights[tree] = rng.poisson(1, len(labels))
    yield BinnedBlock(number, labels, weights, non_default_rows)


def _indices_by_group(group_ids: np.ndarray, groups: int) -> Sequence[np.ndarray]:
    order = group_ids.astype(np.min_scalar_type(groups)).argsort(kind="stable")
    return np.split(order, np.bincount(group_ids, minlength=groups).cumsum()[:-1])


def _assign_rows_to_nodes(
    plan: TrainingPlan, block: BinnedBlock
) -> Iterator[np.ndarray]:
    """For each tree, yield every row's current node, using bitsets to apply the splits."""
    num_rows = len(block.labels)
    splits = np.unique(np.concatenate([[NO_SPLIT], *map(np.ravel, plan.levels)]))
    goes_right = np.zeros((len(splits), -(-num_rows // 8)), np.uint8)
    for split_idx, split in enumerate(splits[1:].tolist(), 1):
        slot, last_left_bin = divmod(split, BINS)
        above_threshold = np.full(num_rows, plan.usual_bins[slot] > last_left_bin)
        for bin_idx, rows in block.unusual[slot].items():
            above_threshold[rows] = bin_idx > last_left_bin
        goes_right[split_idx] = np.packbits(above_threshold)
    byte_indices = np.arange(num_rows) // 8
    bit_masks = (0x80 >> np.arange(num_rows) % 8).astype(np.uint8)
    node_bitsets = np.empty((2 * MAX_ROW_SETS, goes_right.shape[1]), np.uint8)
    for tree in range(plan.trees):
        node_bitsets[0], nodes = 0xFF, np.zeros(num_rows, np.uint16)
        for level in plan.levels:
            width = level.shape[1]
            split_indices = splits.searchsorted(level[tree])
            if width <= MAX_ROW_SETS:
                left = node_bitsets[:width]
                right = node_bitsets[width : 2 * width]
                np.bitwise_and(left, goes_right[split_indices], out=right)
                left ^= right
                is_right = np.unpackbits(np.bitwise_or.reduce(right), count=num_rows)
            else:
                offsets = split_indices * goes_right.shape[1]
                is_right = (
                    goes_right.take(offsets.take(nodes) + byte_indices) & bit_masks
                ) > 0
            nodes += is_right * np.uint16(width)
        yield nodes


def _compute_histograms(
    shared: Broadcast, groups: int, block: BinnedBlock
) -> Iterator[tuple[int, tuple]]:
    """Aggregate a block by node and sampled feature's non-default bin; bin -1 is the node total."""
    plan = shared.value
    depth = len(plan.levels)
    num_features = len(plan.thresholds)
    # Out-of-bag rows are routed to an extra sentinel node, for which no feature is ever sampled.
    oob_node = plan.trees << depth
    row_stats = 1 + 1j * block.labels
    node_dtype = np.min_scalar_type(oob_node).type
    row_nodes = np.empty((plan.trees, len(row_stats)), node_dtype)
    for tree, nodes in enumerate(_assign_rows_to_nodes(plan, block)):
        oob_markers = (block.weights[tree] == 0) * node_dtype(oob_node)
        row_nodes[tree] = np.maximum(nodes + node_dtype(tree << depth), oob_markers)
    row_nodes = row_nodes.T.copy()
    weights = block.weights[: plan.trees].T.copy()

    def aggregate_bin(
        bin_id: int, rows: np.ndarray, nodes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        sums = np.zeros(oob_node, complex)
        node_mask = np.zeros(oob_node + 1, bool)
        node_mask[nodes] = True
        for start in range(0, len(rows), ROWS_PER_CHUNK):
            chunk = rows[start : start + ROWS_PER_CHUNK]
            chunk_nodes = row_nodes.take(chunk, axis=0).ravel().astype(np.intp)
            selected = np.flatnonzero(node_mask.take(chunk_nodes))
            weighted_stats = row_stats[chunk].take(selected // plan.trees)
            weighted_stats *= weights.take(chunk, axis=0).take(selected)
            np.add.at(sums, chunk_nodes.take(selected), weighted_stats)
        nodes = nodes.compress(sums.real[nodes] > 0)
        return (
            nodes.astype(np.int32),
            np.full(len(nodes), bin_id, np.int32),
            sums[nodes],
        )

    is_active = (
        np.tile(plan.levels[-1] != NO_SPLIT, 2).ravel()
        if depth
        else np.ones(plan.trees)
    )
    bin_stats = [
        aggregate_bin(-1, np.arange(len(row_stats)), np.flatnonzero(is_active))
    ]
    # Selection sampling: every block draws the same features for a node, exactly slots_per_node.
    rng = np.random.default_rng([plan.seed, 1, depth])
    remaining = is_active * plan.slots_per_node
    for slot, rows_by_bin in enumerate(block.unusual):
        nodes = np.flatnonzero(
            rng.random(len(remaining)) * (num_features - slot) < remaining
        )
        remaining[nodes] -= 1
        bin_stats += [
            aggregate_bin(slot * BINS + bin_idx, rows, nodes)
            for bin_idx, rows in rows_by_bin.items()
        ]
    nodes, bin_ids, sums = map(np.concatenate, zip(*bin_stats))
    group_ids = np.arange(len(remaining)) * groups // len(remaining)
    for group, indices in enumerate(_indices_by_group(group_ids[nodes], groups)):
        if len(indices):
            yield group, (block.number, nodes[indices], bin_ids[indices], sums[indices])


def _find_best_splits(
    shared: Broadcast, parts: Iterable[tuple]
) -> tuple[np.ndarray, np.ndarray]:
    """Merge a node group's histograms; return nodes with positive gain and their best splits."""
    default_bins = shared.value.usual_bins
    # Sum in block order so that floating-point rounding, and hence tie-breaking, is deterministic.
    sorted_parts = [arrays for _, *arrays in sorted(parts, key=lambda part: part[0])]
    nodes, bin_ids, sums = map(np.concatenate, zip(*sorted_parts))
    totals = np.zeros(nodes.max() + 1, complex)
    is_bin = bin_ids >= 0
    np.add.at(totals, nodes[~is_bin], sums[~is_bin])
    nodes = nodes[is_bin].astype(np.int64)
    bin_ids = bin_ids[is_bin]
    sums = sums[is_bin]
    pairs, entry_pairs = np.unique(
        nodes * len(default_bins) + bin_ids // BINS, return_inverse=True
    )
    (nodes, slots), pair_indices = np.divmod(pairs, len(default_bins)), np.arange(
        len(pairs)
    )
    histograms = np.zeros((len(pairs), BINS), complex)
    np.add.at(histograms.ravel(), entry_pairs * BINS + bin_ids % BINS, sums)
    histograms[pair_indices, default_bins[slots]] = totals[nodes] - histograms.sum(
        axis=1
    )

    left = histograms.cumsum(axis=1)
    right = totals[nodes, None] - left
    is_valid = (histograms.real > 0) & (right.real > 0)
    left = left[is_valid]
    right = right[is_valid]
    gains = np.zeros(histograms.shape)
    left_mean = left.imag / left.real
    right_mean = right.imag / right.real
    means_differ = ~np.isclose(left_mean, right_mean, rtol=1e-9, atol=0)
    gains[is_valid] = (
        means_differ * left.real * right.real * (left_mean - right_mean) ** 2
    )
    last_left_bin = gains.argmax(axis=1)
    max_gain = gains.max(axis=1)
    order = np.lexsort([-max_gain, nodes])
    best = order[np.unique(nodes[order], return_index=True)[1]]
    best = best[max_gain[best] > 0]
    return nodes[best], slots[best] * BINS + last_left_bin[best]


def _compute_leaf_moments(
    shared: Broadcast, block: BinnedBlock
) -> Iterator[tuple[int, np.ndarray]]:
    """For each tree, yield the row count, weight, label sum and sum of squares of every leaf."""
    plan, labels = shared.value, block.labels
    squared_labels = labels**2
    for tree, row_nodes in enumerate(_assign_rows_to_nodes(plan, block)):
        nodes, weights = row_nodes.astype(np.intp), block.weights[tree].astype(float)
        terms = (weights > 0, weights, weights * labels, weights * squared_labels)
        yield tree, np.array(
            [np.bincount(nodes, term, 2 ** len(plan.levels)) for term in terms]
        )


def _sum_squared_errors(
    forests: Sequence[tuple[Broadcast, Broadcast]],
    ends: Sequence[float],
    block: BinnedBlock,
) -> np.ndarray:
    """Return a block's row count, then the sum of squared errors per (plan, leaf means) pair."""
    sums = [len(block.labels)]
    for plan, leaf_means in forests:
        prediction_sum = sum(
            map(np.take, leaf_means.value, _assign_rows_to_nodes(plan.value, block))
        )
        sums.append(
            np.square(
                np.clip(prediction_sum / plan.value.trees, *ends) - block.labels
            ).sum()
        )
    return np.array(sums)
