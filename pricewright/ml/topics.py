"""Latent Dirichlet allocation (LDA) for large corpora, without shuffling documents in training.

Initialization, iterations and final inference match Spark ML's EM optimizer, so both find the same
topics. Each iteration here shuffles only the per-partition topic-term counts.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.ml.blocks import (
    sparse_entry_columns,
    flatten_sparse_entries,
    to_blocks,
)
from pricewright.session import get_shared_folder

PASSES_PER_CHECKPOINT = 25
# A document has converged once the mean absolute change in its topic counts is at most this.
INFERENCE_TOLERANCE = 1e-3


class DocumentTermCounts(NamedTuple):
    """Sparse term counts with ``sizes`` entries per document; ``places`` indexes into ``terms``."""

    sizes: np.ndarray
    terms: np.ndarray
    places: np.ndarray
    counts: np.ndarray


class TopicAssignment(NamedTuple):
    """A block's expected token counts for each topic, by document and by term."""

    texts: DocumentTermCounts
    by_text: np.ndarray
    by_term: np.ndarray


def fit_topics(
    counts_df: DataFrame,
    vocab_size: int,
    num_topics: int,
    num_iterations: int,
    concentration: float,
    seed: int,
) -> np.ndarray:
    """Fit LDA on the term count vectors in ``features`` and return the topic-term count matrix."""
    sc = counts_df.sparkSession.sparkContext
    prior = concentration - 1

    def init_assignments(
        partition_id: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[TopicAssignment]:
        rng = _Rand48(seed + partition_id)
        for batch in batches:
            sizes, slots, counts = flatten_sparse_entries(batch)
            unique_terms, term_indices = np.unique(slots, return_inverse=True)
            docs = DocumentTermCounts(
                sizes,
                unique_terms,
                _downcast_integers(term_indices),
                _downcast_integers(counts),
            )
            yield _assign_topics(
                docs, rng.take(len(slots) * num_topics).reshape(-1, num_topics).T
            )

    def update_assignment(
        weights: Broadcast, previous: TopicAssignment
    ) -> TopicAssignment:
        docs = previous.texts
        topic_weights = weights.value.take(docs.terms, axis=1).take(docs.places, axis=1)
        topic_weights *= (previous.by_text + prior).repeat(docs.sizes, axis=1)
        return _assign_topics(docs, topic_weights)

    def sum_partition(
        assignments: Iterator[TopicAssignment],
    ) -> Iterator[tuple[int, np.ndarray]]:
        sums = np.zeros((num_topics, vocab_size))
        for assignment in assignments:
            sums[:, assignment.texts.terms] += assignment.by_term
        return enumerate(sums)

    def collect_topic_term_counts(state: RDD) -> np.ndarray:
        sums = (
            state.mapPartitions(sum_partition)
            .reduceByKey(np.add, num_topics)
            .collectAsMap()
        )
        return np.array([sums[topic] for topic in range(num_topics)])

    get_shared_folder(counts_df.sparkSession)
    non_empty_df = counts_df.select(*sparse_entry_columns()).filter(F.size("slots") > 0)
    state = to_blocks(non_empty_df, init_assignments).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    topic_term_counts = collect_topic_term_counts(state)
    for iteration in range(1, num_iterations + 1):
        smoothed = topic_term_counts + prior
        weights = sc.broadcast(smoothed / smoothed.sum(axis=1, keepdims=True))
        prev_state = state
        state = prev_state.map(partial(update_assignment, weights)).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        if iteration % PASSES_PER_CHECKPOINT == 0:
            state.checkpoint()
        topic_term_counts = collect_topic_term_counts(state)
        prev_state.unpersist()
        weights.unpersist()
    state.unpersist()
    return topic_term_counts


def infer_topic_distributions(
    counts_df: DataFrame, key: str, topic_term_counts: np.ndarray, concentration: float
) -> DataFrame:
    """Return ``key, mix``: topic proportions by variational inference, 0 for empty documents."""
    exp_elog_beta = np.exp(
        _digamma(topic_term_counts)
        - _digamma(topic_term_counts.sum(axis=1, keepdims=True))
    )
    weights = counts_df.sparkSession.sparkContext.broadcast(exp_elog_beta)
    num_topics = len(topic_term_counts)

    def infer_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, slots, counts = flatten_sparse_entries(batch)
            distributions = np.zeros((len(sizes), num_topics))
            active_docs = np.flatnonzero(sizes)
            gamma = np.ones((num_topics, len(active_docs)))
            sizes = sizes[active_docs]
            while len(active_docs):
                exp_elog_theta = np.exp(_digamma(gamma) - _digamma(gamma.sum(axis=0)))
                topic_weights = weights.value.take(
                    slots, axis=1
                ) * exp_elog_theta.repeat(sizes, axis=1)
                topic_weights *= counts / (topic_weights.sum(axis=0) + 1e-100)
                new_gamma = _sum_per_document(topic_weights, sizes) + concentration
                distributions[active_docs] = (new_gamma / new_gamma.sum(axis=0)).T
                is_active = np.abs(new_gamma - gamma).mean(axis=0) > INFERENCE_TOLERANCE
                entry_mask = is_active.repeat(sizes)
                active_docs = active_docs[is_active]
                sizes = sizes[is_active]
                gamma = new_gamma.compress(is_active, 1)
                slots = slots[entry_mask]
                counts = counts[entry_mask]
            offsets = np.arange(0, distributions.size + 1, num_topics, np.int32)
            distribution_array = pa.ListArray.from_arrays(
                offsets, distributions.ravel()
            )
            yield pa.record_batch({key: batch[key], "mix": distribution_array})

    schema = f"{key} {dict(counts_df.dtypes)[key]}, mix array<double>"
    return counts_df.select(key, *sparse_entry_columns()).mapInArrow(
        infer_partition, schema
    )


def _assign_topics(
    docs: DocumentTermCounts, topic_weights: np.ndarray
) -> TopicAssignment:
    """Split each entry's count across topics in proportion to its column of ``topic_weights``."""
    topic_weights *= docs.counts / topic_weights.sum(axis=0)
    term_indices = docs.places.astype(np.intp)
    by_term = np.array(
        [np.bincount(term_indices, weights) for weights in topic_weights]
    )
    return TopicAssignment(docs, _sum_per_document(topic_weights, docs.sizes), by_term)


def _sum_per_document(entries: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return np.add.reduceat(entries, sizes.cumsum() - sizes, axis=1)


def _downcast_integers(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(int(values.max())))


def _digamma(x: np.ndarray) -> np.ndarray:
    """Approximate digamma using the asymptotic series at ``x + 6`` and the recurrence relation."""
    shifted = x + 6
    inv_sq = 1 / (shifted * shifted)
    series = (
        np.log(shifted)
        - 0.5 / shifted
        - inv_sq * (1 / 12 - inv_sq * (1 / 120 - inv_sq / 252))
    )
    return series - sum(1 / (x + step) for step in range(6))


class _Rand48:
    """Port of ``java.util.Random.nextDouble``, so a seed gives the same topics as in Spark ML."""

    FACTOR, INCREMENT, MASK = 0x5DEECE66D, 11, 2**48 - 1

    def __init__(self, seed: int):
        self.state = np.uint64((seed ^ self.FACTOR) & self.MASK)

    def take(self, count: int) -> np.ndarray:
        powers = np.full(2 * count, self.FACTOR, np.uint64).cumprod()
        states = (
            powers * self.state + (powers.cumsum() - powers + 1) * self.INCREMENT
        ) & self.MASK
        self.state = states[-1]
        return ((states[::2] >> 22 << 27) + (states[1::2] >> 21)) / 2.0**53
