"""Hamming-distance self-join of 64-bit fingerprints, using a tree index in Gray code order.

Adjacent fingerprints in Gray order share most of their leading bits. Each tree node stores the
bits common to all fingerprints in its subtree as a mask and a pattern, so masks grow with depth.
If two nodes' common bits already differ by more than the maximum distance, all pairs between their
subtrees are pruned (Tang et al., "Efficient Processing of Hamming-Distance-Based Similarity-Search
Queries Over MapReduce", 2015).

When split into b blocks, fingerprints within d bits match in at least b - d blocks. Each such
combination of blocks is the key of one tree, built over the fingerprints permuted to put that key
first. Within a tree, any mismatch in the key is enough to prune. Spark joins traverse the upper
levels down to pairs of fixed-size pages, and tasks traverse the rest locally. A dense cluster is
therefore spread over as many tasks as it has page pairs.
"""

import math
from collections.abc import Iterator
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.llm.tables import staged
from pricewright.operators.ordering import with_row_number
from pricewright.session import get_shuffle_partitions

BITS = 64
PAGE_SIZE = 2048
# Children per node above the page level and within a page, respectively.
UPPER_FANOUT = 32
LOWER_FANOUT = 4
PAIRS_PER_CHUNK = 16_384

Level = tuple[np.ndarray, np.ndarray]


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int,
    page_size: int = PAGE_SIZE,
    n_blocks: int = 0,
) -> DataFrame:
    """Return edges (``a``, ``b``) between distinct ``fingerprint``s within ``max_distance`` bits.

    The edges have the same connected components as the full set of matching pairs, but each page
    pair emits at most one edge per fingerprint. ``n_blocks`` affects only performance, and by
    default is chosen from the number of fingerprints.
    """
    if not 0 <= max_distance < (n_blocks or BITS) <= BITS:
        raise ValueError(f"need 0 <= max_distance < blocks <= {BITS}")
    n_blocks = n_blocks or choose_block_count(
        fingerprints.count() / page_size, max_distance
    )
    pages = staged(
        _build_pages(fingerprints, n_blocks, max_distance, page_size),
        "fingerprint-pages",
    )
    left = pages.select(
        F.col("node").alias("a"), "key_mask", F.col("codes").alias("left")
    )
    right = pages.select(F.col("node").alias("b"), F.col("codes").alias("right"))
    page_pairs = (
        _find_candidate_page_pairs(pages, max_distance).join(left, "a").join(right, "b")
    )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key_mask, *sides in zip(*batch.columns):
                codes = [side.values.to_numpy().view(np.uint64) for side in sides]
                edges = link_pages(*codes, key_mask.as_py() % 2**BITS, max_distance)
                yield pa.record_batch(
                    [endpoints.view(np.int64) for endpoints in edges], ["a", "b"]
                )

    repartitioned = page_pairs.repartition(
        get_shuffle_partitions(page_pairs.sparkSession), "a", "b"
    )
    return repartitioned.select("key_mask", "left", "right").mapInArrow(
        find_edges, "a long, b long"
    )


def choose_block_count(n_pages: float, max_distance: int) -> int:
    """Choose the block count that best trades off tree count against same-key page comparisons."""

    def estimate_cost(n_blocks: int) -> float:
        key_bits = BITS * (n_blocks - max_distance) / n_blocks
        return math.comb(n_blocks, max_distance) * (2 + n_pages / 2**key_bits)

    return min(range(max_distance + 1, BITS + 1), key=estimate_cost)


def gray_rank(code: Column) -> Column:
    """Return a code's rank in the reflected Gray sequence, offset to sort as a signed long."""
    shifts = F.array(*[F.lit(2**power) for power in range(6)])
    rank = F.aggregate(
        shifts,
        code,
        lambda acc, shift: acc.bitwiseXOR(_shift_right_unsigned(acc, shift)),
    )
    return rank.bitwiseXOR(-(2 ** (BITS - 1)))


def _shift_right_unsigned(value: Column, bits: Column) -> Column:
    return F.call_function("shiftrightunsigned", value, bits)


def _tree_permutations(
    value: Column, n_blocks: int, max_distance: int
) -> Iterator[Column]:
    """Yield one struct per tree: its id, its key mask, and the value permuted key bits first."""
    bounds = list(pairwise(BITS * block // n_blocks for block in range(n_blocks + 1)))
    for tree_id, key in enumerate(combinations(bounds, n_blocks - max_distance)):
        permuted = F.lit(0).cast("long")
        for low, high in sorted(bounds, key=lambda block: block not in key):
            block = F.shiftrightunsigned(
                F.shiftleft(value, BITS - high), BITS - high + low
            )
            permuted = F.shiftleft(permuted, high - low).bitwiseOR(block)
        key_mask = np.uint64(sum(2**high - 2**low for low, high in key)).view(np.int64)
        yield F.struct(
            F.lit(tree_id).alias("tree"),
            F.lit(int(key_mask)).cast("long").alias("key_mask"),
            permuted.alias("arranged"),
        )


def _build_pages(
    fingerprints: DataFrame, n_blocks: int, max_distance: int, page_size: int
) -> DataFrame:
    """Sort the fingerprints by Gray rank within each tree and split them into numbered pages."""
    code = F.col("code")
    codes = fingerprints.select(F.col("fingerprint").alias("code"))
    entries = codes.select(
        code, F.inline(F.array(*_tree_permutations(code, n_blocks, max_distance)))
    )
    ranked = entries.withColumn("rank", gray_rank(F.col("arranged"))).drop("arranged")
    numbered = with_row_number(ranked, "place", ["tree", "rank"])
    # Offset by the tree id so adjacent trees don't share a page id at their boundary.
    page_id = F.floor((F.col("place") - 1) / page_size) + F.col("tree")
    key = F.call_function("shiftright", F.col("rank"), BITS - F.bit_count("key_mask"))
    return numbered.groupBy("tree", "key_mask", page_id.alias("node")).agg(
        F.sort_array(F.collect_list(F.struct("rank", code)))["code"].alias("codes"),
        F.bit_and(code).alias("ones"),
        F.bit_and(F.bitwise_not(code)).alias("zeros"),
        F.min(key).alias("first_key"),
        F.max(key).alias("last_key"),
    )


def _find_candidate_page_pairs(pages: DataFrame, max_distance: int) -> DataFrame:
    """Traverse each tree top-down to find page pairs ``a`` <= ``b`` that may contain a match."""
    max_page_id = pages.agg(F.max("node")).first()[0] or 0
    spans = [1]
    while spans[-1] * UPPER_FANOUT <= max_page_id:
        spans.append(spans[-1] * UPPER_FANOUT)
    x, y = F.col("x"), F.col("y")
    diff_bits = x.ones.bitwiseAND(y.zeros).bitwiseOR(x.zeros.bitwiseAND(y.ones))
    may_match = (x.last_key >= y.first_key) & (F.bit_count(diff_bits) <= max_distance)

    pairs = pages.select("tree", F.lit(0).alias("a"), F.lit(0).alias("b")).distinct()
    for span in reversed(spans):
        nodes = pages.groupBy("tree", F.floor(F.col("node") / span).alias("node")).agg(
            F.bit_and("ones").alias("ones"),
            F.bit_and("zeros").alias("zeros"),
            F.min("first_key").alias("first_key"),
            F.max("last_key").alias("last_key"),
        )
        children = nodes.select(
            "tree", F.floor(F.col("node") / UPPER_FANOUT), F.struct("*")
        )
        pairs = (
            pairs.join(children.toDF("tree", "a", "x"), ["tree", "a"])
            .join(children.toDF("tree", "b", "y"), ["tree", "b"])
            .filter((x.node <= y.node) & may_match)
            .select("tree", x.node.alias("a"), y.node.alias("b"))
        )
    return pairs


def link_pages(
    left: np.ndarray, right: np.ndarray, key_mask: int, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a spanning forest of the same-key fingerprint matches between two pages."""
    codes, inverse = np.unique(np.concatenate([left, right]), return_inverse=True)
    roots = np.arange(len(codes))
    for a, b in _find_close_pairs(left, right, key_mask, max_distance):
        roots = _union_sets(roots, inverse[a], inverse[len(left) + b])
    has_parent = roots != np.arange(len(codes))
    return codes[has_parent], codes[roots[has_parent]]


def _find_close_pairs(
    left: np.ndarray, right: np.ndarray, key_mask: int, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield matching index pairs by traversing both pages' trees depth-first in bounded chunks."""
    levels = [((left, ~left), (right, ~right))]
    while max(len(ones) for ones, _ in levels[-1]) > 1:
        levels.append(tuple(map(_build_parent_level, levels[-1])))
    offsets_a, offsets_b = np.divmod(np.arange(LOWER_FANOUT**2), LOWER_FANOUT)
    stack = [(len(levels) - 1, np.zeros(1, int), np.zeros(1, int))]
    while stack:
        height, a, b = stack.pop()
        (ones_a, zeros_a), (ones_b, zeros_b) = levels[height]
        in_bounds = (a < len(ones_a)) & (b < len(ones_b))
        a, b = a[in_bounds], b[in_bounds]
        diff_bits = ones_a[a] & zeros_b[b] | zeros_a[a] & ones_b[b]
        same_key = diff_bits & np.uint64(key_mask) == 0
        is_close = same_key & (np.bitwise_count(diff_bits) <= max_distance)
        a, b = a[is_close], b[is_close]
        if height == 0:
            yield a, b
            continue
        for start in range(0, len(a), PAIRS_PER_CHUNK):
            children_a = (
                a[start : start + PAIRS_PER_CHUNK, None] * LOWER_FANOUT + offsets_a
            )
            children_b = (
                b[start : start + PAIRS_PER_CHUNK, None] * LOWER_FANOUT + offsets_b
            )
            stack.append((height - 1, children_a.ravel(), children_b.ravel()))


def _build_parent_level(level: Level) -> Level:
    """Build the parent level by ANDing the ones and zeros masks of each group of siblings."""
    first_children = np.arange(0, len(level[0]), LOWER_FANOUT)
    return tuple(np.bitwise_and.reduceat(masks, first_children) for masks in level)


def _union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge each pair's sets (union-find). ``roots`` maps each element to its set's minimum."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
