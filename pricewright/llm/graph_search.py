"""Approximate nearest neighbour search by cosine similarity over an NN-descent graph.

Each vector starts with random links. Every iteration uses Spark joins to gather each node's
neighbourhood (its forward and reverse neighbours) and compares the members pairwise, since a
neighbour's neighbour is likely a neighbour (Dong et al., "Efficient K-Nearest Neighbor Graph
Construction for Generic Similarity Measures", 2011). Queries run a greedy beam search over the
graph, one join per hop. The graph stays distributed and is never collected or broadcast.

A link is packed into one long, with the distance in the high bits and the node id in the low bits,
so links sort by distance. Distances use unit vectors quantised to 16 bits, which halves the shuffle
size and makes a pair's distance identical across tasks. Final scores use the original vectors.
"""

import math
import warnings
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewright.llm.arrays import (
    to_byte_buffer,
    from_byte_buffer,
    build_list_array,
    positions_within_runs,
    chunk_row_ranges,
)
from pricewright.llm.recall import SAMPLED_QUERIES, true_nearest
from pricewright.llm.tables import SHUFFLE_CLEANUP_CONF, staged
from pricewright.llm.vectors import (
    select_top_k_matches,
    count_and_width,
    select_nonzero_vectors,
    to_normalized_matrix,
    limit_duplicate_vectors,
)
from pricewright.operators.joins import lookup_join
from pricewright.operators.ordering import with_row_number
from pricewright.session import checkpoint, settings, get_shuffle_partitions

NODE_BITS = 40
NODE_MASK = 2**NODE_BITS - 1
QUANTISATION_SCALE = 32767
DISTANCE_SCALE = 64
# Sentinel for a link whose distance has not been computed. It sorts after every scored link.
UNKNOWN_DISTANCE = (2**23 - 1) << NODE_BITS
# Maximum candidates a node gets from each neighbourhood it belongs to, nearest first.
CANDIDATES_PER_MEMBER = 4
# Graph construction stops once an iteration updates at most this fraction of the links.
CONVERGENCE_THRESHOLD = 0.1
# Wider beams use more entry points, since the target cluster may have no incoming links.
MIN_ENTRY_POINTS, BEAM_PER_ENTRY_POINT = 16, 8
VALUES_PER_CHUNK = 1 << 18
CHUNKS_PER_FLUSH = 128

# Parallel arrays of owner ids and their candidate links.
CandidateLinks = tuple[np.ndarray, np.ndarray]


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    degree: int = 32,
    beam: int = 128,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    min_recall: float = 0.93,
    max_beam: int = 4_096,
    sample_size: int = SAMPLED_QUERIES,
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, ``rank``, ``vec_id``, ``score``.

    The score is double-precision cosine similarity. Raising ``degree`` (links per node) or ``beam``
    (nodes kept per query) increases recall and cost. A query never matches its own id and gets all
    candidates if there are fewer than ``k``. Ties go to the smaller id. Rows are dropped if the id,
    the vector or a component is null, a component is not finite, or the vector is all zeros.
    Duplicate ids keep their smallest vector, and short vectors are zero-padded. Other columns are
    ignored. If either input is empty, so is the result.

    With a fixed beam, recall drops as the table grows. Up to ``sample_size`` queries are therefore
    also answered by brute force, and the beam doubles until recall on them reaches ``min_recall``.
    The default leaves a margin above 0.9 for sampling error. If recall is still too low at
    ``max_beam``, that result is returned with a warning reporting the recall.
    """
    graph = build_neighbour_graph(candidates, k, degree, id_col, vector_col)
    valid_queries, valid_candidates = (
        select_nonzero_vectors(df, id_col, vector_col) for df in (queries, candidates)
    )
    ground_truth = true_nearest(valid_queries, valid_candidates, k, sample_size)
    while True:
        neighbours = staged(
            graph.search(queries, beam, id_col, vector_col), "neighbours"
        )
        recall = ground_truth.recall(neighbours)
        if recall >= min_recall:
            return neighbours
        if beam >= max_beam:
            message = f"recall is {recall:.3f} with a beam of {beam}; raise degree or max_beam"
            warnings.warn(message, stacklevel=2)
            return neighbours
        beam = min(2 * max(beam, k + 1), max_beam)


@dataclass(frozen=True)
class NeighbourGraph:
    """A k-NN graph with one node per distinct vector. Neighbourhoods store quantised vectors."""

    nodes: DataFrame
    neighbourhoods: DataFrame
    count: int
    width: int
    k: int

    def search(
        self,
        queries: DataFrame,
        beam: int = 128,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
    ) -> DataFrame:
        """Run a beam search for each query. See ``nearest_neighbours`` for the output.

        The search starts from random entry points, plus the query's own node if it is in the graph.
        Each hop expands the nodes that just entered the query's top ``beam``, until there are none.
        Queries with identical vectors share one search.
        """
        queries = staged(select_nonzero_vectors(queries, id_col, vector_col), "queries")
        distinct_queries = queries.groupBy("vector").agg(F.min("vec_id").alias("owner"))
        distinct_queries = staged(
            distinct_queries.join(self.nodes.drop("ids"), "vector", "left"), "walkers"
        )
        random_nodes = _sample_stratified_nodes(
            max(MIN_ENTRY_POINTS, beam // BEAM_PER_ENTRY_POINT), self.count
        )
        entry_points = F.concat(random_nodes, F.array_compact(F.array("node")))
        state = _init_search_state(distinct_queries, entry_points, self.width)
        frontier_size = self.count
        while frontier_size:
            frontier = state.select(
                "owner",
                "code",
                "bar",
                F.explode(_extract_node_ids("fresh")).alias("hub"),
            )
            expanded = self.neighbourhoods.join(frontier.hint("shuffle_hash"), "hub")
            state, frontier_size = _update_neighbours(
                state,
                expanded,
                _find_query_candidates,
                self.width,
                max(beam, self.k + 1),
            )

        # Quantisation can reorder near ties, so rerank a larger shortlist by exact score.
        shortlist = F.explode(
            _extract_node_ids(F.slice("links", 1, 4 * (self.k + 1)))
        ).alias("node")
        match = F.struct("ids", _cosine(F.col("query"), F.col("vector")).alias("score"))
        matches = (
            state.join(
                distinct_queries.select("owner", F.col("vector").alias("query")),
                "owner",
            )
            .select("query", shortlist)
            .join(self.nodes, "node")
            .groupBy("query")
            .agg(F.collect_list(match))
            .toDF("vector", "matches")
        )
        pairs = (
            lookup_join(queries, matches, "vector")
            .select(F.col("vec_id").alias("query_id"), F.inline("matches"))
            .withColumn("vec_id", F.explode("ids"))
        )
        return select_top_k_matches(pairs.filter("vec_id != query_id"), self.k)


def build_neighbour_graph(
    candidates: DataFrame,
    k: int,
    degree: int = 32,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> NeighbourGraph:
    """Index the candidates for top-``k`` search. Duplicate vectors share a node."""
    distinct_vectors = (
        limit_duplicate_vectors(
            select_nonzero_vectors(candidates, id_col, vector_col), k
        )
        .groupBy("vector")
        .agg(F.collect_list("vec_id").alias("ids"), F.min("vec_id").alias("first_id"))
    )
    nodes = staged(
        with_row_number(distinct_vectors, "node", ["first_id"]).drop("first_id"),
        "nodes",
    )
    n_nodes, width = count_and_width(nodes)
    owners = nodes.withColumnRenamed("node", "owner")
    graph = staged(
        _init_search_state(owners, _sample_stratified_nodes(degree, n_nodes), width),
        "links",
    )
    n_updated = math.inf
    while n_updated > CONVERGENCE_THRESHOLD * degree * n_nodes:
        graph, n_updated = _update_neighbours(
            graph,
            _build_neighbourhoods(graph, degree),
            _local_join_candidates,
            width,
            degree,
        )
    # With AQE disabled the checkpoint preserves its partitioning, avoiding a reshuffle on each hop.
    with settings(
        nodes.sparkSession,
        SHUFFLE_CLEANUP_CONF | {"spark.sql.adaptive.enabled": "false"},
    ):
        neighbourhoods = checkpoint(_build_neighbourhoods(graph, degree))
    return NeighbourGraph(nodes, neighbourhoods, n_nodes, width, k)


def _extract_node_ids(links: Column | str) -> Column:
    return F.transform(links, lambda link: link.bitwiseAND(NODE_MASK))


def _sample_stratified_nodes(n_samples: int, n_nodes: int) -> Column:
    """Per ``owner``, sample one node from each of ``n_samples`` equal ranges, or all if fewer."""
    n_strata = max(1, min(n_samples, n_nodes))

    def sample_node(stratum: Column) -> Column:
        start, stop = (
            F.floor((stratum + offset).cast("long") * n_nodes / n_strata)
            for offset in (0, 1)
        )
        return (
            1
            + start
            + F.pmod(F.xxhash64("owner", stratum), F.greatest(stop - start, F.lit(1)))
        )

    return F.transform(F.sequence(F.lit(0), F.lit(n_strata - 1)), sample_node)


def _init_search_state(owners: DataFrame, nodes: Column, width: int) -> DataFrame:
    """Build the initial search state for each ``owner`` (a graph node or a query).

    ``code`` is the quantised unit vector, ``links`` the best links so far, ``fresh`` the links added
    in the last iteration, and ``bar`` the exclusive upper bound for accepting a new link.
    """

    def quantise(vectors: pa.Array) -> pa.Array:
        codes = np.rint(
            QUANTISATION_SCALE * to_normalized_matrix(vectors, width)
        ).astype(np.int16)
        return from_byte_buffer(
            codes.ravel(), 2 * width * np.arange(len(codes) + 1), pa.binary()
        )

    links = F.transform(nodes, lambda node: node + UNKNOWN_DISTANCE)
    return owners.select(
        "owner",
        F.arrow_udf(quantise, "binary")("vector").alias("code"),
        links.alias("links"),
        links.alias("fresh"),
        F.lit(UNKNOWN_DISTANCE).alias("bar"),
    )


def _update_neighbours(
    state: DataFrame,
    neighbourhoods: DataFrame,
    find_candidates: Callable[[pa.RecordBatch, int], CandidateLinks],
    width: int,
    max_links: int,
) -> tuple[DataFrame, int]:
    """Merge candidates into each owner's top ``max_links``; return the state and new link count.

    Tasks buffer their candidates and emit only the best, so a popular owner doesn't cause skew.
    """

    def generate_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        candidate_chunks = (
            find_candidates(chunk, width) for chunk in _iter_chunks(batches, width)
        )
        while buffered := list(islice(candidate_chunks, CHUNKS_PER_FLUSH)):
            yield _select_top_candidates(
                *map(np.concatenate, zip(*buffered)), max_links
            )

    candidates = neighbourhoods.mapInArrow(
        generate_candidates, "owner long, offers array<long>"
    )
    candidates = candidates.repartition(
        get_shuffle_partitions(state.sparkSession), "owner"
    ).groupBy("owner")
    candidates = candidates.agg(F.flatten(F.collect_list("offers")).alias("offers"))
    scored_links = F.filter("links", lambda link: link < UNKNOWN_DISTANCE)
    all_links = F.array_union(scored_links, F.coalesce("offers", F.array()))
    merged = state.join(candidates, "owner", "left").withColumn(
        "best", F.slice(F.sort_array(all_links), 1, max_links)
    )
    updated = merged.select(
        "owner",
        "code",
        F.col("best").alias("links"),
        F.array_except("best", "links").alias("fresh"),
        F.coalesce(F.get("best", max_links - 1), F.lit(UNKNOWN_DISTANCE)).alias("bar"),
    )
    updated = staged(updated, "links")
    return updated, updated.agg(F.sum(F.size("fresh"))).first()[0] or 0


def _build_neighbourhoods(graph: DataFrame, degree: int) -> DataFrame:
    """Group each ``hub`` node with its nearest 2 * degree forward and reverse neighbours.

    Each task limits a hub's links before the shuffle, so a node with a high in-degree doesn't
    become a hot key.
    """
    links = graph.select(
        "owner", "fresh", F.explode(F.array_append("links", F.col("owner")))
    )
    link, owner = F.col("col"), F.col("owner")
    target = link.bitwiseAND(NODE_MASK)
    bidirectional_links = links.select(
        F.stack(F.lit(2), owner, link, target, link - target + owner).alias(
            "hub", "link"
        ),
        F.array_contains("fresh", link).alias("is_fresh"),
    )
    distance_rank = F.dense_rank().over(Window.partitionBy("hub").orderBy("link"))
    members = (
        bidirectional_links.withColumn("nearness", distance_rank)
        .filter(F.col("nearness") <= 2 * degree + 1)
        .groupBy("hub", F.col("link").bitwiseAND(NODE_MASK).alias("owner"))
        .agg(F.bool_or("is_fresh").alias("is_fresh"))
        .join(graph.select("owner", "code", "bar").hint("shuffle_hash"), "owner")
    )
    by_hub = members.repartition(
        get_shuffle_partitions(graph.sparkSession), "hub"
    ).groupBy("hub")
    return by_hub.agg(
        F.collect_list(F.struct("owner", "code", "bar", "is_fresh")).alias("members")
    )


def _dot(a: Column, b: Column) -> Column:
    products = F.zip_with(a, b, lambda x, y: F.coalesce(x * y, F.lit(0.0)))
    return F.aggregate(products, F.lit(0.0), lambda total, product: total + product)


def _cosine(a: Column, b: Column) -> Column:
    return F.try_divide(_dot(a, b), F.sqrt(_dot(a, a)) * F.sqrt(_dot(b, b)))


def _decode_directions(codes: pa.Array, width: int) -> np.ndarray:
    return to_byte_buffer(codes)[0].view(np.int16).reshape(-1, width).astype(float)


def _pack_links(squared_distances: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    return (np.sqrt(squared_distances) * DISTANCE_SCALE).astype(
        np.int64
    ) << NODE_BITS | nodes


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        offsets = batch["members"].offsets.to_numpy()
        for start, stop in chunk_row_ranges(
            offsets, VALUES_PER_CHUNK // max(width, 64)
        ):
            yield batch[start:stop]


def _select_top_candidates(
    owners: np.ndarray, links: np.ndarray, max_links: int
) -> pa.RecordBatch:
    order = np.lexsort((links, owners))
    owners, links = owners[order], links[order]
    is_first = (np.diff(owners, prepend=0) != 0) | (np.diff(links, prepend=-1) != 0)
    owners, counts = np.unique(owners[is_first], return_counts=True)
    top_links = links[is_first][positions_within_runs(counts) < max_links]
    return pa.record_batch(
        {
            "owner": owners,
            "offers": build_list_array(top_links, np.minimum(counts, max_links)),
        }
    )


def _local_join_candidates(step: pa.RecordBatch, width: int) -> CandidateLinks:
    """Find each member's nearest candidates in its neighbourhood, skipping old-old pairs."""
    sizes = step["members"].value_lengths().to_numpy()
    members = step["members"].flatten()
    is_member = np.arange(sizes.max()) < sizes[:, None]
    member_idx = np.cumsum(is_member).reshape(is_member.shape) - 1
    nodes, thresholds = (members.field(name).to_numpy() for name in ("owner", "bar"))
    is_fresh = members.field("is_fresh").to_numpy(zero_copy_only=False)
    vectors = _decode_directions(members.field("code"), width)
    squared_norms = np.einsum("ij,ij->i", vectors, vectors)
    padded_vectors = vectors[member_idx]

    # Distance matrix with one row per member and one column per slot in its padded neighbourhood.
    hub_idx, slot_idx = np.nonzero(is_member)
    rows = np.arange(len(nodes))
    partial_distances = np.where(is_member, squared_norms[member_idx], math.inf)[
        hub_idx
    ]
    partial_distances -= (
        2 * (padded_vectors @ padded_vectors.transpose(0, 2, 1))[is_member]
    )
    partial_distances[~is_fresh] += np.where(is_fresh[member_idx], 0, math.inf)[
        hub_idx[~is_fresh]
    ]
    partial_distances[rows, slot_idx] = math.inf
    links = np.full((len(nodes), CANDIDATES_PER_MEMBER), UNKNOWN_DISTANCE)
    for candidate_links in links.T:
        nearest_slot = partial_distances.argmin(axis=1)
        squared_distances = partial_distances[rows, nearest_slot] + squared_norms
        found = squared_distances < math.inf
        candidate_links[found] = _pack_links(
            squared_distances[found], nodes[member_idx[hub_idx, nearest_slot]][found]
        )
        partial_distances[rows, nearest_slot] = math.inf
    is_better = links < thresholds[:, None]
    return np.repeat(nodes, is_better.sum(axis=1)), links[is_better]


def _find_query_candidates(step: pa.RecordBatch, width: int) -> CandidateLinks:
    """Return each query's links to neighbourhood members that fall below its ``bar`` threshold."""
    sizes = step["members"].value_lengths().to_numpy()
    members = step["members"].flatten()
    row_idx = np.repeat(np.arange(len(step)), sizes)
    deltas = (
        _decode_directions(members.field("code"), width)
        - _decode_directions(step["code"], width)[row_idx]
    )
    links = _pack_links(
        np.einsum("ij,ij->i", deltas, deltas), members.field("owner").to_numpy()
    )
    is_better = links < step["bar"].to_numpy()[row_idx]
    return step["owner"].to_numpy()[row_idx[is_better]], links[is_better]
