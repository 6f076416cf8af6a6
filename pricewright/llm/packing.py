"""Pack tokenized documents into fixed-size training sequences using minimum bin slack.

The packing plan is computed from the histogram of piece lengths, which has at most ``capacity``
entries regardless of corpus size. The plan is a list of patterns, each with the number of sequences
that use it. Spark then numbers the pieces in length order and maps each row number to a slot.

Some length distributions pack poorly: documents just over half the capacity would each occupy a
whole sequence. This is detected during planning, and the documents are split into smaller pieces.
"""

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.llm.encoding import ID_BYTES, encode_documents
from pricewright.llm.tables import staged
from pricewright.operators.ordering import with_row_number
from pricewright.session import create_local_dataframe

PIECE_ORDER = ["length", "doc_id", "start"]
SLOT_SCHEMA = (
    "length long, first long, last long, sequence long, per_sequence long, offset long"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 2048,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_overhead: float = 0.02,
    carry: Callable[[Column], Column] = lambda ids: ids,
) -> DataFrame:
    """Tokenize documents, split them into pieces and assign each piece a sequence and offset.

    Combines ``split_into_pieces`` and ``assign_pieces_to_sequences``; see those for edge cases.
    Uses the coarsest split granularity whose sequence count exceeds the minimum by at most the
    fraction ``max_overhead``. With an infinite ``max_overhead``, a document that fits in one
    sequence is never split. A finer granularity requires a second pass over the texts.

    Pass the result to ``assemble_sequences`` to build the sequences. ``carry`` transforms each
    piece's ``ids`` before anything is materialized or shuffled, e.g. when only a digest is needed.
    """

    def split_and_materialize(granularity: int) -> tuple[DataFrame, dict[int, int]]:
        pieces = split_into_pieces(
            docs, tokenizer_path, end_id, capacity, id_col, text_col, granularity
        )
        return _materialize_pieces(
            pieces.withColumn("ids", carry(F.col("ids"))), capacity
        )

    pieces, histogram = split_and_materialize(capacity)
    granularity = choose_split_granularity(histogram, capacity, max_overhead)
    if granularity < capacity:
        pieces, histogram = split_and_materialize(granularity)
    return _assign_placements(pieces, histogram, capacity)


def split_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 2048,
    id_col: str = "doc_id",
    text_col: str = "text",
    granularity: int | None = None,
) -> DataFrame:
    """Encode each document, append ``end_id``, and split it into pieces of ``capacity`` tokens.

    The remainder forms one piece, or is split every ``granularity`` tokens if that is given.

    Returns ``doc_id``, ``start``, ``length``, ``ids`` and ``doc_tokens`` for each piece. A null or
    empty text yields only ``end_id``, and long texts are never truncated. Every row is processed,
    including duplicates and rows with a null id. Other columns are ignored, and empty input
    produces empty output.
    """
    encoded = encode_documents(docs, tokenizer_path, id_col=id_col, text_col=text_col)
    with_end_token = encoded.select(
        "doc_id",
        F.concat("ids", F.lit(end_id.to_bytes(ID_BYTES, "little"))).alias("ids"),
        (F.col("n_tokens") + 1).alias("doc_tokens"),
    )
    start, total = F.col("start"), F.col("doc_tokens")
    step = F.lit(granularity or capacity)
    tail_start = total - total % capacity
    boundaries = F.array_union(
        F.sequence(F.lit(0), tail_start, F.lit(capacity)),
        F.sequence(tail_start, total, step),
    )
    starts = F.array_remove(boundaries, total)
    length = F.when(start < tail_start, capacity).otherwise(
        F.least(total - start, step)
    )
    return with_end_token.withColumn("start", F.explode(starts)).select(
        "doc_id",
        "start",
        length.alias("length"),
        F.substring("ids", ID_BYTES * start + 1, ID_BYTES * length).alias("ids"),
        "doc_tokens",
    )


def assign_pieces_to_sequences(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Set ``sequence_id`` and ``offset`` for pieces that have ``doc_id``, ``start`` and ``length``.

    Sequences are numbered from 0 and filled without gaps. Pieces of equal length are assigned slots
    in ``doc_id`` and ``start`` order, so the result does not depend on partitioning; pieces that
    tie on all three columns are interchangeable. Other columns pass through.
    """
    return _assign_placements(*_materialize_pieces(pieces, capacity), capacity)


def assemble_sequences(
    assigned_pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Return each ``sequence_id`` with its ``ids`` padded to ``capacity`` and piece ``lengths``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    sequences = assigned_pieces.groupBy("sequence_id").agg(pieces.alias("pieces"))
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    padded_ids = F.rpad(
        ids, ID_BYTES * capacity, F.lit(pad_id.to_bytes(ID_BYTES, "little"))
    )
    return sequences.select(
        "sequence_id", padded_ids.alias("ids"), F.col("pieces.length").alias("lengths")
    )


def choose_split_granularity(
    histogram: Mapping[int, int], capacity: int, max_overhead: float
) -> int:
    """Halve the granularity until the sequence count is within ``max_overhead`` of the minimum.

    ``max_overhead`` is a fraction of that minimum. The target is always reachable, since every
    sequence but the last has fewer unused tokens than the granularity.
    """
    min_sequences = math.ceil(
        sum(length * count for length, count in histogram.items()) / capacity
    )
    granularity = capacity
    while (
        granularity > 1
        and _count_sequences(histogram, capacity, granularity)
        > (1 + max_overhead) * min_sequences
    ):
        granularity //= 2
    return granularity


def plan_patterns(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield packing patterns (multisets of lengths) and repeat counts that cover all pieces.

    Each pattern starts with the longest remaining piece and is filled as tightly as possible. It is
    repeated until too few pieces of some length remain, which at least halves the count for that
    length, so there are fewer than ``3 * capacity`` patterns.
    """
    remaining = Counter(histogram)
    lengths = sorted(+remaining)
    while lengths:
        longest = lengths[-1]
        remaining[longest] -= 1
        pattern = find_best_fit(lengths, remaining, capacity - longest)
        remaining[longest] += 1
        pattern[longest] += 1
        repeats = min(remaining[length] // count for length, count in pattern.items())
        for length, count in pattern.items():
            remaining[length] -= repeats * count
            if not remaining[length]:
                lengths.remove(length)
        yield pattern, repeats


def find_best_fit(
    lengths: list[int], available: Mapping[int, int], free_space: int
) -> Counter:
    """Choose the pieces with the largest total length that fits in ``free_space``.

    ``lengths`` must be in ascending order. Solves bounded subset sum with a bitset, where bit s is
    set if sum s is reachable. Piece counts are split into groups of 1, 2, 4 and so on (binary
    decomposition), which can form any count. Long pieces are tried first, to save short ones for
    later gaps.
    """
    reachable = 1
    range_mask = (2 << free_space) - 1
    history = []
    for length in reversed(lengths[: bisect_right(lengths, free_space)]):
        remaining = min(available[length], free_space // length)
        group_size = 1
        while remaining:
            count = min(group_size, remaining)
            history.append((length, count, reachable))
            reachable = (reachable | reachable << length * count) & range_mask
            remaining = remaining - count
            group_size = 2 * group_size
        if reachable >> free_space:
            break
    total = reachable.bit_length() - 1
    selected = Counter()
    for length, count, reachable_before in reversed(history):
        if not reachable_before >> total & 1:
            selected[length] += count
            total -= length * count
    return selected


def _count_sequences(
    histogram: Mapping[int, int], capacity: int, granularity: int
) -> int:
    """Count the sequences needed if pieces below ``capacity`` are split at ``granularity``."""
    split_histogram = Counter()
    for length, count in histogram.items():
        step = capacity if length == capacity else granularity
        split_histogram[step] += length // step * count
        split_histogram[length % step] += count
    del split_histogram[0]
    return sum(repeats for _, repeats in plan_patterns(split_histogram, capacity))


def _materialize_pieces(
    pieces: DataFrame, capacity: int
) -> tuple[DataFrame, dict[int, int]]:
    """Stage each row as a ``piece`` struct with its sort keys, and compute the length histogram."""
    pieces = staged(pieces.select(*PIECE_ORDER, F.struct("*").alias("piece")), "pieces")
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(f"every piece must have a length from 1 to {capacity}")
    return pieces, histogram


def _assign_placements(
    pieces: DataFrame, histogram: Mapping[int, int], capacity: int
) -> DataFrame:
    slots = create_local_dataframe(
        pieces.sparkSession, _allocate_slots(histogram, capacity), SLOT_SCHEMA
    )
    with_slots = with_row_number(pieces, "number", PIECE_ORDER).join(
        F.broadcast(slots), "length"
    )
    return (
        with_slots.filter("number BETWEEN first AND last")
        .select(
            F.col("piece")
            .withField(
                "sequence_id", F.expr("sequence + (number - first) DIV per_sequence")
            )
            .withField(
                "offset", F.expr("offset + (number - first) % per_sequence * length")
            )
            .alias("piece")
        )
        .select("piece.*")
    )


def _allocate_slots(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Assign ranges of piece row numbers (1-based, ordered by length) to the packing patterns."""
    lengths = sorted(histogram)
    next_row = dict(
        zip(lengths, accumulate((histogram[size] for size in lengths), initial=1))
    )
    sequence_id = 0
    for pattern, repeats in plan_patterns(histogram, capacity):
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            first_row = next_row[length]
            next_row[length] += repeats * count
            yield length, first_row, next_row[length] - 1, sequence_id, count, offset
            offset += length * count
        sequence_id += repeats
