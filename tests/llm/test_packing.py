"""Tests for sequence packing: best fit against brute force, and document-to-sequence round trips."""

import math
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, product

import numpy as np
import pytest
from tokenizers import Tokenizer

from pricewright.llm import packing, queries
from pricewright.session import create_local_dataframe
from pricewright.sources.tables import read_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

PIECE_SCHEMA = "doc_id long, start long, length long"


def check_sequence_lengths(pieces):
    """Assert that sequence IDs and piece offsets are contiguous, and return the sequence lengths."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    return list(sequence_lengths.values())


def test_best_fit_matches_brute_force_optimum():
    rng = random.Random(1)
    for _ in range(300):
        histogram = {
            length: rng.randrange(6) for length in sorted(rng.sample(range(1, 40), 4))
        }
        capacity = rng.randrange(100)
        counts = product(*(range(count + 1) for count in histogram.values()))
        sums = np.array(list(counts)) @ list(histogram)
        best_fit = packing.find_best_fit(list(histogram), histogram, capacity)
        assert best_fit <= Counter(histogram)
        assert sum(best_fit.elements()) == sums[sums <= capacity].max()


def test_patterns_use_fewer_sequences_than_greedy_packing():
    assert list(packing.plan_patterns({3: 2, 2: 4}, 7)) == [({3: 1, 2: 2}, 2)]


def test_pattern_count_is_bounded_for_trillions_of_pieces():
    rng = random.Random(2)
    histogram = {length: rng.randrange(10**12) // length for length in range(1, 513)}
    patterns = list(packing.plan_patterns(histogram, 512))
    packed_counts = Counter()
    for pattern, repeats in patterns:
        assert sum(pattern.elements()) <= 512
        packed_counts.update(
            {length: count * repeats for length, count in pattern.items()}
        )
    assert packed_counts == histogram
    assert len(patterns) < 3 * 512


@pytest.mark.usefixtures("as_on_a_cluster")
def test_token_ids_round_trip_through_packed_sequences(spark, word_tokenizer_path):
    rows = [
        (i, generate_prose(0, 1) if i % 3 == 0 else generate_prose(i, i % 7))
        for i in range(150)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        (200, "a " * 63),
        (201, "a " * 64),
        (202, generate_prose(1, 2_000)),
    ]
    tokenizer = Tokenizer.from_file(word_tokenizer_path)
    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "").ids, 1]
        expected.update(
            (doc_id, i, len(ids), *ids[i : i + 64]) for i in range(0, len(ids), 64)
        )

    docs_df = with_conflicting_columns(documents(spark, rows))
    packed_df = packing.pack_documents(
        docs_df, word_tokenizer_path, end_id=1, capacity=64
    )
    ids_by_position = {}
    for sequence_id, ids, lengths in packing.assemble_sequences(
        packed_df, 70_000, 64
    ).collect():
        ids = np.frombuffer(ids, "<u4").tolist()
        assert ids[sum(lengths) :] == [70_000] * (64 - sum(lengths))
        for offset, length in zip(accumulate(lengths, initial=0), lengths):
            ids_by_position[sequence_id, offset] = ids[offset : offset + length]
    pieces = packed_df.collect()
    assert max(check_sequence_lengths(pieces)) == 64
    assert expected == Counter(
        (
            piece.doc_id,
            piece.start,
            piece.doc_tokens,
            *ids_by_position[piece.sequence_id, piece.offset],
        )
        for piece in pieces
    )


@pytest.mark.parametrize(
    "histogram, max_excess, grain",
    [
        ({1_500: 1_000, 548: 1_000, 2_048: 7}, 0, 2_048),
        ({1_025: 1_000}, 0.02, 1_024),
        ({1_025: 1_000}, math.inf, 2_048),
        ({700: 1_000}, 0.03, 512),
        ({700: 2}, 0, 2_048),
        ({}, math.inf, 2_048),
    ],
)
def test_chooses_coarsest_sufficient_split_granularity(histogram, max_excess, grain):
    assert packing.choose_split_granularity(histogram, 2_048, max_excess) == grain


def test_splits_pieces_that_pack_inefficiently(spark, word_tokenizer_path):
    # Each digit is one token, so with the EOS token every text has a remainder of 1,900 or 0.
    rng = random.Random(3)
    tokenizer = Tokenizer.from_file(word_tokenizer_path)
    sizes = [1_899] * 60 + [2_047, 2_048 + 1_899]
    texts = ["".join(rng.choices("0123456789", k=size)) for size in sizes]
    ids = [np.array([*tokenizer.encode(text).ids, 1], "<u4") for text in texts]
    pieces = queries.build_packing_manifest(
        documents(spark, enumerate(texts))
    ).collect()
    packed_lengths = [0] * len(texts)
    for piece in sorted(pieces):
        assert piece.start == packed_lengths[piece.doc_id]
        packed_lengths[piece.doc_id] += piece.length
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.doc_id][piece.start :][: piece.length]
        )
    assert packed_lengths == [size + 1 for size in sizes]
    assert sum(piece.length == 2_048 for piece in pieces) == 2
    sequence_lengths = check_sequence_lengths(pieces)
    assert max(sequence_lengths) == 2_048
    assert len(sequence_lengths) <= 1.02 * math.ceil(sum(packed_lengths) / 2_048)


def test_assignment_is_independent_of_partitioning_and_extra_columns(spark):
    pieces_df = create_local_dataframe(
        spark, [(i, 0, 1 + i % 9) for i in range(200)], PIECE_SCHEMA
    )
    extra_cols = ["number", "piece", "first", "_slice"]
    extended_df = pieces_df.repartition(5).selectExpr(
        "*", *[f"-1 AS {name}" for name in [*extra_cols, "offset"]]
    )
    baseline_df = packing.assign_pieces_to_sequences(pieces_df, 16)
    result_df = packing.assign_pieces_to_sequences(extended_df, 16)
    assert collect_sorted_rows(result_df, *baseline_df.columns) == collect_sorted_rows(
        baseline_df
    )
    assert set(collect_sorted_rows(result_df, *extra_cols)) == {(-1, -1, -1, -1)}


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="from 1 to 16"):
        packing.assign_pieces_to_sequences(
            create_local_dataframe(spark, [(1, 0, 17)], PIECE_SCHEMA), 16
        )


def test_packing_query_covers_all_tokens_with_low_padding(
    spark, sample_dir, word_tokenizer_path
):
    tokenizer = Tokenizer.from_file(word_tokenizer_path)
    texts = dict(
        collect_sorted_rows(
            read_table(spark, sample_dir, "documents"), "doc_id", "text"
        )
    )
    encodings = tokenizer.encode_batch(list(texts.values()))
    ids = {
        doc_id: np.array([*encoded.ids, 1], "<u4")
        for doc_id, encoded in zip(texts, encodings)
    }
    pieces = queries.sequence_packing(spark, sample_dir).collect()
    for piece in pieces:
        doc_token_ids = ids[piece.doc_id]
        assert piece.doc_tokens == len(doc_token_ids)
        assert piece.ids_crc32 == zlib.crc32(
            doc_token_ids[piece.start : piece.start + piece.length]
        )
    sequence_lengths = check_sequence_lengths(pieces)
    assert max(sequence_lengths) == 2048
    assert (
        sum(sequence_lengths)
        == sum(map(len, ids.values()))
        > 0.99 * 2048 * len(sequence_lengths)
    )


def test_handles_empty_input(spark, word_tokenizer_path):
    assert (
        packing.pack_documents(documents(spark, []), word_tokenizer_path, 1).collect()
        == []
    )
