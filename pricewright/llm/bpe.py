"""Vectorized byte-pair encoding (BPE) using speculative matching and verification.

A token sequence is a word's BPE encoding if and only if every adjacent pair is the encoding of its
own concatenation (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). Words are
therefore tokenized by greedy longest match and the adjacent pairs are validated. Only words that
fail validation fall back to iterative merging.

Throughout this module, words are concatenated in one buffer, and an encoding is an array with each
token id at the position of the token's first byte and NO_ID elsewhere.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pricewright.llm.arrays import (
    to_byte_buffer,
    lengths_to_offsets,
    positions_within_runs,
    chunk_row_ranges,
)
from pricewright.llm.pretokens import token_bytes

NO_ID = -1
NO_MERGE_RANK = np.iinfo(np.int32).max
# A symbol is a byte value. If the vocabulary has an end-of-word suffix, END_OF_WORD_OFFSET is added
# to the last byte of each word.
END_OF_WORD_OFFSET = 256
NUM_BASE_SYMBOLS = 512
# Longer words are split into segments that are matched in parallel to bound the iteration count.
SEGMENT_BYTES = 128
BYTES_PER_CHUNK = 1 << 18


class IntMap:
    """An open-addressing hash table of non-negative integers with vectorized lookups."""

    MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

    def __init__(self, entries: dict[int, int], default: int):
        self.bits = (4 * len(entries) + 1).bit_length()
        self.keys = np.full(2**self.bits + len(entries), NO_ID, np.int64)
        self.values = np.full(len(self.keys), default, np.int32)
        keys, values = np.array([list(entries), list(entries.values())], np.int64)
        order = np.argsort(self._home(keys))
        indices = np.arange(len(keys))
        slots = np.maximum.accumulate(self._home(keys)[order] - indices) + indices
        self.keys[slots], self.values[slots] = keys[order], values[order]

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        slots = self._home(keys)
        slot_keys = self.keys[slots]
        pending = np.flatnonzero((slot_keys != keys) & (slot_keys != NO_ID))
        while len(pending):
            slots[pending] += 1
            slot_keys = self.keys[slots[pending]]
            pending = pending[(slot_keys != keys[pending]) & (slot_keys != NO_ID)]
        return self.values[slots]

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (
            keys.view(np.uint64) * self.MULTIPLIER >> np.uint64(64 - self.bits)
        ).view(np.int64)


class BytePairModel:
    """A BPE encoder built from the vocabulary and merge rules of a tokenizer config."""

    def __init__(self, config: dict):
        model = config["model"]
        unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model["type"] != "BPE" or any(
            model.get(option) for option in unsupported_options
        ):
            raise ValueError("only plain byte-pair models are supported")
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix")
        self.marks_word_ends = bool(suffix)
        self.size = max(vocab.values()) + 1
        self.specials = pa.array(
            [token["content"] for token in config["added_tokens"]], "string"
        )
        self.special_ids = np.array(
            [token["id"] for token in config["added_tokens"]], np.int32
        )
        self._read_merges(model["merges"], vocab)
        self._build_trie(vocab, suffix)

    def encode(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-empty pre-tokens; return the flattened ids and each word's token count."""
        ids = [np.empty(0, np.int32)]
        counts = [np.empty(0, np.int64)]
        for tokens, offsets in self._encodings(words):
            ids.append(tokens[tokens != NO_ID])
            counts.append(np.add.reduceat(tokens != NO_ID, offsets[:-1]))
        return np.concatenate(ids), np.concatenate(counts)

    def count(self, words: pa.StringArray) -> np.ndarray:
        """Return the token count of each non-empty pre-token."""
        counts = [
            np.add.reduceat(tokens != NO_ID, offsets[:-1])
            for tokens, offsets in self._encodings(words)
        ]
        return np.concatenate([np.empty(0, np.int64), *counts])

    def propose(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Build a candidate encoding of each word by greedy longest match."""
        tokens = np.full(len(symbols), NO_ID, np.int32)
        n_segments = -(-np.diff(offsets) // SEGMENT_BYTES)
        start = np.repeat(
            offsets[:-1], n_segments
        ) + SEGMENT_BYTES * positions_within_runs(n_segments)
        end = np.minimum(start + SEGMENT_BYTES, np.repeat(offsets[1:], n_segments))
        while len(start):
            match_end = start.copy()
            segment_idx = np.arange(len(start))
            pos = start
            node = np.zeros(len(start), np.int64)
            while len(segment_idx):
                node = self.trie[node * np.int64(NUM_BASE_SYMBOLS) + symbols[pos]]
                pos = pos + 1
                token = self.token_at_node[node]
                hit = np.flatnonzero(token != NO_ID)
                tokens[start[segment_idx[hit]]], match_end[segment_idx[hit]] = (
                    token[hit],
                    pos[hit],
                )
                active = np.flatnonzero((node != 0) & (pos < end[segment_idx]))
                segment_idx = segment_idx[active]
                pos = pos[active]
                node = node[active]
            start = match_end[match_end < end]
            end = end[match_end < end]
        return tokens

    def compatible(
        self, left: np.ndarray, right: np.ndarray, rank_limit: np.ndarray
    ) -> np.ndarray:
        """Check that no merge ranked below ``rank_limit`` crosses each token pair's boundary.

        Merges are undone in reverse order. At each step, the two tokens at the boundary must not
        have a merge that precedes the one just undone. On a tie, the leftmost merge applies first.
        """
        is_compatible = np.ones(len(left), bool)
        pair_idx = np.arange(len(left))
        while len(pair_idx):
            crosses_boundary = self._rank_of(left, right) < rank_limit
            is_compatible[pair_idx[crosses_boundary]] = False
            left_rank = self.rank[left]
            right_rank = self.rank[right]
            undo_left = left_rank > right_rank
            active = np.flatnonzero(
                ~crosses_boundary & (undo_left | (right_rank != NO_ID))
            )
            rank_limit = np.where(undo_left, left_rank, right_rank + 1)[active]
            left = np.where(undo_left, self.right_part[left], left)[active]
            right = np.where(undo_left, right, self.left_part[right])[active]
            pair_idx = pair_idx[active]
        return is_compatible

    def failing_words(self, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the words whose candidate encoding differs from their BPE encoding."""
        ids = tokens[tokens != NO_ID]
        word_starts = lengths_to_offsets(
            np.add.reduceat(tokens != NO_ID, offsets[:-1])
        )[:-1]
        right_idx = np.delete(np.arange(len(ids)), word_starts)
        is_valid = self.is_reachable[ids]
        rank_limit = np.full(len(right_idx), NO_MERGE_RANK, np.int32)
        is_valid[right_idx] &= self.compatible(
            ids[right_idx - 1], ids[right_idx], rank_limit
        )
        return ~np.logical_and.reduceat(is_valid, word_starts)

    def merge(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Compute the exact encoding by repeatedly applying each word's lowest-ranked merge."""
        tokens = self.token_at_node[self.trie[symbols.astype(np.int64)]]
        positions = np.arange(len(tokens))
        ranks = np.append(
            self._rank_of(tokens[:-1], tokens[1:]), np.int32(NO_MERGE_RANK)
        )
        is_word_end = np.zeros(len(tokens), bool)
        is_word_end[np.cumsum(lengths) - 1] = True
        ranks[is_word_end] = NO_MERGE_RANK
        while len(positions):
            word_starts = lengths_to_offsets(lengths)[:-1]
            min_ranks = np.repeat(np.minimum.reduceat(ranks, word_starts), lengths)
            is_active = min_ranks != NO_MERGE_RANK
            idx = _select_non_overlapping_pairs(
                np.flatnonzero(is_active & (ranks == min_ranks))
            )
            tokens[positions[idx]], tokens[positions[idx + 1]] = (
                self.merged[ranks[idx]],
                NO_ID,
            )
            is_active[idx + 1] = False
            is_word_end[positions[idx]] = is_word_end[positions[idx + 1]]
            ranks[idx] = ranks[idx - 1] = NO_ID
            lengths = np.add.reduceat(is_active, word_starts)
            positions = positions[is_active]
            ranks = ranks[is_active]
            lengths = lengths[lengths > 0]
            stale = np.flatnonzero(ranks == NO_ID)
            ranks[stale] = NO_MERGE_RANK
            stale = stale[~is_word_end[positions[stale]]]
            ranks[stale] = self._rank_of(
                tokens[positions[stale]], tokens[positions[stale + 1]]
            )
        return tokens

    def _encodings(self, words: pa.StringArray):
        data, all_offsets = to_byte_buffer(words)
        special_idx = pc.index_in(words, self.specials).fill_null(NO_ID).to_numpy()
        for start, stop in chunk_row_ranges(all_offsets, BYTES_PER_CHUNK):
            offsets = all_offsets[start : stop + 1] - all_offsets[start]
            lengths = np.diff(offsets)
            symbols = data[all_offsets[start] : all_offsets[stop]].astype(np.int16)
            if self.marks_word_ends:
                symbols[offsets[1:] - 1] += END_OF_WORD_OFFSET
            tokens = self.propose(symbols, offsets)
            if (is_invalid := self.failing_words(tokens, offsets)).any():
                fallback_mask = np.repeat(is_invalid, lengths)
                tokens[fallback_mask] = self.merge(
                    symbols[fallback_mask], lengths[is_invalid]
                )
            if (is_special := special_idx[start:stop] != NO_ID).any():
                special_ids = self.special_ids[special_idx[start:stop][is_special]]
                tokens[np.repeat(is_special, lengths)] = NO_ID
                tokens[offsets[:-1][is_special]] = special_ids
            yield tokens, offsets

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.merge_ranks[left * np.int64(self.size) + right]

    def _read_merges(self, merges: list, vocab: dict[str, int]) -> None:
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        ]
        triples = np.array(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], np.int64
        )
        left, right, self.merged = triples.reshape(-1, 3).T
        ranks = np.arange(len(pairs))
        self.merge_ranks = IntMap(
            dict(zip(left * self.size + right, ranks)), NO_MERGE_RANK
        )
        self.rank, self.left_part, self.right_part = np.full(
            (3, self.size), NO_ID, np.int32
        )
        self.rank[self.merged] = ranks
        self.left_part[self.merged], self.right_part[self.merged] = left, right
        in_order = (self.rank[left] < ranks) & (self.rank[right] < ranks)
        if not (in_order & (self.rank[self.merged] == ranks)).all():
            raise ValueError("every token must come from one merge of earlier tokens")

    def _build_trie(self, vocab: dict[str, int], suffix: str | None) -> None:
        edges, token_by_node = {}, {}
        self.is_reachable = np.zeros(self.size, bool)
        for token, token_id in vocab.items():
            is_word_end = bool(suffix) and token.endswith(suffix)
            symbols = list(
                token_bytes(token.removesuffix(suffix) if is_word_end else token)
            )
            symbols[-1] += END_OF_WORD_OFFSET * is_word_end
            node = 0
            for symbol in symbols:
                node = edges.setdefault(
                    node * NUM_BASE_SYMBOLS + symbol, len(edges) + 1
                )
            token_by_node[node] = token_id
            self.is_reachable[token_id] = len(symbols) == 1
        if self.is_reachable.sum() != (
            NUM_BASE_SYMBOLS if suffix else END_OF_WORD_OFFSET
        ):
            raise ValueError("the vocabulary must hold every byte")
        self.trie = IntMap(edges, 0)
        self.token_at_node = np.full(len(edges) + 1, NO_ID, np.int32)
        self.token_at_node[list(token_by_node)] = list(token_by_node.values())

        # A token is unreachable if an earlier merge crosses the boundary between its two parts.
        left = self.left_part[self.merged]
        right = self.right_part[self.merged]
        is_compatible = self.compatible(left, right, self.rank[self.merged])
        for token, a, b in np.stack([self.merged, left, right], axis=1)[
            is_compatible
        ].tolist():
            self.is_reachable[token] = self.is_reachable[a] and self.is_reachable[b]


def _select_non_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Select non-overlapping pairs from left to right, e.g. only the first pair in 'aaa'."""
    indices = np.arange(len(positions))
    run_starts = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, indices, 0)
    )
    return positions[(indices - run_starts) & 1 == 0]
