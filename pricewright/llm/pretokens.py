"""Batch pre-tokenization that processes each distinct word only once."""

import json
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from pricewright.llm.arrays import to_byte_buffer, from_byte_buffer, build_list_array

# Byte-level vocabularies map printable Latin-1 bytes to themselves and the rest to U+0100 onwards.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
NON_PRINTABLE_BYTES = dict(
    enumerate(sorted(set(range(0x100)) - set(PRINTABLE_BYTES)), 0x100)
)

# The two supported configurations, as they appear in a tokenizer file. One preserves case and
# whitespace. The other lowercases the text and removes whitespace.
BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
BYTE_LEVEL_CONFIG = (None, BYTE_LEVEL | {"use_regex": True})
WORD_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
NORMALIZER_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
PRETOKENIZER_STEPS = [
    {
        "type": "Split",
        "pattern": {"Regex": WORD_SPLIT_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    BYTE_LEVEL | {"use_regex": False},
]
NORMALIZED_WORD_CONFIG = (
    {"type": "Sequence", "normalizers": NORMALIZER_STEPS},
    {"type": "Sequence", "pretokenizers": PRETOKENIZER_STEPS},
)

# Words that are a single pre-token in both configurations: an optional leading space followed by
# letters with a simple lowercase mapping.
PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ÿЀ-џ]+$"
SPECIAL_TOKEN_PATTERN = r"<\|\w+\|>"
BYTES_PER_CHUNK = 1 << 20


def token_bytes(token: str) -> bytes:
    """Decode a byte-level vocabulary token to its raw bytes."""
    return token.translate(NON_PRINTABLE_BYTES).encode("latin-1")


@dataclass(frozen=True)
class PretokenizedBatch:
    """A dictionary-encoded batch that maps texts to words, and distinct words to pre-tokens."""

    words: np.ndarray
    word_offsets: np.ndarray
    word_parts: pa.ListArray
    pretokens: pa.StringArray

    def sequences(self, start: int, stop: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``pretokens`` indices for a range of texts, and the count for each text."""
        offsets = self.word_offsets[start : stop + 1]
        parts = self.word_parts.take(self.words[offsets[0] : offsets[-1]])
        return parts.flatten().to_numpy(), np.diff(
            parts.offsets.to_numpy()[offsets - offsets[0]]
        )


class Pretokenizer:
    """Applies a tokenizer's normalization and pre-tokenization steps, which precede BPE merges."""

    def __init__(self, config: dict):
        steps = (config["normalizer"], config["pre_tokenizer"])
        if steps not in (BYTE_LEVEL_CONFIG, NORMALIZED_WORD_CONFIG):
            raise ValueError(
                "this tokenizer's normalizer and pre-tokenizer are not supported"
            )
        for token in config["added_tokens"]:
            options = [
                token[name]
                for name in ("single_word", "lstrip", "rstrip", "normalized")
            ]
            if any(options) or not re.fullmatch(
                SPECIAL_TOKEN_PATTERN, token["content"]
            ):
                raise ValueError(f"the added token {token['content']} is not supported")
        empty_model = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        tokenizer = Tokenizer.from_str(json.dumps(config | empty_model))
        self.normalizer = tokenizer.normalizer
        self.pre_tokenizer = tokenizer.pre_tokenizer
        special_pattern = "|".join(
            re.escape(token["content"]) for token in config["added_tokens"]
        )
        self.specials = re.compile(f"({special_pattern or '(?!)'})")

    def split(self, texts: pa.Array) -> PretokenizedBatch:
        """Pre-tokenize full texts, treating nulls as empty. Each special token is one pre-token."""
        data, offsets = to_byte_buffer(texts)
        boundaries = _find_word_boundaries(data, offsets)
        words = from_byte_buffer(data, boundaries, pa.string()).dictionary_encode()
        word_offsets = np.searchsorted(boundaries, offsets.astype(np.int32))
        parts = self._split_words(words.dictionary)
        pretokens = parts.flatten().dictionary_encode()
        word_parts = pa.ListArray.from_arrays(parts.offsets, pretokens.indices)
        return PretokenizedBatch(
            words.indices.to_numpy(), word_offsets, word_parts, pretokens.dictionary
        )

    def _split_words(self, words: pa.StringArray) -> pa.ListArray:
        is_plain = pc.match_substring_regex(words, PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        plain_words = words.filter(is_plain)
        if self.normalizer:
            plain_words = pc.utf8_lower(pc.ascii_ltrim(plain_words, " "))
        fallback_words = words.filter(~is_plain).cast(pa.binary()).to_pylist()
        parts = [
            build_list_array(plain_words, np.ones(len(plain_words), int)),
            pa.array(map(self._split_word, fallback_words), pa.list_(pa.string())),
        ]
        indices = (
            np.where(
                is_plain, np.cumsum(is_plain), len(plain_words) + np.cumsum(~is_plain)
            )
            - 1
        )
        return pa.concat_arrays(parts).take(indices)

    def _split_word(self, word: bytes) -> list[bytes]:
        parts = []
        for i, segment in enumerate(self.specials.split(word.decode(errors="replace"))):
            if i % 2:
                parts.append(segment.encode())
                continue
            segment = (
                self.normalizer.normalize_str(segment) if self.normalizer else segment
            )
            parts += [
                token_bytes(part)
                for part, _ in self.pre_tokenizer.pre_tokenize_str(segment)
            ]
        return parts


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Find byte offsets where texts can be split without changing their pre-tokens.

    These are text boundaries, a space or line feed after a non-whitespace character, and a period
    or comma after an ASCII letter.
    """
    boundaries = []
    for start in range(0, len(data), BYTES_PER_CHUNK):
        chunk = data[start : start + BYTES_PER_CHUNK]
        is_boundary = np.zeros(len(chunk), bool)
        space_offsets = start + np.flatnonzero(
            (chunk == ord(" ")) | (chunk == ord("\n"))
        )
        prev1, prev2, prev3 = (
            data.take(space_offsets - lag, mode="clip") for lag in (1, 2, 3)
        )
        # Non-ASCII whitespace is two UTF-8 bytes starting with C2, or three starting with E1 to E3.
        follows_non_space = (
            (prev1 > 0x20) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
        )
        is_boundary[space_offsets[follows_non_space] - start] = True
        punct_offsets = start + np.flatnonzero(
            (chunk == ord(".")) | (chunk == ord(","))
        )
        prev_lower = data.take(punct_offsets - 1, mode="clip") | 0x20
        is_boundary[
            punct_offsets[(prev_lower >= ord("a")) & (prev_lower <= ord("z"))] - start
        ] = True
        text_start, text_stop = np.searchsorted(
            text_offsets, [start, start + len(chunk)]
        )
        is_boundary[text_offsets[text_start:text_stop] - start] = True
        boundaries.append((start + np.flatnonzero(is_boundary)).astype(np.int32))
    return np.concatenate([*boundaries, np.array([len(data)], np.int32)])
