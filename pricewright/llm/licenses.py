"""Detect license notices using dictionary compression and word-level alignment.

Each block of text around a license keyword is compressed once as a baseline, then once with each
template as the zstandard dictionary. A large saving means the template shares a lot of text with
the block. The best candidates are then aligned with the block word by word, because a single word
such as a version number or 'not' can determine which license applies.
"""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from pricewright.functions.columns import column
from pricewright.llm.license_templates import (
    LICENSE_KEYWORDS,
    LICENSE_NAME_WORDS,
    NEGATIONS,
    standard_templates,
)

# The colon in a 'License:' label is the only punctuation treated as a token.
LABEL_COLON = r':(?i:(?<=licen[cs]e:)|(?<=licen[cs]e":))'
# A word is a run of letters or a version number. Numbered list markers are skipped.
WORD_PATTERN = re.compile(
    rf"^[^\w\n]*\d[.)](?= +\w)|([^\W\d_]+|\d+(?:\.\d+)*|{LABEL_COLON})", re.MULTILINE
)
KEYWORD_PATTERN = f"(^|[^a-z])({'|'.join(sorted(LICENSE_KEYWORDS))})([^a-z]|$)"
# These settings store unmatched bytes as raw literals. Entropy coding them would change the
# compressed size by more than a short notice saves.
COMPRESSION_PARAMS = {
    "strategy": zstandard.STRATEGY_FAST,
    "target_length": 1,
    "min_match": 4,
    "hash_log": 12,
    "window_log": 21,
}
# Align a template only if it saves this fraction of its length, minus the cost of one extra match.
MIN_SAVING, MATCH_BYTES = 0.2, 3
# An edit cost high enough to disqualify any match.
FORBIDDEN_EDIT_COST = 1_000_000
NOTICE_TYPE = pa.struct(
    {
        "license": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "saved_bytes": pa.int64(),
        "similarity": pa.float64(),
        "missing": pa.list_(pa.string()),
        "added": pa.list_(pa.string()),
    }
)


class Alignment(NamedTuple):
    """A matched range of words and its edits relative to a template."""

    first: int
    stop: int
    edits: int
    missing: list[str]
    added: list[str]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    min_similarity: float = 0.75,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id`` and detected license ``notices``, ordered by position.

    ``templates`` are (license, text) pairs. Each notice contains the ``license``, its ``start`` and
    ``end`` character offsets, ``saved_bytes``, ``similarity`` (1 - word edits / template words),
    and the words ``missing`` and ``added`` relative to the template. Matching ignores case,
    punctuation and line breaks. When notices overlap, the best match is kept, with ties going to
    the one that saves more bytes.

    Null or empty text has no notices, and long text is never truncated. Rows are processed
    independently without a shuffle, so null ids and duplicate rows pass through. Other columns are
    ignored, and empty input gives an empty result.
    """
    templates = standard_templates() if templates is None else list(templates)
    if not templates or any(
        LICENSE_KEYWORDS.isdisjoint(tokenize_with_offsets(text)[0])
        for _, text in templates
    ):
        raise ValueError(
            f"there must be templates, each with one of the words {sorted(LICENSE_KEYWORDS)}"
        )

    def scan_partition(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = TemplateMatcher(templates, min_similarity)
        for texts in batches:
            keyword_mask = pc.match_substring_regex(
                texts, KEYWORD_PATTERN, ignore_case=True
            )
            batch_notices = [
                (
                    matcher.notices(text.as_py().decode(errors="replace"))
                    if has_keyword
                    else []
                )
                for text, has_keyword in zip(texts, keyword_mask.to_pylist())
            ]
            yield pa.array(batch_notices, pa.list_(NOTICE_TYPE))

    notices = F.arrow_udf(scan_partition, from_arrow_type(pa.list_(NOTICE_TYPE)))(
        column(text_col).cast("binary")
    )
    return docs.select(column(id_col).alias("doc_id"), notices.alias("notices"))


def tokenize_with_offsets(text: str) -> tuple[list[str], list[tuple[int, int]]]:
    """Return the text's normalized words and their (start, end) character offsets."""
    matches = [match for match in WORD_PATTERN.finditer(text) if match[1]]
    words = [
        match[1].lower().removesuffix(".0").replace("licenc", "licens")
        for match in matches
    ]
    return words, [match.span() for match in matches]


class TemplateMatcher:
    """Match text against license templates, using one dictionary compressor per template."""

    def __init__(self, templates: Sequence[tuple[str, str]], min_similarity: float):
        self.min_similarity = min_similarity
        self.licenses = [name for name, _ in templates]
        self.wordings = [tokenize_with_offsets(text)[0] for _, text in templates]
        self.vocabulary = set().union(*self.wordings)
        dictionaries = [" ".join(words).encode() for words in self.wordings]
        self.min_saved = [
            MIN_SAVING * len(dictionary) - MATCH_BYTES for dictionary in dictionaries
        ]
        self.plain = _build_compressor(b"")
        self.primed = [_build_compressor(dictionary) for dictionary in dictionaries]
        max_length_ratio = 2 - min_similarity
        self.longest = int(max_length_ratio * max(map(len, self.wordings))) + 1
        self.reach = (
            int(max_length_ratio * max(map(_max_keyword_distance, self.wordings))) + 1
        )

    def notices(self, text: str) -> list[dict]:
        """Return the non-overlapping license notices in the text, ordered by position."""
        words, offsets = tokenize_with_offsets(text)
        candidates = []
        for start, stop in self._blocks(words):
            for template_idx, saved_bytes in self.winners(words[start:stop]):
                template_length = len(self.wordings[template_idx])
                for match in self._confirmed(template_idx, words, start, stop):
                    if _is_negated(text, offsets, match.first):
                        continue
                    notice = {
                        "license": self.licenses[template_idx],
                        "start": offsets[match.first][0],
                        "end": offsets[match.stop - 1][1],
                        "saved_bytes": saved_bytes,
                        "similarity": 1 - match.edits / template_length,
                        "missing": match.missing,
                        "added": match.added,
                    }
                    candidates.append(
                        (
                            (2 * match.edits - template_length, -saved_bytes),
                            match,
                            notice,
                        )
                    )
        is_covered = np.zeros(len(words), bool)
        notices = []
        for _, match, notice in sorted(candidates, key=lambda candidate: candidate[0]):
            if not is_covered[match.first : match.stop].any():
                is_covered[match.first : match.stop] = True
                notices.append(notice)
        return sorted(notices, key=lambda notice: notice["start"])

    def winners(self, block: list[str]) -> list[tuple[int, int]]:
        """Return (index, bytes saved) for templates that meet their savings threshold, best first.

        Out-of-vocabulary words are masked. The compressor skips ahead increasingly fast through
        non-repeating bytes and could otherwise miss a short notice among them.
        """
        masked = (word if word in self.vocabulary else "?" for word in block)
        data = " ".join(["", *masked, ""]).encode() + bytes(16)
        sizes = np.array([len(compressor.compress(data)) for compressor in self.primed])
        saved_bytes = len(self.plain.compress(data)) - sizes
        ranking = np.argsort(-saved_bytes, kind="stable")
        return [
            (i, int(saved_bytes[i]))
            for i in ranking
            if saved_bytes[i] >= self.min_saved[i]
        ]

    def _blocks(self, words: list[str]) -> Iterator[tuple[int, int]]:
        """Yield (start, stop) windows around keywords, overlapping by the maximum notice length."""
        near_keyword = np.zeros(len(words), bool)
        for i, word in enumerate(words):
            if word in LICENSE_KEYWORDS:
                near_keyword[max(0, i - self.reach) : i + self.reach + 1] = True
        boundaries = np.flatnonzero(
            np.diff(near_keyword, prepend=False, append=False)
        ).tolist()
        for run_start, run_stop in zip(boundaries[::2], boundaries[1::2]):
            for start in range(
                run_start, max(run_start + 1, run_stop - self.longest), self.longest
            ):
                yield start, min(run_stop, start + 2 * self.longest)

    def _confirmed(
        self, template_idx: int, words: list[str], start: int, stop: int
    ) -> Iterator[Alignment]:
        """Yield all non-overlapping matches of a template in ``words[start:stop]``."""
        template = self.wordings[template_idx]
        max_edits = int((1 - self.min_similarity) * len(template) + 1e-9)
        match = align(template, words[start:stop], max_edits)
        if match:
            match = match._replace(first=start + match.first, stop=start + match.stop)
            yield match
            yield from self._confirmed(template_idx, words, start, match.first)
            yield from self._confirmed(template_idx, words, match.stop, stop)


def align(template: list[str], block: list[str], max_edits: int) -> Alignment | None:
    """Return the block's closest span by word edit distance, or None if over ``max_edits``."""
    block_vocabulary = set(block)
    if (
        sum(_edit_cost(word) for word in template if word not in block_vocabulary)
        > max_edits
    ):
        return None
    words = np.array(block, object)
    insertion_costs = np.array([_edit_cost(word) for word in block], np.int64)
    prefix_costs = np.concatenate([[0], np.cumsum(insertion_costs)])
    distances = np.zeros((len(template) + 1, len(block) + 1), np.int64)
    substitution_costs = [
        np.where(words == word, 0, np.maximum(insertion_costs, _edit_cost(word)))
        for word in template
    ]
    for row, word in enumerate(template):
        costs = distances[row] + _edit_cost(word)
        costs[1:] = np.minimum(costs[1:], distances[row, :-1] + substitution_costs[row])
        distances[row + 1] = np.minimum.accumulate(costs - prefix_costs) + prefix_costs
    stop = int(distances[-1].argmin())
    row = len(template)
    col = stop
    missing = []
    added = []
    while row:
        if (
            col
            and distances[row, col]
            == distances[row - 1, col - 1] + substitution_costs[row - 1][col - 1]
        ):
            row, col = row - 1, col - 1
            if template[row] != block[col]:
                missing.append(template[row])
                added.append(block[col])
        elif distances[row, col] == distances[row - 1, col] + _edit_cost(
            template[row - 1]
        ):
            row -= 1
            missing.append(template[row])
        else:
            col -= 1
            added.append(block[col])
    match = Alignment(col, stop, int(distances[-1, stop]), missing[::-1], added[::-1])
    return match if match.edits <= max_edits and col < stop else None


def _is_negated(text: str, offsets: list[tuple[int, int]], word_idx: int) -> bool:
    """Return whether a word follows a negation with no punctuation or line break between them."""
    return (
        word_idx > 0
        and text[offsets[word_idx - 1][0] : offsets[word_idx][0]].rstrip(" ").lower()
        in NEGATIONS
    )


def _edit_cost(word: str) -> int:
    return (
        FORBIDDEN_EDIT_COST
        if word in LICENSE_NAME_WORDS or word in NEGATIONS or word[0].isdigit()
        else 1
    )


def _max_keyword_distance(words: list[str]) -> int:
    keyword_positions = [i for i, word in enumerate(words) if word in LICENSE_KEYWORDS]
    return max(
        min(abs(i - position) for position in keyword_positions)
        for i in range(len(words))
    )


def _build_compressor(template_bytes: bytes) -> zstandard.ZstdCompressor:
    content = bytes(8) + b" " + template_bytes + b" " + bytes(8)
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    parameters = zstandard.ZstdCompressionParameters(**COMPRESSION_PARAMS)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)
