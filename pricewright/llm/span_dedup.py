"""Span-level deduplication: remove sentence sequences that occur earlier in the corpus."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.functions.columns import column
from pricewright.llm.arrays import build_list_array, lengths_to_offsets
from pricewright.llm.tables import (
    apply_edits,
    document_key,
    skew_join,
    evaluate_once,
    staged,
)

# A sentence ends at a line break, a full-width terminator, or an ASCII terminator followed by
# whitespace. It includes any closing quotes, closing brackets and trailing whitespace.
SENTENCE_END = regex.compile(
    r"""[.!?](?:["')\]]|”|’|»)*\s+|(?:\n|。|！|？)\s*""".encode()
)
SPAN_FIELDS = ["hash", "n_words", "start", "length", "is_echo"]
SPANS_TYPE = "array<struct<hash: long, n_words: long, start: long, length: long, is_echo: boolean>>"
SPAN_KEY = ["hash", "n_words"]


@dataclass(frozen=True)
class SpanRule:
    """Length thresholds at which a span of sentences is unlikely to repeat by chance.

    A span qualifies with at least ``sentences`` sentences and ``min_words`` words, which excludes
    short text such as "Yes. No. Maybe." A span with fewer sentences also qualifies if it has at
    least ``ample_words`` words.
    """

    sentences: int = 3
    min_words: int = 20
    ample_words: int = 30

    def shortest_runs(self, n_words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and stop of the shortest qualifying span from each sentence, if any."""
        word_offsets = lengths_to_offsets(n_words)
        start = np.arange(len(n_words))
        min_words_stop = np.searchsorted(
            word_offsets, word_offsets[:-1] + self.min_words
        )
        ample_words_stop = np.searchsorted(
            word_offsets, word_offsets[:-1] + self.ample_words
        )
        stop = np.minimum(
            np.maximum(start + self.sentences, min_words_stop), ample_words_stop
        )
        in_bounds = stop <= len(n_words)
        return start[in_bounds], stop[in_bounds]

    def spans(self, n_words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the shortest qualifying spans that start or end at each sentence.

        Together, these cover any longer qualifying span.
        """
        n_sentences = len(n_words)
        start, stop = self.shortest_runs(n_words)
        reverse_start, reverse_stop = self.shortest_runs(n_words[::-1])
        start = np.append(start, n_sentences - reverse_stop)
        stop = np.append(stop, n_sentences - reverse_start)
        return np.divmod(np.unique(start * (n_sentences + 1) + stop), n_sentences + 1)


def drop_repeated_spans(
    docs: DataFrame,
    rule: SpanRule = SpanRule(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every sentence that belongs to a span with an earlier occurrence.

    An earlier occurrence has a smaller document id, or a smaller offset in the same text. Sentences
    are compared with whitespace normalized. ``rule`` sets the minimum span length.

    Returns every row with its text rewritten, ``removed`` (the start and end of each removed range
    in the original text, in UTF-8 bytes) and ``n_removed_bytes``. These two overwrite columns of
    the same name; all other columns pass through. Null and empty texts are unchanged. Rows that tie
    for the smallest id, such as duplicate rows, all keep the span, and null ids sort last. Texts
    are never truncated, and empty input produces empty output.
    """
    text = column(text_col)

    def build_output_columns(edit: Column) -> dict[str, Column]:
        ranges = F.coalesce(edit["cuts"], F.array())
        n_removed_bytes = F.aggregate(
            ranges, F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
        )
        return {
            text_col: F.when(edit.isNull(), text).otherwise(
                _remove_byte_ranges(text, ranges)
            ),
            "removed": ranges,
            "n_removed_bytes": n_removed_bytes,
        }

    edits = find_repeated_ranges(docs, rule, id_col, text_col)
    return apply_edits(
        docs, edits, document_key(id_col, text_col), build_output_columns
    )


def find_repeated_ranges(
    docs: DataFrame,
    rule: SpanRule = SpanRule(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the sorted, disjoint byte ranges of repeated text (``cuts``) per ``document``."""
    extract_spans_udf = F.arrow_udf(
        lambda texts: _extract_spans_batch(texts, rule), SPANS_TYPE
    )
    hashed = docs.select(
        document_key(id_col, text_col).alias("document"),
        extract_spans_udf(column(text_col).cast("binary")).alias("spans"),
    )
    spans = staged(hashed, "span-hashes").select("document", F.inline("spans"))
    doc_id = F.col("document")["id"]
    span_counts = spans.groupBy(*SPAN_KEY).agg(
        F.min(doc_id).alias("first_id"), F.count("*").alias("n")
    )
    repeated = staged(span_counts.filter("n > 1").drop("n"), "repeated-spans")
    duplicates = skew_join(spans, repeated, SPAN_KEY).filter(
        F.col("is_echo") | ~doc_id.eqNullSafe(F.col("first_id"))
    )
    byte_range = F.struct("start", (F.col("start") + F.col("length")).alias("end"))
    doc_ranges = duplicates.groupBy("document").agg(
        F.sort_array(F.collect_set(byte_range)).alias("spans")
    )
    return doc_ranges.select("document", _merge_spans(F.col("spans")).alias("cuts"))


def _merge_spans(spans: Column) -> Column:
    """Merge sorted spans that overlap or are adjacent.

    Assumes non-decreasing end offsets, which holds because these are shortest qualifying spans.
    """
    start_spans = F.filter(
        spans, lambda span, i: (i == 0) | (F.get(spans, i - 1).end < span.start)
    )
    end_spans = F.filter(
        spans,
        lambda span, i: F.coalesce(span.end < F.get(spans, i + 1).start, F.lit(True)),
    )
    return F.zip_with(
        start_spans,
        end_spans,
        lambda a, b: F.struct(a.start.alias("start"), b.end.alias("end")),
    )


def _remove_byte_ranges(text: Column, ranges: Column) -> Column:
    def extract_remaining_segments(data: Column) -> Column:
        starts = F.array_prepend(ranges.end, 0)
        ends = F.concat(ranges.start, F.array(F.length(data)))
        return F.zip_with(
            starts,
            ends,
            lambda start, end: data.substr(start + 1, end - start).cast("string"),
        )

    return F.array_join(
        evaluate_once(text.cast("binary"), extract_remaining_segments), ""
    )


def _extract_spans_batch(texts: pa.Array, rule: SpanRule) -> pa.Array:
    spans_per_text = [_extract_spans(text.as_py() or b"", rule) for text in texts]
    fields = [np.concatenate(parts) for parts in zip(*spans_per_text)]
    counts = np.array([len(hashes) for hashes, *_ in spans_per_text])
    return build_list_array(pa.StructArray.from_arrays(fields, SPAN_FIELDS), counts)


def _extract_spans(text: bytes, rule: SpanRule) -> tuple[np.ndarray, ...]:
    """Return a text's ``SPAN_FIELDS`` arrays. ``is_echo`` flags spans seen earlier in that text."""
    bounds = [len(text) - len(text.lstrip())]
    bounds += [match.end() for match in SENTENCE_END.finditer(text, bounds[0])]
    if bounds[-1] < len(text):
        bounds.append(len(text))
    digests, n_words = bytearray(), []
    for start, end in pairwise(bounds):
        words = text[start:end].split()
        digests += xxhash.xxh3_64_digest(b" ".join(words))
        n_words.append(len(words))
    start_idx, stop_idx = rule.spans(np.array(n_words, np.int64))
    span_digests = (
        digests[8 * a : 8 * b] for a, b in zip(start_idx.tolist(), stop_idx.tolist())
    )
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, span_digests), np.uint64).view(
        np.int64
    )
    is_duplicate = np.ones(len(hashes), bool)
    is_duplicate[np.unique(hashes, return_index=True)[1]] = False
    word_offsets, bounds = lengths_to_offsets(n_words), np.array(bounds)
    start = bounds[start_idx]
    return (
        hashes,
        word_offsets[stop_idx] - word_offsets[start_idx],
        start,
        bounds[stop_idx] - start,
        is_duplicate,
    )
