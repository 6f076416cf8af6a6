"""Per-document token counts, computed without materializing token ids.

BPE merges run once per distinct pre-token in the corpus. A document's count is the sum of each
pre-token's frequency times its number of subword pieces. The join between frequencies and piece
counts is split in two: common pre-tokens are looked up in a broadcast table of bounded size, and
only the rare ones, which include no hot keys, are shuffled.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.functions.columns import column
from pricewright.llm.arrays import build_list_array, chunk_row_ranges
from pricewright.llm.encoding import WORDS_PER_CHUNK, load_tokenizer
from pricewright.llm.pretokens import Pretokenizer
from pricewright.llm.tables import staged

TOKEN_COUNTS_TYPE = (
    "struct<n_common: long, others: array<struct<pretoken: string, frequency: long>>>"
)
PIECE_COUNTS_SCHEMA = pa.schema({"pretoken": pa.string(), "n_pieces": pa.int64()})


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    sample_documents: int = 4_000,
    max_common_bytes: int = 16 << 20,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for every row.

    Common pre-tokens are those with the highest document frequency in a sample of about
    ``sample_documents`` documents, up to ``max_common_bytes``. These two settings shift work
    between the broadcast lookup and the shuffle join, and never affect the counts.

    No special tokens are added, but those that appear literally in a text count as one token each.
    Null or empty texts have zero bytes and tokens, and texts are never truncated. Rows with null
    ids and duplicate rows are counted independently. Other columns are ignored, and empty input
    produces empty output.
    """
    pretokenizer, model, _ = load_tokenizer(tokenizer_path)
    count_pieces_udf = F.arrow_udf(lambda words: pa.array(model.count(words)), "long")
    texts = docs.select(column(id_col).alias("doc_id"), column(text_col).alias("text"))

    def with_piece_counts(pretokens: DataFrame) -> DataFrame:
        return pretokens.select(
            "pretoken", count_pieces_udf("pretoken").alias("n_pieces")
        )

    common_piece_counts = with_piece_counts(
        _find_common_pretokens(texts, pretokenizer, sample_documents, max_common_bytes)
    )
    # The row ids are nondeterministic, so materialize them before using them as keys.
    doc_counts = texts.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        _count_pretokens(
            F.col("text"), pretokenizer, common_piece_counts.toArrow()
        ).alias("tally"),
    )
    doc_counts = staged(
        doc_counts.select("row", "doc_id", "n_bytes", "tally.*"), "pretoken-frequencies"
    )
    rare_pretokens = doc_counts.select("row", F.inline("others"))
    rare_piece_counts = staged(
        with_piece_counts(rare_pretokens.select("pretoken").distinct()), "piece-counts"
    )
    rare_totals = (
        rare_pretokens.join(rare_piece_counts.hint("shuffle_hash"), "pretoken")
        .groupBy("row")
        .agg(F.sum(F.col("frequency") * F.col("n_pieces")).alias("n_other"))
    )
    n_tokens = F.col("n_common") + F.coalesce("n_other", F.lit(0))
    return doc_counts.join(rare_totals, "row", "left").select(
        "doc_id", "n_bytes", n_tokens.alias("n_tokens")
    )


def _find_common_pretokens(
    texts: DataFrame, pretokenizer: Pretokenizer, sample_documents: int, max_bytes: int
) -> DataFrame:
    """Return the pre-tokens with the highest document frequency in a sample, up to ``max_bytes``."""
    sample = texts.sample(
        fraction=min(1.0, sample_documents / max(texts.count(), 1)), seed=0
    )
    pretoken_counts = _count_pretokens(
        F.col("text"), pretokenizer, PIECE_COUNTS_SCHEMA.empty_table()
    )
    doc_frequencies = (
        sample.select(F.inline_outer(pretoken_counts["others"]))
        .groupBy("pretoken")
        .count()
    )
    doc_frequencies = staged(doc_frequencies, "sampled-pretokens").dropna()
    entry_bytes = F.octet_length("pretoken") + 12
    bytes_by_frequency = (
        doc_frequencies.groupBy("count").agg(F.sum(entry_bytes)).collect()
    )
    for frequency, n_bytes in sorted(bytes_by_frequency, reverse=True):
        max_bytes -= n_bytes
        if max_bytes < 0:
            return doc_frequencies.filter(F.col("count") > frequency)
    return doc_frequencies


def _count_pretokens(
    text: Column, pretokenizer: Pretokenizer, common_piece_counts: pa.Table
) -> Column:
    """Sum the piece counts of a text's common pre-tokens, and list the rest with frequencies."""
    common_pretokens = common_piece_counts["pretoken"].combine_chunks()
    piece_counts = common_piece_counts["n_pieces"].combine_chunks()

    def count_batch(batch: pa.Array) -> pa.Array:
        texts = pretokenizer.split(batch)
        n_pieces = (
            piece_counts.take(pc.index_in(texts.pretokens, common_pretokens))
            .fill_null(0)
            .to_numpy()
        )
        chunks = []
        for start, stop in chunk_row_ranges(texts.word_offsets, WORDS_PER_CHUNK):
            sequence, lengths = texts.sequences(start, stop)
            packed_keys = np.repeat(np.arange(stop - start) << 32, lengths) | sequence
            packed_keys, frequency = np.unique(packed_keys, return_counts=True)
            row_idx = packed_keys >> 32
            pretoken_idx = packed_keys & 0xFFFFFFFF
            n_common = np.bincount(
                row_idx, frequency * n_pieces[pretoken_idx], stop - start
            )
            is_rare = n_pieces[pretoken_idx] == 0
            rare_pretokens = pa.StructArray.from_arrays(
                [texts.pretokens.take(pretoken_idx[is_rare]), frequency[is_rare]],
                ["pretoken", "frequency"],
            )
            rare_pretokens = build_list_array(
                rare_pretokens, np.bincount(row_idx[is_rare], minlength=stop - start)
            )
            fields = [n_common.astype(np.int64), rare_pretokens]
            chunks.append(pa.StructArray.from_arrays(fields, ["n_common", "others"]))
        return pa.concat_arrays(chunks)

    return F.arrow_udf(count_batch, TOKEN_COUNTS_TYPE)(text)
