"""Corpus operators configured with production settings and applied to a directory of tables.

The tables are ``documents`` (doc_id, text), ``labels`` (doc_id, quality) and ``embeddings``
(vec_id, embedding). Long texts and token ids are reported as hashes; the underlying operators
return the full values.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.llm.encoding import encode_documents
from pricewright.llm.graph_search import nearest_neighbours
from pricewright.llm.licenses import scan_licenses
from pricewright.llm.line_dedup import drop_repeated_lines
from pricewright.llm.packing import pack_documents
from pricewright.llm.pivot_search import top_inner_products
from pricewright.llm.quality import score_quality
from pricewright.llm.simhash import group_near_duplicates
from pricewright.llm.span_dedup import drop_repeated_spans
from pricewright.llm.token_counts import count_tokens
from pricewright.session import spread
from pricewright.sources.tables import read_table

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
END_ID = 1
CONTEXT_WINDOW_TOKENS = 1024
MIN_QUALITY = 0.3
FOLDS = 5
QUERY_STRIDE = 50
NEIGHBOURS = 5
QUANTISATION_STEPS = 256


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of dropped boilerplate lines and a hash of the remaining text."""
    docs = drop_repeated_lines(read_table(spark, data_dir, "documents"))
    return docs.select(
        "doc_id", "n_lines", "n_dropped", _sha256("text").alias("kept_sha256")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    groups = group_near_duplicates(_read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str = ""
) -> DataFrame:
    """Assign every document chunk to a training sequence."""
    return build_packing_manifest(_read_documents(spark, data_dir), tokenizer_dir)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model trained without the held-out fold's labels."""
    scores = score_quality(
        _read_documents(spark, data_dir), trusted_ids(spark, data_dir)
    )
    predicted = (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    return scores.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top-k inner products for every fiftieth embedding, using quantised components."""

    def quantise(component: Column) -> Column:
        # Unlike floor(), this returns a double, so NaN and infinity are preserved.
        scaled = component.cast("double") * QUANTISATION_STEPS
        return F.rint(scaled) - (F.rint(scaled) > scaled).cast("double")

    vectors = read_table(spark, data_dir, "embeddings")
    vectors = vectors.withColumn("embedding", F.transform("embedding", quantise))
    matches = top_inner_products(_select_queries(vectors), vectors, NEIGHBOURS)
    return matches.withColumn("score", F.col("score").try_cast("long"))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's deduplicated text and the number of spans and bytes removed."""
    docs = drop_repeated_spans(_read_documents(spark, data_dir))
    n_removed_spans = F.size("removed").cast("long").alias("n_removed_spans")
    return docs.select("doc_id", n_removed_spans, "n_removed_bytes", "text")


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find approximate nearest neighbours of every fiftieth embedding by cosine similarity."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(_select_queries(vectors), vectors, NEIGHBOURS)


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str = ""
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the context window."""
    path = resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    counts = count_tokens(_read_documents(spark, data_dir), path)
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_WINDOW_TOKENS)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str = ""
) -> DataFrame:
    """Encode and decode each document, and return hashes of the token ids and the decoded text."""
    path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    return encode_documents(
        _read_documents(spark, data_dir), path, with_decoded=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        _sha256("decoded").alias("decoded_sha256"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each license notice and its diff from the template; documents without one get nulls."""
    notices = scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id", F.inline_outer("notices")
    )
    return notices.withColumns(
        {name: F.array_join(name, " ") for name in ("missing", "added")}
    )


def build_packing_manifest(docs: DataFrame, tokenizer_dir: str = "") -> DataFrame:
    """Pack documents into sequences, replacing each chunk's token ids with their CRC32 checksum."""
    path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    chunks = pack_documents(docs, path, END_ID, SEQUENCE_TOKENS, carry=F.crc32)
    return chunks.withColumnRenamed("ids", "ids_crc32")


def trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of documents labelled high quality, excluding the held-out fold."""
    labels = read_table(spark, data_dir, "labels")
    return labels.filter((F.col("quality") == 1) & ~_is_held_out()).select("doc_id")


def resolve_tokenizer_path(file_name: str, tokenizer_dir: str = "") -> str:
    """Return a tokenizer file's path in ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(
            f"pass tokenizer_dir, or set TOKENIZER_DIR to the folder of {file_name}"
        )
    return os.path.join(tokenizer_dir, file_name)


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % FOLDS).eqNullSafe(0)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def _select_queries(vectors: DataFrame) -> DataFrame:
    return vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0)


def _sha256(text_col: str) -> Column:
    return F.sha2(F.coalesce(text_col, F.lit("")), 256)
