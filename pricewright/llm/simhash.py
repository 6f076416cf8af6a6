"""Near-duplicate document detection using SimHash over word shingles."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.functions.columns import column
from pricewright.llm.components import connected_components
from pricewright.llm.gray_index import BITS, find_spanning_edges
from pricewright.llm.tables import document_key, staged, unique_column_name
from pricewright.operators.joins import lookup_join

SEED = 42
SHINGLES_PER_CHUNK = 65_535


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Return a text's 64-bit SimHash as a long.

    The text is lowercased (A-Z only) and split on ASCII whitespace. Each window of
    ``shingle_words`` words is joined with spaces and hashed with XXH64. A fingerprint bit is set if
    it is set in more than half of the hashes. A shorter text forms a single shingle, and a null or
    blank text has fingerprint zero.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        fingerprints = [
            _compute_simhash(text.as_py() or b"", shingle_words) for text in texts
        ]
        return pa.array(fingerprints, pa.int64())

    return F.arrow_udf(fingerprint_batch, "long")(text.cast("binary"))


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within ``max_distance`` bits.

    Returns ``doc_id``, ``fingerprint`` and ``component_id`` (the group's smallest id) for every
    row, including duplicates. Other columns are ignored. Null and blank texts have fingerprint
    zero and are matched like any other text. ``component_id`` is null only if all ids in the group
    are null. Texts are never truncated, and empty input produces empty output.
    """
    members = _assign_groups(docs, shingle_words, max_distance, id_col, text_col)
    return members.select(
        F.col("document.id").alias("doc_id"),
        "fingerprint",
        F.col("first.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per group from ``group_near_duplicates``, with all its columns.

    The row with the smallest id is kept, with ties broken by text hash. Among rows with the same
    id and text, the choice is arbitrary.
    """
    members = _assign_groups(docs, shingle_words, max_distance, id_col, text_col)
    key_col = unique_column_name(docs, "document")
    canonical_keys = (
        members.filter("document = first")
        .select(F.col("document").alias(key_col))
        .distinct()
    )
    # Match the other side's key type exactly so the join reuses the deduplication shuffle.
    keyed = docs.withColumn(
        key_col,
        document_key(id_col, text_col).cast(canonical_keys.schema[key_col].dataType),
    )
    return (
        keyed.dropDuplicates([key_col])
        .join(canonical_keys, key_col, "left_semi")
        .drop(key_col)
    )


def _assign_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, id_col: str, text_col: str
) -> DataFrame:
    """Return each row's ``document`` key, ``fingerprint`` and canonical document (``first``).

    Fingerprints are deduplicated before the search, so exact duplicates add no search cost.
    """
    hashed = docs.select(
        document_key(id_col, text_col).alias("document"),
        fingerprint(column(text_col), shingle_words).alias("fingerprint"),
    )
    doc_fingerprints = staged(hashed, "fingerprints")
    sort_key = F.struct(F.col("document.id").isNull().alias("lacks_id"), "document")
    distinct_fingerprints = doc_fingerprints.groupBy("fingerprint").agg(
        F.min(sort_key).alias("best"), F.count("*").alias("n_rows")
    )
    distinct_fingerprints = staged(distinct_fingerprints, "distinct-fingerprints")
    roots = connected_components(
        find_spanning_edges(distinct_fingerprints, max_distance)
    )
    with_roots = distinct_fingerprints.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    with_roots = with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
    groups = with_roots.groupBy("root").agg(
        F.min("best")["document"].alias("first"), F.sum("n_rows").alias("n_rows")
    )
    duplicate_groups = groups.filter("n_rows > 1").drop("n_rows")
    canonical_keys = lookup_join(with_roots, duplicate_groups, "root").select(
        "fingerprint", "first"
    )
    members = lookup_join(doc_fingerprints, canonical_keys, "fingerprint", "left")
    return members.withColumn("first", F.coalesce("first", "document"))


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(SEED))
    n_shingles = len(words) - shingle_size + 1
    bit_counts = np.zeros(BITS, np.int64)
    for _ in range(0, n_shingles, SHINGLES_PER_CHUNK):
        hash_bytes = np.fromiter(islice(hashes, SHINGLES_PER_CHUNK), np.uint64).view(
            np.uint8
        )
        bit_counts += (
            np.unpackbits(hash_bytes).reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
        )
    return int(np.packbits(2 * bit_counts > n_shingles).view(np.int64)[0])
