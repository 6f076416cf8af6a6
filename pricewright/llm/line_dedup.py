"""JVM-only deduplication of lines that repeat across documents, such as menus and footers.

Only line hashes are sorted. The result is one compressed keep bitmap per document, and only these
bitmaps are joined back to the texts.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewright.functions.columns import column, coalesce_to_empty_array
from pricewright.llm.tables import (
    apply_edits,
    document_key,
    find_hot_keys,
    evaluate_once,
    staged,
)

WHITESPACE = " \t\n\x0b\x0c\r"
# Two independent hashes, 96 bits in total, make a collision unlikely even with a trillion lines.
HASH_COLUMNS = ["hash", "check"]
LINES_PER_WORD = 64
KEEP_ALL_MASK = -1


def drop_repeated_lines(
    docs: DataFrame,
    min_length: int = 20,
    min_documents: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate lines that appear in at least ``min_documents`` documents.

    Each such line is kept only in the document with the largest id. Texts are split on line feeds,
    and lines are compared after trimming ASCII whitespace and lowercasing A-Z. Lines shorter than
    ``min_length`` code points are always kept.

    Returns every row with its text rewritten, plus ``n_lines`` (the original count) and
    ``n_dropped``. These two overwrite columns of the same name; all other columns pass through. A
    null or empty text counts as one line and is unchanged. Rows with the same id and text are one
    document and get the same result. Different texts that tie for the largest id all keep the line,
    and null ids sort lowest. Texts are never truncated, and empty input produces empty output.
    """
    text = column(text_col)
    lines = _split_lines(text)

    def build_output_columns(edit: Column) -> dict[str, Column]:
        deduplicated_text = F.array_join(
            filter_lines_by_bitmap(lines, edit["keep"]), "\n"
        )
        return {
            text_col: F.when(edit.isNull(), text).otherwise(deduplicated_text),
            "n_lines": F.size(lines).cast("long"),
            "n_dropped": F.coalesce(edit["n_dropped"], F.lit(0)),
        }

    bitmaps = build_keep_bitmaps(docs, min_length, min_documents, id_col, text_col)
    return apply_edits(
        docs, bitmaps, document_key(id_col, text_col), build_output_columns
    )


def build_keep_bitmaps(
    docs: DataFrame,
    min_length: int = 20,
    min_documents: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``document``, ``keep`` and ``n_dropped`` for each document with lines to drop.

    ``keep`` is a sorted array of (word, bits): bit i of word w is set if line 64 * w + i is kept.
    Words with all bits set are omitted, as are documents that contain only such words.
    """
    occurrences = staged(
        _hash_line_occurrences(docs, min_length, id_col, text_col), "line-hashes"
    )
    duplicates = _find_duplicate_occurrences(occurrences, min_documents)
    position = F.col("position")
    line_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), position % LINES_PER_WORD
    )
    bitmap_words = duplicates.groupBy(
        "document", (position / LINES_PER_WORD).cast("int").alias("word")
    ).agg(F.bitwise_not(F.bit_or(line_mask)).alias("bits"))
    return bitmap_words.groupBy("document").agg(
        F.sort_array(F.collect_list(F.struct("word", "bits"))).alias("keep"),
        F.sum(LINES_PER_WORD - F.bit_count("bits")).alias("n_dropped"),
    )


def filter_lines_by_bitmap(lines: Column, bitmap: Column) -> Column:
    """Filter an array of lines by its keep bitmap, in time linear in the number of lines."""
    bitmap = coalesce_to_empty_array(bitmap)

    def fill_omitted_words(entry: Column, index: Column) -> Column:
        n_omitted = entry["word"] - F.coalesce(
            F.get(bitmap, index - 1)["word"] + 1, F.lit(0)
        )
        return F.array_append(
            F.array_repeat(F.lit(KEEP_ALL_MASK).cast("long"), n_omitted), entry["bits"]
        )

    def is_kept(words: Column, position: Column) -> Column:
        word = F.coalesce(
            F.get(words, (position / LINES_PER_WORD).cast("int")), F.lit(KEEP_ALL_MASK)
        )
        return F.bit_get(word, position % LINES_PER_WORD) == 1

    dense_bitmap = F.flatten(F.transform(bitmap, fill_omitted_words))
    return evaluate_once(
        dense_bitmap, lambda words: F.filter(lines, lambda _, i: is_kept(words, i))
    )


def _split_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _hash_line_occurrences(
    docs: DataFrame, min_length: int, id_col: str, text_col: str
) -> DataFrame:
    lines = docs.select(
        document_key(id_col, text_col).alias("document"),
        _split_lines(column(text_col)).alias("lines"),
    ).select("document", F.posexplode("lines").alias("position", "line"))
    line = F.col("line")
    lines = lines.withColumn("line", F.btrim(line, F.lit(WHITESPACE)))
    # lower() is much faster than translate(), but would also change non-ASCII letters.
    dedup_key = F.when(F.octet_length(line) == F.length(line), F.lower(line)).otherwise(
        F.translate(line, ascii_uppercase, ascii_lowercase)
    )
    keyed_lines = lines.filter(F.length(line) >= min_length).withColumn(
        "key", dedup_key
    )
    return keyed_lines.select(
        F.xxhash64("key").alias("hash"),
        F.hash("key").alias("check"),
        "document",
        "position",
    )


def _find_duplicate_occurrences(
    occurrences: DataFrame, min_documents: int
) -> DataFrame:
    """Return occurrences of repeated lines, excluding those in the document with the largest id.

    Occurrences are range-partitioned by hash. To avoid skew, hot keys are also partitioned by
    document. No single task then sees all rows of a hot key, so its largest id and document count
    are pre-aggregated.
    """
    document = F.col("document")
    hot_key_stats = (
        occurrences.join(
            F.broadcast(find_hot_keys(occurrences, HASH_COLUMNS)),
            HASH_COLUMNS,
            "left_semi",
        )
        .groupBy(*HASH_COLUMNS)
        .agg(
            F.max(document["id"]).alias("hot_id"),
            F.count_distinct(document).alias("hot_count"),
        )
    )
    partitioned = (
        occurrences.join(F.broadcast(hot_key_stats), HASH_COLUMNS, "left")
        .withColumn("part", F.when(F.col("hot_count").isNotNull(), document))
        .repartitionByRange(*HASH_COLUMNS, "part")
        .sortWithinPartitions(*HASH_COLUMNS, "part", document.desc(), "position")
    )
    rank_window = Window.partitionBy(*HASH_COLUMNS, "part").orderBy(document.desc())
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_stats = partitioned.withColumn(
        "document_no", F.dense_rank().over(rank_window)
    ).select(
        "document",
        "position",
        F.coalesce("hot_id", F.first(document["id"]).over(full_window)).alias(
            "first_id"
        ),
        F.coalesce("hot_count", F.max("document_no").over(full_window)).alias(
            "n_documents"
        ),
    )
    has_max_id = document["id"].eqNullSafe(F.col("first_id"))
    return with_stats.filter((F.col("n_documents") >= min_documents) & ~has_max_id)
