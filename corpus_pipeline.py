"""Five-stage pipeline that turns raw documents into packed training sequences.

Quality filtering runs first so that deduplication cannot keep a low-quality copy. The next stages
remove boilerplate lines, near-duplicate documents and repeated passages. The remaining text is
tokenized and packed.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the table directory, and reads only
``doc_id`` and ``text``. All stages but the last pass through any other input columns, keeping
``n_chars`` in sync with the text. Texts are never truncated, and empty input produces empty output.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.llm import queries
from pricewright.llm.line_dedup import drop_repeated_lines
from pricewright.llm.packing import assemble_sequences, pack_documents
from pricewright.llm.quality import drop_low_quality
from pricewright.llm.simhash import drop_near_duplicates
from pricewright.llm.span_dedup import drop_repeated_spans
from pricewright.llm.tables import staged
from pricewright.session import session_builder, spread
from pricewright.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null and blank ones.

    Rows are scored on text alone, so duplicate rows and null ids get no special handling.
    """
    return drop_low_quality(
        spread(docs), queries.trusted_ids(spark, sf_dir), queries.MIN_QUALITY
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate long lines shared by at least three documents.

    Each such line is kept only in the document with the largest id (nulls sort lowest). No rows are
    dropped, even if their text becomes empty. Duplicate rows count once, and null text stays null.
    """
    return _restore_rows_with_text(drop_repeated_lines(_with_row_struct(docs)), docs)


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each near-duplicate cluster.

    Duplicate rows belong to the same cluster, as do all null and blank texts.
    """
    return drop_near_duplicates(spread(docs), shingle_words=4, max_distance=4)


def dedup_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep only the first occurrence of each repeated sentence span, ordering null ids last.

    Rows tied for first all keep the span. No rows are dropped, even if their text becomes empty,
    and null text stays null.
    """
    return _restore_rows_with_text(
        drop_repeated_spans(_with_row_struct(spread(docs))), docs
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the sequence packing manifest. Null or empty text encodes to just the end token."""
    return queries.build_packing_manifest(spread(docs))


PIPELINE_STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_documents),
    ("substring_dedup", dedup_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to the shared staging directory."""
    return _run_stages(PIPELINE_STAGES, spark, sf_dir)


def build_training_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Like ``run``, but return padded token id sequences instead of the packing manifest."""
    docs = _run_stages(PIPELINE_STAGES[:-1], spark, sf_dir)
    tokenizer_path = queries.resolve_tokenizer_path(queries.WORD_TOKENIZER)
    packed_df = pack_documents(
        spread(docs), tokenizer_path, queries.END_ID, queries.SEQUENCE_TOKENS
    )
    return assemble_sequences(packed_df, queries.END_ID, queries.SEQUENCE_TOKENS)


def main(argv: Sequence[str] | None = None) -> None:
    """Clean and pack a folder's documents, and write the training sequences as Parquet."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "tables", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a folder that does not exist yet")
    args = parser.parse_args(argv)
    spark = session_builder().getOrCreate()
    build_training_sequences(spark, args.tables).write.parquet(args.output)


def _run_stages(stages: Sequence[tuple], spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in stages:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs


def _with_row_struct(docs: DataFrame) -> DataFrame:
    """Nest the input columns in a struct so that an operator's columns cannot overwrite them."""
    row = F.struct("*").withField("text", F.lit(None).cast("string"))
    return docs.select("doc_id", "text", row.alias("row"))


def _restore_rows_with_text(rewritten_df: DataFrame, docs: DataFrame) -> DataFrame:
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    return rewritten_df.select(row.alias("row")).select("row.*")


if __name__ == "__main__":
    main()
