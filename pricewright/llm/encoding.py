"""Encode text to token ids and decode it back, matching the ``tokenizers`` library's output.

Token ids are packed into one binary value per row as little-endian unsigned 32-bit integers.
Training loaders read this format, and Spark can shuffle, slice and hash it without unpacking.
"""

import json
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.functions.columns import column
from pricewright.llm.arrays import (
    to_byte_buffer,
    from_byte_buffer,
    build_list_array,
    lengths_to_offsets,
    chunk_row_ranges,
)
from pricewright.llm.bpe import BytePairModel
from pricewright.llm.pretokens import Pretokenizer, token_bytes

ID_TYPE = np.dtype("<u4")
ID_BYTES = ID_TYPE.itemsize
WORDS_PER_CHUNK = 1 << 18


class Decoder:
    """Decoder built from a tokenizer config. Converts ids to text, including special tokens."""

    def __init__(self, config: dict):
        self.is_byte_level = config["decoder"] is not None
        if self.is_byte_level and config["decoder"]["type"] != "ByteLevel":
            raise ValueError("only a byte-level decoder, or none, is supported")
        to_bytes = token_bytes if self.is_byte_level else str.encode
        bytes_by_id = {
            token_id: to_bytes(token)
            for token, token_id in config["model"]["vocab"].items()
        }
        bytes_by_id |= {
            added["id"]: added["content"].encode() for added in config["added_tokens"]
        }
        # The last entry is a null sentinel for all out-of-vocabulary ids above the maximum.
        self.spellings = pa.array(
            map(bytes_by_id.get, range(max(bytes_by_id) + 2)), pa.binary()
        )

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each row's packed ids, skipping unknown ids and replacing invalid UTF-8."""
        data, offsets = to_byte_buffer(packed_ids)
        tokens = self.spellings.take(
            np.minimum(data.view(ID_TYPE), len(self.spellings) - 1)
        )
        offsets = offsets // ID_BYTES
        if tokens.null_count:
            offsets = lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        tokens = build_list_array(tokens.drop_null(), np.diff(offsets))
        if not self.is_byte_level:
            return pc.binary_join(tokens, b" ").view(pa.string())
        joined = pc.binary_join(tokens, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())


@lru_cache(maxsize=4)
def load_tokenizer(path: str) -> tuple[Pretokenizer, BytePairModel, Decoder]:
    """Load a ``tokenizers`` JSON file. Closures ship the result, so executors don't need the file."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    return Pretokenizer(config), BytePairModel(config), Decoder(config)


def encode_documents(
    docs: DataFrame,
    tokenizer_path: str,
    with_decoded: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each row without a shuffle, returning ``doc_id``, ``ids`` and ``n_tokens``.

    ``with_decoded`` adds the round-tripped text as ``decoded`` in the same pass. No special tokens
    are inserted, but any that appear in the text are mapped to their ids. Null or empty text
    produces no ids, and text is never truncated. Rows are processed independently, so null ids and
    duplicate rows pass through. Other columns are ignored, and empty input gives an empty result.
    """
    pretokenizer, model, decoder = load_tokenizer(tokenizer_path)

    def encode_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        pretokenized = pretokenizer.split(batch["text"])
        ids, counts = model.encode(pretokenized.pretokens)
        packed = from_byte_buffer(
            ids.astype(ID_TYPE), ID_BYTES * lengths_to_offsets(counts), pa.binary()
        )
        for start, stop in chunk_row_ranges(pretokenized.word_offsets, WORDS_PER_CHUNK):
            pretokens, lengths = pretokenized.sequences(start, stop)
            encoded = pc.binary_join(
                build_list_array(packed.take(pretokens), lengths), b""
            )
            decoded = {"decoded": decoder.decode(encoded)} if with_decoded else {}
            yield pa.record_batch(
                {"doc_id": batch["doc_id"][start:stop], "ids": encoded, **decoded}
            )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from encode_batch(batch)

    texts = docs.select(column(id_col).alias("doc_id"), column(text_col).alias("text"))
    schema = (
        f"doc_id {texts.dtypes[0][1]}, ids binary" + ", decoded string" * with_decoded
    )
    n_tokens = (F.octet_length("ids") / ID_BYTES).cast("long")
    return texts.mapInArrow(encode_partition, schema).withColumn("n_tokens", n_tokens)


def decode_token_ids(ids: Column, tokenizer_path: str) -> Column:
    """Decode a column of packed token ids. Null decodes to an empty string."""
    *_, decoder = load_tokenizer(tokenizer_path)
    return F.arrow_udf(lambda packed: decoder.decode(packed), "string")(ids)
