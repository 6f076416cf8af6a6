"""Tests for token encoding, decoding and counting against the tokenizers library."""

import hashlib
import json
import random
from collections import Counter
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from pricewright.llm import queries
from pricewright.llm.arrays import to_byte_buffer
from pricewright.llm.bpe import BytePairModel
from pricewright.llm.encoding import decode_token_ids, encode_documents
from pricewright.llm.token_counts import count_tokens
from pricewright.session import create_local_dataframe
from pricewright.sources.tables import read_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, collect_sorted_rows

# Characters and strings that can expose bugs in pre-tokenization, normalization or lowercasing.
EDGE_CASE_FRAGMENTS = [
    *"aabest'. ,\n\n  \t\r\x0b\x1c\x85\xa0\u2003\u3000éÉßİΣς1²٣_-!中\u0301😀Ѐџ×\x00",
    *["<|endoftext|>", "<|startoftext|>", "<|", "|>", "</w>", "'ll"],
]


def packed(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(15)))
        for _ in range(1_500)
    ]
    texts += [
        " ".join(map(chr, range(0x20, 0x500))),
        generate_prose(0, 5_000),
        " " * 3_000 + "x",
    ]
    texts += ["a" * 100_001, "".join(rng.choices("acgt", k=20_000))]
    return [*enumerate(texts), *EDGE_CASE_ROWS]


def test_token_ids_and_decoded_text_match_reference(spark, tokenizer_path, rows):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = Counter()
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        expected[
            doc_id,
            packed(ids),
            tokenizer.decode(ids, skip_special_tokens=False),
            len(ids),
        ] += 1
    docs_df = with_conflicting_columns(documents(spark, rows))
    result_df = encode_documents(docs_df, tokenizer_path, with_decoded=True)
    assert "Exchange" not in get_executed_plan(result_df)
    assert Counter(map(tuple, result_df.collect())) == expected


def test_decoding_arbitrary_ids_matches_reference(spark, tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    rng = random.Random(2)
    id_lists = [
        rng.choices([*range(300), 49_407, 50_256, 99_999], k=size)
        for size in range(200)
    ]
    ids_df = create_local_dataframe(
        spark, [*zip(map(packed, id_lists)), (None,)], "ids binary"
    )
    actual = ids_df.select(decode_token_ids(F.col("ids"), tokenizer_path)).collect()
    assert [text for (text,) in actual] == tokenizer.decode_batch(
        [*id_lists, []], False
    )


@pytest.mark.parametrize("seed", range(20))
def test_flags_exactly_the_incorrect_proposals_with_random_merges(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 12:
        pair = rng.choice(tokens), rng.choice(tokens)
        if "".join(pair) not in tokens and len("".join(pair)) < 7:
            merges.append(pair)
            tokens.append("".join(pair))
    alphabet = sorted(pre_tokenizers.ByteLevel.alphabet())
    reference_model = models.BPE(
        {token: i for i, token in enumerate(alphabet + tokens[2:])}, merges
    )
    model = BytePairModel(json.loads(Tokenizer(reference_model).to_str()))
    words = [
        "".join(word) for size in range(1, 10) for word in product("ab", repeat=size)
    ]
    expected = [
        [token.id for token in reference_model.tokenize(word)] for word in words
    ]

    symbols, offsets = to_byte_buffer(pa.array(words))
    proposed_ids = model.propose(symbols, offsets)
    proposals = [
        part[part >= 0].tolist() for part in np.split(proposed_ids, offsets[1:-1])
    ]
    is_mismatch = [proposal != ids for proposal, ids in zip(proposals, expected)]
    assert model.failing_words(proposed_ids, offsets).tolist() == is_mismatch
    assert model.encode(pa.array(words))[0].tolist() == sum(expected, [])


@pytest.mark.parametrize("sample_documents, max_common_bytes", [(0, 0), (300, 2_000)])
def test_token_counts_match_reference_regardless_of_sampling(
    spark, tokenizer_path, rows, sample_documents, max_common_bytes
):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = Counter(
        (doc_id, len((text or "").encode()), len(tokenizer.encode(text or "")))
        for doc_id, text in rows
    )
    result_df = count_tokens(
        with_conflicting_columns(documents(spark, rows)),
        tokenizer_path,
        sample_documents=sample_documents,
        max_common_bytes=max_common_bytes,
    )
    assert Counter(collect_sorted_rows(result_df)) == expected


def test_queries_match_reference_tokenizers(spark, tiny_dir, tokenizer_dir):
    byte_tokenizer, word_tokenizer = (
        Tokenizer.from_file(f"{tokenizer_dir}/{name}")
        for name in (queries.BYTE_TOKENIZER, queries.WORD_TOKENIZER)
    )
    expected_counts, expected_digests = set(), set()
    for doc_id, text in collect_sorted_rows(
        read_table(spark, tiny_dir, "documents"), "doc_id", "text"
    ):
        n_tokens = len(byte_tokenizer.encode(text))
        ids = word_tokenizer.encode(text).ids
        expected_counts.add((doc_id, len(text.encode()), n_tokens, n_tokens > 1024))
        values = (
            packed(ids),
            word_tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected_digests.add(
            (doc_id, len(ids), *(hashlib.sha256(value).hexdigest() for value in values))
        )
    assert (
        set(collect_sorted_rows(queries.document_token_counts(spark, tiny_dir)))
        == expected_counts
    )
    assert (
        set(collect_sorted_rows(queries.bpe_round_trip(spark, tiny_dir)))
        == expected_digests
    )


def test_rejects_unsupported_tokenizer_config(spark, word_tokenizer_path, tmp_path):
    config = json.loads(Path(word_tokenizer_path).read_text(encoding="utf-8"))
    (tmp_path / "other.json").write_text(
        json.dumps(config | {"normalizer": {"type": "NFKC"}})
    )
    with pytest.raises(ValueError, match="not supported"):
        encode_documents(documents(spark, []), str(tmp_path / "other.json"))


@pytest.mark.parametrize("operator", [encode_documents, count_tokens])
def test_handles_empty_input_and_null_text(spark, word_tokenizer_path, operator):
    assert operator(documents(spark, []), word_tokenizer_path).collect() == []
    assert (
        operator(documents(spark, [(1, None)]), word_tokenizer_path).first().n_tokens
        == 0
    )
