"""Fixtures for the corpus operators."""

import os

import pytest

from pricewright.llm import queries
from pricewright.session import settings


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ.get("TOKENIZER_DIR") or pytest.fail(
        f"set TOKENIZER_DIR to the folder of {queries.BYTE_TOKENIZER} and {queries.WORD_TOKENIZER}"
    )


@pytest.fixture(
    scope="session", params=[queries.BYTE_TOKENIZER, queries.WORD_TOKENIZER]
)
def tokenizer_path(request, tokenizer_dir):
    return os.path.join(tokenizer_dir, request.param)


@pytest.fixture(scope="session")
def word_tokenizer_path(tokenizer_dir):
    return os.path.join(tokenizer_dir, queries.WORD_TOKENIZER)


@pytest.fixture
def as_on_a_cluster(spark):
    """Simulate a cluster run: disable partition coalescing and auto-broadcast, and shrink Arrow batches."""
    with settings(
        spark,
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
            "spark.sql.shuffle.partitions": "4",
        },
    ):
        yield
