"""Text quality signals that distinguish prose from noise without language-specific word lists."""

import math
import operator
import string
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from pricewright.llm.arrays import build_list_array

# Each character class is measured as a fraction of the text's bytes.
CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "pauses": ".,;:",
    "exclamations": "!?",
    "markup": "#$%&*@^~",
    "separators": "/=\\_|",
    "brackets": "()<>[]{}",
    "line_breaks": "\n",
}
RATE_NAMES = (*CHARACTER_CLASSES, "word_length", "short_words", "stutter", "variety")
BYTE_CLASS_MATRIX = np.array(
    [
        [chr(byte) in chars for chars in CHARACTER_CLASSES.values()]
        for byte in range(256)
    ],
    float,
)
SHORT_WORD_BYTES = 3


def text_signals(text: Column) -> Column:
    """Return the full text's word count, then its ``RATE_NAMES`` values; zeros if it has no words."""

    def compute_signals_batch(texts: pa.Array) -> pa.Array:
        signals = np.array(
            [_compute_signals(text.as_py() or b"") for text in texts], np.float32
        )
        return build_list_array(
            signals.ravel(), np.full(len(texts), 1 + len(RATE_NAMES))
        )

    return F.arrow_udf(compute_signals_batch, "array<float>")(text.cast("binary"))


def signal_matrix(signals: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a ``text_signals`` column to a matrix with one row per text."""
    return (
        pc.list_flatten(signals)
        .to_numpy()
        .astype(float)
        .reshape(-1, 1 + len(RATE_NAMES))
    )


def _compute_signals(text: bytes) -> list[float]:
    words = text.split()
    n_words = len(words)
    if not n_words:
        return [0.0] * (1 + len(RATE_NAMES))
    class_fractions = (
        np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        @ BYTE_CLASS_MATRIX
        / len(text)
    )
    word_lengths = np.fromiter(map(len, words), np.int32, n_words)
    return [
        n_words,
        *class_fractions,
        math.log(word_lengths.sum() / n_words),
        np.count_nonzero(word_lengths <= SHORT_WORD_BYTES) / n_words,
        sum(map(operator.eq, words, islice(words, 1, None))) / n_words,
        math.log1p(len(set(words))) / math.log1p(n_words),
    ]
