"""Builders for small document and embedding tables, plus edge cases every operator must handle."""

import random

from pricewright.session import create_local_dataframe

SYLLABLES = "ka lo mi ren tu vas en or ith pel dra sun é ña".split()

# Null and duplicate IDs, duplicate rows, and texts that are null, empty or blank.
EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\n\n"),
    (None, "A text without an id, long enough to count."),
    (None, None),
    (904, "This whole row is here twice, word for word."),
    (904, "This whole row is here twice, word for word."),
    (905, "One of two texts under the same id."),
    (905, "The other, which shares nothing but that."),
]

# Names that the operators use for intermediate columns, and one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "document Edit edit_ row hash line lines key position spans fingerprint signals score ids"
    " start length piece number tally notices vector node owner rank _slice a.b"
).split()


def documents(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id long, text string").coalesce(3)


def embeddings(spark, rows):
    return create_local_dataframe(
        spark, rows, "vec_id long, embedding array<double>"
    ).coalesce(3)


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *[f"'own {name}' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES]
    )


def assert_conflicting_columns_unchanged(df):
    for row in df.collect():
        assert [row[name] for name in CONFLICTING_COLUMN_NAMES] == [
            f"own {name}" for name in CONFLICTING_COLUMN_NAMES
        ]


def generate_sentence(rng, n_words):
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return " ".join(words).capitalize() + "."


def generate_prose(seed, n_sentences=12):
    rng = random.Random(seed)
    return " ".join(
        generate_sentence(rng, rng.randint(7, 14)) for _ in range(n_sentences)
    )


def generate_low_quality_text(seed):
    """Generate prose corrupted in one of four ways, selected by ``seed``."""
    words = generate_prose(seed).split()
    return [
        " ".join(f"{word}###" for word in words),
        " ".join(f"{word.upper()}!!" for word in words),
        " | ".join(words),
        " ".join(word for word in words[:15] for _ in range(8)),
    ][seed % 4]
