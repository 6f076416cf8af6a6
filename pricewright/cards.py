"""Card domain definitions: fields, training eligibility rules and price model features."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.functions.columns import all_of
from pricewright.functions.numbers import finite_number
from pricewright.functions.text import words
from pricewright.ml.families import (
    CategoricalFeature,
    IntegerTextFeature,
    ListFlags,
    NoneOfFlag,
    NumericFeature,
    StatusFlags,
    WordFlags,
)
from pricewright.operators.projection import (
    filter_matching,
    select_columns,
    with_nested_number,
)
from pricewright.sources.tables import read_table

COLORS = ("W", "U", "B", "R", "G")
LEGALITY_STATUSES = ("legal", "not_legal", "banned", "restricted")

# Report labels for a subtotal over all values and for a missing set.
ALL_LABEL = "(all)"
NONE_LABEL = "(none)"

# Random seed for all splits and samples.
SEED = 84
# Minimum number of occurrences for a term to qualify as a feature.
MIN_FREQUENT_COUNT = 50
# Ordering columns for card updates and price quotes; greater values are more recent.
UPDATE_ORDER = ("changed_at", "update_id")
QUOTE_ORDER = ("quoted_at", "quote_id")

# Fields used by the price model, and fields shown when exploring creatures.
MODELLING_FIELDS = (
    "name cmc power toughness colors color_identity price edhrec_rank keywords type_line"
    " legalities rarity"
).split()
EXPLORATION_FIELDS = (
    "name lang mana_cost released_at color_identity layout keywords loyalty power toughness"
    " produced_mana type_line prices"
).split()

CMC = NumericFeature("cmc", "cmc")
POWER = IntegerTextFeature("power", "power")
TOUGHNESS = IntegerTextFeature("toughness", "toughness")
POPULARITY = NumericFeature("edhrec_rank", "edhrec_rank", fill=0)
RARITY = CategoricalFeature("rarity", "rarity")
COLORLESS = NoneOfFlag("colorless", "colors", values=COLORS)
COLOR = ListFlags("color", "colors", terms=COLORS)
IDENTITY = ListFlags("identity", "color_identity", terms=COLORS)
KEYWORD = ListFlags("keyword", "keywords", top_k=50)
TYPE = WordFlags("type", "type_line", top_k=120)
LEGALITY = StatusFlags("legality", "legalities", status="legal")

# The price model's feature families, in feature vector order.
FEATURES = (
    CMC,
    POWER,
    TOUGHNESS,
    POPULARITY,
    RARITY,
    COLORLESS,
    COLOR,
    IDENTITY,
    KEYWORD,
    TYPE,
    LEGALITY,
)


def price_text() -> Column:
    """Return the raw euro price string."""
    return F.col("prices")["eur"]


def price() -> Column:
    """Return the euro price (the training label), or null if it is not a finite number."""
    return finite_number(price_text())


def creature_conditions() -> dict[str, Column]:
    """Return the named predicates that a card must satisfy to be scored by the model."""
    return {
        "physical": ~F.col("digital"),
        "creature": F.col("type_line").contains("Creature"),
        "one_faced": F.col("card_faces").isNull(),
    }


def type_line_words() -> Column:
    """Tokenize the type line into an array of words."""
    return words(F.col("type_line"))


def vocabulary_terms() -> dict[str, Column]:
    """Return the term arrays used to fit vocabularies, keyed by vocabulary name."""
    return {"keyword": F.col("keywords"), "type": type_line_words()}


def creatures(cards: DataFrame) -> DataFrame:
    """Filter to physical, single-faced creatures and add a nullable ``price`` column."""
    priced_df = with_nested_number(cards, "price", "prices", "eur")
    return priced_df.filter(all_of(creature_conditions().values()))


def eligible(cards: DataFrame) -> DataFrame:
    """Filter to the cards eligible for training: creatures with a valid price."""
    # The null check on the raw string is redundant, but only it is pushed down to the file scan.
    return creatures(cards).filter(
        price_text().isNotNull() & F.col("price").isNotNull()
    )


def is_eligible() -> Column:
    """Check whether ``eligible`` would keep a card. A missing field gives null instead of false."""
    return all_of(creature_conditions().values()) & price().isNotNull()


def modelling_rows(cards: DataFrame, keep: Sequence[str] = ("id",)) -> DataFrame:
    """Select the ``keep`` columns and the modelling fields from the eligible cards."""
    return select_columns(eligible(cards), [*keep, *MODELLING_FIELDS])


def filter_all_creatures(cards: DataFrame) -> DataFrame:
    """Filter to type lines containing "creature" in any case: the broader set for exploration."""
    return filter_matching(cards, "type_line", "creature")


def filter_non_deleted(updates: DataFrame) -> DataFrame:
    """Filter out delete events from the card updates."""
    return updates.filter(~F.col("is_deleted"))


def usable_quotes(quotes: DataFrame) -> DataFrame:
    """Return ``quote_id, card_id, quoted_at, price`` for quotes with a valid euro price.

    Duplicates are not removed.
    """
    priced_df = quotes.filter(price_text().isNotNull()).select(
        "quote_id", "card_id", "quoted_at", price().alias("price")
    )
    return priced_df.filter(F.col("price").isNotNull())


def read_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the card catalog."""
    return read_table(spark, data_dir, "cards")


def read_eligible_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the catalog's eligible cards, with all their columns and ``price``."""
    return eligible(read_cards(spark, data_dir))
