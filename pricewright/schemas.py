"""Explicit schemas for card records in JSON dumps and for the streaming source tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.functions.numbers import finite_number

# Play formats and price types in the typed tables.
FORMATS = (
    "budget casual classic duo gauntlet heritage league marathon ranked seasonal skirmish tavern"
).split()
PRICE_KEYS = "eur eur_foil tix usd usd_etched usd_foil".split()

# Card fields in a JSON dump. Formats and price types are added over time, so they are read as maps.
# ``cmc`` is sometimes quoted, so it is read as a string and converted by ``with_numeric_cost``.
RECORD_TYPES = {
    "id": "bigint",
    "name": "string",
    "lang": "string",
    "released_at": "string",
    "set_code": "string",
    "layout": "string",
    "digital": "boolean",
    "mana_cost": "string",
    "cmc": "string",
    "type_line": "string",
    "oracle_text": "string",
    "power": "string",
    "toughness": "string",
    "loyalty": "string",
    "colors": "array<string>",
    "color_identity": "array<string>",
    "color_indicator": "array<string>",
    "produced_mana": "array<string>",
    "keywords": "array<string>",
    "card_faces": "array<struct<name: string, mana_cost: string, type_line: string>>",
    "legalities": "map<string, string>",
    "rarity": "string",
    "edhrec_rank": "bigint",
    "prices": "map<string, string>",
}


def record_schema(*names: str, **type_overrides: str) -> str:
    """Return DDL for the named record fields (all by default), with optional type overrides."""
    types = RECORD_TYPES | type_overrides
    return ", ".join(f"{name} {types[name]}" for name in names or RECORD_TYPES)


def with_numeric_cost(records: DataFrame) -> DataFrame:
    """Convert ``cmc`` in parsed records to a number, whether or not it was quoted."""
    return records.withColumn("cmc", finite_number(F.col("cmc")))


def _string_struct_ddl(names: list[str]) -> str:
    return "struct<" + ", ".join(f"{name}: string" for name in names) + ">"


# Fields required by the price model. ``card_faces`` is only checked for presence, so it is read as
# a string, which accepts any JSON value.
MODELLING_RECORD = record_schema(
    *"id name digital card_faces type_line prices cmc power toughness edhrec_rank".split(),
    *"colors color_identity keywords legalities rarity".split(),
    card_faces="string",
)

DUMP_LINES = "line_id bigint, file_name string, line_no int, fetched_at timestamp_ntz, line_text string"
CARD_UPDATES = (
    "update_id bigint, card_id bigint, changed_at timestamp_ntz, received_at timestamp_ntz,"
    " is_deleted boolean, "
) + record_schema(
    *[name for name in RECORD_TYPES if name != "id"],
    cmc="double",
    legalities=_string_struct_ddl(FORMATS),
    prices=_string_struct_ddl(PRICE_KEYS),
)
PRICE_QUOTES = (
    "quote_id bigint, card_id bigint, quoted_at timestamp_ntz, received_at timestamp_ntz,"
    f" prices {_string_struct_ddl(PRICE_KEYS)}"
)
