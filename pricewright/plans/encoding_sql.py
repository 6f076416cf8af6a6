"""SQL equivalents of the ``encoding`` plans."""

from pricewright.cards_sql import (
    MANA_COST,
    ELIGIBLE,
    IS_CREATURE,
    NON_DELETED_UPDATES,
    digits,
    words,
)
from pricewright.plans.vocabulary_sql import VOCABULARY_KINDS, ranked_terms

_COLORS = "['W', 'U', 'B', 'R', 'G']"
_IS_COLORLESS = f"list_has_any(colors, {_COLORS}) IS NOT TRUE"
_IMPUTED_COST = f"coalesce({MANA_COST}, (SELECT avg({MANA_COST}) FROM eligible))"
_TERMS = f"""{ELIGIBLE},
terms AS ({ranked_terms("eligible", {"rarity": "[rarity]", **VOCABULARY_KINDS})})"""


def _imputed_digits(name: str) -> str:
    return f"coalesce({digits(name)}, (SELECT trunc(avg({digits(name)}))::INTEGER FROM eligible))"


COLOR_FLAG_COLUMNS = ", ".join(
    f"list_contains({column}, '{color}') IS TRUE AS {prefix}_{color.lower()}"
    for prefix, column in [("color", "colors"), ("identity", "color_identity")]
    for color in "WUBRG"
)

PARSED_STATS = f"""
SELECT id, {digits("power")} AS power, {digits("toughness")} AS toughness FROM cards
"""

IMPUTED_COSTS = f"WITH {ELIGIBLE} SELECT id, {_IMPUTED_COST} AS cmc FROM eligible"

IMPUTED_RANKS = (
    f"WITH {ELIGIBLE} SELECT id, coalesce(edhrec_rank, 0) AS edhrec_rank FROM eligible"
)

IMPUTED_NUMBERS = f"""
WITH {ELIGIBLE}
SELECT id, {_IMPUTED_COST} AS cmc, {MANA_COST} IS NULL AS cmc_filled,
    coalesce(edhrec_rank, 0) AS edhrec_rank
FROM eligible
"""

IMPUTED_STATS = f"""
WITH {ELIGIBLE}
SELECT id, {digits("power")} AS power_parsed, {digits("toughness")} AS toughness_parsed,
    {_imputed_digits("power")} AS power, {_imputed_digits("toughness")} AS toughness
FROM eligible
"""

COLOR_FLAGS = f"""
WITH {ELIGIBLE} SELECT id, {COLOR_FLAG_COLUMNS}, {_IS_COLORLESS} AS is_colorless FROM eligible
"""

COLORLESS_FLAGS = (
    f"WITH {ELIGIBLE} SELECT id, {_IS_COLORLESS} AS is_colorless FROM eligible"
)

LEGALITY_FLAGS = rf"""
WITH {ELIGIBLE}
SELECT id, COLUMNS(* EXCLUDE id) IS NOT DISTINCT FROM 'legal' AS "legality_\0"
FROM (SELECT id, legalities.* FROM eligible)
"""

KEYWORD_FLAGS = f"""
WITH {_TERMS}
SELECT DISTINCT id, rank_no::INTEGER AS rank_no, term AS keyword
FROM (SELECT id, unnest(keywords) AS term FROM eligible) JOIN terms USING (term)
WHERE kind = 'keyword' AND rank_no <= 50
"""

TYPE_FLAGS = f"""
WITH {_TERMS}
SELECT DISTINCT id, rank_no::INTEGER AS rank_no, term AS token
FROM (SELECT id, unnest({words("type_line")}) AS term FROM eligible) JOIN terms USING (term)
WHERE kind = 'type' AND rank_no <= 120
"""

_RARITIES = f"""{_TERMS},
rarities AS (SELECT term AS rarity, rank_no - 1 AS place FROM terms WHERE kind = 'rarity')"""

RARITY_INDEXES = f"""
WITH {_RARITIES}
SELECT id, rarity, place::INTEGER AS rarity_index FROM eligible JOIN rarities USING (rarity)
"""

RARITY_INDICATORS = f"""
WITH {_RARITIES},
records AS (
    SELECT *, (SELECT count(*) FROM rarities) AS known
    FROM (
        SELECT 'card' AS origin, id AS row_id, rarity FROM eligible
        UNION SELECT 'update', update_id, rarity FROM card_updates))
SELECT origin, row_id, rarity, coalesce(place, known)::INTEGER AS rarity_index,
    repeat('0', rarity_index) || '1' || repeat('0', known - rarity_index) AS one_hot
FROM records LEFT JOIN rarities USING (rarity)
"""

_LAYOUT = f"""{_TERMS},
places(family, term, place) AS (
    SELECT unnest(['cmc', 'power', 'toughness', 'edhrec_rank', 'rarity', 'colorless']), NULL, NULL
    UNION ALL SELECT 'color', unnest({_COLORS}), unnest(range(5))
    UNION ALL SELECT 'identity', unnest({_COLORS}), unnest(range(5))
    UNION ALL SELECT kind, term, rank_no FROM terms
        WHERE kind = 'rarity' OR rank_no <= if(kind = 'keyword', 50, 120)
    UNION ALL SELECT 'legality', column_name, 0 FROM (DESCRIBE SELECT legalities.* FROM cards)),
layout AS (
    SELECT (row_number() OVER (ORDER BY list_position([
            'cmc', 'power', 'toughness', 'edhrec_rank', 'rarity', 'colorless', 'color', 'identity',
            'keyword', 'type', 'legality'
        ], family), place NULLS LAST, term) - 1)::INTEGER AS slot, family, term
    FROM places)"""

FEATURE_LAYOUT = f"WITH {_LAYOUT} SELECT * FROM layout"


def _nonzero_features(table: str, key: str) -> str:
    """Build a query returning ``key, slot, feature_value`` for each record's non-zero slots."""
    return f"""
    SELECT DISTINCT {key}, slot, value::DOUBLE AS feature_value
    FROM (
        SELECT {key}, 'cmc' AS family, NULL AS term, {_IMPUTED_COST} AS value FROM {table}
        UNION ALL SELECT {key}, 'power', NULL, {_imputed_digits("power")} FROM {table}
        UNION ALL SELECT {key}, 'toughness', NULL, {_imputed_digits("toughness")} FROM {table}
        UNION ALL SELECT {key}, 'edhrec_rank', NULL, edhrec_rank FROM {table}
        UNION ALL SELECT {key}, 'rarity',
            if(rarity IN (SELECT rarity FROM eligible), rarity, NULL), 1 FROM {table}
        UNION ALL SELECT {key}, 'colorless', NULL, 1 FROM {table} WHERE {_IS_COLORLESS}
        UNION ALL SELECT {key}, 'color', unnest(colors), 1 FROM {table}
        UNION ALL SELECT {key}, 'identity', unnest(color_identity), 1 FROM {table}
        UNION ALL SELECT {key}, 'keyword', unnest(keywords), 1 FROM {table}
        UNION ALL SELECT {key}, 'type', unnest({words("type_line")}), 1 FROM {table}
        UNION ALL SELECT {key}, 'legality', format_name, 1
            FROM (SELECT {key}, legalities.* FROM {table})
            UNPIVOT (status FOR format_name IN (COLUMNS(* EXCLUDE {key})))
            WHERE status = 'legal') AS cells
    JOIN layout ON cells.family = layout.family AND cells.term IS NOT DISTINCT FROM layout.term
    WHERE value <> 0"""


CARD_FEATURES = f"WITH {_LAYOUT} {_nonzero_features('eligible', 'id')}"

UPDATE_FEATURES = f"""
WITH {_LAYOUT}, {NON_DELETED_UPDATES}, arrivals AS (SELECT * FROM live_updates WHERE {IS_CREATURE})
{_nonzero_features("arrivals", "update_id")}
"""
