"""Reference SQL for the exact results of ``profiles``."""

from pricewright.cards_sql import MANA_COST, ELIGIBLE, digits

_NUMBERS = {
    "cmc": MANA_COST,
    "power": digits("power"),
    "toughness": digits("toughness"),
    "edhrec_rank": "edhrec_rank",
    "price": "price",
}

COLUMN_MEANS = f"WITH {ELIGIBLE} " + " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(value) AS present,
        count(*) - count(value) AS missing, avg(value) AS mean
    FROM (SELECT {expr} AS value FROM eligible)""" for name, expr in _NUMBERS.items()
)

_PRICE_CELLS = """cells AS (
    SELECT *, count(text) OVER (PARTITION BY id) = 0 AS is_empty
    FROM (SELECT id, coalesce(set_code, '(none)') AS set_code, prices.* FROM cards)
    UNPIVOT INCLUDE NULLS (text FOR price_key IN (COLUMNS(* EXCLUDE (id, set_code)))))"""
_VALID_PCT = (
    "100.0 * count(text) / nullif(count(*) FILTER (NOT is_empty), 0) AS valid_pct"
)

MISSING_PRICES = f"""
WITH {_PRICE_CELLS} SELECT price_key, count(*) - count(text) AS missing FROM cells GROUP BY ALL
"""

CARDS_WITHOUT_PRICES = f"""
WITH {_PRICE_CELLS}
SELECT count(DISTINCT id) AS cards, count(DISTINCT id) FILTER (is_empty) AS empty_cards FROM cells
"""

VALID_PRICES = (
    f"WITH {_PRICE_CELLS} SELECT price_key, {_VALID_PCT} FROM cells GROUP BY ALL"
)

VALID_PRICES_BY_SET = f"""
WITH {_PRICE_CELLS}
SELECT set_code, price_key, set_name, count(*) AS cards, count(*) - count(text) AS missing,
    count(*) FILTER (is_empty) AS empty_cards, {_VALID_PCT}
FROM cells LEFT JOIN card_sets USING (set_code) GROUP BY ALL
"""
