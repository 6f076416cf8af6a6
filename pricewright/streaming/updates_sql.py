"""Reference SQL for the exact final results of the update streams."""

from pricewright.cards_sql import IS_ANY_CREATURE, LATEST_UPDATES

CARD_STATE = f"""
WITH {LATEST_UPDATES}
SELECT card_id, update_id, changed_at, is_deleted, name, type_line, rarity, prices.eur
FROM newest_updates
"""

KEYWORD_COUNTS = f"""
WITH {LATEST_UPDATES}
SELECT keyword, count(*) AS occurrences, count(*) >= 50 AS is_frequent
FROM (
    SELECT unnest(keywords) AS keyword FROM newest_updates
    WHERE NOT is_deleted AND {IS_ANY_CREATURE})
WHERE keyword IS NOT NULL GROUP BY keyword
"""
