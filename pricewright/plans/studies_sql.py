"""SQL equivalents of the main ``studies`` reports."""

from pricewright.cards_sql import IS_ANY_CREATURE
from pricewright.plans.dumps_sql import ARRAY_RECORDS
from pricewright.plans.vocabulary_sql import VOCABULARY_KINDS, ranked_terms

PRICE_COMPLETENESS = f"""
WITH {ARRAY_RECORDS},
prices AS (
    SELECT json_keys(record, 'prices') AS price_keys, record ->> '$.prices.*' AS texts
    FROM array_records)
SELECT price_key,
    (SELECT count(*) FROM prices) AS records,
    (SELECT count(*) FROM prices) - count(text) AS missing,
    (SELECT count(*) FROM prices WHERE list_count(texts) = 0) AS empty_records,
    100.0 * count(text) / (SELECT nullif(count(*), 0) FROM prices WHERE list_count(texts) > 0)
        AS valid_pct
FROM (SELECT unnest(price_keys) AS price_key, unnest(texts) AS text FROM prices)
GROUP BY price_key
"""

CREATURE_VOCABULARY = f"""
WITH {ARRAY_RECORDS},
creatures AS (
    SELECT record ->> 'type_line' AS type_line, record ->> '$.keywords[*]' AS keywords
    FROM array_records WHERE {IS_ANY_CREATURE})
SELECT *, count(*) FILTER (occurrences >= 50) OVER (PARTITION BY kind) AS frequent_terms
FROM ({ranked_terms("creatures", VOCABULARY_KINDS)})
"""
