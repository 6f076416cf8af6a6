"""Reference SQL for the exact results of ``insights``."""

from pricewright.cards_sql import ELIGIBLE, words
from pricewright.plans.encoding_sql import CARD_FEATURES, FEATURE_LAYOUT

FEATURE_PRICE_CORRELATION = f"""
WITH {ELIGIBLE},
slots AS ({FEATURE_LAYOUT}),
matrix AS (
    SELECT slot, price, coalesce(feature_value, 0) AS value
    FROM (SELECT id, price, unnest((SELECT list(slot) FROM slots)) AS slot FROM eligible)
    LEFT JOIN ({CARD_FEATURES}) USING (id, slot))
SELECT slot, family, term, avg(value) AS mean,
    CASE WHEN min(value) < max(value) AND min(price) < max(price) THEN corr(value, price) END
        AS correlation
FROM slots JOIN matrix USING (slot) GROUP BY ALL
"""

KEYWORD_PRICE_PREMIUM = f"""
WITH {ELIGIBLE},
compared AS (
    SELECT rarity, keyword, price, list_contains(keywords, keyword) IS TRUE AS holds
    FROM (SELECT DISTINCT rarity, unnest(keywords) AS keyword FROM eligible)
    JOIN eligible USING (rarity)
    WHERE keyword IS NOT NULL)
SELECT rarity, keyword,
    count(*) FILTER (holds) AS cards_with, avg(price) FILTER (holds) AS mean_with,
    count(*) FILTER (NOT holds) AS cards_without, avg(price) FILTER (NOT holds) AS mean_without
FROM compared GROUP BY ALL
"""

PRICE_DISTRIBUTION = f"""
WITH {ELIGIBLE},
grouped AS (
    SELECT ['both', 'rarity', 'set_type', 'all'][grouping(rarity, set_type) + 1] AS scope,
        rarity, set_type, count(*) AS cards, list(price ORDER BY price) AS sorted
    FROM (
        SELECT rarity, coalesce(set_type, '(none)') AS set_type, price
        FROM eligible LEFT JOIN card_sets USING (set_code))
    GROUP BY CUBE (rarity, set_type) HAVING cards > 0)
SELECT scope, coalesce(rarity, '(all)') AS rarity, coalesce(set_type, '(all)') AS set_type, cards,
    list_avg(sorted) AS mean_price, sorted[1] AS min_price,
    sorted[(50 * cards + 99) // 100] AS p50,
    sorted[(90 * cards + 99) // 100] AS p90,
    sorted[(99 * cards + 99) // 100] AS p99,
    sorted[-1] AS max_price
FROM grouped
"""

FREQUENT_TRAIT_SETS = f"""
WITH RECURSIVE {ELIGIBLE},
traits AS (
    SELECT * FROM (
        SELECT id, 'color:' || unnest(colors) AS trait FROM eligible
        UNION SELECT id, 'keyword:' || unnest(keywords) FROM eligible
        UNION SELECT id, 'type:' || unnest({words("type_line")}) FROM eligible)
    WHERE trait <> 'type:Creature'),
held AS (
    SELECT id, []::VARCHAR[] AS members, count(*) OVER () AS total FROM eligible
    UNION ALL
    SELECT id, list_append(members, trait), total
    FROM held JOIN traits USING (id)
    WHERE trait > coalesce(members[-1], '')
    QUALIFY count(*) OVER (PARTITION BY members, trait) >= greatest(5, total / 100))
SELECT array_to_string(members, '|') AS traits, len(members)::INTEGER AS trait_count,
    count(*) AS cards
FROM held WHERE len(members) > 0 GROUP BY members
"""
