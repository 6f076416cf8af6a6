"""Reference SQL for the exact results of ``quotes``."""

from pricewright.cards_sql import NON_DELETED_UPDATES, PRICE, VALID_QUOTES

REFRESHED_LABELS = f"""
WITH {VALID_QUOTES}
SELECT id, {PRICE} AS old_price, coalesce(price, old_price) AS price, quote_id, quoted_at
FROM cards LEFT JOIN usable_quotes ON card_id = id
QUALIFY row_number() OVER (PARTITION BY id ORDER BY quoted_at DESC, quote_id DESC) = 1
"""

POINT_IN_TIME_LABELS = f"""
WITH {NON_DELETED_UPDATES}, {VALID_QUOTES}
SELECT update_id, live_updates.card_id, changed_at, quote_id, quoted_at, price
FROM live_updates LEFT JOIN usable_quotes
    ON usable_quotes.card_id = live_updates.card_id AND quoted_at <= changed_at
QUALIFY row_number() OVER (PARTITION BY update_id ORDER BY quoted_at DESC, quote_id DESC) = 1
"""

PRICE_OUTLIERS = f"""
WITH {VALID_QUOTES},
medians AS (
    SELECT card_id, list(price ORDER BY price)[(count(*) + 1) // 2] AS median_price
    FROM usable_quotes GROUP BY card_id HAVING count(*) >= 5)
SELECT quote_id, card_id, quoted_at, price, median_price
FROM usable_quotes JOIN medians USING (card_id)
WHERE price > 4 * median_price OR 4 * price < median_price
"""
