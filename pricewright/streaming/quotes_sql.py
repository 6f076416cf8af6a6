"""Reference SQL for the final results of the quote streams."""

from pricewright.cards_sql import BASELINE, VALID_QUOTES

DAILY_COMPLETENESS = """
WITH quotes AS (
    SELECT DISTINCT quote_id, quoted_at::DATE AS quote_day,
        received_at > quoted_at + INTERVAL 24 HOURS AS is_late, prices.*
    FROM price_quotes),
cells AS (
    SELECT *, count(text) OVER (PARTITION BY quote_id) = 0 AS is_empty
    FROM quotes UNPIVOT INCLUDE NULLS (
        text FOR price_key IN (COLUMNS(* EXCLUDE (quote_id, quote_day, is_late)))))
SELECT quote_day, price_key,
    count(*) FILTER (is_late) AS late_quotes,
    count(*) FILTER (NOT is_late) AS quotes,
    count(*) FILTER (NOT is_late AND text IS NULL) AS missing,
    count(*) FILTER (NOT is_late AND is_empty) AS empty_quotes,
    100.0 * (quotes - missing) / nullif(quotes - empty_quotes, 0) AS valid_pct
FROM cells GROUP BY quote_day, price_key
"""

DAILY_PRICES = f"""
WITH {VALID_QUOTES}
SELECT card_id, quoted_at::DATE AS quote_day, count(*) AS quotes,
    first(price ORDER BY quoted_at, quote_id) AS first_price,
    last(price ORDER BY quoted_at, quote_id) AS last_price,
    min(price) AS min_price, max(price) AS max_price, avg(price) AS mean_price
FROM usable_quotes GROUP BY ALL
"""

WEEKLY_ERRORS = f"""
WITH {BASELINE}, {VALID_QUOTES}
SELECT window_start, count(*) AS quotes, sqrt(avg(error ** 2)) AS rmse, avg(abs(error)) AS mae
FROM (
    SELECT quoted_at::DATE - unnest(range(7))::INTEGER AS window_start,
        prediction - usable_quotes.price AS error
    FROM usable_quotes JOIN baseline ON card_id = id)
GROUP BY window_start
"""
