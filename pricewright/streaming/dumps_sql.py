"""Reference SQL for the final result of the dump ingestion stream."""

from pricewright.cards_sql import parse_finite_number
from pricewright.plans.dumps_sql import LINE_RECORDS, json_integer

INGESTED_ROWS = f"""
WITH {LINE_RECORDS}
SELECT line_id, {json_integer("id")} AS id, record ->> 'name' AS name,
    record ->> 'rarity' AS rarity, {parse_finite_number("(record ->> '$.prices.eur')")} AS price
FROM line_records
WHERE (record -> 'digital')::VARCHAR = 'false' AND (record ->> 'card_faces') IS NULL
    AND contains(record ->> 'type_line', 'Creature') AND price IS NOT NULL
"""
