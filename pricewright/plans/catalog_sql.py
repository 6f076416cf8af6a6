"""SQL equivalents of the ``catalog`` plans."""

from pricewright.cards_sql import NON_DELETED_UPDATES, LATEST_UPDATES, PRICE

RULE_VIOLATIONS = f"""
WITH verdicts AS (
    SELECT id,
        name IS NULL AS name_missing,
        digital IS NULL AS digital_missing,
        type_line IS NULL AS type_line_missing,
        legalities IS NULL AS legalities_missing,
        count(name) OVER (PARTITION BY name) > 1 AS name_shared,
        cmc IS NULL OR isnan(cmc) AS cmc_missing,
        prices.eur IS NOT NULL AND {PRICE} IS NULL AS price_unreadable,
        NOT regexp_full_match(power, '[0-9]+') AS power_not_digits,
        NOT regexp_full_match(toughness, '[0-9]+') AS toughness_not_digits,
        list_bool_or([
            items IS NULL OR list_count(items) < len(items)
            FOR items IN [colors, color_identity, keywords]
        ]) AS list_missing,
        list_bool_or([
            color NOT IN ('W', 'U', 'B', 'R', 'G') FOR color IN list_concat(colors, color_identity)
        ]) AS color_unknown,
        list_bool_or([
            status NOT IN ('legal', 'not_legal', 'banned', 'restricted')
            FOR status IN json_extract_string(to_json(legalities), '$.*')
        ]) AS status_unknown
    FROM cards)
SELECT rule_name, count(*) FILTER (broken) AS violations, min(id) FILTER (broken) AS first_id
FROM verdicts UNPIVOT INCLUDE NULLS (broken FOR rule_name IN (COLUMNS(* EXCLUDE id)))
GROUP BY rule_name
"""

MERGED_CATALOG = f"""
WITH {LATEST_UPDATES}
SELECT id, 'kept' AS origin, NULL::BIGINT AS update_id, name, type_line, rarity, edhrec_rank,
    prices.eur
FROM cards WHERE id NOT IN (SELECT card_id FROM card_updates)
UNION ALL
SELECT card_id, if(card_id IN (SELECT id FROM cards), 'updated', 'inserted'), update_id, name,
    type_line, rarity, edhrec_rank, prices.eur
FROM newest_updates WHERE NOT is_deleted
"""

LEGALITY_CHANGES = f"""
WITH {NON_DELETED_UPDATES},
versions AS (
    SELECT update_id, card_id, changed_at, legalities.* FROM live_updates
    UNION ALL SELECT NULL, id, NULL, legalities.* FROM cards)
SELECT update_id, card_id, changed_at, format_name, lag(new_status) OVER w AS old_status, new_status
FROM versions UNPIVOT INCLUDE NULLS (
    new_status FOR format_name IN (COLUMNS(* EXCLUDE (update_id, card_id, changed_at))))
WINDOW w AS (PARTITION BY card_id, format_name ORDER BY changed_at NULLS FIRST, update_id)
QUALIFY row_number() OVER w > 1 AND old_status IS DISTINCT FROM new_status
"""

NAME_MATCHES = """
SELECT name, update_id, card_id AS update_card_id, id AS catalog_id,
    card_updates.prices.eur AS update_eur, cards.prices.eur AS catalog_eur
FROM card_updates JOIN cards USING (name)
"""
