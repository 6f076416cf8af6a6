"""SQL equivalents of the exact (non-approximate) ``vocabulary`` queries."""

from pricewright.cards_sql import (
    MANA_COST,
    ELIGIBLE,
    IS_ANY_CREATURE,
    NON_DELETED_UPDATES,
    LATEST_UPDATES,
    eligible,
    words,
)

VOCABULARY_KINDS = {"keyword": "keywords", "type": words("type_line")}


def ranked_terms(table: str, terms_by_kind: dict[str, str]) -> str:
    """Build SQL that counts and ranks terms per kind: ``kind, term, occurrences, rank_no``."""
    terms = " UNION ALL ".join(
        f"SELECT '{kind}' AS kind, unnest({array_expr}) AS term FROM {table}"
        for kind, array_expr in terms_by_kind.items()
    )
    return f"""
        SELECT kind, term, count(*) AS occurrences,
            row_number() OVER (PARTITION BY kind ORDER BY count(*) DESC, term) AS rank_no
        FROM ({terms}) WHERE term IS NOT NULL GROUP BY kind, term"""


_CREATURE_TERMS = f"""creatures AS (SELECT * FROM cards WHERE {IS_ANY_CREATURE}),
terms AS ({ranked_terms("creatures", VOCABULARY_KINDS)})"""

TYPE_LINE_TOKENS = f"""
SELECT id, generate_subscripts(tokens, 1)::INTEGER AS token_no, unnest(tokens) AS token
FROM (SELECT id, {words("type_line")} AS tokens FROM cards)
"""

KEYWORD_COUNTS = f"""
WITH {ELIGIBLE}
SELECT keyword, count(*) AS occurrences, count(DISTINCT id) AS cards,
    row_number() OVER (ORDER BY count(*) DESC, keyword) AS rank_no
FROM (SELECT id, unnest(keywords) AS keyword FROM eligible)
WHERE keyword IS NOT NULL GROUP BY keyword
"""

TOKEN_COUNTS = f"""
SELECT column_name, token, count(*) AS occurrences, count(DISTINCT id) AS cards
FROM (
    SELECT id, 'type_line' AS column_name, unnest({words("type_line")}) AS token FROM cards
    UNION ALL SELECT id, 'oracle_text', unnest({words("oracle_text")}) FROM cards)
GROUP BY ALL
"""

TYPE_WORDS_BY_FREQUENCY = f"""
WITH {_CREATURE_TERMS}
SELECT rank_no, term AS token, occurrences FROM terms WHERE kind = 'type' ORDER BY rank_no
"""

FREQUENT_TERM_COVERAGE = f"""
WITH {_CREATURE_TERMS},
levels AS (
    SELECT kind, unnest([1, 10, 50, 500]) AS min_count
    FROM (SELECT unnest(['keyword', 'type']) AS kind))
SELECT kind, min_count, count(*) FILTER (occurrences >= min_count) AS terms,
    100.0 * sum(if(occurrences >= min_count, occurrences, 0)) / sum(occurrences) AS covered_pct
FROM levels LEFT JOIN terms USING (kind) GROUP BY ALL
"""

TOP_TERMS = f"""
WITH {ELIGIBLE}
SELECT kind, rank_no::INTEGER AS rank_no, term, occurrences
FROM ({ranked_terms("eligible", {**VOCABULARY_KINDS, "color": "colors"})})
WHERE kind = 'color' OR rank_no <= if(kind = 'keyword', 50, 120)
"""

VOCABULARY_CHANGES = f"""
WITH {ELIGIBLE}, {LATEST_UPDATES},
updated AS (
    SELECT * FROM cards WHERE id NOT IN (SELECT card_id FROM card_updates)
    UNION ALL BY NAME SELECT * FROM newest_updates WHERE NOT is_deleted),
updated_eligible AS ({eligible("updated")}),
earlier AS ({ranked_terms("eligible", {"keyword": "keywords"})}),
later AS ({ranked_terms("updated_eligible", {"keyword": "keywords"})})
SELECT term AS keyword,
    coalesce(earlier.occurrences, 0) AS old_count, coalesce(later.occurrences, 0) AS new_count,
    CASE WHEN earlier.rank_no <= 50 AND later.rank_no <= 50 THEN 'stays'
        WHEN later.rank_no <= 50 THEN 'enters'
        WHEN earlier.rank_no <= 50 THEN 'leaves'
        ELSE 'outside' END AS status
FROM earlier FULL JOIN later USING (term)
"""

_DRIFT_KINDS = {
    "rarity": "[rarity]",
    "cmc": f"[({MANA_COST} + 0)::VARCHAR]",
    **VOCABULARY_KINDS,
}

FEATURE_DRIFT = f"""
WITH {ELIGIBLE}, {NON_DELETED_UPDATES},
incoming AS ({eligible("live_updates")}),
counts AS (
    SELECT kind AS feature,
        coalesce(earlier.occurrences, 0) AS was, coalesce(later.occurrences, 0) AS now
    FROM ({ranked_terms("eligible", _DRIFT_KINDS)}) AS earlier
    FULL JOIN ({ranked_terms("incoming", _DRIFT_KINDS)}) AS later USING (kind, term)
    UNION ALL SELECT unnest(['rarity', 'cmc', 'keyword', 'type']), 0, 0),
shifts AS (
    SELECT *, was / nullif(sum(was) OVER w, 0) - now / nullif(sum(now) OVER w, 0) AS shift
    FROM counts WINDOW w AS (PARTITION BY feature))
SELECT feature, sum(was)::BIGINT AS old_count, sum(now)::BIGINT AS new_count,
    count(*) FILTER (was = 0 AND now > 0) AS unseen_values,
    sum(if(was = 0, now, 0))::BIGINT AS unseen_count, sum(abs(shift)) / 2 AS distance
FROM shifts GROUP BY feature
"""
