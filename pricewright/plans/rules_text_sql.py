"""Reference SQL for the exact TF-IDF weights of ``rules_text``."""

from pricewright.cards_sql import ELIGIBLE, words

TERM_WEIGHTS = f"""
WITH {ELIGIBLE}
SELECT id, term, count(*)::INTEGER AS term_count, count(*) OVER (PARTITION BY term) AS card_count,
    term_count * ln(((SELECT count(*) FROM eligible) + 1) / (card_count + 1)) AS weight
FROM (SELECT id, lower(unnest({words("oracle_text")})) AS term FROM eligible)
GROUP BY id, term
"""
