"""Reference SQL for the only non-random result of ``samples``."""

FIRST_CARDS = """
SELECT row_number() OVER (ORDER BY id)::INTEGER AS row_no, id, name, type_line, rarity, prices.eur
FROM cards ORDER BY id LIMIT 20
"""
