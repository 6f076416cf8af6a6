"""Reference SQL for the results of ``selection``."""

from pricewright.cards_sql import ELIGIBLE, IS_ANY_CREATURE, PRICE, parse_finite_number
from pricewright.plans.encoding_sql import COLOR_FLAG_COLUMNS


def _join_list(col_name: str) -> str:
    joined_expr = f"coalesce(array_to_string({col_name}, '|'), '')"
    return f"CASE WHEN {col_name} IS NOT NULL THEN {joined_expr} END AS {col_name}"


ELIGIBLE_CARDS = f"""
WITH {ELIGIBLE}
SELECT id, name, type_line, power, toughness, edhrec_rank, rarity, price FROM eligible
"""

ELIGIBILITY_FUNNEL = f"""
WITH verdicts AS (
    SELECT [
        prices.eur IS NOT NULL,
        digital IS FALSE,
        contains(type_line, 'Creature') IS TRUE,
        card_faces IS NULL,
        prices.eur IS NULL OR {PRICE} IS NOT NULL
    ]::INTEGER[] AS passed
    FROM cards),
steps(step_no, rule_name) AS (
    VALUES (1, 'priced'), (2, 'physical'), (3, 'creature'), (4, 'one_faced'), (5, 'numeric_price'))
SELECT step_no, rule_name,
    (SELECT count(*) FROM verdicts WHERE passed[step_no] = 0) AS failing,
    (SELECT count(*) FROM verdicts WHERE passed[step_no] = 0 AND list_sum(passed) = 4)
        AS failing_only,
    (SELECT count(*) FROM verdicts WHERE list_sum(passed[:step_no]) = step_no) AS remaining
FROM steps
"""

EXPLORATION_FIELDS = f"""
SELECT id, name, lang, mana_cost, released_at, {_join_list("color_identity")}, layout,
    {_join_list("keywords")}, loyalty, power, toughness, {_join_list("produced_mana")}, type_line,
    prices.eur, prices.usd
FROM cards
"""

CREATURES_IN_ANY_CASE = f"{EXPLORATION_FIELDS} WHERE {IS_ANY_CREATURE}"

COLOR_FLAGS_OF_ALL_CARDS = f"SELECT id, {COLOR_FLAG_COLUMNS} FROM cards"

EURO_PRICES = f"SELECT id, {PRICE} AS price FROM cards"

FLAT_PRICES = """
SELECT * FROM (SELECT id, prices.* FROM cards) WHERE list_count([*COLUMNS(* EXCLUDE id)]) > 0
"""

CARDS_WITH_A_NUMERIC_INPUT = """
SELECT id, name, type_line FROM cards
WHERE NOT isnan(cmc) OR power IS NOT NULL OR toughness IS NOT NULL OR edhrec_rank IS NOT NULL
"""

DOLLAR_PRICES = f"SELECT id, {parse_finite_number('prices.usd')} AS usd FROM cards WHERE usd IS NOT NULL"
