"""SQL equivalents of the ``baseline`` plans that have exact results."""

from pricewright.cards_sql import BASELINE

_RMSE = "sqrt(avg((price - prediction) ** 2)) AS rmse"
_R2 = """CASE WHEN min(price) < max(price)
    THEN 1 - avg((price - prediction) ** 2) / var_pop(price) END AS r2"""


def _round_to_cents(expr: str) -> str:
    return f"round(({expr})::DECIMAL(38, 9), 2)::DOUBLE"


RMSE_BY_RARITY = f"""
WITH {BASELINE} SELECT rarity, count(*) AS cards, {_RMSE} FROM baseline GROUP BY ALL
"""

OVERALL_R2 = f"WITH {BASELINE} SELECT count(*) AS cards, {_R2} FROM baseline"

METRICS_BY_SET = f"""
WITH {BASELINE}
SELECT 'all' AS scope, '(all)' AS set_code, count(*) AS cards, {_RMSE}, {_R2}
FROM baseline HAVING count(*) > 0
UNION ALL
SELECT 'set', coalesce(set_code, '(none)'), count(*), {_RMSE}, {_R2} FROM baseline GROUP BY ALL
"""

ROUNDED_RESIDUALS = f"""
WITH {BASELINE}
SELECT *, {_round_to_cents("price - prediction")} AS difference
FROM (SELECT id, name, price, {_round_to_cents("prediction")} AS prediction FROM baseline)
"""
