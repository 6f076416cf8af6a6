"""DuckDB SQL fragments that mirror the definitions in ``cards``.

The ``*_sql`` modules use these to build a reference query for each report, written for readability
rather than scale. Input tables must be registered as views with the same names.
"""


def parse_finite_number(expr: str) -> str:
    """Parse a finite decimal with optional sign, exponent and outer whitespace; null if invalid."""
    return rf"""CASE
        WHEN regexp_full_match({expr}, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
            AND isfinite(try_cast({expr} AS DOUBLE))
        THEN try_cast({expr} AS DOUBLE) END"""


def digits(expr: str) -> str:
    """Parse a string of only ASCII digits as an integer; null if invalid."""
    return f"CASE WHEN regexp_full_match({expr}, '[0-9]+') THEN try_cast({expr} AS INTEGER) END"


def words(expr: str) -> str:
    """Extract all runs of ASCII letters as a list."""
    return f"regexp_extract_all({expr}, '[A-Za-z]+')"


PRICE = parse_finite_number("prices.eur")
MANA_COST = "if(isnan(cmc), NULL, cmc)"
IS_CREATURE = "NOT digital AND card_faces IS NULL AND contains(type_line, 'Creature')"
IS_ANY_CREATURE = "contains(lower(type_line), 'creature')"


def eligible(table: str) -> str:
    """Select a table's eligible records with their price."""
    return f"SELECT *, {PRICE} AS price FROM {table} WHERE {IS_CREATURE} AND price IS NOT NULL"


# Common table expressions.
ELIGIBLE = f"eligible AS ({eligible('cards')})"
BASELINE = f"""{ELIGIBLE},
baseline AS (SELECT *, avg(price) OVER (PARTITION BY rarity) AS prediction FROM eligible)"""
NON_DELETED_UPDATES = """live_updates AS (
    SELECT DISTINCT ON (update_id) * FROM card_updates WHERE NOT is_deleted)"""
LATEST_UPDATES = """newest_updates AS (
    SELECT * FROM card_updates
    QUALIFY row_number() OVER (PARTITION BY card_id ORDER BY changed_at DESC, update_id DESC) = 1
    )"""
VALID_QUOTES = f"""usable_quotes AS (
    SELECT DISTINCT quote_id, card_id, quoted_at, {PRICE} AS price
    FROM price_quotes WHERE price IS NOT NULL)"""
