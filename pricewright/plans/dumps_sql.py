"""SQL equivalents of the ``dumps`` plans."""

from pricewright.cards_sql import parse_finite_number

# CTEs that extract the JSON records; ``record`` is null for lines without a valid JSON object.
LINE_RECORDS = r"""line_records AS (
    SELECT *, CASE WHEN json_valid(text) AND starts_with(text, '{') THEN text::JSON END AS record
    FROM (SELECT *, regexp_replace(line_text, '^\s+|,?\s*$', '', 'g') AS text FROM dump_lines))"""
ARRAY_RECORDS = """array_records AS (
    SELECT * FROM (
        SELECT file_id, unnest(json_extract(if(json_valid(body), body, NULL), '$[*]')) AS record
        FROM dump_files)
    WHERE json_type(record) = 'OBJECT')"""


def json_integer(name: str) -> str:
    """Build SQL that extracts a ``record`` field, or null if it is not a 64-bit JSON integer."""
    return f"""CASE WHEN json_type(record, '{name}') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(record ->> '{name}' AS BIGINT) END"""


def _json_array_length(name: str) -> str:
    return f"""CASE WHEN json_type(record, '{name}') = 'ARRAY'
        THEN json_array_length(record, '{name}')::INTEGER END"""


_SUMMARY = f"""
    {json_integer("id")} AS id, record ->> 'name' AS name, record ->> 'type_line' AS type_line,
    CASE WHEN json_type(record, 'digital') = 'BOOLEAN' THEN (record ->> 'digital') = 'true' END
        AS digital,
    {parse_finite_number("(record ->> 'cmc')")} AS cmc, record ->> 'power' AS power,
    {json_integer("edhrec_rank")} AS edhrec_rank, record ->> 'rarity' AS rarity,
    record ->> '$.prices.eur' AS eur, record ->> '$.legalities.ranked' AS ranked,
    {_json_array_length("keywords")} AS keyword_count, {_json_array_length("card_faces")} AS face_count"""

RECORDS_OF_LINES = f"""
WITH {LINE_RECORDS} SELECT {_SUMMARY} FROM line_records WHERE record IS NOT NULL
"""

RECORDS_OF_ARRAYS = (
    f"WITH {ARRAY_RECORDS} SELECT file_id, {_SUMMARY} FROM array_records"
)

JSON_PATHS = f"""
WITH RECURSIVE {LINE_RECORDS},
nodes AS (
    SELECT file_name, fetched_at, NULL::VARCHAR AS path, record AS value
    FROM line_records WHERE record IS NOT NULL
    UNION ALL
    SELECT file_name, fetched_at,
        unnest(if(json_type(value) = 'OBJECT',
            [concat_ws('.', path, name) FOR name IN json_keys(value)],
            [path || '[]' FOR item IN json_extract(value, '$[*]')])),
        unnest(if(json_type(value) = 'OBJECT',
            json_extract(value, '$.*'), json_extract(value, '$[*]')))
    FROM nodes)
SELECT path,
    CASE WHEN json_type(value) = 'VARCHAR' THEN 'string'
        WHEN json_type(value) IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL') THEN lower(json_type(value))
        ELSE 'number' END AS json_type,
    count(*) AS occurrences, count(DISTINCT file_name) AS files, min(fetched_at) AS first_seen
FROM nodes WHERE path IS NOT NULL GROUP BY ALL
"""

LOAD_OUTCOMES = rf"""
WITH {LINE_RECORDS},
checked AS (
    SELECT *, CASE WHEN (record ->> 'rarity') IS NOT NULL THEN {json_integer("id")} END AS card_id
    FROM line_records)
SELECT line_id,
    CASE WHEN line_text IS NULL OR regexp_full_match(line_text, '\s*[\[\]]?\s*') THEN 'framing'
        WHEN record IS NULL THEN 'malformed'
        WHEN card_id IS NULL THEN 'invalid'
        WHEN row_number() OVER (PARTITION BY card_id ORDER BY fetched_at DESC, line_id DESC) > 1
            THEN 'superseded'
        ELSE 'loaded' END AS outcome,
    card_id
FROM checked
"""
