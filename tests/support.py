"""Test helpers for building small input tables and comparing Spark results with reference SQL."""

from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pricewright.plans.encoding_sql import CARD_FEATURES, FEATURE_LAYOUT
from pricewright.plans.selection_sql import ELIGIBLE_CARDS
from pricewright.schemas import FORMATS, PRICE_KEYS

START_TIME = datetime(2025, 3, 3)

TEXT = pa.string()
TEXTS = pa.list_(pa.string())
TIME = pa.timestamp("us")
PRICES_TYPE = pa.struct(dict.fromkeys(PRICE_KEYS, TEXT))
CARD_FIELDS = {
    **dict.fromkeys(["name", "lang", "released_at", "set_code", "layout"], TEXT),
    "digital": pa.bool_(),
    "mana_cost": TEXT,
    "cmc": pa.float64(),
    **dict.fromkeys(
        ["type_line", "oracle_text", "power", "toughness", "loyalty"], TEXT
    ),
    **dict.fromkeys(
        ["colors", "color_identity", "color_indicator", "produced_mana"], TEXTS
    ),
    "keywords": TEXTS,
    "card_faces": pa.list_(
        pa.struct(dict.fromkeys(["name", "mana_cost", "type_line"], TEXT))
    ),
    "legalities": pa.struct(dict.fromkeys(FORMATS, TEXT)),
    "rarity": TEXT,
    "edhrec_rank": pa.int64(),
    "prices": PRICES_TYPE,
}
TABLE_FIELDS = {
    "cards": {"id": pa.int64(), **CARD_FIELDS},
    "card_sets": dict.fromkeys(
        ["set_code", "set_name", "set_type", "released_at"], TEXT
    ),
    "card_updates": {
        **dict.fromkeys(["update_id", "card_id"], pa.int64()),
        **dict.fromkeys(["changed_at", "received_at"], TIME),
        "is_deleted": pa.bool_(),
        **CARD_FIELDS,
    },
    "price_quotes": {
        **dict.fromkeys(["quote_id", "card_id"], pa.int64()),
        **dict.fromkeys(["quoted_at", "received_at"], TIME),
        "prices": PRICES_TYPE,
    },
    "dump_lines": {
        "line_id": pa.int64(),
        "file_name": TEXT,
        "line_no": pa.int32(),
        "fetched_at": TIME,
        "line_text": TEXT,
    },
    "dump_files": {
        "file_id": pa.int64(),
        "file_name": TEXT,
        "fetched_at": TIME,
        "body": TEXT,
    },
}


def timestamp_at_hour(hours):
    return START_TIME + timedelta(hours=hours)


def card(card_id, eur="1.00", **fields):
    """Build an eligible card record, with ``fields`` overriding the defaults."""
    return {
        "id": card_id,
        "name": f"Card {card_id}",
        "released_at": "2020-01-01",
        "set_code": "one",
        "digital": False,
        "cmc": 2.0,
        "type_line": "Creature — Elf",
        "oracle_text": "Draw a card.",
        "power": "2",
        "toughness": "2",
        "colors": ["G"],
        "color_identity": ["G"],
        "keywords": [],
        "legalities": {"casual": "legal", "ranked": "not_legal"},
        "rarity": "common",
        "edhrec_rank": 100,
        "prices": {"eur": eur},
    } | fields


def update(update_id, card_id, hours, deleted=False, **fields):
    return {
        **({} if deleted else card(card_id, **fields)),
        "update_id": update_id,
        "card_id": card_id,
        "changed_at": timestamp_at_hour(hours),
        "received_at": timestamp_at_hour(hours + 1),
        "is_deleted": deleted,
    }


def make_quote(quote_id, card_id, hours, eur, delay=1, **prices):
    return {
        "quote_id": quote_id,
        "card_id": card_id,
        "quoted_at": timestamp_at_hour(hours),
        "received_at": timestamp_at_hour(hours + delay),
        "prices": {"eur": eur, **prices},
    }


def line(line_id, text, file_name="a.json", hours=0):
    return {
        "line_id": line_id,
        "file_name": file_name,
        "line_no": line_id,
        "fetched_at": timestamp_at_hour(hours),
        "line_text": text,
    }


def add_rows(data_dir, **tables):
    """Append a Parquet part file to each named table in ``data_dir`` and return that directory."""
    for name, rows in tables.items():
        table_dir = Path(data_dir, f"{name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        part_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        pq.write_table(
            pa.Table.from_pylist(list(rows), pa.schema(TABLE_FIELDS[name])), part_path
        )
    return str(data_dir)


def run_sql(data_dir, sql):
    with duckdb.connect() as conn:
        for name in TABLE_FIELDS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                conn.read_parquet(str(files)).create_view(name)
        return conn.sql(sql).to_arrow_table()


def build_feature_matrix(data_dir):
    """Build the feature matrix and prices for eligible cards using only SQL, ordered by ID."""
    labels = run_sql(
        data_dir, f"SELECT id, price FROM ({ELIGIBLE_CARDS}) ORDER BY id"
    ).to_pandas()
    entries = run_sql(data_dir, CARD_FEATURES).to_pandas()
    features = np.zeros((len(labels), run_sql(data_dir, FEATURE_LAYOUT).num_rows))
    features[labels.id.searchsorted(entries.id), entries.slot] = entries.feature_value
    return features, labels.price.to_numpy()


def collect_sorted_rows(df, *columns):
    """Collect rows as tuples in a deterministic order."""
    return _sort_rows(tuple(row) for row in df.select(*columns or "*").collect())


def assert_matches_sql(df, data_dir, sql):
    """Assert that schema and rows match the SQL result, in any row order and within float tolerance."""
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    actual_rows, expected_rows = (
        _sort_rows(zip(*table.to_pydict().values())) for table in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if actual_row != expected_row:
            assert actual_row == tuple(
                _approx_if_float(value) for value in expected_row
            )


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-9, abs=1e-11) if isinstance(value, float) else value
    )


def _sort_rows(rows):
    def sort_key(row):
        non_float_values = [
            (value is None, value) for value in row if not isinstance(value, float)
        ]
        return repr(non_float_values), [
            round(value, 8) for value in row if isinstance(value, float)
        ]

    return sorted(rows, key=sort_key)


@contextmanager
def executed_plans(spark):
    """Yield a list that is populated on exit with the physical plans of queries run in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def list_executions():
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList()

    spark.range(1).count()
    baseline_execution_id = list_executions().last().executionId()
    yield plans
    newest_first = list_executions().reverseIterator()
    while (execution := newest_first.next()).executionId() > baseline_execution_id:
        plans.append(execution.physicalPlanDescription())


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
