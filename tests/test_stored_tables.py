"""Tests for keyed tables and the batch jobs that upsert into them."""

import random
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from pricewright import cards
from pricewright.plans import catalog, catalog_sql, quotes, quotes_sql
from pricewright.session import create_local_dataframe
from pricewright.sources.keyed_table import KeyedTable
from pricewright.sources.reports import write_reports
from pricewright.sources.tables import read_table
from tests.support import (
    add_rows,
    assert_matches_sql,
    card,
    make_quote,
    collect_sorted_rows,
    update,
)

SCHEMA = "key int, version int, value string"


@pytest.fixture(params=[1, 4], ids="{} buckets".format)
def table(spark, tmp_path, frequent_snapshots, request):
    return KeyedTable(
        spark, str(tmp_path / "table"), ["key"], ["version"], request.param
    )


def test_upserts_match_reference_dict_across_snapshots(spark, table):
    rng, expected = random.Random(4), {}
    for commit in range(8):
        batch = [
            (rng.randrange(6), rng.randrange(4), f"commit {commit}") for _ in range(5)
        ]
        table.upsert(create_local_dataframe(spark, batch, SCHEMA))
        for row in batch:
            expected[row[0]] = max(row, expected.get(row[0], row))
        assert collect_sorted_rows(table.read()) == sorted(expected.values())
        input_dirs = {path.rsplit("/", 1)[0] for path in table.read().inputFiles()}
        assert (
            max(
                Counter(
                    input_dir.partition("key_bucket=")[2] for input_dir in input_dirs
                ).values()
            )
            <= 3
        )


@pytest.mark.usefixtures("frequent_snapshots")
def test_small_batch_reads_and_compacts_only_affected_bucket(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], ["version"], buckets=8)
    table.upsert(
        create_local_dataframe(spark, [(key, 0, "old") for key in range(100)], SCHEMA)
    )
    for version in range(3):
        batch_df = create_local_dataframe(spark, [(7, version, "new")], SCHEMA)
        table.upsert(batch_df)
    assert [
        len(list(path.glob("key_*"))) for path in sorted(tmp_path.glob("*snap*"))
    ] == [8, 1]
    assert len(table.read(matching=batch_df).inputFiles()) == 1
    assert collect_sorted_rows(table.read().groupBy("value").count()) == [
        ("new", 1),
        ("old", 99),
    ]


def test_aggregates_are_merged_across_snapshots(spark, table):
    sums_table = replace(table, order=(), merge=[F.sum("amount").alias("amount")])
    expected = Counter()
    for commit in range(5):
        batch = [(None, 1), (commit % 2, 2), (commit % 2, 3), (commit, 4)]
        sums_table.upsert(
            create_local_dataframe(spark, batch, "key int, amount bigint")
        )
        for key, amount in batch:
            expected[key] += amount
        assert dict(collect_sorted_rows(sums_table.read())) == expected
        assert sums_table.last_commit() == commit


def test_reading_missing_table_requires_schema(table):
    assert not table.exists()
    assert table.read(schema=SCHEMA).isEmpty()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_failed_write_leaves_table_unchanged(spark, table):
    table.upsert(create_local_dataframe(spark, [(1, 1, "kept")], SCHEMA))
    value = F.when(F.col("id") < 99, "lost").otherwise(F.raise_error("interrupted"))
    failing_df = spark.range(100).select(
        F.col("id").cast("int").alias("key"),
        F.lit(2).alias("version"),
        value.alias("value"),
    )
    with pytest.raises(Exception, match="interrupted"):
        table.upsert(failing_df, unique=True)
    assert collect_sorted_rows(table.read()) == [(1, 1, "kept")]


def test_uncommitted_files_are_ignored(spark, table, tmp_path):
    for version, value in enumerate(["kept", "unfinished"]):
        table.upsert(create_local_dataframe(spark, [(1, version, value)], SCHEMA))
    max((tmp_path / "table").glob("*/_SUCCESS")).unlink()
    table.upsert(create_local_dataframe(spark, [(2, 0, "later")], SCHEMA))
    assert collect_sorted_rows(table.read("value")) == [("kept",), ("later",)]


def test_write_reports_fails_if_report_exists(spark, tmp_path):
    write_reports(str(tmp_path), {"report": spark.range(2)})
    with pytest.raises(PySparkException, match="already exists"):
        write_reports(str(tmp_path), {"report": spark.range(3)})


def test_incremental_catalog_merge_matches_full_merge(spark, awkward_dir, tmp_path):
    seed_df = cards.read_cards(spark, awkward_dir)
    updates_df = read_table(spark, awkward_dir, "card_updates")
    for remainder in (2, 0, 1, 0):
        merged_df = catalog.merge_catalog(
            str(tmp_path),
            updates_df.filter(F.col("update_id") % 3 == remainder),
            seed_df,
        )
    assert set(seed_df.columns) < set(merged_df.columns)
    assert_matches_sql(
        merged_df.select(
            "id",
            "update_id",
            "name",
            "type_line",
            "rarity",
            "edhrec_rank",
            "prices.eur",
        ),
        awkward_dir,
        f"SELECT * EXCLUDE origin FROM ({catalog_sql.MERGED_CATALOG})",
    )


def test_only_newer_update_restores_deleted_card(spark, tmp_path):
    seed_df = cards.read_cards(spark, add_rows(tmp_path, cards=[card(1)]))
    steps = [
        (update(1, 1, hours=5, deleted=True), []),
        (update(2, 1, hours=4, name="late"), []),
        (update(0, 1, hours=6, name="back"), [("back",)]),
    ]
    for i, (card_update, expected_names) in enumerate(steps):
        batch_df = read_table(
            spark,
            add_rows(tmp_path / str(i), card_updates=[card_update]),
            "card_updates",
        )
        assert (
            collect_sorted_rows(
                catalog.merge_catalog(str(tmp_path / "merged"), batch_df, seed_df),
                "name",
            )
            == expected_names
        )


def test_incremental_label_refresh_matches_full_refresh(spark, awkward_dir, tmp_path):
    seed_df = cards.read_cards(spark, awkward_dir)
    quotes_df = read_table(spark, awkward_dir, "price_quotes")
    for remainder in (1, 2, 0, 1):
        labels_df = quotes.refresh_labels(
            str(tmp_path), seed_df, quotes_df.filter(F.col("quote_id") % 3 == remainder)
        )
    assert_matches_sql(labels_df, awkward_dir, quotes_sql.REFRESHED_LABELS)


def test_second_label_refresh_reflects_catalog_changes(spark, tmp_path):
    output_dir = str(tmp_path / "output")
    catalogs = [[card(1), card(2), card(3)], [card(1, eur="4"), card(3)]]
    quote_batches = [
        [make_quote(1, 2, 0, "6"), make_quote(2, 3, 5, "7")],
        [make_quote(3, 3, 4, "8")],
    ]
    for i, (card_rows, quote_rows) in enumerate(zip(catalogs, quote_batches)):
        data_dir = add_rows(tmp_path / str(i), cards=card_rows, price_quotes=quote_rows)
        labels_df = quotes.price_label_refresh(spark, data_dir, output_dir)
    assert collect_sorted_rows(labels_df.drop("quoted_at")) == [
        (1, 4.0, 4.0, None),
        (3, 1.0, 7.0, 2),
    ]


def test_second_upsert_preserves_earlier_updates_and_reflects_catalog_changes(
    spark, tmp_path
):
    output_dir = str(tmp_path / "output")
    catalogs = [
        map(card, range(5)),
        [card(0), card(1, name="mended"), card(3), card(4), card(5)],
    ]
    update_batches = [
        [update(1, 3, hours=5, name="revised")],
        [update(2, 4, hours=6, deleted=True)],
    ]
    for i, (card_rows, update_rows) in enumerate(zip(catalogs, update_batches)):
        data_dir = add_rows(
            tmp_path / str(i), cards=card_rows, card_updates=update_rows
        )
        merged_df = catalog.catalog_upsert(spark, data_dir, output_dir)
    assert collect_sorted_rows(merged_df, "id", "origin", "name") == [
        (0, "kept", "Card 0"),
        (1, "kept", "mended"),
        (3, "updated", "revised"),
        (5, "kept", "Card 5"),
    ]
