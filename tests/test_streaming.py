"""Check that streams match batch results regardless of batch boundaries, restarts and replays."""

import os
from functools import partial

import pytest
from pyspark.sql import functions as F

from pricewright import cards
from pricewright.plans import dumps_sql as batch_dumps_sql
from pricewright.plans.forest import predict_creature_prices
from pricewright.sources.keyed_table import KeyedTable
from pricewright.sources.tables import read_table
from pricewright.streaming import (
    dumps,
    dumps_sql,
    quotes,
    quotes_sql,
    updates,
    updates_sql,
)
from tests import awkward_tables
from tests.support import (
    add_rows,
    assert_matches_sql,
    card,
    executed_plans,
    make_quote,
    collect_sorted_rows,
    update,
)

STREAMS = {
    dumps.stream_dump_ingest: ("dump_lines", dumps_sql.INGESTED_ROWS),
    updates.stream_card_state: ("card_updates", updates_sql.CARD_STATE),
    updates.stream_keyword_counts: ("card_updates", updates_sql.KEYWORD_COUNTS),
    quotes.stream_price_completeness: ("price_quotes", quotes_sql.DAILY_COMPLETENESS),
    quotes.stream_daily_prices: ("price_quotes", quotes_sql.DAILY_PRICES),
    quotes.stream_error_monitor: ("price_quotes", quotes_sql.WEEKLY_ERRORS),
}

parametrize_streams = pytest.mark.parametrize(
    "stream", STREAMS, ids=lambda stream: stream.__name__
)


def run_batches_with_restarts(base_dir, source, run_stream):
    """Stream a table as three files, deleting each batch's checkpoint commit to force a replay."""
    tables = awkward_tables.tables()
    data_dir = add_rows(base_dir / "data", cards=tables["cards"])
    output_dir = base_dir / "output"
    for batch_id in range(3):
        add_rows(data_dir, **{source: tables[source][batch_id::3]})
        run_stream(data_dir, str(output_dir))
        commit_files = list(output_dir.glob(f"progress/*/commits/*{batch_id}*"))
        assert commit_files
        for commit_file in commit_files:
            commit_file.unlink()
    return data_dir, run_stream(data_dir, str(output_dir))


@parametrize_streams
def test_stream_matches_sql_on_sample_tables(spark, sample_dir, stream):
    assert_matches_sql(stream(spark, sample_dir), sample_dir, STREAMS[stream][1])


@parametrize_streams
@pytest.mark.usefixtures("frequent_snapshots")
def test_stream_matches_sql_after_restarts_and_replays(spark, tmp_path, stream):
    source, sql = STREAMS[stream]
    data_dir, result_df = run_batches_with_restarts(
        tmp_path, source, lambda *dirs: stream(spark, *dirs)
    )
    assert_matches_sql(result_df, data_dir, sql)


@parametrize_streams
def test_stream_handles_empty_source(spark, tmp_path, stream):
    (tmp_path / f"{STREAMS[stream][0]}.parquet").mkdir()
    assert stream(
        spark, add_rows(tmp_path, cards=awkward_tables.tables()["cards"])
    ).isEmpty()


def test_file_with_old_modification_time_is_not_skipped(spark, tmp_path):
    output_dir = str(tmp_path / "output")
    for card_id in (1, 2):
        data_dir = add_rows(tmp_path, card_updates=[update(card_id, card_id, hours=0)])
        if card_id == 2:
            os.utime(f"{data_dir}/card_updates.parquet/part-1.parquet", (1e9, 1e9))
        assert updates.stream_card_state(spark, data_dir, output_dir).count() == card_id


def test_single_stream_quarantines_malformed_lines_exactly_once_despite_replays(
    spark, tmp_path
):
    data_dir, _ = run_batches_with_restarts(
        tmp_path, "dump_lines", partial(dumps.stream_dump_ingest, spark)
    )
    assert len(os.listdir(tmp_path / "output" / "progress")) == 1
    assert_matches_sql(
        dumps.read_quarantined_lines(spark, str(tmp_path / "output")),
        data_dir,
        f"""SELECT dump_lines.*
        FROM dump_lines JOIN ({batch_dumps_sql.LOAD_OUTCOMES}) USING (line_id)
        WHERE outcome = 'malformed'""",
    )


def test_single_stream_writes_late_quotes_exactly_once_despite_replays(spark, tmp_path):
    run_stream = partial(quotes.stream_price_completeness, spark)
    output_dir = tmp_path / "output"
    data_dir, _ = run_batches_with_restarts(tmp_path, "price_quotes", run_stream)
    assert len(os.listdir(output_dir / "progress")) == 1
    assert_matches_sql(
        spark.read.parquet(str(output_dir / "late_quotes")).select(
            "quote_id", "prices.eur"
        ),
        data_dir,
        """SELECT DISTINCT quote_id, prices.eur FROM price_quotes
        WHERE received_at - quoted_at > '24 hours'""",
    )


def test_daily_prices_keep_only_deduplication_state(spark, awkward_dir, tmp_path):
    quotes.stream_daily_prices(spark, awkward_dir, str(tmp_path))
    state_df = spark.read.format("state-metadata").load(
        f"{tmp_path}/progress/daily_prices"
    )
    assert collect_sorted_rows(state_df, "operatorName") == [("dedupe",)]


@pytest.mark.usefixtures("frequent_snapshots")
def test_daily_prices_handle_null_keys_ties_duplicates_and_empty_batches(
    spark, tmp_path
):
    null_timestamp = {"quoted_at": None}
    repeated_quotes = [
        make_quote(5, 1, 9, "5"),
        make_quote(6, None, 9, "6"),
        make_quote(7, 1, 0, "7") | null_timestamp,
    ]
    batches = [
        [make_quote(0, 1, 0, "n/a")],
        repeated_quotes + repeated_quotes,
        [
            make_quote(4, 1, 9, "8"),
            make_quote(3, None, 2, "3"),
            make_quote(2, 1, 0, "9") | null_timestamp,
        ],
        [],
        [
            *repeated_quotes,
            make_quote(None, 1, 9, "2"),
            make_quote(1, 1, 23, "4"),
            make_quote(8, 2, 24, "1"),
        ],
    ]
    for batch in batches:
        data_dir = add_rows(tmp_path / "data", price_quotes=batch)
        result_df = quotes.stream_daily_prices(
            spark, data_dir, str(tmp_path / "output")
        )
    nulls_first_sql = (
        f"SET default_null_order = 'nulls_first'; {quotes_sql.DAILY_PRICES}"
    )
    assert_matches_sql(result_df, data_dir, nulls_first_sql)


def test_daily_prices_rewrite_batch_after_incomplete_commit(spark, tmp_path):
    output_dir = tmp_path / "output"
    for i in range(2):
        data_dir = add_rows(
            tmp_path / "data", price_quotes=[make_quote(i, 1, i, str(i + 1))]
        )
        quotes.stream_daily_prices(spark, data_dir, str(output_dir))
    max(output_dir.glob("daily_prices/*/_SUCCESS")).unlink()
    for commit_file in output_dir.glob("progress/*/commits/*1*"):
        commit_file.unlink()
    resumed_df = quotes.stream_daily_prices(spark, data_dir, str(output_dir))
    assert collect_sorted_rows(resumed_df, "quotes", "first_price", "last_price") == [
        (2, 1.0, 2.0)
    ]


@pytest.mark.parametrize(
    "stream", [quotes.stream_daily_prices, quotes.stream_error_monitor]
)
def test_quote_arrow_batches_are_limited_only_by_row_count(
    spark, awkward_dir, monkeypatch, stream
):
    def get_arrow_limits(session):
        conf_keys = [
            f"spark.sql.execution.arrow.max{unit}PerBatch"
            for unit in ("Records", "Bytes")
        ]
        return [session.conf.get(key) for key in conf_keys]

    caller_limits = get_arrow_limits(spark)
    batch_limits = []
    original_upsert = KeyedTable.upsert

    def spy_upsert(table, df, **options):
        batch_limits.append(get_arrow_limits(df.sparkSession))
        original_upsert(table, df, **options)

    monkeypatch.setattr(KeyedTable, "upsert", spy_upsert)
    assert_matches_sql(stream(spark, awkward_dir), awkward_dir, STREAMS[stream][1])
    assert batch_limits == [["10000", str(2**31 - 1)]]
    assert get_arrow_limits(spark) == caller_limits


@pytest.fixture
def predictions_are_shuffled(monkeypatch, small_groups_are_heavy):
    """Treat predictions as too large to broadcast and frequently quoted cards as hot keys."""
    monkeypatch.setattr(
        quotes, "lookup_join", partial(quotes.lookup_join, max_broadcast_bytes=0)
    )


@pytest.mark.usefixtures("predictions_are_shuffled")
def test_error_monitor_detects_hot_keys_with_single_shuffle(spark, awkward_dir):
    with executed_plans(spark) as plans:
        errors_df = quotes.stream_error_monitor(spark, awkward_dir)
    (hot_key_plan,) = [plan for plan in plans if "_size" in plan]
    assert "ReusedExchange" in hot_key_plan and "ReusedSubquery" in hot_key_plan
    assert "quote_id" not in hot_key_plan
    assert_matches_sql(errors_df, awkward_dir, quotes_sql.WEEKLY_ERRORS)


@pytest.mark.usefixtures("predictions_are_shuffled")
def test_error_monitor_handles_null_keys_duplicates_and_empty_batches(spark, tmp_path):
    valid_quotes = [make_quote(1, 1, 0, "2"), make_quote(None, 1, 23, "4")]
    excluded_quotes = [
        make_quote(2, None, 0, "9"),
        make_quote(3, 2, 0, "9"),
        make_quote(4, 1, 0, None),
    ]
    undated_quote = make_quote(5, 1, 0, "9") | {"quoted_at": None}
    data_dir = add_rows(tmp_path / "data", cards=[card(1, eur="1")])
    for batch in (
        [],
        [*valid_quotes, *valid_quotes, *excluded_quotes, undated_quote],
        valid_quotes,
    ):
        add_rows(data_dir, price_quotes=batch)
        errors_df = quotes.stream_error_monitor(
            spark, data_dir, str(tmp_path / "output")
        )
    assert (
        collect_sorted_rows(errors_df, "quotes", "rmse", "mae")
        == [(2, 5**0.5, 2.0)] * quotes.WINDOW_DAYS
    )


def test_resumed_streams_reuse_model_after_catalog_changes(spark, tmp_path):
    for i, eur in enumerate(["1", "9"]):
        data_dir = add_rows(
            tmp_path,
            cards=[card(10 * i + j, eur=eur) for j in range(10)],
            card_updates=[update(i, 100 + i, hours=0)],
            price_quotes=[make_quote(i, 0, hours=0, eur="2")],
        )
        scores_df = updates.stream_price_scoring(spark, data_dir, f"{data_dir}/scoring")
        errors_df = quotes.stream_error_monitor(spark, data_dir, f"{data_dir}/monitor")
    assert collect_sorted_rows(scores_df, "prediction") == [(1.0,), (1.0,)]
    assert set(collect_sorted_rows(errors_df, "quotes", "mae")) == {(2, 1.0)}


def test_stream_scores_match_batch_scores(spark, tmp_path):
    run_stream = partial(updates.stream_price_scoring, spark)
    model_path = f"{tmp_path}/output/model"
    data_dir, scores_df = run_batches_with_restarts(
        tmp_path, "card_updates", run_stream
    )
    batch_scores_df = predict_creature_prices(
        cards.filter_non_deleted(read_table(spark, data_dir, "card_updates")),
        model_path,
    )
    assert collect_sorted_rows(scores_df) == collect_sorted_rows(
        batch_scores_df.select(*scores_df.columns).distinct()
    )


def test_stream_scores_outperform_mean_price_baseline(spark, sample_dir):
    min_price, mean_price, max_price = (
        cards.read_eligible_cards(spark, sample_dir)
        .agg(F.min("price"), F.avg("price"), F.max("price"))
        .first()
    )
    scores_pdf = updates.stream_price_scoring(spark, sample_dir).toPandas()
    assert scores_pdf.update_id.is_unique
    assert scores_pdf.prediction.between(min_price, max_price).all()
    assert ((scores_pdf.price - scores_pdf.prediction) ** 2).mean() < (
        (scores_pdf.price - mean_price) ** 2
    ).mean()
