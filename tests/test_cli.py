"""End-to-end tests for the CLI, from input files to printed output."""

import json

import pytest

from pricewright import cli
from tests.support import card


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args):
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


@pytest.fixture
def dump(tmp_path):
    """Write a JSON array with one record per line and return the file path."""
    records = [json.dumps(card(i, eur=str(i % 4), cmc=i % 4)) for i in range(60)]
    path = tmp_path / "cards.json"
    path.write_text("[\n" + ",\n".join(records) + "\n]\n")
    return path


def test_lists_all_reports_with_descriptions(run):
    descriptions = dict(line.split(maxsplit=1) for line in run("list").splitlines())
    assert (
        descriptions.keys()
        == cli.discover_reports().keys()
        > {"filter_eligible", "stream_card_state"}
    )


def test_saves_report_as_parquet(spark, run, tiny_dir, tmp_path):
    assert "row_no" in run("report", "head_rows", tiny_dir, "--save", tmp_path)
    assert spark.read.parquet(str(tmp_path / "head_rows")).count() == 20


@pytest.mark.parametrize(
    "arguments", [["no_such_report"], ["head_rows", "--output", "anywhere"]]
)
def test_rejects_invalid_arguments(run, tiny_dir, arguments):
    with pytest.raises(SystemExit):
        run("report", arguments[0], tiny_dir, *arguments[1:])


def test_model_trained_on_dump_scores_catalog_and_stream(run, dump, tiny_dir, tmp_path):
    assert "rmse" in run("price-model", dump, tmp_path / "job", "--fit-on", "train")
    for command in ("score", "score-updates"):
        assert "prediction" in run(
            command, tiny_dir, tmp_path / "job/model", tmp_path / command
        )


def test_commands_process_json_input(run, dump, tmp_path):
    assert "valid_pct" in run("price-completeness", dump, tmp_path / "prices")
    assert "Creature" in run("vocabulary", dump, tmp_path / "words")
    assert "loaded|   60" in run("load-dump", dump, tmp_path / "loaded")
    assert "Card 7" in run("convert-exports", dump, tmp_path / "converted")


def test_incremental_update_commands(run, tiny_dir, tmp_path):
    assert "update_id" in run("merge-catalog", tiny_dir, tmp_path / "catalog")
    assert "old_price" in run("refresh-labels", tiny_dir, tmp_path / "labels")
