"""Tests for reading JSON files in each supported layout. All malformed inputs are synthetic."""

import json
import os
import re

import pytest

from pricewright.plans import dumps, studies
from pricewright.session import settings, create_local_dataframe
from pricewright.sources import json_dumps
from pricewright.sources.json_schema import infer_schema, path_counts
from pricewright.sources.tables import read_table
from tests.support import add_rows, card, executed_plans, line, collect_sorted_rows

RECORDS = [{"a": 1}, {"a": 2, "b": {"c": ["x"]}}]
JSON_LAYOUTS = {
    "lines": "\n".join(map(json.dumps, RECORDS)),
    "one line": json.dumps(RECORDS),
    "object per line": "[\r\n" + ",\r\n".join(map(json.dumps, RECORDS)) + "\r\n]\r\n",
    "indented": json.dumps(RECORDS, indent=2),
}


def write_files(folder, **contents):
    folder.mkdir(exist_ok=True)
    for name, text in contents.items():
        (folder / f"{name}.json").write_text(text, encoding="utf-8")
    return str(folder)


def records(spark, *texts):
    return create_local_dataframe(spark, [(text,) for text in texts], "record string")


@pytest.mark.parametrize(
    "read, layout",
    [
        *[(json_dumps.read_json_lines, name) for name in ("lines", "object per line")],
        *[
            (json_dumps.read_json_arrays, name)
            for name in ("one line", "object per line", "indented")
        ],
    ],
)
def test_reads_layouts_with_inferred_and_explicit_schemas(
    spark, tmp_path, read, layout
):
    folder = write_files(tmp_path, dump=JSON_LAYOUTS[layout])
    assert collect_sorted_rows(read(spark, folder), "a", "b.c") == [
        (1, None),
        (2, ["x"]),
    ]
    assert collect_sorted_rows(read(spark, folder, schema="a string"), "a") == [
        ("1",),
        ("2",),
    ]


def test_unreadable_files_are_reported_and_skipped(spark, tmp_path):
    folder = write_files(
        tmp_path / "my exports",
        good='[{"a":1}]',
        none="[]",
        cut='[{"a":2},{"a',
        page="<html>",
        blank="\n",
        zero="",
    )
    assert collect_sorted_rows(json_dumps.read_json_arrays(spark, folder), "a") == [
        (1,)
    ]
    classified_df = json_dumps.classify_bodies(
        json_dumps.read_whole_files(spark, folder)
    )
    report_df = json_dumps.unreadable_files(classified_df, folder).select(
        "file_name", "reason"
    )
    assert {os.path.basename(name): reason for name, reason in report_df.collect()} == {
        "cut.json": "broken array",
        "page.json": "not an array",
        "blank.json": "empty",
        "zero.json": "empty",
    }


@pytest.mark.parametrize(
    "texts, hints, expected",
    [
        (
            ['{"a":1}', '{"a":1.5,"b":null,"c":[]}'],
            None,
            "a:double,b:string,c:array<string>",
        ),
        (['{"a":1}', '{"a":"x"}'], None, "a:string"),
        (['{"a":1}', '{"a":"x"}'], "a bigint, z boolean", "a:bigint,z:boolean"),
        (['{"p":{"b":1}}', '{"p":{"a":null}}'], None, "p:struct<a:string,b:bigint>"),
        (
            ['{"p":{"b":1}}', '{"p":{"a":2}}'],
            "p struct<b: string>",
            "p:struct<b:string,a:bigint>",
        ),
        (
            ['{"a":[{"b":[[{"c":1}]]}]}'],
            None,
            "a:array<struct<b:array<array<struct<c:bigint>>>>>",
        ),
        (['{"p":{"b":1}}', '{"p":3}'], "p map<string, string>", "p:map<string,string>"),
        (
            ['{"p":{"a":1,"A":2},"q":{}}'],
            None,
            "p:map<string,string>,q:map<string,string>",
        ),
        (['{"Id":1,"id":2,"id":3}'], "id bigint", "id:bigint,Id:bigint"),
        (['{"OBJECT<`":{"a b":true}}'], None, "OBJECT<`:struct<a b:boolean>"),
        ([], "a bigint", "a:bigint"),
    ],
)
def test_inferred_types(spark, texts, hints, expected):
    assert (
        infer_schema(records(spark, *texts), hints).simpleString()
        == f"struct<{expected}>"
    )


def test_path_counts_handles_deep_nesting(spark):
    counts_df = path_counts(
        records(spark, '{"a":' + "[" * 10 + "1,2" + "]" * 10 + "}", '{"a":null}')
    )
    assert set(collect_sorted_rows(counts_df)) == {
        ("a", "null", 1),
        *[("a" + "[]" * depth, "array", 1) for depth in range(10)],
        ("a" + "[]" * 10, "number", 2),
    }


def test_paths_are_counted_without_python_udfs(spark, tiny_dir):
    with executed_plans(spark) as plans:
        dumps.dump_schema_profile(spark, tiny_dir).collect()
    assert sum("dump_lines.parquet" in plan for plan in plans) == 1
    assert not any("MapInArrow" in plan or "EvalPython" in plan for plan in plans)


def test_object_with_dynamic_keys_becomes_map_without_data_loss(spark):
    df = records(
        spark, *[json.dumps({"by": {i: [i]}, "p": {"a": 1}}) for i in range(50)]
    )
    schema = infer_schema(df, max_fields=10)
    assert schema.simpleString() == "struct<by:map<string,string>,p:struct<a:bigint>>"
    assert json_dumps.parse_records(df, schema).filter("by['49'] = '[49]'").count() == 1
    with pytest.raises(ValueError, match="declare a schema"):
        infer_schema(df, max_fields=1)


def test_fields_with_colliding_names_are_preserved(spark, tmp_path):
    exported = [{"name": "a", "file_name": 1, "draw_no": None}] * 9 + [
        {"Name": "b", "draw_no": 2}
    ]
    folder = write_files(tmp_path / "exports", a=json.dumps([*exported, {"name": 3}]))
    reports = studies.study_price_completeness(spark, folder, str(tmp_path / "out"))
    assert set(collect_sorted_rows(reports["fields"])) == {
        ("name", "number|string", 10, 1),
        ("Name", "string", 1, 10),
        ("file_name", "number", 9, 2),
        ("draw_no", "number", 1, 10),
    }
    parsed_df = json_dumps.read_json_arrays(spark, folder)
    assert parsed_df.columns[3:] == ["Name", "draw_no", "file_name_2", "name_2"]
    assert (
        parsed_df.filter("name_2 = 'a' AND file_name_2 = 1 AND Name IS NULL").count()
        == 9
    )


@pytest.mark.usefixtures("small_groups_are_heavy")
def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    folder = write_files(
        tmp_path, long="\n".join(map(str, range(1, 2_001))), short="1\n2\n"
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        lines = json_dumps.read_numbered_lines(spark, folder).collect()
    assert len(lines) == 2_002
    assert all(row.line_no == int(row.line_text) for row in lines)


def test_load_is_order_independent_and_idempotent(spark, tmp_path):
    def make_card_json(card_id, name):
        return json.dumps(card(card_id, name=name, cmc="3"))

    early_batch = [
        line(1, "["),
        line(2, make_card_json(1, "old")),
        line(3, make_card_json(2, "only")),
        line(4, '{"id":'),
    ]
    late_batch = [
        line(0, make_card_json(1, "new"), "b.json", hours=5),
        line(5, '{"id":3}', "b.json", hours=5),
    ]
    output_dir = str(tmp_path / "out")
    outcomes = {}
    for i, batch in enumerate([late_batch, early_batch, early_batch + late_batch]):
        lines_df = read_table(
            spark, add_rows(tmp_path / str(i), dump_lines=batch), "dump_lines"
        )
        outcomes = dict(
            collect_sorted_rows(
                dumps.load_dump(lines_df, output_dir), "line_id", "outcome"
            )
        )
        if i:
            loaded_df = dumps.open_loaded_cards_table(spark, output_dir).read()
            assert collect_sorted_rows(
                loaded_df, "id", "name", "cmc", "prices.eur"
            ) == [
                (1, "new", 3.0, "1.00"),
                (2, "only", 3.0, "1.00"),
            ]
            quarantine_df = dumps.open_quarantine_table(spark, output_dir).read()
            assert collect_sorted_rows(
                quarantine_df, "file_name", "line_no", "line_text", "reason"
            ) == [
                ("a.json", 4, '{"id":', "malformed"),
                ("b.json", 5, '{"id":3}', "invalid"),
            ]
    assert outcomes == {
        0: "loaded",
        1: "framing",
        2: "superseded",
        3: "loaded",
        4: "malformed",
        5: "invalid",
    }


def test_load_does_not_shuffle_sort_or_broadcast_records(spark, tiny_dir, tmp_path):
    lines_df = read_table(spark, tiny_dir, "dump_lines")
    tables_before = spark.catalog.listTables()
    with executed_plans(spark) as plans:
        dumps.load_dump(lines_df, str(tmp_path))
    shuffle_and_sort_nodes = re.findall(
        r"\) (?:Exchange|Sort)\b.*\nInput.*", "".join(plans)
    )
    assert shuffle_and_sort_nodes and not any(
        "oracle_text" in node for node in shuffle_and_sort_nodes
    )
    assert "BroadcastExchange" not in "".join(plans)
    assert spark.catalog.listTables() == tables_before


@pytest.mark.usefixtures("frequent_snapshots")
def test_load_handles_duplicates_null_keys_and_empty_dumps(spark, tmp_path):
    def make_card_line(line_id, card_id, name, **overrides):
        return line(line_id, json.dumps(card(card_id, name=name))) | overrides

    hot_key_lines = [make_card_line(i, 1, f"version {i}") for i in range(10, 40)]
    edge_cases = [
        make_card_line(1, 2, "dated", file_name=None),
        make_card_line(2, 2, "undated", fetched_at=None),
        *[
            make_card_line(3, 3, "copied"),
            line(4, None),
            line(5, '{"id":null,"rarity":"rare"}'),
        ]
        * 2,
    ]
    output_dir = str(tmp_path / "out")
    for i, batch in enumerate(
        [[], hot_key_lines + edge_cases, [], hot_key_lines + edge_cases]
    ):
        data_dir = add_rows(tmp_path / str(i), dump_lines=batch)
        outcomes = sorted(
            collect_sorted_rows(dumps.dump_load_job(spark, data_dir, output_dir))
        )
        assert len(outcomes) == len(batch)
    assert [row for row in outcomes if row[1] != "superseded"] == [
        *[(3, "loaded", 3)] * 2,
        *[(4, "framing", None)] * 2,
        *[(5, "invalid", None)] * 2,
        (39, "loaded", 1),
    ]
    latest_rows = [(1, "version 39"), (2, "dated"), (3, "copied")]
    commits = [
        spark.read.parquet(str(path)) for path in sorted(tmp_path.glob("out/cards/*"))
    ]
    assert [collect_sorted_rows(commit, "id", "name") for commit in commits] == [
        [],
        latest_rows,
        [],
        latest_rows,
    ]
    assert collect_sorted_rows(
        dumps.open_quarantine_table(spark, output_dir).read("line_id")
    ) == [(5,)]


def test_load_dump_files_prefers_most_recently_modified_file(spark, tmp_path):
    contents = {name: json.dumps(card(1, name=name)) for name in ("new", "old")}
    folder = write_files(tmp_path / "dumps", **contents)
    os.utime(f"{folder}/old.json", (1e9, 1e9))
    dumps.load_dump_files(spark, folder, str(tmp_path / "out"))
    assert collect_sorted_rows(
        dumps.open_loaded_cards_table(spark, str(tmp_path / "out")).read("name")
    ) == [("new",)]


def test_scan_json_array_reports_unreadable_files(spark, awkward_dir, tmp_path):
    dumps.scan_json_array(spark, awkward_dir, str(tmp_path))
    report_df = spark.read.parquet(str(tmp_path / "unreadable_files"))
    assert [file_id for (file_id,) in collect_sorted_rows(report_df, "file_id")] == [
        0,
        1,
        2,
        4,
        5,
        6,
        7,
        8,
    ]


def test_studies_read_folder_and_write_auxiliary_reports(spark, tmp_path):
    exported = [
        card(i, prices={"usd": f"{i}.5", "tix": None}, keywords=["Haste"])
        for i in range(60)
    ]
    folder = write_files(
        tmp_path / "exports", a=json.dumps(exported), b=json.dumps([{"name": "Bare"}])
    )

    price_reports = studies.study_price_completeness(
        spark, folder, str(tmp_path / "prices")
    )
    assert collect_sorted_rows(price_reports["completeness"]) == [
        ("tix", 61, 61, 1, 0.0),
        ("usd", 61, 1, 1, 100.0),
    ]
    fields = set(
        collect_sorted_rows(
            price_reports["fields"], "field_name", "json_type", "present"
        )
    )
    assert {
        ("name", "string", 61),
        ("id", "number", 60),
        ("colors", "array", 60),
    } < fields
    assert price_reports["sample_records"].count() == 10
    assert [
        usd % 1
        for (usd,) in collect_sorted_rows(price_reports["sample_usd_prices"], "usd")
    ] == [0.5] * 10

    vocab_reports = studies.study_vocabulary(spark, folder, str(tmp_path / "words"))
    assert collect_sorted_rows(vocab_reports["terms"]) == [
        ("keyword", "Haste", 60, 1, 1),
        ("type", "Creature", 60, 1, 2),
        ("type", "Elf", 60, 2, 2),
    ]
    assert vocab_reports["sample_creatures"].count() == 20
