"""Tests for feature families and the encoder, using small hand-verifiable datasets."""

from dataclasses import replace

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import functions as F

from pricewright import cards
from pricewright.ml import families
from pricewright.ml.encoder import FeatureEncoder, explode_nonzero_slots
from pricewright.ml.families import (
    ListFlags,
    NumericFeature,
    fit_families,
    with_feature_columns,
)
from pricewright.ml.training import create_holdout, split_name
from pricewright.operators.projection import flatten
from pricewright.session import create_local_dataframe
from tests.support import add_rows, card, get_executed_plan, collect_sorted_rows

FIVE_CARDS = [
    card(1, cmc=1.0, power="1", toughness="1", keywords=["Reach"], edhrec_rank=900),
    card(
        2,
        cmc=4.0,
        power="3",
        toughness="4",
        colors=[],
        rarity="uncommon",
        edhrec_rank=None,
    ),
    card(
        3,
        cmc=6.0,
        power="4",
        toughness="4",
        keywords=["Flying", "Haste"],
        rarity="rare",
    ),
    card(
        4,
        cmc=None,
        power="*",
        toughness="1+*",
        keywords=["Flying", "First strike"],
        rarity="rare",
    ),
    card(
        5,
        cmc=2.0,
        power="-1",
        toughness="2",
        keywords=["Flying", "Haste"],
        legalities=None,
    ),
]


@pytest.fixture(scope="module")
def five(spark, tmp_path_factory):
    return cards.read_eligible_cards(
        spark, add_rows(tmp_path_factory.mktemp("five"), cards=FIVE_CARDS)
    )


def test_fit_computes_fill_values_and_vocabularies(five):
    fitted = {family.name: family for family in fit_families(five, cards.FEATURES)}
    fill_values = [
        fitted[name].fill for name in ("cmc", "power", "toughness", "edhrec_rank")
    ]
    assert fill_values == [3.25, 2, 2, 0]
    assert fitted["rarity"].terms == ("common", "rare", "uncommon")
    assert fitted["keyword"].terms == ("Flying", "Haste", "First strike", "Reach")


def test_vocabulary_is_limited_by_top_k_or_min_count(five):
    specs = [
        replace(cards.KEYWORD, top_k=3),
        ListFlags("frequent", "keywords", min_count=2),
    ]
    by_top_k, by_min_count = fit_families(five, specs)
    assert by_top_k.terms == ("Flying", "Haste", "First strike")
    assert by_min_count.terms == ("Flying", "Haste")


def test_vector_matches_feature_columns_in_any_family_order(five):
    for specs in (
        cards.FEATURES,
        (cards.KEYWORD, cards.CMC, cards.RARITY, cards.COLORLESS),
    ):
        encoder = FeatureEncoder(specs).fit(five)
        df = with_feature_columns(
            encoder.transform(five), encoder.families, keep=["features"]
        )
        for vector, *column_values in df.collect():
            assert vector.toArray().tolist() == column_values


def test_terms_differing_in_case_or_punctuation_get_distinct_columns(spark):
    terms = ["Elf", "elf", "a.b", "a b", "`x`", ""]
    rows = [(i, [term]) for i, term in enumerate(terms)] + [(9, None), (10, [None])]
    df = create_local_dataframe(spark, rows, "id int, tags array<string>")
    flags_df = with_feature_columns(
        df, fit_families(df, [ListFlags("tag", "tags")]), keep=["id"]
    )
    assert len({name.lower() for name in flags_df.columns}) == len(terms) + 1
    for i, *flags in flags_df.collect():
        assert flags == [i < len(terms) and term == terms[i] for term in sorted(terms)]


def test_reloaded_pipeline_encodes_unseen_values_without_refitting(
    spark, five, tmp_path
):
    Pipeline(stages=[FeatureEncoder(cards.FEATURES)]).save(str(tmp_path / "unfitted"))
    Pipeline.load(str(tmp_path / "unfitted")).fit(five).save(str(tmp_path / "fitted"))
    model = PipelineModel.load(str(tmp_path / "fitted"))
    null_fields = dict.fromkeys(
        ["cmc", "power", "colors", "color_identity", "legalities", "edhrec_rank"]
    )
    new_card = card(
        6, **null_fields, rarity="heirloom", keywords=["New"], type_line="Creature — Ox"
    )
    encoded_df = model.transform(
        cards.read_cards(spark, add_rows(tmp_path, cards=[new_card]))
    )
    slots = model.stages[0].slots
    assert {
        slots[i][1:]: value
        for i, value in collect_sorted_rows(explode_nonzero_slots(encoded_df))
    } == {
        ("cmc", None): 3.25,
        ("power", None): 2,
        ("toughness", None): 2,
        ("rarity", None): 1,
        ("colorless", None): 1,
        ("type", "Creature"): 1,
    }


def test_legality_flags_accept_map_column(spark):
    rows = [(1, {"b": "legal", "a": "Legal"}), (2, {"c": None}), (3, None)]
    df = create_local_dataframe(spark, rows, "id int, legalities map<string, string>")
    flags_df = with_feature_columns(df, fit_families(df, [cards.LEGALITY]), keep=["id"])
    assert flags_df.columns == ["id", "legality_a", "legality_b", "legality_c"]
    assert collect_sorted_rows(flags_df) == [
        (1, False, True, False),
        (2, False, False, False),
        (3, False, False, False),
    ]


@pytest.mark.parametrize("nest", [F.create_map, F.named_struct])
def test_nested_field_names_are_preserved(spark, nest):
    statuses = {
        "EUR": "legal",
        "a.b`c": "legal",
        "eur": "no",
        "oldSchool": "no",
        "2-way": "legal",
    }
    nested_col = nest(*[F.lit(text) for pair in statuses.items() for text in pair])
    df = spark.range(2).withColumn("legalities", F.when(F.col("id") == 0, nested_col))

    flags_df = with_feature_columns(df, fit_families(df, [cards.LEGALITY]), keep=["id"])
    names = ["2-way", "EUR", "a.b`c", "eur_2", "oldSchool"]
    assert flags_df.columns[1:] == [f"legality_{name}" for name in names]
    assert tuple(flags_df.first()) == (0, True, True, True, False, False)

    flat_df = flatten(df, "legalities", keep=["id"], drop_empty=True)
    assert [row.asDict() for row in flat_df.collect()] == [{"id": 0, **statuses}]


def test_out_of_vocabulary_words_set_shared_bucket_flag(spark):
    df = create_local_dataframe(
        spark, [(1, "the cat"), (2, "the the"), (3, "ox")], "id int, text string"
    )
    encoder = FeatureEncoder(
        [families.WordFlags("word", "text", top_k=1, buckets=1)]
    ).fit(df)
    assert [slot.term for slot in encoder.slots] == ["the", "#0"]
    nonzero_df = explode_nonzero_slots(encoder.transform(df), "id")
    assert collect_sorted_rows(nonzero_df, "id", "slot") == [
        (1, 0),
        (1, 1),
        (2, 0),
        (3, 1),
    ]


def test_family_with_empty_vocabulary_has_no_slots(five):
    no_keywords_df = five.withColumn("keywords", F.lit(None).cast("array<string>"))
    for specs, num_slots in [([cards.KEYWORD], 0), ([cards.KEYWORD, cards.CMC], 1)]:
        encoded_df = FeatureEncoder(specs).fit(no_keywords_df).transform(no_keywords_df)
        assert encoded_df.first().features.size == num_slots
        assert explode_nonzero_slots(encoded_df).count() == 5 * num_slots


@pytest.mark.parametrize("name, value", [("cmc", float("nan")), ("toughness", "*")])
def test_undefined_mean_raises_error_with_column_name(five, name, value):
    with pytest.raises(ValueError, match=f"column '{name}' has no value"):
        fit_families(five.withColumn(name, F.lit(value)), cards.FEATURES)


def test_vocabulary_above_max_terms_requires_top_k(spark):
    df = spark.range(families.MAX_TERMS + 1).select(
        F.array(F.col("id").cast("string")).alias("tags")
    )
    with pytest.raises(ValueError, match="column 'tags' has more than"):
        fit_families(df, [ListFlags("tag", "tags")])
    (family,) = fit_families(
        df, [ListFlags("tag", "tags", top_k=2 * families.MAX_TERMS)]
    )
    assert len(family.terms) == families.MAX_TERMS + 1


def test_holdout_rows_can_be_excluded_from_fit(spark):
    df = spark.range(100).withColumn(
        "x", (split_name("id", 1) == "test").cast("double")
    )
    fill_values = {
        fit_on: create_holdout(df, [NumericFeature("x", "x")], "id", [], 1, fit_on)
        .encoder.families[0]
        .fill
        for fit_on in ("all", "train")
    }
    assert fill_values["train"] == 0 < fill_values["all"]


def test_encoding_uses_no_python_udf_or_shuffle(five):
    plan = get_executed_plan(FeatureEncoder(cards.FEATURES).fit(five).transform(five))
    assert "Python" not in plan
    assert "Exchange" not in plan
