"""Tests for reports on small tables, with expected values computed by hand rather than in SQL."""

import math

import pytest

from pricewright.plans import (
    catalog,
    insights,
    quotes,
    rules_text,
    selection,
    vocabulary,
)
from tests.support import (
    add_rows,
    card,
    timestamp_at_hour,
    make_quote,
    collect_sorted_rows,
    update,
)


@pytest.fixture
def run(spark, tmp_path):
    return lambda report, **tables: report(spark, add_rows(tmp_path, **tables))


def test_eligibility_funnel(run):
    cards = [
        card(1),
        card(2, eur=None),
        card(3, eur=None, digital=None),
        card(4, type_line="creature"),
        card(5, card_faces=[]),
        card(6, eur="n/a"),
        card(7, eur="n/a", digital=True),
    ]
    assert collect_sorted_rows(run(selection.eligibility_funnel, cards=cards)) == [
        (1, "priced", 2, 1, 5),
        (2, "physical", 2, 0, 4),
        (3, "creature", 1, 1, 3),
        (4, "one_faced", 1, 1, 2),
        (5, "numeric_price", 2, 1, 1),
    ]


def test_legality_changes(run):
    ban = update(9, 1, hours=1, legalities={"casual": "banned", "ranked": "not_legal"})
    later_updates = [
        update(2, 1, hours=2, deleted=True),
        update(3, 1, hours=3, legalities=None),
    ]
    updates = [*later_updates, ban, ban, update(4, 2, hours=0)]
    assert collect_sorted_rows(
        run(catalog.legality_changes, cards=[card(1)], card_updates=updates)
    ) == [
        (3, 1, timestamp_at_hour(3), "casual", "banned", None),
        (3, 1, timestamp_at_hour(3), "ranked", "not_legal", None),
        (9, 1, timestamp_at_hour(1), "casual", "legal", "banned"),
    ]


def test_vocabulary_refresh(run):
    keywords = [f"k{i:02}" for i in range(51)]
    cards = [card(1, keywords=keywords), card(2, keywords=["k00"])]
    updates = [
        update(1, 2, hours=0, deleted=True),
        update(2, 3, hours=0, keywords=["new", "new"]),
    ]
    result_df = run(vocabulary.vocabulary_refresh, cards=cards, card_updates=updates)
    assert collect_sorted_rows(result_df) == [
        ("k00", 2, 1, "stays"),
        *[(keyword, 1, 1, "stays") for keyword in keywords[1:49]],
        ("k49", 1, 1, "leaves"),
        ("k50", 1, 1, "outside"),
        ("new", 0, 2, "enters"),
    ]


def test_price_distribution(run):
    cards = [
        card(1, "1"),
        card(2, "3"),
        card(3, "8", set_code=None),
        card(4, "12", rarity="rare"),
    ]
    sets = [{"set_code": "one", "set_type": "base"}]
    assert collect_sorted_rows(
        run(insights.price_distribution, cards=cards, card_sets=sets)
    ) == [
        ("all", "(all)", "(all)", 4, 6, 1, 3, 12, 12, 12),
        ("both", "common", "(none)", 1, 8, 8, 8, 8, 8, 8),
        ("both", "common", "base", 2, 2, 1, 1, 3, 3, 3),
        ("both", "rare", "base", 1, 12, 12, 12, 12, 12, 12),
        ("rarity", "common", "(all)", 3, 4, 1, 3, 8, 8, 8),
        ("rarity", "rare", "(all)", 1, 12, 12, 12, 12, 12, 12),
        ("set_type", "(all)", "(none)", 1, 8, 8, 8, 8, 8, 8),
        ("set_type", "(all)", "base", 3, pytest.approx(16 / 3), 1, 3, 12, 12, 12),
    ]


def test_keyword_price_premium_with_extreme_price(run):
    cards = [
        card(1, "1e17", keywords=["Gilded", "Any"]),
        card(2, "1", keywords=["Any", "Any", "Cheap", None]),
        card(3, "2", keywords=["Any"]),
        card(4, "0", keywords=["Cheap"], rarity="rare"),
        card(5, "-3", keywords=None, rarity="rare"),
    ]
    assert collect_sorted_rows(run(insights.keyword_price_premium, cards=cards)) == [
        ("common", "Any", 3, pytest.approx(1e17 / 3), 0, None),
        ("common", "Cheap", 1, 1.0, 2, pytest.approx(5e16)),
        ("common", "Gilded", 1, 1e17, 2, 1.5),
        ("rare", "Cheap", 1, 0.0, 1, -3.0),
    ]


def test_frequent_trait_sets(run):
    cards = [card(i, colors=["G", "G"], keywords=["Reach"] * (i > 0)) for i in range(5)]
    assert collect_sorted_rows(
        run(insights.frequent_trait_sets, cards=[*cards, card(5, colors=None)])
    ) == [
        ("color:G", 1, 5),
        ("color:G|type:Elf", 2, 5),
        ("type:Elf", 1, 6),
    ]


def test_price_outliers(run):
    prices = ["0.4", "0.5", "2", "3", "8", "8.1", "n/a"]
    history = [make_quote(i, 1, i, eur) for i, eur in enumerate(prices)]
    short_history = [
        make_quote(10 + i, 2, i, eur) for i, eur in enumerate(["1", "1", "1", "99"])
    ]
    assert collect_sorted_rows(
        run(quotes.price_outliers, price_quotes=history + 2 * short_history)
    ) == [
        (0, 1, timestamp_at_hour(0), 0.4, 2.0),
        (5, 1, timestamp_at_hour(5), 8.1, 2.0),
    ]


def test_rules_text_weights(run):
    cards = [
        card(i, oracle_text=text)
        for i, text in enumerate(["Tap,TAP draw", "draw2", None])
    ]
    assert collect_sorted_rows(run(rules_text.rules_text_weights, cards=cards)) == [
        (0, "draw", 1, 2, pytest.approx(math.log(4 / 3))),
        (0, "tap", 2, 1, pytest.approx(2 * math.log(4 / 2))),
        (1, "draw", 1, 2, pytest.approx(math.log(4 / 3))),
    ]


def test_feature_price_correlation(run):
    cards = [
        card(1, "1", cmc=3),
        card(2, "2", cmc=None),
        card(3, "3", cmc=1, keywords=["Haste"]),
    ]
    result_df = run(insights.feature_price_correlation, cards=cards)
    assert collect_sorted_rows(
        result_df.filter("family IN ('cmc', 'keyword', 'power')").drop("slot")
    ) == [
        ("cmc", None, 2.0, pytest.approx(-1)),
        ("keyword", "Haste", pytest.approx(1 / 3), pytest.approx(math.sqrt(3) / 2)),
        ("power", None, 2.0, None),
    ]
