"""Check metrics, bootstrap, clusters, topics, neighbours and price index against brute force."""

import math
import random
import re

import numpy as np
import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql import functions as F

from pricewright import cards, cards_sql
from pricewright.ml import metrics, regressors
from pricewright.ml.lasso import fit_term_lasso
from pricewright.ml.unsupervised import compute_topic_distributions
from pricewright.operators.similarity import find_nearest_neighbours
from pricewright.plans import baseline, insights, quotes, rules_text
from pricewright.session import create_local_dataframe
from tests.support import (
    add_rows,
    build_feature_matrix,
    make_quote,
    collect_sorted_rows,
    run_sql,
)


def test_metrics_match_spark_ml(spark):
    rows = [(1.0, 1.5), (2.0, 2.0), (3.0, 2.0), (4.0, 5.0), (99.0, None)]
    scored_df = create_local_dataframe(spark, rows, "label double, prediction double")
    actual = scored_df.agg(
        metrics.rmse("label"), metrics.r2("label"), metrics.bias("label")
    ).first()
    assert actual == pytest.approx((0.75, 0.55, 0.125))
    assert actual[1] == pytest.approx(
        RegressionEvaluator(metricName="r2").evaluate(scored_df.dropna())
    )
    assert scored_df.withColumn("label", F.lit(0.1)).agg(
        metrics.r2("label")
    ).first() == (None,)


def test_group_mean_model_round_trips_and_handles_unseen_groups(spark, tmp_path):
    train_df = create_local_dataframe(
        spark, [("a", 1.0), ("a", 2.0), ("b", 6.0)], "kind string, label double"
    )
    regressors.fit_group_means(train_df, "kind", "label").save(str(tmp_path / "means"))
    model = regressors.GroupMeanModel.load(str(tmp_path / "means"))
    scored_df = model.transform(
        create_local_dataframe(
            spark, [("a",), ("b",), ("new",), (None,)], "kind string"
        )
    )
    assert dict(collect_sorted_rows(scored_df)) == {
        "a": 1.5,
        "b": 6.0,
        "new": 3.0,
        None: 3.0,
    }


def test_lasso_reports_rare_terms_with_zero_weight(spark):
    rows = [
        (["odd", f"only {i}"] if i % 2 else [f"only {i}"], i % 2) for i in range(400)
    ]
    df = create_local_dataframe(spark, rows, "tags array<string>, label double")
    weights_df = fit_term_lasso(
        df, {"tag": F.col("tags")}, F.col("label"), penalty=0.05
    )
    assert weights_df.count() == 401
    assert collect_sorted_rows(
        weights_df.where("weight != 0"), "term", "weight", "intercept"
    ) == [("odd", pytest.approx(0.8, abs=1e-3), pytest.approx(0.1, abs=1e-3))]


def test_bootstrap_interval_matches_numpy_resampling(spark, sample_dir):
    sql = f"WITH {cards_sql.BASELINE} SELECT (price - prediction) ** 2 FROM baseline"
    squared_errors = run_sql(sample_dir, sql)[0].to_numpy()
    resamples = np.random.default_rng(0).choice(
        squared_errors, (4_000, len(squared_errors))
    )
    lower, upper = np.percentile(np.sqrt(resamples.mean(axis=1)), [2.5, 97.5])
    actual = baseline.rmse_bootstrap_interval(spark, sample_dir).first()
    assert actual[:2] == pytest.approx(
        (len(squared_errors), math.sqrt(squared_errors.mean()))
    )
    assert actual[2:] == pytest.approx((lower, upper), abs=0.1 * (upper - lower))


def test_bootstrap_handles_empty_input(spark):
    interval_df = metrics.bootstrap_rmse_interval(spark.range(0), F.col("id") * 1.0, 1)
    assert collect_sorted_rows(interval_df) == [(0, None, None, None)]


def test_clusters_converge_with_exact_centroid_distances(spark, data_dir):
    features, _ = build_feature_matrix(data_dir)
    points = (features - features.min(axis=0)) / np.where(
        np.ptp(features, axis=0), np.ptp(features, axis=0), 1
    )
    clusters_pdf = insights.card_clusters(spark, data_dir).orderBy("id").toPandas()
    cluster_ids, labels = np.unique(clusters_pdf.cluster_no, return_inverse=True)
    assert 10 <= len(cluster_ids) and set(cluster_ids) <= set(range(12))
    distances = np.array(
        [
            ((points - points[labels == i].mean(axis=0)) ** 2).sum(axis=1)
            for i in range(len(cluster_ids))
        ]
    )
    assert clusters_pdf.squared_distance.to_numpy() == pytest.approx(
        distances[labels, range(len(labels))], abs=1e-9
    )
    assert (
        clusters_pdf.squared_distance <= distances.min(axis=0) + 1e-9
    ).mean() >= 0.97


def test_topic_model_recovers_synthetic_topics(spark):
    rng = random.Random(5)
    vocabularies = [
        ["fire", "ash", "ember", "burn"],
        ["tide", "wave", "salt", "reef"],
        ["oak", "moss", "fern", "root"],
    ]
    documents = [(i, rng.choices(vocabularies[i % 3], k=12)) for i in range(600)] + [
        (600, [])
    ]
    df = create_local_dataframe(spark, documents, "id int, terms array<string>")
    topics_pdf = compute_topic_distributions(df, "id", F.col("terms"), 6).toPandas()
    assert topics_pdf.weight[topics_pdf.id == 600].to_numpy() == pytest.approx(
        [1 / 6] * 6
    )
    dominant_pdf = topics_pdf.loc[
        topics_pdf[topics_pdf.id < 600].groupby("id").weight.idxmax()
    ]
    assert all(
        row.topic_terms.split()[0] in vocabularies[row.id % 3]
        for row in dominant_pdf.itertuples()
    )


def test_topic_model_includes_rare_terms(spark):
    df = spark.range(50).withColumn(
        "terms", F.array_repeat(F.concat(F.lit("t"), "id"), 9)
    )
    assert (
        compute_topic_distributions(df, "id", F.col("terms"), 2, passes=5)
        .where("weight = 0.5")
        .isEmpty()
    )


def test_every_card_has_a_topic_distribution(spark, data_dir):
    per_card = rules_text.rules_text_topics(spark, data_dir).toPandas().groupby("id")
    assert per_card.ngroups == cards.read_cards(spark, data_dir).count()
    assert (per_card.topic_no.nunique() == rules_text.TOPICS).all()
    assert per_card.weight.sum().to_numpy() == pytest.approx(1)


def top_k_jaccard_similarities(query, corpus, k):
    return sorted(
        (len(query & other) / len(query | other) for other in corpus if query & other),
        reverse=True,
    )[:k]


@pytest.mark.usefixtures("small_groups_are_heavy")
def test_nearest_neighbours_are_exact_within_a_page(spark):
    rng = random.Random(6)
    sets = [
        set(rng.choices("abcdefghijklm", range(13, 0, -1), k=rng.randrange(7)))
        for _ in range(300)
    ]
    sets += [{"a", "b"}] * 150 + [{"alone"}]
    df = create_local_dataframe(
        spark,
        [(i, sorted(items)) for i, items in enumerate(sets)],
        "id bigint, items array<string>",
    )
    is_query = F.col("id") % 5 == 0
    neighbours_df = find_nearest_neighbours(
        df.where(is_query), df.where(~is_query), "id", F.col("items"), 3
    )
    corpus = [items for i, items in enumerate(sets) if i % 5]
    expected = [
        (i, rank, similarity)
        for i in range(0, len(sets), 5)
        for rank, similarity in enumerate(
            top_k_jaccard_similarities(sets[i], corpus, 3), 1
        )
    ]
    assert (
        sorted(collect_sorted_rows(neighbours_df, "id", "rank_no", "similarity"))
        == expected
    )


def test_multi_page_neighbour_search_is_near_optimal_and_independent_of_other_queries(
    spark,
):
    rng = random.Random(7)
    sets = [set(map(str, rng.sample(range(60), 25))) for _ in range(2_000)]
    df = create_local_dataframe(
        spark, enumerate(map(list, sets)), "id bigint, items array<string>"
    )

    def search(num_queries):
        queries_df = df.where(F.col("id") < num_queries)
        corpus_df = df.where("id >= 100")
        return collect_sorted_rows(
            find_nearest_neighbours(
                queries_df, corpus_df, "id", F.col("items"), 5, page_size=64
            )
        )

    neighbours = search(100)
    optimal_total = sum(
        sum(top_k_jaccard_similarities(query, sets[100:], 5)) for query in sets[:100]
    )
    assert sum(similarity for *_, similarity in neighbours) >= 0.95 * optimal_total
    assert search(1) == [row for row in neighbours if row[0] == 0]


def test_comparable_cards_approximate_exact_nearest_neighbours(spark, data_dir):
    sql = (
        f"SELECT *, {cards_sql.PRICE} AS price FROM cards WHERE {cards_sql.IS_CREATURE}"
    )
    prices, features = {}, {}
    for row in run_sql(data_dir, sql).to_pylist():
        feature_groups = [
            [row["rarity"]],
            row["colors"],
            row["keywords"],
            re.findall("[A-Za-z]+", row["type_line"]),
        ]
        prices[row["id"]] = row["price"]
        features[row["id"]] = {
            (i, term)
            for i, terms in enumerate(feature_groups)
            for term in terms or []
            if term is not None
        }
    corpus = [features[card_id] for card_id in features if prices[card_id] is not None]
    optimal_total = sum(
        sum(top_k_jaccard_similarities(features[card_id], corpus, 5))
        for card_id in features
        if prices[card_id] is None
    )

    comparables_pdf = insights.comparable_cards(spark, data_dir).toPandas()
    assert comparables_pdf.similarity.sum() >= 0.95 * optimal_total - 1e-9
    assert not comparables_pdf.duplicated(["id", "comparable_id"]).any()
    sorted_pdf = comparables_pdf.sort_values(
        ["similarity", "comparable_id"], ascending=[False, True]
    )
    assert (sorted_pdf.rank_no == sorted_pdf.groupby("id").cumcount() + 1).all()
    assert comparables_pdf.rank_no.max() == 5
    for row in comparables_pdf.itertuples():
        assert (prices[row.id], prices[row.comparable_id]) == (None, row.price)
        assert [row.similarity] == top_k_jaccard_similarities(
            features[row.id], [features[row.comparable_id]], 1
        )


def test_price_index_matches_least_squares_fit(spark, data_dir):
    sql = f"""WITH {cards_sql.VALID_QUOTES}
        SELECT card_id, quoted_at::DATE AS day, avg(ln(price)) AS value
        FROM usable_quotes WHERE price > 0 GROUP BY ALL"""
    observed_pdf = run_sql(data_dir, sql).to_pandas()
    day_effect = 0 * observed_pdf.value
    for _ in range(200):
        card_effect = (
            (observed_pdf.value - day_effect)
            .groupby(observed_pdf.card_id)
            .transform("mean")
        )
        day_effect = (
            (observed_pdf.value - card_effect)
            .groupby(observed_pdf.day)
            .transform("mean")
        )
    per_day = day_effect.groupby(observed_pdf.day)
    index_pdf = (
        quotes.market_price_index(spark, data_dir).orderBy("quote_day").toPandas()
    )
    assert dict(zip(index_pdf.quote_day, index_pdf.cards)) == dict(per_day.size())
    assert index_pdf.price_index.to_numpy() == pytest.approx(
        100 * np.exp(per_day.first() - per_day.first().iloc[0])
    )


def test_price_index_covers_only_days_connected_by_shared_cards(spark, tmp_path):
    history = [
        (1, 0, "1"),
        (1, 2, "2"),
        (2, 2, "10"),
        (2, 1, "15"),
        (3, 3, "5"),
        (3, 4, "6"),
        (1, 3, "0"),
    ]
    rows = [
        make_quote(i, card_id, 24 * day, eur)
        for i, (card_id, day, eur) in enumerate(history)
    ]
    data_dir = add_rows(tmp_path, price_quotes=rows)
    index_df = quotes.market_price_index(spark, data_dir).orderBy("quote_day")
    assert [row.price_index for row in index_df.collect()] == pytest.approx(
        [100, 300, 200, None, None]
    )


def test_price_index_over_many_years(spark, tmp_path):
    rng = np.random.default_rng(8)
    levels = np.exp(rng.normal(0, 0.01, 5_000).cumsum())
    day_ranges = [range(2_600), range(2_500, 5_000), range(0, 5_000, 7)]
    rows = [
        make_quote(
            5_000 * card_id + day,
            card_id,
            24 * day,
            f"{(card_id + 1) * levels[day]:.15g}",
        )
        for card_id, days in enumerate(day_ranges)
        for day in days
    ]
    index_df = quotes.market_price_index(spark, add_rows(tmp_path, price_quotes=rows))
    actual = index_df.orderBy("quote_day").toPandas().price_index
    assert actual.to_numpy() == pytest.approx(100 * levels / levels[0])
