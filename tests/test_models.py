"""Test the models for parity with reference SQL, accuracy on held-out data and data leakage."""

from __future__ import annotations

from collections import Counter, defaultdict
from heapq import nlargest
from itertools import islice, permutations

import numpy as np
import pyarrow as pa
import pytest

from tests.dirty_inputs import generate_dirty_tables
from tests.support import (
    assert_same_table,
    order,
    product,
    rows,
    run_sql,
    sale_time,
    fetch_sql_rows,
    store,
    make_uuid,
    user,
    write_inputs,
)
from tillstar.models import (
    catalogue,
    forecast,
    recommendations,
    retention,
    segments,
    sql,
)
from tillstar.plans.star import open_star

MIN_TRAINING_SIZE = 1000


def checked(result_df, data: str, reference_sql: str):
    """Validate the model output and return it as a pandas DataFrame.

    The last column holds the predictions and must have no nulls. All other columns must match
    the reference SQL.
    """
    table: pa.Table = result_df.toArrow()
    assert_same_table(
        table.drop_columns(table.column_names[-1]), run_sql(data, reference_sql)
    )
    assert table.columns[-1].null_count == 0
    return table.to_pandas()


def test_segments_have_low_within_cluster_variance(spark, any_inputs):
    result_df = segments.customer_segments(spark, any_inputs)
    users = checked(result_df, any_inputs, sql.BUYING_HABITS_SQL)
    assert users.segment.between(0, 4).all()
    if len(users) > 5:
        points = np.c_[
            np.log(users.order_rows), users.web_share, np.log(users.mean_quantity)
        ]
        points = (points - points.mean(axis=0)) / points.std(axis=0)
        centroids = np.array(
            [points[users.segment == segment].mean(axis=0) for segment in range(5)]
        )
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assert (distances.argmin(axis=1) == users.segment).mean() >= 0.95
        assert ((points - centroids[users.segment]) ** 2).sum() <= 0.5 * (
            points**2
        ).sum()


def test_category_model_beats_majority_class_baseline(spark, any_inputs):
    result_df = catalogue.predict_product_category(spark, any_inputs)
    if result_df.where("NOT held_out AND category IS NOT NULL").isEmpty():
        assert result_df.where("predicted_category IS NOT NULL").isEmpty()
        return
    labelled = checked(result_df, any_inputs, sql.KNOWN_CATEGORIES_SQL).dropna()
    training = labelled[~labelled.held_out]
    held_out = labelled[labelled.held_out]
    assert set(labelled.predicted_category) <= set(training.category)
    if len(training) >= MIN_TRAINING_SIZE:
        baseline = (held_out.category == training.category.mode()[0]).mean()
        assert (
            held_out.category == held_out.predicted_category
        ).mean() >= baseline + 0.3


def test_weight_model_beats_median_baseline(spark, any_inputs):
    result_df = catalogue.predict_product_weight(spark, any_inputs)
    products = checked(result_df, any_inputs, sql.KNOWN_WEIGHTS_SQL)
    assert np.isfinite(np.log(products.predicted_kg)).all()
    labelled = products[products.weight_kg > 0]
    training = labelled[~labelled.held_out]
    held_out = labelled[labelled.held_out]
    if len(training) >= MIN_TRAINING_SIZE:
        baseline = np.log(training.weight_kg.median() / held_out.weight_kg).abs().mean()
        assert (
            np.log(held_out.predicted_kg / held_out.weight_kg).abs().mean()
            <= 0.7 * baseline
        )


def test_forecast_error_within_tolerance(spark, any_inputs):
    result_df = forecast.forecast_monthly_sales(spark, any_inputs)
    months = checked(result_df, any_inputs, sql.ACTUAL_MONTHLY_ORDERS_SQL)
    assert months.forecast_orders.between(0, np.inf, inclusive="left").all()
    if months.actual_orders.sum() >= 10 * MIN_TRAINING_SIZE:
        errors = (months.forecast_orders - months.actual_orders).abs()
        assert errors.sum() <= 0.2 * months.actual_orders.sum()


def test_repeat_purchase_model_meets_auc_threshold(spark, any_inputs):
    result_df = retention.predict_repeat_purchase(spark, any_inputs)
    users = checked(result_df, any_inputs, sql.EARLIER_CUSTOMERS_SQL)
    assert users.probability.between(0, 1).all()
    if len(users) >= MIN_TRAINING_SIZE:
        repurchased = users.bought_in_2023
        mean_rank = users.probability.rank()[repurchased].mean()
        roc_auc = (mean_rank - (repurchased.sum() + 1) / 2) / (~repurchased).sum()
        assert roc_auc >= 0.7


def test_recommendations_match_brute_force_and_beat_popularity_baseline(
    spark, any_inputs
):
    user_recs = defaultdict(list)
    for user, rank, code in sorted(
        rows(recommendations.recommend_products(spark, any_inputs))
    ):
        user_recs[user].append(code)
        assert rank == len(user_recs[user])
    training = defaultdict(set)
    held_out = defaultdict(set)
    category_by_code = {}
    for user, code, category, year in fetch_sql_rows(any_inputs, sql.PURCHASES_SQL):
        category_by_code[code] = category
        if year <= 2023:
            (training if year < 2023 else held_out)[user].add(code)
    buyer_counts = Counter(code for codes in training.values() for code in codes)
    category_counts = Counter(
        category_by_code[code] for codes in training.values() for code in codes
    )
    assert user_recs.keys() == {
        user
        for user, purchased in training.items()
        if len(purchased) < len(buyer_counts)
    }

    for user, purchased in training.items():
        user_category_counts = Counter(
            category_by_code[code]
            for code in purchased
            if category_by_code[code] is not None
        )
        prior = recommendations.PRIOR_PURCHASES / category_counts.total()
        affinity = {
            category: 1
            + user_category_counts[category] / (prior * category_counts[category])
            for category in category_counts
        }
        scores = {
            c: affinity[category_by_code[c]] * n
            for c, n in buyer_counts.items()
            if c not in purchased
        }
        assert len(set(user_recs[user])) == len(user_recs[user])
        assert [scores[code] for code in user_recs[user]] == pytest.approx(
            nlargest(5, scores.values())
        )

    if len(user_recs) >= MIN_TRAINING_SIZE:
        popular = [code for code, _ in buyer_counts.most_common()]
        baseline = sum(
            not held_out[user].isdisjoint(
                islice((c for c in popular if c not in purchased), 5)
            )
            for user, purchased in training.items()
        )
        assert (
            sum(
                not held_out[user].isdisjoint(codes)
                for user, codes in user_recs.items()
            )
            > baseline
        )


@pytest.mark.parametrize(
    ("job", "score", "target", "other_value"),
    [
        (
            catalogue.predict_product_category,
            catalogue.score_categories,
            "category",
            "garden",
        ),
        (catalogue.predict_product_weight, catalogue.score_weights, "weight", "900kg"),
    ],
)
def test_held_out_labels_do_not_leak_into_saved_catalogue_model(
    spark, tmp_path, job, score, target, other_value
):
    products = generate_dirty_tables(seed=6)["raw_products"]
    altered = [
        {**p, target: other_value} if n % 5 == 0 else p for n, p in enumerate(products)
    ]
    data = write_inputs(tmp_path / "original", raw_products=products)
    model_dir = str(tmp_path / "model")
    job(spark, write_inputs(tmp_path / "altered", raw_products=altered), model_dir)

    result_df = job(spark, data)
    columns = ("product_code", result_df.columns[-1])
    scored_df = score(open_star(spark, data).products, model_dir)
    assert dict(rows(scored_df, *columns)) == pytest.approx(
        dict(rows(result_df, *columns))
    )


def test_target_year_does_not_leak_into_training(spark, tmp_path):
    tables = generate_dirty_tables(seed=6)
    data = write_inputs(tmp_path / "original", **tables)
    tables["raw_sale_times"] += [sale_time(900, "2023-2-1"), sale_time(901, "2024-2-1")]
    tables["raw_orders"] += [
        order(900 + n % 2, user_uuid=make_uuid(n)) for n in range(60)
    ]
    extended_data = write_inputs(tmp_path / "busier", **tables)

    model_dir = str(tmp_path / "model")
    scored_df = retention.predict_repeat_purchase(spark, data, model_dir=model_dir)
    activity_df = retention.count_yearly_orders(open_star(spark, extended_data))
    expected = pytest.approx(dict(rows(scored_df, "user_uuid", "probability")))
    for rescored_df in (
        retention.predict_repeat_purchase(spark, extended_data),
        retention.score_repeat_purchase(activity_df, 2023, model_dir),
    ):
        assert dict(rows(rescored_df, "user_uuid", "probability")) == expected

    for job in (forecast.forecast_monthly_sales, recommendations.recommend_products):
        original_rows, extended_rows = (
            rows(job(spark, path).drop("actual_orders"))
            for path in (data, extended_data)
        )
        assert sorted(original_rows) == sorted(extended_rows)


def test_forecast_uses_full_history_and_is_robust_to_outlier_year(spark, tmp_path):
    def forecast_total(name: str, volumes: dict[int, int]) -> float:
        data = write_inputs(
            tmp_path / name,
            raw_stores=[store("s1")],
            raw_sale_times=[sale_time(year, f"{year}-3-1") for year in volumes],
            raw_orders=[
                order(year) for year, count in volumes.items() for _ in range(count)
            ],
        )
        return (
            forecast.forecast_monthly_sales(spark, data)
            .toPandas()
            .forecast_orders.sum()
        )

    linear_growth = {2018: 100, 2019: 200, 2020: 300, 2021: 400, 2022: 500}
    assert forecast_total("steady", linear_growth) == pytest.approx(550)
    assert forecast_total("sixth", {2017: 900, **linear_growth}) < 530
    assert forecast_total("stray", {13: 1, **linear_growth}) == pytest.approx(550)


def test_rare_token_affects_predicted_weight(spark, tmp_path):
    tokens = ["".join(letters) for letters in permutations("abcdefgh", 3)]
    names = {f"p{n}": tokens[n % len(tokens)] for n in range(4 * len(tokens))}
    products = [
        product(code, product_name=name, weight="1kg") for code, name in names.items()
    ]
    products += [
        product(f"a{n}", product_name="anvil", weight="90kg") for n in range(3)
    ]
    result_df = catalogue.predict_product_weight(
        spark, write_inputs(tmp_path, raw_products=products)
    )
    predicted = dict(rows(result_df, "product_code", "predicted_kg"))
    assert predicted["a0"] > 1.2 * predicted["p0"]


def test_repeat_purchase_probability_decreases_with_time_since_last_order(
    spark, tmp_path
):
    years_by_user = {1: [2010], 2: [2015], 3: [2016], 4: [2021, 2022], 5: [2021, 2022]}
    data = write_inputs(
        tmp_path,
        raw_users=[user(user_id) for user_id in years_by_user],
        raw_sale_times=[sale_time(year, f"{year}-1-1") for year in range(2010, 2023)],
        raw_orders=[
            order(year, user_uuid=make_uuid(user_id))
            for user_id, years in years_by_user.items()
            for year in years
        ],
    )
    probabilities = dict(
        rows(retention.predict_repeat_purchase(spark, data), "user_uuid", "probability")
    )
    assert (
        probabilities[make_uuid(1)]
        < probabilities[make_uuid(2)]
        < probabilities[make_uuid(4)]
    )
