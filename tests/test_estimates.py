"""Test that sketches stay within their error bounds and ML models beat their baselines on held-out data."""

from collections import Counter, defaultdict
from itertools import islice

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, lit, when

from tests.support.compare import assert_same_rows, to_dict_by_key, run_sql
from tests.support.rows import make_extract_row, create_entity_df, line, order
from tillhouse.functions.duckdb_sql import ORDERS, PRODUCTS, categorised_sales, sales
from tillhouse.learning import jobs as learning
from tillhouse.learning.categories import impute_categories
from tillhouse.learning.demand import forecast_demand
from tillhouse.learning.returns import predict_returns
from tillhouse.learning.segments import FEATURE_COLUMNS
from tillhouse.models.dimensions import current_categories
from tillhouse.models.sales import units_sold, with_category
from tillhouse.reports import jobs as reports
from tillhouse.reports.duckdb_sql import BUYER_MEASURES
from tillhouse.sources import entities
from tillhouse.sources.exports import JANUARY, Exports


@pytest.fixture(scope="module")
def exports_dir(data_root):
    """Use a dataset large enough to evaluate estimate accuracy."""
    return str(data_root / "sf0.1")


@pytest.mark.parametrize("job", [learning.return_prediction])
def test_return_predictions_meet_auc_and_calibration_thresholds(
    job, job_rows, exports_dir
):
    scored = pd.DataFrame(job_rows(job))
    [expected] = run_sql(
        f"""SELECT count(*) FILTER (order_date >= '2026-01-01') AS later,
                   avg((order_status = 'returned')::INT) FILTER (order_date < '2026-01-01') AS rate
            FROM {ORDERS} WHERE order_status IN ('completed', 'returned')""",
        exports_dir,
    )
    n_positive = scored.is_returned.sum()
    n_negative = (~scored.is_returned).sum()
    rank_sum = scored.return_probability.rank()[scored.is_returned].sum()
    assert scored.order_id.nunique() == len(scored) == expected["later"]
    assert scored.return_probability.between(0, 1).all()
    assert (rank_sum - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    ) >= 0.62
    assert scored.return_probability.mean() == pytest.approx(expected["rate"], rel=0.3)


@pytest.mark.parametrize("job", [learning.return_prediction])
def test_return_prediction_has_no_label_leakage(job, job_rows, spark, exports_dir):
    bronze = Exports(spark, exports_dir)
    flipped_status = expr(
        "decode(order_status, 'completed', 'returned', 'returned', 'completed', order_status)"
    )
    status = when(col("order_date") >= JANUARY, flipped_status).otherwise(
        col("order_status")
    )
    flipped_orders = bronze.orders.withColumn("order_status", status)
    rescored = predict_returns(
        flipped_orders,
        bronze.order_items,
        current_categories(bronze),
        learning.TRAIN_CUTOFF_DATE,
    )
    assert to_dict_by_key(rescored, "order_id", "return_probability") == to_dict_by_key(
        job_rows(job), "order_id", "return_probability"
    )


def test_rare_categories_and_payment_methods_affect_predictions(spark):
    features = [
        (product, f"method{(product + i) % 8}")
        for product in range(32)
        for i in range(12)
    ]
    features += [(32, "method0"), (0, "rarest")] * 8
    orders, lines = [], []
    for index, (product, method) in enumerate(
        [*features, (0, "method0"), (32, "method0"), (0, "rarest")]
    ):
        status = "returned" if product == 32 or method == "rarest" else "completed"
        order_date = "2025-12-01" if index < len(features) else "2026-01-02"
        orders.append(
            order(
                str(index),
                order_date,
                order_date,
                user_id=None,
                payment_method=method,
                order_status=status,
            )
        )
        lines.append(line(str(index), str(index), order_date, product_id=product))
    categories = spark.range(33).selectExpr(
        "id AS product_id", "lpad(string(id), 2, '0') AS category"
    )
    input_dfs = create_entity_df(spark, entities.ORDERS, orders), create_entity_df(
        spark, entities.ORDER_ITEMS, lines
    )
    scores = to_dict_by_key(
        predict_returns(*input_dfs, categories, learning.TRAIN_CUTOFF_DATE),
        "order_id",
        "return_probability",
    )
    baseline_score, rare_category_score, rare_method_score = (
        scores[order_id] for order_id in sorted(scores)
    )
    assert baseline_score < 0.1 < 0.7 < min(rare_category_score, rare_method_score)


def test_single_occurrence_token_can_determine_category(spark):
    titles = [
        ("alpha kit", "tools"),
        ("beta kit", "toys"),
        ("alpha", None),
        ("beta", None),
    ]
    rows = [
        make_extract_row(n, "2026-01-01", title=title, category=category)
        for n, (title, category) in enumerate(titles)
    ]
    predictions = impute_categories(
        create_entity_df(spark, entities.PRODUCTS, rows), lit(False)
    )
    assert to_dict_by_key(predictions, "product_id", "predicted_category") == {
        2: "tools",
        3: "toys",
    }


@pytest.mark.parametrize("job", [learning.customer_behaviour_clusters])
def test_clusters_have_low_inertia_and_most_buyers_match_nearest_centroid(
    job, job_rows, exports_dir
):
    buyers = pd.DataFrame(job_rows(job))
    assert_same_rows(
        buyers.drop(columns="cluster").to_dict("records"),
        run_sql(BUYER_MEASURES, exports_dir),
    )
    log_features = np.log1p(buyers[list(FEATURE_COLUMNS)].clip(lower=0))
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(buyers.cluster).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (
        squared_distances[buyers.index, buyers.cluster].sum()
        <= 0.36 * scaled_features.size
    )
    assert (squared_distances.argmin(axis=1) == buyers.cluster).mean() >= 0.95


@pytest.mark.parametrize("job", [learning.category_demand_forecast])
def test_forecast_beats_flat_baseline_without_data_leakage(
    job, job_rows, spark, exports_dir
):
    forecast = pd.DataFrame(job_rows(job))
    [expected_units] = run_sql(
        f"""SELECT sum(quantity) FILTER (sale_date BETWEEN '2026-01-04' AND '2026-01-31') AS actual,
                   sum(quantity) FILTER (sale_date BETWEEN '2025-12-07' AND '2026-01-03') AS earlier
            FROM {categorised_sales()} WHERE quantity > 0""",
        exports_dir,
    )
    assert set(forecast.groupby("category").sale_date.nunique()) == {28}
    assert (forecast.actual_units.sum(), round(forecast.baseline_units.sum())) == (
        expected_units["actual"],
        expected_units["earlier"],
    )
    errors = (
        forecast[["forecast_units", "baseline_units"]]
        .sub(forecast.actual_units, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast_units <= 0.95 * errors.baseline_units

    bronze = Exports(spark, exports_dir)
    history = with_category(
        units_sold(bronze, col("sale_date") < learning.FORECAST_START_DATE),
        current_categories(bronze),
    )
    history_only_forecast = forecast_demand(history, learning.FORECAST_START_DATE).drop(
        "actual_units"
    )
    assert_same_rows(
        history_only_forecast, forecast.drop(columns="actual_units").to_dict("records")
    )


@pytest.mark.parametrize("job", [learning.product_recommendations])
def test_recommendations_exclude_past_purchases_and_beat_popularity_baseline(
    job, job_rows, exports_dir
):
    train_purchases = defaultdict(set)
    test_purchases = defaultdict(set)
    recommendations = defaultdict(dict)
    purchases_sql = f"""SELECT user_id, product_id, sale_date FROM {sales()}
                    WHERE user_id NOTNULL AND sale_date NOTNULL AND product_id IN (SELECT id FROM {PRODUCTS})"""
    for row in run_sql(purchases_sql, exports_dir):
        (
            train_purchases
            if row["sale_date"] < learning.TRAIN_CUTOFF_DATE
            else test_purchases
        )[row["user_id"]].add(row["product_id"])
    for row in job_rows(job):
        recommendations[row["user_id"]][row["product_id"]] = row["position"]
    buyer_counts = Counter(
        product for purchased in train_purchases.values() for product in purchased
    )
    popular_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    assert recommendations.keys() == train_purchases.keys()
    hits = baseline_hits = 0
    for user, purchased in train_purchases.items():
        baseline = set(
            islice(
                (product for product in popular_products if product not in purchased),
                10,
            )
        )
        assert sorted(recommendations[user].values()) == list(
            range(1, len(baseline) + 1)
        )
        assert all(
            product in buyer_counts and product not in purchased
            for product in recommendations[user]
        )
        hits += len(test_purchases[user] & recommendations[user].keys())
        baseline_hits += len(test_purchases[user] & baseline)
    assert hits >= 1.1 * baseline_hits


@pytest.mark.parametrize("job", [learning.category_imputation])
def test_category_imputation_meets_holdout_accuracy_threshold(job, job_rows):
    products = pd.DataFrame(job_rows(job))
    held_out = products.dropna(subset="known_category")
    assert products.product_id.is_unique and products.predicted_category.notna().all()
    assert 0 < len(held_out) < len(products)
    assert (held_out.known_category == held_out.predicted_category).mean() >= 0.6


@pytest.mark.parametrize("job", [reports.approx_distinct_buyers])
def test_distinct_counts_are_within_five_percent(job, job_rows, exports_dir):
    exact_rows = run_sql(
        """SELECT period, count(*) AS rows, count(DISTINCT order_id) AS orders, count(DISTINCT user_id) AS buyers
           FROM raw_orders, unnest([strftime(order_date, '%Y-%m-%d'), strftime(order_date, '%Y-%m'), 'all']) p(period)
           WHERE order_date IS NOT NULL GROUP BY period ORDER BY period""",
        exports_dir,
    )
    for estimate, expected in zip(
        sorted(job_rows(job), key=lambda row: row["period"]), exact_rows, strict=True
    ):
        assert (estimate["period"], estimate["row_count"]) == (
            expected["period"],
            expected["rows"],
        )
        assert estimate["approx_orders"] == pytest.approx(
            expected["orders"], rel=0.05, abs=2
        )
        assert estimate["approx_buyers"] == pytest.approx(
            expected["buyers"], rel=0.05, abs=2
        )


@pytest.mark.parametrize("job", [reports.approx_order_value_quantiles])
def test_quantile_rank_error_is_within_half_a_percent(job, job_rows, exports_dir):
    exact_rows = run_sql(
        f"""SELECT strftime(order_date, '%Y-%m'), coalesce(currency, 'Unknown'), list(total_amount_usd) AS amounts
            FROM {ORDERS} WHERE order_date NOTNULL AND total_amount_usd NOTNULL GROUP BY 1, 2 ORDER BY 1, 2""",
        exports_dir,
    )
    estimates = sorted(
        job_rows(job), key=lambda row: (row["year_month"], row["currency"])
    )
    for estimate, expected in zip(estimates, exact_rows, strict=True):
        amounts = np.array(expected["amounts"])
        assert estimate["order_count"] == len(amounts)
        for name, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            assert estimate[name] in amounts
            assert (
                (amounts < estimate[name]).mean() - 0.005
                <= quantile
                <= (amounts <= estimate[name]).mean() + 0.005
            )


@pytest.mark.parametrize("job", [reports.approx_top_products])
def test_top_products_include_all_heavy_hitters_and_exclude_rare_products(
    job, job_rows, exports_dir
):
    rows = run_sql(
        "SELECT product_id FROM raw_order_items WHERE product_id IS NOT NULL",
        exports_dir,
    )
    exact_counts = Counter(row["product_id"] for row in rows)
    approx_counts = to_dict_by_key(job_rows(job), "product_id", "approx_lines")
    assert {row["total_lines"] for row in job_rows(job)} == {len(rows)}
    assert {
        product
        for product in exact_counts
        if exact_counts[product] >= 0.005 * len(rows)
    } <= approx_counts.keys()
    for product, estimate in approx_counts.items():
        assert exact_counts[product] >= 0.004 * len(rows)
        assert estimate == pytest.approx(exact_counts[product], abs=0.001 * len(rows))
