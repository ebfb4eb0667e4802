"""Check that the ML models beat simple baselines on held-out orders without data leakage."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from martflow.operators import learning
from martflow.plans import learning as jobs
from martflow.plans import shop, shop_sql
from tests.helpers import assert_rows, run_sql, write_tables


def _query_shop_tables(folder: str, query: str) -> list:
    return run_sql(folder, f"WITH {shop_sql.SHOP_CTES} {query}")[1]


def _compute_rmse(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


def test_segments_are_compact_and_ordered_by_value(spark, sample_dir):
    customers = jobs.customer_segments(spark, sample_dir).toPandas()
    features = np.log1p(
        customers[["recency_days", "order_rows", "order_value"]].clip(lower=0)
    )
    features = ((features - features.mean()) / features.std(ddof=0)).to_numpy()
    centroids = np.array(
        [features[customers.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = np.square(features[:, None] - centroids).sum(axis=2)
    assert (
        squared_distances[customers.index, customers.segment].sum()
        <= 0.4 * np.square(features).sum()
    )
    assert np.mean(squared_distances.argmin(axis=1) == customers.segment) >= 0.95
    assert list(centroids[:, 2]) == sorted(centroids[:, 2])


def test_return_model_meets_min_auc_and_beats_base_rate_log_loss(spark, sample_dir):
    predictions = jobs.order_return_model(spark, sample_dir).toPandas()
    returned = predictions.returned
    probability = predictions.return_probability
    auc = (probability.rank()[returned].mean() - (returned.sum() + 1) / 2) / (
        ~returned
    ).sum()
    assert auc >= 0.63
    [(base_rate,)] = _query_shop_tables(
        sample_dir,
        """SELECT avg((status = 'returned')::INT) FROM sale
           WHERE status IN ('completed', 'returned') AND order_date < '2025-07-01'""",
    )
    log_loss, baseline_log_loss = (
        -np.log(np.where(returned, p, 1 - p)).mean() for p in (probability, base_rate)
    )
    assert log_loss < baseline_log_loss


def test_customer_value_forecast_beats_constant_baseline(spark, sample_dir):
    predictions = jobs.customer_value_forecast(spark, sample_dir).toPandas()
    log_actual = np.log1p(predictions.actual_value.clip(lower=0))
    assert _compute_rmse(
        np.log1p(predictions.predicted_value) - log_actual
    ) <= 0.9 * _compute_rmse(log_actual - log_actual.mean())


def test_revenue_forecast_beats_trailing_mean_baseline(spark, sample_dir):
    predictions = jobs.daily_revenue_forecast(spark, sample_dir).toPandas()
    revenue_by_date = {
        row[0]: row[3] for row in run_sql(sample_dir, shop_sql.DAILY_REVENUE)[1]
    }
    trailing_revenue = [
        revenue_by_date.get(min(predictions.order_date) - timedelta(n), 0)
        for n in range(1, 29)
    ]
    mae, baseline_mae = (
        np.abs(predictions.actual_revenue - predicted).mean()
        for predicted in (predictions.predicted_revenue, np.mean(trailing_revenue))
    )
    assert mae <= 0.8 * baseline_mae


# Per job: reference SQL for all columns except the last (the prediction), and a validator for it.
JOB_EXPECTATIONS = {
    jobs.customer_segments: (
        """SELECT user_id, max(max(order_date)) OVER () - max(order_date), count(*),
                  sum(cents) / 100
           FROM sale WHERE user_id IS NOT NULL AND order_date IS NOT NULL GROUP BY user_id""",
        lambda segment: segment in range(5),
    ),
    jobs.order_return_model: (
        """SELECT id, user_id, order_date, status = 'returned' FROM sale
           WHERE status IN ('completed', 'returned') AND order_date >= '2025-07-01'""",
        lambda probability: 0 < probability < 1,
    ),
    jobs.customer_value_forecast: (
        """SELECT user_id, sum(cents) FILTER (order_date < '2025-10-01') / 100 AS past,
                  sum(if(order_date BETWEEN '2025-10-01' AND '2025-12-31', cents, 0)) / 100
           FROM sale WHERE user_id IS NOT NULL GROUP BY user_id HAVING past IS NOT NULL""",
        lambda value: 0 <= value < np.inf,
    ),
    jobs.daily_revenue_forecast: (
        """SELECT order_date, coalesce(sum(cents), 0) / 100
           FROM (SELECT max(order_date) - unnest(range(28))::INT AS order_date FROM sale)
           LEFT JOIN sale USING (order_date) WHERE order_date IS NOT NULL GROUP BY order_date""",
        np.isfinite,
    ),
}


def _assert_job_expectations(spark, folder: str, job) -> None:
    query, is_valid = JOB_EXPECTATIONS[job]
    rows = job(spark, folder).collect()
    assert_rows([row[:-1] for row in rows], _query_shop_tables(folder, query))
    assert all(is_valid(row[-1]) for row in rows)


@pytest.mark.parametrize("job", JOB_EXPECTATIONS)
def test_job_matches_reference_sql_and_predictions_are_valid(spark, data_dir, job):
    _assert_job_expectations(spark, data_dir, job)


@pytest.mark.parametrize("job", JOB_EXPECTATIONS)
def test_returns_predictions_with_insufficient_training_data(spark, tmp_path, job):
    dates = [date(2025, 6, 1), date(2025, 6, 1), date(2025, 8, 1)]
    orders = [(n, n % 2, order_date, "completed") for n, order_date in enumerate(dates)]
    payments = [(1, 2, "cash", "success", 500, dates[2])]
    _assert_job_expectations(
        spark, write_tables(tmp_path, raw_orders=orders, raw_payments=payments), job
    )


@pytest.mark.parametrize(
    ("forecast", "cutoff", "column", "altered"),
    [
        (
            learning.return_probabilities,
            jobs.RETURNS_CUTOFF,
            "status",
            "IF(status = 'completed', 'returned', status)",
        ),
        (learning.forecast_customer_value, jobs.VALUE_CUTOFF, "amount", "amount + 50"),
        (
            lambda orders_df, _: learning.forecast_daily_revenue(orders_df),
            None,
            "amount",
            "amount + 50",
        ),
    ],
    ids=["returns", "customer value", "daily revenue"],
)
def test_held_out_orders_do_not_influence_predictions(
    spark, sample_dir, forecast, cutoff, column, altered
):
    orders_df = shop.paid_orders(spark, sample_dir)
    cutoff = cutoff or orders_df.agg(F.max("order_date")).first()[0] - timedelta(27)
    perturbed_col = F.when(F.col("order_date") >= cutoff, F.expr(altered)).otherwise(
        F.col(column)
    )
    before, after = (
        sorted(row[-1] for row in forecast(df, cutoff).collect())
        for df in (orders_df, orders_df.withColumn(column, perturbed_col))
    )
    assert len(set(before)) > 1 and after == pytest.approx(before, rel=1e-6)
