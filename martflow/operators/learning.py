"""Customer segmentation and forecasting on the order mart with Spark ML.

Features are aggregates built with the same skew handling as the marts. Forecasts are trained only
on orders before their cutoff to avoid data leakage.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PolynomialExpansion, StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martflow.functions.money import coalesce_zero, total
from martflow.operators.joins import join_totals
from martflow.session import checkpoint

# Weight, in orders, of the global return rate when smoothing a customer's return rate.
_PRIOR_ORDERS = 5
# Margin used to clip probabilities away from 0 and 1.
_EPSILON = 1e-6
# Exponential decay time constants, in days, for the customer activity features.
_DECAY_DAYS = (30, 90, 365)


def _clipped_log1p(value: Column | str) -> Column:
    """Return ``ln(1 + value)``, clipping negative inputs to zero."""
    return F.log1p(F.greatest(value, F.lit(0)))


def _assemble_vector(*features: Column) -> Column:
    return array_to_vector(F.array(*(feature.cast("double") for feature in features)))


def _clamp(value: Column, low: float, high: float) -> Column:
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def _filter_valid_orders(orders: DataFrame) -> DataFrame:
    return orders.filter("customer_id IS NOT NULL AND order_date IS NOT NULL")


def segment_customers(
    orders: DataFrame, num_segments: int = 5, seed: int = 7
) -> DataFrame:
    """Cluster customers by recency, frequency and monetary value; segment 0 is the lowest-value."""
    rfm = checkpoint(
        _filter_valid_orders(orders)
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_order"),
            F.count("*").alias("order_rows"),
            F.sum("amount").alias("order_value"),
        )
    )
    max_order_date = rfm.agg(F.max("last_order")).first()[0]
    recency = F.datediff(F.lit(max_order_date), "last_order").alias("recency_days")
    rfm = rfm.select("customer_id", recency, "order_rows", "order_value")
    features_df = rfm.withColumn(
        "point", _assemble_vector(*map(_clipped_log1p, rfm.columns[1:]))
    )
    num_segments = features_df.select("point").distinct().limit(num_segments).count()
    if num_segments < 2:
        return rfm.withColumn("segment", F.lit(0))
    scaler = StandardScaler(inputCol="point", outputCol="features", withMean=True)
    kmeans = KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.01)
    model = Pipeline(stages=[scaler, kmeans]).fit(features_df)
    centroid_values = [centroid[-1] for centroid in model.stages[-1].clusterCenters()]
    clusters_by_value = sorted(
        range(len(centroid_values)), key=centroid_values.__getitem__
    )
    segment = F.array_position(F.lit(clusters_by_value), F.col("prediction")) - 1
    return model.transform(features_df).select(
        *rfm.columns, segment.cast("int").alias("segment")
    )


def return_probabilities(orders: DataFrame, cutoff: date) -> DataFrame:
    """Predict the return probability of completed and returned orders on or after ``cutoff``.

    Uses logistic regression on the order amount and the customer's return history before the
    cutoff. Training rows use leave-one-out encoding of that history to avoid target leakage.
    """
    labeled_orders = checkpoint(
        orders.filter(
            "order_date IS NOT NULL AND status IN ('completed', 'returned')"
        ).select(
            "order_id",
            "customer_id",
            "order_date",
            (F.col("status") == "returned").alias("returned"),
            (F.col("order_date") < cutoff).alias("learning"),
            _clipped_log1p("amount").alias("size"),
        )
    )
    count_exprs = F.expr("count_if(returned) AS returns"), F.expr(
        "count_if(NOT returned) AS keeps"
    )
    num_returned, num_completed = (
        labeled_orders.filter("learning").agg(*count_exprs).first()
    )
    prior = (num_returned + 1) / (num_returned + num_completed + 2)
    history = labeled_orders.filter("learning").groupBy("customer_id").agg(*count_exprs)
    loo_returned = coalesce_zero(F.expr("returns - int(learning AND returned)"))
    loo_completed = coalesce_zero(F.expr("keeps - int(learning AND NOT returned)"))
    odds = (loo_returned + _PRIOR_ORDERS * prior) / (
        loo_completed + _PRIOR_ORDERS * (1 - prior)
    )
    features = _assemble_vector(F.ln(odds), F.col("size"), F.col("size") == 0).alias(
        "features"
    )
    features_df = checkpoint(
        join_totals(labeled_orders, history, "customer_id").select(
            *labeled_orders.columns, features
        )
    )
    scoring_df = features_df.filter("NOT learning")
    probability = F.lit(prior)
    if num_returned and num_completed:
        train_df = features_df.filter("learning").selectExpr(
            "features", "double(returned) AS label"
        )
        scoring_df = (
            LogisticRegression(regParam=1e-4, tol=1e-4)
            .fit(train_df)
            .transform(scoring_df)
        )
        probability = _clamp(vector_to_array("probability")[1], _EPSILON, 1 - _EPSILON)
    return scoring_df.select(
        *labeled_orders.columns[:4], probability.alias("return_probability")
    )


def _build_activity_snapshots(
    orders: DataFrame, as_of_dates: Column, months: int
) -> DataFrame:
    """Compute prior ``activity`` features and subsequent spend per customer and as-of date."""
    age_days = F.datediff("as_of", "order_date")
    amount = F.col("amount")
    is_past = age_days > 0
    in_target_period = ~is_past & (F.col("order_date") < F.add_months("as_of", months))
    past_value = total(F.when(is_past, amount))
    activity_features = [
        past_value,
        F.count_if(is_past),
        F.min(F.when(is_past, age_days)),
        F.max(age_days),
        *(
            F.sum(F.when(is_past, F.exp(-age_days / decay_days)))
            for decay_days in _DECAY_DAYS
        ),
    ]
    return (
        _filter_valid_orders(orders)
        .withColumn("as_of", F.explode(as_of_dates))
        .groupBy("customer_id", "as_of")
        .agg(
            F.bool_or(is_past).alias("is_buyer"),
            past_value.alias("past_value"),
            total(F.when(in_target_period, amount)).alias("actual_value"),
            _assemble_vector(*map(_clipped_log1p, activity_features)).alias("activity"),
        )
        .filter("is_buyer")
    )


def forecast_customer_value(
    orders: DataFrame, cutoff: date, months: int = 3
) -> DataFrame:
    """Predict spend in the ``months`` from ``cutoff`` for each customer who ordered before it.

    Fits a quadratic regression on a log scale, with activity as of one period earlier as features
    and spend from then until the cutoff as the label, then scores activity as of the cutoff.
    """
    as_of_dates = F.array(F.add_months(F.lit(cutoff), -months), F.lit(cutoff))
    snapshots = checkpoint(_build_activity_snapshots(orders, as_of_dates, months))
    poly_expansion = PolynomialExpansion(
        degree=2, inputCol="activity", outputCol="features"
    )
    df = poly_expansion.transform(snapshots).withColumn(
        "label", _clipped_log1p("actual_value")
    )
    train_df = df.filter(F.col("as_of") < cutoff)
    scoring_df = df.filter(F.col("as_of") == cutoff)
    min_label, max_label = train_df.agg(
        coalesce_zero(F.min("label")), coalesce_zero(F.max("label"))
    ).first()
    prediction = F.lit(max_label)
    if min_label < max_label:
        scoring_df = (
            LinearRegression(regParam=1e-3, solver="normal")
            .fit(train_df)
            .transform(scoring_df)
        )
        prediction = _clamp(F.col("prediction"), 0.0, max_label)
    return scoring_df.select(
        "customer_id",
        "past_value",
        "actual_value",
        F.expm1(prediction).alias("predicted_value"),
    )


def forecast_daily_revenue(
    orders: DataFrame, horizon: int = 28, level_days: int = 28
) -> DataFrame:
    """Backtest a forecast on the last ``horizon`` days, returning actual and predicted revenue.

    The forecast is a day-of-week seasonal index times the baseline level of the last
    ``level_days`` training days. Both are medians over days with positive revenue, which makes
    them robust to closures and outliers.
    """
    daily_revenue = checkpoint(
        orders.filter("order_date IS NOT NULL")
        .groupBy("order_date")
        .agg(F.sum("amount").cast("double").alias("revenue"))
    )
    max_order_date = F.lit(daily_revenue.agg(F.max("order_date")).first()[0]).cast(
        "date"
    )
    weekday = F.dayofweek("order_date").alias("weekday")
    history = daily_revenue.select(
        "revenue",
        weekday,
        (F.datediff(max_order_date, "order_date") - horizon).alias("age"),
    ).filter("age >= 0 AND revenue > 0")
    weekly_median = F.median("revenue").over(Window.partitionBy(F.expr("age DIV 7")))
    seasonal_indices = (
        history.withColumn("share", F.col("revenue") / weekly_median)
        .groupBy("weekday")
        .agg(F.median("share").alias("share"))
    )
    recent_history = (
        history.orderBy("age").limit(level_days).join(seasonal_indices, "weekday")
    )
    level = recent_history.agg(F.expr("median(revenue / share)")).scalar()
    prediction = F.coalesce("share", F.lit(1.0)) * level
    date_spine = orders.sparkSession.range(horizon, numPartitions=1).select(
        F.date_sub(max_order_date, F.col("id").cast("int")).alias("order_date")
    )
    return (
        date_spine.dropna()
        .select("order_date", weekday)
        .join(daily_revenue, "order_date", "left")
        .join(seasonal_indices, "weekday", "left")
        .select(
            "order_date",
            coalesce_zero("revenue").alias("actual_revenue"),
            coalesce_zero(prediction).alias("predicted_revenue"),
        )
    )
