"""Forecast each buyer's spend over the next 90 days."""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    least,
    lit,
    when,
)

from patronlake.functions import money
from patronlake.functions.dates import days_before
from patronlake.models.features import HORIZON_DAYS, ExampleSplit
from patronlake.models.linear import LinearModel
from patronlake.operators.frames import named
from patronlake.session import shuffles_for
from patronlake.sources.scratch import materialize
from patronlake.sources.warehouse import Warehouse

MODEL = "spend_model"
FORECASTS = "spend_forecasts"
QUALITY = "spend_quality"

# Fall back to predicting the mean if fewer training examples than this have positive spend.
MIN_SPENDERS = 30

# Days of inactivity after which a customer's features decay to half their value.
HALF_LIFE_DAYS = 60


def backtest(
    warehouse: Warehouse,
    examples: ExampleSplit,
    customers: DataFrame,
    active_orders: DataFrame,
    cutoff: date,
) -> DataFrame:
    """Train on earlier cutoffs, forecast from `cutoff`, and write the model, forecasts and error metrics."""
    with shuffles_for(
        warehouse.spark, examples.activity_rows
    ), warehouse.change() as transaction:
        model = train(examples.training)
        transaction.replace(MODEL, model.as_frame(warehouse.spark))
        actuals = compute_spend_labels(customers, active_orders, cutoff)
        forecasts = transaction.replace(
            FORECASTS, actuals.join(predict(model, examples.scoring), "customer_id")
        )
        transaction.replace(QUALITY, quality(forecasts))
    return forecasts


def train(training_df: DataFrame) -> LinearModel:
    """Fit a weighted linear regression on customers who had ordered by their cutoff.

    The variance of spend grows with the number of orders. Inverse-variance weighting keeps a shared
    account with a huge history from dominating the fit, while a linear model still extrapolates to it.
    """
    features = _build_features()
    weight = (1 / (1 + col("orders_365"))).alias("weight")
    buyers = training_df.filter(isnotnull("days_since_order"))
    features_df = materialize(
        buyers.select(col("next_spend").alias("label"), weight, *named(features))
    )
    num_spenders, mean_spend = features_df.agg(
        count_if(col("label") > 0), avg("label")
    ).first()
    if num_spenders < MIN_SPENDERS:
        return LinearModel(mean_spend or 0.0)
    estimator = LinearRegression(
        weightCol="weight",
        regParam=0.001 * mean_spend,
        fitIntercept=False,
        solver="normal",
    )
    return LinearModel.fit(estimator, features_df, list(features))


def predict(model: LinearModel, scoring_df: DataFrame) -> DataFrame:
    """Predict each customer's spend, clipping negative predictions to zero."""
    return scoring_df.select(
        "customer_id",
        greatest(model.score(_build_features()), lit(0.0)).alias("predicted_spend"),
    )


def compute_spend_labels(
    customers: DataFrame, active_orders: DataFrame, cutoff: date
) -> DataFrame:
    """Compute spend in the 90 days up to and the 90 days after `cutoff` for customers who had ordered by then."""
    age_days = days_before(cutoff, "order_date")

    def sum_spend(min_age: int, max_age: int) -> Column:
        return money.total(
            when(age_days.between(min_age, max_age), col("order_amount"))
        )

    return (
        active_orders.groupBy("customer_id")
        .agg(
            sum_spend(0, HORIZON_DAYS - 1).alias("previous_spend"),
            sum_spend(-HORIZON_DAYS, -1).alias("actual_spend"),
            (F.max(age_days) >= 0).alias("had_ordered"),
        )
        .filter("had_ordered")
        .drop("had_ordered")
        .join(customers, "customer_id", "left_semi")
    )


def quality(forecasts: DataFrame) -> DataFrame:
    """Return one row with the model's MAE, a previous-quarter baseline MAE, and predicted and actual totals."""
    actual = col("actual_spend")
    return forecasts.agg(
        count("*").alias("customers"),
        avg(F.abs(col("predicted_spend") - actual)).alias("absolute_error"),
        avg(F.abs(col("previous_spend") - actual)).alias("baseline_absolute_error"),
        F.sum("predicted_spend").alias("predicted_total"),
        F.sum(actual).alias("actual_total"),
    )


def _build_features() -> dict[str, Column]:
    recency_decay = F.pow(0.5, col("days_since_activity") / HALF_LIFE_DAYS)
    tenure_quarters = (least("days_since_first_activity", lit(365)) + 30) / HORIZON_DAYS
    rates = {
        "spend_pace": col("spend_365") / tenure_quarters,
        "order_pace": col("orders_365") / tenure_quarters,
        "orders_90": col("orders_90"),
        "active_days_30": col("active_days_30"),
        "active_days_90": col("active_days_90"),
    }
    return {"presence": recency_decay} | {
        f"present_{name}": recency_decay * rate for name, rate in rates.items()
    }
