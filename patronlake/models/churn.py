"""Predict churn for active customers, defined as no activity in the next 90 days."""

import math
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    count,
    count_if,
    desc,
    exp,
    greatest,
    isnotnull,
    least,
    lit,
    log1p,
    try_divide,
    var_pop,
    when,
)

from patronlake.functions.dates import days_before
from patronlake.models.features import HORIZON_DAYS, ExampleSplit
from patronlake.models.linear import LinearModel
from patronlake.operators.frames import named
from patronlake.operators.ordering import (
    add_row_number,
    preceding_sum,
    add_running_totals,
)
from patronlake.rules import STANDARD_ACTIVITY
from patronlake.session import shuffles_for
from patronlake.sources.scratch import materialize
from patronlake.sources.warehouse import Warehouse

MODEL = "churn_model"
SCORES = "churn_scores"
QUALITY = "churn_quality"

# If either class has fewer training examples than this, the model falls back to the base rate.
MIN_EXAMPLES_PER_CLASS = 30


def backtest(
    warehouse: Warehouse, examples: ExampleSplit, activity_days: DataFrame, cutoff: date
) -> DataFrame:
    """Train on earlier cutoffs, predict as of `cutoff`, and write the model, scores and evaluation metrics."""
    with shuffles_for(
        warehouse.spark, examples.activity_rows
    ), warehouse.change() as txn:
        model = train(examples.training)
        txn.replace(MODEL, model.as_frame(warehouse.spark))
        predictions = compute_churn_labels(activity_days, cutoff).join(
            predict(model, examples.scoring), "customer_id"
        )
        scores = txn.replace(SCORES, predictions)
        txn.replace(QUALITY, quality(scores))
    return scores


def train(training_df: DataFrame) -> LinearModel:
    """Fit a logistic regression on customers who were active at their cutoff."""
    features = _build_features()
    label = (col("next_active_days") == 0).cast("double").alias("label")
    labelled_df = materialize(
        _filter_active(training_df).select(label, *named(features))
    )
    n_churned, n_retained = labelled_df.agg(
        count_if(col("label") == 1), count_if(col("label") == 0)
    ).first()
    if min(n_churned, n_retained) < MIN_EXAMPLES_PER_CLASS:
        return LinearModel(math.log((n_churned + 1) / (n_retained + 1)))
    return LinearModel.fit(
        LogisticRegression(regParam=0.001, tol=1e-5), labelled_df, list(features)
    )


def predict(model: LinearModel, scoring_df: DataFrame) -> DataFrame:
    """Return each customer's churn probability."""
    return scoring_df.select(
        "customer_id", _predict_probability(model).alias("churn_probability")
    )


def rank_retention_priorities(
    model: LinearModel, scoring_df: DataFrame, customers: DataFrame
) -> DataFrame:
    """Rank active customers who spent in the last year by spend at risk.

    Spend at risk is the churn probability times the customer's average 90-day spend over that year.
    """
    avg_horizon_spend = col("spend_365") * HORIZON_DAYS / 365
    candidates = (
        _filter_active(scoring_df)
        .filter(col("spend_365") > 0)
        .join(customers.select("customer_id", "email"), "customer_id")
        .select(
            "customer_id",
            "email",
            "days_since_activity",
            _predict_probability(model).alias("churn_probability"),
            (_predict_probability(model) * avg_horizon_spend).alias("spend_at_risk"),
        )
    )
    return add_row_number(
        candidates, [desc("spend_at_risk"), asc("customer_id")], "priority"
    )


def compute_churn_labels(activity_days: DataFrame, cutoff: date) -> DataFrame:
    """Return the recency and churn label of each customer who was active at the cutoff."""
    age = days_before(cutoff, "day")
    return (
        activity_days.filter(age.between(-HORIZON_DAYS, STANDARD_ACTIVITY.active_days))
        .groupBy("customer_id")
        .agg(
            F.min(when(age >= 0, age)).alias("recency_days"),
            (F.min(age) >= 0).alias("churned"),
        )
        .filter(isnotnull("recency_days"))
    )


def quality(scores: DataFrame) -> DataFrame:
    """Return one row of metrics: Brier score vs. the best constant baseline, and ROC AUC vs. a recency baseline."""
    churned = col("churned").cast("double")
    auc_df = compute_roc_auc(scores, "churned", ["churn_probability", "recency_days"])

    def get_auc(predictor: str) -> Column:
        return auc_df.filter(col("predictor") == predictor).select("area").scalar()

    return scores.agg(
        count("*").alias("customers"),
        count_if("churned").alias("churned"),
        avg((col("churn_probability") - churned) ** 2).alias("squared_error"),
        var_pop(churned).alias("constant_squared_error"),
    ).withColumns(
        {
            "roc_area": get_auc("churn_probability"),
            "recency_roc_area": get_auc("recency_days"),
        }
    )


def compute_roc_auc(
    df: DataFrame, label_col: str, predictor_cols: list[str]
) -> DataFrame:
    """Compute ROC AUC per predictor: the probability that a positive outranks a negative, with ties counting half."""
    positives = col("true_rows").cast("double")
    negatives = col("false_rows").cast("double")
    class_counts = (
        df.unpivot(label_col, predictor_cols, "predictor", "level")
        .groupBy("predictor", "level")
        .agg(
            count_if(label_col).alias("true_rows"),
            count_if(~col(label_col)).alias("false_rows"),
        )
    )
    ranked = add_running_totals(
        class_counts,
        ["predictor"],
        [asc("level")],
        false_below=preceding_sum(negatives),
    )
    u_statistic = F.sum(positives * (col("false_below") + negatives / 2))
    return ranked.groupBy("predictor").agg(
        try_divide(u_statistic, F.sum(positives) * F.sum(negatives)).alias("area")
    )


def _filter_active(df: DataFrame) -> DataFrame:
    return df.filter(col("days_since_activity") <= STANDARD_ACTIVITY.active_days)


def _predict_probability(model: LinearModel) -> Column:
    return 1 / (1 + exp(-model.score(_build_features())))


def _build_features() -> dict[str, Column]:
    count_cols = (
        "active_days_14",
        "active_days_30",
        "active_days_90",
        "active_days_365",
        "orders_90",
        "ticket_days_90",
    )
    recency = col("days_since_activity")
    observed_days = least("days_since_first_activity", lit(365)) - recency
    # Expected number of active days since the last activity, at the customer's historical activity rate.
    missed_days = (
        recency * col("active_days_365") / (greatest(observed_days, lit(0)) + 30)
    )
    features = {"days_since_activity": recency, "missed_days": missed_days} | {
        name: col(name) for name in count_cols
    }
    return {f"log_{name}": log1p(value) for name, value in features.items()}
