"""Tests that validate models against holdout outcomes, baselines and brute-force results."""

import numpy as np
import pandas as pd
import pytest

from patronlake.feeds import CUSTOMERS
from patronlake.models import churn, groups, queries, spend
from patronlake.models.features import build_examples, get_training_cutoffs
from patronlake.models.linear import LinearModel
from patronlake.sources.archive import Archive
from patronlake.sql_text import render_statement
from tests.archives import (
    days_ago,
    customer,
    make_event,
    make_order,
    make_ticket,
    write_archive,
)
from tests.compare import assert_matches_sql, assert_same_rows, run_sql

CUTOFF = queries.LATEST_CUTOFF


def roc_area(labels: pd.Series, scores: pd.Series) -> float:
    pairwise_diffs = scores[labels].to_numpy()[:, None] - scores[~labels].to_numpy()
    return (pairwise_diffs > 0).mean() + (pairwise_diffs == 0).mean() / 2


def test_churn_model_beats_both_baselines_on_holdout_quarter(
    spark, warehouse, medium_dir
):
    result_df = queries.churn_model(spark, medium_dir, warehouse_dir=warehouse.root)
    assert_matches_sql(
        result_df.drop("churn_probability"),
        medium_dir,
        render_statement("churn_outcomes"),
    )
    pdf = result_df.toArrow().to_pandas()
    metrics = warehouse.read(churn.QUALITY).first()
    assert pdf.churn_probability.between(0, 1).all()
    assert metrics.squared_error == pytest.approx(
        ((pdf.churn_probability - pdf.churned) ** 2).mean()
    )
    assert metrics.roc_area == pytest.approx(
        roc_area(pdf.churned, pdf.churn_probability)
    )
    assert metrics.recency_roc_area == pytest.approx(
        roc_area(pdf.churned, pdf.recency_days)
    )
    assert (
        metrics.squared_error
        < metrics.constant_squared_error
        == pytest.approx(pdf.churned.var(ddof=0))
    )
    assert metrics.roc_area > metrics.recency_roc_area
    assert LinearModel.from_frame(warehouse.read(churn.MODEL)).weights


def test_spend_forecast_beats_previous_quarter_baseline(spark, warehouse, medium_dir):
    result_df = queries.spend_forecast(spark, medium_dir, warehouse_dir=warehouse.root)
    assert_matches_sql(
        result_df.drop("predicted_spend"),
        medium_dir,
        render_statement("spend_outcomes"),
    )
    pdf = result_df.toArrow().to_pandas()
    metrics = warehouse.read(spend.QUALITY).first()
    assert np.isfinite(pdf.predicted_spend).all() and (pdf.predicted_spend >= 0).all()
    assert metrics.absolute_error == pytest.approx(
        (pdf.predicted_spend - pdf.actual_spend).abs().mean()
    )
    assert metrics.absolute_error < metrics.baseline_absolute_error
    assert pdf.predicted_spend.sum() == pytest.approx(pdf.actual_spend.sum(), rel=0.3)

    loaded_model = LinearModel.from_frame(warehouse.read(spend.MODEL))
    rescored_df = spend.predict(
        loaded_model, build_examples(Archive(spark, medium_dir), CUTOFF).scoring
    )
    assert_same_rows(
        rescored_df.join(result_df, "customer_id", "left_semi"),
        result_df["customer_id", "predicted_spend"],
    )


def test_edge_case_rows_all_get_valid_predictions(spark, odd_dir):
    scores_df = queries.churn_model(spark, odd_dir)
    forecasts_df = queries.spend_forecast(spark, odd_dir)
    valid_scores_df = scores_df.where("churn_probability BETWEEN 0 AND 1").drop(
        "churn_probability"
    )
    valid_forecasts_df = forecasts_df.where("predicted_spend BETWEEN 0 AND 1e9").drop(
        "predicted_spend"
    )
    assert_matches_sql(valid_scores_df, odd_dir, render_statement("churn_outcomes"))
    assert_matches_sql(valid_forecasts_df, odd_dir, render_statement("spend_outcomes"))


def test_examples_ignore_post_cutoff_rows_duplicates_and_account_status(
    spark, tmp_path
):
    past_tables = {
        "customers": [customer()],
        "orders": [
            make_order(order_date=days_ago(200)),
            make_order("O2", order_date=days_ago(100)),
        ],
        "web_events": [make_event(event_date=CUTOFF, event_type="CART")],
    }
    tables_with_future_rows = {
        "customers": [customer(customer_status="INACTIVE")],
        "orders": [
            *past_tables["orders"],
            make_order("O2", order_date=days_ago(89), order_status="CANCELLED"),
            make_order("O3"),
        ],
        "tickets": [make_ticket()],
        "web_events": [*past_tables["web_events"] * 2, make_event("E2")],
    }
    baseline, noisy = (
        build_examples(Archive(spark, write_archive(tmp_path / name, **tables)), CUTOFF)
        for name, tables in (("past", past_tables), ("future", tables_with_future_rows))
    )
    assert_same_rows(
        baseline.training["cutoff", "next_spend"], [(days_ago(180), 100.0)]
    )
    assert_same_rows(noisy.training, baseline.training)
    assert_same_rows(noisy.scoring, baseline.scoring)
    assert not churn.train(baseline.training).weights and spend.train(
        baseline.training
    ) == LinearModel(100.0)


def test_training_cutoffs_cover_full_history_and_ignore_outlier_dates(spark, tmp_path):
    tickets = [make_ticket(ticket_date=days_ago(days)) for days in range(90, 631, 90)]
    archive = Archive(
        spark,
        write_archive(
            tmp_path, orders=[make_order(order_date=days_ago(9000))], tickets=tickets
        ),
    )
    assert get_training_cutoffs(archive, days_ago(90)) == [
        days_ago(days) for days in (180, 270, 360, 450, 540, 630)
    ]
    assert get_training_cutoffs(archive, days_ago(541)) == []


def test_retention_priorities_rank_buyers_in_sample_feeds(spark, small_dir):
    rows = sorted(
        queries.retention_priorities(spark, small_dir).collect(),
        key=lambda row: row.priority,
    )
    assert [row.priority for row in rows] == list(
        range(1, len({row.customer_id for row in rows}) + 1)
    )
    assert [row.spend_at_risk for row in rows] == sorted(
        (row.spend_at_risk for row in rows), reverse=True
    )
    assert len(rows) > 50 and all(
        0 < row.churn_probability < 1 and row.days_since_activity <= 90 for row in rows
    )


def test_clustering_initialized_from_segment_means_yields_five_clusters_or_raises(
    spark, warehouse, odd_dir, monkeypatch
):
    monkeypatch.setattr(groups, "RANDOM_STARTS", 0)
    assert (
        queries.behaviour_clusters(spark, odd_dir)
        .select("cluster_no")
        .distinct()
        .count()
        == 5
    )
    monkeypatch.setattr(groups, "_MOST_STEPS", 1)
    with pytest.raises(groups.ClusteringConvergenceError):
        queries.behaviour_clusters(spark, odd_dir, warehouse.root)
    assert not warehouse.snapshot().tables


def test_retention_priorities_weight_churn_probability_by_spend(spark, tmp_path):
    last_orders = {
        "quiet": (3, "365"),
        "big": (0, "730"),
        "small": (0, "365"),
        "gone": (91, "999"),
        "free": (0, "0"),
    }
    orders = [
        make_order(key, amount, customer_id=key, order_date=days_ago(days))
        for key, (days, amount) in last_orders.items()
    ]
    archive = Archive(
        spark,
        write_archive(
            tmp_path, customers=list(map(customer, last_orders)), orders=orders
        ),
    )
    model = LinearModel(0.0, {"log_days_since_activity": 1.0})
    ranked_df = churn.rank_retention_priorities(
        model, build_examples(archive, days_ago(0)).scoring, archive.rows(CUSTOMERS)
    )
    assert_same_rows(
        ranked_df.drop("email"),
        [
            ("big", 0, 0.5, 90.0, 1),
            ("quiet", 3, 0.8, 72.0, 2),
            ("small", 0, 0.5, 45.0, 3),
        ],
    )


@pytest.mark.parametrize("archive", ["medium_dir", "odd_dir"])
def test_behaviour_clusters_converge_with_lower_inertia_than_segments(
    request, spark, warehouse, archive
):
    data_dir = request.getfixturevalue(archive)
    result_df = queries.behaviour_clusters(spark, data_dir, warehouse.root)
    _, expected = run_sql(data_dir, render_statement("behaviour_measures"))
    assert_same_rows(
        result_df.drop("cluster_no", "distance"), [row[:5] for row in expected]
    )

    pdf = result_df.toArrow().to_pandas()
    log_features = np.log1p(pdf[list(groups.MEASURES)])
    points = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = points.groupby(pdf.cluster_no).mean()
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert np.allclose(pdf.distance, distances[pdf.index, pdf.cluster_no - 1])
    assert (pdf.distance <= distances.min(axis=1) + 1e-9).mean() >= 0.99
    segments = pdf.customer_id.map({row[0]: row[5] for row in expected})
    assert (pdf.distance**2).sum() < (
        (points - points.groupby(segments).transform("mean")) ** 2
    ).sum().sum()
    assert np.allclose(
        [row.mean for row in sorted(warehouse.read(groups.MEANS).collect())], centroids
    )
    assert dict(
        warehouse.read(groups.SCALING).drop("log_deviation").collect()
    ) == pytest.approx(dict(log_features.mean()))


@pytest.mark.parametrize("different, clusters", [(1, 1), (5, 5), (6, 5)])
def test_cluster_count_is_min_of_k_and_distinct_points(
    spark, warehouse, different, clusters
):
    count_columns = (
        "total_orders",
        "web_events",
        "open_tickets_count",
        "resolved_tickets_count",
        "closed_tickets_count",
    )
    profile_df = spark.range(3000).selectExpr(
        "string(id) AS customer_id",
        f"double(least(id, {different - 1})) AS total_spend",
        "'OCCASIONAL' AS customer_segment",
        *(f"3L AS {name}" for name in count_columns),
    )
    assignments = (
        groups.behaviour_clusters(warehouse, profile_df)["total_spend", "cluster_no"]
        .distinct()
        .collect()
    )
    assert len(assignments) == different and {
        row.cluster_no for row in assignments
    } == set(range(1, clusters + 1))


@pytest.mark.parametrize("archive", ["medium_dir", "odd_dir"])
def test_lookalikes_are_exact_nearest_neighbours(request, spark, archive):
    data_dir = request.getfixturevalue(archive)
    _, rows = run_sql(data_dir, render_statement("engagement_points"))
    vips, prospects = (
        {key: np.array(point) for key, is_vip, point in rows if is_vip == flag}
        for flag in (True, False)
    )
    prospect_matrix = np.array(list(prospects.values()))
    sorted_distances = {
        key: np.sort(np.linalg.norm(prospect_matrix - point, axis=1))
        for key, point in vips.items()
    }
    lookalikes = queries.vip_lookalikes(spark, data_dir).collect()
    assert (
        len(lookalikes)
        == len({(row.vip_id, row.prospect_id) for row in lookalikes})
        == 5 * len(vips)
        > 0
    )
    for vip_id, rank, prospect_id, distance in lookalikes:
        assert distance == pytest.approx(
            np.linalg.norm(vips[vip_id] - prospects[prospect_id]), abs=1e-9
        )
        assert distance == pytest.approx(sorted_distances[vip_id][rank - 1], abs=1e-9)
