"""Tests for ML model quality on held-out data and for data leakage."""

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from cardloom.plans.clients.segments import (
    FEATURES,
    assign_segments,
    client_segments,
    fit_segments,
)
from cardloom.plans.clients.sql import CLIENT_FEATURES_SQL
from cardloom.plans.scoring.anomalies import transaction_anomaly_scores
from cardloom.plans.scoring.model import (
    DEFAULT_CUTOFF,
    MODEL_QUALITY,
    SCORES,
    fraud_score_model,
    train_and_score,
)
from cardloom.plans.scoring.sql import SCORED_TRANSACTIONS_SQL
from cardloom.sources.warehouse import open_tables
from tests.support import (
    INPUT_TABLES,
    assert_same_rows,
    at,
    make_fact,
    make_dataframe,
    run_sql,
    make_star_tables,
    values,
    write_tables,
)


def area_under_roc(scored):
    is_fraud = scored["is_fraud"].to_numpy()
    ranks = pd.Series(scored["score"].to_numpy()).rank().to_numpy()
    n_fraud = is_fraud.sum()
    return (ranks[is_fraud].sum() - n_fraud * (n_fraud + 1) / 2) / (
        n_fraud * (len(ranks) - n_fraud)
    )


def copy_filtered_tables(source_dir, target_dir, **predicates):
    rows = {
        table.name: pq.read_table(f"{source_dir}/{table.name}.parquet").to_pylist()
        for table in INPUT_TABLES
    }
    return write_tables(
        target_dir,
        **{name: [*filter(predicates.get(name), rows[name])] for name in rows},
    )


def test_model_detects_holdout_fraud_and_records_auc(
    spark, warehouse, large_sample, tmp_path
):
    train_and_score(
        open_tables(spark, large_sample), warehouse, str(tmp_path / "model")
    )
    auc = area_under_roc(warehouse.read(SCORES).toArrow())
    assert auc >= 0.93
    (recorded_auc,) = values(warehouse.read(MODEL_QUALITY), "area_under_roc")
    assert recorded_auc == pytest.approx(auc, abs=0.002)


def test_model_scores_all_holdout_rows_without_temporal_leakage(spark, odd, tmp_path):
    scored = fraud_score_model(spark, odd).toArrow()
    holdout_sql = f"select * exclude (card_num) from ({SCORED_TRANSACTIONS_SQL}) where trans_date >= "
    assert_same_rows(
        scored.drop_columns("score"), run_sql(odd, f"{holdout_sql}'{DEFAULT_CUTOFF}'")
    )
    scores = dict(values(scored, "trans_id", "score"))
    assert all(0 <= score <= 1 for score in scores.values())

    truncated_dir = copy_filtered_tables(
        odd,
        tmp_path,
        chargebacks=lambda row: row["filed_at"] < DEFAULT_CUTOFF,
        fact_transactions=lambda row: row["trans_date"]
        and row["trans_date"] < at("02-23"),
    )
    early_scores = dict(
        values(fraud_score_model(spark, truncated_dir), "trans_id", "score")
    )
    assert 0 < len(early_scores) < len(scores)
    assert early_scores == pytest.approx(
        {trans_id: scores[trans_id] for trans_id in early_scores}, abs=1e-6
    )


def test_anomaly_scores_meet_auc_threshold(spark, sample):
    assert area_under_roc(transaction_anomaly_scores(spark, sample).toArrow()) >= 0.8


def test_anomaly_scores_cover_every_row_and_ignore_chargebacks(spark, odd, tmp_path):
    scored = transaction_anomaly_scores(spark, odd).toArrow()
    expected = run_sql(odd, SCORED_TRANSACTIONS_SQL).drop_columns("trans_date")
    assert_same_rows(scored.drop_columns("score"), expected)
    scores = dict(values(scored, "trans_id", "score"))
    assert all(0 <= score < float("inf") for score in scores.values())
    unlabelled_dir = copy_filtered_tables(odd, tmp_path, chargebacks=lambda row: False)
    rescored_df = transaction_anomaly_scores(spark, unlabelled_dir)
    assert dict(values(rescored_df, "trans_id", "score")) == pytest.approx(scores)


def test_anomaly_scores_use_per_card_baseline(spark, tmp_path):
    day_fields = {"time": "02-01 14:00", "amt": "100", "terminal": "T1"}
    night_fields = {"time": "02-01 03:00", "amt": "9000", "terminal": "T2"}
    facts = [make_fact(f"a{n}", **day_fields) for n in range(20)] + [
        make_fact("odd", **night_fields)
    ]
    facts += [make_fact(f"b{n}", **night_fields, card_num="0002") for n in range(20)]
    scored_df = transaction_anomaly_scores(
        spark, write_tables(tmp_path, **make_star_tables(facts))
    )
    scores = dict(values(scored_df, "trans_id", "score"))
    assert scores.pop("odd") > 5 * max(scores.values())


def squared_distances(points, centroids):
    return ((points[:, None] - centroids[None]) ** 2).sum(axis=2)


def reference_k_means_cost(points, rng):
    centroids = points[rng.integers(len(points), size=1)]
    while len(centroids) < 4:
        min_sq_dists = squared_distances(points, centroids).min(axis=1)
        centroids = np.vstack(
            [centroids, rng.choice(points, p=min_sq_dists / min_sq_dists.sum())]
        )
    for _ in range(100):
        labels = squared_distances(points, centroids).argmin(axis=1)
        centroids = np.array(
            [points[labels == segment].mean(axis=0) for segment in set(labels)]
        )
    return squared_distances(points, centroids).min(axis=1).sum()


@pytest.mark.parametrize("tables", ["sample", "large_sample", "odd"])
def test_segments_converge_with_cost_near_reference_k_means(request, spark, tables):
    location = request.getfixturevalue(tables)
    result = client_segments(spark, location).toArrow().sort_by("client_id")
    expected = run_sql(location, CLIENT_FEATURES_SQL).sort_by("client_id")
    assert result["client_id"].to_pylist() == expected["client_id"].to_pylist()
    points = np.column_stack([result[name] for name in FEATURES])
    assert points == pytest.approx(
        np.column_stack([expected[name] for name in FEATURES])
    )

    points, segments = points / points.std(axis=0), result["segment"].to_numpy()
    assert set(segments) == {0, 1, 2, 3}
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(4)]
    )
    assert (
        squared_distances(points, centroids).argmin(axis=1) == segments
    ).mean() >= 0.95
    best_cost = min(
        reference_k_means_cost(points, np.random.default_rng(seed))
        for seed in range(10)
    )
    assert ((points - centroids[segments]) ** 2).sum() <= 1.4 * best_cost


@pytest.mark.parametrize("different", [1, 2, 4])
def test_few_distinct_clients_get_own_segments_and_new_clients_get_nearest(
    spark, warehouse, different
):
    columns = dict.fromkeys(FEATURES, "double")
    clients = [(0.0, 5.0, 0.5)] * 200 + [(float(n), 5.0, 0.5) for n in range(different)]
    fit_segments(make_dataframe(spark, columns, clients), warehouse)
    new_clients_df = make_dataframe(
        spark, columns, [(n + 0.1, 99.0, 0.0) for n in range(different)]
    )
    assignments = values(
        assign_segments(new_clients_df, warehouse), "log_count", "segment"
    )
    assert [segment for _, segment in assignments] == list(range(different))
