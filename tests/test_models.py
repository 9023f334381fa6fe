"""Model tests covering holdout accuracy, agreement with exact solutions, and data leakage."""

from collections import Counter
from datetime import date
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    explode,
    lit,
    pmod,
    transform,
    when,
)

from gageledger.models.gage_types import infer_gage_type
from gageledger.models.header_names import match_unknown_headers, repair_headers
from gageledger.models.notes import group_failure_notes
from gageledger.models.profiles import (
    cluster_error_profiles,
    score_unusual_calibrations,
)
from gageledger.models.queries import CUTOFF
from gageledger.models.wear import (
    CANDIDATE_INTERVALS,
    forecast_deviation,
    predict_failure,
)
from gageledger.operators.headers import extract_file_headers
from gageledger.schemas import (
    CALIBRATIONS,
    GAGES,
    HEADED_ROWS,
    MEASUREMENTS,
    NORMALIZED_TABLES,
)
from gageledger.sources.dataset import read_table, read_tables
from tests.comparing import assert_same_rows, on_both_datasets, run_sql

POINTS = """
    SELECT c.id AS calibration_id, gage_id, calibrated_by, date_calibrated,
        avg(value) / try_cast(graduation AS DOUBLE) AS actual
    FROM calibrations c JOIN gages g ON g.id = gage_id JOIN calibration_measurements m ON m.calibration_id = c.id
    WHERE value IS NOT NULL AND try_cast(graduation AS DOUBLE) > 0
    GROUP BY c.id, gage_id, calibrated_by, date_calibrated, graduation
"""
LATER_CASES = "date_calibrated >= '2025-01-01' AND date_calibrated > min(date_calibrated) OVER (PARTITION BY gage_id)"


def on_sample_dataset(query: str):
    return pytest.mark.parametrize(("query", "dataset"), [(query, "sample")])


@on_both_datasets("predict_failure")
def test_every_holdout_calibration_has_failure_probability(
    result, datasets, query, dataset
):
    sql = f"""
        SELECT id AS calibration_id, gage_id, coalesce(lower(status) = 'failed', false) AS failed
        FROM calibrations WHERE gage_id IN (SELECT id FROM gages) QUALIFY {LATER_CASES}
    """
    predictions = result(query, dataset)
    assert_same_rows(
        predictions.drop_columns("probability").to_pylist(),
        run_sql(datasets[dataset], sql).to_pylist(),
    )
    assert all(0 <= value <= 1 for value in predictions["probability"].to_pylist())


@on_sample_dataset("predict_failure")
def test_failure_model_holdout_auc_exceeds_threshold(result, query, dataset):
    holdout = result(query, dataset).to_pandas()
    failed_scores = holdout.probability[holdout.failed].to_numpy()
    passed_scores = holdout.probability[~holdout.failed].to_numpy()
    assert (failed_scores[:, None] > passed_scores).mean() > 0.78


@on_both_datasets("forecast_deviation")
def test_every_holdout_observation_has_finite_forecast(
    result, datasets, query, dataset
):
    sql = (
        f"SELECT calibration_id, gage_id, actual FROM ({POINTS}) QUALIFY {LATER_CASES}"
    )
    forecasts = result(query, dataset)
    assert_same_rows(
        forecasts.drop_columns("forecast").to_pylist(),
        run_sql(datasets[dataset], sql).to_pylist(),
    )
    assert np.isfinite(forecasts["forecast"].to_numpy()).all()


@on_sample_dataset("forecast_deviation")
def test_holdout_forecasts_halve_median_error_of_zero_baseline(result, query, dataset):
    holdout = result(query, dataset).to_pandas()
    assert (
        holdout.forecast - holdout.actual
    ).abs().median() < 0.5 * holdout.actual.abs().median()


@pytest.mark.parametrize(
    ("model", "column"),
    [(predict_failure, "probability"), (forecast_deviation, "forecast")],
)
def test_predictions_have_no_same_day_data_leakage(spark, datasets, model, column):
    gages, calibrations, measurements = read_tables(
        spark, datasets["odd"], *NORMALIZED_TABLES
    )
    is_latest = col("date_calibrated") >= date(2026, 1, 1)
    value = col("value")
    latest_ids = [row.id for row in calibrations.where(is_latest).collect()]
    perturbed_tables = (
        calibrations.withColumn(
            "status", when(is_latest, "FAILED").otherwise(col("status"))
        ),
        measurements.withColumn(
            "value",
            when(col("calibration_id").isin(latest_ids), -value).otherwise(value),
        ),
    )
    original_predictions, perturbed_predictions = (
        dict(
            model(gages, *tables, CUTOFF)
            .predictions.select("calibration_id", column)
            .collect()
        )
        for tables in ((calibrations, measurements), perturbed_tables)
    )
    assert original_predictions.keys() & set(latest_ids)
    assert original_predictions == pytest.approx(perturbed_predictions, abs=1e-6)


def test_reported_metrics_match_metrics_recomputed_from_predictions(spark, datasets):
    tables = read_tables(spark, datasets["sample"], *NORMALIZED_TABLES)
    predictions, metrics = predict_failure(*tables, CUTOFF)
    holdout = predictions.toPandas()
    failed_scores = holdout.probability[holdout.failed].to_numpy()
    passed_scores = holdout.probability[~holdout.failed].to_numpy()
    expected_auc = pytest.approx(
        (failed_scores[:, None] > passed_scores).mean(), abs=0.01
    )
    assert metrics == {
        "cases": len(holdout),
        "failures": len(failed_scores),
        "area_under_roc": expected_auc,
    }

    predictions, metrics = forecast_deviation(*tables, CUTOFF)
    holdout = predictions.toPandas()
    errors = {
        "median_error": holdout.forecast - holdout.actual,
        "median_deviation": holdout.actual,
    }
    medians = {name: values.abs().median() for name, values in errors.items()}
    assert metrics == pytest.approx({"cases": len(holdout), **medians}, rel=0.02)


def test_reported_centroids_match_cluster_sizes_and_means(spark, datasets):
    assignments, centroids = cluster_error_profiles(
        *read_tables(spark, datasets["sample"], *NORMALIZED_TABLES)
    )
    clusters = assignments.drop("gage_id").toPandas().groupby("cluster")
    expected = pd.concat([clusters.size(), clusters.mean()], axis=1).reset_index()
    assert np.array(centroids) == pytest.approx(expected.to_numpy())


def test_anomaly_score_changes_smoothly_with_peer_count(frame):
    # Each gage model has `peers` normal calibrations, plus one outlier whose ID equals `peers`.
    readings = {
        (peers, 1000 * peers + n): 10
        for peers in (27, 28, 29, 30)
        for n in range(peers)
    }
    readings |= {(peers, peers): 90 for peers in (27, 28, 29, 30)} | {
        (0, -n): 40 for n in range(1, 400)
    }
    scored_df = score_unusual_calibrations(
        frame(
            GAGES,
            [
                {"id": model, "model_number": str(model)}
                for model in {model for model, _ in readings}
            ],
        ),
        frame(
            CALIBRATIONS,
            [
                {"id": calibration_id, "gage_id": model}
                for model, calibration_id in readings
            ],
        ),
        frame(
            MEASUREMENTS,
            [
                {"calibration_id": n, "value": Decimal(value)}
                for (_, n), value in readings.items()
            ],
        ),
    )
    scores = dict(scored_df.select("calibration_id", "score").collect())
    assert all(
        0 < scores[peers + 1] / scores[peers] - 1 < 0.02 for peers in (27, 28, 29)
    )


@on_sample_dataset("recommend_intervals")
def test_gages_that_drift_faster_get_shorter_intervals(
    result, datasets, query, dataset
):
    recommendations = result(query, dataset).to_pandas()
    calibrated_gages = run_sql(
        datasets[dataset],
        "SELECT id FROM gages WHERE id IN (SELECT gage_id FROM calibrations)",
    )
    assert sorted(recommendations.gage_id) == sorted(calibrated_gages["id"].to_pylist())
    above_min_interval = recommendations[
        recommendations.interval_days > min(CANDIDATE_INTERVALS)
    ]
    assert (above_min_interval.failure_risk <= 0.15).all() and (
        above_min_interval.expected_deviation.abs() <= 1
    ).all()
    assert (
        recommendations.limited_by.isna()
        == (recommendations.interval_days == max(CANDIDATE_INTERVALS))
    ).all()
    has_high_drift = (
        recommendations.drift_per_year.abs()
        > recommendations.drift_per_year.abs().median()
    )
    assert (
        recommendations.interval_days[has_high_drift].mean()
        < 0.7 * recommendations.interval_days[~has_high_drift].mean()
    )


@on_both_datasets("technician_bias")
def test_technician_bias_matches_dense_ridge_regression(
    result, datasets, query, dataset
):
    observations = run_sql(
        datasets[dataset], f"SELECT * FROM ({POINTS}) WHERE calibrated_by <> ''"
    ).to_pandas()
    observations["y"] = observations.actual.clip(-3, 3)
    design = pd.concat(
        [
            pd.get_dummies(observations.calibrated_by),
            pd.get_dummies(observations.gage_id),
        ],
        axis=1,
    ).astype(float)
    effects = np.linalg.solve(
        design.T @ design + 5 * np.eye(design.shape[1]), design.T @ observations.y
    )
    expected_stats = observations.groupby("calibrated_by").y.agg(["size", "mean"])

    actual = result(query, dataset).to_pandas().set_index("calibrated_by").sort_index()
    assert actual.observations.to_dict() == expected_stats["size"].to_dict()
    assert actual.raw_mean.to_numpy() == pytest.approx(
        expected_stats["mean"].to_numpy(), abs=1e-9
    )
    assert actual.bias.to_numpy() == pytest.approx(
        effects[: len(expected_stats)], abs=1e-3
    )


@on_both_datasets("cluster_error_profiles")
def test_error_profiles_match_reference_sql_and_form_compact_clusters(
    result, datasets, query, dataset
):
    bias_exprs = ", ".join(
        f"least(3, greatest(-3, avg(value) FILTER (checkpoint = '{checkpoint}') / min(try_cast(graduation AS DOUBLE))))"
        f" AS bias_{checkpoint.lower()}"
        for checkpoint in "ABC"
    )
    sql = f"""
        SELECT gage_id, {bias_exprs}
        FROM calibrations c JOIN gages g ON g.id = gage_id JOIN calibration_measurements ON calibration_id = c.id
        WHERE value IS NOT NULL AND try_cast(graduation AS DOUBLE) > 0 AND checkpoint IN ('A', 'B', 'C')
        GROUP BY gage_id HAVING count(DISTINCT checkpoint) = 3
    """
    assignments = result(query, dataset)
    assert_same_rows(
        assignments.drop_columns("cluster").to_pylist(),
        run_sql(datasets[dataset], sql).to_pylist(),
    )

    profiles = assignments.to_pandas().set_index("cluster").drop(columns="gage_id")
    centroids = profiles.groupby("cluster").mean()
    assigned_sq_dist = (
        (profiles.to_numpy() - centroids.loc[profiles.index].to_numpy()) ** 2
    ).sum(axis=1)
    nearest_sq_dist = (
        ((profiles.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .min(axis=1)
    )
    assert set(centroids.index) <= set(range(5))
    assert (assigned_sq_dist <= nearest_sq_dist + 1e-12).mean() >= 0.95
    assert (
        assigned_sq_dist.sum()
        <= 0.4 * ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    )


@on_sample_dataset("infer_gage_type")
def test_gage_type_leave_one_out_accuracy_exceeds_threshold(result, query, dataset):
    gages = result(query, dataset).to_pandas()
    labelled = gages.dropna(subset="given_type")
    assert (labelled.given_type == labelled.predicted_type).mean() > 0.9
    assert gages.gage_id.is_unique and gages.confidence.between(0, 1).all()


def test_gage_type_prediction_ignores_own_label(frame):
    def predict_types(*labels):
        gages = [
            {"id": gage_id, "gage_type": label, "model_number": "M"}
            for gage_id, label in enumerate(labels)
        ]
        return [
            (row.predicted_type, row.confidence)
            for row in sorted(infer_gage_type(frame(GAGES, gages)).collect())
        ]

    assert (
        len(
            {
                predict_types(own_label, "a", "b", "c")[0]
                for own_label in ("a", "c", "z", None)
            }
        )
        == 1
    )
    assert predict_types(" only ", " ") == [(None, None), ("only", 0.5)]


def test_injected_anomalies_rank_first_and_are_classified_correctly(frame):
    readings = {
        calibration_id: [
            Decimal(1 + (calibration_id + i) % 4).scaleb(-4) for i in range(9)
        ]
        for calibration_id in range(60)
    }
    readings[1][4] *= 1000
    readings[2] = [value * 25 for value in readings[2]]
    readings[3] = [
        value + Decimal("0.002") * (i >= 6) for i, value in enumerate(readings[3])
    ]
    scored_df = score_unusual_calibrations(
        frame(GAGES, [{"id": 1}]),
        frame(
            CALIBRATIONS,
            [{"id": calibration_id, "gage_id": 1} for calibration_id in readings],
        ),
        frame(
            MEASUREMENTS,
            [
                {"calibration_id": n, "value": v}
                for n, values in readings.items()
                for v in values
            ],
        ),
    )
    ranking = [
        (row.calibration_id, row.suspicion) for row in sorted(scored_df.collect())
    ]
    assert ranking[:3] == [(1, "slipped_decimal"), (2, "wrong_unit"), (3, "damage")]
    assert [anomaly_type for _, anomaly_type in ranking[3:]] == [None] * 57


def test_notes_are_grouped_by_fault_and_not_by_part(frame):
    # These notes are synthetic test data.
    history = [("FAILED", None), ("FAILED", "jaw cleaned")]
    for part in ("jaw", "anvil", "spindle") * 4:
        history += [
            ("FAILED", f"Rust on {part}"),
            ("failed", f"dropped; {part} bent (job 17)"),
        ]
        history += [
            ("PASSED", f"{part} cleaned (job 18)"),
            ("PASSED", f"new label on {part}"),
        ] * 2
    calibrations = [
        {"id": n, "gage_id": 1, "status": status, "notes": note}
        for n, (status, note) in enumerate(history)
    ]
    causes = group_failure_notes(
        frame(GAGES, [{"id": 1, "gage_type": "T"}]), frame(CALIBRATIONS, calibrations)
    )
    assert set(causes.collect()) == {
        ("T", "rust", "rust", 12),
        ("T", "dropped", "dropped bent", 12),
        ("T", None, None, 2),
    }


def test_aliased_headers_are_matched_and_repaired(spark, datasets):
    aliases = {
        "serial_number": "tag",
        "manufacturer": "vendor",
        "date_calibrated": "when",
        "calibrated_by": "who",
    }
    aliases |= {
        "status": "verdict",
        "gage_type": "kind",
        "notes": "Remark",
        "checkpoint_b_value": "Checkpoint B",
    }
    original_df = read_table(spark, datasets["sample"], HEADED_ROWS)
    alias_map = create_map(*(lit(text) for pair in aliases.items() for text in pair))
    aliased_cells = transform(
        "cells", lambda c: c.withField("text", coalesce(alias_map[c.text], c.text))
    )
    should_alias = (col("src_row") == 1) & (pmod(F.hash("src_file"), 4) == 0)
    aliased_df = original_df.withColumn(
        "cells", when(should_alias, aliased_cells).otherwise(col("cells"))
    )

    matches = match_unknown_headers(aliased_df).where(
        col("header").isin(*aliases.values())
    )
    assert {row.target: row.header for row in matches.collect()} == aliases

    def count_canonical_headers(df) -> Counter:
        names = extract_file_headers(df).select(explode("header.name")).collect()
        return Counter(name for (name,) in names if name in aliases)

    assert (
        count_canonical_headers(aliased_df)
        != count_canonical_headers(original_df)
        == count_canonical_headers(repair_headers(aliased_df, matches))
    )


@pytest.mark.parametrize(
    "query",
    [
        "predict_failure",
        "forecast_deviation",
        "technician_bias",
        "cluster_error_profiles",
        "group_failure_notes",
    ],
)
@pytest.mark.parametrize("dataset", ["empty"])
def test_models_return_no_rows_for_empty_input(result, query, dataset):
    assert result(query, dataset).num_rows == 0
