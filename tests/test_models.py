"""Tests for trained models: accuracy on held-out data and absence of data leakage."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import explode, lit, sequence
from pyspark.sql.types import StructType

from starloom.operators.clustering import (
    CENTROID_SCHEMA,
    assign_centroids,
    fit_centroids,
)
from starloom.plans.people.anomalies import (
    extract_features,
    fit_histograms,
    suspicious_record_scores,
)
from starloom.plans.people.nationality import (
    NATIONALITY_MODEL_SCHEMA,
    nationality_imputation,
    predict_nationalities,
)
from starloom.plans.people.pair_classifier import (
    build_pair_features,
    duplicate_pair_classifier,
    score_pairs,
)
from starloom.plans.places.spatial import location_market_centres
from starloom.schemas import DOUBLE, LANDED_USERS_SCHEMA, LONG, schema
from starloom.sources.catalog import read_table, read_tables
from starloom.sources.tables import StoredTable
from tests.builders import DAY_1, make_df, landed, user, write_tables
from tests.comparing import run_query, collect_sorted_rows


def read_exported_table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def to_unit_vectors(coordinates_deg) -> np.ndarray:
    lat, lon = np.radians(np.array(coordinates_deg, dtype=float)).T
    return np.column_stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )


def test_nationality_imputation_accuracy_on_held_out_users(spark, data_dirs):
    labels = dict(
        run_query(data_dirs["large"], "SELECT user_uuid, nationality FROM dim_users")
    )
    held_out = (
        nationality_imputation(spark, data_dirs["large"]).filter("held_out").collect()
    )
    assert len(held_out) >= 1_000
    assert (
        np.mean(
            [row.predicted_nationality == labels[row.user_uuid] for row in held_out]
        )
        >= 0.85
    )


def test_held_out_nationalities_do_not_leak_into_training(spark, data_dirs, tmp_path):
    users = read_exported_table(data_dirs["awkward"], "dim_users")
    held_out = {
        row["user_uuid"]
        for row in users
        if row["nationality"] and row["user_uuid"][-1] in "012"
    }
    unlabeled = {row["user_uuid"] for row in users if not row["nationality"]}
    training_labels = {
        row["nationality"]
        for row in users
        if row["user_uuid"] not in held_out | unlabeled
    }
    altered_users = [
        row | {"nationality": "ZZ"} if row["user_uuid"] in held_out else row
        for row in users
    ]

    predictions = collect_sorted_rows(
        nationality_imputation(spark, data_dirs["awkward"])
    )
    assert [row[:2] for row in predictions] == sorted(
        (uuid, uuid in held_out) for uuid in held_out | unlabeled
    )
    assert all(
        nationality in training_labels and 0 <= confidence <= 1
        for _, _, nationality, confidence in predictions
    )
    assert (
        collect_sorted_rows(
            nationality_imputation(
                spark, write_tables(tmp_path, dim_users=altered_users)
            )
        )
        == predictions
    )


def test_pair_classifier_accuracy_on_held_out_pairs(spark, data_dirs):
    labels = dict(
        run_query(data_dirs["large"], "SELECT pair_id, same_person FROM reviewed_pairs")
    )
    held_out = (
        duplicate_pair_classifier(spark, data_dirs["large"])
        .filter("held_out")
        .collect()
    )
    assert len(held_out) >= 500
    assert (
        np.mean([row.predicted_same == labels[row.pair_id] for row in held_out]) >= 0.9
    )


def test_pair_scores_are_symmetric_and_independent_of_held_out_labels(
    spark, data_dirs, tmp_path
):
    users, pairs = (
        read_exported_table(data_dirs["awkward"], name)
        for name in ("dim_users", "reviewed_pairs")
    )
    for pair in pairs:
        pair["left_uuid"], pair["right_uuid"] = pair["right_uuid"], pair["left_uuid"]
        if pair["pair_id"] % 5 == 0 and pair["same_person"] is not None:
            pair["same_person"] = not pair["same_person"]
    scores, altered_scores = (
        dict(
            collect_sorted_rows(
                duplicate_pair_classifier(spark, data_dir), "pair_id", "score"
            )
        )
        for data_dir in (
            data_dirs["awkward"],
            write_tables(tmp_path, dim_users=users, reviewed_pairs=pairs),
        )
    )
    assert scores and altered_scores == pytest.approx(scores)


@pytest.mark.parametrize("tables", ["large", "awkward"])
def test_market_clusters_are_compact_and_locations_use_nearest_centroid(
    spark, data_dirs, tables
):
    valid_locations_sql = (
        "dim_locations WHERE abs(latitude) <= 90 AND abs(longitude) <= 180"
    )
    locations = sorted(
        run_query(
            data_dirs[tables],
            f"SELECT location_key, latitude, longitude FROM {valid_locations_sql}",
        )
    )
    assignments = collect_sorted_rows(location_market_centres(spark, data_dirs[tables]))
    centroids = sorted({row[1:] for row in assignments})
    assert [row[0] for row in assignments] == [row[0] for row in locations]
    assert len({centroid[0] for centroid in centroids} & set(range(16))) == len(
        centroids
    )

    points = to_unit_vectors([row[1:] for row in locations])
    assigned_centroids = to_unit_vectors([row[2:] for row in assignments])
    distances = np.linalg.norm(points - assigned_centroids, axis=1)
    min_distances = np.linalg.norm(
        points[:, None] - to_unit_vectors([centroid[1:] for centroid in centroids]),
        axis=2,
    ).min(axis=1)
    assert np.allclose(distances, min_distances)
    assert (distances**2).sum() <= 0.05 * ((points - points.mean(axis=0)) ** 2).sum()


def test_market_centres_are_independent_of_row_order(spark, data_dirs, tmp_path):
    reversed_data_dir = write_tables(
        tmp_path,
        dim_locations=read_exported_table(data_dirs["sample"], "dim_locations")[::-1],
    )
    expected_df = location_market_centres(spark, data_dirs["sample"])
    assert collect_sorted_rows(
        location_market_centres(spark, reversed_data_dir)
    ) == collect_sorted_rows(expected_df)


def test_injected_anomalies_rank_in_top_one_percent(spark, data_dirs, tmp_path):
    # Synthetic corruptions that all pass the rule-based quality checks.
    corruptions = [
        {"first_name": "<script>1</script>", "last_name": "%%%"},
        {"first_name": "Ã©Ã¨ï¿½", "last_name": "Ã¼ï¿½"},
        {"phone": "1111111", "cell": "1111111", "email": "12345"},
        {"uuid": "test-user", "gender": "asdf"},
    ]
    records = read_exported_table(data_dirs["large"], "landed_users")
    anomalies = [
        records[index] | corruption | {"record_id": -1 - index}
        for index, corruption in enumerate(corruptions)
    ]
    invalid_record = records[0] | {"record_id": -99, "email": " "}
    data_dir = write_tables(
        tmp_path, landed_users=[*records, *anomalies, invalid_record]
    )

    ranked = collect_sorted_rows(
        suspicious_record_scores(spark, data_dir), "rank", "record_id", "score"
    )
    ranks = {record_id: rank for rank, record_id, _ in ranked}
    assert (
        list(ranks.values()) == list(range(1, len(ranked) + 1))
        and invalid_record["record_id"] not in ranks
    )
    assert [score for *_, score in ranked] == sorted(
        (score for *_, score in ranked), reverse=True
    )
    assert max(ranks[anomaly["record_id"]] for anomaly in anomalies) <= 0.01 * len(
        ranked
    )


def read_quality_report(spark, folder: Path) -> tuple:
    return tuple(
        StoredTable(
            spark, folder / "held_out_quality", schema(held_out=LONG, accuracy=DOUBLE)
        )
        .read()
        .first()
    )


def test_saved_nationality_model_covers_all_classes_and_reproduces_predictions(
    spark, tmp_path
):
    users = [
        {
            "user_uuid": f"{index}-{suffix}",
            "email": f"a@land{index}.example",
            "nationality": f"N{index}",
        }
        for index in range(501)
        for suffix in "0f"
    ]
    data_dir = write_tables(tmp_path, dim_users=users)
    predictions = collect_sorted_rows(
        nationality_imputation(spark, data_dir, str(tmp_path)).drop("held_out")
    )
    assert [row[:2] for row in predictions] == sorted(
        (f"{index}-0", f"N{index}") for index in range(501)
    )
    assert read_quality_report(spark, tmp_path) == (501, 1.0)
    model_df = StoredTable(spark, tmp_path / "model", NATIONALITY_MODEL_SCHEMA).read()
    assert set(
        collect_sorted_rows(
            predict_nationalities(model_df, read_table(spark, data_dir, "dim_users"))
        )
    ) > set(predictions)


def test_saved_pair_model_reproduces_scores_and_reported_accuracy(
    spark, data_dirs, tmp_path
):
    scored = duplicate_pair_classifier(
        spark, data_dirs["sample"], str(tmp_path)
    ).collect()
    features_df = build_pair_features(
        *read_tables(spark, data_dirs["sample"], "reviewed_pairs", "dim_users")
    )
    rescored = {
        row.pair_id: row
        for row in score_pairs(
            PipelineModel.load(str(tmp_path / "model")), features_df
        ).collect()
    }
    assert all(row.score == rescored[row.pair_id].score for row in scored)
    is_correct = [
        row.predicted_same == rescored[row.pair_id].same_person
        for row in scored
        if row.held_out
    ]
    assert read_quality_report(spark, tmp_path) == pytest.approx(
        (len(is_correct), np.mean(is_correct))
    )


def test_saved_centroids_reproduce_assignments(spark, data_dirs, tmp_path):
    assigned_df = location_market_centres(spark, data_dirs["small"], path=str(tmp_path))
    centroids_df = StoredTable(
        spark, tmp_path, StructType.fromDDL(CENTROID_SCHEMA)
    ).read()
    reassigned_df = assign_centroids(
        read_table(spark, data_dirs["small"], "dim_locations"), centroids_df
    )
    assert set(collect_sorted_rows(assigned_df)) <= set(
        collect_sorted_rows(reassigned_df, *assigned_df.columns)
    )


def test_outlier_gets_own_centroid_when_grid_cell_limit_is_exceeded(spark, monkeypatch):
    monkeypatch.setattr("starloom.operators.clustering.GRID_CELLS", 20)
    dense_cluster_df = spark.range(400).selectExpr(
        "id % 20 / 10 AS latitude", "id div 20 / 10 AS longitude"
    )
    centroids = collect_sorted_rows(
        fit_centroids(dense_cluster_df.union(spark.sql("SELECT -60, 150")), 2),
        "centre_latitude",
        "centre_longitude",
    )
    assert np.allclose(centroids, [(-60, 150), (0.95, 0.95)], atol=0.01)


def test_histograms_keep_all_bins_for_high_cardinality_features(spark):
    records_df = make_df(spark, landed({DAY_1: [user("a")]}), LANDED_USERS_SCHEMA)
    features_df = extract_features(records_df).withColumn(
        "gender", explode(sequence(lit(1), lit(200_001)))
    )
    assert (
        fit_histograms(features_df).filter("count = 1 AND bits = 0").count() == 200_001
    )
