"""Tests for model invariants, accuracy on held-out data, and the absence of data leakage."""

import hashlib
import logging

import numpy as np
import pytest
from pyspark.sql import functions as F

from rollcall.models.age import impute_ages
from rollcall.models.country import impute_countries
from rollcall.models.forecast import backtest
from rollcall.models.oddness import AnomalyModel
from rollcall.models.regions import RegionModel
from rollcall.plans import learning
from rollcall.plans.sql import with_shared_ctes
from rollcall.sources.tables import DETAIL
from tests.building import at_minute, make_df, make_messages_df, message
from tests.comparing import assert_rows, collect_rows, run_sql

PERSONS_SUBQUERY = """(
    SELECT *, md5(email) < '3' AS held_out FROM user_detail WHERE email <> ''
    QUALIFY row_number() OVER (PARTITION BY email ORDER BY id) = 1
)"""
VALID_COORDINATES_PREDICATE = (
    "abs(coordinates_latitude) <= 90 AND abs(coordinates_longitude) <= 180"
)

EMAILS = [f"{number}@x.example" for number in range(200)]
HELD_OUT_EMAILS = [
    email for email in EMAILS if hashlib.md5(email.encode()).hexdigest() < "3"
]
TRAINING_EMAILS = [email for email in EMAILS if email not in HELD_OUT_EMAILS]


def make_person(email: str, latitude=10.0, longitude=10.0, **columns) -> dict:
    coordinates = {"coordinates_latitude": latitude, "coordinates_longitude": longitude}
    return {"id": email, "email": email, **coordinates, **columns}


def to_unit_vectors(latitudes, longitudes) -> np.ndarray:
    lat_rad = np.radians(latitudes)
    lon_rad = np.radians(longitudes)
    return np.column_stack(
        [
            np.cos(lat_rad) * np.cos(lon_rad),
            np.cos(lat_rad) * np.sin(lon_rad),
            np.sin(lat_rad),
        ]
    )


def great_circle_km(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return 6371 * np.arctan2(
        np.linalg.norm(np.cross(a, b), axis=-1), (a * b).sum(axis=-1)
    )


def assert_valid_regions(assignments_df, detail_df, num_regions: int) -> None:
    joined_pdf = (
        detail_df.where(VALID_COORDINATES_PREDICATE)
        .join(assignments_df, "id", "full")
        .toArrow()
        .to_pandas()
    )
    assert sorted(set(joined_pdf.region_id)) == list(range(num_regions))
    points = to_unit_vectors(
        joined_pdf.coordinates_latitude, joined_pdf.coordinates_longitude
    )
    centers = to_unit_vectors(joined_pdf.center_latitude, joined_pdf.center_longitude)
    assert np.allclose(
        joined_pdf.distance_km, great_circle_km(points, centers), atol=1e-3
    )
    for member_indices in joined_pdf.groupby("region_id").indices.values():
        (center,) = np.unique(centers[member_indices], axis=0)
        assert (great_circle_km(points, center) >= joined_pdf.distance_km - 1e-3).all()
        assert great_circle_km(points[member_indices].sum(axis=0), center) <= 100


@pytest.mark.parametrize("tables", ["large_sample_dir", "awkward_dir"])
def test_location_clusters_assign_rows_to_nearest_of_twelve_centroids(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    assert_valid_regions(
        learning.location_clusters(spark, data_dir), DETAIL.read(spark, data_dir), 12
    )


@pytest.mark.parametrize(
    "places, regions",
    [
        (
            [
                (90.0, 0.0),
                (90.0, 77.0),
                (5.0, 180.0),
                (5.0, -180.0),
                (0.0, 0.0),
                (-0.0, 0.0),
                (91.0, 0.0),
            ],
            3,
        ),
        ([(47.0 + step * 1e-6, 8.0) for step in range(12)] + [(47.0, 8.0)] * 30, 12),
    ],
    ids=["few places", "one street"],
)
def test_region_count_matches_distinct_valid_locations(spark, places, regions):
    detail_df = make_df(
        spark,
        DETAIL,
        [
            make_person(email, *coordinates)
            for email, coordinates in zip(EMAILS, places)
        ],
    )
    assert_valid_regions(
        RegionModel.fit(detail_df).assign(detail_df), detail_df, regions
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_imputation_covers_exactly_held_out_and_unlabeled_persons(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    countries_df = learning.country_imputation(spark, data_dir)
    ages_df = learning.age_imputation(spark, data_dir)
    country_sql = f"SELECT id, location_country AS c FROM {PERSONS_SUBQUERY} WHERE {VALID_COORDINATES_PREDICATE} AND (held_out OR c IS NULL)"
    age_sql = f"SELECT id, if(dob_age BETWEEN 0 AND 120, dob_age, NULL) AS a FROM {PERSONS_SUBQUERY} WHERE held_out OR a IS NULL"
    valid_countries_df = countries_df.dropna(subset="predicted_country")
    valid_ages_df = ages_df.where("predicted_age BETWEEN 0 AND 120")
    assert_rows(
        valid_countries_df.select("id", "known_country"),
        collect_rows(run_sql(data_dir, country_sql)),
    )
    assert_rows(
        valid_ages_df.select("id", "known_age"),
        collect_rows(run_sql(data_dir, age_sql)),
    )


def test_country_imputation_meets_held_out_accuracy_threshold(
    spark, sample_dir, caplog
):
    with caplog.at_level(logging.INFO, "rollcall"):
        eval_rows = learning.country_imputation(spark, sample_dir).dropna().collect()
    assert (
        np.mean([row.known_country == row.predicted_country for row in eval_rows])
        >= 0.85
    )
    assert f"accuracy on {len(eval_rows)} held-out persons" in caplog.text


def test_age_imputation_beats_training_mean_on_held_out_data(spark, sample_dir, caplog):
    with caplog.at_level(logging.INFO, "rollcall"):
        eval_pdf = (
            learning.age_imputation(spark, sample_dir).dropna().toArrow().to_pandas()
        )
    training_mean_sql = f"SELECT avg(dob_age) FROM {PERSONS_SUBQUERY} WHERE NOT held_out AND dob_age BETWEEN 0 AND 120"
    [(mean,)] = collect_rows(run_sql(sample_dir, training_mean_sql))
    assert np.linalg.norm(
        eval_pdf.known_age - eval_pdf.predicted_age
    ) <= 0.7 * np.linalg.norm(eval_pdf.known_age - mean)
    assert f"RMSE on {len(eval_pdf)} held-out persons" in caplog.text


def test_held_out_labels_do_not_leak_into_training(spark):
    held_out_rows = [
        make_person(email, location_country="secret", dob_age=90)
        for email in HELD_OUT_EMAILS
    ]
    held_out_df = make_df(spark, DETAIL, held_out_rows)
    assert {
        row.predicted_country for row in impute_countries(held_out_df).collect()
    } == {None}
    assert {row.predicted_age for row in impute_ages(held_out_df).collect()} == {40.0}

    training_rows = [
        make_person(email, -80.0, -170.0, location_country="taught", dob_age=20)
        for email in TRAINING_EMAILS[:3]
    ]
    combined_df = make_df(spark, DETAIL, held_out_rows + training_rows)
    assert {
        row.predicted_country for row in impute_countries(combined_df).collect()
    } == {"taught"}
    assert {row.predicted_age for row in impute_ages(combined_df).collect()} == {20.0}


def test_forecast_beats_training_mean(spark, large_sample_dir):
    forecast_pdf = (
        learning.arrival_forecast(spark, large_sample_dir)
        .orderBy("hour_start")
        .toArrow()
        .to_pandas()
    )
    hours = run_sql(
        large_sample_dir, "SELECT epoch_ms(msg_timestamp) // 3600000 FROM user_messages"
    )[0].to_numpy()
    hourly_counts = np.bincount(hours - hours.min())
    assert forecast_pdf.actual_count.tolist() == hourly_counts[-168:].tolist()
    mae = (forecast_pdf.actual_count - forecast_pdf.forecast_count).abs().mean()
    assert (
        mae
        <= 0.7 * (forecast_pdf.actual_count - hourly_counts[:-168].mean()).abs().mean()
    )


def test_forecast_trains_only_on_hours_before_test_week(spark):
    training_messages = [message("x", minute=0)] * 2
    test_messages = [message("x", minute=60)] * 50 + [message("x", minute=168 * 60)]
    actual_counts = {1: 50, 168: 1}
    expected = [
        (at_minute(hour * 60), actual_counts.get(hour, 0), 2.0)
        for hour in range(1, 169)
    ]
    assert_rows(
        backtest(make_messages_df(spark, *training_messages, *test_messages)), expected
    )
    assert backtest(make_messages_df(spark, *test_messages)).isEmpty()


def test_every_profile_in_log_gets_anomaly_score(spark, awkward_dir):
    scored_df = (
        learning.unusual_profile_scores(spark, awkward_dir)
        .where("score BETWEEN 0 AND 1000")
        .dropna()
    )
    expected_sql = with_shared_ctes(
        "SELECT msg_partition, msg_offset FROM parsed_messages WHERE doc IS NOT NULL"
    )
    assert_rows(
        scored_df.select("msg_partition", "msg_offset"),
        collect_rows(run_sql(awkward_dir, expected_sql)),
    )


def test_anomaly_model_separates_corrupted_from_normal_held_out_profiles(
    spark, large_sample_dir
):
    detail_df = DETAIL.read(spark, large_sample_dir)
    is_held_out = F.md5("email") < "2"
    model = AnomalyModel.fit(detail_df.where(~is_held_out))
    normal_df = detail_df.where(is_held_out)
    # Inject synthetic anomalies.
    wrong_location_df = normal_df.withColumn("coordinates_latitude", F.lit(88.0))
    corrupted_df = wrong_location_df.withColumns(
        {"email": F.lit("!!"), "phone": F.lit(123), "dob_age": F.lit(400)}
    )

    def fraction_matching(profiles_df, condition: str) -> float:
        return (
            model.score(profiles_df, ["id"])
            .selectExpr(f"avg(int({condition}))")
            .first()[0]
        )

    assert fraction_matching(normal_df, "is_unusual") <= 0.03
    assert fraction_matching(corrupted_df, "is_unusual") >= 0.95
    assert (
        fraction_matching(wrong_location_df, "rarest_trait = 'coordinates_for_country'")
        >= 0.7
    )
