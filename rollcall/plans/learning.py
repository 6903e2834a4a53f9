"""Jobs that train models on the stored users or the log and apply them."""

import logging

from pyspark.sql import DataFrame, SparkSession

from rollcall.models.age import evaluate_age_predictions, impute_ages
from rollcall.models.country import evaluate_country_predictions, impute_countries
from rollcall.models.forecast import backtest
from rollcall.models.oddness import AnomalyModel
from rollcall.models.regions import RegionModel
from rollcall.plans.outputs import stored
from rollcall.sources.tables import DETAIL, MESSAGES

logger = logging.getLogger(__name__)


def location_clusters(
    spark: SparkSession, data_dir: str, target: str | None = None, count: int = 12
) -> DataFrame:
    """Cluster user coordinates into geographic regions, write the centers and assign each user to a region.

    Returns each stored row that has valid coordinates, with its nearest center and the distance to it.
    """
    detail = DETAIL.read(spark, data_dir)
    model = RegionModel.fit(detail, count)
    stored(model.table(spark), "region-centers", target)
    return model.assign(detail)


def country_imputation(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Impute country from coordinates for the users in the summary's null group.

    Writes a prediction for each person who has no country or is in the holdout set, and logs
    the holdout accuracy.
    """
    predictions = stored(
        impute_countries(DETAIL.read(spark, data_dir)), "predicted-countries", target
    )
    logger.info(
        "Country accuracy on %d held-out persons: %s",
        *evaluate_country_predictions(predictions)
    )
    return predictions


def age_imputation(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Impute age from the other profile fields, to estimate the ages missing from the summary's mean.

    Writes a prediction for each person who has no plausible age or is in the holdout set, and
    logs the holdout RMSE.
    """
    predictions = stored(
        impute_ages(DETAIL.read(spark, data_dir)), "predicted-ages", target
    )
    logger.info(
        "Age RMSE on %d held-out persons: %s; of the best constant guess: %s",
        *evaluate_age_predictions(predictions)
    )
    return predictions


def arrival_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast hourly volume a week ahead for capacity planning, backtested on the log's last week.

    Returns each of the last 168 hours with its actual count and the forecast made from earlier hours.
    """
    return backtest(MESSAGES.read(spark, data_dir))


def unusual_profile_scores(
    spark: SparkSession, data_dir: str, unusual_share: float = 0.01
) -> DataFrame:
    """Score each profile in the log against the stored users, to detect fake or corrupted accounts.

    Returns each JSON object's position, its anomaly score in bits, the top contributing feature, and
    whether it scores higher than all but ``unusual_share`` of the stored users.
    """
    model = AnomalyModel.fit(DETAIL.read(spark, data_dir), unusual_share)
    return model.score_messages(MESSAGES.read(spark, data_dir))
