"""Predict a user's age from their other profile fields."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from rollcall.models.holdout import split_holdout_by_email
from rollcall.schemas import PLAUSIBLE_AGE_RANGE
from rollcall.workspace import cached, materialize

_CATEGORICAL_COLUMNS = ("gender", "name_title", "name_first", "location_country")

# Number of hash buckets for categorical values. Bounds the size of the broadcast lookup table.
_HASH_BUCKETS = 1 << 20

# Pseudocount that smooths each bucket's mean age towards the global mean.
_PRIOR_WEIGHT = 2

# Keeps the regression solvable when features are collinear, as happens with very small training sets.
_RIDGE_PENALTY = 0.01

# Predicted age when the training set is empty.
_FALLBACK_AGE = 40.0


@dataclass(frozen=True)
class AgeFeatures:
    """Builds features from years since registration and categories target-encoded as offsets from the mean age."""

    mean_age: float
    buckets: DataFrame

    @classmethod
    def fit(cls, train_df: DataFrame, mean_age: float) -> AgeFeatures:
        """Compute each bucket's user count and sum of residuals from the mean age."""
        bucket_stats_df = (
            train_df.select(
                "known_age",
                F.explode(F.array(*map(_hash_bucket, _CATEGORICAL_COLUMNS))).alias(
                    "bucket"
                ),
            )
            .groupBy("bucket")
            .agg(
                F.sum(F.col("known_age") - mean_age).alias("excess"),
                F.count("*").alias("persons"),
            )
        )
        return cls(mean_age, materialize(bucket_stats_df, "age-buckets"))

    def transform(self, users_df: DataFrame, in_training: bool = False) -> DataFrame:
        """Add the ``features`` vector column.

        With ``in_training``, use leave-one-out encoding to prevent target leakage. Otherwise a rare
        name would look like a perfect predictor.
        """
        own_residual, own_count = (
            (F.col("known_age") - self.mean_age, 1) if in_training else (0, 0)
        )
        years = F.when(
            F.col("registered_age").between(*PLAUSIBLE_AGE_RANGE),
            F.col("registered_age"),
        )
        features = {
            "years_unknown": years.isNull().cast("int"),
            "years": years,
            "years_squared": years**2,
        }
        df = users_df
        for name in _CATEGORICAL_COLUMNS:
            bucket_col, residual_col, count_col = (
                f"{name}_{column}" for column in self.buckets.columns
            )
            lookup_df = F.broadcast(
                self.buckets.toDF(bucket_col, residual_col, count_col)
            )
            df = df.withColumn(bucket_col, _hash_bucket(name)).join(
                lookup_df, bucket_col, "left"
            )
            features[f"{name}_effect"] = (F.col(residual_col) - own_residual) / (
                F.col(count_col) - own_count + _PRIOR_WEIGHT
            )
        df = df.withColumns(
            {name: F.coalesce(value, F.lit(0.0)) for name, value in features.items()}
        )
        assembler = VectorAssembler(inputCols=list(features), outputCol="features")
        return assembler.transform(df).select(*users_df.columns, "features")


@dataclass(frozen=True)
class AgeModel:
    """Linear regression on ``AgeFeatures``. Predicts the mean if trained on fewer than two distinct ages."""

    features: AgeFeatures
    regression: LinearRegressionModel | None

    @classmethod
    def fit(cls, train_df: DataFrame) -> AgeModel:
        """Fit the model on rows labelled with ``known_age``."""
        mean_age, has_variance = train_df.agg(
            F.coalesce(F.avg("known_age"), F.lit(_FALLBACK_AGE)),
            F.min("known_age") < F.max("known_age"),
        ).first()
        features = AgeFeatures.fit(train_df, mean_age)
        if not has_variance:
            return cls(features, None)
        estimator = LinearRegression(
            labelCol="known_age", solver="normal", regParam=_RIDGE_PENALTY
        )
        with cached(
            features.transform(train_df, in_training=True).select(
                "features", "known_age"
            )
        ) as features_df:
            return cls(features, estimator.fit(features_df))

    def predict(self, users_df: DataFrame) -> DataFrame:
        """Add ``predicted_age``, which stays in the plausible range even for missing or unseen feature values."""
        if self.regression is None:
            return users_df.withColumn("predicted_age", F.lit(self.features.mean_age))
        min_age, max_age = (F.lit(float(limit)) for limit in PLAUSIBLE_AGE_RANGE)
        clamped_age = F.least(F.greatest("prediction", min_age), max_age)
        predictions_df = self.regression.transform(self.features.transform(users_df))
        return predictions_df.select(
            *users_df.columns, clamped_age.alias("predicted_age")
        )


def impute_ages(detail_df: DataFrame) -> DataFrame:
    """Predict ages for holdout users and users without a plausible age, training on the rest."""
    known_age = F.when(F.col("dob_age").between(*PLAUSIBLE_AGE_RANGE), F.col("dob_age"))
    users_df = split_holdout_by_email(
        detail_df.withColumn("known_age", known_age),
        "known_age",
        "registered_age",
        *_CATEGORICAL_COLUMNS,
    )
    is_train = ~F.col("held_out") & F.col("known_age").isNotNull()
    predictions_df = AgeModel.fit(users_df.filter(is_train)).predict(
        users_df.filter(~is_train)
    )
    return predictions_df.select("id", "known_age", "predicted_age")


def evaluate_age_predictions(predictions_df: DataFrame) -> Row:
    """Return the labelled count (``persons``), ``rmse`` and mean-baseline RMSE for ``impute_ages`` output."""
    return predictions_df.agg(
        F.count("known_age").alias("persons"),
        F.sqrt(F.avg((F.col("known_age") - F.col("predicted_age")) ** 2)).alias("rmse"),
        F.stddev_pop("known_age").alias("rmse_of_mean"),
    ).first()


def _hash_bucket(category: str) -> Column:
    return F.pmod(F.xxhash64(F.lit(category), category), F.lit(_HASH_BUCKETS))
