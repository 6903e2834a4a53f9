"""Cluster coordinates into geographic regions with spherical k-means."""

from __future__ import annotations

import logging
from dataclasses import dataclass

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.geo import (
    EARTH_RADIUS_KM,
    great_circle_km,
    degree_cell,
    is_valid_coordinate,
    to_unit_vector,
)
from rollcall.workspace import materialize

logger = logging.getLogger(__name__)

_COORDINATE_COLUMNS = ("coordinates_latitude", "coordinates_longitude")
_AXES = ("x", "y", "z")


@dataclass(frozen=True)
class RegionModel:
    """Region centroids stored as unit vectors, so the poles and the antimeridian need no special handling."""

    centers: np.ndarray

    @classmethod
    def fit(
        cls,
        detail_df: DataFrame,
        num_regions: int = 12,
        tolerance_km: float = 50,
        max_iterations: int = 200,
    ) -> RegionModel:
        """Fit ``num_regions`` non-empty regions, or one per distinct location if there are fewer locations.

        Centroids are initialized by MLlib k-means on one-degree grid cells, whose number is bounded regardless
        of row count. Iterations over all rows then refine them until each is within the tolerance of its
        cluster mean, seeding missing regions at points far from their centroid. One iteration usually suffices.
        """
        points_df = _to_unit_vectors(detail_df)
        model = cls(_fit_cell_centroids(points_df, num_regions))
        if not len(model.centers):
            return model
        for iteration in range(1, max_iterations + 1):
            means, farthest_points = model._regroup(points_df)
            all_regions_found = len(means) == len(model.centers) and (
                len(means) == num_regions or not len(farthest_points)
            )
            if (
                all_regions_found
                and _max_centroid_shift_km(model.centers, means) < tolerance_km
            ):
                logger.info("Found %d regions in %d passes", len(means), iteration)
                return model
            model = cls(np.concatenate([means, farthest_points])[:num_regions])
        raise RuntimeError(
            f"the region centers still move after {max_iterations} passes"
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per region, with its centroid in degrees."""
        ids_df = spark.range(len(self.centers), numPartitions=1).select(
            F.col("id").cast("int").alias("region_id")
        )
        return ids_df.select("region_id", *self._center_in_degrees())

    def assign(self, detail_df: DataFrame) -> DataFrame:
        """Return the nearest centroid and the distance to it for each row with valid coordinates."""
        distance = great_circle_km(F.col("squared_chord")).alias("distance_km")
        return self._with_nearest(_to_unit_vectors(detail_df)).select(
            "id", "region_id", *self._center_in_degrees(), distance
        )

    def _center_in_degrees(self) -> list[Column]:
        x, y, z = self.centers.T
        angles = {
            "center_latitude": np.arctan2(z, np.hypot(x, y)),
            "center_longitude": np.arctan2(y, x),
        }
        return [
            F.get(F.lit(np.degrees(angle)), F.col("region_id")).alias(name)
            for name, angle in angles.items()
        ]

    def _with_nearest(self, points_df: DataFrame) -> DataFrame:
        squared_chords_sql = ", ".join(
            " + ".join(
                f"pow({axis} - {value!r}D, 2)" for axis, value in zip(_AXES, centroid)
            )
            for centroid in self.centers.tolist()
        )
        return (
            points_df.withColumn(
                "chords", F.expr(f"array({squared_chords_sql})").cast("array<double>")
            )
            .withColumn("squared_chord", F.array_min("chords"))
            .withColumn(
                "region_id",
                (F.array_position("chords", F.col("squared_chord")) - 1).cast("int"),
            )
        )

    def _regroup(self, points_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        """Return the mean of each non-empty region and the farthest point of each region with multiple locations."""
        regions = (
            self._with_nearest(points_df)
            .groupBy("region_id")
            .agg(
                F.array(*[F.sum(axis) for axis in _AXES]).alias("total"),
                F.array(*[F.max_by(axis, "squared_chord") for axis in _AXES]).alias(
                    "farthest"
                ),
                F.greatest(*[F.max(axis) > F.min(axis) for axis in _AXES]).alias(
                    "divisible"
                ),
            )
            .collect()
        )
        regions.sort(key=lambda region: region.region_id)
        vector_sums = np.array([region.total for region in regions])
        norms = np.linalg.norm(vector_sums, axis=1, keepdims=True)
        # Vectors that sum to zero have no mean direction, so their region keeps its current centroid.
        means = np.divide(
            vector_sums,
            norms,
            self.centers[[region.region_id for region in regions]],
            where=norms > 1e-9,
        )
        return means, np.array(
            [region.farthest for region in regions if region.divisible]
        ).reshape(-1, 3)


def _to_unit_vectors(detail_df: DataFrame) -> DataFrame:
    coordinates = [F.col(name) for name in _COORDINATE_COLUMNS]
    return detail_df.filter(is_valid_coordinate(*coordinates)).withColumns(
        to_unit_vector(*coordinates)
    )


def _fit_cell_centroids(points_df: DataFrame, num_regions: int) -> np.ndarray:
    """Fit up to ``num_regions`` centroids to the one-degree cells, weighting each cell by its row count."""
    south, west = degree_cell(*map(F.col, _COORDINATE_COLUMNS))
    cells_df = points_df.groupBy(south.alias("south"), west.alias("west")).agg(
        array_to_vector(F.array(*[F.avg(axis) for axis in _AXES])).alias("features"),
        F.count("*").alias("rows"),
    )
    cells_df = materialize(cells_df.sortWithinPartitions("south", "west"), "map-cells")
    if cells_df.isEmpty():
        return np.empty((0, len(_AXES)))
    estimator = KMeans(
        k=num_regions,
        weightCol="rows",
        distanceMeasure="cosine",
        maxIter=100,
        tol=1e-6,
        seed=0,
    )
    centroids = np.array(estimator.fit(cells_df).clusterCenters())
    return centroids / np.linalg.norm(centroids, axis=1, keepdims=True)


def _max_centroid_shift_km(
    old_centroids: np.ndarray, new_centroids: np.ndarray
) -> float:
    return np.linalg.norm(new_centroids - old_centroids, axis=1).max() * EARTH_RADIUS_KM
