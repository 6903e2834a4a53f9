"""Predict a user's country from their coordinates."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from rollcall.functions.geo import coarsen_cell_edge, degree_cell, is_valid_coordinate
from rollcall.models.holdout import split_holdout_by_email
from rollcall.workspace import materialize

_COORDINATE_COLUMNS = ("coordinates_latitude", "coordinates_longitude")

# Cell sizes in degrees. The largest cell covers the globe, so every location gets at least one vote.
_CELL_DEGREES = (1, 3, 9, 27, 1080)

# Each cell size uses three grids, offset by a third of a cell, to reduce boundary effects.
_GRID_SHIFTS = 3

# Pseudocount added to each cell's total to down-weight votes from sparse cells.
_SMOOTHING_COUNT = 2


@dataclass(frozen=True)
class CountryGridModel:
    """Predicts the most likely country for each one-degree cell (at most 64,800 cells).

    Grids at several resolutions each cast a vote, weighted by the top country's share of the cell. Fine
    cells resolve borders in dense areas, and coarse cells provide coverage in sparse ones.
    """

    votes: DataFrame

    @classmethod
    def fit(cls, train_df: DataFrame) -> CountryGridModel:
        """Fit the model on rows with both coordinates and a ``location_country``."""
        counts_df = (
            _with_cell(train_df).groupBy("south", "west", "location_country").count()
        )
        grid_counts_df = (
            _explode_grid_cells(counts_df)
            .groupBy("grid_cell", "location_country")
            .agg(F.sum("count").alias("count"))
        )
        votes_df = grid_counts_df.groupBy("grid_cell").agg(
            F.max(F.struct("count", "location_country"))["location_country"].alias(
                "predicted_country"
            ),
            (F.max("count") / (F.sum("count") + _SMOOTHING_COUNT)).alias("weight"),
        )
        return cls(materialize(votes_df, "country-votes"))

    def predict(self, users_df: DataFrame) -> DataFrame:
        """Add ``predicted_country``, which is null only if the training set was empty."""
        user_cells_df = _with_cell(users_df)
        cell_predictions_df = (
            _explode_grid_cells(user_cells_df.select("south", "west").distinct())
            .join(self.votes, "grid_cell")
            .groupBy("south", "west", "predicted_country")
            .agg(F.round(F.sum(F.col("weight") ** 2), 9).alias("weight"))
            .groupBy("south", "west")
            .agg(
                F.max(F.struct("weight", "predicted_country"))[
                    "predicted_country"
                ].alias("predicted_country")
            )
        )
        return user_cells_df.join(
            F.broadcast(cell_predictions_df), ["south", "west"], "left"
        ).drop("south", "west")


def impute_countries(detail_df: DataFrame) -> DataFrame:
    """Predict countries for holdout users and users without a country, training on the rest."""
    users_df = split_holdout_by_email(
        detail_df, "location_country", *_COORDINATE_COLUMNS
    ).filter(is_valid_coordinate(*map(F.col, _COORDINATE_COLUMNS)))
    is_train = ~F.col("held_out") & F.col("location_country").isNotNull()
    predictions_df = CountryGridModel.fit(users_df.filter(is_train)).predict(
        users_df.filter(~is_train)
    )
    return predictions_df.select(
        "id", F.col("location_country").alias("known_country"), "predicted_country"
    )


def evaluate_country_predictions(predictions_df: DataFrame) -> Row:
    """Return the evaluated count (``persons``) and ``accuracy`` for ``impute_countries`` output."""
    is_correct = (F.col("known_country") == F.col("predicted_country")).cast("int")
    return predictions_df.agg(
        F.count(is_correct).alias("persons"), F.avg(is_correct).alias("accuracy")
    ).first()


def _with_cell(df: DataFrame) -> DataFrame:
    south, west = degree_cell(*map(F.col, _COORDINATE_COLUMNS))
    return df.withColumns({"south": south, "west": west})


def _explode_grid_cells(cells_df: DataFrame) -> DataFrame:
    """Explode each one-degree cell into one row per grid, adding the enclosing ``grid_cell``."""
    grids = sorted(
        {
            (size, size * step // _GRID_SHIFTS)
            for size in _CELL_DEGREES
            for step in range(_GRID_SHIFTS)
        }
    )
    size, shift = F.col("grid")[0], F.col("grid")[1]
    edges = [coarsen_cell_edge(F.col(edge) + shift, size) for edge in ("south", "west")]
    exploded_df = cells_df.withColumn(
        "grid", F.explode(F.lit([list(grid) for grid in grids]))
    )
    return exploded_df.withColumn("grid_cell", F.array(size, shift, *edges)).drop(
        "grid"
    )
