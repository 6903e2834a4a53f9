"""Demographic and geographic aggregations over flat detail rows.

Each function aggregates first, so its windows run over groups such as ages or months instead of raw rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.dates import parse_date_prefix
from rollcall.functions.geo import coarsen_cell_edge, degree_cell, is_valid_coordinate
from rollcall.functions.text import normalize_text
from rollcall.operators.summary import summarize, with_country_and_age
from rollcall.schemas import PLAUSIBLE_AGE_RANGE

_COLUMN_ALIASES = {
    "location_country": "country",
    "location_city": "city",
    "dob_age": "age",
}


def rollup_by_place(detail: DataFrame) -> DataFrame:
    """Compute count and mean age by city, by country and overall. ``rollup_level`` distinguishes nulls from subtotals."""
    city_stats = _aggregate_ages(
        detail.withColumnsRenamed(_COLUMN_ALIASES), "country", "city"
    )

    def aggregate_level(level: str, *keys: str) -> DataFrame:
        return (
            city_stats.groupBy(*keys)
            .agg(*_summary_aggregates())
            .select(F.lit(level).alias("rollup_level"), "*")
        )

    return (
        aggregate_level("city", "country", "city")
        .unionByName(aggregate_level("country", "country"), allowMissingColumns=True)
        .unionByName(aggregate_level("total"), allowMissingColumns=True)
    )


def age_pyramid(detail: DataFrame, band_years: int = 10) -> DataFrame:
    """Count each country's rows by age band and gender. Missing and implausible ages share a null band."""
    age = F.col("age")
    gender = normalize_text("gender")
    age_band = F.when(age.between(*PLAUSIBLE_AGE_RANGE), age - age % band_years)
    return (
        detail.withColumnsRenamed(_COLUMN_ALIASES)
        .groupBy("country", age_band.alias("age_band"))
        .agg(
            F.count_if(gender == "female").alias("female_count"),
            F.count_if(gender == "male").alias("male_count"),
            F.count("*").alias("rows"),
        )
        .withColumn(
            "other_count", F.col("rows") - F.col("female_count") - F.col("male_count")
        )
        .withColumn(
            "band_share",
            F.col("rows") / F.sum("rows").over(Window.partitionBy("country")),
        )
        .drop("rows")
    )


def top_cities(detail: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` cities by row count in each country.

    Country totals are joined after ranking, which lets Spark apply the top-N limit within each task
    before shuffling by country.
    """
    with_location = detail.withColumnsRenamed(_COLUMN_ALIASES).dropna(
        subset=["country", "city"]
    )
    rank_window = Window.partitionBy("country").orderBy(F.desc("user_count"), "city")
    share = F.col("user_count") / F.col("count")
    return (
        summarize(with_location, "country", "city")
        .withColumn("city_rank", F.row_number().over(rank_window))
        .filter(F.col("city_rank") <= top_n)
        .join(with_location.groupBy("country").count(), "country")
        .select(
            "country",
            "city_rank",
            "city",
            "user_count",
            share.alias("country_share"),
            "avg_age",
        )
    )


def age_distribution(detail: DataFrame) -> DataFrame:
    """Compute each country's exact age quartiles, range, mean and standard deviation from a histogram."""
    age = F.col("age")
    frequency = F.col("count")
    total = F.col("age_count")
    country_window = Window.partitionBy("country")
    with_age = detail.withColumnsRenamed(_COLUMN_ALIASES).filter(age.isNotNull())
    histogram = (
        with_age.groupBy("country", "age")
        .count()
        .withColumns(
            {
                "age_count": F.sum(frequency).over(country_window),
                "avg_age": F.sum(age.cast("double") * frequency).over(country_window)
                / F.sum(frequency).over(country_window),
                "at_most": F.sum(frequency).over(country_window.orderBy(age)),
            }
        )
    )

    def quantile(probability: float) -> Column:
        position = (total - 1) * probability
        lower = F.min(F.when(F.col("at_most") > F.floor(position), age)).cast("double")
        upper = F.min(F.when(F.col("at_most") > F.ceil(position), age))
        return lower + (upper - lower) * (position - F.floor(position))

    sum_squared_deviations = F.sum(frequency * (age - F.col("avg_age")) ** 2)
    return histogram.groupBy("country", "age_count").agg(
        F.min(age).alias("min_age"),
        quantile(0.25).alias("p25_age"),
        quantile(0.5).alias("median_age"),
        quantile(0.75).alias("p75_age"),
        F.max(age).alias("max_age"),
        F.any_value("avg_age").alias("avg_age"),
        F.sqrt(F.try_divide(sum_squared_deviations, total - 1)).alias("stddev_age"),
    )


def monthly_registrations(detail: DataFrame) -> DataFrame:
    """Count registrations by country and month, with a running total. Unparseable dates share a null month."""
    month = F.trunc(parse_date_prefix("registered_date"), "month")
    valid_date_count = F.when(
        F.col("registered_month").isNotNull(), F.col("user_count")
    )
    cumulative_window = Window.partitionBy("country").orderBy(
        F.asc_nulls_first("registered_month")
    )
    return (
        detail.withColumnsRenamed(_COLUMN_ALIASES)
        .groupBy("country", month.alias("registered_month"))
        .agg(F.count("*").alias("user_count"))
        .withColumn("running_count", F.sum(valid_date_count).over(cumulative_window))
    )


def grid_density(
    detail: DataFrame, cell_degrees: Sequence[int] = (1, 5, 30)
) -> DataFrame:
    """Compute count and mean age per grid cell at each size, rolled up from a single one-degree aggregation."""
    coordinates = F.col("coordinates_latitude"), F.col("coordinates_longitude")
    south, west = degree_cell(*coordinates)
    with_coordinates = detail.withColumnsRenamed(_COLUMN_ALIASES).filter(
        is_valid_coordinate(*coordinates)
    )
    cell_size = F.col("cell_degrees")
    return (
        _aggregate_ages(with_coordinates, south.alias("south"), west.alias("west"))
        .withColumn("cell_degrees", F.explode(F.lit(list(cell_degrees))))
        .groupBy(
            cell_size,
            coarsen_cell_edge(F.col("south"), cell_size).alias("cell_south"),
            coarsen_cell_edge(F.col("west"), cell_size).alias("cell_west"),
        )
        .agg(*_summary_aggregates())
    )


def distribution_shift(detail: DataFrame, messages: DataFrame) -> DataFrame:
    """Compare each country's share of rows and age distribution between the detail table and the log.

    ``age_distance`` is the Kolmogorov-Smirnov statistic of the two age distributions.
    """
    stored = detail.withColumnsRenamed(_COLUMN_ALIASES).select(
        "country", "age", F.lit(True).alias("is_stored")
    )
    logged = with_country_and_age(messages).select(
        "country", "age", F.lit(False).alias("is_stored")
    )
    histogram = (
        stored.unionByName(logged)
        .groupBy("country", "age")
        .agg(
            F.count_if("is_stored").alias("stored"),
            F.count_if(~F.col("is_stored")).alias("logged"),
        )
    )

    def compute_age_cdf(count_column: str) -> Column:
        age_count = F.sum(F.when(F.col("age").isNotNull(), F.col(count_column)))
        country_window = Window.partitionBy("country")
        return F.try_divide(
            age_count.over(country_window.orderBy("age")),
            age_count.over(country_window),
        )

    def compute_share(count_column: str, df: DataFrame) -> Column:
        return F.coalesce(
            F.try_divide(count_column, df.agg(F.count("*")).scalar()), F.lit(0.0)
        )

    return (
        histogram.withColumn(
            "distance", F.abs(compute_age_cdf("stored") - compute_age_cdf("logged"))
        )
        .groupBy("country")
        .agg(
            F.sum("stored").alias("stored"),
            F.sum("logged").alias("logged"),
            F.max("distance").alias("distance"),
        )
        .select(
            "country",
            compute_share("stored", detail).alias("stored_share"),
            compute_share("logged", messages).alias("log_share"),
            F.col("distance").alias("age_distance"),
        )
    )


def _aggregate_ages(df: DataFrame, *keys: Column | str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count("*").alias("rows"),
        F.count("age").alias("age_count"),
        F.sum("age").alias("age_sum"),
    )


def _summary_aggregates() -> list[Column]:
    return [
        F.coalesce(F.sum("rows"), F.lit(0)).alias("user_count"),
        F.try_divide(F.sum("age_sum"), F.sum("age_count")).alias("avg_age"),
    ]
