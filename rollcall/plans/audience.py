"""Reports on user demographics, locations and identities, and how they change over time."""

from pyspark.sql import DataFrame, SparkSession

from rollcall.operators import demographics, identity, profiles, sketches, summary
from rollcall.operators.records import flatten
from rollcall.plans.outputs import stored
from rollcall.sources.tables import DETAIL, DOCUMENTS, MESSAGES


def summary_history_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute end-of-day snapshots of the country summary, since the summary table keeps no history.

    From its first appearance, a country has a row for every day in the log, even if it has no new messages.
    """
    return summary.build_daily_summary_history(MESSAGES.read(spark, data_dir))


def canonical_country_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the country summary with spelling variants merged under the most frequent one.

    The standard summary undercounts a country whose name varies in case, surrounding spaces or
    Unicode normalization.
    """
    parsed_messages = summary.with_country_and_age(MESSAGES.read(spark, data_dir))
    return summary.merge_country_spellings(
        summary.add_up(summary.to_signed_totals(parsed_messages))
    )


def distinct_user_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare distinct users with messages per country, to show how much duplicates distort the summary.

    A user is counted once in each country they reported, with the maximum age they reported there.
    """
    return summary.summarize_people(MESSAGES.read(spark, data_dir))


def rolling_distinct_users(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write a sketch per day and country, and use them to estimate daily and weekly distinct users.

    A week is a trailing seven-day window, including the current day. Sketches are mergeable, so the
    log is read only once.
    """
    daily_sketches = stored(
        sketches.build_daily_user_sketches(MESSAGES.read(spark, data_dir)),
        "user-sketches",
        target,
    )
    return sketches.estimate_rolling_users(daily_sketches)


def user_location_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 table of user locations for point-in-time queries.

    A version is valid until the user reports a different country or city, or is deleted.
    """
    return stored(
        profiles.location_history(MESSAGES.read(spark, data_dir)),
        "location-history",
        target,
    )


def population_history_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's end-of-day user count for days on which users entered or left it.

    This is the history of the live population table. Users enter by signing up or moving in, and leave
    by moving out or being deleted. Changes reverted on the same day are not reported.
    """
    return profiles.daily_population(MESSAGES.read(spark, data_dir))


def country_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count user moves by origin and destination country.

    Messages without a country are skipped, so they neither create nor mask a move.
    """
    return profiles.moves_between_countries(MESSAGES.read(spark, data_dir))


def user_return_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention cohorts: new users per day, and how many of them return on later days.

    A user is active on any day they have a message other than a tombstone.
    """
    return profiles.retention_cohorts(MESSAGES.read(spark, data_dir))


def location_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the count and mean age of stored documents at the global, country and city levels.

    ``rollup_level`` distinguishes subtotals from groups with a null country or city.
    """
    return demographics.rollup_by_place(flatten(DOCUMENTS.read(spark, data_dir)))


def registrations_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count registrations in the stored documents per country and month, with a running total.

    Dates that do not start with a valid YYYY-MM-DD get a null month and are excluded from the running total.
    """
    return demographics.monthly_registrations(flatten(DOCUMENTS.read(spark, data_dir)))


def age_gender_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each country's stored users by ten-year age band and gender, with each band's share.

    Missing and implausible ages are grouped in a null band.
    """
    return demographics.age_pyramid(DETAIL.read(spark, data_dir))


def top_cities_per_country(
    spark: SparkSession, data_dir: str, per_country: int = 5
) -> DataFrame:
    """Return each country's top cities by stored user count, with their share and mean age.

    Rows without a country or city are excluded. Ties are broken by city name.
    """
    return demographics.top_cities(DETAIL.read(spark, data_dir), per_country)


def age_distribution_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles and spread of stored ages per country, alongside the outlier-sensitive mean.

    Quartiles are interpolated between adjacent ages; the spread is the sample standard deviation.
    """
    return demographics.age_distribution(DETAIL.read(spark, data_dir))


def coordinate_grid_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute stored user count and mean age per grid cell of 1, 5 and 30 degrees, for a heat map.

    A cell is identified by its southwest corner. Invalid coordinates are excluded.
    """
    return demographics.grid_density(DETAIL.read(spark, data_dir))


def country_mix_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in the country and age distributions between the stored baseline period and the log.

    Returns each country's share of both datasets, and the Kolmogorov-Smirnov distance between its two
    age distributions.
    """
    return demographics.distribution_shift(
        DETAIL.read(spark, data_dir), MESSAGES.read(spark, data_dir)
    )


def near_duplicate_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of stored profiles that are likely the same person with different emails.

    Pairs match on country, city, first name and age, and their surnames have an edit distance of at most one.
    """
    return identity.find_near_duplicates(DETAIL.read(spark, data_dir))


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stored rows into identities, linked transitively by shared emails, usernames and phones.

    Each row gets its cluster's minimum ID and size. Empty values and the placeholder phone 0 never match.
    """
    return identity.find_linked_clusters(DETAIL.read(spark, data_dir))


def merged_identity_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each cluster from ``identity_clusters`` into a single deduplicated profile.

    The most complete row is the base record, and its missing fields are filled from the cluster's
    other rows. Passwords are excluded.
    """
    return identity.merge_cluster_profiles(DETAIL.read(spark, data_dir))
