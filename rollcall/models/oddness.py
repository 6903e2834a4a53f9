"""Scoring how unlike the stored users a profile is."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.dates import parse_date_prefix
from rollcall.operators.identity import deduplicate_by_email
from rollcall.operators.records import leaf_columns, with_parsed_record
from rollcall.schemas import DETAIL_COLUMNS, POSITION_COLUMNS
from rollcall.workspace import materialize, materialize_with_metric

# Traits are counted in this many hash buckets, which bounds the model that is broadcast.
_HASH_BUCKETS = 1 << 22

# Passwords play no part, so a detail table that was stored without them will do.
_SCORED_COLUMNS = [name for name in DETAIL_COLUMNS if name != "login_password"]


@dataclass(frozen=True)
class AnomalyModel:
    """How many stored persons show each trait, such as a title for their gender or a place for their country.

    A profile's score is the sum of its traits' surprisals in bits. ``threshold`` is the score that
    only a small share of the stored persons exceed.
    """

    counts: DataFrame
    population: int
    threshold: float | None = None

    @classmethod
    def fit(cls, detail: DataFrame, unusual_share: float = 0.01) -> AnomalyModel:
        """Learn from one row per email, so that an account cannot make itself ordinary by repetition."""
        columns = [name for name in _SCORED_COLUMNS if name != "email"]
        people = deduplicate_by_email(detail, F.col("email"), *columns).select(
            *_feature_buckets()
        )
        people, population = materialize_with_metric(people, "traits", F.count("*"))
        buckets = people.select(F.explode(F.array("*")).alias("bucket"))
        counts = materialize(buckets.groupBy("bucket").count(), "trait-counts")
        own_scores = cls(counts, population)._scores(people, [], counted_already=1)
        return cls(
            counts,
            population,
            own_scores.agg(F.percentile_approx("score", 1 - unusual_share)).first()[0],
        )

    def score(self, profiles: DataFrame, keys: Sequence[str]) -> DataFrame:
        """The ``keys`` of each flat profile with its score and the trait that adds most, without a shuffle."""
        # Behind a one-row generator, a constant column cannot turn its lookup into a cross join.
        buckets = profiles.select(
            *keys, F.inline(F.array(F.struct(*_feature_buckets())))
        )
        scores = self._scores(buckets, keys, counted_already=0)
        return scores.withColumn(
            "is_unusual", F.coalesce(F.col("score") > self.threshold, F.lit(False))
        )

    def score_messages(self, messages: DataFrame) -> DataFrame:
        """Score each message that holds a JSON object, under its position."""
        return self.score(
            with_parsed_record(messages)
            .filter("is_object")
            .select(*POSITION_COLUMNS, *leaf_columns()),
            POSITION_COLUMNS,
        )

    def _scores(
        self, rows: DataFrame, keys: Sequence[str], counted_already: int
    ) -> DataFrame:
        """All other columns are buckets. The joins that look them up share one broadcast of the counts."""
        for bucket in rows.drop(*keys).columns:
            rows = rows.join(
                F.broadcast(self.counts.toDF(bucket, f"{bucket}_count")), bucket, "left"
            )

        def surprisal(name: str, context: Column | None) -> Column:
            peers = (
                F.lit(self.population)
                if context is None
                else F.col(f"{name}_context_count")
            )
            peers, alike = (
                F.zeroifnull(count) + 1 - counted_already
                for count in (peers, f"{name}_value_count")
            )
            return F.greatest(F.log2(peers / alike), F.lit(0.0)).alias(name)

        traits = _feature_definitions()
        names = list(traits)
        bits = rows.select(
            *keys, *[surprisal(name, context) for name, (_, context) in traits.items()]
        )
        rarest = F.element_at(
            F.lit(names),
            F.array_position(F.array(*names), F.greatest(*names)).cast("int"),
        )
        return bits.select(
            *keys, sum(map(F.col, names)).alias("score"), rarest.alias("rarest_trait")
        )


def _feature_definitions() -> dict[str, tuple[Column, Column | None]]:
    """Each trait's value, and the context among whose persons that value is common or rare, if not among all."""
    anyone = None
    country = F.col("location_country")
    decade = F.floor(F.col("dob_age") / 10)
    map_cell = F.array(
        *[
            F.floor(F.col(f"coordinates_{axis}") / 15)
            for axis in ("latitude", "longitude")
        ]
    )
    email_form = F.regexp_replace(
        F.regexp_replace("email", "[a-z0-9._+-]+", "a"), "[A-Z][A-Za]*", "A"
    )
    year_of_record = F.year(parse_date_prefix("registered_date")) + F.col(
        "registered_age"
    ).cast("long")
    return {
        "missing_fields": (
            F.array(*[F.isnull(name) for name in _SCORED_COLUMNS]),
            anyone,
        ),
        "gender": (F.col("gender"), anyone),
        "title_for_gender": (F.col("name_title"), F.col("gender")),
        "age_for_title": (decade, F.col("name_title")),
        "years_registered_for_age": (F.floor(F.col("registered_age") / 10), decade),
        "registration_date": (year_of_record, anyone),
        "country": (country, anyone),
        "coordinates_for_country": (map_cell, country),
        "email_form": (email_form, anyone),
        "phone_length": (F.length("phone"), anyone),
        "street_length": (
            F.floor(F.log2(F.length("location_street_name") + 1)),
            anyone,
        ),
    }


def _feature_buckets() -> list[Column]:
    """For each trait, the bucket of its context, if it has one, and that of its value within the context."""

    def bucket(*parts: Column) -> Column:
        return F.pmod(F.xxhash64(*parts), F.lit(_HASH_BUCKETS))

    buckets = []
    for name, (value, context) in _feature_definitions().items():
        if context is not None:
            buckets.append(bucket(F.lit(name), context).alias(f"{name}_context"))
        buckets.append(
            bucket(F.lit(name), F.lit(context), F.lit("="), value).alias(
                f"{name}_value"
            )
        )
    return buckets
