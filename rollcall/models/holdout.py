"""Split users into training and holdout sets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.operators.identity import deduplicate_by_email
from rollcall.workspace import materialize

# A user is held out if the MD5 of their email starts with one of these hex digits (about 3/16 of users).
_HELD_OUT_HASH_DIGITS = ("0", "1", "2")


def split_holdout_by_email(detail_df: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate by email and add a ``held_out`` flag.

    Splitting on the email hash prevents a user's duplicate rows from leaking between the training and
    holdout sets, and makes the split deterministic.
    """
    is_held_out = F.substring(F.md5("email"), 1, 1).isin(*_HELD_OUT_HASH_DIGITS)
    users_df = deduplicate_by_email(detail_df, F.col("email"), *columns).withColumn(
        "held_out", is_held_out
    )
    return materialize(users_df.drop("email"), "persons")
