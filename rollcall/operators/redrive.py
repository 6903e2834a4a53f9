"""Repair quarantined messages by forward-filling values from the same user's earlier profile."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.operators.quality import usable_age, usable_country
from rollcall.operators.records import with_parsed_record
from rollcall.operators.sequences import Sequences
from rollcall.schemas import (
    MESSAGE_ORDER,
    POSITION_COLUMNS,
    USER_SCHEMA,
    prune_user_schema,
)

# Position of the donor, the message that supplied a repaired row's missing value. Both are null in all other rows.
DONOR_POSITION_COLUMNS = ["donor_partition", "donor_offset"]


def get_accepted_rows(validated: DataFrame) -> DataFrame:
    """Return the valid rows from ``with_rejection``, with parsed fields and without the raw payload."""
    null_donor_columns = dict.fromkeys(DONOR_POSITION_COLUMNS, F.lit(None).cast("long"))
    return (
        validated.filter(F.isnull("reason"))
        .drop("msg_value", "reason")
        .withColumns(null_donor_columns)
    )


def get_quarantined_rows(validated: DataFrame) -> DataFrame:
    """Return the rejected rows from ``with_rejection`` as raw messages with their rejection reason."""
    return validated.filter(F.isnotnull("reason")).drop(*USER_SCHEMA.names)


def repair_quarantined_messages(
    quarantine: DataFrame, accepted: DataFrame
) -> DataFrame:
    """Fill in messages missing only country or age from a donor, and return them in the ``accepted`` schema.

    The donor is the key's latest earlier message that was accepted without repair, unless the user was
    deleted in between. Only keys, positions, country and age are shuffled to find it.
    """
    donor_values = F.struct(*MESSAGE_ORDER, "location.country", "dob.age")
    candidates = accepted.filter(F.isnull("donor_offset")).select(
        "msg_key", *MESSAGE_ORDER, donor_values.alias("offer")
    )
    rejected = with_parsed_record(
        quarantine, prune_user_schema("location.country", "dob.age")
    )
    # A tombstone acts as a donor candidate with null values, which supersedes earlier candidates.
    events = rejected.filter(F.isnull("msg_value") | _is_repairable()).select(
        "msg_key",
        *MESSAGE_ORDER,
        F.when(F.isnull("msg_value"), donor_values).alias("offer")
    )
    all_messages = candidates.drop("offer").union(
        quarantine.select("msg_key", *MESSAGE_ORDER)
    )
    users = Sequences.sampled(all_messages, ["msg_key"], MESSAGE_ORDER)
    donors = users.with_running(
        candidates.union(events).filter(F.length("msg_key") > 0),
        "donor",
        F.col("offer"),
        F.max,
    )
    donors = donors.filter(F.isnull("offer") & F.isnotnull("donor.age")).select(
        *POSITION_COLUMNS, "donor"
    )

    def fill_from_donor(struct_name: str, field_name: str, is_valid: Column) -> Column:
        fields = {
            name: F.col(struct_name)[name]
            for name in USER_SCHEMA[struct_name].dataType.names
        }
        fields[field_name] = F.when(is_valid, fields[field_name]).otherwise(
            F.col("donor")[field_name]
        )
        return F.struct(*[value.alias(name) for name, value in fields.items()])

    updates = {
        "location": fill_from_donor("location", "country", usable_country()),
        "dob": fill_from_donor("dob", "age", usable_age()),
    }
    updates |= {
        column: F.col("donor")[name]
        for column, name in zip(DONOR_POSITION_COLUMNS, POSITION_COLUMNS)
    }
    return (
        with_parsed_record(quarantine.join(donors, POSITION_COLUMNS))
        .withColumns(updates)
        .select(*accepted.columns)
    )


def get_redrive_outcomes(quarantine: DataFrame, accepted: DataFrame) -> DataFrame:
    """Return the outcome of every message ever quarantined, assuming all possible repairs have been applied."""
    released = accepted.filter(F.isnotnull("donor_offset")).select(
        *POSITION_COLUMNS,
        F.lit("released").alias("outcome"),
        "location.country",
        "dob.age",
        *DONOR_POSITION_COLUMNS
    )
    outcome = (
        F.when(_is_repairable(), "no_donor").otherwise("beyond_repair").alias("outcome")
    )
    unrepaired = with_parsed_record(
        quarantine, prune_user_schema("location.country", "dob.age")
    ).select(*POSITION_COLUMNS, outcome)
    return released.unionByName(unrepaired, allowMissingColumns=True)


def _is_repairable() -> Column:
    return usable_country() | usable_age()
