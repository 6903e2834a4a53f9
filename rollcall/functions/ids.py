"""Expressions for message keys and row identifiers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UUID_LENGTH = 36
_UUID_HYPHEN_POSITIONS = (9, 14, 19, 24)


def message_key(uuid: Column | str, email: Column | str) -> Column:
    """Concatenate the login UUID and email without a separator. Return null if either is null."""
    return F.concat(uuid, email)


def extract_email_from_key(key: Column | str) -> Column:
    """Extract the email from a message key, the only user information available in a tombstone."""
    return F.substr(key, F.lit(UUID_LENGTH + 1))


def key_checksum() -> Column:
    """Return the message key's CRC32, which is taken modulo the partition count to assign a partition."""
    return F.crc32("msg_key")


def md5_uuid(text: Column | str) -> Column:
    """Return the MD5 hash of a string, formatted as a UUID."""
    uuid = F.md5(text)
    for position in _UUID_HYPHEN_POSITIONS:
        uuid = F.overlay(uuid, F.lit("-"), position, 0)
    return uuid


def position_id() -> Column:
    """Derive an ID from the message's topic, partition and offset, so it is stable across replays."""
    return md5_uuid(F.concat_ws(":", "topic", "msg_partition", "msg_offset"))


def content_digest(*column_names: str) -> Column:
    """Hash binary columns with SHA-256. A length prefix disambiguates nulls, empty values and column boundaries."""
    length_prefix = F.concat_ws(
        ":",
        *[F.coalesce(F.length(name), F.lit(-1)) for name in column_names],
        F.lit("")
    )
    contents = [F.coalesce(name, F.lit(b"")) for name in column_names]
    return F.unhex(F.sha2(F.concat(length_prefix.cast("binary"), *contents), 256))
