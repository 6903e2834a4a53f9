"""String expressions for normalization, pseudonymization and partition labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_LABEL_LENGTH = 40


def decode_utf8(column_name: str) -> Column:
    """Decode a binary column as a UTF-8 string."""
    return F.col(column_name).cast("string")


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase a string for matching. Return null if the result is empty."""
    trimmed = F.trim(text)
    return F.when(trimmed != "", F.lower(trimmed))


def salted_hash(text: Column, salt: str) -> Column:
    """Pseudonymize a value with salted SHA-256. Hashes that use the same salt remain joinable."""
    return F.sha2(F.concat(F.lit(salt), text), 256)


def partition_label(text: Column | str) -> Column:
    """Build a readable ASCII partition directory name that is unique to each value.

    Spark writes nulls and empty strings to the same partition directory, and file systems may ignore
    case or normalize Unicode. The hash suffix prevents these collisions.
    """
    slug = F.substring(F.regexp_replace(text, "[^A-Za-z0-9]+", "_"), 1, _LABEL_LENGTH)
    return F.coalesce(F.concat(slug, F.lit("-"), F.md5(text)), F.lit("unknown"))
