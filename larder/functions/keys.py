"""Surrogate keys and row comparison."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def surrogate_key(natural_key: Column | str) -> Column:
    """Return the MD5 of a natural key in lower-case hexadecimal, or null for a null key."""
    return F.md5(natural_key)


def version_key(natural_key: Column | str, valid_from: Column | str) -> Column:
    """Return a key for one version of an entity, independent of the session time zone."""
    return F.md5(F.concat_ws("@", natural_key, F.unix_micros(valid_from)))


def fingerprint(columns: Sequence[Column | str]) -> Column:
    """Hash the columns with SHA-256, so rows can be compared without shuffling long strings."""
    string_columns = [
        (F.col(value) if isinstance(value, str) else value).cast("string")
        for value in columns
    ]
    # Length-prefix each value so that different rows never have the same encoding.
    encoded = [
        F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("null"))
        for text in string_columns
    ]
    return F.unhex(F.sha2(F.concat(*encoded), 256))


def generate_unused_ids(existing_df: DataFrame, id_column: str) -> Column:
    """Generate unique ids greater than any in ``existing_df``. They are non-deterministic, so materialize before reuse."""
    max_id = existing_df.agg(F.coalesce(F.max(id_column), F.lit(0))).scalar()
    return max_id + 1 + F.monotonically_increasing_id()
