"""Identifiers, deterministic random values and timestamps shared across the pipeline."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    concat_ws,
    lit,
    sha2,
    substring,
    to_json,
    xxhash64,
)

DEFAULT_SEED = 42

# SQL for the current UTC time as a timestamp_ntz, regardless of the session time zone.
UTC_NOW = "convert_timezone('UTC', localtimestamp())"


def record_id(*key_cols: Column) -> Column:
    """Hash the columns that locate a record in its source into a UUID-formatted ID.

    The ID must be deterministic so that it stays the same across task retries and batch replays.
    """
    digest = sha2(to_json(array(*(col.cast("string") for col in key_cols))), 256)
    uuid_segments = ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))
    return concat_ws(
        "-", *(substring(digest, start, length) for start, length in uuid_segments)
    )


def seeded_hash(key: Column | str, seed: int = DEFAULT_SEED) -> Column:
    """Return a uniform 64-bit hash of the key and seed, independent of partitioning."""
    return xxhash64(lit(seed), key)


def seeded_uniform(key: Column | str, salt: str) -> Column:
    """Hash the key to a deterministic uniform value in [0, 1]. Different salts give independent values."""
    return xxhash64(lit(salt), key) / 2.0**64 + 0.5


def serving_name(model_name: Column, data_version: Column, suffix: Column) -> Column:
    """Build a model's serving name, such as `rfc-version3-id`."""
    return concat(
        model_name, lit("-version"), data_version.cast("string"), lit("-"), suffix
    )
