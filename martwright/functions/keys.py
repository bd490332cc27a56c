"""Deterministic keys derived from row content, so they are stable across task retries and reruns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def composite_key(*columns: Column) -> Column:
    """Concatenate the columns with ``|``. A null becomes an empty string and keeps its position."""
    return F.concat_ws(
        "|", *[F.coalesce(column.cast("string"), F.lit("")) for column in columns]
    )


def surrogate_key(natural_key: Column) -> Column:
    """Hash ``natural_key`` to 64 bits, preserving nulls. Collisions are rare but possible, so audit for uniqueness."""
    return F.when(natural_key.isNotNull(), F.xxhash64(natural_key))


def content_hash_id(*columns: Column | str) -> Column:
    """Return a 32-digit hex id for a row without a key. Nulls, empty strings and column boundaries all affect it."""
    return F.substring(F.sha2(F.to_json(F.struct(*columns)), 256), 1, 32)
