"""Hash expressions. Sampling and checksums use MD5 so they can be reproduced outside Spark."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_to_long(text: Column) -> Column:
    """Return the first eight hex digits of the text's MD5 hash as a long."""
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def with_seed_prefix(seed: str, text: Column) -> Column:
    """Return ``seed:text`` for seeded hashing, treating null text as an empty string."""
    return F.concat(F.lit(f"{seed}:"), F.coalesce(text, F.lit("")))


def row_hash(columns: Sequence[str]) -> Column:
    """Hash a row. Null flags distinguish rows that have the same values in different columns."""
    return F.xxhash64(*columns, *map(F.isnull, columns))


def partition_label(text: Column) -> Column:
    """Convert free text to a short ASCII partition value.

    Raw text is unsafe as a directory name: it may be too long, and an empty partition value is
    read back as null. The slug keeps the value readable; the hash suffix avoids collisions.
    """
    slug = F.substring(F.regexp_replace(text, "[^A-Za-z0-9]+", "-"), 1, 40)
    return F.concat(slug, F.lit("-"), F.substring(F.md5(text), 1, 8))
