"""Per-key aggregations and joins that stay parallel under data skew.

A stuck terminal or a placeholder phone number can create a hot key. Windows and joins on the key
alone would send all its rows to one task, so rows are either pre-aggregated map-side or split
into *salt buckets*, identified by key and salt. A key has at most a few buckets per shuffle
partition, regardless of its row count. Salts are row hashes, so task retries are deterministic.

``hot`` selects the keys to salt: all, none, or those found by ``detect_hot_keys``.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SALT = "_salt"
_CELLS_PER_PARTITION = 4
_KEY_BUCKETS = 4096

# An aggregate function that can merge its own partial results (sum, min or max), and its input.
AggregateSpec = tuple[Callable[[Column | str], Column], Column]


def build_sort_key(order_cols: Sequence[str]) -> Column:
    """Combine ``order_cols`` into one sort key. A single numeric column aggregates without a sort."""
    return F.col(order_cols[0]) if len(order_cols) == 1 else F.struct(*order_cols)


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    selected_df = df.groupBy(*keys).agg(
        agg_func(F.struct(*value_cols), build_sort_key(order_cols)).alias("_row")
    )
    return selected_df.select(*keys, "_row.*")


def get_first_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the first row for each key. Each task shuffles at most one row per key."""
    return _select_row_per_key(df, keys, order_cols, F.min_by)


def get_last_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the last row for each key. Each task shuffles at most one row per key."""
    return _select_row_per_key(df, keys, order_cols, F.max_by)


def subtract_distinct(df: DataFrame, seen_df: DataFrame) -> DataFrame:
    """Return the distinct rows of ``df`` that are not in ``seen_df``.

    Unlike ``subtract``, this needs only one shuffle and deduplicates map-side before it.
    """
    incoming_df = df.withColumn("_seen", F.lit(False))
    existing_df = seen_df.select(*df.columns, F.lit(True).alias("_seen"))
    merged_df = (
        incoming_df.union(existing_df)
        .groupBy(*df.columns)
        .agg(F.bool_or("_seen").alias("_seen"))
    )
    return merged_df.filter("NOT _seen").drop("_seen")


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def get_salt_bucket_count(df: DataFrame) -> int:
    """Return the number of salt buckets per hot key under the current session configuration."""
    return shuffle_partitions(df) * _CELLS_PER_PARTITION


def detect_hot_keys(df: DataFrame, keys: Sequence[Column | str]) -> Column:
    """Return a predicate matching every key too large for one salt bucket, with few false positives.

    A single pass counts rows in a fixed number of key hash buckets. Operators use the predicate
    to skip the extra shuffles for all other keys. It affects query plans, never results.
    """
    bucket = F.pmod(F.xxhash64(*keys), F.lit(_KEY_BUCKETS))
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    threshold = sum(bucket_sizes.values()) * (
        1 / _KEY_BUCKETS + 1 / get_salt_bucket_count(df)
    )
    hot_buckets = sorted(
        bucket_id for bucket_id, size in bucket_sizes.items() if size > threshold
    )
    return bucket.isin(hot_buckets) if hot_buckets else F.lit(False)


def add_salt(
    df: DataFrame,
    spread: Sequence[str],
    hot: Column | bool = True,
    num_buckets: int | None = None,
) -> DataFrame:
    """Add a ``SALT`` column by hashing the ``spread`` columns, which should vary within a key.

    Pass the same ``num_buckets`` to calls whose salts must match, since the session configuration
    can change between them.
    """
    salt = F.pmod(F.xxhash64(*spread), F.lit(num_buckets or get_salt_bucket_count(df)))
    return df.withColumn(SALT, F.when(F.lit(hot), salt).otherwise(0))


def compute_key_totals_per_bucket(
    df: DataFrame, keys: Sequence[str], **aggregates: AggregateSpec
) -> DataFrame:
    """Return one row per salt bucket of a salted ``df``, with aggregates over the entire key."""
    bucket_totals = df.groupBy(*keys, SALT).agg(
        *(agg_func(value).alias(name) for name, (agg_func, value) in aggregates.items())
    )
    key_window = Window.partitionBy(*keys)
    return bucket_totals.withColumns(
        {
            name: agg_func(name).over(key_window)
            for name, (agg_func, _) in aggregates.items()
        }
    )


def with_key_totals(
    df: DataFrame,
    keys: Sequence[str],
    spread: Sequence[str],
    hot: Column | bool = True,
    **aggregates: AggregateSpec,
) -> DataFrame:
    """Add per-key aggregates to each row, like a window over ``keys``. Keys must not be null.

    Aggregates for ``hot`` keys are joined back by salt bucket. All other keys use a plain window.
    """
    hot, salted_keys = F.lit(hot), [*keys, SALT]
    df = add_salt(df, spread, hot)
    hot_key_totals = compute_key_totals_per_bucket(df.filter(hot), keys, **aggregates)
    joined_df = df.join(
        hot_key_totals.select(*salted_keys, F.struct(*aggregates).alias("_hot")),
        salted_keys,
        "left",
    )
    bucket_window = Window.partitionBy(*salted_keys)
    return joined_df.withColumns(
        {
            name: F.when(hot, F.col("_hot")[name]).otherwise(
                agg_func(value).over(bucket_window)
            )
            for name, (agg_func, value) in aggregates.items()
        }
    ).drop(SALT, "_hot")


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    spread: Sequence[str],
    how: str,
    hot: Column | bool = True,
) -> DataFrame:
    """Inner or left join, salting the ``hot`` keys of ``left``.

    ``right`` should have few rows per key. Its rows are replicated only to the salt buckets that
    their key occupies in ``left``, so non-skewed keys do not fan out.
    """
    hot = F.lit(hot)
    left = add_salt(left, spread, hot)
    replicated_df = (
        left.filter(hot)
        .select(*keys, SALT)
        .distinct()
        .join(right.filter(hot), list(keys))
    )
    salted_right = replicated_df.unionByName(
        right.filter(~hot).withColumn(SALT, F.lit(0))
    )
    return left.join(salted_right, [*keys, SALT], how).drop(SALT)


def left_join_nullable_key(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left join on a nullable key whose non-null values are unique.

    Null keys never match and would all be shuffled to one task, so they bypass the join.
    """
    joined_df = left.filter(F.col(key).isNotNull()).join(right, key, "left")
    return joined_df.unionByName(
        left.filter(F.col(key).isNull()), allowMissingColumns=True
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner, left, semi or anti join using null-safe equality on ``keys``."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(
        right.withColumnsRenamed(right_aliases), join_conditions, how
    ).drop(*right_aliases.values())
