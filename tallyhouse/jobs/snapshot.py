"""Copy an entire store and verify the copy with row counts and checksums."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.hashing import md5_to_long, row_hash
from tallyhouse.schemas import TableSpec
from tallyhouse.session import run_concurrently
from tallyhouse.sources.store import TABLE_SPECS, Store


class CopyMismatchError(RuntimeError):
    """Raised when a copied table differs from its source."""


def _checksum(column: Column) -> Column:
    """Sum exactly as a decimal, since a long would overflow after about four billion rows."""
    return F.coalesce(F.sum(column.cast("decimal(18, 0)")), F.lit(0))


def _copy_table(source: Store, target: Store, spec: TableSpec) -> None:
    source_df = source.table(spec).read().select(*spec.schema.names)
    target.table(spec).replace(source_df)
    target_df = target.table(spec).read().select(*spec.schema.names)
    combined_df = source_df.withColumn("side", F.lit(1)).union(
        target_df.withColumn("side", F.lit(-1))
    )
    signed_hash = F.col("side") * F.shiftrightunsigned(row_hash(source_df.columns), 32)
    count_diff, checksum_diff = combined_df.agg(
        F.sum("side"), _checksum(signed_hash)
    ).first()
    if count_diff or checksum_diff:
        raise CopyMismatchError(f"the copy of {spec.name} differs from its source")


def copy_store(spark: SparkSession, source: Store, target: Store) -> None:
    """Overwrite the target's tables with the source's, then re-read and compare both.

    Raises ``CopyMismatchError`` if the row counts or the checksums over all columns differ.
    """
    target.create()
    run_concurrently(
        spark, *(partial(_copy_table, source, target, spec) for spec in TABLE_SPECS)
    )


def compute_control_totals(
    store: Store, checksum_type: str = "decimal(28, 0)"
) -> DataFrame:
    """Return each table's row count, distinct id count and id checksum.

    The checksum is reproducible in any SQL engine. Fails if it overflows ``checksum_type``.
    """

    def compute_table_totals(spec: TableSpec) -> DataFrame:
        df = store.table(spec).read()
        checksum = _checksum(md5_to_long(F.col(spec.key))).try_cast(checksum_type)
        overflow_error = F.raise_error(
            F.lit(f"the checksum of {spec.name} is no {checksum_type}")
        )
        return df.agg(
            F.lit(spec.name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_distinct(spec.key).alias("distinct_ids"),
            F.coalesce(checksum, overflow_error).alias("id_checksum"),
        )

    return reduce(DataFrame.union, map(compute_table_totals, TABLE_SPECS))
