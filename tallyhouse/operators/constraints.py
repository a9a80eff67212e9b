"""Table constraints as operators, since files enforce none and a database fails whole writes."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.operators.keyed import (
    SALT,
    build_sort_key,
    add_salt,
    compute_key_totals_per_bucket,
)

REPEATED = "repeated"


def conform_to_schema(
    rows: DataFrame, schema: StructType, defaults: Mapping[str, int]
) -> DataFrame:
    """``rows`` in the shape of a table. An omitted column takes its default; a null stays null."""
    given = set(rows.columns)
    return rows.select(
        *(
            (
                F.col(column.name)
                if column.name in given
                else F.lit(defaults.get(column.name))
            )
            .cast(column.dataType)
            .alias(column.name)
            for column in schema
        )
    )


def first_arrival_wins(
    rows: DataFrame,
    key: str,
    order: Sequence[str],
    taken: DataFrame | None = None,
    taken_reason: str = "taken",
) -> DataFrame:
    """Enforce a unique key, and tell every row that loses why it does.

    ``rows`` carry a ``reason`` from their row-level checks, and ``order`` identifies each. A row
    that already has a reason keeps it and does not use up its key. Of the others, those whose
    key is in ``taken`` get ``taken_reason``, and all but the first of a key get ``REPEATED``,
    with the position of that first row in ``winner``. Null keys never clash.
    """
    rows = add_salt(rows, order)
    return resolve_key_conflicts(
        rows, find_key_conflicts(rows, key, order, taken, taken_reason), key, order
    )


def find_key_conflicts(
    rows: DataFrame,
    key: str,
    order: Sequence[str],
    taken: DataFrame | None,
    taken_reason: str,
) -> DataFrame:
    """The cells of ``salted`` rows whose key is taken or comes twice, with the key's winner."""
    contenders = rows.filter(F.col("reason").isNull() & F.col(key).isNotNull())
    cells = compute_key_totals_per_bucket(
        contenders,
        [key],
        winner=(F.min, build_sort_key(order)),
        _rows=(F.sum, F.lit(1)),
    )
    if taken is None:
        cells = cells.withColumn("_taken", F.lit(None).cast("string"))
    else:
        held = taken.select(key, F.lit(taken_reason).alias("_taken")).dropna()
        cells = cells.join(held, key, "left")
    return cells.filter(F.col("_taken").isNotNull() | (F.col("_rows") > 1)).drop(
        "_rows"
    )


def resolve_key_conflicts(
    rows: DataFrame, contested: DataFrame, key: str, order: Sequence[str]
) -> DataFrame:
    """Join ``contested_cells`` back to ``salted`` rows, and give the losers their ``reason``."""
    outrun = F.when(build_sort_key(order) != F.col("winner"), REPEATED)
    return (
        rows.join(contested, [key, SALT], "left")
        .withColumn("reason", F.coalesce("reason", "_taken", outrun))
        .withColumn("winner", F.when(F.col("reason") == REPEATED, F.col("winner")))
        .drop(SALT, "_taken")
    )
