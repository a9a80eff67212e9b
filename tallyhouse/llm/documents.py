"""Helpers for passing a document's input columns through an operator without name collisions."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

_INPUT_PREFIX = "row_"
# Approximate amount of text a task processes at a time, to bound its memory usage.
_SLICE_BYTES = 1 << 20


def doc_key() -> Column:
    """Build the non-null ``doc`` key, which identifies a document and sorts by id, nulls last.

    Rows are treated as the same document only if both their id and their text match.
    """
    is_id_null = F.col("doc_id").isNull().alias("unnamed")
    return F.struct(is_id_null, "doc_id", F.xxhash64("text").alias("digest")).alias(
        "doc"
    )


def pack_columns(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Rename all input columns to ``row_<name>`` to avoid collisions, and append ``columns``."""
    combined_df = docs.select("*", *columns)
    return combined_df.toDF(
        *(_INPUT_PREFIX + name for name in docs.columns),
        *combined_df.columns[len(docs.columns) :],
    )


def unpack_columns(df: DataFrame, **results: Column) -> DataFrame:
    """Restore the columns renamed by ``pack_columns``, then add or replace columns from ``results``."""
    input_columns = {
        name.removeprefix(_INPUT_PREFIX): F.col(f"`{name.replace('`', '``')}`")
        for name in df.columns
        if name.startswith(_INPUT_PREFIX)
    }
    columns = {
        name.lower(): value.alias(name)
        for name, value in [*input_columns.items(), *results.items()]
    }
    return df.select(*columns.values())


def fields(struct_col: str, *names: str) -> dict[str, Column]:
    """Return the given fields of a struct column, keyed by name."""
    return {name: F.col(struct_col)[name] for name in names}


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a batch into size-bounded slices of whole texts. An oversized text ends its slice."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // _SLICE_BYTES
    offsets = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(texts)]
    return map(slice, offsets, offsets[1:])


def make_text_udf(
    func: Callable[..., Iterable], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF from ``func(texts, *others)``, which returns one value per text.

    ``func`` receives Arrow arrays. The UDF is marked nondeterministic so that Spark evaluates it
    only once, no matter how often its result is referenced.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        chunks = (
            func(*(column[row_slice] for column in columns))
            for row_slice in text_slices(columns[0])
        )
        return pa.concat_arrays([pa.array(list(chunk), arrow_type) for chunk in chunks])

    return F.arrow_udf(apply_in_slices, spark_type).asNondeterministic()
