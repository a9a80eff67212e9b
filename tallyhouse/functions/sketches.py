"""Fixed-size sketches for approximate distinct counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
_REGISTER_BITS = 14


def distinct_sketch(value: Column) -> Column:
    """Aggregate non-null values into a mergeable HyperLogLog sketch.

    Values are hashed first because the sketch would skip empty strings, which are valid IDs.
    """
    return F.hll_sketch_agg(
        F.when(value.isNotNull(), F.xxhash64(value)), _REGISTER_BITS
    )
