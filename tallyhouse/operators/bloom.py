"""A distributed Bloom filter, stored as a DataFrame so that it need not fit on one machine.

It is a blocked filter (Putze et al., "Cache-, Hash- and Space-Efficient Bloom Filters", 2007):
an id sets eight bits, all in one row of four 64-bit words. It is built with an aggregation and
probed with an equi-join. At two bytes per id, the false positive rate is about 1 in 700.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.checks import any_of
from tallyhouse.operators import footprint
from tallyhouse.operators.keyed import salted_join

IDS_PER_BLOCK = 16

_WORD_COLUMNS = ("word_0", "word_1", "word_2", "word_3")
_BROADCAST_BYTES_PER_BLOCK = 64


def _block_index(key: str, num_blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(num_blocks))


def _bit_masks(key: str) -> dict[str, Column]:
    """Build a two-bit mask per word, taking each position from six bits of a second key hash."""
    key_hash = F.xxhash64(F.lit("bits"), key)

    def select_bit(index: int) -> Column:
        position = F.shiftright(key_hash, 6 * index).bitwiseAND(63).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("long"), position)

    return {
        word: select_bit(2 * i).bitwiseOR(select_bit(2 * i + 1))
        for i, word in enumerate(_WORD_COLUMNS)
    }


def build_bloom_filter(members: DataFrame, key: str) -> DataFrame:
    """Build a Bloom filter on column ``key``. Each row holds the block count in ``blocks``."""
    num_blocks = max(1, math.ceil(members.count() / IDS_PER_BLOCK))
    return (
        members.groupBy(_block_index(key, num_blocks).alias("block"))
        .agg(*(F.bit_or(mask).alias(word) for word, mask in _bit_masks(key).items()))
        .withColumn("blocks", F.lit(num_blocks).cast("long"))
    )


def filter_definitely_absent(
    df: DataFrame, bloom: DataFrame, key: str, spread: str
) -> DataFrame:
    """Return the rows whose key is null or definitely not in the Bloom filter.

    A small enough filter is broadcast. A larger one uses a salted join, with hot keys salted
    by the ``spread`` column.
    """
    metadata = bloom.select("blocks").first()
    if metadata is None:
        return df
    probes = df.withColumn("block", _block_index(key, metadata.blocks))
    words = bloom.select("block", *_WORD_COLUMNS)
    if metadata.blocks * _BROADCAST_BYTES_PER_BLOCK <= footprint.BROADCAST_BYTES:
        probed = probes.join(F.broadcast(words), "block", "left")
    else:
        probed = salted_join(probes, words, ["block"], [spread], "left")
    bits_unset = (
        ~F.col(word).bitwiseAND(mask).eqNullSafe(mask)
        for word, mask in _bit_masks(key).items()
    )
    return probed.filter(F.col(key).isNull() | any_of(bits_unset)).select(*df.columns)
