"""Join helpers that avoid shuffling wide rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

BROADCAST_BYTES = 64 << 20
# Maximum number of 64-bit words (one per row) in the `prefilter_by_bitmap` bitmap.
_BITMAP_WORDS = 1 << 21


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Add a broadcast hint to a materialized numeric DataFrame if its estimated size is at most `max_bytes`.

    Spark's auto-broadcast threshold ignores the other side of the join. When that side holds full texts, a much
    larger broadcast is still cheaper than a shuffle.
    """
    if not all(
        isinstance(field.dataType, NumericType | BooleanType) for field in df.schema
    ):
        raise TypeError(
            f"A row count does not bound the size of {df.schema.simpleString()}."
        )
    return (
        F.broadcast(df) if df.count() * 8 * (len(df.columns) + 1) <= max_bytes else df
    )


def prefilter_by_bitmap(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose `key` is in `keys_df`, plus some false positives, without shuffling `df`.

    The keys are hashed into a fixed-size bitmap (a single-hash Bloom filter), and only its non-zero words are
    broadcast. With ten million keys, the false positive rate is about 1 in 14. Callers should narrow the remaining
    rows and then apply an exact join.
    """
    word_index = F.pmod(F.shiftright(F.xxhash64(key), 6), F.lit(_BITMAP_WORDS))
    bit_mask = F.call_function(
        "shiftleft",
        F.lit(1).cast("long"),
        F.pmod(F.xxhash64(key), F.lit(64)).cast("int"),
    )
    bitmap = keys_df.groupBy(word_index.alias("_filter_word")).agg(
        F.bit_or(bit_mask).alias("_filter_bits")
    )
    is_set = (word_index == F.col("_filter_word")) & (
        bit_mask.bitwiseAND(F.col("_filter_bits")) != 0
    )
    return df.join(F.broadcast(bitmap), is_set, "left_semi")
