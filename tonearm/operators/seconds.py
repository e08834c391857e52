"""Join per-second counts to a DataFrame without shuffling it.

The lookup table grows with the time span rather than the number of events. Bit-packed, a few
years of counts are small enough to broadcast.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, call_function, col, expr, when

from tonearm.operators.joins import lookup_join
from tonearm.storage.scratch import materialize

# Each row packs a 16-second slot into four 64-bit words, each holding four 16-bit counters.
_SLOT_EXPR = "second >> 4 AS _slot"
_WORD_EXPR = "int((second >> 2) & 3) AS _word"
_SHIFT_EXPR = "int(second & 3) * 16 AS _shift"
_WORD_INDICES = range(4)
# Enough for one condition over two years of continuous activity, or about 300 MB as a hash table.
MAX_BROADCAST_SLOTS = 4_000_000


def with_per_second_counts(
    df: DataFrame, timestamps_df: DataFrame, **conditions: Column
) -> DataFrame:
    """Add a column per condition, counting the matching `timestamps_df` rows in the same `second`.

    `timestamps_df` must have at most one row per millisecond, so counters cannot overflow. As in
    an inner join, rows whose counts are all zero are dropped.
    """
    increment = expr("1L << _shift")
    packed_words = [
        F.sum(when(condition & (col("_word") == i), increment).otherwise(0)).alias(
            f"_{name}_{i}"
        )
        for name, condition in conditions.items()
        for i in _WORD_INDICES
    ]
    slots_df = materialize(
        _with_counter_position(timestamps_df).groupBy("_slot").agg(*packed_words),
        "counts-per-second",
    )
    if slots_df.count() * len(conditions) <= MAX_BROADCAST_SLOTS:
        joined_df = _with_counter_position(df).join(broadcast(slots_df), "_slot")
    else:
        joined_df = lookup_join(_with_counter_position(df), slots_df, ["_slot"])

    def unpack_counter(name: str) -> Column:
        word = array(*[f"_{name}_{i}" for i in _WORD_INDICES])[col("_word")]
        return (
            call_function("shiftright", word, col("_shift"))
            .bitwiseAND(0xFFFF)
            .alias(name)
        )

    counts_df = joined_df.select(*df.columns, *map(unpack_counter, conditions))
    return counts_df.filter(sum(map(col, conditions)) > 0)


def _with_counter_position(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", _SLOT_EXPR, _WORD_EXPR, _SHIFT_EXPR)
