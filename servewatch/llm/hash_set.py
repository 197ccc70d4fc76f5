"""A broadcast set of 64-bit hashes for map-side membership tests, using only DataFrame functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
)

from servewatch.llm.columns import temp_column_name
from servewatch.runtime.workspace import materialize

MAX_BROADCAST_BYTES = 128 * 2**20

# Size of one entry in a broadcast table: the row plus its index entry.
_BYTES_PER_ENTRY = 64


class HashSet:
    """A set built from a single-column DataFrame of hashes, with its broadcast size capped at ``max_bytes``.

    If the hashes do not fit, it falls back to a blocked Bloom filter of that size (Putze, Sanders and Singler,
    "Cache-, Hash- and Space-Efficient Bloom Filters", 2007). The filter holds four times as many hashes at a false
    positive rate of 1 in 150, which rises beyond that. There are no false negatives, so callers that verify their
    matches get exact results.
    """

    def __init__(self, hashes: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES):
        members = materialize(hashes.toDF("hash").distinct())
        self._n_slots = max(1, max_bytes // _BYTES_PER_ENTRY)
        self.is_exact = members.count() <= self._n_slots
        slots = members.select(
            self._slot(col("hash")).alias("slot"),
            _bloom_mask(col("hash")).alias("bits"),
        )
        self._table = (
            slots
            if self.is_exact
            else materialize(slots.groupBy("slot").agg(bit_or("bits").alias("bits")))
        )

    def with_membership(
        self, df: DataFrame, hash_value: Column, output_col: str
    ) -> DataFrame:
        """Add a boolean column that is false only if ``hash_value`` is null or not in the set. Does not shuffle."""
        hash_col = temp_column_name()
        slot_col = temp_column_name()
        bits_col = temp_column_name()
        lookup_df = broadcast(self._table.toDF(slot_col, bits_col))
        probed = df.withColumn(hash_col, hash_value).join(
            lookup_df, self._slot(col(hash_col)) == col(slot_col), "left"
        )
        is_member = col(bits_col).bitwiseOR(_bloom_mask(col(hash_col))) == col(bits_col)
        return probed.withColumn(output_col, is_member.eqNullSafe(True)).drop(
            hash_col, slot_col, bits_col
        )

    def split(self, df: DataFrame, hash_value: Column) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into the rows whose ``hash_value`` may be in the set and the remaining rows."""
        membership_col = temp_column_name()
        flagged = self.with_membership(df, hash_value, membership_col)
        return flagged.filter(membership_col).drop(membership_col), flagged.filter(
            ~col(membership_col)
        ).drop(membership_col)

    def _slot(self, hash_value: Column) -> Column:
        return (
            hash_value
            if self.is_exact
            else shiftrightunsigned(hash_value, 18) % self._n_slots
        )


def _bloom_mask(hash_value: Column) -> Column:
    """Build a 64-bit mask from three bit positions given by the lowest 18 bits of the hash."""
    bit_positions = (
        shiftright(hash_value, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    first, second, third = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in bit_positions
    )
    return first.bitwiseOR(second).bitwiseOR(third)
