"""Bloom filter prefiltering, to avoid shuffling rows that cannot match a lookup.

Wide rows are expensive to shuffle, and a correction often affects only some of them. A Bloom filter on the lookup's
keys lets the rest skip the shuffle. Its size is capped: more keys mean more false positives, but never false negatives.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerflow.functions.text import is_true
from ledgerflow.operators.lookup import join_without_broadcast, join_skewed
from ledgerflow.sources.scratch import materialize

# A lookup with at most this many rows is safe to broadcast and not worth prefiltering.
FEW_KEYS = 50_000
# The Bloom filter is a broadcast table of 64-bit words, holding at most 8 MB of them.
KEYS_PER_WORD = 6
MAX_WORDS = 1 << 20


@dataclass(frozen=True)
class KeyPrefilter:
    """A Bloom filter that separates possible key matches from definite non-matches. Nulls compare as equal."""

    key: StructType
    size: int
    words: DataFrame

    @classmethod
    def of(cls, keys: DataFrame, count: int) -> KeyPrefilter:
        """Build a Bloom filter from ``keys``, sized for about ``count`` rows."""
        size = min(count // KEYS_PER_WORD + 1, MAX_WORDS)
        word_index, mask = _place(keys.schema, size)
        return cls(
            keys.schema,
            size,
            materialize(
                keys.groupBy(word_index.alias("_word")).agg(
                    F.bit_or(mask).alias("_bits")
                )
            ),
        )

    def part(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into possible matches and definite non-matches. Each result rescans the input."""
        word_index, mask = _place(self.key, self.size)
        joined = rows.join(
            F.broadcast(self.words), word_index == F.col("_word"), "left"
        )
        may_match = is_true(F.col("_bits").bitwiseAND(mask) == mask)
        return joined.filter(may_match).drop("_word", "_bits"), joined.filter(
            ~may_match
        ).drop("_word", "_bits")


def join_sparse(rows: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join materialized DataFrames like ``join_skewed``, shuffling only the rows that may have a match."""
    key_count = lookup.count()
    if key_count <= FEW_KEYS:
        return join_skewed(rows, lookup, keys)
    candidates, unmatched = KeyPrefilter.of(lookup.select(*keys), key_count).part(rows)
    return join_without_broadcast(candidates, lookup, keys).unionByName(
        unmatched, allowMissingColumns=True
    )


def _place(key: StructType, size: int) -> tuple[Column, Column]:
    """Return the Bloom filter word index for a row's key, and the mask of its three bits in that word."""
    # Equal values only have the same hash if they have the same type.
    key_hash = F.xxhash64(
        *(F.col(field.name).try_cast(field.dataType) for field in key)
    )
    first_bit, second_bit, third_bit = (
        F.call_function(
            "shiftleft",
            F.lit(1).cast("bigint"),
            F.shiftright(key_hash, shift).bitwiseAND(63).cast("int"),
        )
        for shift in (0, 6, 12)
    )
    return F.shiftrightunsigned(key_hash, 18) % size, first_bit.bitwiseOR(
        second_bit
    ).bitwiseOR(third_bit)
