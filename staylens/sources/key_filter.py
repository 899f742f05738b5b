"""A DataFrame-backed Bloom filter for pruning non-matching rows before a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.day_masks import bit_mask

# Maximum number of 64-bit words in the filter, which bounds the broadcast size.
MAX_WORDS = 1 << 20
# Above this key count, false positives would let most rows pass the filter.
MAX_KEYS = 24 * MAX_WORDS


def _bits(key_hash: Column) -> Column:
    """Build a mask of three bits chosen by the hash's high bits. The rest selects the word."""
    mask1, mask2, mask3 = (
        bit_mask(F.shiftright(key_hash, shift).bitwiseAND(63)) for shift in (46, 52, 58)
    )
    return mask1.bitwiseOR(mask2).bitwiseOR(mask3)


class KeyFilter:
    """A Bloom filter on about `key_count` keys that finds definite misses without a shuffle."""

    def __init__(self, keys_df: DataFrame, key_hash: Column, key_count: int):
        self._word = F.pmod(key_hash, F.lit(min(MAX_WORDS, 4 * key_count + 1)))
        self._bits = _bits(key_hash)
        keys_by_word = keys_df.groupBy(self._word.alias("_word"))
        self._words = keys_by_word.agg(F.bit_or(self._bits).alias("_bits"))

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `df` into possible matches and definite non-matches."""
        probed_df = df.join(
            F.broadcast(self._words), self._word == F.col("_word"), "left"
        )
        may_match = F.col("_bits").bitwiseAND(self._bits).eqNullSafe(self._bits)
        return tuple(
            probed_df.filter(condition).drop("_word", "_bits")
            for condition in (may_match, ~may_match)
        )
