"""Join fact rows with potentially skewed keys to a lookup table of unknown size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, AtomicType, BinaryType, DataType, StringType

from staylens.functions.rates import zero_if_null
from staylens.sources.key_filter import MAX_KEYS, KeyFilter
from staylens.sources.scratch import materialize

BROADCAST_BYTES = 32 * 1024 * 1024
MAX_HOT_KEYS = 100
SALT_BUCKETS = 512
_WORD_BYTES = 8


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType | BinaryType):
        return _WORD_BYTES + zero_if_null(F.octet_length(value)).cast("bigint")
    if isinstance(data_type, AtomicType):
        return F.lit(_WORD_BYTES).cast("bigint")
    if isinstance(data_type, ArrayType):
        sizes = F.transform(
            value, lambda element: _estimate_value_bytes(element, data_type.elementType)
        )
        return 3 * _WORD_BYTES + zero_if_null(
            F.aggregate(sizes, F.lit(0).cast("bigint"), lambda acc, x: acc + x)
        )
    raise TypeError(f"A column of type {data_type.simpleString()} cannot be measured")


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the in-memory size in bytes of a row of atomic and array columns."""
    return sum(
        (
            _estimate_value_bytes(F.col(field.name), field.dataType)
            for field in df.schema
        ),
        F.lit(_WORD_BYTES),
    )


def fits_broadcast(size_in_bytes: int) -> bool:
    """Return whether a table of this size is within the broadcast threshold."""
    return size_in_bytes <= BROADCAST_BYTES


class Lookup:
    """A materialized table with few rows per key, whose size determines the join strategy.

    The table is broadcast only if its uncompressed size fits `BROADCAST_BYTES`. Otherwise a shuffle
    join salts the fact side's hot keys by input partition ID, which also distributes exact
    duplicates. Only lookup rows for hot keys are replicated. For inner, semi and anti joins, a
    Bloom filter first excludes most unmatched rows from the shuffle.
    """

    def __init__(self, df: DataFrame):
        self.rows = materialize(df)
        stats = self.rows.agg(F.count("*"), zero_if_null(F.sum(estimate_row_bytes(df))))
        self.row_count, self.size_in_bytes = stats.first()

    def join_to(
        self, facts: DataFrame, join_keys: Sequence[str], how: str = "left"
    ) -> DataFrame:
        """Join `facts` (left side) to the lookup. Supports left, inner, left_semi and left_anti."""
        if fits_broadcast(self.size_in_bytes):
            return facts.join(F.broadcast(self.rows), list(join_keys), how)
        lookup_types = dict(self.rows.dtypes)
        key_hash = F.xxhash64(
            *[F.col(key).try_cast(lookup_types[key]) for key in join_keys]
        )
        if how == "left" or self.row_count > MAX_KEYS:
            return self._salted_join(facts, join_keys, key_hash, how)
        candidate_df, unmatched_df = KeyFilter(
            self.rows, key_hash, self.row_count
        ).split(facts)
        joined_df = self._salted_join(candidate_df, join_keys, key_hash, how)
        return joined_df.unionByName(unmatched_df) if how == "left_anti" else joined_df

    def _salted_join(
        self, facts: DataFrame, join_keys: Sequence[str], key_hash: Column, how: str
    ) -> DataFrame:
        hot_keys = facts.agg(
            F.call_function("approx_top_k", key_hash, F.lit(MAX_HOT_KEYS))
        ).first()[0]
        is_hot = key_hash.isin([entry.item for entry in hot_keys])
        fact_salt = F.when(
            is_hot, F.pmod(F.spark_partition_id(), F.lit(SALT_BUCKETS))
        ).otherwise(0)
        lookup_salts = F.sequence(
            F.lit(0), F.when(is_hot, SALT_BUCKETS - 1).otherwise(0)
        )
        salted_lookup = self.rows.withColumn("_salt", F.explode(lookup_salts))
        return (
            facts.withColumn("_salt", fact_salt)
            .join(salted_lookup, [*join_keys, "_salt"], how)
            .drop("_salt")
        )
