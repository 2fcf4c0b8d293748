"""Many-to-one joins that handle skewed join keys by broadcasting or salting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfpulse.runtime.scratch import materialize, materialize_and_measure

MAX_BROADCAST_BYTES = 16 * 1024 * 1024
MAX_BROADCAST_ROWS = 500_000
ROWS_PER_SALT = 250_000
MAX_SALTED_KEYS = 100_000


class LookupTable:
    """A table with few rows per key, materialized and measured once for reuse across joins.

    Compressed size can greatly underestimate memory use, so broadcasts are also limited by row count.
    """

    def __init__(self, df: DataFrame) -> None:
        self.table, n_bytes = materialize_and_measure(df)
        self.is_small = (
            n_bytes <= MAX_BROADCAST_BYTES
            and self.table.coalesce(1).count() <= MAX_BROADCAST_ROWS
        )

    def join(
        self,
        df: DataFrame,
        join_keys: Sequence[str],
        how: str = "left",
        names: Sequence[str] = (),
    ) -> DataFrame:
        """Join ``df`` to the lookup table, first renaming the lookup columns to ``names`` if given."""
        lookup = self.table.toDF(*names) if names else self.table
        if self.is_small:
            return df.join(F.broadcast(lookup), list(join_keys), how)
        return salted_join(df, lookup, join_keys, how)


def join_lookup(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a lookup table with few rows per key.

    The lookup is materialized and measured. A small one is broadcast to avoid shuffling ``df``;
    a large one uses :func:`salted_join`. ``how`` is inner, left, left_semi or left_anti.
    """
    return LookupTable(lookup).join(df, join_keys, how)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Run a shuffle join that salts the hot keys of ``df`` and replicates their lookup rows for each salt.

    Only the most frequent keys are salted, which bounds the broadcast key list. A key beyond that limit joins
    unsalted and holds less than ``1 / MAX_SALTED_KEYS`` of the rows. The salt is derived from a row's values
    and input partition, so identical rows are also spread out and a retried task assigns the same salts.
    """
    key_hash = F.xxhash64(*join_keys).alias("_key_hash")
    hot_keys = materialize(
        df.groupBy(key_hash)
        .agg(F.ceil(F.count("*") / rows_per_salt).alias("_n_salts"))
        .filter(F.col("_n_salts") > 1)
        .orderBy(F.desc("_n_salts"), "_key_hash")
        .limit(MAX_SALTED_KEYS)
    )

    def with_salt_count(side: DataFrame) -> DataFrame:
        return (
            side.select("*", key_hash)
            .join(F.broadcast(hot_keys), "_key_hash", "left")
            .fillna({"_n_salts": 1})
        )

    hashable_cols = [
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    salt = F.pmod(
        F.hash(*hashable_cols).cast("long") + F.spark_partition_id(), "_n_salts"
    )
    salted = with_salt_count(df).select(*df.columns, salt.alias("_salt"))
    replicated_lookup = with_salt_count(lookup).select(
        *lookup.columns,
        F.explode(F.sequence(F.lit(0), F.col("_n_salts") - 1)).alias("_salt"),
    )
    return salted.join(replicated_lookup, [*join_keys, "_salt"], how).drop("_salt")
