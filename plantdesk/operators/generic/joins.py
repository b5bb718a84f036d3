"""Joins that handle skewed keys and null keys."""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from plantdesk.operators.generic.estimates import fits_broadcast, is_scan
from plantdesk.workspace import materialise

# A key is hot if it has at least half the rows of an average task, and at least this many.
MIN_HOT_KEY_ROWS = 500
# Salted keys are hash-partitioned, so many salts per task are needed to balance the load.
SALTS_PER_TASK = 48


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts`` to a ``lookup`` table with few rows per key; ``how`` is left or inner.

    The lookup table is broadcast if it is within the session's broadcast threshold. Otherwise, one
    pass over the join keys detects hot keys, and only those are salted, according to their
    frequency. This adds at most ``2 * SALTS_PER_TASK`` lookup rows per shuffle partition.

    Hot key detection never recomputes a join or aggregate. It scans ``keys_from``, the stored table
    the fact keys come from. Without one, ``facts`` is materialised first unless it is a plain scan.

    Salting hashes entire rows, so prune ``facts`` to the required columns first.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup):
        return facts.join(broadcast(lookup), keys, how)
    if keys_from is None or not is_scan(keys_from):
        keys_from = facts = facts if is_scan(facts) else materialise(facts, "facts")
    # Equal keys must have the same hash on both sides, even if one side has a wider type.
    key_hash = xxhash64(
        *(col(key).try_cast(facts.schema[key].dataType) for key in keys)
    )
    salt_counts = salts_per_hot_key(keys_from, key_hash)
    if not salt_counts:
        return facts.join(lookup, keys, how)
    salted_facts, replicated_lookup = _salt(facts, lookup, key_hash, salt_counts)
    return salted_facts.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def salts_per_hot_key(rows: DataFrame, key_hash: Column) -> dict[int, int]:
    """Return the salt count for each hot key, keyed by its hash.

    A hot key has at least half an average partition's rows, so there are at most two per partition.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Hashes are never null, so the rollup's null key is the grand total, which sorts at the top.
    counts = rows.select(key_hash.alias("key")).rollup("key").count()
    frequent_keys = counts.where(col("count") >= MIN_HOT_KEY_ROWS).orderBy(
        desc("count")
    )
    row_counts = dict(frequent_keys.take(2 * num_partitions + 1))
    rows_per_partition = row_counts.pop(None, 0) / num_partitions
    return {
        key: math.ceil(row_count / rows_per_partition * SALTS_PER_TASK)
        for key, row_count in row_counts.items()
        if row_count >= rows_per_partition / 2
    }


def _salt(
    facts: DataFrame,
    lookup: DataFrame,
    key_hash: Column,
    salt_counts: Mapping[int, int],
) -> tuple[DataFrame, DataFrame]:
    """Assign each fact row a ``_salt`` and replicate each lookup row for every salt of its key."""
    # Bucket salt counts by power of two to limit the predicates per row when many keys are hot.
    keys_by_count = defaultdict(list)
    for key, count in salt_counts.items():
        keys_by_count[1 << count.bit_length()].append(key)
    count_exprs = (
        when(key_hash.isin(keys), count) for count, keys in keys_by_count.items()
    )
    salt_count = coalesce(*count_exprs, lit(1))
    # Assign salts round-robin. Sorting first keeps the assignment deterministic on task retries.
    row_hash = xxhash64(*facts.columns, *map(isnull, facts.columns))
    sorted_facts = facts.sortWithinPartitions(when(salt_count > 1, row_hash))
    round_robin_index = monotonically_increasing_id() + F.hash(spark_partition_id())
    return (
        sorted_facts.withColumn("_salt", pmod(round_robin_index, salt_count)),
        lookup.withColumn("_salt", explode(sequence(lit(0), salt_count - 1))),
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on grouping keys with null-safe equality, so null keys match each other."""

    def pack_keys(df: DataFrame) -> DataFrame:
        return df.withColumn("_group", struct(*keys)).drop(*keys)

    return (
        pack_keys(left)
        .join(pack_keys(right), "_group", how)
        .select("_group.*", "*")
        .drop("_group")
    )
