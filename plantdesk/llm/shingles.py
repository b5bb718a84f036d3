"""Build word shingle sets for a corpus and find the shingles that are shared between sets.

A shingle is a 60-bit hash. The four high bits hold its frequency level, floor(log2(n)) where n is
the number of sets containing it, so sorting a set puts its rarest shingles first. A set is keyed
by its size and a 64-bit fingerprint, so exact duplicates of a text map to the same set.

Shingles are shuffled in packed batches (``parcels``), one row per sender and bucket. A batch uses
eight bytes per shingle, plus sixteen bytes for each set with shingles in that batch.

Most shingles never need to be shuffled. A prefilter first counts only those whose hash is below a
threshold. If this sample already has more unshared shingles than the required similarity allows,
the set cannot match any other, whatever its remaining shingles are. Only the sets that pass the
prefilter are counted in full.
"""

import math
from collections.abc import Callable
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, zeroifnull

from plantdesk.llm import arrays
from plantdesk.llm.blocks import tokenize_words, map_blocks
from plantdesk.workspace import materialise

LEVEL_SHIFT = 60
MAX_LEVEL = 15
_SHINGLE_HASH_SPACE = 1 << LEVEL_SHIFT
# Approximate number of shingles that one task counts at a time.
SHINGLES_PER_BUCKET = 1_500_000
# Maximum destination buckets per sender. At this limit a block yields ten shingles per batch.
MAX_FAN_OUT = 1 << 15
# Maximum number of the most frequent shingles and most duplicated sets to broadcast to avoid skew.
# All other keys go through the regular shuffle, which gives the same result.
MAX_HOT_KEYS = 1 << 18
# Minimum set count for a hot shingle, summed over the blocks where it meets the per-block minimum.
_HOT_SETS, _HOT_SETS_IN_BLOCK = 512, 4
# For sets with at least this many copies, only the first copy's shingles are shuffled.
_HOT_SET_MIN_COPIES = 8

_SHUFFLE_BATCH_SCHEMA = (
    "bucket int, fingerprints binary, sizes binary, lengths binary, shingles binary"
)
_SHARED_COUNT_SCHEMA = "fingerprint long, size long, shared long"
_SHARED_SHINGLES_SCHEMA = "fingerprint long, size long, shared array<long>"


class ShingleSets(NamedTuple):
    """Full or partial shingle sets. ``lengths`` gives the number of ``shingles`` stored for each."""

    fingerprints: np.ndarray
    sizes: np.ndarray
    lengths: np.ndarray
    shingles: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array, shingle_words: int) -> Self:
        """Build each text's set of distinct shingles after ASCII lowercasing.

        A text with at least one word but fewer than ``shingle_words`` is padded to one shingle.
        """
        words = tokenize_words(pc.ascii_lower(texts))
        padding = np.where(words.per_text > 0, shingle_words - words.per_text, 0).clip(
            0
        )
        hashes = np.insert(words.hashes, np.repeat(words.per_text.cumsum(), padding), 0)
        for _ in range(shingle_words - 1):
            hashes = arrays.mix64(hashes[:-1] * arrays.GOLDEN_RATIO_64 + hashes[1:])
        counts = (words.per_text + padding - shingle_words + 1).clip(0)
        start_offsets = arrays.lengths_to_offsets(words.per_text + padding)[:-1]
        shingles = hashes[arrays.concat_ranges(start_offsets, counts)] >> (
            64 - LEVEL_SHIFT
        )

        sets = [
            _sorted_unique(shingles[start:end])
            for start, end in pairwise(arrays.lengths_to_offsets(counts))
        ]
        fingerprints = np.array(
            [xxhash.xxh3_64_intdigest(shingle_set) for shingle_set in sets], np.uint64
        )
        sizes = np.array([len(shingle_set) for shingle_set in sets], np.int32)
        return cls(fingerprints.view(np.int64), sizes, sizes, np.concatenate(sets))

    @classmethod
    def of_parcels(cls, parcels: pa.Table) -> Self:
        dtypes = np.int64, np.int32, np.int32, np.uint64
        return cls(
            *(
                arrays.from_binary_array(parcels[name], dtype)
                for name, dtype in zip(cls._fields, dtypes)
            )
        )

    def to_parcels(self, buckets: np.ndarray) -> pa.RecordBatch:
        """Pack the shingles into one row for each distinct destination in ``buckets``."""
        buckets = buckets.astype(np.min_scalar_type(buckets.max(initial=0)))
        order = np.argsort(buckets, kind="stable")
        buckets = buckets[order].astype(np.int64)
        set_indices = arrays.get_parent_indices(self.lengths)[order]
        part_starts = np.flatnonzero(
            np.diff(buckets, prepend=-1) | np.diff(set_indices, prepend=-1)
        )
        lengths = np.diff(part_starts, append=len(order)).astype(np.int32)
        bucket_ids, part_counts = arrays.count_values(buckets[part_starts])
        shingle_counts = np.diff(
            np.searchsorted(buckets, bucket_ids), append=len(order)
        )
        return pa.record_batch(
            {
                "bucket": bucket_ids.astype(np.int32),
                "fingerprints": arrays.to_binary_array(
                    self.fingerprints[set_indices[part_starts]], part_counts
                ),
                "sizes": arrays.to_binary_array(
                    self.sizes[set_indices[part_starts]], part_counts
                ),
                "lengths": arrays.to_binary_array(lengths, part_counts),
                "shingles": arrays.to_binary_array(
                    self.shingles[order], shingle_counts
                ),
            }
        )

    def numbers(self) -> np.ndarray:
        """Return zero-based group IDs. All copies and parts of a set get the same ID."""
        keys = pd.DataFrame({"fingerprint": self.fingerprints, "size": self.sizes})
        return keys.groupby(["fingerprint", "size"], sort=False).ngroup().to_numpy()

    def where(self, set_mask: np.ndarray) -> Self:
        shingles = self.shingles[np.repeat(set_mask, self.lengths)]
        return ShingleSets(
            self.fingerprints[set_mask],
            self.sizes[set_mask],
            self.lengths[set_mask],
            shingles,
        )

    def only(self, shingle_mask: np.ndarray) -> Self:
        """Filter the shingles by ``shingle_mask`` without dropping any sets."""
        lengths = np.bincount(
            arrays.get_parent_indices(self.lengths)[shingle_mask],
            minlength=len(self.lengths),
        )
        return self._replace(lengths=lengths, shingles=self.shingles[shingle_mask])

    def without_copies(self) -> Self:
        return self.where(~pd.Index(self.numbers()).duplicated())


class ShinglePartitioner(NamedTuple):
    """Route each shingle to a bucket by the unsigned 64-bit partition key from ``address``.

    The bucket count grows with the corpus while the block size stays fixed, so a direct shuffle to
    millions of buckets would produce one batch per shingle. Instead, each hop resolves one digit
    of the bucket ID, as in a butterfly network. One hop handles about 700 GB of text, and two
    handle petabytes.
    """

    buckets: int
    fan_out: int
    hops: int
    address: Callable[[ShingleSets], np.ndarray]

    @classmethod
    def shortest(
        cls, buckets: int, address: Callable[[ShingleSets], np.ndarray]
    ) -> Self:
        hops = math.ceil(math.log(buckets, MAX_FAN_OUT)) or 1
        return cls(buckets, math.ceil(buckets ** (1 / hops)), hops, address)

    def send(self, sets: ShingleSets, hop: int = 1) -> pa.RecordBatch:
        """Build the shuffle batches for one hop.

        Unresolved digits of the bucket ID are derived from the data, so retries are deterministic.
        """
        span = self.fan_out ** (self.hops - hop)
        base_buckets = self.address(sets) % self.buckets // span * span
        return sets.to_parcels(base_buckets + sets.shingles.sum() % span)

    def deliver(self, parcels: DataFrame) -> GroupedData:
        """Shuffle first-hop batches through the remaining hops and group them by final bucket."""
        for hop in range(2, self.hops + 1):
            parcels = self._pass_on(parcels, hop)
        return self._by_bucket(parcels)

    def _pass_on(self, parcels: DataFrame, hop: int) -> DataFrame:
        def repack(batches: pa.Table) -> pa.Table:
            return pa.table(self.send(ShingleSets.of_parcels(batches), hop))

        return self._by_bucket(parcels).applyInArrow(repack, _SHUFFLE_BATCH_SCHEMA)

    def _by_bucket(self, parcels: DataFrame) -> GroupedData:
        """Group by bucket, assigning buckets to partitions round-robin.

        With so few buckets, hash partitioning would spread them unevenly across tasks.
        """
        num_partitions = int(
            parcels.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return parcels.repartitionById(
            min(self.buckets, num_partitions), "bucket"
        ).groupBy("bucket")


class CorpusStats(NamedTuple):
    """Statistics from the first pass over the corpus."""

    members: DataFrame
    common_shingles: DataFrame


def get_prefilter_threshold(percent: int) -> int:
    """Return the hash threshold below which shingles are sampled for the prefilter.

    The sample fraction is just over twice the fraction of a set that may be unshared, so a set
    fails the prefilter if about half of its shingles are unique to it.
    """
    return min(2 * (101 - percent), 100) * _SHINGLE_HASH_SPACE // 100


def compute_corpus_stats(
    texts_df: DataFrame, shingle_words: int, percent: int
) -> CorpusStats:
    """Compute per-text statistics and common shingle counts from ``(id, text)`` rows.

    ``members`` has columns ``(id, fingerprint, size, screened)``, where ``screened`` counts the
    set's shingles below ``get_prefilter_threshold``. ``common_shingles`` has ``(shingle, sets)``.
    """

    def compute_block_stats(block: pa.RecordBatch) -> pa.RecordBatch:
        sets = ShingleSets.of_texts(block["text"], shingle_words)
        sample_sizes = sets.only(
            sets.shingles < get_prefilter_threshold(percent)
        ).lengths
        shingles, counts = arrays.count_values(sets.without_copies().shingles)
        is_common = counts >= _HOT_SETS_IN_BLOCK
        null_padding = pa.nulls(is_common.sum(), pa.int64())
        return pa.record_batch(
            {
                "id": pa.concat_arrays([block["id"], null_padding]),
                "hash": np.concatenate(
                    [sets.fingerprints, shingles[is_common].view(np.int64)]
                ),
                "count": np.concatenate([sets.sizes, counts[is_common]]),
                "screened": pa.concat_arrays([pa.array(sample_sizes), null_padding]),
            }
        )

    # Rows with an id hold text statistics; rows with a null id hold shingle counts.
    block_stats_df = map_blocks(
        texts_df, compute_block_stats, "id long, hash long, count long, screened long"
    )
    stats_df = materialise(block_stats_df, "census")
    return CorpusStats(
        stats_df.where("id IS NOT NULL").toDF("id", "fingerprint", "size", "screened"),
        stats_df.where("id IS NULL")
        .groupBy("hash")
        .agg(F.sum("count"))
        .toDF("shingle", "sets"),
    )


def find_shared_shingles(
    texts_df: DataFrame, corpus_stats: CorpusStats, shingle_words: int, percent: int
) -> DataFrame:
    """Return ``(fingerprint, size, shared)`` for each distinct set that may be similar to another.

    ``shared`` holds the shingles that are hot or also occur in another set that passed the
    prefilter, encoded with their frequency levels and sorted rarest first. A set is dropped if
    they make up less than ``percent`` of it, since no other set can reach the required overlap.
    """
    distinct_df = corpus_stats.members.groupBy("fingerprint", "size", "screened").agg(
        F.min("id").alias("id"), F.count("*").alias("copies")
    )
    distinct_df = materialise(distinct_df, "first-copies")
    sc = texts_df.sparkSession.sparkContext
    first_ids = _collect_hot_keys(distinct_df, "copies", _HOT_SET_MIN_COPIES).set_index(
        ["fingerprint", "size"]
    )["id"]
    hot_keys = sc.broadcast(
        (first_ids, _collect_hot_keys(corpus_stats.common_shingles, "sets", _HOT_SETS))
    )

    def group_shared_by_set(
        source_df: DataFrame, hash_threshold: int, num_shingles: int | None
    ) -> GroupedData:
        """Count shingle frequencies below ``hash_threshold`` and group shared shingles by set."""
        num_buckets = max(
            math.ceil((num_shingles or 0) / SHINGLES_PER_BUCKET), sc.defaultParallelism
        )
        by_shingle = ShinglePartitioner.shortest(num_buckets, _shingle_partition_keys)
        by_set = ShinglePartitioner.shortest(num_buckets, _set_partition_keys)

        def partition_by_shingle(block: pa.RecordBatch) -> pa.RecordBatch:
            sets = ShingleSets.of_texts(block["text"], shingle_words)
            sets = sets.only(sets.shingles < hash_threshold)
            return by_shingle.send(
                _mitigate_skew(sets, block["id"].to_numpy(), *hot_keys.value)
            )

        def partition_shared_by_set(parcels: pa.Table) -> pa.Table:
            return pa.table(
                by_set.send(_filter_shared_shingles(ShingleSets.of_parcels(parcels)))
            )

        shingle_groups = by_shingle.deliver(
            map_blocks(source_df, partition_by_shingle, _SHUFFLE_BATCH_SCHEMA)
        )
        return by_set.deliver(
            shingle_groups.applyInArrow(partition_shared_by_set, _SHUFFLE_BATCH_SCHEMA)
        )

    prefilter_groups = group_shared_by_set(
        texts_df,
        get_prefilter_threshold(percent),
        distinct_df.agg(F.sum("screened")).first()[0],
    )
    unshared_count = col("screened") - zeroifnull("shared")
    candidates_df = materialise(
        distinct_df.join(
            prefilter_groups.applyInArrow(_count_shared_shingles, _SHARED_COUNT_SCHEMA),
            ["fingerprint", "size"],
            "left",
        )
        .where(
            (col("size") > 0) & (unshared_count * 100 <= col("size") * (100 - percent))
        )
        .select("id", "size"),
        "past-screen",
    )
    candidate_texts_df = texts_df.join(candidates_df, "id", "left_semi")
    candidate_groups = group_shared_by_set(
        candidate_texts_df,
        _SHINGLE_HASH_SPACE,
        candidates_df.agg(F.sum("size")).first()[0],
    )

    def merge_batches(parcels: pa.Table) -> pa.Table:
        return _merge_partial_sets(ShingleSets.of_parcels(parcels), percent)

    return candidate_groups.applyInArrow(merge_batches, _SHARED_SHINGLES_SCHEMA)


def _mitigate_skew(
    sets: ShingleSets, ids: np.ndarray, first_ids: pd.Series, hot_shingles: pd.DataFrame
) -> ShingleSets:
    """Keep only the first copy of heavily duplicated sets and encode the levels of hot shingles."""
    hot_set_indices = first_ids.index.get_indexer(pd.MultiIndex.from_arrays(sets[:2]))
    sets = sets.where(
        (hot_set_indices < 0) | (np.append(first_ids, 0)[hot_set_indices] == ids)
    ).without_copies()
    hot_shingle_indices = pd.Index(hot_shingles["shingle"]).get_indexer(
        sets.shingles.view(np.int64)
    )
    return sets._replace(
        shingles=_encode_frequency_levels(
            sets.shingles, np.append(hot_shingles["sets"], 1)[hot_shingle_indices]
        )
    )


def _filter_shared_shingles(partial_sets: ShingleSets) -> ShingleSets:
    """Keep a bucket's shingles that are hot or occur in multiple sets, and encode their levels."""
    partial_sets = partial_sets.without_copies()
    shingle_codes, _ = pd.factorize(partial_sets.shingles)
    is_hot = partial_sets.shingles >> LEVEL_SHIFT > 0
    counts = np.where(is_hot, 1, np.bincount(shingle_codes)[shingle_codes])
    is_shared = is_hot | (counts > 1)
    partial_sets = partial_sets.only(is_shared)
    return partial_sets._replace(
        shingles=_encode_frequency_levels(partial_sets.shingles, counts[is_shared])
    )


def _count_shared_shingles(parcels: pa.Table) -> pa.Table:
    partial_sets = ShingleSets.of_parcels(parcels)
    group_ids = partial_sets.numbers()
    return _build_set_table(
        partial_sets,
        group_ids,
        np.bincount(group_ids, partial_sets.lengths).astype(np.int64),
    )


def _merge_partial_sets(partial_sets: ShingleSets, percent: int) -> pa.Table:
    """Merge each set's parts, dropping sets whose parts total less than ``percent`` of the set."""
    group_ids = partial_sets.numbers()
    totals = np.bincount(group_ids, partial_sets.lengths)[group_ids]
    partial_sets = partial_sets.where(
        totals * 100 >= partial_sets.sizes.astype(np.int64) * percent
    )
    group_ids = partial_sets.numbers()
    shingle_group_ids = np.repeat(group_ids, partial_sets.lengths)
    shingles = partial_sets.shingles[
        np.lexsort([partial_sets.shingles, shingle_group_ids])
    ]
    return _build_set_table(
        partial_sets,
        group_ids,
        arrays.to_list_array(shingles.view(np.int64), np.bincount(shingle_group_ids)),
    )


def _build_set_table(
    partial_sets: ShingleSets, group_ids: np.ndarray, shared: np.ndarray | pa.Array
) -> pa.Table:
    _, first_indices = np.unique(group_ids, return_index=True)
    sizes = partial_sets.sizes[first_indices].astype(np.int64)
    return pa.table(
        {
            "fingerprint": partial_sets.fingerprints[first_indices],
            "size": sizes,
            "shared": shared,
        }
    )


def _shingle_partition_keys(sets: ShingleSets) -> np.ndarray:
    """Return partition keys that co-locate equal shingles.

    Hot shingles already have their frequency level, so their keys are salted to avoid skew.
    """
    return sets.shingles + _set_partition_keys(sets) * (
        sets.shingles >> LEVEL_SHIFT > 0
    )


def _set_partition_keys(sets: ShingleSets) -> np.ndarray:
    return np.repeat(sets.fingerprints.view(np.uint64), sets.lengths)


def _collect_hot_keys(rows: DataFrame, count: str, min_count: int) -> pd.DataFrame:
    hot_keys_df = rows.where(col(count) >= min_count).orderBy(
        desc(count), *rows.columns
    )
    return hot_keys_df.limit(MAX_HOT_KEYS).toArrow().to_pandas()


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def _encode_frequency_levels(shingles: np.ndarray, sets: np.ndarray) -> np.ndarray:
    return shingles | np.log2(sets).clip(0, MAX_LEVEL).astype(np.uint64) << LEVEL_SHIFT
