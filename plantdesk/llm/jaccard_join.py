"""Cluster near-duplicate documents transitively by the Jaccard similarity of their word shingles.

The join is exact, up to hash collisions. Identical sets are deduplicated, sets with too many
unshared shingles are pruned, and the rest are indexed by prefix signatures. Sets that share a
signature are candidate pairs, which are verified by their intersection size.

A signature may be shared by a third of all sets, so all-pairs comparison is avoided. The first pass
compares each set with one central set. Later passes compare a growing sample of the sets outside
the signature's largest component with its sets in other components, until none remain. Only edges
within a component are skipped, and they cannot change the result.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    max_by,
    md5,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    sqrt,
    struct,
    to_json,
    xxhash64,
)

from plantdesk.llm.arrays import to_list_array, get_parent_indices
from plantdesk.llm.shingles import (
    LEVEL_SHIFT,
    MAX_LEVEL,
    find_shared_shingles,
    compute_corpus_stats,
)
from plantdesk.llm.signatures import compute_prefix_signatures
from plantdesk.operators.generic.graphs import connected_components
from plantdesk.operators.generic.joins import lookup_join
from plantdesk.session import settings
from plantdesk.workspace import materialise

# Factor by which the number of probes per signature grows with each pass.
PROBE_GROWTH = 256
_BITMAP_COLUMNS = ("bits_0", "bits_1", "bits_2", "bits_3")
_SKETCH_COLUMNS = ("size", "unshared", *_BITMAP_COLUMNS)
# Every step is materialised, so its shuffle files can be deleted as soon as it finishes.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def cluster_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    percent: int = 80,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``(key, n_shingles, component_id)`` for each row. The key must be an integer.

    Two documents are connected if their Jaccard similarity is at least ``percent``, and
    ``component_id`` is the smallest key in the connected component. Texts are not truncated, and
    only ASCII letters are lowercased. A text with fewer than ``shingle_words`` words is a single
    shingle. A null or blank text has no shingles and matches nothing.

    Rows with a null key are dropped, and rows with the same key are each evaluated on their own
    text. Other columns are ignored. Empty input gives an empty result.
    """
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError("shingle_words must be positive, and percent from 1 to 100")
    texts = docs.select(col(key).cast("long").alias("id"), col(text).alias("text"))
    texts = texts.dropna(subset="id")
    with settings(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        corpus_stats = compute_corpus_stats(texts, shingle_words, percent)
        # Two Python steps in one stage would double an executor's workers, for all later jobs too.
        shared_shingles = materialise(
            find_shared_shingles(texts, corpus_stats, shingle_words, percent), "shared"
        )
        sets = _build_signature_index(shared_shingles, percent)
        component_ids = materialise(
            _assign_component_ids(
                corpus_stats.members, sets, _find_connected_components(sets, percent)
            ),
            "classes",
        )
    return lookup_join(
        corpus_stats.members, component_ids, ["fingerprint", "size"]
    ).select(
        col("id").alias(key),
        col("size").alias("n_shingles"),
        coalesce("component_id", "id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, *, key: str = "doc_id", text: str = "text", **similarity_options
) -> DataFrame:
    """Keep the document with the smallest key in each ``cluster_near_duplicates`` cluster.

    Rows that share a key are kept or dropped together. Rows with the same key and text are
    deduplicated deterministically. Rows with a null key are kept, and all columns are preserved.
    """
    clusters = cluster_near_duplicates(
        docs.select(key, text).toDF("doc_id", "text"), **similarity_options
    )
    duplicates = materialise(
        clusters.groupBy("doc_id")
        .agg(
            expr("every(doc_id = component_id) AS is_first"),
            F.count("*").alias("copies"),
        )
        .where("NOT is_first OR copies > 1"),
        "duplicates",
    )
    join_condition = docs[key] == duplicates["doc_id"]
    unique_docs = docs.join(duplicates, join_condition, "left_anti")
    repeated_keys = duplicates.where("is_first")
    if repeated_keys.isEmpty():
        return unique_docs
    return unique_docs.unionByName(
        _deduplicate_by_key_and_text(
            docs.join(repeated_keys, join_condition, "left_semi"), key, text
        )
    )


def _deduplicate_by_key_and_text(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Keep one row per key and text, chosen by hash because types like maps are not orderable."""
    row = col("row")
    return (
        docs.select(struct("*").alias("row"))
        .groupBy(row[key], md5(row[text]))
        .agg(min_by(row, md5(to_json(row))).alias("chosen"))
        .select("chosen.*")
    )


def _build_signature_index(sets: DataFrame, percent: int) -> DataFrame:
    """Materialise each set with a ``node`` id, its ``signatures``, a sketch and its ``rarity``."""

    def add_index_columns(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            tokens = batch["shared"].flatten().to_numpy().view(np.uint64)
            lengths, sizes = (
                batch["shared"].value_lengths().to_numpy(),
                batch["size"].to_numpy(),
            )
            signatures = [
                compute_prefix_signatures(shared_tokens, size, percent)
                for shared_tokens, size in zip(
                    np.split(tokens, lengths.cumsum()), sizes.tolist()
                )
            ]
            row_indices = get_parent_indices(lengths)
            bitmap_width = 64 * len(_BITMAP_COLUMNS)
            bit_indices = row_indices * bitmap_width + (tokens % bitmap_width).astype(
                np.int64
            )
            parity_bits = (
                np.bincount(bit_indices, minlength=len(batch) * bitmap_width) % 2
            )
            bitmap = np.packbits(parity_bits).view(np.int64).reshape(len(batch), -1)
            mean_level = np.bincount(row_indices, tokens >> LEVEL_SHIFT) / sizes
            index_columns = {
                "signatures": to_list_array(
                    np.concatenate(signatures).view(np.int64),
                    list(map(len, signatures)),
                ),
                "rarity": MAX_LEVEL - mean_level,
                "unshared": sizes - lengths,
                **dict(zip(_BITMAP_COLUMNS, bitmap.T)),
            }
            yield pa.record_batch(
                dict(zip(batch.column_names, batch.columns)) | index_columns
            )

    sketch_ddl = ", ".join(f"{name} long" for name in ("unshared", *_BITMAP_COLUMNS))
    schema = (
        f"{sets.schema.toDDL()}, signatures array<long>, rarity double, {sketch_ddl}"
    )
    indexed_sets = sets.mapInArrow(add_index_columns, schema)
    return materialise(
        indexed_sets.withColumn("node", monotonically_increasing_id()), "sets"
    )


def _find_connected_components(sets: DataFrame, percent: int) -> DataFrame:
    """Return ``(node, component)`` for every set that is connected to another."""
    entries = sets.select(
        explode("signatures").alias("signature"), "node", "rarity", *_SKETCH_COLUMNS
    ).withColumn("component", col("node"))
    components = entries.select("node", "component").limit(0)
    for pass_index in count():
        pending_observation = Observation()
        flagged_entries = _choose_probes(entries, pass_index).observe(
            pending_observation, count_if("stays").alias("n")
        )
        entries = materialise(flagged_entries, "entries")
        edges = materialise(
            _verify(_generate_candidate_pairs(entries, percent), sets, percent), "links"
        )
        if not edges.isEmpty():
            existing_edges = components.toDF("node", "other")
            components = connected_components(edges.unionByName(existing_edges)).drop(
                "size"
            )
            components = materialise(components, "components")
        if not pending_observation.get["n"]:
            return components
        pending_entries = entries.where("stays").select(
            "signature", "node", "rarity", *_SKETCH_COLUMNS
        )
        entries = pending_entries.join(components, "node", "left").withColumn(
            "component", coalesce("component", "node")
        )


def _choose_probes(entries: DataFrame, pass_index: int) -> DataFrame:
    """Return entries of multi-component signatures, with ``probes`` and ``stays`` flags.

    A probe is compared with the other entries of its signature, then excluded from later passes.
    A signature is complete once only its largest component remains.
    """
    # The main component is the largest, then the one with the most common shingles. The node hash
    # breaks ties, so signatures with the same sets make the same choice and yield the same pairs.
    rarity = col("rarity") + pmod(xxhash64("node"), lit(1 << 20)) / 2.0**44
    component_score = col("sets") * (MAX_LEVEL + 1) - col("rarity")
    signature_stats = (
        entries.groupBy("signature", "component")
        .agg(F.count("*").alias("sets"), F.min(rarity).alias("rarity"))
        .groupBy("signature")
        .agg(
            F.sum("sets").alias("sets"),
            (F.sum("sets") - F.max("sets")).alias("outsiders"),
            max_by("component", component_score).alias("main"),
        )
        .where("outsiders > 0")
    )
    entries_with_stats = lookup_join(
        entries, materialise(signature_stats, "signatures"), "signature", "inner"
    )
    is_main = col("component") == col("main")
    if pass_index == 0:
        is_probe = is_main
        needs_next_pass = col("outsiders") > 1
    else:
        probe_quota = float(PROBE_GROWTH**pass_index)
        uniform_hash = pmod(xxhash64("node", lit(pass_index)), lit(1 << 52)) / 2.0**52
        is_probe = ~is_main & (uniform_hash * col("outsiders") < probe_quota)
        needs_next_pass = col("outsiders") > probe_quota
    return entries_with_stats.withColumns(
        {"probes": is_probe, "stays": needs_next_pass & ~is_probe}
    )


def _generate_candidate_pairs(entries: DataFrame, percent: int) -> DataFrame:
    """Return distinct cross-component ``(node, other)`` pairs that pass the sketch filter."""
    # Salt skewed signatures to spread them across tasks, and replicate their probes to every salt.
    num_salts = ceil(sqrt(col("sets") / 64))
    salted_entries = entries.withColumn(
        "salt", pmod(xxhash64("node"), num_salts)
    ).alias("a")
    probes = entries.where("probes").withColumn(
        "salt", explode(sequence(lit(0), num_salts - 1))
    )
    is_canonical_pair = ~col("a.probes") | (col("a.node") < col("b.node"))
    pairs = (
        salted_entries.join(probes.alias("b"), ["signature", "salt"])
        .where(
            is_canonical_pair
            & (col("a.component") != col("b.component"))
            & _passes_sketch_filter(percent)
        )
        .select("a.node", col("b.node").alias("other"))
    )
    return materialise(pairs.distinct(), "candidates")


def _passes_sketch_filter(percent: int) -> Column:
    """Check whether a pair can reach the threshold, using a lower bound on symmetric difference.

    The bound counts all unshared shingles, plus at least one shared shingle per differing bitmap
    bit, since a bit is the parity of the shingles that hash to it (Sandes, Teodoro and Melo, 2020).
    """
    hamming_distance = expr(
        " + ".join(f"bit_count(a.{name} ^ b.{name})" for name in _BITMAP_COLUMNS)
    )
    shared_size_diff = expr("abs((a.size - a.unshared) - (b.size - b.unshared))")
    min_symmetric_diff = expr("a.unshared + b.unshared") + greatest(
        hamming_distance, shared_size_diff
    )
    return min_symmetric_diff * (100 + percent) <= expr("a.size + b.size") * (
        100 - percent
    )


def _verify(candidates: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    node_sets = sets.select("node", "size", "shared")
    other_sets = node_sets.toDF("other", "other_size", "other_shared")
    overlap = F.size(array_intersect("shared", "other_shared")).cast("long")
    return (
        lookup_join(candidates, other_sets, "other", "inner")
        .join(node_sets, "node")
        .where(overlap * (100 + percent) >= expr("size + other_size") * percent)
        .select("node", "other")
    )


def _assign_component_ids(
    members: DataFrame, sets: DataFrame, components: DataFrame
) -> DataFrame:
    """Return ``(fingerprint, size, component_id)`` for each set with exact or near duplicates."""
    connected_sets = sets.select("node", "fingerprint", "size").join(components, "node")
    distinct_sets = materialise(
        members.where("size > 0")
        .groupBy("fingerprint", "size")
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"))
        .join(connected_sets, ["fingerprint", "size"], "left")
        .where("copies > 1 OR component IS NOT NULL")
        .withColumn(
            "component", coalesce("component", -1 - monotonically_increasing_id())
        ),
        "distinct-sets",
    )
    component_ids = distinct_sets.groupBy("component").agg(
        F.min("id").alias("component_id")
    )
    labelled_sets = lookup_join(distinct_sets, component_ids, "component", "inner")
    return labelled_sets.select("fingerprint", "size", "component_id")
