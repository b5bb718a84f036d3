"""Graph algorithms whose iteration count is logarithmic in the size of the graph."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    first,
    least,
    lit,
    row_number,
    xxhash64,
)

from plantdesk.operators.generic.joins import lookup_join
from plantdesk.workspace import materialise, write_and_reload, create_work_folder

# Approximate number of edges a task buffers in memory at a time.
LINKS_PER_CHUNK = 250_000


def find_roots(parents: DataFrame) -> DataFrame:
    """Resolve ``(node, parent)`` pointers to ``(node, root)`` using pointer jumping.

    Every parent must also be a node, so each path ends in a cycle, possibly a self-loop. The root
    is the smallest node in that cycle. Each iteration doubles the distance to ``ancestor`` and
    tracks the ``lowest`` node visited. The root is taken from the path segment that starts at the
    ancestor, and the algorithm converges when an iteration changes no node's root.
    """
    spark = parents.sparkSession
    min_node = least("node", "parent")
    initial_paths = parents.select(
        "node",
        col("parent").alias("ancestor"),
        min_node.alias("lowest"),
        min_node.alias("root"),
    )
    folder = create_work_folder(spark, "paths")
    paths = write_and_reload(initial_paths, folder.path)
    while True:
        metrics = Observation()
        next_paths = _jump_pointers(paths).observe(
            metrics, count_if("changed").alias("changed")
        )
        previous_folder = folder
        folder = create_work_folder(spark, "paths")
        paths = write_and_reload(next_paths, folder.path)
        previous_folder.remove()
        if not metrics.get["changed"]:
            folder.remove_on_exit()
            return paths.select("node", "root")


def _jump_pointers(paths: DataFrame) -> DataFrame:
    ancestor_paths = paths.select(
        col("node").alias("ancestor"),
        col("ancestor").alias("next_ancestor"),
        col("lowest").alias("next_lowest"),
    )
    return lookup_join(paths, ancestor_paths, "ancestor", "inner").select(
        "node",
        col("next_ancestor").alias("ancestor"),
        least("lowest", "next_lowest").alias("lowest"),
        col("next_lowest").alias("root"),
        (col("next_lowest") != col("root")).alias("changed"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component, size)`` from ``(node, other)`` edges, ignoring self-loops.

    ``component`` is the smallest node in the connected component and ``size`` is its node count.
    """
    leaders = _assign_component_leaders(
        edges.where(col("node") != col("other")), seed=0
    )
    components = leaders.groupBy("leader").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return lookup_join(leaders, components, "leader", "inner").drop("leader")


def _assign_component_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Return ``(node, leader)``, where nodes share a leader if and only if they are connected.

    Uses randomised graph contraction. Each node gets a seeded hash (``lot``) and picks as leader
    the lowest-hash node it is connected to in any chunk of edges. The algorithm then recurses on
    the leaders, which is expected to cut the node count by at least a quarter. The edges of a
    high-degree node stay in the tasks that read them.
    """
    node_window = Window.partitionBy("node").orderBy("lot", "winner")
    metrics = Observation()
    candidates = materialise(
        _elect_local_leaders(edges, seed)
        .select(
            "node",
            "winner",
            first("winner").over(node_window).alias("leader"),
            (row_number().over(node_window) == 1).alias("is_chosen"),
        )
        .observe(metrics, count_if(col("winner") != col("leader")).alias("disputed")),
        "leaders",
    )
    leaders = candidates.where("is_chosen").select("node", "leader")
    conflict_count = metrics.get["disputed"]
    if not conflict_count:
        return leaders

    contracted_edges = (
        candidates.select(col("leader").alias("node"), "winner")
        .distinct()
        .join(leaders.toDF("winner", "other"), "winner")
        .where(col("node") != col("other"))
        .select("node", "other")
        .repartition(math.ceil(conflict_count / LINKS_PER_CHUNK))
    )
    leader_roots = _assign_component_leaders(contracted_edges, seed + 1).toDF(
        "leader", "top"
    )
    root = coalesce("top", "leader").alias("leader")
    return materialise(
        lookup_join(leaders, leader_roots, "leader").select("node", root), "leaders"
    )


def _elect_local_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Return ``(node, winner, lot)`` for each node in each chunk of edges.

    ``winner`` is the lowest-hash node in the same chunk-local component, and ``lot`` is its hash.
    """
    chunk_size = LINKS_PER_CHUNK

    def find_chunk_leaders(chunk: pa.Table) -> pa.RecordBatch:
        endpoint_nodes = pa.concat_arrays(chunk["node"].chunks + chunk["other"].chunks)
        hashes = np.concatenate([chunk["node_lot"], chunk["other_lot"]])
        # Index nodes in hash order, so the lowest index in a component is its leader.
        order = np.argsort(hashes)
        encoded = endpoint_nodes.take(order).dictionary_encode()
        node_indices = np.empty_like(order)
        node_indices[order] = encoded.indices
        nodes = encoded.dictionary
        endpoints = node_indices.reshape(2, -1)

        leader = np.arange(len(nodes))
        while (leader[endpoints[0]] != leader[endpoints[1]]).any():
            np.minimum.at(
                leader, leader[endpoints].max(axis=0), leader[endpoints].min(axis=0)
            )
            while (leader != leader[leader]).any():
                leader = leader[leader]
        return pa.record_batch({"node": nodes, "winner": nodes.take(leader)})

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= chunk_size:
                yield find_chunk_leaders(pa.Table.from_batches(buffer))
                buffer = []
        if buffer:
            yield find_chunk_leaders(pa.Table.from_batches(buffer))

    hash_cols = {f"{end}_lot": xxhash64(lit(seed), end) for end in ("node", "other")}
    # A retried task must produce the same chunks, or an edge could be lost between attempts.
    sorted_edges = edges.withColumns(hash_cols).sortWithinPartitions(*hash_cols)
    local_leaders = sorted_edges.mapInArrow(
        process_partition, edges.toDF("node", "winner").schema
    )
    return local_leaders.withColumn("lot", xxhash64(lit(seed), "winner"))
