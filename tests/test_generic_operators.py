"""Tests that compare the skew-resistant operators' large-input code paths with plain Python."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, pmod, spark_partition_id, when

from plantdesk.operators.generic import graphs, ranking
from plantdesk.operators.generic.copies import deduplicate_within_batches
from plantdesk.operators.generic.estimates import fits_broadcast, is_scan
from plantdesk.operators.generic.graphs import connected_components, find_roots
from plantdesk.operators.generic.joins import (
    null_safe_join,
    lookup_join,
    salts_per_hot_key,
)
from plantdesk.operators.generic.neighbours import cumulative_aggregate, with_neighbour
from plantdesk.operators.generic.ranking import (
    cumulative_histogram,
    exact_percentile,
    with_row_number,
)
from plantdesk.schemas import LONG, STRING, schema
from plantdesk.session import settings
from plantdesk.workspace import cached
from tests.building import with_read_counter, make_df
from tests.comparing import assert_results_equal, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("as_if_large")

KEY_VALUE_SCHEMA = schema(key=STRING, value=LONG)


@pytest.fixture(scope="module")
def groups() -> dict[str | None, list[int]]:
    """Return sorted, distinct values per key, including one hot key and one null key."""
    rng = Random(1)
    sizes = {"hot": 900, None: 200, "pair": 2, "lone": 1}
    return {
        key: sorted(rng.sample(range(-2000, 2000), size)) for key, size in sizes.items()
    }


@pytest.fixture
def shuffled(spark, groups):
    rows = [(key, value) for key, values in groups.items() for value in values]
    return make_df(spark, KEY_VALUE_SCHEMA, Random(2).sample(rows, len(rows)))


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_lookup_matches_unsalted_join(spark, shuffled, how):
    rows = [("hot", "H"), ("lone", "L"), (None, "N")]
    lookup_df = make_df(spark, schema(key=STRING, name=STRING), rows)
    assert_results_equal(
        lookup_join(shuffled, lookup_df, "key", how),
        shuffled.join(lookup_df, "key", how),
    )


def test_salted_lookup_spreads_identical_hot_key_rows_across_partitions(spark):
    facts_df = spark.range(24_000, numPartitions=8).select(
        when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("id")
    )
    joined_df = lookup_join(
        facts_df, spark.range(24_000).withColumn("twice", col("id") * 2), "id"
    )
    rows_per_partition = Counter(
        row[0] for row in joined_df.select(spark_partition_id(), "twice").collect()
    )
    assert (
        rows_per_partition.total() == 24_000
        and max(rows_per_partition.values()) < 24_000 / 6
    )


def test_uniform_keys_are_not_salted_regardless_of_row_count(spark):
    facts_df = spark.range(100_000).select((col("id") % 100).alias("id"))
    assert lookup_join(facts_df, spark.range(100), "id").sameSemantics(
        facts_df.join(spark.range(100), ["id"], "left")
    )


def test_salted_lookup_supports_composite_keys_and_mixed_integer_types(spark):
    facts_df = spark.range(3000).selectExpr(
        "int(id % 2) AS number", "'a' AS kind", "id"
    )
    rows = [
        (0, "a", "even"),
        (0, "b", "other"),
        (2**32 + 1, "a", "too wide"),
        (None, "a", "null"),
    ]
    lookup_df = make_df(spark, schema(number=LONG, kind=STRING, name=STRING), rows)
    join_keys = ["number", "kind"]
    assert_results_equal(
        lookup_join(facts_df, lookup_df, join_keys),
        facts_df.join(lookup_df, join_keys, "left"),
    )


def test_all_hot_keys_are_salted_when_there_are_many(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "300"}):
        with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "true"}):
            salt_counts = salts_per_hot_key(spark.range(600_000), col("id") % 600)
    assert len(salt_counts) == 600 and min(salt_counts.values()) > 1


@pytest.mark.parametrize("names_its_source", [True, False])
def test_hot_key_detection_does_not_recompute_facts(spark, shuffled, names_its_source):
    (facts_df, read_counter), lookup_df = with_read_counter(shuffled), make_df(
        spark, schema(key=STRING), [("hot",)]
    )
    keys_from = shuffled if names_its_source else None
    assert (
        lookup_join(facts_df, lookup_df, "key", "inner", keys_from=keys_from).count()
        == 900
    )
    assert read_counter.value == shuffled.count()


def test_plan_inspection_detects_size_and_scans_without_unpersisting(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}):
        assert fits_broadcast(spark.range(1000)) and not fits_broadcast(
            spark.range(1100)
        )
        assert not fits_broadcast(spark.range(2**60).join(spark.range(2**60), "id"))
    counts_df = spark.range(10).groupBy("id").count()
    assert is_scan(spark.range(10).where("id > 1")) and not is_scan(counts_df)
    with cached(counts_df):
        assert is_scan(counts_df) and counts_df.storageLevel.useMemory


def test_running_sum_carries_across_blocks(shuffled, groups):
    duplicated_df = shuffled.union(shuffled).withColumn("so_far", lit(1))
    cumulative_df = cumulative_aggregate(
        duplicated_df, ["key"], "value", {"so_far": F.sum}, block_bits=6
    )
    assert Counter(collect_sorted_rows(cumulative_df)) == {
        (key, value, 2 * rank): 2
        for key, values in groups.items()
        for rank, value in enumerate(values, 1)
    }


def test_null_safe_join_matches_null_keys(spark):
    left_df = make_df(spark, KEY_VALUE_SCHEMA, [(None, 1), ("", 2)])
    right_df = make_df(spark, schema(key=STRING, other=LONG), [(None, 10), ("x", 30)])
    joined_df = null_safe_join(left_df, right_df, ["key"], "full")
    assert collect_sorted_rows(joined_df) == [
        (None, 1, 10),
        ("", 2, None),
        ("x", None, 30),
    ]


@pytest.mark.parametrize("limit", [0, 10_000])
def test_row_numbers_are_correct_with_and_without_slices(
    shuffled, groups, monkeypatch, limit
):
    monkeypatch.setattr(ranking, "SMALL_GROUP_ROWS", limit)
    numbered_df = with_row_number(shuffled, ["key"], [desc("value")], "place")
    assert Counter(collect_sorted_rows(numbered_df)) == Counter(
        (key, value, row_number)
        for key, values in groups.items()
        for row_number, value in enumerate(reversed(values), 1)
    )


@pytest.mark.parametrize("in_slices", [True, False])
def test_percentiles_are_exact_with_and_without_slices(shuffled, groups, in_slices):
    percentiles = (1, 50, 99, 100)
    histogram_df = shuffled.withColumn("rows", pmod("value", lit(3)) + 1)
    result_df = (
        cumulative_histogram(histogram_df, ["key"], "value", in_slices=in_slices)
        .groupBy("key")
        .agg(*(exact_percentile("value", percentile) for percentile in percentiles))
    )
    expected = {}
    for key, values in groups.items():
        expanded_values = [value for value in values for _ in range(value % 3 + 1)]
        expected[key] = [
            expanded_values[-(-percentile * len(expanded_values) // 100) - 1]
            for percentile in percentiles
        ]
    assert {
        key: percentile_values for key, *percentile_values in result_df.collect()
    } == expected


@pytest.mark.parametrize(
    ("following", "block_bits"), [(False, 0), (False, 4), (True, 4)]
)
def test_neighbours_are_found_across_blocks(shuffled, groups, following, block_bits):
    result_df = with_neighbour(
        shuffled,
        ["key"],
        "value",
        ["value"],
        following=following,
        block_bits=block_bits,
    )
    expected = Counter()
    for key, values in groups.items():
        ordered_values = values[::-1] if following else values
        expected.update(
            (key, value, neighbour)
            for value, neighbour in zip(ordered_values, [None, *ordered_values])
        )
    assert (
        Counter(collect_sorted_rows(result_df, "key", "value", "neighbour.value"))
        == expected
    )


def test_filtered_out_rows_are_still_used_as_neighbours(shuffled):
    has_large_gap = col("value") - col("neighbour.value") > 8
    args = (shuffled, ["key"], "value", ["value"])
    assert_results_equal(
        with_neighbour(*args, block_bits=5, keep=has_large_gap).select(
            "key", "neighbour.*"
        ),
        with_neighbour(*args).where(has_large_gap).select("key", "neighbour.*"),
    )


@pytest.mark.parametrize("following", [False, True])
def test_neighbours_match_with_and_without_blocks(shuffled, following):
    args = (shuffled, ["key"], "value", ["value"])
    kwargs = {"following": following, "keep": col("value") % 3 != 0}
    without_blocks_df, with_blocks_df = (
        with_neighbour(*args, **kwargs, in_blocks=enabled) for enabled in (False, True)
    )
    assert Counter(without_blocks_df.collect()) == Counter(with_blocks_df.collect())


def test_find_roots_resolves_cycles_to_their_smallest_node(spark):
    nodes = Random(3).sample(range(10, 500), 130)
    chain = nodes[:70]
    cycle = nodes[70:107]
    tail = [1, *nodes[107:]]
    parents = dict(zip(chain, [*chain[1:], chain[-1]]))
    parents |= zip(cycle, [*cycle[1:], cycle[0]])
    parents |= zip(tail, [*tail[1:], cycle[5]])

    roots_df = find_roots(
        make_df(spark, schema(node=LONG, parent=LONG), parents.items())
    )
    expected = dict.fromkeys(chain, chain[-1]) | dict.fromkeys(cycle + tail, min(cycle))
    assert collect_sorted_rows(roots_df) == sorted(expected.items())


@pytest.mark.parametrize("chunk_size", [16, 1000])
def test_connected_components_handles_chains_and_stars_across_chunks(
    spark, monkeypatch, chunk_size
):
    nodes = [f"n{number:03d}" for number in Random(4).sample(range(1000), 160)]
    chain, (hub, *leaves), isolated_node = nodes[:90], nodes[90:159], nodes[159]
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, hub) for leaf in leaves),
        (isolated_node, isolated_node),
    ]
    edges += [edge[::-1] for edge in edges[:20]]
    edges_df = make_df(
        spark, schema(node=STRING, other=STRING), Random(5).sample(edges, len(edges))
    )

    monkeypatch.setattr(graphs, "LINKS_PER_CHUNK", chunk_size)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "16"}):
        components_df = connected_components(edges_df)
    assert collect_sorted_rows(components_df) == sorted(
        (node, min(component), len(component))
        for component in (chain, [hub, *leaves])
        for node in component
    )


@pytest.mark.parametrize(
    ("limit", "large"), [(900, set()), (899, {"hot"}), (2, {"hot", None})]
)
def test_aggregation_strategy_is_selected_by_group_size(
    shuffled, groups, monkeypatch, limit, large
):
    def count_by_key(df, is_large):
        return df.groupBy("key").agg(count("*"), lit(is_large).alias("is_large"))

    monkeypatch.setattr(ranking, "SMALL_GROUP_ROWS", limit)
    group_counts = collect_sorted_rows(
        ranking.summarise_by_group_size(shuffled, ["key"], count_by_key)
    )
    assert Counter(group_counts) == Counter(
        (key, len(groups[key]), key in large) for key in groups
    )


def test_deduplication_keeps_first_row_per_key_in_each_batch(spark):
    rows = [
        ("hot", 0),
        (None, 1),
        ("hot", 2),
        (None, 3),
        ("hot", 4),
        ("", 5),
        ("hot", 6),
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        deduplicated_rows = collect_sorted_rows(
            deduplicate_within_batches(
                make_df(spark, KEY_VALUE_SCHEMA, rows).coalesce(1), ["key"]
            )
        )
    assert deduplicated_rows == [(None, 1), ("", 5), ("hot", 0), ("hot", 4)]
