import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from plantdesk.llm import jaccard_join, queries, shingles
from plantdesk.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from plantdesk.llm.shingles import LEVEL_SHIFT, ShinglePartitioner, ShingleSets
from plantdesk.llm.signatures import compute_prefix_signatures
from tests.comparing import assert_results_equal, collect_sorted_rows
from tests.llm.corpus import (
    generate_text,
    run_reference_sql,
    table,
    with_clashing_columns,
)


def reference_jaccard_groups(
    rows: list[tuple], shingle_size: int, percent: int
) -> list[tuple]:
    shingle_sets = {}
    for doc_id, text in rows:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingle_sets[doc_id] = {
            tuple(words[start : start + shingle_size]) for start in starts
        }
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (left_id, left_set), (right_id, right_set) in combinations(
        shingle_sets.items(), 2
    ):
        if left_set and right_id not in groups[left_id]:
            if 100 * len(left_set & right_set) >= percent * len(left_set | right_set):
                groups |= dict.fromkeys(
                    groups[left_id] | groups[right_id],
                    groups[left_id] | groups[right_id],
                )
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), min(groups[doc_id]))
        for doc_id in shingle_sets
    )


def tokens(rng: random.Random, count: int, levels: list[int]) -> list[int]:
    return [
        rng.choice(levels) << LEVEL_SHIFT | rng.getrandbits(60) for _ in range(count)
    ]


def compute_signatures(shared_tokens: list[int], percent: int) -> set[int]:
    return set(
        compute_prefix_signatures(
            np.array(sorted(shared_tokens), np.uint64), len(shared_tokens), percent
        )
    )


@pytest.mark.parametrize("levels", [[1], [6], [13], [1, 4, 6, 13, 15]])
def test_sets_at_similarity_threshold_share_a_signature(levels):
    rng = random.Random(1)
    for _ in range(600):
        percent = rng.choice([50, 80, 85, 100])
        union_size = rng.choice([1, 2, 3, 7, 20, 45, 130])
        all_tokens = tokens(rng, union_size, levels)
        if rng.random() < 0.5:
            all_tokens.sort()
        diff_size = union_size - -(-union_size * percent // 100)
        common = all_tokens[diff_size:]
        diff = rng.sample(all_tokens[:diff_size], diff_size)
        split = rng.choice([0, diff_size // 2])
        assert compute_signatures(common + diff[:split], percent) & compute_signatures(
            common + diff[split:], percent
        )


def test_single_shared_frequent_token_yields_no_candidates():
    rng = random.Random(2)
    frequent_token = 6 << LEVEL_SHIFT
    left, right = ([frequent_token, *tokens(rng, 40, [7])] for _ in range(2))
    assert not compute_signatures(left, 80) & compute_signatures(right, 80)


def test_signature_count_is_linear_in_set_size():
    assert len(compute_signatures(tokens(random.Random(3), 50_000, [13]), 80)) < 150_000


def test_transitive_and_borderline_pairs_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "PROBE_GROWTH", 8)
    rng, rows = random.Random(4), []
    for doc_id in rng.sample(range(1000), 260):
        words = generate_text(doc_id % 3, 12 + 20 * (doc_id % 3)).split()
        for _ in range(rng.randint(2, 4)):
            words[rng.randrange(len(words))] = rng.choice(["x", "y"])
        rows.append((doc_id, " ".join(words)))
    expected = reference_jaccard_groups(rows, 2, 80)
    assert 20 < len({row[2] for row in expected}) < 220
    assert (
        collect_sorted_rows(
            cluster_near_duplicates(table(spark, rows), shingle_words=2)
        )
        == expected
    )


def test_shuffle_records_stay_densely_packed_with_ten_million_buckets():
    block = ShingleSets.of_texts(
        pa.array([generate_text(seed, 1000) for seed in range(100)]), 5
    )
    partitioner = ShinglePartitioner.shortest(10**7, lambda sets: sets.shingles)
    shuffle_records = partitioner.send(block)
    assert partitioner.hops == 2 and len(shuffle_records) * 30 < len(block.shingles)
    assert sorted(ShingleSets.of_parcels(shuffle_records).shingles) == sorted(
        block.shingles
    )


def test_multi_stage_shuffle_produces_same_clusters(spark, monkeypatch):
    monkeypatch.setattr(shingles, "SHINGLES_PER_BUCKET", 100)
    monkeypatch.setattr(shingles, "MAX_FAN_OUT", 4)
    monkeypatch.setattr(shingles, "_HOT_SETS", 20)
    rows = [
        (
            n,
            f"{generate_text(99, 12)} {generate_text(n % 9, 30)} {generate_text(n % 72, n % 8)}",
        )
        for n in range(160)
    ]
    expected = reference_jaccard_groups(rows, 5, 85)
    assert 9 < len({row[2] for row in expected}) < 72
    assert (
        collect_sorted_rows(
            cluster_near_duplicates(table(spark, rows).repartition(3), percent=85)
        )
        == expected
    )


def test_links_sets_with_max_allowed_difference_in_prefilter_range(spark):
    words = [f"word{n}" for n in range(400)]
    in_prefilter = ShingleSets.of_texts(
        pa.array(words), 1
    ).shingles < shingles.get_prefilter_threshold(80)
    low = np.array(words)[in_prefilter].tolist()
    high = np.array(words)[~in_prefilter].tolist()
    word_sets = [high[:16], high[:16] + low[:4], low[10:26], low[10:30]]
    word_sets += [high[20:36], high[20:36] + low[4:9]]
    rows = [(doc_id, " ".join(word_set)) for doc_id, word_set in enumerate(word_sets)]
    clusters = collect_sorted_rows(
        cluster_near_duplicates(table(spark, rows), shingle_words=1)
    )
    assert clusters == reference_jaccard_groups(rows, 1, 80) and [
        row[2] for row in clusters
    ] == [0, 0, 2, 2, 4, 5]


def test_counts_all_shingles_only_for_texts_passing_prefilter(spark, monkeypatch):
    original_map_blocks = shingles.map_blocks
    captured_inputs = []

    def spy_map_blocks(texts, *args):
        captured_inputs.append(texts)
        return original_map_blocks(texts, *args)

    monkeypatch.setattr(shingles, "map_blocks", spy_map_blocks)
    rows = [
        (n, f"{generate_text(n % 40, 200)} {generate_text(99, 20)}") for n in range(50)
    ]
    texts = table(spark, [*rows, (50, f"{rows[7][1]} more")], "id long, text string")
    shared_shingles = shingles.find_shared_shingles(
        texts, shingles.compute_corpus_stats(texts, 5, 80), 5, 80
    )
    assert (
        collect_sorted_rows(captured_inputs[-1], "id") == [(7,), (50,)]
        and shared_shingles.count() == 2
    )


def test_large_duplicate_clusters_avoid_all_pairs_comparison(
    spark, as_if_large, monkeypatch
):
    original_verify = jaccard_join._verify
    candidate_counts = []

    def spy_verify(candidates, *args):
        candidate_counts.append(candidates.count())
        return original_verify(candidates, *args)

    monkeypatch.setattr(jaccard_join, "_verify", spy_verify)
    rows = [
        (n, f"{generate_text(1, 60)} page{n}" if n % 2 else generate_text(2, 60))
        for n in range(3000)
    ]
    clusters = collect_sorted_rows(
        cluster_near_duplicates(table(spark, rows)), "doc_id", "component_id"
    )
    assert (
        clusters == [(n, n % 2) for n in range(3000)] and sum(candidate_counts) < 3000
    )


def test_handles_edge_case_rows(spark):
    long_text = generate_text(5, 400_000)
    rows = [(1, None), (2, ""), (3, " \t"), (4, "Few  WORDS"), (5, "few\nwords")]
    rows += [(6, "É"), (7, "é")]
    rows += [
        (8, long_text),
        (9, f"other start {long_text}"),
        (10, long_text[:9000]),
        (-1, "few words too"),
    ]
    docs = with_clashing_columns(table(spark, [*rows, rows[4], (None, "few words")]))
    assert collect_sorted_rows(cluster_near_duplicates(docs)) == sorted(
        [*reference_jaccard_groups(rows, 5, 80), (5, 1, 4)]
    )


def test_keeps_lowest_id_per_cluster_with_all_columns(spark):
    rows = [
        (3, generate_text(1, 50)),
        (2, f"{generate_text(1, 50)} more"),
        (4, None),
        (5, None),
        (None, "no key"),
    ]
    docs = with_clashing_columns(table(spark, rows))
    assert collect_sorted_rows(drop_near_duplicates(docs)) == collect_sorted_rows(
        docs.where("NOT doc_id <=> 3")
    )


def test_deduplicates_rows_with_same_id_and_text(spark):
    rows = [(1, generate_text(1, 50), "en", source) for source in ("a", "a", "b", None)]
    rows += (
        [(2, generate_text(1, 50))] * 2
        + [(3, None)] * 2
        + [(4, "one text"), (4, "another")]
    )
    docs = with_clashing_columns(table(spark, rows)).selectExpr(
        "*", "map(1, source) AS tags"
    )
    deduplicated_df = drop_near_duplicates(docs)
    expected = [(1, generate_text(1, 50)), (3, None), (4, "another"), (4, "one text")]
    assert (
        deduplicated_df.dtypes == docs.dtypes
        and collect_sorted_rows(deduplicated_df, "doc_id", "text") == expected
    )


def test_empty_input_has_no_clusters(spark):
    assert cluster_near_duplicates(table(spark, [])).isEmpty()


def test_sample_clusters_match_reference_sql(spark, sample_dir):
    expected = run_reference_sql("near_duplicate_groups", sample_dir)
    assert_results_equal(queries.near_duplicate_groups(spark, sample_dir), expected)
