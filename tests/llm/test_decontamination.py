"""Tests for benchmark decontamination. The items defined here and their edits are synthetic."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from plantdesk.llm import queries
from plantdesk.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    substring_edit_distance,
)
from plantdesk.llm.tables import read_corpus_table
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import generate_text, table, with_clashing_columns

BENCHMARK_ITEM = "item_id long, text string"
QUESTION = "Which planet of the solar system has the most known moons?"


def reference_edit_distance(item: str, text: str) -> int:
    row = [0] * (len(text) + 1)
    for item_char in item:
        prev_row, row = row, [row[0] + 1]
        for pos, char in enumerate(text):
            row.append(
                min(
                    prev_row[pos] + (char != item_char),
                    prev_row[pos + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "a", "d"]) + text[pos + rng.randrange(2) :]
    return text


@settings(deadline=None)
@given(st.text("abé", min_size=1, max_size=90), st.text("abéc", max_size=120))
def test_bit_parallel_edit_distance_matches_reference(item, text):
    assert substring_edit_distance(item, text) == reference_edit_distance(item, text)


def test_finds_exactly_the_matches_within_edit_budget_across_shards(spark):
    rng = random.Random(1)
    items = [(n, "".join(rng.choices("abcd", k=20 + 9 * n))) for n in range(6)]
    docs = [
        (
            n,
            "cd" * (n % 3)
            + apply_random_edits(items[n % 6][1], rng.randrange(18), rng)
            + "b" * (n % 2),
        )
        for n in range(240)
    ]
    pairs = (
        (doc_id, item_id, reference_edit_distance(item, text), item)
        for doc_id, text in docs
        for item_id, item in items
    )
    expected = [(*pair, len(item) * 15 // 100) for *pair, item in pairs]
    expected = [row for row in expected if row[2] <= row[3]]
    matches = find_contamination(
        table(spark, docs),
        table(spark, items, BENCHMARK_ITEM),
        error_percent=15,
        shard_characters=140,
    )
    assert (
        sum(row[2] == row[3] for row in expected) > 5
        and collect_sorted_rows(matches) == expected
    )


def test_handles_edge_case_documents_and_items(spark):
    uppercase_question = QUESTION.upper().replace(" ", " \n")
    items = [
        (1, QUESTION),
        (1, QUESTION),
        (2, QUESTION),
        (3, None),
        (4, " "),
        (5, "moons"),
    ]
    rows = [
        (1, None),
        (2, ""),
        (3, uppercase_question),
        (3, uppercase_question),
        (3, "many moons"),
        (None, QUESTION[2:]),
    ]
    rows += [(None, "clean"), (4, f"{generate_text(1, 400_000)} {QUESTION}")]
    docs = with_clashing_columns(table(spark, rows))
    benchmark = with_clashing_columns(table(spark, items, BENCHMARK_ITEM))
    matches = collect_sorted_rows(
        find_contamination(docs, benchmark), "doc_id", "item_id", "edit_distance"
    )
    duplicate_matches = [(3, 1, 0), (3, 1, 0), (3, 2, 0), (3, 2, 0)]
    assert matches == [
        (None, 1, 2),
        (None, 2, 2),
        *duplicate_matches,
        (4, 1, 0),
        (4, 2, 0),
    ]
    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.columns == docs.columns
    assert collect_sorted_rows(clean_df, "text") == [
        (None,),
        ("",),
        ("clean",),
        ("many moons",),
    ]


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        drop_contaminated(
            table(spark, [(1, QUESTION)]), table(spark, [], BENCHMARK_ITEM)
        ).count()
        == 1
    )
    assert find_contamination(
        table(spark, []), table(spark, [(1, QUESTION)], BENCHMARK_ITEM)
    ).isEmpty()


def test_finds_all_exact_matches_in_sample(spark, sample_dir):
    docs = collect_sorted_rows(
        read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    items = collect_sorted_rows(read_corpus_table(spark, sample_dir, "benchmark"))
    exact_matches = {
        (doc_id, item_id)
        for doc_id, text in docs
        for item_id, item in items
        if item in (text or "")
    }
    matches = set(
        collect_sorted_rows(
            queries.contaminated_documents(spark, sample_dir), "doc_id", "item_id"
        )
    )
    assert (
        exact_matches
        and exact_matches <= matches
        and len(matches) < 1.2 * len(exact_matches)
    )
