import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import avg, expr

from plantdesk.llm import language, queries
from plantdesk.llm.language import (
    identify_languages,
    filter_by_language,
    fit_language_profiles,
)
from plantdesk.llm.tables import read_corpus_table
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import capture_plan, generate_text, table, with_clashing_columns

ALPHABETS = {"early": "abcdefg", "late": "tuvwxyz", "greek": "αβγδεζη"}


def reference_profile(text: str, dimensions: int) -> np.ndarray:
    letters = "".join(char.lower()[0] if char.isalpha() else "\0" for char in text)
    letters = re.sub("\0+", "\0", f"\0{letters}\0")
    profile = np.zeros(dimensions)
    for trigram, count in Counter(zip(letters, letters[1:], letters[2:])).items():
        bits = language.generate_letter_vectors(
            np.array(list(map(ord, trigram))), dimensions
        )
        first, second, third = 1 - 2 * bits.astype(int)
        profile += (
            round(8 * count**0.5) * np.roll(first, 2) * np.roll(second, 1) * third
        )
    return profile


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        (n, generate_text(n, 300, ALPHABETS[name]), name)
        for n, name in enumerate(list(ALPHABETS) * 3)
    ]
    edge_cases = [
        (20, None, "early"),
        (21, "123", "numbers"),
        (None, generate_text(9, 50), None),
        rows[0],
    ]
    return fit_language_profiles(with_clashing_columns(table(spark, rows + edge_cases)))


@settings(deadline=None, max_examples=50)
@given(st.lists(st.text("abÉİ𝐀字 1.", max_size=30), min_size=1, max_size=5))
def test_text_profiles_match_reference(texts):
    expected = [reference_profile(text, 128) for text in texts]
    assert np.array_equal(
        language.compute_text_profiles(pa.array(texts), 128), expected
    )


def test_profile_matches_reference_when_trigrams_span_multiple_batches():
    text = generate_text(1, 600)
    assert np.array_equal(
        language.compute_text_profiles(pa.array([text]), 64)[0],
        reference_profile(text, 64),
    )


def test_identify_languages_handles_edge_case_rows(spark, profiles):
    long_mixed_text = (
        generate_text(1, 200, "abcdefg") + " " + generate_text(2, 400_000, "tuvwxyz")
    )
    greek_row = (5, generate_text(3, 9, "ΑΒΓΔΕΖΗ"), "late")
    rows = [
        (1, None),
        (2, ""),
        (3, "42 + 1!"),
        (4, long_mixed_text),
        greek_row,
        greek_row,
    ]
    rows.append((None, "bad cafe"))
    actual = collect_sorted_rows(
        identify_languages(with_clashing_columns(table(spark, rows)), profiles)
    )
    assert profiles.languages == ("early", "greek", "late")
    assert [row[1] for row in actual] == [
        "early",
        "und",
        "und",
        "und",
        "late",
        "greek",
        "greek",
    ]
    assert [0 < score <= 1 for *_, score in actual] == [
        name != "und" for _, name, _ in actual
    ]


def test_ties_are_broken_by_language_name(spark):
    docs = table(spark, [(1, "same words", "b"), (2, "same words", "a")])
    assert collect_sorted_rows(
        identify_languages(docs, fit_language_profiles(docs)), "lang_pred"
    ) == [("a",), ("a",)]


def test_language_is_undetermined_without_training_data(spark):
    empty_profiles = fit_language_profiles(table(spark, []))
    assert collect_sorted_rows(
        identify_languages(table(spark, [(1, "words")]), empty_profiles)
    ) == [(1, "und", 0)]
    assert identify_languages(table(spark, []), empty_profiles).isEmpty()


def test_filter_preserves_rows_in_known_languages(spark, profiles):
    rows = [
        (1, generate_text(7, 30, "abcdefg")),
        (2, generate_text(7, 30, "абвгдеж")),
        (3, None),
        (4, "γαβ δεζ"),
    ]
    docs = with_clashing_columns(table(spark, rows))
    assert collect_sorted_rows(
        filter_by_language(docs, profiles)
    ) == collect_sorted_rows(docs.where("doc_id IN (1, 4)"))
    assert collect_sorted_rows(
        filter_by_language(docs, profiles, wanted=["greek"]), "doc_id"
    ) == [(4,)]


def test_filter_drops_long_gibberish_and_keeps_short_prose(spark):
    vocabulary = generate_text(1, 300).split()
    rng = random.Random(2)

    def make_sentence(num_words: int) -> str:
        return " ".join(rng.choices(vocabulary, k=num_words))

    fitted_profiles = fit_language_profiles(
        table(spark, [(n, make_sentence(2000), "known") for n in range(3)])
    )
    # Synthetic gibberish in the training alphabet: random letters and a repeated six-word phrase.
    gibberish_rows = [(4, generate_text(3, 5000)), (5, f"{make_sentence(6)} " * 500)]
    docs = table(
        spark,
        [
            (1, make_sentence(8)),
            (2, make_sentence(100)),
            (3, make_sentence(5000)),
            *gibberish_rows,
        ],
    )
    assert filter_by_language(docs, fitted_profiles, min_share=0).count() == 5
    assert collect_sorted_rows(filter_by_language(docs, fitted_profiles), "doc_id") == [
        (1,),
        (2,),
        (3,),
    ]


def test_filter_evaluates_udf_once_without_shuffle(spark, profiles, sample_dir, capsys):
    documents = read_corpus_table(spark, sample_dir, "documents")
    plan = capture_plan(filter_by_language(documents, profiles), capsys)
    assert plan.count("per_batch(") == 1 and "Exchange" not in plan


def test_held_out_accuracy_exceeds_threshold(spark, sample_dir):
    documents = read_corpus_table(spark, sample_dir, "documents")
    held_out = queries.document_languages(spark, sample_dir).where("held_out")
    labelled_predictions = held_out.join(documents, "doc_id")
    assert (
        labelled_predictions.agg(avg(expr("int(lang_pred = lang)"))).first()[0] > 0.96
    )
