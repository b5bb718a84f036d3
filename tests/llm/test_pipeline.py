"""Tests for the corpus pipeline. The documents, email address and benchmark item are synthetic."""

import numpy as np
import pytest
from pyspark.sql.functions import length
from tokenizers import Tokenizer

import corpus_pipeline
from plantdesk.llm.queries import EOS_TOKEN_ID, TOKENIZER
from plantdesk.llm.tokens import get_tokenizer_path
from plantdesk.workspace import materialise
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import generate_text, table, with_clashing_columns


def words(seed: int, count: int = 80) -> str:
    return generate_text(seed, count, "abcdefg")


def write_corpus(spark, corpus_dir: str, rows: list[tuple]) -> None:
    documents = table(spark, rows).withColumn("n_chars", length("text").cast("long"))
    with_clashing_columns(documents).write.parquet(f"{corpus_dir}/documents.parquet")
    benchmark = table(spark, [(1, words(99, 20))], "item_id long, text string")
    benchmark.write.parquet(f"{corpus_dir}/benchmark.parquet")


def test_each_stage_takes_effect_and_preserves_clean_documents(spark, out):
    texts = {
        1: words(1),
        2: words(2, 30_000),
        3: None,
        4: "",
        5: generate_text(5, 80, "абвгдеж"),
        6: words(1),
        7: f"{words(1)} cafe",
        8: f"{words(8)} {words(99, 20)}",
        9: f"{words(9)} ann [at] example [dot] org",
        10: words(10),
        None: words(11),
    }
    rows = [
        (doc_id, text, *[None if doc_id in (5, 10) else "x"] * 2)
        for doc_id, text in texts.items()
    ]
    write_corpus(spark, out, [*rows, rows[5]])
    docs = spark.read.parquet(f"{out}/documents.parquet")
    expected_dtypes = docs.dtypes
    expected_ids = set(texts)
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{3, 4, 5}, {6, 7}, {8}, set()]
    ):
        docs, expected_ids = (
            materialise(stage(spark, docs, out), name),
            expected_ids - dropped_ids,
        )
        assert (
            docs.dtypes == expected_dtypes
            and {doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id")}
            == expected_ids
        )

    texts[9] = f"{words(9)} [EMAIL]"
    cleaned_rows = collect_sorted_rows(docs, "doc_id", "text", "n_chars")
    assert cleaned_rows == [
        (doc_id, texts[doc_id], len(texts[doc_id])) for doc_id in (None, 1, 2, 9, 10)
    ]
    pieces = collect_sorted_rows(
        corpus_pipeline.STAGES[-1][1](spark, docs, out), "doc_id", "start", "ids"
    )
    tokenizer = Tokenizer.from_file(get_tokenizer_path(TOKENIZER))
    expected_tokens = [
        token
        for _, text, _ in cleaned_rows
        for token in (*tokenizer.encode(text).ids, EOS_TOKEN_ID)
    ]
    assert (
        np.frombuffer(b"".join(ids for *_, ids in pieces), "<u4").tolist()
        == expected_tokens
    )


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("language_id", [None, 3, 3, 4]),
        ("near_duplicates", [None, 1, 2, 3]),
        ("decontamination", [None, 1, 2, 3, 3, 4]),
        ("personal_data", [None, 1, 2, 3, 3, 4]),
        ("packing", [None, 1, 2, 3, 3, 4]),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, out, name, kept):
    duplicate_row = (3, words(3), "x", "x")
    write_corpus(
        spark,
        out,
        [(None, words(1)), (1,), (2, ""), duplicate_row, duplicate_row, (4, words(3))],
    )
    docs = spark.read.parquet(f"{out}/documents.parquet")
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, out)
    assert [doc_id for doc_id, *_ in collect_sorted_rows(result)] == kept


def test_pipeline_handles_empty_corpus(spark, out):
    write_corpus(spark, out, [])
    assert corpus_pipeline.run(spark, out).isEmpty()
