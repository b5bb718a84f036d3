import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from plantdesk.llm import packing, queries, tokens
from plantdesk.llm.packing import assemble_sequences, pack_documents
from plantdesk.llm.round_robin import FIXED_POINT_SCALE, RoundRobinSchedule
from plantdesk.llm.tables import read_corpus_table
from plantdesk.llm.tokens import token_ids, get_tokenizer_path
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import generate_text, table, with_clashing_columns

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n",
    "It's É \u0301x ΟΔΟΣ\x1f字\u00a0 12,5",
    "a<|endoftext|>b\x0b\0 's",
]


@pytest.fixture(scope="module")
def words_file() -> str:
    return get_tokenizer_path(queries.TOKENIZER)


def reference_token_ids(path: str, texts: list[str | None]) -> list[list[int]]:
    non_null_texts = [text or "" for text in texts]
    return [
        encoding.ids
        for encoding in Tokenizer.from_file(path).encode_batch(
            non_null_texts, False, False
        )
    ]


def unpack_token_ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


def sequence_lengths(placements: list[tuple]) -> list[int]:
    """Return sequence lengths from sorted, contiguous ``(sequence_id, offset, length)`` tuples."""
    lengths = Counter()
    for sequence_id, offset, length in placements:
        assert offset == lengths[sequence_id] and length > 0
        lengths[sequence_id] += length
    return [lengths[i] for i in range(len(lengths))]


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 60), st.integers(1, 20)), min_size=1, max_size=5)
)
def test_schedule_matches_deficit_round_robin_simulation(queues):
    schedule = RoundRobinSchedule.weighted(*zip(*queues))
    sent = [0] * len(queues)
    deficits = [0] * len(queues)
    history = [list(sent)]
    while sent != schedule.tokens.tolist():
        for queue, quantum in enumerate(schedule.quanta):
            deficits[queue] += quantum
            while (
                deficits[queue] >= FIXED_POINT_SCALE
                and sent[queue] < schedule.tokens[queue]
            ):
                deficits[queue] -= FIXED_POINT_SCALE
                sent[queue] += 1
                history.append(list(sent))
    assert schedule.sent_before(np.arange(len(history) + 1)).tolist() == [
        *history,
        sent,
    ]


def test_schedule_is_exact_for_a_hundred_trillion_tokens():
    schedule = RoundRobinSchedule.weighted([10**14, 10**13, 10**12], [3, 1, 0])
    positions = np.array([4 * 10**12, 111 * 10**12 - 5])
    expected = [[3e12, 1e12, 3e12 / FIXED_POINT_SCALE], [1e14, 1e13, 1e12 - 5]]
    sent = schedule.sent_before(positions)
    assert sent.sum(axis=1).tolist() == positions.tolist() and np.allclose(
        sent, expected
    )


@pytest.mark.parametrize("name", [queries.TOKENIZER, "byte_bpe_50k.json"])
def test_token_ids_match_full_text_tokenization(spark, monkeypatch, name):
    monkeypatch.setattr(tokens, "BLOCK_BYTES", 3000)
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 9000)
    random_texts = (
        generate_text(seed, 200, "aasstTé.,'!_1\n"[: 3 + seed % 11])
        for seed in range(40)
    )
    texts = [*EDGE_CASE_TEXTS, *random_texts]
    path = get_tokenizer_path(name)
    docs = table(spark, list(enumerate(texts))).select(
        "doc_id", token_ids(spark, "text", path)
    )
    assert [
        unpack_token_ids(ids) for _, ids in collect_sorted_rows(docs)
    ] == reference_token_ids(path, texts)


def test_edge_case_documents_round_trip_through_full_sequences(
    spark, words_file, as_if_large
):
    texts = [*EDGE_CASE_TEXTS, "long text " * 30_000, "no key", "twice", "twice"]
    doc_ids = [*range(len(texts) - 3), None, 9, 9]
    rows = [
        (doc_id, text, "en", ["a", None][len(text or "") % 2])
        for doc_id, text in zip(doc_ids, texts)
    ]
    docs = with_clashing_columns(table(spark, rows))
    pieces = pack_documents(docs, words_file, end_id=2, window=100).cache()

    actual = Counter()
    for doc_id, start, ids in collect_sorted_rows(pieces, "doc_id", "start", "ids"):
        actual.update(
            (doc_id, *token) for token in enumerate(unpack_token_ids(ids), start)
        )
    docs_with_eos = zip(
        doc_ids, ([*ids, 2] for ids in reference_token_ids(words_file, texts))
    )
    assert actual == Counter(
        (doc_id, *token) for doc_id, ids in docs_with_eos for token in enumerate(ids)
    )
    lengths = sequence_lengths(
        collect_sorted_rows(pieces, "sequence_id", "offset", "length")
    )
    assert set(lengths[:-1]) == {100}

    sequences = collect_sorted_rows(
        assemble_sequences(pieces, pad_id=7, window=100), "sequence_id", "ids"
    )
    stream = b"".join(
        ids for *_, ids in collect_sorted_rows(pieces, "sequence_id", "offset", "ids")
    )
    padding = [7] * (100 - lengths[-1]) * (lengths[-1].bit_count() > 1)
    assert (
        unpack_token_ids(b"".join(ids for _, ids in sequences))
        == unpack_token_ids(stream) + padding
    )
    pieces.unpersist()


def test_sequences_match_target_mix_regardless_of_partitioning(
    spark, words_file, monkeypatch
):
    monkeypatch.setattr(packing, "DOCUMENTS_PER_SLICE", 7)
    sources = ["web"] * 6 + ["code"] * 3 + ["books", "unnamed"]
    docs = table(
        spark, [(n, "the " * (n % 50), "en", sources[n % 11]) for n in range(440)]
    )
    proportions = {"web": 0.5, "code": 0.2, "books": 0.3}
    pieces, repartitioned_pieces = (
        pack_documents(
            df, words_file, end_id=2, window=64, proportions=proportions
        ).collect()
        for df in (docs, docs.repartition(3))
    )
    assert sorted(pieces) == sorted(repartitioned_pieces)

    mix = defaultdict(Counter)
    for piece in pieces:
        mix[piece.sequence_id][piece.source] += piece.length
    last_books_sequence = max(
        sequence_id for sequence_id in mix if mix[sequence_id]["books"]
    )
    last_code_sequence = max(
        sequence_id for sequence_id in mix if mix[sequence_id]["code"]
    )
    cumulative_tokens = Counter()
    for sequence_id in range(last_books_sequence):
        cumulative_tokens += mix[sequence_id]
        for source, proportion in proportions.items():
            assert abs(mix[sequence_id][source] - 64 * proportion) < 3
            assert (
                abs(cumulative_tokens[source] - 64 * (sequence_id + 1) * proportion) < 2
            )
    assert all(
        abs(mix[n]["code"] - 64 * 2 / 7) < 3
        for n in range(last_books_sequence + 1, 140)
    )
    assert 40 < last_books_sequence < 140 < last_code_sequence
    assert not any(mix[n]["unnamed"] for n in range(last_code_sequence))


def test_sources_beyond_max_queues_share_a_queue(spark, words_file):
    docs = table(spark, [(n, "the", "en", f"site{n}") for n in range(30)])
    pieces = pack_documents(docs, words_file, end_id=2, window=16, max_queues=3)
    assert sequence_lengths(
        collect_sorted_rows(pieces, "sequence_id", "offset", "length")
    ) == [16, 16, 16, 12]


def test_empty_input_returns_no_pieces(spark, words_file):
    assert pack_documents(table(spark, []), words_file, end_id=2).isEmpty()


def test_sample_manifest_checksums_match_token_ids(spark, sample_dir, words_file):
    docs = dict(
        collect_sorted_rows(
            read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text"
        )
    )
    ids_with_eos = (
        [*ids, 2] for ids in reference_token_ids(words_file, list(docs.values()))
    )
    expected = dict(zip(docs, ids_with_eos))
    covered_tokens = Counter()
    pieces = collect_sorted_rows(queries.packed_pieces(spark, sample_dir))
    for doc_id, start, length, checksum, doc_tokens, *_ in pieces:
        assert (start, doc_tokens) == (covered_tokens[doc_id], len(expected[doc_id]))
        assert checksum == zlib.crc32(
            np.array(expected[doc_id][start : start + length], "<u4")
        )
        covered_tokens[doc_id] += length
    assert covered_tokens == {doc_id: len(ids) for doc_id, ids in expected.items()}
    assert set(
        sequence_lengths(sorted((*row[5:7], row[2]) for row in pieces))[:-1]
    ) == {4096}
