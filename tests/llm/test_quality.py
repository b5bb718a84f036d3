import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, expr

from plantdesk.llm import quality, queries
from plantdesk.llm.attention import AttentionNetwork
from plantdesk.llm.passages import PASSAGE_WORDS, PassageBags, extract_passage_features
from plantdesk.llm.quality import fit_quality_model, score_quality
from plantdesk.llm.tables import read_corpus_table
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import generate_text, table, with_clashing_columns

LABEL_SCHEMA = "doc_id long, quality int"
# Synthetic spam, one passage long.
SPAM_PASSAGE = " ".join(["BUY!!", "NOW###"] * (PASSAGE_WORDS // 2))


def make_document(seed: int, num_passages: int, junk_at: int | None = None) -> str:
    passages = (
        generate_text(seed * 1000 + i, PASSAGE_WORDS) for i in range(num_passages)
    )
    return " ".join(
        SPAM_PASSAGE if i == junk_at else passage for i, passage in enumerate(passages)
    )


@pytest.fixture(scope="module")
def network(spark) -> AttentionNetwork:
    docs = [
        (n, make_document(n, 3 + n % 7, None if n % 2 else n % 3)) for n in range(120)
    ]
    docs += [(None, "no key"), (120, None), docs[0]]
    labels = [(n, n % 2) for n in range(125)] + [(0, 0), (1, 0), (2, None), (None, 1)]
    tables = table(spark, docs), table(spark, labels, LABEL_SCHEMA)
    return fit_quality_model(*map(with_clashing_columns, tables))


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    network = AttentionNetwork.untrained(4, rng)
    network.output[:] = rng.standard_normal(network.output.shape)
    bags = PassageBags(rng.standard_normal((6, 4)), np.array([3, 1, 2]))
    labels = np.array([1, 0, 0])

    def compute_loss() -> float:
        return -np.log(np.abs(1 - labels - network.forward(bags).scores)).mean()

    for weights, gradient in zip(network, network.gradient(bags, labels)):
        step = rng.standard_normal(weights.shape) * 1e-8
        loss_before = compute_loss()
        weights += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


def test_passage_features_are_independent_of_batching():
    texts = ["a a b", "", "b a a", make_document(1, 2) + " more", " \n", "É é!"]
    batched = extract_passage_features(pa.array(texts))
    per_text_features = [
        extract_passage_features(pa.array([text])).features for text in texts
    ]
    assert batched.sizes.tolist() == [1, 1, 1, 3, 1, 1]
    assert np.array_equal(batched.features, np.vstack(per_text_features))


def test_attention_peaks_on_spam_passage_in_long_document(spark, network):
    docs = table(
        spark, [(1, make_document(500, 30)), (2, make_document(500, 30, junk_at=28))]
    )
    (_, clean_score, _), (_, spam_score, attention) = collect_sorted_rows(
        score_quality(docs, network)
    )
    assert spam_score < 0.3 and clean_score > 0.7
    assert np.argmax(attention) == 28 and sum(attention) == pytest.approx(1)


def test_score_quality_handles_edge_case_rows(spark, network):
    rows = [
        (1, None),
        (2, ""),
        (3, "word"),
        (3, "word"),
        (4, generate_text(1, 400_000)),
        (None, "word"),
    ]
    actual = collect_sorted_rows(
        score_quality(with_clashing_columns(table(spark, rows)), network)
    )
    (
        null_id_score,
        null_text_score,
        empty_score,
        word_score,
        duplicate_score,
        long_score,
    ) = (score for _, score, _ in actual)
    assert (null_text_score, word_score, word_score) == pytest.approx(
        (empty_score, duplicate_score, null_id_score)
    )
    assert (
        0 <= empty_score <= 1
        and long_score > 0.7
        and len(actual[-1][2]) == -(-400_000 // PASSAGE_WORDS)
    )


def test_training_sample_respects_document_and_passage_limits(spark, monkeypatch):
    monkeypatch.setattr(quality, "fit_network", lambda bags, *_: bags.sizes.tolist())
    docs = table(spark, [(n, make_document(n, 30 if n < 5 else 2)) for n in range(40)])
    labels = table(spark, [(n, 1) for n in range(40)], LABEL_SCHEMA)
    assert len(fit_quality_model(docs, labels, max_documents=7)) == 7
    assert fit_quality_model(docs, labels, max_passages=21) == [2] * 10


def test_score_is_one_half_without_training_data(spark):
    untrained = fit_quality_model(table(spark, []), table(spark, [], LABEL_SCHEMA))
    assert collect_sorted_rows(
        score_quality(table(spark, [(1, "text")]), untrained), "score"
    ) == [(0.5,)]
    assert score_quality(table(spark, []), untrained).isEmpty()


def test_held_out_recall_exceeds_threshold_for_each_label(spark, sample_dir):
    labels = read_corpus_table(spark, sample_dir, "labels")
    labelled_predictions = (
        queries.document_quality(spark, sample_dir)
        .where("held_out")
        .join(labels, "doc_id")
    )
    recall_by_label = labelled_predictions.groupBy("quality").agg(
        avg(expr("int(predicted = quality)"))
    )
    assert [recall > 0.85 for _, recall in collect_sorted_rows(recall_by_label)] == [
        True,
        True,
    ]
