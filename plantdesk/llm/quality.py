"""Score document quality using attention pooling over passages.

Labels apply to whole documents, not passages. The network learns how to weight passages, so a
low-quality section can lower the score of a long text where mean pooling would hide it. Training
uses a bounded sample; inference covers every passage of every document in one scan with no shuffle.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, broadcast, col, length, lit, xxhash64

from plantdesk.llm.arrays import to_binary_array, to_list_array, from_binary_array
from plantdesk.llm.attention import AttentionNetwork, fit_network
from plantdesk.llm.blocks import per_text
from plantdesk.llm.passages import FEATURE_COUNT, PassageBags, extract_passage_features
from plantdesk.workspace import staged

_FEATURE_STORAGE_DTYPE = np.dtype(np.float16)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_documents: int = 10_000,
    max_passages: int = 100_000,
    seed: int = 0,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
) -> AttentionNetwork:
    """Fit the network on a sample of the documents labelled 0 or 1 in ``labels``.

    Up to ``max_documents`` are sampled by key hash, and each is included in full if it fits the
    remaining ``max_passages`` budget. Null, conflicting and unmatched labels are ignored, and rows
    are deduplicated. With no training examples, the network scores every text 0.5.
    """

    def encode_features(texts: pa.Array) -> pa.Array:
        bags = extract_passage_features(texts)
        return to_binary_array(
            bags.features.astype(_FEATURE_STORAGE_DTYPE), bags.sizes * FEATURE_COUNT
        )

    sampled_labels = (
        labels.select(col(key).alias("key"), col(label).cast("int").alias("label"))
        .where(col("key").isNotNull() & col("label").isin(0, 1))
        .groupBy("key")
        .agg(avg("label").alias("label"))
        .where(col("label").isin(0, 1))
        .orderBy(xxhash64(lit(seed), "key"))
        .limit(max_documents)
    )
    examples = (
        docs.select(col(key).alias("key"), col(text).alias("text"))
        .join(broadcast(sampled_labels), "key")
        .select(
            xxhash64(lit(seed), "key", "text").alias("lot"),
            "label",
            per_text("text", encode_features, "binary").alias("features"),
        )
        .distinct()
        .withColumn(
            "size",
            length("features") / (FEATURE_COUNT * _FEATURE_STORAGE_DTYPE.itemsize),
        )
    )
    with staged(examples, "quality-examples") as examples:
        selected_hashes, passage_budget = [], max_passages
        for example_hash, size in (
            examples.select("lot", "size").orderBy("lot").take(max_documents)
        ):
            if size <= passage_budget:
                selected_hashes.append(example_hash)
                passage_budget -= size
        sample_keys = docs.sparkSession.createDataFrame(
            pa.table({"lot": pa.array(selected_hashes, pa.int64())})
        )
        sample = examples.join(broadcast(sample_keys), "lot").toArrow().sort_by("lot")
    features = from_binary_array(sample["features"], _FEATURE_STORAGE_DTYPE).reshape(
        -1, FEATURE_COUNT
    )
    bags = PassageBags(features, sample["size"].to_numpy().astype(np.int64))
    return fit_network(bags, sample["label"].to_numpy(), seed)


def predict_quality(text: Column | str, network: AttentionNetwork) -> Column:
    """Return a struct of ``score`` (probability of label 1) and per-passage ``attention`` weights.

    The prediction depends only on the text, which is never truncated. A null or empty text is
    scored as a single empty passage.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        bags = extract_passage_features(texts)
        outputs = network.forward(bags)
        attention = to_list_array(
            outputs.attention[:, 0].astype(np.float32), bags.sizes
        )
        return pa.StructArray.from_arrays(
            [outputs.scores, attention], ["score", "attention"]
        )

    return per_text(text, score_batch, "score double, attention array<float>")


def score_quality(
    docs: DataFrame,
    network: AttentionNetwork,
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``(key, score, attention)`` for every row; see ``predict_quality``.

    Rows with duplicate or null keys are kept.
    """
    prediction = predict_quality(text, network).alias("_quality")
    return docs.select(key, prediction).select(key, "_quality.*")
