"""Queries that run each operator with its production parameters over a full corpus table."""

from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from plantdesk.llm.decontamination import find_contamination
from plantdesk.llm.jaccard_join import cluster_near_duplicates
from plantdesk.llm.language import identify_languages, fit_language_profiles
from plantdesk.llm.nearest import find_nearest_neighbours
from plantdesk.llm.packing import pack_documents
from plantdesk.llm.personal_data import PII_KINDS, find_personal_data
from plantdesk.llm.quality import fit_quality_model, score_quality
from plantdesk.llm.tables import held_out, read_corpus_table
from plantdesk.llm.tokens import get_tokenizer_path
from plantdesk.llm.url_rules import ALLOW, BLOCK, classify_urls

TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
QUALITY_THRESHOLD = 0.7
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the five nearest cosine neighbours of every 50th embedding, excluding itself."""
    embeddings = read_corpus_table(spark, sf_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.where(col("vec_id") % 50 == 0), 5
    )


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return documents containing a benchmark item, with the matched item and edit distance."""
    documents = read_corpus_table(spark, sf_dir, "documents")
    return find_contamination(documents, read_corpus_table(spark, sf_dir, "benchmark"))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, and report the matching rule."""
    rules = pa.table(list(zip(*URL_RULES)), names=["verdict", "host", "path"])
    return classify_urls(
        read_corpus_table(spark, sf_dir, "pages"), spark.createDataFrame(rules)
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into sequences that preserve the source mix, and return the manifest."""
    documents = read_corpus_table(spark, sf_dir, "documents")
    return piece_manifest(
        pack_documents(documents, get_tokenizer_path(TOKENIZER), end_id=EOS_TOKEN_ID)
    )


def piece_manifest(pieces: DataFrame, *extra_columns: str) -> DataFrame:
    """Select each piece's placement, a checksum of its token IDs, and any ``extra_columns``."""
    checksum = crc32("ids").alias("ids_crc32")
    placement_columns = "doc_tokens", "sequence_id", "offset", "source"
    return pieces.select(
        "doc_id", "start", "length", checksum, *placement_columns, *extra_columns
    )


def personal_data_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's plain PII counts by kind, and its plain and obfuscated spans."""

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    def count_plain_spans(kind: str) -> Column:
        return size(F.filter(plain_spans, lambda span: span.kind == kind)).cast("long")

    plain_spans = F.filter("spans", lambda span: ~span.disguised)
    return find_personal_data(read_corpus_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *(count_plain_spans(kind).alias(f"n_{kind}") for kind in PII_KINDS),
        sha2(format_spans(plain_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        (size("spans") - size(plain_spans)).cast("long").alias("n_disguised"),
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on the labels that are not held out."""
    documents = read_corpus_table(spark, sf_dir, "documents")
    labels = read_corpus_table(spark, sf_dir, "labels").where(~held_out())
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    scored = score_quality(documents, fit_quality_model(documents, labels))
    return scored.select("doc_id", held_out(), "score", predicted)


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the first document in its near-duplicate cluster.

    Clusters are connected components at 85% Jaccard similarity over four-word shingles.
    """
    documents = read_corpus_table(spark, sf_dir, "documents")
    return cluster_near_duplicates(documents, shingle_words=4, percent=85)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language from profiles fitted on documents that are not held out."""
    documents = read_corpus_table(spark, sf_dir, "documents")
    predictions = identify_languages(
        documents, fit_language_profiles(documents.where(~held_out()))
    )
    return predictions.select("doc_id", held_out(), "lang_pred", "score")


def read_reference_sql(name: str) -> str:
    """Read the equivalent DuckDB SQL for the named query from this module's directory."""
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")
