"""Convert raw documents into packed training sequences in five materialised stages.

Each stage consumes the full output of the previous one. All but the last return input rows with the
same schema, so edge cases follow the operators' documented behaviour: the first stage drops null and
empty texts, long texts are not truncated, extra columns pass through, and an empty table stays empty.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from plantdesk.llm.decontamination import drop_contaminated
from plantdesk.llm.jaccard_join import drop_near_duplicates
from plantdesk.llm.language import filter_by_language, fit_language_profiles
from plantdesk.llm.packing import pack_documents
from plantdesk.llm.personal_data import redact_personal_data
from plantdesk.llm.queries import EOS_TOKEN_ID, TOKENIZER, piece_manifest
from plantdesk.llm.tables import held_out, read_corpus_table
from plantdesk.llm.tokens import get_tokenizer_path
from plantdesk.session import build_session
from plantdesk.workspace import materialise


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that match the profile of a language labelled in the corpus.

    Unlabelled documents can also match. If no document has a label, the result is empty.
    """
    return filter_by_language(docs, fit_language_profiles(docs.where(~held_out())))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (80% Jaccard similarity, five-word shingles).

    Documents with no words or no id are not clustered and are retained. Rows with the same id and
    text are deduplicated.
    """
    return drop_near_duplicates(docs, shingle_words=5, percent=80)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, allowing edits to up to 10% of the item.

    Null and empty texts are retained. An empty benchmark drops nothing.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars``, which is null for null text."""
    return redact_personal_data(docs).withColumn("n_chars", length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences that preserve the source mix, returning pieces with token ids.

    A null or empty text becomes a single EOS token. A null source is treated as its own source.
    """
    return piece_manifest(
        pack_documents(docs, get_tokenizer_path(TOKENIZER), end_id=EOS_TOKEN_ID), "ids"
    )


STAGES = [
    ("language_id", filter_languages),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each result in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    with build_session("corpus pipeline") as spark:
        run(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
