"""Detect the licence of every file in a set of repositories.

Licence files and the headers of other files are matched to templates by TF-IDF cosine similarity.
Vectors are stored as sparse tables and multiplied by joining on term. Notices are deduplicated
first, so text shared by many files is scored once. A file that declares no licence inherits from
the nearest ancestor directory that has a licence file.
"""

import re

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_distinct,
    explode,
    inline,
    lit,
    log,
    lower,
    max_by,
    md5,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    to_json,
    when,
    zip_with,
)

from plantdesk.functions.columns import evaluate_once
from plantdesk.llm.blocks import map_blocks
from plantdesk.operators.generic.joins import lookup_join
from plantdesk.operators.generic.ranking import first_per_key
from plantdesk.workspace import materialise

# Assigned to licence files that match no template.
UNKNOWN = "NOASSERTION"

_LICENCE_FILE_PATTERN = (
    r"(?i)(\A|/)((un)?licen[cs]e|copying)(-[\w-]+(\.\d)?)?(\.(txt|md|rst|lesser))?\z"
)
# A header must contain a licence keyword. Apart from short gaps, each line must match _LEGAL_WORDS.
_LICENCE_KEYWORD_PATTERN = "licen[cs]|copyright|rights reserved|public domain"
_LEGAL_WORDS = re.compile(
    f"{_LICENCE_KEYWORD_PATTERN}|permission|distribut|warrant|liab|software|conditions|damages|disclaim"
)
_GAP_LINES, _GAP_LINE_LENGTH = 2, 120
_WORD_PATTERN = r"\p{L}+|[0-9]++(?:\.[0-9]++)?"


def scan_licences(
    files: DataFrame,
    templates: DataFrame,
    *,
    min_similarity: float = 0.6,
    key: str = "doc_id",
    repository: str = "repository",
    path: str = "path",
    text: str = "text",
) -> DataFrame:
    """Return ``(key, repository, path, licence, basis, evidence_path, similarity)`` for every file.

    ``templates`` has ``licence`` and ``text`` columns, with any number of rows per licence. Files
    named LICENSE, COPYING or similar are matched in full. In other files, each block of lines with
    legal keywords is treated as a header, regardless of position. The best template is accepted if
    its cosine similarity is at least ``min_similarity``. Ties are broken by licence, ascending.

    ``basis`` is ``licence_file``, ``header``, ``inherited`` or ``none``. For ``none``, the other
    three result columns are null. Multiple licences in one file or directory are joined with
    ``AND`` and report their minimum similarity. An unmatched licence file is ``NOASSERTION`` and
    still overrides licence files in parent directories.

    Null text is treated as empty. Files with a null repository or path are excluded from
    inheritance in both directions. Duplicate rows and null keys each get a result, other columns
    are ignored, and either input may be empty.
    """
    normalised_path = regexp_replace(col(path), r"\A(?:\.?/)++|(?<=/)(?:\.?/)++", "")
    scanned_df = materialise(
        _extract_notices(
            files.select(
                col(key).alias("key"),
                col(repository).alias("repository"),
                col(path).alias("path"),
                regexp_extract(normalised_path, r"(?s)\A(.*)/", 1).alias("directory"),
                col(path)
                .rlike(_LICENCE_FILE_PATTERN)
                .eqNullSafe(True)
                .alias("is_licence_file"),
                col(text).alias("text"),
            )
        ).withColumn("wording", when(size("notices") > 0, md5(to_json("notices")))),
        "notices",
    )
    distinct_notices_df = (
        scanned_df.dropna(subset="wording").select("wording", "notices").distinct()
    )
    matches_df = materialise(
        _match_templates(distinct_notices_df, templates, min_similarity), "identified"
    )
    fallback_licences = when(col("is_licence_file"), lit([UNKNOWN]))
    declared_df = lookup_join(
        scanned_df.drop("notices"), matches_df, "wording"
    ).withColumn("licences", coalesce("licences", fallback_licences))
    declared_df = materialise(declared_df, "stated-licences")

    declared_licence = struct(
        "licences", col("path").alias("evidence_path"), "similarity"
    )
    effective_licence = when(col("licences").isNotNull(), declared_licence).otherwise(
        col("inherited")
    )
    basis = (
        when(col("is_licence_file"), "licence_file")
        .when(col("licences").isNotNull(), "header")
        .when(col("inherited").isNotNull(), "inherited")
        .otherwise("none")
    )
    return lookup_join(
        declared_df,
        _resolve_inherited_licences(declared_df),
        ["repository", "directory"],
    ).select(
        col("key").alias(key),
        col("repository").alias(repository),
        col("path").alias(path),
        array_join(effective_licence["licences"], " AND ").alias("licence"),
        basis.alias("basis"),
        effective_licence["evidence_path"].alias("evidence_path"),
        effective_licence["similarity"].alias("similarity"),
    )


def find_headers(text: str) -> list[str]:
    """Return the distinct blocks of lines that contain legal keywords, in lower case."""
    blocks, gap = [], None
    for line in text.lower().splitlines():
        if _LEGAL_WORDS.search(line):
            if gap is None:
                blocks.append([])
            blocks[-1] += [*(gap or []), line]
            gap = []
        elif (
            gap is not None and len(gap) < _GAP_LINES and len(line) <= _GAP_LINE_LENGTH
        ):
            gap.append(line)
        else:
            gap = None
    return sorted(
        {
            header
            for header in map("\n".join, blocks)
            if re.search(_LICENCE_KEYWORD_PATTERN, header)
        }
    )


def _extract_notices(files: DataFrame) -> DataFrame:
    """Replace the ``text`` column with ``notices``, the excerpts to match against templates."""

    def extract_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch["text"]
        is_licence_file = batch["is_licence_file"]
        has_keyword = pc.match_substring_regex(
            texts, _LICENCE_KEYWORD_PATTERN, ignore_case=True
        )
        notices = [[]] * len(batch)
        for row in pc.indices_nonzero(pc.or_(is_licence_file, has_keyword)).to_pylist():
            text = texts[row].as_py()
            notices[row] = (
                [text] if is_licence_file[row].as_py() else find_headers(text)
            )
        notices_array = pa.array(notices, pa.list_(pa.string()))
        return batch.drop_columns("text").append_column("notices", notices_array)

    return map_blocks(
        files,
        extract_batch,
        f"{files.drop('text').schema.toDDL()}, notices array<string>",
    )


def _match_templates(
    distinct_notices_df: DataFrame, templates: DataFrame, min_similarity: float
) -> DataFrame:
    """Return ``(wording, licences, similarity)`` for rows where any notice matches a template."""
    index_df = _index_templates(templates)
    notices_df = distinct_notices_df.select(
        "wording", posexplode("notices").alias("notice", "text")
    )
    # Out-of-vocabulary terms, such as a copyright holder's name, get the same IDF as a term that
    # appears in every template.
    tfidf_df = lookup_join(
        _compute_term_frequencies(notices_df), index_df, "term"
    ).select(
        "wording",
        "notice",
        "uses",
        (col("tf") * coalesce("idf", lit(1))).alias("weight"),
    )
    similarities_df = (
        _l2_normalise(tfidf_df, "wording", "notice")
        .withColumn("use", explode("uses"))
        .groupBy("wording", "notice", "use.licence", "use.template")
        .agg(F.round(F.sum(col("weight") * col("use.weight")), 9).alias("similarity"))
        .where(col("similarity") >= min_similarity)
    )
    best_matches_df = first_per_key(
        similarities_df, ["wording", "notice"], [-col("similarity"), "licence"]
    )
    return best_matches_df.groupBy("wording").agg(
        sort_array(collect_set("licence")).alias("licences"),
        F.min("similarity").alias("similarity"),
    )


def _index_templates(templates: DataFrame) -> DataFrame:
    """Build an inverted index ``(term, idf, uses)``, where ``uses`` holds per-template weights.

    Document frequency is counted over licences rather than templates, so adding templates for a
    licence does not lower the IDF of its name.
    """
    distinct_df = templates.select("licence", "text").dropna().distinct()
    tf_df = _compute_term_frequencies(distinct_df.withColumn("template", md5("text")))
    licence_count = distinct_df.agg(count_distinct("licence")).scalar()
    idf_df = (
        tf_df.groupBy("term")
        .agg(count_distinct("licence").alias("licences"))
        .select("term", (1 + log(licence_count / col("licences"))).alias("idf"))
    )
    tfidf_df = tf_df.join(idf_df, "term").withColumn("weight", col("tf") * col("idf"))
    postings = collect_list(struct("licence", "template", "weight")).alias("uses")
    index_df = (
        _l2_normalise(tfidf_df, "licence", "template")
        .groupBy("term", "idf")
        .agg(postings)
    )
    return materialise(index_df, "template-terms")


def _compute_term_frequencies(texts: DataFrame) -> DataFrame:
    """Return ``term`` and sublinear ``tf`` for every unigram and bigram in each row's ``text``."""
    keys = [name for name in texts.columns if name != "text"]
    next_words = F.slice("words", 2, size("words"))
    bigrams = zip_with(
        "words", next_words, lambda word, next_word: concat(word, lit(" "), next_word)
    )
    return (
        texts.withColumn(
            "words",
            evaluate_once(regexp_extract_all(lower("text"), lit(_WORD_PATTERN), 0)),
        )
        .select(*keys, explode(concat("words", array_compact(bigrams))).alias("term"))
        .groupBy(*keys, "term")
        .agg((1 + log(count("*"))).alias("tf"))
    )


def _l2_normalise(vectors: DataFrame, *keys: str) -> DataFrame:
    """L2-normalise ``weight`` per text. Group size is bounded by its unigram and bigram count."""
    terms = collect_list(struct(*vectors.drop(*keys).columns)).alias("terms")
    return (
        vectors.groupBy(*keys)
        .agg(terms, sqrt(F.sum(col("weight") ** 2)).alias("length"))
        .select(*keys, "length", inline("terms"))
        .withColumn("weight", col("weight") / col("length"))
    )


def _resolve_inherited_licences(declared_df: DataFrame) -> DataFrame:
    """Return ``(repository, directory, inherited)`` from the nearest licensed ancestor.

    Joins each directory's ancestors to the directories with a licence file and keeps the deepest.
    """
    licensed_dirs_df = (
        declared_df.where("is_licence_file")
        .withColumn("licence", explode("licences"))
        .groupBy("repository", col("directory").alias("ancestor"))
        .agg(
            sort_array(collect_set("licence")).alias("licences"),
            F.min("path").alias("evidence_path"),
            F.min("similarity").alias("similarity"),
        )
    )
    path_segments = array_remove(split("directory", "/"), "")
    ancestors_df = (
        declared_df.select("repository", "directory")
        .dropna()
        .distinct()
        .withColumn("depth", explode(sequence(lit(0), size(path_segments))))
        .withColumn("ancestor", array_join(F.slice(path_segments, 1, "depth"), "/"))
    )
    ancestor_licence = struct("licences", "evidence_path", "similarity")
    inherited_df = (
        lookup_join(
            ancestors_df,
            materialise(licensed_dirs_df, "grants"),
            ["repository", "ancestor"],
            "inner",
        )
        .groupBy("repository", "directory")
        .agg(max_by(ancestor_licence, "depth").alias("inherited"))
    )
    return materialise(inherited_df, "inheritance")
