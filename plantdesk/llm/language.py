"""Language identification by hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a random bipolar (+1/-1) vector. A trigram vector is the element-wise product
of its letter vectors, each rotated by its position (binding). A profile is a sum of trigram vectors
(bundling). A text is assigned the language whose prototype has the highest cosine similarity to
the text's profile.

Trigrams are weighted by the square root of their count, so that a repeated word cannot dominate a
text's profile and a heavily duplicated text cannot dominate a language's prototype.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, greatest, lit, sort_array, struct

from plantdesk.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    count_values,
    mix64,
)
from plantdesk.llm.blocks import map_blocks, per_text
from plantdesk.workspace import staged

UNDETERMINED = "und"
# Prototypes are sent to every task. A label column with higher cardinality than this is unlikely
# to hold languages, so it is rejected.
MAX_LANGUAGES = 2000

# Counting trigrams uses about 40 bytes of memory per character, so keep blocks small.
_BLOCK_BYTES = 1 << 20
_LETTER_BITS = 21
_TRIGRAMS_PER_PRODUCT = 512
# Weights are quantised to multiples of 1/8, so sums are exact and independent of batching.
_WEIGHT_STEPS = 8
# Approximate trigram count at which a text covers half of its language's typical trigrams.
_HALF_COVERAGE_TRIGRAMS = 1000


@dataclass(frozen=True)
class LanguageProfiles:
    """One L2-normalised prototype vector per language, sorted by language name."""

    languages: tuple[str, ...]
    prototypes: np.ndarray


class _TrigramCounts(NamedTuple):
    """Sparse count matrix in COO format, sorted by column. Columns index into ``trigrams``."""

    trigrams: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    counts: np.ndarray


def fit_language_profiles(
    docs: DataFrame, *, text: str = "text", label: str = "lang", dimensions: int = 2048
) -> LanguageProfiles:
    """Fit one prototype per language from the full text of all labelled documents.

    Rows with no label or no letters are ignored, and duplicate rows are each counted. Empty input
    produces no prototypes.
    """
    if dimensions <= 0 or dimensions % 64:
        raise ValueError("dimensions must be a positive multiple of 64")

    def bundle_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = batch["lang"].dictionary_encode()
            labels = languages.dictionary
            trigram_counts = _TrigramCounts(
                batch["trigram"].to_numpy(),
                languages.indices.to_numpy(),
                np.arange(len(batch)),
                batch["count"].to_numpy(),
            )
            sums = _bundle_trigrams(trigram_counts, len(labels), dimensions)
            rows, columns = np.indices(sums.shape).reshape(2, -1)
            yield pa.record_batch(
                {"lang": labels.take(rows), "place": columns, "sum": sums.ravel()}
            )

    labelled_df = docs.select(
        col(label).cast("string").alias("lang"), col(text).alias("text")
    )
    counts_df = map_blocks(
        labelled_df.dropna(),
        _count_by_language,
        "lang string, trigram long, count long",
        _BLOCK_BYTES,
    )
    profiles_df = (
        counts_df.groupBy("lang", "trigram")
        .agg(F.sum("count").alias("count"))
        .mapInArrow(bundle_counts, "lang string, place long, sum double")
        .groupBy("lang", "place")
        .agg(F.sum("sum").alias("sum"))
        .groupBy("lang")
        .agg(sort_array(collect_list(struct("place", "sum")))["sum"].alias("profile"))
    )
    with staged(profiles_df, "prototypes") as staged_df:
        if staged_df.count() > MAX_LANGUAGES:
            raise ValueError(
                f"column {label} has more than {MAX_LANGUAGES} different values"
            )
        profiles = staged_df.toArrow().sort_by("lang")
    prototypes = pc.list_flatten(profiles["profile"]).to_numpy().reshape(-1, dimensions)
    return LanguageProfiles(
        tuple(profiles["lang"].to_pylist()), _l2_normalise(prototypes)
    )


def predict_language(text: Column | str, profiles: LanguageProfiles) -> Column:
    """Predict the language of ``text`` as a struct of ``lang_pred``, ``score`` and ``expected``.

    ``score`` is the cosine similarity to the nearest prototype, from 0 to 1. It grows with the
    square root of the text's trigram coverage of the language. ``expected`` is the approximate
    score for ordinary prose of the same length.

    Ties are broken by language name, ascending. Null texts and texts with no letters return ``und``
    with both scores 0, as do all texts if ``profiles`` is empty.
    """
    labels = pa.array([*profiles.languages, UNDETERMINED])

    def predict_batch(texts: pa.Array) -> pa.Array:
        best_idx = np.full(len(texts), len(profiles.languages))
        score = expected = np.zeros(len(texts))
        if profiles.languages:
            vectors = compute_text_profiles(texts, profiles.prototypes.shape[1])
            similarities = np.einsum(
                "td,ld->tl", _l2_normalise(vectors), profiles.prototypes
            )
            best_idx = np.where(
                vectors.any(axis=1), similarities.argmax(axis=1), best_idx
            )
            score = similarities.max(axis=1).clip(0, 1)
            expected = _expected_cosines(vectors)
        fields = ["lang_pred", "score", "expected"]
        return pa.StructArray.from_arrays(
            [labels.take(best_idx), score, expected], fields
        )

    return per_text(
        text,
        predict_batch,
        "lang_pred string, score double, expected double",
        _BLOCK_BYTES,
    )


def identify_languages(
    docs: DataFrame,
    profiles: LanguageProfiles,
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``(key, lang_pred, score)`` for every row, including duplicates and null keys.

    See ``predict_language`` for scoring details.
    """
    prediction = predict_language(text, profiles).alias("_language")
    return docs.select(key, prediction).select(
        key, "_language.lang_pred", "_language.score"
    )


def filter_by_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    *,
    wanted: Collection[str] | None = None,
    min_score: float = 0.1,
    min_share: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Keep rows in a ``wanted`` language (default: any fitted language), preserving all columns.

    Texts that are undetermined or score below ``min_score`` are dropped. The default threshold is
    over four times the chance similarity of unrelated 2,048-dimensional profiles. Any long string
    in the right alphabet passes it, so a text must also reach ``min_share`` of the expected score
    for its length.
    """
    prediction = predict_language(text, profiles)
    allowlist = sorted(
        set(profiles.languages if wanted is None else wanted) - {UNDETERMINED}
    )
    threshold = greatest(lit(min_score), prediction["expected"] * min_share)
    return docs.where(
        prediction["lang_pred"].isin(allowlist) & (prediction["score"] >= threshold)
    )


def compute_text_profiles(texts: pa.Array, dimensions: int) -> np.ndarray:
    """Compute one profile vector per text. Texts with no letters get a zero vector."""
    return _bundle_trigrams(
        _count_trigrams(texts, np.arange(len(texts))), len(texts), dimensions
    )


def generate_letter_vectors(letters: np.ndarray, dimensions: int) -> np.ndarray:
    """Generate a pseudorandom bit vector for each code point.

    A set bit represents -1. Code point 0 is the word separator.
    """
    word_offsets = np.arange(1, dimensions // 64 + 1, dtype=np.uint64) * GOLDEN_RATIO_64
    hashes = mix64(mix64(letters.astype(np.uint64))[:, None] + word_offsets)
    return np.unpackbits(hashes.view(np.uint8), axis=1)


def _count_by_language(block: pa.RecordBatch) -> pa.RecordBatch:
    languages = block["lang"].dictionary_encode()
    trigram_counts = _count_trigrams(block["text"], languages.indices.to_numpy())
    return pa.record_batch(
        {
            "lang": languages.dictionary.take(trigram_counts.rows),
            "trigram": trigram_counts.trigrams[trigram_counts.columns],
            "count": trigram_counts.counts,
        }
    )


def _count_trigrams(texts: pa.Array, row_indices: np.ndarray) -> _TrigramCounts:
    """Count lower-cased letter trigrams, collapsing each run of non-letters to one separator."""
    padded = [f" {text} " for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.int32)
    charset = np.flatnonzero(np.bincount(code_points))
    letter_lookup = np.zeros(charset[-1] + 1, np.int32)
    letter_lookup[charset] = [
        ord(char.lower()[0]) * char.isalpha() for char in map(chr, charset)
    ]
    letters = letter_lookup.take(code_points)

    starts = lengths_to_offsets([len(text) for text in padded])[:-1]
    keep_mask = letters != 0
    keep_mask[1:] |= letters[:-1] != 0
    keep_mask[starts] = True
    lengths = np.add.reduceat(keep_mask, starts, dtype=np.int64)
    letters = letters[keep_mask].astype(np.int64)

    codes = np.zeros_like(letters)
    codes[:-2] = (
        letters[:-2] << _LETTER_BITS | letters[1:-1]
    ) << _LETTER_BITS | letters[2:]
    # No trigram starts at a text's last two positions. Mark them with sentinel 0 (three separators).
    ends = np.cumsum(lengths)
    codes[ends - 1] = codes[np.maximum(ends - 2, 0)] = 0
    trigram_ids, trigrams = pd.factorize(codes, size_hint=1 << 14)
    flat_indices, counts = count_values(
        trigram_ids * len(texts) + np.repeat(row_indices, lengths)
    )
    columns, rows = np.divmod(flat_indices, len(texts))
    is_valid = trigrams[columns] != 0
    return _TrigramCounts(trigrams, rows[is_valid], columns[is_valid], counts[is_valid])


def _bundle_trigrams(
    trigram_counts: _TrigramCounts, num_rows: int, dimensions: int
) -> np.ndarray:
    """Compute each row's weighted sum of trigram vectors.

    The matrix product runs in column chunks, densifying only the rows present in each chunk.
    """
    sums = np.zeros((num_rows, dimensions))
    weights = np.rint(np.sqrt(trigram_counts.counts) * _WEIGHT_STEPS)
    fits_float32 = weights.max(initial=0) * _TRIGRAMS_PER_PRODUCT < 2**24
    dtype = np.float32 if fits_float32 else np.float64
    for start in range(0, len(trigram_counts.trigrams), _TRIGRAMS_PER_PRODUCT):
        trigrams = trigram_counts.trigrams[start : start + _TRIGRAMS_PER_PRODUCT]
        chunk = slice(
            *np.searchsorted(trigram_counts.columns, [start, start + len(trigrams)])
        )
        local_rows, rows = pd.factorize(trigram_counts.rows[chunk])
        dense = np.zeros((len(rows), len(trigrams)), dtype)
        dense[local_rows, trigram_counts.columns[chunk] - start] = weights[chunk]
        sums[rows] += dense @ _bind_trigrams(trigrams, dimensions).astype(dtype)
    return sums


def _bind_trigrams(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Compute each trigram's bipolar vector. XOR on bits is equivalent to multiplying signs."""
    bits = np.zeros((len(trigrams), dimensions), np.uint8)
    for shift in range(3):
        letter_ids, letters = pd.factorize(
            (trigrams >> shift * _LETTER_BITS) % (1 << _LETTER_BITS)
        )
        bits ^= np.roll(generate_letter_vectors(letters, dimensions), shift, axis=1)[
            letter_ids
        ]
    return 1 - 2 * bits.view(np.int8)


def _expected_cosines(profiles: np.ndarray) -> np.ndarray:
    """Estimate each profile's expected cosine similarity from its trigram count.

    Trigram vectors are nearly orthogonal, so a profile's mean square approximates that count.
    """
    num_trigrams = np.einsum("td,td->t", profiles, profiles) / (
        profiles.shape[1] * _WEIGHT_STEPS**2
    )
    return np.sqrt(num_trigrams / (num_trigrams + _HALF_COVERAGE_TRIGRAMS))


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
