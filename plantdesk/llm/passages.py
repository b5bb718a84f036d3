"""Split texts into passages and extract a fixed-length feature vector for each passage."""

from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from plantdesk.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    mix64,
    get_parent_indices,
    concat_ranges,
)
from plantdesk.llm.blocks import TokenizedBlock, tokenize_words

PASSAGE_WORDS = 48

# ASCII character classes. Other ASCII characters are class 0; non-ASCII bytes are the last class.
_CHAR_CLASSES = (
    ascii_lowercase,
    ascii_uppercase,
    digits,
    " \t",
    "\r\n",
    ".",
    ",;:",
    "!?",
)
_CHAR_CLASS_COUNT = len(_CHAR_CLASSES) + 2
_CHAR_CLASS_BY_BYTE = np.repeat(np.uint8([0, _CHAR_CLASS_COUNT - 1]), 128)
for _number, _characters in enumerate(_CHAR_CLASSES, 1):
    _CHAR_CLASS_BY_BYTE[list(_characters.encode())] = _number

_WORD_LENGTH_BINS = 16
_WORD_BUCKETS = 64
FEATURE_COUNT = _CHAR_CLASS_COUNT**2 + _WORD_LENGTH_BINS + _WORD_BUCKETS + 4


class PassageBags(NamedTuple):
    """One row of ``features`` per passage, with the passage count of each text in ``sizes``."""

    features: np.ndarray
    sizes: np.ndarray


def extract_passage_features(texts: pa.Array) -> PassageBags:
    """Split each text's words evenly into non-overlapping passages and compute their features.

    The features are the relative frequencies of character class bigrams, word lengths and hashed
    words, three repetition rates, and the passage length. All are square-root transformed. A text
    with no words yields a single all-zero passage.
    """
    words = tokenize_words(texts)
    bag_sizes = np.maximum(-(-words.per_text // PASSAGE_WORDS), 1)
    text_ids = get_parent_indices(words.per_text)
    positions = concat_ranges(0, words.per_text)
    passage_ids = (
        lengths_to_offsets(bag_sizes)[text_ids]
        + positions * bag_sizes[text_ids] // words.per_text[text_ids]
    )
    word_counts = np.bincount(passage_ids, minlength=bag_sizes.sum())

    def compute_frequencies(
        rows: np.ndarray, columns: np.ndarray, num_bins: int
    ) -> np.ndarray:
        counts = np.bincount(
            rows * num_bins + columns, minlength=len(word_counts) * num_bins
        )
        counts = counts.reshape(-1, num_bins)
        return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)

    features = [
        compute_frequencies(
            *_extract_char_class_bigrams(words, word_counts), _CHAR_CLASS_COUNT**2
        ),
        compute_frequencies(
            passage_ids,
            np.minimum(words.lengths, _WORD_LENGTH_BINS) - 1,
            _WORD_LENGTH_BINS,
        ),
        compute_frequencies(
            passage_ids, (words.hashes % _WORD_BUCKETS).astype(np.int64), _WORD_BUCKETS
        ),
        *(
            compute_frequencies(passage_ids, is_repeat, 2)[:, 1:]
            for is_repeat in _compute_repetition_flags(
                words, text_ids, positions, passage_ids
            )
        ),
        word_counts[:, None] / PASSAGE_WORDS,
    ]
    return PassageBags(np.sqrt(np.hstack(features), dtype=np.float32), bag_sizes)


def _extract_char_class_bigrams(
    words: TokenizedBlock, word_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the passage index and the character class bigram starting at each passage byte."""
    nonempty_passages = np.flatnonzero(word_counts)
    word_offsets = lengths_to_offsets(word_counts)
    starts = words.starts[word_offsets[nonempty_passages]]
    lengths = (words.starts + words.lengths)[
        word_offsets[nonempty_passages + 1] - 1
    ] - starts
    char_classes = _CHAR_CLASS_BY_BYTE[words.data]
    bigrams = char_classes[:-1] * _CHAR_CLASS_COUNT + char_classes[1:]
    return (
        np.repeat(nonempty_passages, lengths),
        bigrams[concat_ranges(starts, lengths)],
    )


def _compute_repetition_flags(
    words: TokenizedBlock,
    text_ids: np.ndarray,
    positions: np.ndarray,
    passage_ids: np.ndarray,
) -> list[np.ndarray]:
    """Flag consecutive repeats, words repeated in a passage, and trigrams repeated in a text."""
    lag1_hashes, lag2_hashes = (
        np.roll(words.hashes, lag) * (positions >= lag) for lag in (1, 2)
    )
    trigrams = mix64(
        (lag2_hashes * GOLDEN_RATIO_64 + lag1_hashes) * GOLDEN_RATIO_64 + words.hashes
    )
    return [
        words.hashes == lag1_hashes,
        pd.Index(words.hashes + passage_ids.astype(np.uint64)).duplicated(),
        pd.Index(trigrams + text_ids.astype(np.uint64)).duplicated(),
    ]
