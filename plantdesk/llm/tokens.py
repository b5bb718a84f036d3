"""Encode full texts as token ids using a tokenizer file in the ``tokenizers`` package format."""

import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from plantdesk.llm.arrays import to_binary_array, from_binary_array
from plantdesk.llm.blocks import per_text

TOKEN_ID_DTYPE = np.dtype("<u4")
# Approximate size limit of each Python worker's word-to-ids cache. Uncached words are encoded
# once for each block in which they occur.
REMEMBERED_BYTES = 64 << 20
BLOCK_BYTES = 8 << 20

_TEXTS_PER_CALL, _WORDS_PER_TEXT = 256, 100
_PROBE_TEXT = "Two  words,\tthen\r\nmore: it's 42 é. The end.\n"


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def token_ids(spark: SparkSession, text: Column | str, tokenizer_path: str) -> Column:
    """Encode ``text`` as packed little-endian uint32 token ids. Null and empty texts yield no ids.

    No special tokens are added. The tokenizer is loaded on the driver and broadcast. If it has an
    end-of-word suffix and ignores whitespace, each worker caches the ids of the words it encodes.
    """
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    vocab = tokenizer.get_vocab().items()
    word_end_ids = np.array(
        [token_id for token, token_id in vocab if suffix and token.endswith(suffix)]
    )
    expected_ids = _encode(tokenizer, [_PROBE_TEXT])
    use_word_cache = (
        suffix
        and _encode_by_word(pa.array([_PROBE_TEXT]), tokenizer, word_end_ids, [])
        == expected_ids
    )
    # A worker loads a broadcast once, so all its tasks share the same word cache.
    broadcast_state = spark.sparkContext.broadcast((tokenizer, word_end_ids, []))

    def encode_block(texts: pa.Array) -> pa.Array:
        # Spark gives each task one core, so tokenizer threads would only contend for it.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        if use_word_cache:
            return _encode_by_word(texts, *broadcast_state.value)
        return _encode(broadcast_state.value[0], texts.to_pylist())

    return per_text(text, encode_block, "binary", BLOCK_BYTES)


def _encode(tokenizer: Tokenizer, texts: list[str]) -> pa.Array:
    ids = [
        encoding.ids
        for start in range(0, len(texts), _TEXTS_PER_CALL)
        for encoding in tokenizer.encode_batch_fast(
            texts[start : start + _TEXTS_PER_CALL], add_special_tokens=False
        )
    ]
    return to_binary_array(
        np.fromiter(chain.from_iterable(ids), TOKEN_ID_DTYPE), list(map(len, ids))
    )


def _encode_by_word(
    texts: pa.Array,
    tokenizer: Tokenizer,
    word_end_ids: np.ndarray,
    cache: list[pa.Table],
) -> pa.Array:
    """Encode texts using a ``cache`` of ``(word, ids)`` tables, adding misses until it is full."""
    # A trailing comma or full stop is a separate token, so split it off to avoid a cache miss.
    spaced_texts = pc.replace_substring_regex(texts, r"([a-z])([.,]\s)", r"\1 \2")
    word_lists = pc.ascii_split_whitespace(spaced_texts)
    words = word_lists.values.dictionary_encode()
    unique_words = misses = words.dictionary
    hits = []
    if cache:
        cached = pa.concat_tables(cache)
        hits = [cached.filter(pc.is_in(cached["word"], unique_words))]
        misses = unique_words.filter(pc.invert(pc.is_in(unique_words, hits[0]["word"])))

    is_alpha = pc.utf8_is_alpha(misses)
    alpha_words = misses.filter(is_alpha)
    other_words = misses.filter(pc.invert(is_alpha))
    new_entries = [
        pa.table(
            {
                "word": alpha_words,
                "ids": _encode_concatenated_words(
                    tokenizer, alpha_words.to_pylist(), word_end_ids
                ),
            }
        ),
        pa.table(
            {"word": other_words, "ids": _encode(tokenizer, other_words.to_pylist())}
        ),
    ]
    if sum(table.nbytes for table in cache) < REMEMBERED_BYTES:
        cache += filter(len, new_entries)

    lookup = pa.concat_tables(hits + new_entries)
    ids = lookup["ids"].take(pc.index_in(unique_words, lookup["word"])).combine_chunks()
    return pc.binary_join(
        pa.ListArray.from_arrays(word_lists.offsets, ids.take(words.indices)), b""
    )


def _encode_concatenated_words(
    tokenizer: Tokenizer, words: list[str], word_end_ids: np.ndarray
) -> pa.Array:
    """Encode words in space-joined batches for speed, then split the ids at end-of-word tokens.

    Falls back to encoding words separately if the end-of-word and word counts differ.
    """
    starts = range(0, len(words), _WORDS_PER_TEXT)
    texts = [" ".join(words[start : start + _WORDS_PER_TEXT]) for start in starts]
    ids = from_binary_array(_encode(tokenizer, texts), TOKEN_ID_DTYPE)
    end_offsets = np.flatnonzero(np.isin(ids, word_end_ids)) + 1
    if len(end_offsets) != len(words):
        return _encode(tokenizer, words)
    return to_binary_array(ids, np.diff(end_offsets, prepend=0))
