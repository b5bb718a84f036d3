"""Process and tokenize whole texts in Python workers, in Arrow blocks of bounded size."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from plantdesk.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    mix64,
    concat_ranges,
)

# Target block size. Texts are never split, so a long text can make a block exceed it.
BLOCK_BYTES = 2 << 20
# Overhead added per row, so that the row count is bounded even for very short texts.
_ROW_OVERHEAD_BYTES = 512


def text_or_empty(text: Column | str) -> Column:
    """Replace null with an empty string, and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def split_into_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> list[slice]:
    cumulative_bytes = np.cumsum(
        pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_OVERHEAD_BYTES
    )
    boundaries = np.flatnonzero(np.diff(cumulative_bytes // block_bytes)) + 1
    return [
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(texts)])
    ]


def per_text(
    text: Column | str,
    compute: Callable[[pa.Array], pa.Array],
    result_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Compute one value per text in an Arrow UDF, block by block. Other columns stay in the JVM."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [compute(texts[block]) for block in _iter_blocks(texts, block_bytes)]
        )

    return arrow_udf(process_batch, result_type)(text_or_empty(text))


def map_blocks(
    rows: DataFrame,
    compute: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Map each block of ``rows`` to any number of output rows. Requires a ``text`` column."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in _iter_blocks(batch["text"], block_bytes):
                yield compute(batch[block])

    return rows.withColumn("text", text_or_empty("text")).mapInArrow(
        process_partition, schema
    )


def _iter_blocks(texts: pa.Array, block_bytes: int) -> Iterator[slice]:
    """Yield block slices, releasing unused Arrow memory after each because workers are reused."""
    for block in split_into_blocks(texts, block_bytes):
        yield block
        pa.default_memory_pool().release_unused()


class TokenizedBlock(NamedTuple):
    """The words of a block, as byte spans in its UTF-8 ``data`` and as 64-bit hashes."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    hashes: np.ndarray
    per_text: np.ndarray


def tokenize_words(texts: pa.Array) -> TokenizedBlock:
    """Split texts on ASCII whitespace (space, tab, LF, VT, FF and CR) and hash each word."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    # Pad with spaces so that an 8-byte read from any word stays in bounds.
    buffer = b" ".join([b"", *encoded, b" " * 8])
    data = np.frombuffer(buffer, np.uint8)
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]

    uint64_view = np.ndarray(len(buffer) - 7, "<u8", buffer, strides=(1,))
    chunk_counts = (lengths + 7) // 8
    chunk_offsets = concat_ranges(0, chunk_counts) * 8
    remaining_bytes = (np.repeat(lengths, chunk_counts) - chunk_offsets).astype(
        np.uint64
    )
    chunks = uint64_view[np.repeat(starts, chunk_counts) + chunk_offsets] << (
        64 - 8 * np.minimum(remaining_bytes, 8)
    )
    hashes = np.add.reduceat(
        mix64(mix64(chunks) + remaining_bytes * GOLDEN_RATIO_64),
        lengths_to_offsets(chunk_counts)[:-1],
    )

    text_starts = lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1)
    return TokenizedBlock(
        data,
        starts,
        lengths,
        mix64(hashes),
        np.diff(np.searchsorted(starts, text_starts)),
    )
