"""Pack documents into training sequences that each mix sources in fixed proportions.

Each source is a token queue, and deficit round-robin allocates tokens from the queues to each
window. Documents and allocations are both offset ranges in a queue, and each overlap between them
is one piece. Planning uses only token counts, so token ids are computed once and shuffled once.
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    bit_count,
    call_function,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    rpad,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from plantdesk.llm.round_robin import RoundRobinSchedule
from plantdesk.llm.tokens import BLOCK_BYTES, TOKEN_ID_DTYPE, token_ids
from plantdesk.operators.generic.joins import lookup_join
from plantdesk.session import settings
from plantdesk.workspace import materialise

# Approximate number of a queue's documents sorted by one task.
DOCUMENTS_PER_SLICE = 4_000

# Limit Arrow batches to one block to keep Python worker memory low. Half of each token id's bytes
# are zero, which zstd compresses away and the default codec does not.
_ENCODING_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(BLOCK_BYTES * 3 // 4),
    "spark.sql.parquet.compression.codec": "zstd",
}


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    end_id: int,
    window: int = 4096,
    proportions: Mapping[str | None, float] | None = None,
    max_queues: int = 64,
    seed: int = 0,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Split documents, each terminated by ``end_id``, into pieces of ``window``-token sequences.

    Returns ``(key, source, start, length, doc_tokens, sequence_id, offset, ids)`` for each piece,
    with ``ids`` in the ``token_ids`` format. Every token is in exactly one piece, and every
    sequence but the last is full. Each queue's order is derived from ``seed`` and the keys, so the
    result is independent of input partitioning.

    ``proportions`` sets each source's target share of a window, met to within three tokens. When a
    source is exhausted, the rest keep their relative proportions. Unlisted and null sources share
    the ``None`` queue, which is packed last unless it is given a share. By default, the
    ``max_queues`` largest sources get a queue each and every window matches the corpus's source mix.

    Null or empty text is encoded as the single token ``end_id``. Duplicate rows and null keys are
    still packed, other columns are ignored, and empty input produces no pieces.
    """
    if window < 1 or any(share < 0 for share in (proportions or {}).values()):
        raise ValueError("the window must be positive, and no proportion negative")
    spark = docs.sparkSession
    eos_token = lit(np.array(end_id, TOKEN_ID_DTYPE).tobytes())
    encoded_df = docs.select(
        col(key).alias("key"),
        col(source).cast("string").alias("source"),
        concat(token_ids(spark, text, tokenizer_path), eos_token).alias("ids"),
    ).withColumns(
        {
            "doc_tokens": (length("ids") / TOKEN_ID_DTYPE.itemsize).cast("long"),
            "lot": xxhash64(lit(seed), "key", "ids"),
            "row": monotonically_increasing_id(),
        }
    )
    with settings(spark, _ENCODING_SETTINGS):
        encoded_df = materialise(encoded_df, "token-ids")

    sources = _select_queue_sources(encoded_df, proportions, max_queues)
    # Unlisted and null sources share queue 0.
    queue = zeroifnull(
        array_position(lit(sources).cast("array<string>"), col("source"))
    )
    queued_df = encoded_df.select("row", "lot", "doc_tokens", queue.alias("queue"))
    token_counts, doc_counts = np.zeros((2, len(sources) + 1), np.int64)
    for queue_id, *totals in (
        queued_df.groupBy("queue").agg(F.sum("doc_tokens"), count("*")).collect()
    ):
        token_counts[queue_id], doc_counts[queue_id] = totals
    weights = (
        [proportions.get(name, 0) for name in (None, *sources)]
        if proportions
        else token_counts
    )

    allocations_df = _build_queue_allocations(
        spark, RoundRobinSchedule.weighted(token_counts, weights), window
    )
    piece_ranges_df = _join_overlapping_ranges(
        _compute_queue_offsets(queued_df, doc_counts), allocations_df, window
    )
    first_byte = col("start") * TOKEN_ID_DTYPE.itemsize + 1
    num_bytes = col("length") * TOKEN_ID_DTYPE.itemsize
    # Keep the token ids on the left: a sort-merge join reads each left row once, but would copy a
    # right row's ids for every piece.
    return encoded_df.join(piece_ranges_df, "row").select(
        col("key").alias(key),
        col("source").alias(source),
        "start",
        "length",
        "doc_tokens",
        "sequence_id",
        "offset",
        col("ids").substr(first_byte.cast("int"), num_bytes.cast("int")).alias("ids"),
    )


def assemble_sequences(
    pieces: DataFrame, *, pad_id: int, window: int = 4096
) -> DataFrame:
    """Concatenate pieces into ``(sequence_id, tokens, piece_lengths, ids)`` training sequences.

    ``ids`` is padded to ``window`` unless its length is already a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    sequences_df = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("tokens"), sorted_pieces.alias("pieces")
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded_length = when(bit_count("tokens") == 1, col("tokens")).otherwise(window)
    pad_token = lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes())
    return sequences_df.select(
        "sequence_id",
        "tokens",
        col("pieces.length").alias("piece_lengths"),
        rpad(
            concatenated_ids,
            (padded_length * TOKEN_ID_DTYPE.itemsize).cast("int"),
            pad_token,
        ).alias("ids"),
    )


def _select_queue_sources(
    encoded_df: DataFrame, proportions: Mapping | None, max_queues: int
) -> list[str]:
    if proportions:
        return sorted(name for name in proportions if name is not None)
    sizes_df = (
        encoded_df.dropna(subset="source")
        .groupBy("source")
        .agg(F.sum("doc_tokens").alias("size"))
    )
    return sorted(
        row.source for row in sizes_df.orderBy(desc("size"), "source").take(max_queues)
    )


def _compute_queue_offsets(queued_df: DataFrame, doc_counts: np.ndarray) -> DataFrame:
    """Return each document's token range in its queue as ``(row, queue, doc_from, doc_to)``.

    Offsets are a running sum within each slice plus the total size of the preceding slices.
    """
    num_slices = lit((doc_counts // DOCUMENTS_PER_SLICE + 1).tolist())[
        col("queue").cast("int")
    ]
    sliced_df = queued_df.withColumn("slice", pmod("lot", num_slices))

    def sum_preceding(col_name: str, window_spec: Window) -> Column:
        return F.sum(col_name).over(
            window_spec.rowsBetween(Window.unboundedPreceding, 0)
        ) - col(col_name)

    sizes_df = sliced_df.groupBy("queue", "slice").agg(
        F.sum("doc_tokens").alias("size")
    )
    slice_offset = sum_preceding(
        "size", Window.partitionBy("queue").orderBy("slice")
    ).alias("earlier")
    slice_offsets_df = materialise(
        sizes_df.select("queue", "slice", slice_offset), "queue-slices"
    )
    offset_in_slice = sum_preceding(
        "doc_tokens", Window.partitionBy("queue", "slice").orderBy("lot", "row")
    )
    return (
        lookup_join(sliced_df, slice_offsets_df, ["queue", "slice"], "inner")
        .withColumn("doc_from", col("earlier") + offset_in_slice)
        .select(
            "row", "queue", "doc_from", expr("doc_from + doc_tokens").alias("doc_to")
        )
    )


def _build_queue_allocations(
    spark: SparkSession, schedule: RoundRobinSchedule, window: int
) -> DataFrame:
    """Compute the token range that each sequence takes from each queue.

    Returns ``(sequence_id, offset, queue, turn_from, turn_to)``.
    """

    def allocate_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence_ids = batch["id"].to_numpy()
            queue_offsets = schedule.sent_before(
                np.append(sequence_ids, sequence_ids[-1] + 1) * window
            )
            token_counts = np.diff(queue_offsets, axis=0)
            nonzero_idx = np.nonzero(token_counts)
            yield pa.record_batch(
                {
                    "sequence_id": sequence_ids[nonzero_idx[0]],
                    "offset": (token_counts.cumsum(axis=1) - token_counts)[nonzero_idx],
                    "queue": nonzero_idx[1],
                    "turn_from": queue_offsets[:-1][nonzero_idx],
                    "turn_to": queue_offsets[1:][nonzero_idx],
                }
            )

    sequence_ids_df = spark.range(-(-int(schedule.tokens.sum()) // window))
    return sequence_ids_df.mapInArrow(
        allocate_tokens,
        "sequence_id long, offset long, queue long, turn_from long, turn_to long",
    )


def _join_overlapping_ranges(
    doc_ranges_df: DataFrame, allocations_df: DataFrame, window: int
) -> DataFrame:
    """Range-join documents to allocations using bins of ``window`` tokens.

    To avoid duplicates, each overlap is emitted only from the bin in which it starts.
    """

    def get_bin(position: Column) -> Column:
        return call_function("div", position, lit(window))

    def explode_bins(ranges_df: DataFrame, start_col: str, end_col: str) -> DataFrame:
        bins = sequence(get_bin(col(start_col)), get_bin(col(end_col) - 1))
        return ranges_df.withColumn("bin", explode(bins))

    start = greatest("doc_from", "turn_from")
    end = least("doc_to", "turn_to")
    # Force a sort-merge join: Spark estimates the allocations' size from the underlying
    # spark.range, so it might broadcast far more data than it expects.
    allocations_df = explode_bins(allocations_df, "turn_from", "turn_to").hint("merge")
    return (
        explode_bins(doc_ranges_df, "doc_from", "doc_to")
        .join(allocations_df, ["queue", "bin"])
        .where((start < end) & (get_bin(start) == col("bin")))
        .select(
            "row",
            (start - col("doc_from")).alias("start"),
            (end - start).alias("length"),
            "sequence_id",
            (col("offset") + start - col("turn_from")).alias("offset"),
        )
    )
