"""Ranking and percentile operators for groups of any size.

A window function sorts each group in one task. These operators instead range-partition rows into
similarly sized slices, process each slice locally, and combine only one total per slice across a
group. Sampling the range bounds takes an extra pass over the input, so it is materialised first.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    isnull,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from plantdesk.operators.generic.joins import null_safe_join, lookup_join
from plantdesk.workspace import materialise

SortOrder = Sequence[Column | str]

# Groups of up to this many rows are sorted in one task, since range partitioning would cost more.
SMALL_GROUP_ROWS = 50_000


def first_per_key(rows: DataFrame, keys: Sequence[str], order: SortOrder) -> DataFrame:
    """Return the first row per key by ``order``, breaking ties on the remaining columns.

    Partial aggregation means each task shuffles one candidate per key, regardless of duplicates.
    The result stays partitioned by ``keys``, which avoids a shuffle in a later join on them.
    """
    return _select_row_per_key(rows, keys, order, F.min)


def last_per_key(rows: DataFrame, keys: Sequence[str], order: SortOrder) -> DataFrame:
    """Return the last row per key by ``order``. See ``first_per_key``."""
    return _select_row_per_key(rows, keys, order, F.max)


def _select_row_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    used_cols = {*keys, *(name for name in order if isinstance(name, str))}
    row_struct = struct(
        *order, *(name for name in rows.columns if name not in used_cols)
    )
    selected = rows.groupBy(*keys).agg(agg_func(row_struct).alias("_row"))
    return selected.select(*keys, "_row.*").select(*rows.columns)


def with_row_number(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, name: str
) -> DataFrame:
    """Add a 1-based row number per group by ``order``. Empty ``keys`` numbers rows globally."""
    rows = materialise(rows, "unnumbered")
    if rows.count() <= SMALL_GROUP_ROWS:
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        return rows.withColumn(name, row_number.cast("long"))

    # Ids are consecutive within a partition, so they rank a slice's rows without a second sort.
    sorted_rows = _assign_range_slices(rows, [*keys, *order]).sortWithinPartitions(
        *keys, *order
    )
    sliced = materialise(
        sorted_rows.withColumn("_id", monotonically_increasing_id()), name
    )

    slice_keys = [*keys, "_slice"]
    sizes = sliced.groupBy(*slice_keys).agg(
        count("*").alias("_size"), F.min("_id").alias("_id")
    )
    offset = (_slice_offset(keys) + 1 - col("_id")).alias("_shift")
    # Materialise the offsets so Spark sees they are small enough to broadcast, avoiding a shuffle.
    offsets = materialise(sizes.select(*slice_keys, offset), "shifts")
    with_offsets = null_safe_join(sliced, offsets, slice_keys, "inner")
    return with_offsets.select(*rows.columns, (col("_id") + col("_shift")).alias(name))


def summarise_by_group_size(
    rows: DataFrame,
    keys: Sequence[str],
    summarise: Callable[[DataFrame, bool], DataFrame],
) -> DataFrame:
    """Apply ``summarise(df, is_large)`` to small groups and any large ones, and union the results.

    This lets the many small groups use a cheaper plan than the few that do not fit in one task.
    """
    # Unlike the keys, their hash is never null. A collision only treats a small group as large.
    hashed = materialise(rows, "groups").withColumn("_hash", xxhash64(*keys))
    sizes = hashed.groupBy("_hash").agg(
        (count("*") > SMALL_GROUP_ROWS).alias("_is_large")
    )
    large_groups = materialise(sizes.where("_is_large"), "group-sizes")
    if large_groups.isEmpty():
        return summarise(hashed.drop("_hash"), False)
    flagged = lookup_join(hashed, large_groups, "_hash")
    small_group_rows = flagged.where(isnull("_is_large")).select(*rows.columns)
    large_group_rows = materialise(
        flagged.where("_is_large").select(*rows.columns), "large-groups"
    )
    return summarise(small_group_rows, False).unionByName(
        summarise(large_group_rows, True)
    )


def cumulative_histogram(
    histogram: DataFrame, keys: Sequence[str], value: str, *, in_slices: bool = True
) -> DataFrame:
    """Add cumulative (``rows_up_to``) and total (``group_rows``) counts to a histogram.

    ``histogram`` has a ``rows`` count per group and ``value``. Aggregate the result by ``keys``
    with ``exact_percentile``. ``in_slices`` does not affect the result. Disable it to save a
    shuffle when all groups are known to be small.
    """
    if not in_slices:
        return _with_cumulative_counts(histogram, keys, value)

    sliced = materialise(_assign_range_slices(histogram, [*keys, value]), "histogram")
    slice_keys = [*keys, "_slice"]
    sizes = sliced.groupBy(*slice_keys).agg(F.sum("rows").alias("_size"))
    other_slices_size = F.sum("_size").over(Window.partitionBy(*keys)) - col("_size")
    # Only a slice's first and last groups can span slices, so this has at most two rows per slice.
    offsets = sizes.select(
        *slice_keys,
        _slice_offset(keys).alias("_earlier"),
        other_slices_size.alias("_elsewhere"),
    ).where(col("_elsewhere") > 0)

    with_offsets = null_safe_join(sliced, broadcast(offsets), slice_keys, "left")
    return _with_cumulative_counts(with_offsets, slice_keys, value).select(
        *histogram.columns,
        (zeroifnull("_earlier") + col("rows_up_to")).alias("rows_up_to"),
        (zeroifnull("_elsewhere") + col("group_rows")).alias("group_rows"),
    )


def _with_cumulative_counts(
    histogram: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(value)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return histogram.withColumns(
        {
            "rows_up_to": F.sum("rows").over(running_window),
            "group_rows": F.sum("rows").over(full_window),
        }
    )


def exact_percentile(value: str, percent: int) -> Column:
    """Return the value at nearest rank ``ceil(percent * n / 100)`` in a ``cumulative_histogram``."""
    reaches_rank = col("rows_up_to") * 100 >= col("group_rows") * percent
    return F.min(when(reaches_rank, col(value)))


def _assign_range_slices(rows: DataFrame, order: SortOrder) -> DataFrame:
    """Range-partition by ``order`` and add the partition id as ``_slice``.

    Range bounds are sampled, so materialise the result before reusing it.
    """
    return rows.repartitionByRange(*order).withColumn("_slice", spark_partition_id())


def _slice_offset(keys: Sequence[str]) -> Column:
    """Sum ``_size`` over the group's preceding slices (at most one row per shuffle partition)."""
    return F.sum("_size").over(Window.partitionBy(*keys).orderBy("_slice")) - col(
        "_size"
    )
