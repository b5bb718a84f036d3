"""``lag``, ``lead`` and running aggregates for groups too large for one task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    lag,
    lead,
    lit,
    shiftright,
    struct,
    when,
)


def with_neighbour(
    rows: DataFrame,
    keys: Sequence[str],
    order_col: str,
    values: Sequence[Column | str],
    *,
    following: bool = False,
    block_bits: int = 14,
    keep: Column | bool = True,
    in_blocks: bool = True,
) -> DataFrame:
    """Add ``neighbour``: a struct of ``values`` from the group's previous row, or null.

    Set ``following`` to use the next row instead. ``order_col`` must be an integer that is unique
    within a group, so each block holds at most ``2 ** block_bits`` rows. Neighbours are resolved
    within each block, and only its first and last rows enter the group-wide window.

    ``keep`` filters the result. Passing it here drops rejected rows before the second shuffle.

    ``in_blocks`` does not affect the result. Disable it to save a shuffle when all groups are
    known to be small, in which case ``order_col`` may have any orderable type.
    """
    if not in_blocks:
        adjacent = (lead if following else lag)(struct(*values))
        group_window = Window.partitionBy(*keys).orderBy(order_col)
        return rows.withColumn("neighbour", adjacent.over(group_window)).where(
            lit(keep)
        )

    order = desc(order_col) if following else asc(order_col)
    neighbour = lag(struct(*values))
    block = shiftright(order_col, block_bits)

    block_window = Window.partitionBy(*keys, block).orderBy(order)
    is_boundary = (
        neighbour.over(block_window).isNull()
        | lead(order_col).over(block_window).isNull()
    )
    paired = rows.withColumns(
        {"neighbour": neighbour.over(block_window), "_is_end": is_boundary}
    )

    boundary_window = Window.partitionBy(*keys, when(~col("_is_end"), block)).orderBy(
        order
    )
    return (
        paired.where(col("_is_end") | keep)
        .withColumn("neighbour", coalesce("neighbour", neighbour.over(boundary_window)))
        .where(lit(keep))
        .drop("_is_end")
    )


def cumulative_aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    order_col: str,
    aggregations: Mapping[str, Callable[[str], Column]],
    *,
    block_bits: int,
) -> DataFrame:
    """Replace each column in ``aggregations`` with its running sum, maximum or similar per group.

    Rows are ordered by ``order_col``, and tied rows are included in each other's aggregate. Each
    block of ``2 ** block_bits`` positions starts from a carry-in row that aggregates the group's
    preceding blocks. ``rows`` is read twice, so materialise it first.
    """

    def aggregate_over(window: Window) -> dict[str, Column]:
        return {
            name: agg_func(name).over(window) for name, agg_func in aggregations.items()
        }

    with_block = rows.withColumn("_block", shiftright(order_col, block_bits))
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_in = (
        with_block.groupBy(*keys, "_block")
        .agg(*(agg_func(name).alias(name) for name, agg_func in aggregations.items()))
        .withColumns(aggregate_over(preceding_blocks))
    )
    # A carry-in row has a null ``order_col``, so it sorts first in its block.
    return (
        with_block.unionByName(carry_in, allowMissingColumns=True)
        .withColumns(
            aggregate_over(Window.partitionBy(*keys, "_block").orderBy(order_col))
        )
        .where(col(order_col).isNotNull())
        .drop("_block")
    )
