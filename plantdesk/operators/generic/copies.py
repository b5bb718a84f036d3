"""Map-side deduplication for shuffles that have no partial aggregation."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, struct


def deduplicate_within_batches(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row per key in each Arrow batch, without a shuffle or state.

    Streaming ``dropDuplicates`` sends all duplicates of a key to one task. After this step, that
    task receives at most one per Arrow batch (10,000 rows by default). Only the key columns are
    sent to Python.
    """

    @arrow_udf("boolean")
    def is_first(key: pa.Array) -> pa.Array:
        table = pa.Table.from_struct_array(key)
        row_indices = np.arange(len(key))
        groups = table.append_column("_row", [row_indices]).group_by(
            table.column_names, False
        )
        return pa.array(
            np.isin(row_indices, groups.aggregate([("_row", "min")])["_row_min"])
        )

    return df.where(is_first.asNondeterministic()(struct(*keys)))
