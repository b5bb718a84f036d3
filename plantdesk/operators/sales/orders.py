"""Order change data capture: an initial load plus versioned deltas that may arrive out of order."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    nvl2,
    struct,
    when,
)

from plantdesk.functions.times import MICROS_PER_HOUR, micros_between, micros_to_seconds
from plantdesk.operators.generic.neighbours import with_neighbour
from plantdesk.operators.generic.ranking import last_per_key
from plantdesk.schemas import BOOLEAN, ORDER, schema

INSERT, UPDATE, DELETE = "I", "U", "D"
ORDER_STATE_FIELDS = ("client_id", "order_date", "order_status")

# Deletes are kept as tombstones so that a late-arriving older change cannot restore the order.
ORDER_VERSION = schema(ORDER, is_deleted=BOOLEAN, from_delta=BOOLEAN)

# All orders share one version counter, so the version numbers of a single order are sparse.
_VERSION_BITS = 20


def get_initial_versions(orders: DataFrame) -> DataFrame:
    """Convert the initial load to the ``ORDER_VERSION`` schema."""
    return orders.select(
        *ORDER.names, lit(False).alias("is_deleted"), lit(False).alias("from_delta")
    )


def get_delta_versions(deltas: DataFrame) -> DataFrame:
    """Convert deltas to the ``ORDER_VERSION`` schema. State columns are null for deletes."""
    is_deleted = col("change_type") == DELETE
    state_cols = {name: when(~is_deleted, col(name)) for name in ORDER_STATE_FIELDS}
    return deltas.withColumns(state_cols).select(
        *ORDER.names, is_deleted.alias("is_deleted"), lit(True).alias("from_delta")
    )


def union_versions(orders: DataFrame, deltas: DataFrame) -> DataFrame:
    """Union the versions from both tables, including duplicate and stale ones."""
    return get_initial_versions(orders).unionByName(get_delta_versions(deltas))


def latest_versions(versions: DataFrame) -> DataFrame:
    """Keep the highest ``row_version`` per order, ignoring timestamps. Deltas win ties."""
    return last_per_key(versions, ["order_id"], ["row_version", "from_delta"])


def drop_deleted_orders(latest: DataFrame) -> DataFrame:
    """Filter deleted orders out of the result of ``latest_versions``."""
    return latest.where(~col("is_deleted")).select(*ORDER.names)


def get_current_orders(orders: DataFrame, deltas: DataFrame) -> DataFrame:
    """Return the initial load with all ``deltas`` applied."""
    return drop_deleted_orders(latest_versions(union_versions(orders, deltas)))


def build_version_history(orders: DataFrame, deltas: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each order. A delete only closes the previous version."""
    versions_with_next = with_neighbour(
        _deduplicate_versions(orders, deltas),
        ["order_id"],
        "row_version",
        ["modified_at"],
        following=True,
        block_bits=_VERSION_BITS,
    )
    return versions_with_next.where(~col("is_deleted")).select(
        "order_id",
        "row_version",
        *ORDER_STATE_FIELDS,
        col("modified_at").alias("valid_from"),
        col("neighbour.modified_at").alias("valid_to"),
        col("neighbour").isNull().alias("is_current"),
    )


def summarise_deliveries(landed_deltas: DataFrame) -> DataFrame:
    """Summarise the volume and delivery lag of landed deltas per ``delivery_date``."""
    delay = micros_between("modified_at", "delivered_at")
    # Rows with the same version are duplicates, so this grouping yields one row per change.
    changes = landed_deltas.groupBy(
        "delivery_date", "row_version", "order_id", "change_type"
    ).agg(
        count("*").alias("copies"),
        F.max("modified_at").alias("modified_at"),
        F.max(delay).alias("delay"),
    )
    return changes.groupBy("delivery_date").agg(
        F.sum("copies").alias("row_count"),
        count("*").alias("change_count"),
        count_distinct("order_id").alias("order_count"),
        count_if(col("change_type") == DELETE).alias("delete_count"),
        F.min("modified_at").alias("first_modified_at"),
        F.max("modified_at").alias("last_modified_at"),
        micros_to_seconds(F.max("delay")).alias("max_lag_seconds"),
    )


def summarise_status_transitions(orders: DataFrame, deltas: DataFrame) -> DataFrame:
    """Count each status transition and compute the mean hours spent in the previous status."""
    previous = col("neighbour")

    def with_previous(versions: DataFrame, condition: Column) -> DataFrame:
        value_cols = ["status", "modified_at"]
        return with_neighbour(
            versions,
            ["order_id"],
            "row_version",
            value_cols,
            block_bits=_VERSION_BITS,
            keep=condition,
        )

    status = when(col("is_deleted"), "(deleted)").otherwise(col("order_status"))
    versions = _deduplicate_versions(orders, deltas).withColumn("status", status)
    is_new_status = previous.isNull() | ~previous["status"].eqNullSafe(col("status"))
    mean_hours = (
        avg(micros_between(previous["modified_at"], "modified_at")) / MICROS_PER_HOUR
    )
    return (
        with_previous(
            with_previous(versions, is_new_status).drop("neighbour"),
            previous.isNotNull(),
        )
        .groupBy(
            previous["status"].alias("from_status"), col("status").alias("to_status")
        )
        .agg(count("*").alias("change_count"), mean_hours.alias("mean_hours"))
    )


def diff_snapshots(old: DataFrame, new: DataFrame, delivered_at: datetime) -> DataFrame:
    """Diff two full snapshots into ``ORDER_DELTA`` rows stamped with ``delivered_at``.

    A delete reuses the old ``row_version``, since deltas win ties, and takes ``delivered_at`` as
    its modification time.
    """

    def pack_into_struct(snapshot: DataFrame, name: str) -> DataFrame:
        return snapshot.select("order_id", struct(*ORDER.names[1:]).alias(name))

    before, after = col("before"), col("after")
    change_type = (
        when(before.isNull(), INSERT).when(after.isNull(), DELETE).otherwise(UPDATE)
    )
    return (
        pack_into_struct(old, "before")
        .join(pack_into_struct(new, "after"), "order_id", "full")
        .where(~before.eqNullSafe(after))
        .select(
            coalesce(after, before)["row_version"].alias("row_version"),
            "order_id",
            change_type.alias("change_type"),
            *(after[name].alias(name) for name in ORDER_STATE_FIELDS),
            nvl2(after, after["modified_at"], lit(delivered_at)).alias("modified_at"),
            lit(delivered_at).alias("delivered_at"),
        )
    )


def _deduplicate_versions(orders: DataFrame, deltas: DataFrame) -> DataFrame:
    """Deduplicate by order and ``row_version``, preferring deltas over the initial load."""
    return last_per_key(
        union_versions(orders, deltas), ["order_id", "row_version"], ["from_delta"]
    )
