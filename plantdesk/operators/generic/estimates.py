"""Inspect a query's optimized plan and size estimates without executing it."""

import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

# Logical plan nodes for data sources and narrow transformations.
_SOURCE_NODES = {
    "Relation",
    "RelationV2",
    "InMemoryRelation",
    "LocalRelation",
    "LogicalRDD",
    "Range",
}
_NARROW_NODES = {"Project", "Filter", "Generate", "Union"}


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark sizes ``table`` within ``spark.sql.autoBroadcastJoinThreshold``."""
    size = re.search(r"Statistics\(sizeInBytes=([^,)]+)", _get_optimized_plan(df))[1]
    threshold = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    return _parse_bytes(size) <= _parse_bytes(threshold)


def is_scan(df: DataFrame) -> bool:
    """Return whether ``df`` scans its sources without any join, aggregate, sort or Python UDF."""
    # Ignore the plan text after a cached relation, which describes its original lineage.
    plan, cache_node, _ = _get_optimized_plan(df).partition("InMemoryRelation")
    nodes = re.findall(r"^[ :+-]*(\w+)", plan + cache_node, re.MULTILINE)
    return set(nodes) <= _SOURCE_NODES | _NARROW_NODES


def _get_optimized_plan(df: DataFrame) -> str:
    # Spark creates and drops a temp view here. The no-op filter stops that from uncaching ``df``.
    explain_df = df.sparkSession.sql(
        "EXPLAIN COST TABLE {rows}", rows=df.where(lit(True))
    )
    return (
        explain_df.collect()[0][0]
        .split("==\n", 1)[1]
        .partition("\n== Physical Plan")[0]
    )


def _parse_bytes(size: str) -> float:
    """Convert a Spark size string, such as ``1.5 KiB``, ``10m`` or ``-1``, to bytes."""
    number, unit = re.match(
        r"(-?[0-9.]+(?:E\+[0-9]+)?) ?(.?)", size.strip().upper()
    ).groups()
    return float(number) * 1024 ** "BKMGTPE".index(unit)
