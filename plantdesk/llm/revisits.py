"""Resolve "not modified" revisit records to the content of a previously fetched response.

A revisit resolves to the latest earlier full response for the same canonical URL, provided their
validators match. Its headers then update the response's, following HTTP cache rules (RFC 9111).

Captures are range-partitioned evenly by URL and time, and only one response per partition is
carried forward to the next. This handles skew: a URL with a third of all captures is spread over
many tasks. Payloads are excluded from this shuffle and joined back at the end.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    broadcast,
    coalesce,
    col,
    concat,
    expr,
    last,
    lit,
    lower,
    monotonically_increasing_id,
    spark_partition_id,
    split,
    struct,
    transform,
    when,
)

from plantdesk.functions.columns import (
    violates_rule,
    first_matching_label,
    evaluate_once,
)
from plantdesk.llm.warc import canonicalize_url, get_header, get_header_values
from plantdesk.operators.generic.joins import lookup_join
from plantdesk.workspace import materialise

RESOLVED = "resolved"
NOT_MODIFIED = "/revisit/server-not-modified"

# Hop-by-hop headers and headers describing the stored payload, which a revisit must not overwrite.
NON_UPDATABLE_HEADERS = (
    "connection",
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per not-modified revisit in ``records``, the output of ``parse_records``.

    The columns are ``record_id, url, captured_at, response_id, response_at, outcome, headers,
    payload``. A full response has status 200 and is not truncated. It must strictly precede the
    revisit, and timestamp ties are broken by the highest ID. The first matching outcome applies:

    - ``no_response``: no earlier response exists, or the revisit has no valid URL or timestamp.
    - ``digest_mismatch``: both records have a payload digest, and the digests differ.
    - ``etag_mismatch``: the revisit has an ETag that the response does not match. A strong ETag
      only matches a strong one, while a weak ETag matches either.
    - ``date_mismatch``: it has no ETag, but has a ``Last-Modified`` the response does not match.
    - ``resolved``: the only outcome for which merged headers and a payload are populated.

    Responses with a null ID, timestamp or payload are ignored, and those sharing an ID are treated
    as duplicates. Revisits are not deduplicated. Null headers are treated as empty, extra columns
    are ignored, and input without revisits yields no rows.
    """
    is_revisit = (col("record_type") == "revisit") & col("profile").endswith(
        NOT_MODIFIED
    )
    is_full_response = expr(
        "record_type = 'response' AND status = 200 AND truncated IS NOT TRUE"
        " AND record_id IS NOT NULL AND captured_at IS NOT NULL AND payload IS NOT NULL"
    )
    captures = records.where(is_revisit | is_full_response).select(
        "record_id",
        canonicalize_url(col("target_uri")).alias("url"),
        "captured_at",
        (col("record_type") == "response").alias("is_response"),
        "payload_digest",
        coalesce("headers", array()).alias("headers"),
    )
    classified = (
        _with_latest_response(materialise(captures, "captures"))
        .withColumn("outcome", evaluate_once(_resolution_outcome()))
        .transform(_with_merged_headers)
    )
    is_resolved = col("outcome") == RESOLVED
    revisits = classified.select(
        "record_id",
        "url",
        "captured_at",
        col("response.record_id").alias("response_id"),
        col("response.captured_at").alias("response_at"),
        "outcome",
        when(is_resolved, col("merged")).alias("headers"),
    )
    revisits = materialise(revisits, "revisits")
    payloads = (
        records.where(is_full_response)
        .groupBy(col("record_id").alias("response_id"))
        .agg(F.max("payload").alias("payload"))
    )
    resolved = lookup_join(
        revisits.where(is_resolved), payloads, "response_id", "inner"
    )
    return revisits.where(~is_resolved).unionByName(resolved, allowMissingColumns=True)


def _with_latest_response(captures: DataFrame) -> DataFrame:
    """Return revisits with a ``response`` struct holding their URL's latest earlier response."""
    sort_columns = [
        "url",
        "captured_at",
        "is_response",
        "record_id",
        "payload_digest",
        "headers",
    ]
    # Range boundaries are sampled, so materialise the partitions before reading them twice. The
    # row ID lets duplicates of one record be split across partitions.
    with_row_id = captures.withColumn("row", monotonically_increasing_id())
    repartitioned = with_row_id.repartitionByRange(*sort_columns, "row").drop("row")
    with_partition_id = materialise(
        repartitioned.withColumn("slice", spark_partition_id()), "capture-slices"
    )
    response = when(col("is_response"), struct(*sort_columns))

    # One row per partition, so the shuffle partition count bounds this window and the broadcast.
    preceding_partitions = Window.orderBy("slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry_forward = (
        with_partition_id.groupBy("slice")
        .agg(F.max(response).alias("last"))
        .select("slice", F.max("last").over(preceding_partitions).alias("carried"))
    )
    partition_window = Window.partitionBy("slice", "url").orderBy(*sort_columns[1:])
    previous_response = last(response, True).over(
        partition_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        with_partition_id.withColumn("before", previous_response)
        .where(~col("is_response"))
        .join(broadcast(carry_forward), "slice")
        .withColumn("response", coalesce("before", "carried"))
        .withColumn(
            "response", when(col("response.url") == col("url"), col("response"))
        )
    )


def _resolution_outcome() -> Column:
    def get_header_pair(name: str) -> tuple[Column, Column]:
        return get_header(col("headers"), name), get_header(
            col("response.headers"), name
        )

    etag, stored_etag = get_header_pair("etag")
    last_modified, stored_last_modified = get_header_pair("last-modified")
    etags_match = (etag == stored_etag) | (etag == concat(lit("W/"), stored_etag))
    return first_matching_label(
        {
            "no_response": col("response").isNull(),
            "digest_mismatch": lower("payload_digest")
            != lower("response.payload_digest"),
            "etag_mismatch": etag.isNotNull() & violates_rule(etags_match),
            "date_mismatch": etag.isNull()
            & last_modified.isNotNull()
            & violates_rule(last_modified == stored_last_modified),
            RESOLVED: lit(True),
        }
    )


def _with_merged_headers(pairs: DataFrame) -> DataFrame:
    """Add ``merged``: the response's headers with the revisit's updatable ones upserted by name."""

    def drop_headers(headers_column: str, names_column: str) -> Column:
        return F.filter(
            headers_column,
            lambda header: ~array_contains(names_column, lower(header["name"])),
        )

    connection = lower(array_join(get_header_values(col("headers"), "connection"), ","))
    non_updatable = concat(
        lit(list(NON_UPDATABLE_HEADERS)), split(connection, r"\s*,\s*")
    )
    return (
        pairs.withColumn("fixed", evaluate_once(non_updatable))
        .withColumn("updates", drop_headers("headers", "fixed"))
        .withColumn(
            "replaced",
            evaluate_once(transform("updates.name", lambda name: lower(name))),
        )
        .withColumn(
            "merged", concat(drop_headers("response.headers", "replaced"), "updates")
        )
    )
