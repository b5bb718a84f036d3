"""Parse WARC records (ISO 28500) and their HTTP headers, and canonicalize URLs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_position,
    arrays_zip,
    col,
    concat,
    get,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    substring_index,
    when,
)

from plantdesk.functions.columns import evaluate_once

_BLANK_LINE = "\r\n\r\n"
_HEADERS_TYPE = "array<struct<name: string, value: string>>"
# Query parameters used only for visitor tracking.
_TRACKING_PARAM_PATTERN = r"\A(?:utm_[a-z]+|gclid|fbclid)(?:=|\z)"
_URL_PATTERN = r"(?s)\A([A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)([^?#]*)\??([^#]*)"


def parse_records(raw_df: DataFrame, record_col: str = "record") -> DataFrame:
    """Parse one uncompressed WARC record per row into the columns ``resolve_revisits`` expects.

    Returns ``record_id, record_type, target_uri, captured_at, profile, truncated, payload_digest,
    status, headers, payload``. ``headers`` is an array of ``(name, value)`` in the order sent.
    Missing or malformed fields are null. Records shorter than their declared Content-Length are
    marked as truncated.
    """

    def get_field(name: str) -> Column:
        return get("values", array_position("names", name).cast("int") - 1)

    names = _parse_header_lines(lower("head"))[0]
    values = _parse_header_lines(col("head"))[1]
    content_length = get_field("content-length").try_cast("int")
    status = regexp_extract(
        _extract_header_block("block"), r"\AHTTP/[0-9.]+ ([0-9]{3})", 1
    )
    utc_timestamp = regexp_extract(get_field("warc-date"), r"\A.+Z", 0)
    is_complete = length("block").eqNullSafe(content_length)
    return (
        raw_df.select(evaluate_once(col(record_col)).alias("record"))
        .withColumn("head", _extract_header_block("record"))
        .withColumn("names", evaluate_once(names))
        .withColumn("values", evaluate_once(values))
        .withColumn(
            "block",
            evaluate_once(_extract_body("record").substr(lit(1), content_length)),
        )
        .select(
            get_field("warc-record-id").alias("record_id"),
            get_field("warc-type").alias("record_type"),
            get_field("warc-target-uri").alias("target_uri"),
            utc_timestamp.try_cast("timestamp").alias("captured_at"),
            get_field("warc-profile").alias("profile"),
            (get_field("warc-truncated").isNotNull() | ~is_complete).alias("truncated"),
            get_field("warc-payload-digest").alias("payload_digest"),
            status.try_cast("int").alias("status"),
            arrays_zip(*_parse_header_lines(_extract_header_block("block")))
            .cast(_HEADERS_TYPE)
            .alias("headers"),
            _extract_body("block").alias("payload"),
        )
    )


def get_header(headers: Column, name: str) -> Column:
    """Return the first value of a header, or null if it is absent. ``name`` must be lowercase."""
    return get(get_header_values(headers, name), 0)


def get_header_values(headers: Column, name: str) -> Column:
    return F.filter(headers, lambda header: lower(header["name"]) == name)["value"]


def canonicalize_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no scheme and host.

    Lowercases the scheme and host, and removes default ports, dot segments, fragments and tracking
    parameters. An empty path becomes ``/``, and the remaining query parameters are sorted.
    """
    trimmed = regexp_replace(url, r"\A[\s<]+|[\s>]+\z", "")
    origin, path, query = (
        regexp_extract(trimmed, _URL_PATTERN, group) for group in (1, 2, 3)
    )
    origin = regexp_replace(
        lower(origin), r"\A(?:(http://.*):80|(https://.*):443)\z", "$1$2"
    )

    def resolve_segment(acc: Column, segment: Column) -> Column:
        parent_path = regexp_replace(acc, r"/[^/]*\z", "")
        child_path = concat(acc, lit("/"), segment)
        return (
            when(segment == "..", parent_path)
            .when(segment == ".", acc)
            .otherwise(child_path)
        )

    segments = split(regexp_replace(path, r"\A/", ""), "/")
    padded_segments = when(
        path.rlike(r"/\.\.?\z"), array_append(segments, "")
    ).otherwise(segments)
    params = F.filter(
        split(query, "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    query_string = concat(lit("?"), array_join(sort_array(params), "&"))
    # Most URLs have neither dot segments nor query parameters, so skip those steps where possible.
    return concat(
        when(trimmed.rlike(_URL_PATTERN), origin),
        when(
            url.contains("/."), aggregate(padded_segments, lit(""), resolve_segment)
        ).otherwise(regexp_replace(path, r"\A\z", "/")),
        when(url.contains("?"), regexp_replace(query_string, r"\A\?\z", "")).otherwise(
            ""
        ),
    )


def _extract_header_block(message_col: str) -> Column:
    return substring_index(col(message_col).cast("string"), _BLANK_LINE, 1)


def _extract_body(message_col: str) -> Column:
    start = octet_length(_extract_header_block(message_col)) + len(_BLANK_LINE) + 1
    return col(message_col).substr(start, length(message_col))


def _parse_header_lines(header_block: Column) -> list[Column]:
    """Return arrays of header names and values, skipping the start line and unfolding headers."""
    is_folded = header_block.contains("\n ") | header_block.contains("\n\t")
    unfolded = when(
        is_folded, regexp_replace(header_block, r"\r\n[ \t]+", " ")
    ).otherwise(header_block)
    patterns = r"\r\n([^:\r]++):", r"\r\n[^:\r]++:[ \t]*+([^\r]*[^\s]|)"
    return [regexp_extract_all(unfolded, lit(pattern)) for pattern in patterns]
