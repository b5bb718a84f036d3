"""Match URLs against allowlist and blocklist patterns, scaling to large rule sets.

A rule can match a URL only if the URL contains every complete token (alphanumeric run) in the rule.
Each rule is therefore indexed by its token that occurs in the fewest URLs. Joining a URL's tokens
to this inverted index gives candidate rules, and only their regular expressions are evaluated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    concat,
    explode,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    struct,
    translate,
    when,
)

from plantdesk.operators.generic.joins import lookup_join
from plantdesk.operators.generic.ranking import first_per_key
from plantdesk.workspace import materialise

ALLOW, BLOCK = "allow", "block"

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_TOKEN_PATTERN = "[A-Za-z0-9]+"
# Skip tokens next to a wildcard, since they may match only part of a URL token.
_WHOLE_TOKEN_PATTERN = "(?<![A-Za-z0-9*])[A-Za-z0-9]++(?![*])"
# Added to every URL as the fallback index key for rules with no other token.
_WILDCARD_TOKEN = ""


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    *,
    default: str = ALLOW,
    key: str = "page_id",
    url: str = "url",
) -> DataFrame:
    """Return ``(key, host, path, rule, verdict)`` for each page, using the longest matching rule.

    ``rules`` has ``verdict``, ``host`` and ``path`` columns. A rule matches its host and all
    subdomains when its path is a prefix of the URL's path. ``*`` is a wildcard within a host or
    path, and a trailing ``$`` anchors the end of the path. Block rules win ties on length. If no
    rule matches, ``rule`` is null and the verdict is ``default``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#`` and is ASCII-lowercased. The path
    continues to ``?`` or ``#``. Both are empty if the URL is null or lacks ``://``. A null or empty
    rule host or path matches anything, and rules with an unknown verdict are ignored. Rules and
    pages are deduplicated, null keys are kept, extra columns are ignored, and inputs may be empty.
    """
    url_text = coalesce(col(url), lit(""))
    parsed_urls = pages.select(
        col(key).alias("key"),
        _ascii_lower(regexp_extract(url_text, "://([^/?#]*)", 1)).alias("host"),
        regexp_extract(url_text, "://[^/?#]*([^?#]*)", 1).alias("path"),
    )
    host_path = concat("host", "path")
    tokens = parsed_urls.withColumn("token", _explode_tokens(host_path, _TOKEN_PATTERN))
    index = _index_rules_by_token(rules, tokens.select("token"))

    priority = struct(length("rule"), (col("verdict") == BLOCK), "rule", "verdict")
    matches = lookup_join(tokens, index, "token", "inner").where(
        regexp_like(host_path, col("pattern"))
    )
    return (
        matches.select(*parsed_urls.columns, priority.alias("best"))
        .unionByName(parsed_urls, allowMissingColumns=True)
        .groupBy(*parsed_urls.columns)
        .agg(F.max("best").alias("best"))
        .select(
            col("key").alias(key),
            "host",
            "path",
            "best.rule",
            coalesce("best.verdict", lit(default)).alias("verdict"),
        )
    )


def _index_rules_by_token(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return one ``(token, rule, verdict, pattern)`` row per rule, keyed by its rarest token."""
    host = _ascii_lower(coalesce("host", lit("")))
    path = coalesce("path", lit(""))
    candidates = rules.where(col("verdict").isin(ALLOW, BLOCK)).select(
        _explode_tokens(
            concat(host, lit("/"), path, lit("*")), _WHOLE_TOKEN_PATTERN
        ).alias("token"),
        concat(host, path).alias("rule"),
        "verdict",
        _build_rule_regex(host, path).alias("pattern"),
    )
    rule_tokens = materialise(candidates.select("token").distinct(), "rule-tokens")
    frequencies = (
        lookup_join(url_tokens, rule_tokens, "token", "inner").groupBy("token").count()
    )
    with_counts = candidates.join(frequencies, "token", "left").fillna({"count": 0})
    length_desc = -length("token")
    rarest = first_per_key(
        with_counts, ["rule", "verdict", "pattern"], ["count", length_desc]
    )
    return materialise(rarest.drop("count"), "rule-index")


def _build_rule_regex(host: Column, path: Column) -> Column:
    """Build a rule's regex, which matches a prefix of a URL's concatenated host and path."""

    def glob_to_regex(text: Column, wildcard: str) -> Column:
        escaped = regexp_replace(text, r"[\p{Punct}&&[^*]]", r"\\$0")
        return regexp_replace(escaped, "[*]+", wildcard)

    host_glob = when(host == "", "*").otherwise(host)
    anchored_path = regexp_replace(glob_to_regex(path, ".*"), r"\\[$]\z", r"\\z")
    return concat(
        lit(r"(?s)\A(?:[^/]*\.)?"),
        glob_to_regex(host_glob, "[^/]*"),
        lit("(?![^/])"),
        anchored_path,
    )


def _explode_tokens(text: Column, pattern: str) -> Column:
    tokens = regexp_extract_all(text, lit(pattern), 0)
    return explode(array_union(tokens, array(lit(_WILDCARD_TOKEN))))


def _ascii_lower(text: Column) -> Column:
    return translate(text, _UPPER_CASE, _UPPER_CASE.lower())
