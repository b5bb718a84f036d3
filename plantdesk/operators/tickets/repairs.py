"""Repair ticket fields that are badly formatted but unambiguous.

Routing and the urgent list use exact matches, so values such as ``HIGH`` or ``billing`` with extra
whitespace are handled incorrectly. Repairs never guess: a value that is still invalid after
normalisation, such as a date without a time, is left unchanged.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat_ws,
    lit,
    lower,
    regexp_replace,
    replace,
    struct,
    upper,
    when,
)

from plantdesk.functions.columns import is_full_match, evaluate_once
from plantdesk.functions.tickets import violated_rules, field_rules
from plantdesk.functions.times import LOCAL_TIME_PATTERN, format_time

_UNHYPHENATED_UUID = r"\A(\w{8})(\w{4})(\w{4})(\w{4})(\w{12})\z"
_TIME_WITH_OFFSET = LOCAL_TIME_PATTERN + r"[+-](?:0\d|1[0-4]):[0-5]\d"


def repair_tickets(tickets: DataFrame) -> DataFrame:
    """Return only the repaired tickets, with ``mended_fields`` and any remaining ``violations``."""
    fixes, rules = _normalize_fields(), field_rules()
    original = col("_given")
    repaired = {
        name: when(rules[name], col(name)).otherwise(original[name]) for name in fixes
    }
    changed = (when(col(name) != original[name], name) for name in fixes)
    return (
        tickets.where(violated_rules() != "")
        .withColumn("_given", struct(*fixes))
        .withColumns(fixes)
        .withColumns(repaired)
        .select(
            *tickets.columns,
            evaluate_once(concat_ws(",", *changed)).alias("mended_fields")
        )
        .where(col("mended_fields") != "")
        .withColumn("violations", violated_rules())
    )


def _normalize_fields() -> dict[str, Column]:
    """Return an expression per field that trims whitespace and applies the canonical format."""

    def trim_field(name: str) -> Column:
        return btrim(name, lit(" \t\r\n"))

    time = replace(trim_field("created_at"), lit(" "), lit("T"))
    in_utc = when(
        is_full_match(time, _TIME_WITH_OFFSET), format_time(time.try_cast("timestamp"))
    )
    return {
        "ticket_id": regexp_replace(
            trim_field("ticket_id"), _UNHYPHENATED_UUID, "$1-$2-$3-$4-$5"
        ),
        "client_id": upper(trim_field("client_id")),
        "created_at": coalesce(in_utc, time),
        "request_type": lower(trim_field("request_type")),
        "priority": lower(trim_field("priority")),
    }
