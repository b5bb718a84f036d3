"""Routing and validation rules, as expressions over the six ticket columns."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from plantdesk import vocabulary
from plantdesk.functions.columns import (
    violates_rule,
    first_matching_label,
    is_full_match,
)
from plantdesk.functions.times import parse_time


def assigned_team(
    team_by_type: Mapping[str, str] = vocabulary.TEAM_BY_TYPE,
    default_team: str = vocabulary.DEFAULT_TEAM,
) -> Column:
    """Look up the team by exact request type, using ``default_team`` for unknown or null types."""
    teams = (
        when(col("request_type") == request_type, team)
        for request_type, team in team_by_type.items()
    )
    return coalesce(*teams, lit(default_team))


def is_urgent() -> Column:
    """Check whether the priority is exactly high or critical. Return null for a null priority."""
    return col("priority").isin(*vocabulary.URGENT_PRIORITIES)


def has_id() -> Column:
    """Check that the ticket ID is neither null nor empty. The result is never null."""
    return col("ticket_id").isNotNull() & (col("ticket_id") != "")


def created_time() -> Column:
    """Parse ``created_at`` as a timestamp, returning null if it is malformed."""
    return parse_time(col("created_at"))


def field_rules() -> dict[str, Column]:
    """Return a predicate per field that checks non-null values against the documented format."""
    return {
        "ticket_id": is_full_match(col("ticket_id"), vocabulary.UUID_PATTERN),
        "client_id": is_full_match(col("client_id"), vocabulary.CLIENT_ID_PATTERN),
        "created_at": created_time().isNotNull(),
        "request": length("request") <= vocabulary.MAX_REQUEST_LENGTH,
        "request_type": col("request_type").isin(*vocabulary.REQUEST_TYPES),
        "priority": col("priority").isin(*vocabulary.PRIORITIES),
    }


def enum_violations() -> dict[str, Column]:
    """Return the two enum violations that block publishing a ticket, in evaluation order."""
    return {
        "invalid_request_type": violates_rule(
            col("request_type").isin(*vocabulary.REQUEST_TYPES)
        ),
        "invalid_priority": violates_rule(col("priority").isin(*vocabulary.PRIORITIES)),
    }


def reject_reason() -> Column:
    """Return the first matching label from ``enum_violations``, or null for a valid ticket."""
    return first_matching_label(enum_violations())


def violated_rules(is_duplicate: Column | None = None) -> Column:
    """Return the comma-separated names of all violated rules, or an empty string if none.

    Uniqueness cannot be determined from one row, so it is only checked given ``is_duplicate``.
    """
    rules = field_rules()
    violations = {
        "missing_ticket_id": ~has_id(),
        "invalid_ticket_id": has_id() & ~rules["ticket_id"],
        "duplicate_ticket_id": lit(False) if is_duplicate is None else is_duplicate,
        "invalid_client_id": violates_rule(rules["client_id"]),
        "invalid_created_at": violates_rule(rules["created_at"]),
        "request_too_long": ~rules["request"],
        **enum_violations(),
    }
    return concat_ws(
        ",", *(when(is_violated, name) for name, is_violated in violations.items())
    )


def content_digest() -> Column:
    """Hash all non-ID fields with SHA-256 to compare duplicates without shuffling the text."""
    content = struct("client_id", "created_at", "request", "request_type", "priority")
    return unhex(sha2(to_json(content), 256))
