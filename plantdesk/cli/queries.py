"""Command for running named queries."""

import inspect
import json
from collections.abc import Mapping
from datetime import date, datetime
from typing import Any

from pyspark.sql import SparkSession

from plantdesk.cli import shared
from plantdesk.cli.options import Arguments, Option, UsageError, command, one_of
from plantdesk.plans.catalogue import Query, discover_queries, summary

# JSON has no date or timestamp types, so these parameters are passed as ISO 8601 strings.
_PARSERS_BY_TYPE = {datetime: shared.instant, date: date.fromisoformat}


def _get_parameter_types(query_fn: Query) -> dict[str, type]:
    parameters = inspect.signature(query_fn).parameters.values()
    return {
        param.name: param.annotation
        for param in parameters
        if param.kind is param.KEYWORD_ONLY
    }


def _parse_parameters(query_fn: Query, raw_params: Mapping[str, Any]) -> dict[str, Any]:
    types = _get_parameter_types(query_fn)
    unknown = raw_params.keys() - types.keys()
    if unknown:
        raise UsageError(
            f"{query_fn.__name__} has no parameter {', '.join(sorted(unknown))}"
        )
    return {
        name: (
            _PARSERS_BY_TYPE[types[name]](value)
            if types[name] in _PARSERS_BY_TYPE
            else value
        )
        for name, value in raw_params.items()
    }


def _format_query_list() -> str:
    entries = (
        f"  {name}({', '.join(_get_parameter_types(query_fn))})\n      {summary(query_fn)}"
        for name, query_fn in discover_queries().items()
    )
    return "\n".join(["queries and their parameters:", *entries])


@command(
    Option(
        "name", "one of the queries below", one_of(discover_queries()), required=True
    ),
    Option(
        "data", "the folder of input tables, with a <table>.parquet each", required=True
    ),
    Option("parameters", "the query's parameters, as a JSON object", json.loads),
    Option(
        "output",
        "write the result to this new folder instead of printing its first rows",
    ),
    Option("format", "the format of the written result", default="parquet"),
    details=_format_query_list(),
)
def query(spark: SparkSession, args: Arguments) -> None:
    """Run a named report or job on a directory of tables."""
    result = args.name(
        spark, args.data, **_parse_parameters(args.name, args.parameters or {})
    )
    if args.output:
        result.write.format(args.format).save(args.output)
    else:
        result.show(50, truncate=60)
