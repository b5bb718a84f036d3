"""Forecast next week's ticket volume per team, for staffing."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    least,
    lit,
    median,
    sequence,
    weekday,
    when,
)

from plantdesk.operators.tickets.clients import filter_dated_tickets
from plantdesk.operators.tickets.routing import route
from plantdesk.vocabulary import TEAMS
from plantdesk.workspace import materialise

HORIZON_DAYS = 7


def forecast_volume(tickets: DataFrame, start_date: date) -> DataFrame:
    """Return forecast and actual counts per team and day for the week from ``start_date``.

    Volume has weekly seasonality, with one-off spikes caused by incidents. A team's forecast is
    therefore the median of its counts on that weekday since the table's earliest date. Weekdays
    with no history fall back to the team's daily mean.
    """
    counts = materialise(
        route(filter_dated_tickets(tickets))
        .groupBy("assigned_team", "ticket_date")
        .count(),
        "daily-counts",
    )
    start = lit(start_date)
    earliest_date = least(F.min("ticket_date"), start)
    calendar = (
        counts.agg(
            sequence(datediff(earliest_date, start), lit(HORIZON_DAYS - 1)).alias(
                "days"
            )
        )
        .select(explode("days").alias("day"))
        .select(
            date_add(start, "day").alias("ticket_date"),
            explode(lit(list(TEAMS))).alias("assigned_team"),
        )
    )
    daily_counts = calendar.join(
        counts, ["assigned_team", "ticket_date"], "left"
    ).fillna({"count": 0})

    historical_count = when(col("ticket_date") < start, col("count"))
    team_window = Window.partitionBy("assigned_team")
    weekday_window = Window.partitionBy("assigned_team", weekday("ticket_date"))
    forecast = coalesce(
        median(historical_count).over(weekday_window),
        avg(historical_count).over(team_window),
        lit(0.0),
    )
    return daily_counts.select(
        "assigned_team",
        col("ticket_date").alias("forecast_date"),
        col("count").alias("actual_count"),
        forecast.alias("forecast_count"),
    ).where(col("forecast_date") >= start)
