"""Group tickets that reference each other's ids into threads."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, explode, lit, lower, regexp_extract_all

from plantdesk.functions.columns import is_full_match
from plantdesk.operators.generic.graphs import connected_components
from plantdesk.operators.generic.joins import lookup_join
from plantdesk.vocabulary import UUID_PATTERN
from plantdesk.workspace import staged


def assign_threads(tickets: DataFrame) -> DataFrame:
    """Return each distinct UUID ticket id, lowercased, with its thread id and thread size.

    A thread is a connected component, identified by its smallest ticket id. Only linked tickets,
    usually a small fraction of the total, go through the iterative computation.
    """
    uuid_tickets = tickets.where(is_full_match(col("ticket_id"), UUID_PATTERN))
    ticket_id = lower("ticket_id").alias("ticket_id")
    ids = uuid_tickets.select(ticket_id).distinct()

    referenced_id = explode(regexp_extract_all("request", lit(UUID_PATTERN), 0))
    references = uuid_tickets.select(ticket_id, referenced_id.alias("quoted"))
    with staged(
        references.withColumn("quoted", lower("quoted")), "quotes"
    ) as references:
        edges = lookup_join(references, ids.toDF("quoted"), "quoted", "inner").toDF(
            "node", "other"
        )
        components = connected_components(edges).withColumnRenamed("node", "ticket_id")

    return ids.join(components, "ticket_id", "left").select(
        "ticket_id",
        coalesce("component", "ticket_id").alias("thread_id"),
        coalesce("size", lit(1)).alias("thread_size"),
    )
