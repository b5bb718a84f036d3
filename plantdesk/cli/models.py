"""Commands for model training and batch inference."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from plantdesk.cli import shared
from plantdesk.cli.options import Arguments, Option, command, one_of
from plantdesk.cli.shared import OUTPUT, READINGS, TICKETS
from plantdesk.learning import baselines
from plantdesk.learning.classifiers import RequestTypeClassifier, UrgencyClassifier
from plantdesk.schemas import SENSOR_READING, TICKET
from plantdesk.sources.tables import read_files
from plantdesk.workspace import write_and_reload

CLASSIFIERS = {"type": RequestTypeClassifier, "urgency": UrgencyClassifier}
CLASSIFIER_OPTIONS = (
    Option("predict", " or ".join(CLASSIFIERS), one_of(CLASSIFIERS), required=True),
    Option("model", "the folder of the saved model", required=True),
)


@command(*CLASSIFIER_OPTIONS, TICKETS)
def train_classifier(spark: SparkSession, args: Arguments) -> None:
    """Train a request type or urgency classifier on labelled tickets and save the model."""
    args.predict(args.model).train(read_files(spark, args.tickets, TICKET))


@command(*CLASSIFIER_OPTIONS, TICKETS, OUTPUT)
def score_tickets(spark: SparkSession, args: Arguments) -> None:
    """Score tickets with a saved model, write the predictions and print the evaluation metric."""
    classifier = args.predict(args.model)
    scored_df = write_and_reload(
        classifier.score(read_files(spark, args.tickets, TICKET)), args.output
    )
    print(f"{classifier.quality_name}: {classifier.quality(scored_df)}")


@command(READINGS, OUTPUT)
def learn_baselines(spark: SparkSession, args: Arguments) -> None:
    """Compute each sensor's baseline level and spread and save them as a table."""
    write_and_reload(
        baselines.compute_baselines(read_files(spark, args.readings, SENSOR_READING)),
        args.output,
    )


@command(
    READINGS,
    Option("baselines", "the table that learn-baselines saved", required=True),
    Option("since", "only readings measured from this time on", shared.instant),
    OUTPUT,
)
def flag_anomalies(spark: SparkSession, args: Arguments) -> None:
    """Write the readings that are outliers relative to their sensor's baseline."""
    readings = read_files(spark, args.readings, SENSOR_READING)
    if args.since:
        readings = readings.where(col("measured_at") >= args.since)
    baselines_df = read_files(spark, args.baselines, baselines.BASELINE_SCHEMA)
    write_and_reload(baselines.detect_anomalies(readings, baselines_df), args.output)
