"""Tests for the classifiers and the volume forecast on held-out data."""

from collections import Counter
from datetime import timedelta
from statistics import mean

import pytest
from plantdesk.learning.classifiers import RequestTypeClassifier, UrgencyClassifier
from plantdesk.learning.forecast import forecast_volume
from plantdesk.operators.tickets.clients import compute_daily_team_workload
from plantdesk.schemas import TICKET
from plantdesk.vocabulary import PRIORITIES, REQUEST_TYPES, URGENT_PRIORITIES
from tests.building import utc_time, make_df, november_date, ticket
from tests.comparing import collect_sorted_rows

CUTOFF = utc_time("2025-11-24T00:00")
AFTER_CUTOFF = "2025-11-24T00:00:00"


@pytest.mark.parametrize(
    ("classifier", "default"),
    [(RequestTypeClassifier, "general"), (UrgencyClassifier, 0.5)],
)
def test_held_out_rows_are_excluded_from_training(spark, out, classifier, default):
    held_out_rows = [
        ticket(created_at=AFTER_CUTOFF),
        ticket(created_at="2025", request=""),
        {},
        {},
    ]
    tickets_df = make_df(spark, TICKET, held_out_rows)
    scored_df = classifier(f"{out}/model").train_and_score(
        tickets_df, CUTOFF, f"{out}/s"
    )
    assert [row[-1] for row in scored_df.collect()] == [default] * 4


def test_saved_model_scores_full_text_and_handles_unseen_labels(spark, out):
    training_rows = [
        ticket(request="invoice", request_type="billing"),
        ticket(request="login", request_type="account"),
    ]
    RequestTypeClassifier(f"{out}/model").train(make_df(spark, TICKET, training_rows))

    texts = ["well " * 5000 + "INVOICE", "well " * 5000 + "login"]
    unseen_df = make_df(spark, TICKET, [ticket(request=text) for text in texts])
    scored_df = RequestTypeClassifier(f"{out}/model").score(unseen_df)
    assert [row.predicted_type for row in scored_df.collect()] == ["billing", "account"]


def test_forecast_ignores_spikes_and_future_data(spark):
    monday_counts = {3: 2, 10: 50, 17: 2, 24: 9}
    days = Counter(monday_counts).elements()
    tickets = [ticket(created_at=f"2025-11-{day:02}T09:00:00") for day in days]
    tickets += [ticket(request_type="billing", created_at=AFTER_CUTOFF), {}]
    forecast_rows = collect_sorted_rows(
        forecast_volume(make_df(spark, TICKET, tickets), november_date(24))
    )
    assert len(forecast_rows) == 28
    assert [row for row in forecast_rows if row[2:] != (0, 0)] == [
        ("Billing Team", november_date(24), 1, 0),
        ("Technical Support", november_date(24), 9, 2),
    ]


def test_forecast_trains_on_full_history(spark):
    days = (november_date(24) - timedelta(days=days_ago) for days_ago in range(57, 257))
    tickets = [ticket(created_at=f"{day}T09:00:00") for day in days] * 10
    forecast_df = forecast_volume(make_df(spark, TICKET, tickets), november_date(24))
    assert (
        collect_sorted_rows(forecast_df, "forecast_count") == [(0,)] * 21 + [(10,)] * 7
    )
