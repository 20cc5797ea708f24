from decimal import Decimal
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from clickledger.schemas import BOOKING_SCHEMA, CAMPAIGN
from clickledger.stores.versioned import VersionedTable
from clickledger.streaming.budget_alerts import BudgetAlerts
from clickledger.streaming.runs import await_termination
from tests.support import timestamp_at, make_delta, make_df, make_message, rows


def test_alerts_fire_exactly_once_across_batches_crashes_and_restarts(spark, inbox):
    day = timestamp_at(0).date()
    flight = {
        "campaign_id": "c",
        "first_date": day,
        "last_date": day,
        "budget": Decimal(10),
    }
    bookings_df = make_df(spark, [{"booking_id": 1, **flight}], BOOKING_SCHEMA)

    def run_alerts(stored_cost: float) -> BudgetAlerts:
        stored_delta = make_delta(CAMPAIGN, timestamp_at(0), "c", cost=stored_cost)
        history_df = make_df(spark, [stored_delta], CAMPAIGN.delta_schema)
        alerts = BudgetAlerts(
            inbox.output, bookings_df, history_df, thresholds=(50, 80, 100)
        )
        await_termination(alerts.start(inbox.stream(), inbox.run))
        return alerts

    # A refund in the next batch brings spend back under budget before the first slot closes.
    inbox.deliver(make_message(1, cost_per_click=9))
    run_alerts(stored_cost=5.0)
    prices = {2: -8, 5: 2, 10: 1}
    inbox.deliver(
        *(
            make_message(seconds, cost_per_click=price)
            for seconds, price in prices.items()
        )
    )
    with patch.object(
        VersionedTable, "replace", side_effect=OSError("crash after alerting")
    ):
        with pytest.raises(StreamingQueryException, match="crash after alerting"):
            run_alerts(stored_cost=9.0)
    run_alerts(stored_cost=9.0)
    inbox.lose_last_commit()
    inbox.deliver(make_message(11, cost_per_click=1))
    alerts = run_alerts(stored_cost=9.0)
    columns = ("threshold_pct", "alert_time", "spent")
    assert rows(alerts.read(), *columns) == [(80, timestamp_at(10), 8.0)]
    alerts.finish()
    assert rows(alerts.read(), *columns) == [
        (80, timestamp_at(10), 8.0),
        (100, timestamp_at(15), 10.0),
    ]
