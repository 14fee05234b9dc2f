"""Compare the loyalty points liability report with a per-user FIFO redemption simulation."""

from collections import defaultdict
from datetime import date, timedelta

import pytest

from centavo.reports.queries import loyalty_points_liability
from centavo.settings import AS_OF
from tests.support import collect_sorted_rows, run_sql

POINT_MOVEMENTS_SQL = """
SELECT user_id, transaction_date AS moment, loyalty_points AS points FROM raw_transactions
UNION ALL
SELECT user_id, redeemed_at, -points FROM (SELECT DISTINCT * FROM loyalty_redemptions) WHERE points > 0
ORDER BY moment, points DESC
"""


def simulate_points_expiry(movements):
    granted = defaultdict(int)
    balances = defaultdict(lambda: defaultdict(int))
    for user_id, event_time, points in (row.values() for row in movements):
        if (
            user_id is None
            or event_time is None
            or not points
            or event_time.date() > AS_OF
        ):
            continue
        if points > 0:
            granted[date(event_time.year + 1, event_time.month, 1)] += points
            balances[user_id][date(event_time.year + 1, event_time.month, 1)] += points
        for expiry, available in balances[user_id].items():
            if points < 0 and expiry >= event_time.date().replace(day=1):
                balances[user_id][expiry] -= min(available, -points)
                points += min(available, -points)
    for expiry, points in sorted(granted.items()):
        unspent = [
            user_balances[expiry]
            for user_balances in balances.values()
            if user_balances.get(expiry)
        ]
        expired = (expiry + timedelta(days=31)).replace(day=1) <= AS_OF
        yield expiry, points, points - sum(unspent), sum(unspent) * expired, sum(
            unspent
        ) * (not expired), len(unspent)


@pytest.mark.parametrize("folder", ["sample_dir", "messy_dir"])
def test_points_liability_matches_simulation(spark, request, no_broadcast, folder):
    data_dir = request.getfixturevalue(folder)
    expected = list(
        simulate_points_expiry(run_sql(POINT_MOVEMENTS_SQL, data_dir).to_pylist())
    )
    assert collect_sorted_rows(loyalty_points_liability(spark, data_dir)) == expected
    assert all(any(row[column] for row in expected) for column in range(1, 6))
