"""Bikes and docks needed at the start of a day."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone
from itertools import accumulate
from zoneinfo import ZoneInfo

from zoneflow.operators.panel import daily_bikes_needed

SCHEMA = "zone_id int, time timestamp, demand long, supply long"


def test_worked_example(spark):
    start = datetime(2023, 5, 1, 12, tzinfo=timezone.utc)
    rows = [(1, start + timedelta(hours=i), d, s) for i, (d, s) in enumerate([(3, 0), (1, 2), (4, 0), (0, 8)])]
    row = daily_bikes_needed(spark.createDataFrame(rows, SCHEMA)).first()
    assert (row.zone_id, str(row.day), *row[2:]) == (1, "2023-05-01", 8, 10, 6, 2)


def test_matches_brute_force_over_clock_changes(spark):
    draw, start = random.Random(4), datetime(2023, 11, 3, tzinfo=timezone.utc)
    rows = [(z, start + timedelta(hours=h), draw.randint(0, 9), draw.randint(0, 9)) for z in range(3) for h in range(100) if draw.random() < 0.6]
    days = defaultdict(list)
    for zone, time, demand, supply in rows:
        days[zone, time.astimezone(ZoneInfo("America/New_York")).date()].append((demand, supply))
    expected = set()
    for (zone, day), hours in days.items():
        balances = [0, *accumulate(s - d for d, s in hours)]
        expected.add((zone, day, sum(d for d, _ in hours), sum(s for _, s in hours), -min(balances), max(balances)))
    draw.shuffle(rows)
    assert {tuple(r) for r in daily_bikes_needed(spark.createDataFrame(rows, SCHEMA)).collect()} == expected
