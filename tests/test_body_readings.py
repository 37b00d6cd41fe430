"""Means of the last seven body readings, which reach over months that are averaged apart."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

from conftest import rows_of
from vitals.operators import series


def test_means_reach_back_over_months(spark):
    pick, rows = random.Random(5), []
    for person, readings, days in (("a", 300, 90), ("b", 40, 2000), ("c", 1, 1), ("d", 9, 70)):
        for _ in range(readings):  # made up for this test; hours repeat, and so do some whole readings
            at = datetime(2023, 12, 20, tzinfo=timezone.utc) + timedelta(days=pick.randrange(days), hours=pick.choice([0, 12]))
            rows.append((person, "body_measurements", pick.choice(["body_mass", "height"]), at, float(pick.randrange(4))))
    want = []
    for person, kind in {(r[0], r[2]) for r in rows}:
        own = sorted((r[3], r[4]) for r in rows if (r[0], r[2]) == (person, kind))
        for i, (at, value) in enumerate(own):
            last = [v for _, v in own[max(0, i - 6) : i + 1]]
            want.append((person, at.date(), kind, value, sum(last) / len(last)))
    samples = spark.createDataFrame(rows, "subject_id string, table_name string, kind string, start_date timestamp, value double")
    assert rows_of(series.body_composition_trend(samples).collect()) == rows_of(want)
