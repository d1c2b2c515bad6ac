"""Alerts of vanished vehicles against plain Python, after every micro-batch and in any order of arrival."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from fleetspark import schemas
from fleetspark.streaming.vanished import VanishedState

DAY = dt.date(2024, 5, 13)
GAP = 900


def expected(pings):
    """All alerts of the pings (line, vehicle, brigade, ts, lat)."""
    found, reports = set(), {(line, ts) for line, vehicle, _, ts, _ in pings if vehicle and ts.date() == DAY}
    for vehicle in {p[1] for p in pings if p[1]}:
        own = sorted({(ts, lat, line or "", brigade) for line, v, brigade, ts, lat in pings if v == vehicle and ts.date() == DAY})
        for (ts, _, line, brigade), after in zip(own, [*own[1:], None]):
            back = after and after[0]
            due = ts + dt.timedelta(seconds=GAP)
            alerts = [t for name, t in reports if name == line and t > due and (back is None or t < back)]
            if line and alerts and (back is None or back > due):
                found.add((vehicle, line, brigade, ts, min(alerts), back))
    return found


@pytest.mark.parametrize("seed", [1, 2])
def test_alerts_follow_what_has_arrived(spark, tmp_out, seed):
    rnd, pings = random.Random(seed), []
    for v in range(6):
        at = dt.datetime(2024, 5, 13, 20) + dt.timedelta(seconds=rnd.randrange(3000))
        for _ in range(14):
            pings.append((rnd.choice(["1", "1", "2", None]), f"v{v}" if v else None, "1", at, 52.0 + rnd.randrange(3)))
            at += dt.timedelta(seconds=rnd.choice([0, 10, 300, 900, 901, 2500, 5000]))
    pings += pings[10:14]
    # The last to arrive fill silences, so alerts have to be withdrawn.
    rnd.shuffle(pings)
    state = VanishedState(spark, f"{tmp_out}/state", GAP)
    for batch in range(3):
        rows = [(batch, dt.datetime(2024, 5, 14), DAY, line, v, b, f"{ts:%Y-%m-%d %H:%M:%S}", lat, 21.0)
                for line, v, b, ts, lat in pings[batch::3]]
        for _ in range(2 if batch == 1 else 1):  # a restart replays a batch
            state.process_batch(spark.createDataFrame(rows, schemas.PINGS), batch)
        arrived = [p for k in range(batch + 1) for p in pings[k::3]]
        assert {tuple(r)[1:] for r in state.current().collect()} == expected(arrived)
    assert expected(pings)


def test_the_last_alert_of_a_day_can_be_withdrawn(spark, tmp_out):
    at = lambda minute: f"2024-05-13 08:{minute:02d}:00"
    row = lambda vehicle, minute: (1, dt.datetime(2024, 5, 14), DAY, "1", vehicle, "1", at(minute), 52.0, 21.0)
    state = VanishedState(spark, f"{tmp_out}/state", GAP)
    state.process_batch(spark.createDataFrame([row("a", 0), row("b", 14), row("b", 20)], schemas.PINGS), 0)
    assert [(r.vehicle, r.back_ts) for r in state.current().collect()] == [("a", None)]
    state.process_batch(spark.createDataFrame([row("a", 10)], schemas.PINGS), 1)
    assert state.current().count() == 0
