"""Incidents against a plain loop, on watchlist rows and events made up for the test."""

import datetime as dt
from collections import Counter
from decimal import Decimal

from payvista.operators.incidents import incident_log
from payvista.schemas import EVENTS

END = dt.datetime(2026, 1, 2, 12)


def test_close_and_touching_incidents(spark):
    def at(step):
        return END - dt.timedelta(seconds=30 * step)

    # A: two incidents one refresh apart, the second one ongoing; B: a single refresh
    steps = {"A": [300, 299, 298, 296, *range(120, -1, -1)], "B": [50]}
    listed = [(at(s), m, f"industry {m}", float(s % 7)) for m, ss in steps.items() for s in ss]
    events = [(f"t{m}{i}", m, END - dt.timedelta(seconds=37 * i), Decimal(i), "Card", "Failed" if i % 3 else "Success",
               ["", "b", "a", "b", "a"][i % 5] if i % 3 else "") for m in "ABC" for i in range(400)]
    expected = []
    for merchant, ss in steps.items():
        runs = []
        for s in ss:
            if runs and runs[-1][-1] == s + 1:
                runs[-1].append(s)
            else:
                runs.append([s])
        for run in runs:
            inside = [e for e in events if e[1] == merchant and at(run[0]) - dt.timedelta(minutes=15) < e[2] <= at(run[-1])]
            failed = [e for e in inside if e[5] == "Failed"]
            reasons = Counter(e[6] for e in failed if e[6])
            top = min(reasons, key=lambda r: (-reasons[r], r)) if reasons else None
            expected.append((merchant, f"industry {merchant}", at(run[0]), at(run[-1]), run[-1] == 0, max(float(s % 7) for s in run),
                             len(inside), len(failed), sum((e[3] for e in failed), Decimal(0)), top))
    frame = spark.createDataFrame(listed, "as_of timestamp, merchant_id string, industry string, z_score double")
    found = incident_log(frame, spark.createDataFrame(events, EVENTS), END - dt.timedelta(days=1), END).collect()
    assert sorted(tuple(r) for r in found) == sorted(expected) and len(expected) == 4
