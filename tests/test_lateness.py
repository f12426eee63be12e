"""Quantiles from merged daily sketches have nearly the rank that was asked for."""

import datetime
import random
from bisect import bisect_left, bisect_right

from tapline.operators.lateness import QUANTILES, daily_lateness, lateness_quantiles
from tapline.plans.arrivals import event_arrivals, monthly_event_lateness
from tests.conftest import tables_dir


def rank_error(values, found, share):
    """How far the ranks that ``found`` holds among sorted ``values`` are from ``share``."""
    low, high = bisect_left(values, found) / len(values), bisect_right(values, found) / len(values)
    return max(low - share, share - high, 0)


def test_any_span_of_days(spark):
    draw = random.Random(3)
    first = datetime.date(2024, 1, 1)
    rows = [("a" if i % 3 else "b", first + datetime.timedelta(i % 40), int(draw.expovariate(1e-3)))
            for i in range(60_000)] + [("a", first, None)]
    daily = daily_lateness(spark.createDataFrame(rows, "job string, day date, late_s long").repartition(6))
    assert daily.count() == 80
    span = (first + datetime.timedelta(5), first + datetime.timedelta(30))
    for row in lateness_quantiles(daily.where(daily.day.between(*span)), "job").collect():
        late = sorted(s for job, day, s in rows if job == row.job and span[0] <= day <= span[1] and s is not None)
        assert (row.events, row.max_s) == (len(late), late[-1])
        assert all(rank_error(late, row[name], share) < 0.015 for name, share in QUANTILES.items())
    assert lateness_quantiles(daily.where("job = 'c'"), "job").count() == 0


def test_monthly_event_lateness(spark, scratch):
    folder = tables_dir("sf0.001")
    groups = {}
    for r in event_arrivals(spark, folder).collect():
        groups.setdefault((r.job, r.day.replace(day=1)), []).append(r.late_s)
    found = monthly_event_lateness(spark, folder, scratch).collect()
    assert {(r.job, r.month) for r in found} == set(groups)
    for r in found:
        late = sorted(groups[r.job, r.month])
        assert (r.events, r.max_s) == (len(late), late[-1])
        assert all(rank_error(late, r[name], share) < 0.015 for name, share in QUANTILES.items())
