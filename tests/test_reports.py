"""Reports against plain Python over the same tables."""

import os
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations

import pytest

from riverbed.plans import activity, reports


def rows(spark, folder, name):
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet")).collect()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_reports(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    lines = list({(r.topic, r.partition, r.offset): r for r in rows(spark, folder, "retail_landed")}.values())

    days = defaultdict(list)
    for r in lines:
        try:
            day = datetime.strptime(r.invoice_date, "%m/%d/%Y %H:%M").date()
        except ValueError:
            day = None
        days[day, r.country].append(r)
    got = {(r.sales_day, r.country): r for r in reports.landed_sales_report(spark, folder).collect()}
    assert got.keys() == days.keys()
    for key, own in days.items():
        assert (got[key].lines, got[key].invoices, got[key].units) == (
            len(own), len({r.invoice_no for r in own}), sum(r.quantity for r in own))
        assert got[key].customers == len({r.customer_id for r in own} - {None})
        assert got[key].revenue == pytest.approx(sum(r.quantity * r.unit_price for r in own))

    baskets = defaultdict(set)
    for r in lines:
        if not r.invoice_no.startswith("C"):
            baskets[r.invoice_no].add(r.stock_code)
    single = Counter(c for b in baskets.values() for c in b)
    pairs = Counter(p for b in baskets.values() for p in combinations(sorted(b), 2))
    want = {p: (n, single[p[0]], single[p[1]]) for p, n in pairs.items() if 100 * n >= len(baskets)}
    found = reports.products_bought_together(spark, folder).collect()
    assert {(r.code_a, r.code_b): (r.invoices_together, r.invoices_a, r.invoices_b) for r in found} == want
    assert all(r.lift == pytest.approx(r.invoices_together * len(baskets) / r.invoices_a / r.invoices_b) for r in found)

    log = rows(spark, folder, "activity_landing_log")
    delays = defaultdict(list)
    for r in rows(spark, folder, "activity_partitioned_messages"):
        landed = [x.landed_at for x in log if (x.topic, x.partition) == (r.topic, r.partition) and x.start_offset <= r.offset < x.end_offset]
        delays[r.topic, r.partition].append((min(landed) - r.timestamp) // timedelta(milliseconds=1) if landed else None)
    for r in reports.ingest_lag_report(spark, folder).collect():
        own = delays.pop((r.topic, r.partition))
        known = sorted(d for d in own if d is not None)
        at = lambda percent: known[-(-percent * len(known) // 100) - 1] if known else None
        assert (r.messages, r.landed_messages, r.median_delay_ms, r.p95_delay_ms, r.max_delay_ms) == (
            len(own), len(known), at(50), at(95), at(100))
    assert not delays

    sessions = []
    events = sorted(activity.activity_strict_decode(spark, folder).collect(), key=lambda r: (r.user_id, r.event_ms, r.partition, r.offset))
    last = None
    for r in events:
        if last is None or last.user_id != r.user_id or r.event_ms - last.event_ms >= 1_800_000:
            sessions.append([r.user_id, 0, 0])
        sessions[-1][1] += 1
        step = sessions[-1][2]
        sessions[-1][2] += step < 4 and r.event_type == reports.FUNNEL[min(step, 3)]
        last = r
    assert Counter(map(tuple, sessions)) == Counter(
        (r.user_id, r.events, r.funnel_step) for r in reports.activity_session_funnel(spark, folder).collect())
