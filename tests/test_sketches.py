"""Approximate queries stay inside their stated error bounds (checked by brute force)."""

import math
import os
from collections import defaultdict
from heatwave.plans import feed


def within_rank(values, got, p, slack_share=0.01):
    """``got`` is a value whose position in ``values`` is within the allowed distance of ceil(p n)."""
    values = sorted(values)
    n = len(values)
    target = max(1, math.ceil(p * n))
    slack = max(1, math.floor(slack_share * n))
    lo, hi = max(1, target - slack), min(n, target + slack)
    return any(values[i - 1] == got for i in range(lo, hi + 1))


def test_city_quantiles(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    temps = defaultdict(list)
    for r in feed.valid_deliveries(spark, root, "city", "temperature").collect():
        temps[r.city].append(r.temperature)
    rows = feed.approx_city_temperature_quantiles(spark, root).collect()
    assert {r.city for r in rows} == set(temps)
    for r in rows:
        assert r.n == len(temps[r.city])
        assert within_rank(temps[r.city], r.p50, 0.5), r
        assert within_rank(temps[r.city], r.p90, 0.9), r


def test_sender_lag_quantiles(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    lags = defaultdict(list)
    for r in feed.valid_deliveries(spark, root, "sender_id", "received_at", "ts").collect():
        lags[r.sender_id].append((r.received_at - r.ts).total_seconds())
    for r in feed.approx_sender_lag_quantiles(spark, root).collect():
        assert r.n == len(lags[r.sender_id])
        assert within_rank(lags[r.sender_id], r.p50_lag_s, 0.5), r
        assert within_rank(lags[r.sender_id], r.p99_lag_s, 0.99), r


def test_pattern_parse_matches_python(spark, data_dir):
    import datetime as dt
    import re

    root = os.path.join(data_dir, "sf0.01")
    shape = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}")

    def parse(text):
        if text is None or not shape.fullmatch(text):
            return None
        try:
            return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return None

    rows = feed.wire_time_pattern_parse(spark, root).collect()
    assert rows
    mismatches = [r for r in rows if parse(r.ts_text) != r.ts]
    assert not mismatches, mismatches[:5]
