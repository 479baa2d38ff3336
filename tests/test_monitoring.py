"""Landing delays and poll health, checked against plain Python."""

import os
import re
from collections import defaultdict
from datetime import timedelta
from decimal import Decimal

import pytest

from stratus.plans import reports
from stratus.sources.inputs import read_table
from tests import brute
from tests.compare import bag, spark_bag
from tests.conftest import data_root

OFFSET = re.compile(r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_landing_delays(spark, scale):
    folder = os.path.join(data_root(), scale)
    days = defaultdict(lambda: [0, 0, None])
    for r in read_table(spark, folder, "payloads").collect():
        if brute.reason(r.payload) is not None:
            continue
        flat = brute.flatten(r.payload)
        day = days[r.landed_at.date()]
        day[0] += 1
        offset = flat["utc_offset"]
        if flat["time"] is None or offset is None or not OFFSET.match(offset):
            continue
        seconds = round(Decimal(offset.strip()) * 3600)
        instant = flat["time"] - timedelta(seconds=int(seconds))
        # the report works in whole seconds of the landing time
        delay = (r.landed_at.replace(microsecond=0) - instant).total_seconds() / 60.0
        if delay > 60:
            day[1] += 1
        day[2] = delay if day[2] is None else max(day[2], delay)
    want = bag([(d, n, late, mx) for d, (n, late, mx) in days.items()])
    assert spark_bag(reports.landing_delays(spark, folder)) == want


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_location_poll_health(spark, scale):
    folder = os.path.join(data_root(), scale)
    per = defaultdict(lambda: [0, 0, 0, 0, None])
    for r in read_table(spark, folder, "fetch_log").collect():
        p = per[r.location_id]
        p[0] += 1
        answered = r.status == 200 and r.payload is not None
        doc = brute.parse(r.payload) if answered else None
        error_doc = answered and doc is not None and doc.get("success") is False
        p[1] += answered and not error_doc
        p[2] += error_doc
        p[3] += not answered
        if r.elapsed_ms is not None:
            p[4] = r.elapsed_ms if p[4] is None else max(p[4], r.elapsed_ms)
    want = bag([(k, *v) for k, v in per.items()])
    assert spark_bag(reports.location_poll_health(spark, folder)) == want
