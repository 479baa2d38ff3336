"""Results do not depend on the session time zone."""

import pytest

from stratus.plans import reports

REPORTS = [
    reports.observation_utc_time,
    reports.landing_delays,
    reports.flatten_payloads,
    reports.parse_local_times,
    reports.observation_daily_extremes,
]


@pytest.mark.parametrize("report", REPORTS, ids=[r.__name__ for r in REPORTS])
def test_same_result_in_every_session_time_zone(spark, odd, report):
    results = []
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for tz in ["UTC", "America/New_York", "Asia/Kolkata"]:
            spark.conf.set("spark.sql.session.timeZone", tz)
            results.append(sorted(map(tuple, report(spark, odd).collect()), key=repr))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == results[1] == results[2]


@pytest.mark.parametrize("report", REPORTS + [reports.decode_payloads_full, reports.coerce_payload_numbers],
                         ids=[r.__name__ for r in REPORTS] + ["decode_payloads_full", "coerce_payload_numbers"])
def test_same_result_with_and_without_ansi_mode(spark, odd, report):
    before = spark.conf.get("spark.sql.ansi.enabled")
    results = []
    try:
        for ansi in ["true", "false"]:
            spark.conf.set("spark.sql.ansi.enabled", ansi)
            results.append(sorted(map(tuple, report(spark, odd).collect()), key=repr))
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert results[0] == results[1]
