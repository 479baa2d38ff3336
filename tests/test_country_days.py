"""The weather per country and day, kept up to date as rows arrive."""

import os
import uuid
from datetime import date, datetime

import pytest

from stratus.operators import catalog
from stratus.plans import jobs

COLUMNS = "id bigint, city string, temperature double, weather_description string, wind_speed double, time timestamp_ntz, utc_offset string"
PLACES = [(1, "Oslo", "Norway"), (2, "Bergen", "Norway"), (3, "Paris", "France"), (4, "Nowhere", None)]


@pytest.fixture()
def locations(spark):
    rows = [(i, name, country, "r", "1.5", "2", "1.0") for i, name, country in PLACES]
    return spark.createDataFrame(rows, "location_id bigint, name string, country string, region string, lat string, lon string, utc_offset string")


@pytest.fixture()
def summary(spark, scratch_dir):
    namespace = f"days_{uuid.uuid4().hex[:8]}"
    catalog.ensure_namespace(spark, namespace, os.path.join(scratch_dir, "wh"))
    return f"{namespace}.country_days"


def observed(spark, *rows):
    """(city, day of May, temperature, description) as observation rows."""
    return spark.createDataFrame([(i, city, t, text, 1.0, day and datetime(2025, 5, day, 23, 59), "1.0")
                                  for i, (city, day, t, text) in enumerate(rows)], COLUMNS)


def stored(spark, name):
    return {(r.country, r.day.day): tuple(r)[2:] for r in spark.table(name).collect()}


def test_late_rows_change_only_their_days(spark, locations, summary):
    first = observed(spark, ("Oslo", 1, 4.0, "Rain"), ("oslo ", 1, 6.0, "Fog"), ("Bergen", 1, None, None), ("Paris", 2, None, None),
                     ("Nowhere", 1, 1.0, "Rain"), ("Elsewhere", 1, 1.0, "Rain"), (None, 1, 1.0, "Rain"), ("Oslo", None, 1.0, "Rain"))
    jobs.refresh_country_days(spark, first, None, locations, summary)
    assert stored(spark, summary) == {("Norway", 1): (3, 2, 5.0, "Fog"), ("France", 2): (1, 1, None, None)}

    late = observed(spark, ("Bergen", 1, 8.0, "Rain"), ("Paris", 3, 20.0, "Sunny"), ("Paris", 3, 20.0, "Sunny"), ("Oslo", None, 1.0, "Rain"))
    # Day 2 is missing from these rows: it must be taken over from the stored summary.
    rows = first.where("time IS NULL OR day(time) <> 2").unionByName(late)
    for _ in range(2):
        jobs.refresh_country_days(spark, rows, late, locations, summary)
        assert stored(spark, summary) == {("Norway", 1): (4, 2, 6.0, "Rain"), ("France", 2): (1, 1, None, None),
                                          ("France", 3): (2, 1, 20.0, "Sunny")}


def test_nothing_arrived_and_failed_refreshes(spark, locations, summary):
    rows = observed(spark, ("Oslo", 1, 4.0, "Rain"))
    jobs.refresh_country_days(spark, rows, rows, locations, summary)
    before = catalog.model_versions(spark, summary)
    jobs.refresh_country_days(spark, rows, rows.where("false"), locations, summary)
    assert catalog.model_versions(spark, summary) == before
    broken = rows.selectExpr("id", "city", "raise_error('lost')::double AS temperature", "weather_description", "wind_speed", "time", "utc_offset")
    with pytest.raises(Exception, match="lost"):
        jobs.refresh_country_days(spark, broken, rows, locations, summary)
    assert spark.table(summary).first().day == date(2025, 5, 1)
