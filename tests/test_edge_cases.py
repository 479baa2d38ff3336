"""One payload per rule, each changing one thing in a valid document (made up for the test)."""

import copy
import json
from datetime import datetime

import pytest

from stratus.operators import payloads

BASE = {
    "request": {"type": "City", "query": "Eastmere, Norvalia", "language": "en", "unit": "m"},
    "location": {"name": "Eastmere", "country": "Norvalia", "region": "Low Fens",
                 "lat": "51.250", "lon": "3.125", "timezone_id": "Etc/GMT-2",
                 "localtime": "2025-08-14 06:40", "localtime_epoch": 1755146400, "utc_offset": "2.0"},
    "current": {"observation_time": "04:40 AM", "temperature": 11, "weather_code": 143,
                "weather_descriptions": ["Mist"], "wind_speed": 7, "humidity": 93},
}


def doc(change=None, drop=None):
    d = copy.deepcopy(BASE)
    for path, value in (change or {}).items():
        section, key = path.split(".")
        d[section][key] = value
    for path in drop or []:
        parts = path.split(".")
        if len(parts) == 1:
            del d[parts[0]]
        else:
            del d[parts[0]][parts[1]]
    return json.dumps(d, ensure_ascii=False)


CASES = [
    ("plain", doc(), None),
    ("extra keys", doc({"current.extra": {"a": 1}}), None),
    ("no request", doc(drop=["request"]), None),
    ("two descriptions", doc({"current.weather_descriptions": ["Rain", "Mist"]}), None),
    ("null description", doc({"current.weather_descriptions": [None]}), None),
    ("empty list", doc({"current.weather_descriptions": []}), "no_description"),
    ("null list", doc({"current.weather_descriptions": None}), "no_description"),
    ("bare string", doc({"current.weather_descriptions": "Fog"}), "no_description"),
    ("null temperature", doc({"current.temperature": None}), None),
    ("quoted temperature", doc({"current.temperature": "7"}), None),
    ("n/a temperature", doc({"current.temperature": "n/a"}), "bad_number"),
    ("true temperature", doc({"current.temperature": True}), "bad_number"),
    ("word wind", doc({"current.wind_speed": "calm"}), "bad_number"),
    ("exponent text", doc({"current.wind_speed": "1e3"}), "bad_number"),
    ("no wind", doc(drop=["current.wind_speed"]), "missing_field"),
    ("no current", doc(drop=["current"]), "missing_field"),
    ("Name key", json.dumps({**BASE, "location": {**{k: v for k, v in BASE["location"].items() if k != "name"},
                                                    "Name": "Eastmere"}}), "missing_field"),
    ("daylight gap", doc({"location.localtime": "2024-03-10 2:30"}), None),
    ("impossible date", doc({"location.localtime": "2024-02-30 10:00"}), "bad_timestamp"),
    ("empty time", doc({"location.localtime": ""}), "bad_timestamp"),
    ("three-digit hour", doc({"location.localtime": "2025-06-07 004:59"}), "bad_timestamp"),
    ("null time", doc({"location.localtime": None}), None),
    ("odd offset", doc({"location.utc_offset": "5.75", "location.name": "L'Haÿ-les-Roses"}), None),
    ("truncated", doc()[:-7], "malformed_json"),
    ("repeated key", '{"a": 1, "a": 2}', "malformed_json"),
    ("nested repeated key", doc().replace('"humidity": 93', '"humidity": 93, "humidity": 94'), "malformed_json"),
    ("empty line", "", "malformed_json"),
    ("blank line", "   ", "malformed_json"),
    ("text after the object", doc() + " junk", "malformed_json"),
    ("second object", doc() + doc(), "malformed_json"),
    ("second object after a comma", doc() + ", {}", "malformed_json"),
    ("extra brace", doc() + "}", "malformed_json"),
    ("extra bracket", doc() + "]", "malformed_json"),
    ("extra comma", doc() + ",", "malformed_json"),
    ("white space around", "\t" + doc() + " \r", None),
    ("newline after the time", doc({"location.localtime": "2025-06-07 12:00\n"}), "bad_timestamp"),
    ("a list", "[1, 2]", "malformed_json"),
    ("a string", '"text"', "malformed_json"),
    ("missing before bad number", doc({"current.temperature": "n/a"}, drop=["location.utc_offset"]), "missing_field"),
    ("escaped unicode name", json.dumps({**BASE, "location": {**BASE["location"], "name": "Zaŭmor Quar"}}), None),
    ("literal unicode name", json.dumps({**BASE, "location": {**BASE["location"], "name": "Zaŭmor Quar"}},
                                        ensure_ascii=False), None),
    ("name case and spaces", doc({"location.name": "  EAST mere "}), None),
    ("long description", doc({"current.weather_descriptions": ["Rain " * 2000]}), None),
    ("colon offset", doc({"location.utc_offset": "+05:30"}), None),
    ("empty offset", doc({"location.utc_offset": ""}), None),
    ("impossible hour", doc({"location.localtime": "2025-06-07 25:10"}), "bad_timestamp"),
]


@pytest.fixture(scope="module")
def classified(spark):
    rows = [(i, text) for i, (_, text, _) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "landing_id bigint, payload string")
    return payloads.classify(df)


def test_each_rule(classified):
    got = {r.landing_id: r.reason for r in classified.select("landing_id", "reason").collect()}
    for i, (name, _, reason) in enumerate(CASES):
        assert got[i] == reason, name


def test_accepted_values(classified):
    flat = {r.landing_id: r for r in payloads.flatten(classified, ["landing_id"]).collect()}
    names = [c[0] for c in CASES]
    plain = flat[names.index("plain")]
    assert (plain.city, plain.temperature, plain.weather_description, plain.wind_speed, plain.time, plain.utc_offset) == (
        "Eastmere", 11.0, "Mist", 7.0, datetime(2025, 8, 14, 6, 40), "2.0")
    assert flat[names.index("two descriptions")].weather_description == "Rain"
    assert flat[names.index("null description")].weather_description is None
    assert flat[names.index("null temperature")].temperature is None
    assert flat[names.index("quoted temperature")].temperature == 7.0
    assert flat[names.index("daylight gap")].time == datetime(2024, 3, 10, 2, 30)
    assert flat[names.index("null time")].time is None
    odd = flat[names.index("odd offset")]
    assert (odd.utc_offset, odd.city) == ("5.75", "L'Haÿ-les-Roses")
    assert flat[names.index("escaped unicode name")].city == flat[names.index("literal unicode name")].city == "Zaŭmor Quar"
    assert flat[names.index("name case and spaces")].city == "  EAST mere "
    assert flat[names.index("long description")].weather_description == "Rain " * 2000
    assert flat[names.index("colon offset")].utc_offset == "+05:30"
    assert flat[names.index("empty offset")].utc_offset == ""


def test_same_document_twice_gives_two_rows(spark):
    df = spark.createDataFrame([(1, doc()), (2, doc())], "landing_id bigint, payload string")
    assert payloads.flatten(payloads.classify(df), ["landing_id"]).count() == 2


def test_outcome_counts_always_six(spark):
    df = spark.createDataFrame([(1, doc())], "landing_id bigint, payload string")
    counts = {r.outcome: r.rows for r in payloads.outcome_counts(payloads.classify(df)).collect()}
    assert counts == {"accepted": 1, "malformed_json": 0, "missing_field": 0, "no_description": 0,
                      "bad_number": 0, "bad_timestamp": 0}


def test_error_document_with_text_after_it_is_landed(spark):
    from stratus.operators.fetch_log import land_responses

    # Made-up bodies: only the first is an error document.
    rows = [(1, '{"success": false}'), (2, '{"success": false} junk'), (3, "oops")]
    log = spark.createDataFrame([(i, i, None, 200, b) for i, b in rows],
                                "request_id bigint, location_id bigint, requested_at timestamp, status int, payload string")
    assert sorted(r.request_id for r in land_responses(log).collect()) == [2, 3]
