"""Property tests: random (made-up) documents classified by Spark and by plain Python agree."""

import copy
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from stratus.operators import payloads
from tests import brute
from tests.test_edge_cases import BASE

FIELDS = [("location", "name"), ("location", "localtime"), ("location", "utc_offset"),
          ("current", "temperature"), ("current", "wind_speed"), ("current", "weather_descriptions")]

VALUES = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(-10**12, 10**12),
    st.floats(allow_nan=False, allow_infinity=False, width=32),
    st.sampled_from(["7", " 7.5 ", "-0.5", "+3", ".5", "7.", "1e3", "n/a", "", "2024-02-29 23:59",
                     "2025-06-07 4:59", "2025-06-07 04:59", "2024-02-30 10:00", "2025-06-07 24:00",
                     "2025-6-07 10:00", "5.75", "-4.0", "Port Aldvane", " PORT ALDVANE "]),
    st.text(max_size=12),
    st.lists(st.one_of(st.none(), st.text(max_size=6), st.integers(0, 9)), max_size=3),
    st.dictionaries(st.sampled_from(["a", "b"]), st.integers(0, 3), max_size=2),
)

EDIT = st.one_of(st.just(("keep",)), st.just(("drop",)), st.just(("rename",)), st.tuples(st.just("set"), VALUES))


@st.composite
def documents(draw):
    doc = copy.deepcopy(BASE)
    for section, key in FIELDS:
        edit = draw(EDIT)
        if edit[0] == "drop":
            doc[section].pop(key, None)
        elif edit[0] == "rename":
            doc[section][key.capitalize()] = doc[section].pop(key)
        elif edit[0] == "set":
            doc[section][key] = edit[1]
    if draw(st.integers(0, 9)) == 0:
        doc.pop(draw(st.sampled_from(["location", "current", "request"])))
    text = json.dumps(doc, ensure_ascii=draw(st.booleans()))
    damage = draw(st.integers(0, 19))
    if damage == 0:
        text = text[: draw(st.integers(0, len(text) - 1))]
    elif damage == 1:
        text = text.replace('"type": "City"', '"type": "City", "type": "Town"')
    elif damage == 2:
        text = draw(st.sampled_from(["", "   ", "[]", "null", "42", '"x"']))
    return text


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(st.lists(documents(), min_size=40, max_size=40))
def test_random_documents_follow_the_rules(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "landing_id bigint, payload string")
    classified = payloads.classify(df)
    got = {r.landing_id: r.reason for r in classified.select("landing_id", "reason").collect()}
    assert got == {i: brute.reason(t) for i, t in enumerate(texts)}
    flat = {r.landing_id: r.asDict() for r in payloads.flatten(classified, ["landing_id"]).collect()}
    assert len(flat) + sum(1 for v in got.values() if v) == len(texts)
    for i, row in flat.items():
        row.pop("landing_id")
        want = brute.flatten(texts[i])
        assert {k: row[k] for k in ("temperature", "wind_speed", "time")} == {
            k: want[k] for k in ("temperature", "wind_speed", "time")}
