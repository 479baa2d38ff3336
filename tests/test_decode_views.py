"""Typed views of the payload documents, checked row by row against plain Python."""

import os

import pytest

from stratus.plans import reports
from stratus.schemas import DOCUMENT_LEAVES, LOADED_FIELDS, NUMERIC_MEASURES, leaf_column_name
from stratus.sources.inputs import read_table
from tests import brute
from tests.compare import bag, spark_bag
from tests.conftest import data_root

SCALES = ["sf0.001", "odd"]


def _docs(spark, folder, exact=False):
    parse = brute.parse_exact if exact else brute.parse
    out = {}
    for r in read_table(spark, folder, "payloads").select("landing_id", "payload").collect():
        doc = parse(r.payload)
        if doc is not None:
            out[r.landing_id] = doc
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_decode_full(spark, scale):
    folder = os.path.join(data_root(), scale)
    docs = _docs(spark, folder, exact=True)
    got = {r.landing_id: r for r in reports.decode_payloads_full(spark, folder).collect()}
    assert set(got) == set(docs)
    for key, doc in docs.items():
        for path, kind in DOCUMENT_LEAVES:
            want = brute.typed_leaf(brute.get(doc, path), kind)
            have = got[key][leaf_column_name(path)]
            assert have == want, (key, path, have, want)


@pytest.mark.parametrize("scale", SCALES)
def test_field_presence(spark, scale):
    folder = os.path.join(data_root(), scale)
    want = []
    for key, doc in _docs(spark, folder).items():
        for path, _ in LOADED_FIELDS:
            v = brute.get(doc, path)
            want.append((key, path, "missing" if v is brute.MISSING else "null" if v is None else "present"))
    assert spark_bag(reports.payload_field_presence(spark, folder)) == bag(want)


@pytest.mark.parametrize("scale", SCALES)
def test_first_description(spark, scale):
    folder = os.path.join(data_root(), scale)
    want = []
    for key, doc in _docs(spark, folder).items():
        v = brute.get(doc, "current.weather_descriptions")
        count = len(v) if isinstance(v, list) else None
        first = v[0] if isinstance(v, list) and v and isinstance(v[0], str) else None
        want.append((key, count, first))
    assert spark_bag(reports.first_description(spark, folder)) == bag(want)


@pytest.mark.parametrize("scale", SCALES)
def test_numeric_measures(spark, scale):
    folder = os.path.join(data_root(), scale)
    want = []
    for key, doc in _docs(spark, folder).items():
        for path in NUMERIC_MEASURES:
            v = brute.get(doc, path)
            if v is brute.MISSING or v is None:
                continue
            n = brute.number(v)
            want.append((key, path, None if n is brute.MISSING else n))
    assert spark_bag(reports.coerce_payload_numbers(spark, folder)) == bag(want)


@pytest.mark.parametrize("scale", SCALES)
def test_local_times(spark, scale):
    folder = os.path.join(data_root(), scale)
    want = []
    for key, doc in _docs(spark, folder, exact=True).items():
        v = brute.get(doc, "location.localtime")
        if v is brute.MISSING or v is None:
            continue
        text = v if isinstance(v, str) else (str(v) if brute._is_number(v) else None)
        want.append((key, text, brute.local_time(v)))
    got = spark_bag(reports.parse_local_times(spark, folder))
    assert got == bag(want)
