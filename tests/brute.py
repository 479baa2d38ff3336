"""Plain-Python statement of the payload rules, used as a brute-force oracle.

It shares no code with the library: documents are parsed with the json
module, one at a time.
"""

import json
import re
from datetime import datetime

MISSING = object()
DECIMAL = re.compile(r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$")
LOCAL = re.compile(r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{1,2}):([0-9]{2})\Z")


def _no_repeats(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("repeated key")
    return dict(pairs)


def _no_constants(name):
    raise ValueError(name)


def parse(text):
    if text is None:
        return None
    try:
        doc = json.loads(text, object_pairs_hook=_no_repeats, parse_constant=_no_constants)
    except ValueError:
        return None
    return doc if isinstance(doc, dict) else None


def get(doc, path):
    cur = doc
    for key in path.split("."):
        if not isinstance(cur, dict) or key not in cur:
            return MISSING
        cur = cur[key]
    return cur


def number(v):
    if isinstance(v, bool):
        return MISSING
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str) and DECIMAL.match(v):
        return float(v.strip())
    return MISSING


def local_time(v):
    if not isinstance(v, str):
        return None
    m = LOCAL.match(v)
    if not m:
        return None
    try:
        return datetime(*[int(x) for x in m.groups()])
    except ValueError:
        return None


def reason(text):
    doc = parse(text)
    if doc is None:
        return "malformed_json"
    paths = ["location.name", "location.localtime", "location.utc_offset",
             "current.temperature", "current.wind_speed", "current.weather_descriptions"]
    if any(get(doc, p) is MISSING for p in paths):
        return "missing_field"
    descriptions = get(doc, "current.weather_descriptions")
    if not isinstance(descriptions, list) or not descriptions:
        return "no_description"
    for p in ("current.temperature", "current.wind_speed"):
        v = get(doc, p)
        if v is not None and number(v) is MISSING:
            return "bad_number"
    lt = get(doc, "location.localtime")
    if lt is not None and local_time(lt) is None:
        return "bad_timestamp"
    return None


def text_of(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v)


def flatten(text):
    doc = parse(text)
    t = get(doc, "current.temperature")
    w = get(doc, "current.wind_speed")
    return {
        "city": text_of(get(doc, "location.name")),
        "temperature": None if t is None else number(t),
        "weather_description": text_of(get(doc, "current.weather_descriptions")[0]),
        "wind_speed": None if w is None else number(w),
        "time": local_time(get(doc, "location.localtime")),
        "utc_offset": text_of(get(doc, "location.utc_offset")),
    }


def parse_exact(text):
    """Like ``parse`` but numbers with a fraction stay Decimal (for decimal text)."""
    from decimal import Decimal

    if text is None:
        return None
    try:
        doc = json.loads(text, object_pairs_hook=_no_repeats, parse_constant=_no_constants, parse_float=Decimal)
    except ValueError:
        return None
    return doc if isinstance(doc, dict) else None


def _is_number(v):
    from decimal import Decimal

    return isinstance(v, (int, float, Decimal)) and not isinstance(v, bool)


def decimal_text(v):
    """A JSON number as Spark's VARIANT renders it: integers as written, decimals
    without trailing fractional zeros, exponent literals as doubles."""
    from decimal import Decimal

    if isinstance(v, int):
        return str(v)
    if isinstance(v, Decimal) and "E" not in str(v).upper():
        text = format(v.normalize(), "f")
        return "0" if text in ("-0", "0") else text
    return repr(float(v))


def typed_leaf(v, kind):
    from decimal import Decimal, InvalidOperation

    if v is MISSING or v is None:
        return None
    if kind == "string":
        if isinstance(v, str):
            return v
        if _is_number(v):
            return decimal_text(v)
        return None
    if kind == "list":
        if isinstance(v, list) and all(x is None or isinstance(x, str) for x in v):
            return v
        return None
    if _is_number(v):
        d = Decimal(str(v))
    elif isinstance(v, str) and DECIMAL.match(v):
        try:
            d = Decimal(v.strip())
        except InvalidOperation:
            return None
    else:
        return None
    if kind == "double":
        return float(d)
    if d != d.to_integral_value():
        return None
    limit = 2**31 if kind == "int" else 2**63
    n = int(d)
    return n if -limit <= n < limit else None
