"""A plain-Python model of the log normaliser, used to check the Spark version row by row.

It follows the documented rules directly with the standard ``json`` module and
is only meant for small inputs.
"""

from __future__ import annotations

import json
import re
from decimal import Decimal

REMOVED = ("mdc", "file", "@version")
CONTAINER = "yarnContainerId"
APPLICATION = "yarnApplicationId"
UNKNOWN = "UNKNOWN"


class _Pairs(list):
    """An object's members in input order, repeated keys included."""


class _Num(str):
    """A JSON number kept as written."""


def _reject_constant(name):
    raise ValueError(f"non-standard constant {name}")


_DECODER = json.JSONDecoder(
    object_pairs_hook=_Pairs, parse_float=_Num, parse_int=_Num, parse_constant=_reject_constant
)


def parse(text):
    """Members of the first JSON object in ``text`` (last value per key), or None."""
    if text is None:
        return None
    stripped = text.lstrip(" \t\r\n")
    if not stripped.startswith("{"):
        return None
    try:
        value, _ = _DECODER.raw_decode(stripped)
    except ValueError:
        return None
    return linked(value)


def linked(pairs):
    """Java LinkedHashMap order: first position, last value."""
    out = {}
    for k, v in pairs:
        out[k] = v
    return out


def java_double(x: float) -> str:
    """Java ``Double.toString`` layout of the shortest round-trip digits."""
    if x != x or x in (float("inf"), float("-inf")):
        return str(x)
    if x == 0:
        return "-0.0" if str(x).startswith("-") else "0.0"
    sign = "-" if x < 0 else ""
    digits, exp = _shortest(abs(x))
    if 1e-3 <= abs(x) < 1e7:
        point = exp + 1
        if point <= 0:
            return sign + "0." + "0" * (-point) + digits
        if point >= len(digits):
            return sign + digits + "0" * (point - len(digits)) + ".0"
        return sign + digits[:point] + "." + digits[point:]
    mantissa = digits[0] + "." + (digits[1:] or "0")
    return f"{sign}{mantissa}E{exp}"


def _shortest(x: float):
    """Shortest round-trip digits of ``x`` and the decimal exponent of the first digit."""
    t = Decimal(repr(x)).as_tuple()
    digits = "".join(map(str, t.digits))
    exp = len(digits) - 1 + t.exponent
    stripped = digits.lstrip("0")
    exp -= len(digits) - len(stripped)
    return stripped.rstrip("0") or "0", exp


def number_text(n: _Num) -> str:
    if re.fullmatch(r"-?[0-9]+", n):
        return str(int(n))
    return java_double(float(n))


def java(value) -> str:
    """``String.valueOf`` of the value Jackson builds for ``value``."""
    if value is None:
        return "null"
    if value is True:
        return "true"
    if value is False:
        return "false"
    if isinstance(value, _Num):
        return number_text(value)
    if isinstance(value, _Pairs):
        return "{" + ", ".join(f"{k}={java(v)}" for k, v in linked(value).items()) + "}"
    if isinstance(value, list):
        return "[" + ", ".join(java(v) for v in value) + "]"
    return value


def tokens(container_id: str):
    return re.sub("_+$", "", container_id).split("_")


def app_id(container_id: str):
    t = tokens(container_id)
    return f"application_{t[1]}_{t[2]}" if len(t) >= 3 else None


def normalize(text):
    """(reason, container_id, application_id, fields) for one decoded payload."""
    obj = parse(text)
    if obj is None:
        return "malformed_json", None, None, None
    fields = {k: java(v) for k, v in obj.items() if k not in REMOVED}
    if CONTAINER in fields:
        cid = fields[CONTAINER]
        aid = app_id(cid)
        if aid is None:
            return "bad_container_id", None, None, None
    else:
        cid = aid = UNKNOWN
    fields[CONTAINER] = cid
    fields[APPLICATION] = aid
    return None, cid, aid, fields


def json_type(value) -> str:
    if value is None:
        return "null"
    if value is True or value is False:
        return "boolean"
    if isinstance(value, _Num):
        return "number"
    if isinstance(value, _Pairs):
        return "object"
    if isinstance(value, list):
        return "array"
    return "string"


def members(text):
    """(key, json type, value text as written) for each top-level member, or None when it does not parse."""
    obj = parse(text)
    if obj is None:
        return None
    out = []
    for k, v in obj.items():
        kind = json_type(v)
        if kind == "number":
            shown = str(v)
        elif kind == "boolean":
            shown = "true" if v else "false"
        elif kind == "string":
            shown = v
        else:
            shown = None
        out.append((k, kind, shown, java(v)))
    return out
