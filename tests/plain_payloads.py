"""Plain-Python statements of the payload rewrites, used as brute-force checks in tests."""

from __future__ import annotations

import json
from decimal import Decimal

EDGE = "".join(chr(i) for i in range(0x21))


class _Reject(ValueError):
    pass


def _reject_constant(name):
    raise _Reject(name)


def java_double(x: float) -> str:
    """A double as the JVM prints it (shortest digits, scientific outside [1e-3, 1e7))."""
    if x == 0 or 1e-3 <= abs(x) < 1e7:
        s = repr(float(x))
        return s if ("." in s or "e" in s) else s + ".0"
    sign, digits, exp = Decimal(repr(float(x))).normalize().as_tuple()
    mant = "".join(map(str, digits))
    e = len(digits) - 1 + exp
    return ("-" if sign else "") + mant[0] + "." + (mant[1:] or "0") + "E" + str(e)


class _Obj(list):
    """Object fields in order: first position, last value."""


def _pairs(pairs):
    out = _Obj()
    index = {}
    for k, v in pairs:
        if k in index:
            out[index[k]] = (k, v)
        else:
            index[k] = len(out)
            out.append((k, v))
    return out


class _Num(float):
    pass


def _parse(text: str):
    dec = json.JSONDecoder(object_pairs_hook=_pairs, parse_constant=_reject_constant,
                           parse_float=lambda s: _Num(float(s)))
    return dec.raw_decode(text)[0]


def _dump(v) -> str:
    if v is None:
        return "null"
    if v is True:
        return "true"
    if v is False:
        return "false"
    if isinstance(v, _Num):
        return java_double(v)
    if isinstance(v, int):
        return str(v)
    if isinstance(v, str):
        return json.dumps(v, ensure_ascii=False)
    if isinstance(v, _Obj):
        return "{" + ",".join(json.dumps(k, ensure_ascii=False) + ":" + _dump(x) for k, x in v) + "}"
    return "[" + ",".join(_dump(x) for x in v) + "]"


def json_upper_value(raw: bytes | None) -> str:
    if raw is None:
        return "[null]"
    text = raw.decode("utf-8", errors="replace")
    fallback = "processed:" + text.upper()
    trimmed = text.strip(EDGE)
    if not trimmed.startswith("{"):
        return fallback
    try:
        obj = _parse(trimmed)
    except ValueError:
        return fallback
    fields = dict(obj)
    if "value" not in fields or fields["value"] is None:
        return fallback
    parts = []
    for k, v in obj:
        if k == "value":
            if isinstance(v, (_Obj, list)):
                s = ""
            elif isinstance(v, bool):
                s = "true" if v else "false"
            else:
                s = _dump(v) if not isinstance(v, str) else v
            parts.append('"value":' + json.dumps(s.upper(), ensure_ascii=False))
        else:
            parts.append(json.dumps(k, ensure_ascii=False) + ":" + _dump(v))
    return "{" + ",".join(parts) + "}"
