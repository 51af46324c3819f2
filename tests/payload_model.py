"""A plain-Python statement of the payload rules, record by record, for checking the Spark jobs.

It reads whole bodies with the standard ``json`` module and applies the
rules one record at a time; the Spark jobs must give the same rows.
"""

from __future__ import annotations

import decimal
import json
import re

REQUIRED = {
    "posts": ["id", "userId", "title", "body"],
    "comments": ["id", "postId", "name", "email", "body"],
    "users": ["id", "name", "username", "email", "phone", "website", "address", "company"],
}
NESTED = [("address", ["street", "suite", "city", "zipcode", "geo"]), ("address.geo", ["lat", "lng"]), ("company", ["name", "catchPhrase", "bs"])]
FIELDS = {
    "posts": [("id", ("id",), "int", None), ("user_id", ("userId",), "int", None), ("title", ("title",), "text", 512), ("body", ("body",), "text", None)],
    "comments": [
        ("id", ("id",), "int", None), ("post_id", ("postId",), "int", None), ("name", ("name",), "text", 512),
        ("email", ("email",), "text", 256), ("body", ("body",), "text", None),
    ],
    "users": [("id", ("id",), "int", None)]
    + [(k, (k,), "text", 256) for k in ("name", "username", "email", "phone", "website")]
    + [(f"address_{k}", ("address", k), "text", 256) for k in ("street", "suite", "city", "zipcode")]
    + [("address_geo_lat", ("address", "geo", "lat"), "text", 256), ("address_geo_lng", ("address", "geo", "lng"), "text", 256)]
    + [("company_name", ("company", "name"), "text", 256), ("company_catch_phrase", ("company", "catchPhrase"), "text", 256), ("company_bs", ("company", "bs"), "text", 256)],
}
MISSING = object()
BAD = object()


class Number:
    """A JSON number, as it was written."""

    def __init__(self, text):
        self.text = text


class DuplicateKey(ValueError):
    pass


def _no_duplicates(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise DuplicateKey(keys)
    return dict(pairs)


def _no_constants(name):
    raise ValueError(name)


def assess(status, body):
    """(reason, records) of one fetched body."""
    if status != 200:
        return "http_status", None
    if body is None:
        return "no_body", None
    try:
        value = json.loads(body, object_pairs_hook=_no_duplicates, parse_float=Number, parse_int=Number, parse_constant=_no_constants)
    except ValueError:
        return "invalid_json", None
    if not isinstance(value, list):
        return "not_array", None
    if not value:
        return "empty", None
    if any(not isinstance(v, dict) for v in value):
        return "non_object", None
    return None, value


def to_int(v):
    if isinstance(v, bool):
        n = int(v)
    elif isinstance(v, Number):
        n = int(decimal.Decimal(v.text))
    elif isinstance(v, str) and re.fullmatch(r"[ \t\n\r\f\v]*[+-]?[0-9]+[ \t\n\r\f\v]*", v):
        n = int(v.strip(" \t\n\r\f\v"))
    else:
        return BAD
    return n if -2147483648 <= n <= 2147483647 else BAD


def to_text(v):
    if v is None or isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, Number):
        return v.text
    return BAD


def lookup(rec, path):
    cur = rec
    for key in path:
        if not isinstance(cur, dict) or key not in cur:
            return MISSING
        cur = cur[key]
    return cur


def shape(rec):
    if not ("address" in rec and "company" in rec):
        return []
    out = []
    for path, keys in NESTED:
        parts = path.split(".")
        if len(parts) > 1:
            parent = lookup(rec, parts[:-1])
            if not isinstance(parent, dict) or parts[-1] not in parent:
                continue
        value = lookup(rec, parts)
        if not isinstance(value, dict):
            out.append((path, "not_object", None))
        else:
            missing = sorted(k for k in keys if k not in value)
            if missing:
                out.append((path, "missing_keys", missing))
    return out


def analyse(dataset, rec):
    missing = sorted(k for k in REQUIRED[dataset] if k not in rec)
    shapes = shape(rec) if dataset == "users" else []
    values, reasons, ok = {}, [f"missing:{k}" for k in missing] + [f"shape:{s[0]}" for s in shapes], True
    for column, path, kind, limit in FIELDS[dataset]:
        raw = lookup(rec, path)
        if kind == "int":
            v = MISSING if raw is MISSING else to_int(raw)
            if raw is not MISSING and v is BAD:
                reasons.append(f"bad_int:{column}")
        else:
            v = MISSING if raw is MISSING else to_text(raw)
            if raw is not MISSING and raw is None:
                reasons.append(f"null:{column}")
            if v is BAD:
                reasons.append(f"bad_text:{column}")
            if isinstance(v, str) and limit is not None and len(v) > limit:
                reasons.append(f"too_long:{column}")
        if v is BAD:
            ok = False
        values[column] = None if v is MISSING else v
    mapped = values if (not missing and not shapes and ok) else None
    return missing, shapes, mapped, sorted(reasons)
