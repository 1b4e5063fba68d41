"""Plain-Python statements of the payload and token rules, used as brute-force references."""

from __future__ import annotations

import json
import re

FIELDS = ("sentences", "labels", "label_ids")
TOKEN = re.compile(r"[^ \t\n\r]+")


def _reject_constant(name):
    raise ValueError(name)


def status_of(value: bytes | None) -> tuple[str, int, object]:
    """(status, n_examples, parsed object or None) of one payload."""
    if value is None or len(value) == 0:
        return "empty", 0, None
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return "not_utf8", 0, None
    try:
        obj = json.loads(text, parse_constant=_reject_constant)
    except ValueError:
        return "malformed", 0, None
    if not isinstance(obj, dict):
        return "malformed", 0, None
    wrong = missing = False
    for f in FIELDS:
        a = obj.get(f)
        if a is None:
            missing = True
            continue
        if not isinstance(a, list):
            wrong = True
            continue
        for e in a:
            if e is None:
                continue
            if f == "label_ids":
                ok = isinstance(e, int) and not isinstance(e, bool) and -2**31 <= e < 2**31
            else:
                ok = isinstance(e, (str, int, float)) and not isinstance(e, bool)
            wrong = wrong or not ok
    if wrong:
        return "malformed", 0, None
    if missing:
        return "missing_field", 0, obj
    lengths = {len(obj[f]) for f in FIELDS}
    if len(lengths) > 1:
        return "unequal_lengths", 0, obj
    return "ok", lengths.pop(), obj


def as_text(e):
    return None if e is None else (e if isinstance(e, str) else str(e))


def tokens(text: str | None) -> list[str]:
    return TOKEN.findall(text or "")
