"""Row-at-a-time Python versions of the contract and rollups, used as expected results.

These are slow, obvious implementations of the same rules; tests compare the
Spark operators with them on small inputs.
"""

from __future__ import annotations

import base64
import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

UTC = dt.timezone.utc
_MISSING = object()
_Q8 = Decimal("0.00000001")
# Digits beyond the sixth of a fraction are cut off.
_ISO = re.compile(r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(:\d{2}(?:\.\d{1,6})?)?(?:(?<=\.\d{6})\d+)?([Zz]|[+-]\d{2}:?\d{2})?)?$")
_DEC = re.compile(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")


def _decimal(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        text = repr(v) if isinstance(v, float) else str(v)
    elif isinstance(v, str):
        text = v
    else:
        return None
    if not _DEC.match(text):
        return None
    try:
        d = Decimal(text.strip())
    except InvalidOperation:
        return None
    return d if d.is_finite() and d > 0 else None


def _epoch(n: int):
    if abs(n) > 253_402_300_799_999:
        return None
    micros = n * 1000 if abs(n) > 20_000_000_000 else n * 1_000_000
    try:
        return dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=micros)
    except OverflowError:
        return None


def _timestamp(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, float) and v.is_integer():
        v = int(v)  # 7.0 is an integer, too: JSON has one kind of number
    if isinstance(v, int):
        return _epoch(v)
    if not isinstance(v, str):
        return None
    if re.fullmatch(r"\d+", v):
        return _epoch(int(v))
    m = _ISO.match(v)
    if not m:
        return None
    date, hm, sec, zone = m.groups()
    text = f"{date}T{hm or '00:00'}{sec or ':00'}"
    try:
        base = dt.datetime.fromisoformat(text)
    except ValueError:
        return None
    if zone and zone.upper() != "Z":
        sign = 1 if zone[0] == "+" else -1
        digits = zone[1:].replace(":", "")
        base -= sign * dt.timedelta(hours=int(digits[:2]), minutes=int(digits[2:]))
    return base


def validate(value: bytes | None) -> dict:
    """Verdict of one raw message, as the contract defines it."""
    out = dict(status="error", stage="decode", event_id=None, symbol=None, price=None, quantity=None,
               event_timestamp=None)
    if value is None:
        return out
    try:
        text = bytes(value).decode("utf-8")
        obj = json.loads(text)
    except (UnicodeDecodeError, ValueError):
        return out
    if not isinstance(obj, dict):
        return out
    bad = []
    version = obj.get("schema_version", _MISSING)
    if version is not _MISSING and version != "1.0":
        bad.append("schema_version")
    etype = obj.get("event_type", _MISSING)
    if etype is not _MISSING and etype != "trade":
        bad.append("event_type")
    for f in ("event_id", "symbol"):
        v = obj.get(f)
        if not isinstance(v, str) or len(v) < 1:
            bad.append(f)
    price = _decimal(obj.get("price"))
    quantity = _decimal(obj.get("quantity"))
    ts = _timestamp(obj.get("event_timestamp"))
    if price is None:
        bad.append("price")
    if quantity is None:
        bad.append("quantity")
    if ts is None:
        bad.append("event_timestamp")
    if bad:
        out["stage"] = "contract"
        return out
    out["event_id"], out["symbol"] = obj["event_id"], obj["symbol"]
    p8 = price.quantize(_Q8, rounding=ROUND_HALF_UP)
    q8 = quantity.quantize(_Q8, rounding=ROUND_HALF_UP)
    if p8 >= Decimal(10) ** 10 or q8 >= Decimal(10) ** 10:
        out["stage"] = "storage"
        return out
    out.update(status="ok", stage=None, price=p8, quantity=q8, event_timestamp=ts)
    return out


STRICT_B64 = re.compile(r"^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$")


def unwrap(body: str):
    """(data bytes, envelope error) of one push body."""
    try:
        doc = json.loads(body)
    except ValueError:
        return None, "invalid_json"
    if not isinstance(doc, dict) or not isinstance(doc.get("message"), dict):
        return None, "missing_message"
    data = doc["message"].get("data")
    if data is None:
        return None, "missing_data"
    if not isinstance(data, str) or not STRICT_B64.match(data):
        return None, "invalid_base64"
    return base64.b64decode(data), None


def minute_rollups(events):
    """{(symbol, minute): (count, avg, total_quantity, first, last)} from (symbol, price, qty, ts) rows."""
    groups = {}
    for symbol, price, qty, ts in events:
        key = (symbol, ts.replace(second=0, microsecond=0))
        groups.setdefault(key, []).append((price, qty, ts))
    out = {}
    for key, rows in groups.items():
        n = len(rows)
        total = sum(p for p, _, _ in rows)
        avg = (total / n).quantize(_Q8, rounding=ROUND_HALF_UP)
        out[key] = (n, avg, sum(q for _, q, _ in rows), min(t for *_, t in rows), max(t for *_, t in rows))
    return out
