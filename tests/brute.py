"""Plain-Python statements of what the queries return, row by row.

Slow and single-threaded on purpose: these are the independent answers that
the Spark jobs are tested against on small tables.
"""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict

UTC = dt.timezone.utc
EPOCH = dt.datetime(1970, 1, 1)
INT32 = (-(2**31), 2**31 - 1)
ISO = re.compile(
    r"(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?"
)


class Bad(Exception):
    pass


class IntLit(int):
    """An integer written without fraction or exponent."""


def parse_json(text: str):
    """JSON with single- or double-quoted strings; the whole text must be one value."""
    pos = 0
    n = len(text)

    def ws():
        nonlocal pos
        while pos < n and text[pos] in " \t\r\n":
            pos += 1

    def value():
        nonlocal pos
        ws()
        if pos >= n:
            raise Bad
        ch = text[pos]
        if ch == "{":
            pos += 1
            out = {}
            ws()
            if pos < n and text[pos] == "}":
                pos += 1
                return out
            while True:
                ws()
                if pos >= n or text[pos] not in "'\"":
                    raise Bad
                k = string()
                ws()
                if pos >= n or text[pos] != ":":
                    raise Bad
                pos += 1
                out[k] = value()
                ws()
                if pos < n and text[pos] == ",":
                    pos += 1
                    continue
                if pos < n and text[pos] == "}":
                    pos += 1
                    return out
                raise Bad
        if ch == "[":
            pos += 1
            out = []
            ws()
            if pos < n and text[pos] == "]":
                pos += 1
                return out
            while True:
                out.append(value())
                ws()
                if pos < n and text[pos] == ",":
                    pos += 1
                    continue
                if pos < n and text[pos] == "]":
                    pos += 1
                    return out
                raise Bad
        if ch in "'\"":
            return string()
        for word, val in (("true", True), ("false", False), ("null", None)):
            if text.startswith(word, pos):
                pos += len(word)
                return val
        m = re.compile(r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?").match(text, pos)
        if not m or m.end() == pos:
            raise Bad
        pos = m.end()
        if m.group(2) or m.group(3):
            return float(m.group(0))
        return IntLit(int(m.group(0)))

    def string():
        nonlocal pos
        quote = text[pos]
        pos += 1
        out = []
        while True:
            if pos >= n:
                raise Bad
            ch = text[pos]
            if ch == quote:
                pos += 1
                return "".join(out)
            if ch == "\\":
                pos += 1
                if pos >= n:
                    raise Bad
                e = text[pos]
                simple = {'"': '"', "'": "'", "\\": "\\", "/": "/", "b": "\b", "f": "\f",
                          "n": "\n", "r": "\r", "t": "\t"}
                if e in simple:
                    out.append(simple[e])
                    pos += 1
                elif e == "u":
                    out.append(chr(int(text[pos + 1:pos + 5], 16)))
                    pos += 5
                else:
                    raise Bad
                continue
            if ord(ch) < 32:
                raise Bad
            out.append(ch)
            pos += 1

    v = value()
    ws()
    if pos != n:
        raise Bad
    return v


def parse_time(text):
    """ISO-8601 text to a naive UTC datetime, or None."""
    if not isinstance(text, str):
        return None
    m = ISO.fullmatch(text)
    if not m:
        return None
    y, mo, d, h, mi, s = (int(m.group(i)) for i in range(1, 7))
    frac = m.group(7)
    us = int((frac[1:] + "000000")[:6]) if frac else 0
    try:
        t = dt.datetime(y, mo, d, h, mi, s, us)
    except ValueError:
        return None
    zone = m.group(8)
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        t = t - sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return t


def as_int(v):
    if isinstance(v, IntLit) and INT32[0] <= v <= INT32[1]:
        return int(v)
    return None


def as_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return None


def decode_payload(value: bytes | None):
    """(user_id, product_id, action, time text, object?) of one payload."""
    if value is None or len(value) == 0:
        return None, None, None, None, False
    text = bytes(value).decode("utf-8", "replace")
    try:
        obj = parse_json(text)
    except (Bad, ValueError, IndexError):
        return None, None, None, None, False
    if not isinstance(obj, dict):
        return None, None, None, None, False
    return (as_int(obj.get("user_id")), as_int(obj.get("product_id")), as_text(obj.get("action")),
            as_text(obj.get("event_timestamp")), True)


def naive_utc(t):
    if t is None:
        return None
    if t.tzinfo is not None:
        t = t.astimezone(UTC).replace(tzinfo=None)
    return t


def micros(t) -> int:
    return (t - EPOCH) // dt.timedelta(microseconds=1)


def decode(messages):
    """decode_messages rows as dicts (plus key, value, raw time)."""
    out = []
    for m in messages:
        u, p, a, raw, ok = decode_payload(m["value"])
        out.append(dict(topic=m["topic"], partition=m["partition"], offset=m["offset"],
                        timestamp=naive_utc(m["timestamp"]), user_id=u, product_id=p, action=a,
                        event_timestamp=parse_time(raw), raw_time=raw, is_object=ok,
                        key=m["key"], value=m["value"]))
    return out


def prepare(decoded):
    out = []
    for d in decoded:
        if d["user_id"] is None or d["user_id"] == 1:
            continue
        t = d["event_timestamp"]
        out.append(dict(d, action=d["action"].upper() if d["action"] is not None else None,
                        minute=t.minute if t else None, second=t.second if t else None))
    return out


def window_start(t, minutes=10):
    us = micros(t)
    size = minutes * 60 * 1_000_000
    return EPOCH + dt.timedelta(microseconds=us - us % size)


def batches(decoded, seconds):
    """Batch id of each row: rank of its non-empty broker-time slot."""
    size = seconds * 1_000_000
    slots = sorted({micros(d["timestamp"]) // size for d in decoded})
    rank = {s: i for i, s in enumerate(slots)}
    return [rank[micros(d["timestamp"]) // size] for d in decoded], slots


def thresholds(rows, batch_of, n_batches, delay_seconds):
    """late_us per batch: max event time (ms) of batches <= n-2, minus delay, in micros."""
    mx = defaultdict(lambda: None)
    for r, b in zip(rows, batch_of):
        t = r["event_timestamp"]
        if t is not None:
            ms = micros(t) // 1000
            mx[b] = ms if mx[b] is None else max(mx[b], ms)
    out, run = [], None
    for n in range(n_batches):
        if n >= 2 and mx[n - 2] is not None:
            run = mx[n - 2] if run is None else max(run, mx[n - 2])
        out.append(None if run is None else (run - delay_seconds * 1000) * 1000)
    return out


def late(t, th):
    return t is not None and th is not None and micros(t) <= th


def activity_changes(decoded, names, seconds=20, delay=600):
    bo, slots = batches(decoded, seconds)
    th = thresholds(decoded, bo, len(slots), delay)
    first = {}
    for d, b in zip(decoded, bo):
        t = d["event_timestamp"]
        if t is None or late(t, th[b]):
            continue
        ev = (d["user_id"], d["product_id"], d["action"], t)
        first[ev] = min(first.get(ev, b), b)
    new = Counter()
    for (u, p, a, t), b in first.items():
        new[((u, p, a, window_start(t)), b)] += 1
    per_key = defaultdict(list)
    for (k, b), c in new.items():
        per_key[k].append((b, c))
    rows = []
    for k, lst in per_key.items():
        run = 0
        for b, c in sorted(lst):
            run += c
            u, p, a, ws = k
            rows.append((b, u, p, names.get(p), a, ws, ws + dt.timedelta(minutes=10), run))
    return rows


def fold(changes):
    last = {}
    out = []
    for row in changes:
        b, u, p, name, a, ws, we, c = row
        if None in (u, p, a):
            out.append((u, p, name, a, ws, we, c))
        elif (u, p, a, ws) not in last or last[(u, p, a, ws)][0] < b:
            last[(u, p, a, ws)] = (b, (u, p, name, a, ws, we, c))
    return out + [v for _, v in last.values()]
