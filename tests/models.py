"""Plain-Python models of the operators, written from their stated rules and
sharing no code with the library. Tests compare the Spark results with them,
row for row, on the test tables."""

from __future__ import annotations

import base64
import binascii
import calendar
import datetime as dt
import json
import re

UTC = dt.timezone.utc


def is_blank(s: str) -> bool:
    return s.strip() == ""


def json_object(value: str):
    """(reason, obj): reason is None for a JSON object."""
    if value is None or is_blank(value):
        return "blank", None
    try:
        obj = json.loads(value)
    except ValueError:
        return "malformed", None
    if not isinstance(obj, dict):
        return "not_object", None
    return None, obj


def scan_line(value: str):
    reason, obj = json_object(value)
    if reason is None:
        mid = obj.get("id")
        if not isinstance(mid, str) or mid == "":
            reason = "no_id"
    return reason, obj


def b64url(data):
    if not isinstance(data, str):
        return None
    core = data.rstrip("=")
    if len(data) - len(core) > 2 or not re.fullmatch(r"[A-Za-z0-9_-]*", core) or len(core) % 4 == 1:
        return None
    try:
        return base64.urlsafe_b64decode(core + "=" * (-len(core) % 4))
    except (binascii.Error, ValueError):
        return None


def utf8(b):
    if b is None:
        return None
    try:
        return b.decode("utf-8")
    except UnicodeDecodeError:
        return None


def decode_body(data):
    return utf8(b64url(data))


def walk(payload):
    """Parts below payload, depth-first pre-order."""
    out = []

    def visit(node):
        for child in node.get("parts") or []:
            if isinstance(child, dict):
                out.append(child)
                visit(child)
    visit(payload)
    return out


def headers(payload):
    if not isinstance(payload, dict):
        return {}
    result: dict[str, str] = {}
    for h in payload.get("headers") or []:
        name = (h.get("name", "") or "").lower()
        value = h.get("value", "")
        result.pop(name, None)
        result[name] = value
    return result


def bodies(msg):
    if "payload" not in msg or msg["payload"] is None:
        return "No payload found in message", None
    p = msg["payload"]
    if "parts" in p:
        text = html = None
        for part in walk(p):
            mime = part.get("mimeType")
            data = (part.get("body") or {}).get("data")
            if mime == "text/plain" and text is None and data:
                t = decode_body(data)
                if t:
                    text = t
            if mime == "text/html" and html is None and data:
                t = decode_body(data)
                if t:
                    html = t
        return text if text is not None else "No text content found", html
    mime = p.get("mimeType", "")
    data = (p.get("body") or {}).get("data")
    if mime == "text/plain" and data:
        t = decode_body(data)
        return (t if t is not None else "Failed to decode text content"), None
    if mime == "text/html" and data:
        t = decode_body(data)
        return ("HTML content only", t) if t is not None else ("Failed to decode HTML content", None)
    return f"No text content found (mimeType: {mime})", None


def attachments(msg):
    p = msg.get("payload")
    if not isinstance(p, dict):
        return []
    nodes = walk(p) if "parts" in p else [p]
    out = []
    for n in nodes:
        fn = n.get("filename")
        aid = (n.get("body") or {}).get("attachmentId")
        if isinstance(fn, str) and fn != "" and isinstance(aid, str) and aid != "":
            out.append((len(out) + 1, aid, fn, n.get("mimeType"), (n.get("body") or {}).get("size")))
    return out


def epoch(raw):
    if not isinstance(raw, str) or not re.fullmatch(r"[+-]?[0-9]+", raw):
        return None
    n = int(raw)
    s = n // 1000 if n > 10**10 else n
    if s < -62135596800 or s > 253402300799:
        return None
    return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=s)


_MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]
_DATE = re.compile(
    r"^\s*(?:[A-Za-z]+\s*,\s*)?(\d{1,2})\s+([A-Za-z]{3})\s+(\d{4})\s+(\d{1,2}):(\d{2})(?::(\d{2}))?"
    r"\s+([+-]\d{4}|[Gg][Mm][Tt]|[Uu][Tt][Cc])(?:\s*\([^)]*\))?\s*$")


def header_date(raw):
    if not isinstance(raw, str):
        return None
    m = _DATE.match(raw)
    if not m:
        return None
    day, mon, year, hh, mm, ss, zone = m.groups()
    if mon.lower() not in _MONTHS:
        return None
    try:
        local = dt.datetime(int(year), _MONTHS.index(mon.lower()) + 1, int(day), int(hh), int(mm), int(ss or 0))
    except ValueError:
        return None
    if zone.upper() in ("GMT", "UTC"):
        off = 0
    else:
        sign = 1 if zone[0] == "+" else -1
        off = sign * (int(zone[1:3]) * 60 + int(zone[3:5]))
    return local - dt.timedelta(minutes=off)


def flatten(lines):
    """lines: iterable of (path, line_no, exported_at, value). Returns
    {message_id: dict} with the first line per id."""
    seen = {}
    for path, line_no, exported_at, value in lines:
        key = (path, line_no)
        if key in seen:
            continue
        seen[key] = (exported_at, value)
    best = {}
    for (path, line_no), (exported_at, value) in seen.items():
        reason, obj = scan_line(value)
        if reason is not None:
            continue
        order = (exported_at, path, line_no)
        mid = obj["id"]
        if mid not in best or order < best[mid][0]:
            best[mid] = (order, obj)
    out = {}
    for mid, ((exported_at, _, _), msg) in best.items():
        h = headers(msg.get("payload"))
        text, html = bodies(msg)
        atts = attachments(msg)
        out[mid] = {
            "message_id": mid,
            "thread_id": msg.get("threadId", ""),
            "sender": h.get("from", "Unknown"),
            "recipient": h.get("to", "Unknown"),
            "subject": h.get("subject", "No Subject"),
            "date_raw": h.get("date", "Unknown Date"),
            "snippet": msg.get("snippet", "No snippet available"),
            "body_text": text,
            "body_html": html,
            "attachment_count": len(atts),
            "attachments": atts,
            "internal_raw": msg.get("internalDate"),
            "internal_date": epoch(msg.get("internalDate")),
            "size_estimate": msg.get("sizeEstimate"),
            "label_ids": msg.get("labelIds", []),
            "headers": h,
            "processing_timestamp": exported_at,
        }
    return out


def check(m):
    reasons = []
    if m["message_id"] is not None and len(m["message_id"]) > 255:
        reasons.append("message_id_length")
    if m["thread_id"] is not None and len(m["thread_id"]) > 255:
        reasons.append("thread_id_length")
    if m["subject"] is not None and len(m["subject"]) > 1000:
        reasons.append("subject_length")
    if m["sender"] is None:
        reasons.append("sender_null")
    if m["thread_id"] is None:
        reasons.append("thread_id_null")
    ids = [a[1] for a in m["attachments"]]
    if len(set(ids)) < len(ids):
        reasons.append("attachment_id_repeat")
    if any(len(a[2]) > 500 for a in m["attachments"]):
        reasons.append("filename_length")
    return reasons


def sanitize(name, profile):
    if name is None:
        return None if profile == "drive" else "unnamed_attachment"
    bad = '<>:"/\\|?*' + ("\x00" if profile == "mail" else "")
    s = "".join("_" if c in bad else c for c in name).strip(" .")
    limit = 255 if profile == "drive" else 200
    if s == "":
        return "unnamed_file" if profile == "drive" else "unnamed_attachment"
    if len(s) > limit:
        dot = s.rfind(".")
        if dot > 0:
            ext = s[dot:]
            s = s[:dot][: limit - len(ext)] + ext
        else:
            s = s[:limit]
    return s


def timestamp_utc(x):
    """Naive UTC datetime of a pandas/duckdb timestamp."""
    if x is None:
        return None
    if getattr(x, "tzinfo", None) is not None:
        return x.astimezone(UTC).replace(tzinfo=None)
    return x


def to_epoch(d):
    return None if d is None else calendar.timegm(d.timetuple())
