"""A character-by-character reading of landed CSV lines, written independently of
the regular-expression parser it checks."""

from __future__ import annotations

import datetime as dt
import re

LEGS_HEADER = "passengerId,flightId,from,to,date"
PASSENGERS_HEADER = "passengerId,firstName,lastName"


def split(line: str) -> list[tuple[str, bool]]:
    """Fields as (value, quote left open)."""
    fields = []
    i, n = 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf, closed = i + 1, [], False
            while j < n:
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    closed = True
                    j += 1
                    break
                buf.append(line[j])
                j += 1
            if not closed:
                fields.append(("".join(buf), True))
                return fields
            k = line.find(",", j)
            tail = line[j:] if k < 0 else line[j:k]
            fields.append(("".join(buf) + tail, False))
            if k < 0:
                return fields
            i = k + 1
        else:
            k = line.find(",", i)
            if k < 0:
                fields.append((line[i:], False))
                return fields
            fields.append((line[i:k], False))
            i = k + 1


def value(fields, i):
    if i >= len(fields) or fields[i][0] == "":
        return None
    return fields[i][0]


def strict_long(text):
    if text is None or not re.fullmatch(r"-?[0-9]+", text):
        return None
    v = int(text)
    return v if -(2**63) <= v < 2**63 else None


def strict_date(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def clean(line: str) -> str:
    return line[:-1] if line.endswith("\r") else line


def read_legs(rows):
    out = []
    for file_name, line_no, line in rows:
        text = clean(line)
        if line_no == 1 or text == "":
            continue
        f = split(text)
        out.append((file_name, line_no, strict_long(value(f, 0)), strict_long(value(f, 1)), value(f, 2),
                    value(f, 3), strict_date(value(f, 4))))
    return out


def read_passengers(rows):
    out = []
    for file_name, line_no, line in rows:
        text = clean(line)
        if line_no == 1 or text == "":
            continue
        f = split(text)
        out.append((file_name, line_no, strict_long(value(f, 0)), value(f, 1), value(f, 2)))
    return out


def _header(text, header):
    return ("header", True) if text == header else ("missing_header", False)


def leg_verdicts(rows):
    out = []
    for file_name, line_no, line in rows:
        text = clean(line)
        if text == "":
            continue
        if line_no == 1:
            reason, ok = _header(text, LEGS_HEADER)
            out.append((file_name, line_no, ok, reason))
            continue
        f = split(text)
        checks = [
            (len(f) != 5, "field_count"),
            (strict_long(value(f, 0)) is None, "passenger_id"),
            (strict_long(value(f, 1)) is None, "flight_id"),
            (value(f, 2) is None, "from"),
            (value(f, 3) is None, "to"),
            (strict_date(value(f, 4)) is None, "date"),
        ]
        reason = next((name for failed, name in checks if failed), None)
        out.append((file_name, line_no, reason is None, reason))
    return out


def passenger_verdicts(rows):
    out = []
    for file_name, line_no, line in rows:
        text = clean(line)
        if text == "":
            continue
        if line_no == 1:
            reason, ok = _header(text, PASSENGERS_HEADER)
            out.append((file_name, line_no, ok, reason))
            continue
        f = split(text)
        checks = [
            (any(open_ for _, open_ in f), "open_quote"),
            (len(f) != 3, "field_count"),
            (strict_long(value(f, 0)) is None, "passenger_id"),
        ]
        reason = next((name for failed, name in checks if failed), None)
        out.append((file_name, line_no, reason is None, reason))
    return out
