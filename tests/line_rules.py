"""A plain-Python statement of the delivered-line rules, used as a test oracle.

It walks each line character by character, independently of the regular
expressions the library runs on Spark.
"""

from __future__ import annotations

import re

INT = re.compile(r"[+-]?[0-9]+")
DEC = re.compile(r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)")


def split_csv(text: str):
    """Fields of a standard CSV line, or None when its quoting is broken."""
    fields, i, n = [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            i += 1
            buf = []
            while True:
                if i >= n:
                    return None
                if text[i] == '"':
                    if i + 1 < n and text[i + 1] == '"':
                        buf.append('"')
                        i += 2
                        continue
                    i += 1
                    break
                buf.append(text[i])
                i += 1
            fields.append("".join(buf))
            if i == n:
                return fields
            if text[i] != ",":
                return None
            i += 1
        else:
            j = i
            while j < n and text[j] not in ',"':
                j += 1
            if j < n and text[j] == '"':
                return None
            fields.append(text[i:j])
            if j == n:
                return fields
            i = j + 1


def _int(tok, missing_ok=True):
    if missing_ok and tok == "-":
        return True, None
    if INT.fullmatch(tok):
        v = int(tok)
        if -(2**31) <= v < 2**31:
            return True, v
    return False, None


def _dec(tok):
    if tok == "-":
        return True, None
    if DEC.fullmatch(tok):
        return True, float(tok)
    return False, None


def classify(line: str, line_no: int, source: str):
    """('good', typed tuple) | ('bad', None) | ('blank', None) | ('header', None)."""
    if source == "supply" and line_no == 1:
        return "header", None
    text = line
    if source == "access" and line_no == 1 and text.startswith("\ufeff"):
        text = text[1:]
    if text.endswith("\r"):
        text = text[:-1]
    if text == "":
        return "blank", None
    fields = split_csv(text)
    n_expected = 8 if source == "access" else 9
    if fields is None or len(fields) != n_expected:
        return "bad", None
    ok, year = _int(fields[2], missing_ok=False)
    if not ok:
        return "bad", None
    values = [fields[0], fields[1], year]
    int_fields = fields[3:7] if source == "access" else fields[3:9]
    for tok in int_fields:
        ok, v = _int(tok)
        if not ok:
            return "bad", None
        values.append(v)
    if source == "access":
        ok, v = _dec(fields[7])
        if not ok:
            return "bad", None
        values.append(v)
    return "good", tuple(values)
