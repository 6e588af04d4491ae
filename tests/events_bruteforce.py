"""A plain-Python statement of the loan-event rules, row by row, to test the Spark plans.

It is deliberately simple and slow: it reads every message on the test driver.
"""

from __future__ import annotations

import datetime as dt
import json



def _refuse(constant: str):
    raise ValueError(f"{constant} is not JSON")


_DECODER = json.JSONDecoder(parse_constant=_refuse)
_JSON_SPACE = " \t\n\r"
INT32 = (-(2 ** 31), 2 ** 31 - 1)

FIELDS = ["application_id", "customer_id", "region_code", "loan_amount", "term_months", "score",
          "risk_level", "decision_status", "submitted_ts", "documents_count"]


def _text(v):
    return v if isinstance(v, str) else None


def _int(v):
    if isinstance(v, bool) or not isinstance(v, int):
        return None
    return v if INT32[0] <= v <= INT32[1] else None


def _obj(v):
    return v if isinstance(v, dict) else {}


def iso_ts(text):
    if text is None:
        return None
    try:
        t = dt.datetime.fromisoformat(text)
    except ValueError:
        return None
    if t.tzinfo is not None:
        t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return t


def load_object(value: bytes | None):
    """The JSON object opening the value, or None when there is none."""
    if value is None:
        return None
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return None
    i = len(text) - len(text.lstrip(_JSON_SPACE))
    try:
        obj, _ = _DECODER.raw_decode(text, i)
    except (ValueError, RecursionError):
        return None
    return obj if isinstance(obj, dict) else None


def parse(value):
    """(fields dict, documents list or None) for one message value."""
    obj = load_object(value)
    if obj is None:
        return {f: None for f in FIELDS}, None
    cust, loan, scoring = _obj(obj.get("customer")), _obj(obj.get("loan")), _obj(obj.get("scoring"))
    raw_docs = obj.get("documents")
    docs = None
    if isinstance(raw_docs, list):
        docs = [(_text(d.get("type")), _text(d.get("status"))) if isinstance(d, dict) else None
                for d in raw_docs]
    fields = {
        "application_id": _text(obj.get("application_id")),
        "customer_id": _text(cust.get("customer_id")),
        "region_code": _text(cust.get("region")),
        "loan_amount": _int(loan.get("amount")),
        "term_months": _int(loan.get("term_months")),
        "score": _int(scoring.get("score")),
        "risk_level": _text(scoring.get("risk_level")),
        "decision_status": _text(obj.get("decision_status")),
        "submitted_ts": iso_ts(_text(obj.get("submitted_at"))),
        "documents_count": None if docs is None else len(docs),
    }
    return fields, docs


def flat_rows(key, value):
    """Flat rows (key + doc_index + event fields + document fields) of one message."""
    f, docs = parse(value)
    head = [f[c] for c in ["application_id", "customer_id", "region_code", "loan_amount",
                            "term_months", "score", "risk_level"]]
    tail = [f["decision_status"], f["submitted_ts"]]
    if not docs:
        return [(*key, None, *head, None, None, *tail)]
    return [(*key, i + 1, *head, *(d if d is not None else (None, None)), *tail)
            for i, d in enumerate(docs)]


def bad_reason(value):
    if value is None:
        return "null_value"
    if len(value) == 0:
        return "empty_value"
    obj = load_object(value)
    if obj is None:
        return "not_an_object"
    if not isinstance(obj.get("application_id"), str):
        return "no_application_id"
    return None


def strip_line(line: str) -> str:
    """Python's white space strip, which also removes U+001C..U+001F."""
    return line.strip()
