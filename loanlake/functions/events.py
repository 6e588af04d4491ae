"""Decoding, parsing and encoding of loan-event JSON messages.

Rules of the parse, all with built-in expressions:

* the value must be valid UTF-8 holding one complete JSON object at its start (text
  after the closing brace is ignored); otherwise every field is null;
* names are case-sensitive, unknown fields are ignored and, for a repeated name, the
  last one wins;
* a field of the wrong JSON type is null while the other fields are kept: integers must
  be JSON integers that fit 32 bits, and text fields must be JSON strings (a number is
  not turned into text), which is why text fields are first read as VARIANT and kept
  only when the variant holds a string. An attached document that is no object is a null
  document; the others are kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanlake.functions.times import parse_iso_timestamp

# Parse schema by top-level key: text fields as VARIANT so their JSON type can be checked.
_TOP_LEVEL = {
    "application_id": "variant",
    "customer": "struct<customer_id: variant, region: variant>",
    "loan": "struct<amount: int, term_months: int>",
    "scoring": "struct<score: int, risk_level: variant>",
    "documents": "array<variant>",
    "decision_status": "variant",
    "submitted_at": "variant",
}

#: The top-level key each parsed field is read from.
FIELD_SOURCE = {
    "application_id": "application_id", "customer_id": "customer", "region_code": "customer",
    "loan_amount": "loan", "term_months": "loan", "score": "scoring", "risk_level": "scoring",
    "decision_status": "decision_status", "submitted_at": "submitted_at",
    "submitted_ts": "submitted_at", "documents": "documents", "documents_count": "documents",
}


def parse_schema(fields: list[str] | None = None) -> str:
    """The parse schema, limited to the top-level keys that ``fields`` are read from.

    Keys left out are skipped by the parser instead of being built into values; the
    fields kept follow exactly the same rules either way.
    """
    keys = set(_TOP_LEVEL) if fields is None else {FIELD_SOURCE[f] for f in fields}
    return ", ".join(f"{k} {t}" for k, t in _TOP_LEVEL.items() if k in keys)


#: Single quotes and numbers such as NaN are not JSON.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _json_text(v: Column) -> Column:
    """The text of a variant that holds a JSON string; null for any other JSON type."""
    return F.when(F.schema_of_variant(v) == F.lit("STRING"), v.cast("string"))


def decode_value(value: Column) -> Column:
    """Message bytes as text."""
    return value.cast("string")


def holds_object(text: Column) -> Column:
    """True when the text is valid UTF-8 and opens with one complete JSON object.

    Names and strings must stand in double quotes.
    """
    # Without any field to read, the parse reports only text that is not JSON.
    broken = F.from_json(text, "_broken string", {"columnNameOfCorruptRecord": "_broken"} | STRICT)["_broken"]
    return F.coalesce(F.is_valid_utf8(text) & text.rlike(r"\A[ \t\r\n]*\{") & broken.isNull(), F.lit(False))


def parse_event_json(text: Column, fields: list[str] | None = None) -> Column:
    """The raw parse of event text: a struct with VARIANT text fields, null when the text
    is not valid UTF-8 opening with one complete JSON object. Read its fields with
    ``event_fields`` from a column made by ``computed_once``."""
    return F.when(holds_object(text), F.from_json(text, parse_schema(fields), STRICT))


def computed_once(c: Column) -> Column:
    """Give ``c`` a column of its own in a select. Spark moves filters on its fields neither
    below the select nor into it, which would compute ``c`` once more for each of them."""
    return F.explode(F.array(c))


def event_fields(j: Column, fields: list[str] | None = None) -> dict[str, Column]:
    """Typed event fields from a ``parse_event_json`` column, by flat name (all of them,
    or only ``fields``): application_id, customer_id, region_code, loan_amount,
    term_months, score, risk_level, decision_status, submitted_at, submitted_ts,
    documents (array of struct<type, status>, a null element kept null) and
    documents_count."""
    wanted = set(FIELD_SOURCE) if fields is None else set(fields)
    out: dict[str, Column] = {}
    if "application_id" in wanted:
        out["application_id"] = _json_text(j["application_id"])
    if "customer_id" in wanted:
        out["customer_id"] = _json_text(j["customer"]["customer_id"])
    if "region_code" in wanted:
        out["region_code"] = _json_text(j["customer"]["region"])
    if "loan_amount" in wanted:
        out["loan_amount"] = j["loan"]["amount"]
    if "term_months" in wanted:
        out["term_months"] = j["loan"]["term_months"]
    if "score" in wanted:
        out["score"] = j["scoring"]["score"]
    if "risk_level" in wanted:
        out["risk_level"] = _json_text(j["scoring"]["risk_level"])
    if "decision_status" in wanted:
        out["decision_status"] = _json_text(j["decision_status"])
    if wanted & {"submitted_at", "submitted_ts"}:
        submitted_at = _json_text(j["submitted_at"])
        out["submitted_at"] = submitted_at
        out["submitted_ts"] = parse_iso_timestamp(submitted_at)
    if "documents" in wanted:
        out["documents"] = F.transform(j["documents"], lambda d: F.when(F.schema_of_variant(d).startswith("OBJECT"), F.struct(
            *[_json_text(F.variant_get(d, f"$.{name}", "variant")).alias(name) for name in ("type", "status")])))
    if "documents_count" in wanted:
        out["documents_count"] = F.when(j["documents"].isNotNull(), F.size(j["documents"]))
    return out


def iso_utc_text(ts: Column) -> Column:
    """A timestamp as ISO-8601 UTC text with 'Z' (microseconds only when present)."""
    whole = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss'Z'")
    fine = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
    return F.when(F.date_trunc("second", ts) == ts, whole).otherwise(fine)


def encode_event(application_id: Column, customer_id: Column, region: Column, amount: Column,
                 term_months: Column, score: Column, risk_level: Column, documents: Column,
                 decision_status: Column, submitted_ts: Column) -> Column:
    """Build the nested event and serialise it as one JSON object (non-ASCII unescaped)."""
    return F.to_json(F.struct(
        application_id.alias("application_id"),
        F.struct(customer_id.alias("customer_id"), region.alias("region")).alias("customer"),
        F.struct(amount.alias("amount"), term_months.alias("term_months")).alias("loan"),
        F.struct(score.alias("score"), risk_level.alias("risk_level")).alias("scoring"),
        documents.alias("documents"),
        decision_status.alias("decision_status"),
        iso_utc_text(submitted_ts).alias("submitted_at"),
    ))
