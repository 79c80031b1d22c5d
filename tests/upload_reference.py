"""A plain-Python statement of the upload rules, used to check the Spark jobs.

It parses each file with the standard `csv` module, line by line, exactly as
the rules describe; it is slow and single-threaded, and only meant for the
small test tables.
"""

from __future__ import annotations

import csv
import datetime as dt
import re
from decimal import Decimal

KEYS = {"members": "member_id", "purchases": "purchase_id"}
INTEGER = {"member_id", "purchase_id", "product_id", "property_valuation"}
MONEY = {"list_price", "standard_cost"}


def parse_line(text: str) -> list:
    row = next(csv.reader([text]))
    return [v if v != "" else None for v in row]


def _is_date(v):
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2}", v):
        return False
    try:
        dt.date.fromisoformat(v)
        return True
    except ValueError:
        return False


def _is_ts(v):
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", v):
        return False
    try:
        dt.datetime.strptime(v, "%Y-%m-%d %H:%M:%S")
        return True
    except ValueError:
        return False


def value_ok(name, v):
    if v is None:
        return True
    if name in INTEGER:
        return bool(re.fullmatch(r"-?\d+", v)) and -(2**63) <= int(v) < 2**63
    if name == "birth_date":
        return _is_date(v)
    if name == "purchased_at":
        return _is_ts(v)
    if name in MONEY:
        return bool(re.fullmatch(r"-?\d+(\.\d{1,2})?", v))
    if name == "online_order":
        return v.lower() in ("true", "false")
    return True


def files_of(lines):
    """{file_name: [(line_no, raw_line, cleaned_text)]} with empty lines dropped."""
    out = {}
    for file_name, line_no, line in sorted(lines, key=lambda r: (r[0], r[1])):
        text = line.rstrip("\r")
        if line_no == 1 and text.startswith("\ufeff"):
            text = text[1:]
        if text == "":
            continue
        out.setdefault(file_name, []).append((line_no, line, text))
    return out


def analyse(lines):
    """Per file: header, data lines with fields and reason, and the report row."""
    result = {}
    for file_name, rows in files_of(lines).items():
        if rows[0][0] != 1:
            continue
        header = [(n or "").strip().lower() for n in parse_line(rows[0][2])]
        target = file_name.split("_", 1)[0]
        data = []
        for line_no, raw, text in rows[1:]:
            fields = parse_line(text)
            if len(fields) != len(header):
                reason, column = "field_count", None
            else:
                bad = [h for h, v in zip(header, fields) if not value_ok(h, v)]
                reason, column = ("bad_value", bad[0]) if bad else (None, None)
            data.append(dict(line_no=line_no, raw=raw, fields=fields, reason=reason, column=column))
        bad_lines = [d for d in data if d["reason"]]
        if KEYS.get(target) not in header:
            reason = "missing_key"
        elif len(set(header)) < len(header):
            reason = "duplicate_column"
        else:
            reason = bad_lines[0]["reason"] if bad_lines else None
        report = dict(
            file_name=file_name,
            target=target,
            n_data_lines=len(data),
            n_bad_lines=len(bad_lines),
            first_bad_line=bad_lines[0]["line_no"] if bad_lines else None,
            accepted=reason is None,
            reason=reason,
        )
        result[file_name] = dict(header=header, target=target, data=data, report=report)
    return result


MEMBER_TYPES = {"member_id": int, "property_valuation": int, "birth_date": dt.date.fromisoformat}
PURCHASE_TYPES = {
    "purchase_id": int,
    "member_id": int,
    "product_id": int,
    "purchased_at": lambda v: dt.datetime.strptime(v, "%Y-%m-%d %H:%M:%S"),
    "online_order": lambda v: v.lower() == "true",
    "list_price": Decimal,
    "standard_cost": Decimal,
}


def imported_rows(lines, target, columns):
    types = MEMBER_TYPES if target == "members" else PURCHASE_TYPES
    out = []
    for file_name, f in analyse(lines).items():
        if f["target"] != target or not f["report"]["accepted"]:
            continue
        for d in f["data"]:
            values = dict(zip(f["header"], d["fields"]))
            row = [file_name, d["line_no"]]
            for c in columns:
                v = values.get(c)
                row.append(None if v is None else types.get(c, str)(v))
            out.append(tuple(row))
    return out


def infer_type(values) -> str:
    """The type rule for a column's text values (None is a null)."""
    vals = [v for v in values if v is not None]
    if not vals:
        return "STRING"
    if all(v.lower() in ("true", "false") for v in vals):
        return "BOOLEAN"
    if all(re.fullmatch(r"-?(0|[1-9][0-9]*)", v) and -(2**63) <= int(v) < 2**63 for v in vals):
        return "BIGINT"
    if all(re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", v) for v in vals) and any("." in v for v in vals):
        scale = max(len(v.split(".")[1]) if "." in v else 0 for v in vals)
        ints = max(len(v.lstrip("-").split(".")[0]) for v in vals)
        if ints + scale <= 38:
            return f"DECIMAL({18 if ints + scale <= 18 else 38},{scale})"
    if all(re.fullmatch(r"-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?", v) for v in vals) and any(
        "e" in v.lower() for v in vals
    ):
        return "DOUBLE"
    if all(_is_date(v) for v in vals):
        return "DATE"
    if all(_is_ts(v) for v in vals):
        return "TIMESTAMP_NTZ"
    return "STRING"


def inferred_columns(lines):
    """{(target, column): (type, n_values, n_nulls)} over the well-formed lines of all files."""
    values = {}
    for f in analyse(lines).values():
        for d in f["data"]:
            if d["reason"] == "field_count":
                continue
            for h, v in zip(f["header"], d["fields"]):
                values.setdefault((f["target"], h), []).append(v)
    return {
        k: (infer_type(vs), sum(v is not None for v in vs), sum(v is None for v in vs)) for k, vs in values.items()
    }


DECLARED = {"members": ["member_id"], "purchases": ["purchase_id", "member_id"]}


def _delivery_key(name):
    m = re.search(r"_([0-9]{8})_", name)
    return (m.group(1) if m else "", name)


def added_columns(lines):
    """[(target, file, column, type)] columns accepted files add, in delivery order."""
    files = analyse(lines)
    have = {t: set(cs) for t, cs in DECLARED.items()}
    out = []
    for name in sorted(files, key=_delivery_key):
        f = files[name]
        if not f["report"]["accepted"] or f["target"] not in have:
            continue
        for i, h in enumerate(f["header"]):
            if h not in have[f["target"]]:
                have[f["target"]].add(h)
                out.append((f["target"], name, h, infer_type([d["fields"][i] for d in f["data"]])))
    return out


MEMBER_FIELDS = ["first_name", "last_name", "gender", "birth_date", "email", "phone", "postcode", "state",
                 "wealth_segment"]


def member_upload_records(lines):
    """[(file_name, line_no, header, {column: typed value})] of accepted member files."""
    out = []
    for name, f in analyse(lines).items():
        if f["target"] != "members" or not f["report"]["accepted"]:
            continue
        for d in f["data"]:
            vals = {}
            for h, v in zip(f["header"], d["fields"]):
                vals[h] = None if v is None else MEMBER_TYPES.get(h, str)(v)
            out.append((name, d["line_no"], f["header"], vals))
    return out
