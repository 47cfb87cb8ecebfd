"""Pure-Python reference implementation of the input file parsing rules, used to validate the Spark readers."""

import csv
import json
import math
import re
import string
from dataclasses import dataclass, field

from riskframe.schemas import HISTORY_SECTIONS, REPORT_ROOT, REPORT_SECTIONS


@dataclass
class ParsedFile:
    status: str
    records: list[dict] = field(default_factory=list)
    overlong_lines: int = 0


def _is_empty(body: str | None) -> bool:
    return not (body or "").strip(string.whitespace)


def _normalize_leaf(value: object) -> str | None:
    return value if value is None or isinstance(value, str) else json.dumps(value)


def _normalize_section(name: str, value: object) -> object:
    def normalize_record(item: object) -> dict | None:
        return (
            {key: _normalize_leaf(item.get(key)) for key in REPORT_SECTIONS[name]}
            if isinstance(item, dict)
            else None
        )

    if name not in HISTORY_SECTIONS:
        return normalize_record(value)
    if isinstance(value, dict):
        return [normalize_record(value)] if value else []
    return list(map(normalize_record, value)) if isinstance(value, list) else None


def _normalize_report(document: dict) -> dict:
    raw_id = document.get("application_id")
    data = document.get("data")
    root = data.get(REPORT_ROOT) if isinstance(data, dict) else None
    sections = (
        {name: _normalize_section(name, root.get(name)) for name in REPORT_SECTIONS}
        if isinstance(root, dict)
        else None
    )
    is_valid_id = type(raw_id) is int and -(2**63) <= raw_id < 2**63
    return {
        "application_id": raw_id if is_valid_id else None,
        "data": {REPORT_ROOT: sections},
    }


def read_json(body: str | None) -> ParsedFile:
    if _is_empty(body):
        return ParsedFile("empty")
    try:
        document = json.loads(body, parse_float=str)
    except ValueError:
        return ParsedFile("rejected")
    reports = document if isinstance(document, list) else [document]
    if not all(isinstance(report, dict) for report in reports):
        return ParsedFile("rejected")
    return ParsedFile("accepted", list(map(_normalize_report, reports)))
