"""Plain-Python statements of the feed and shard jobs, for brute-force comparison.

They read the same Parquet tables with pyarrow and use only ``json``, ``csv``
and ``datetime``; they are slow and simple on purpose.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import os
import re

import pyarrow.parquet as pq

FEED_TIME = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}Z$")
DECIMAL = re.compile(r"^[+-]?[0-9]+(\.[0-9]+)?$")
SHARD_COLUMNS = [
    "id", "description", "references", "publishedDate", "lastModifiedDate",
    "attackVector", "attackComplexity", "baseScore", "baseSeverity",
]


def rows(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(tables_dir, f"{name}.parquet")).to_pylist()


def feed_time(text):
    if not isinstance(text, str) or not FEED_TIME.match(text):
        return None
    try:
        return dt.datetime.strptime(text[:16], "%Y-%m-%dT%H:%M")
    except ValueError:
        return None


def _get(obj, *path):
    for key in path:
        if isinstance(key, int):
            if not isinstance(obj, list) or len(obj) <= key:
                return None
            obj = obj[key]
        else:
            if not isinstance(obj, dict) or key not in obj:
                return None
            obj = obj[key]
    return obj


def _text(value):
    if value is None:
        return None
    if isinstance(value, str):
        return value
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, (int, float)):
        return str(value)
    return json.dumps(value, separators=(",", ":"))


def item_id(item):
    return _text(_get(item, "cve", "CVE_data_meta", "ID"))


def decode(body: str):
    """(reason, items, total, start) for one body; reason None for a good page."""
    if len(body) == 0:
        return "empty", None, None, None
    stripped = body.strip(" \t\r\n")
    if not (stripped.startswith("{") and stripped.endswith("}")):
        return "not_json", None, None, None
    try:
        doc = json.loads(body)
    except ValueError:
        return "not_json", None, None, None
    if not isinstance(doc, dict):
        return "not_json", None, None, None
    items = _get(doc, "result", "CVE_Items")
    if not isinstance(items, list):
        return "no_items", None, None, None
    total = doc.get("totalResults")
    start = doc.get("startIndex")
    total = int(total) if isinstance(total, (int, float)) and not isinstance(total, bool) else None
    start = int(start) if isinstance(start, (int, float)) and not isinstance(start, bool) else None
    reason = "item_without_id" if any(item_id(it) is None for it in items) else None
    return reason, items, total, start


def cvss(item):
    block = _get(item, "impact", "baseMetricV3", "cvssV3")
    keys = ["baseScore", "baseSeverity", "attackVector", "attackComplexity"]
    values = [_get(block, k) for k in keys]
    if block is None or any(v is None for v in values):
        return False, None, None, None, None
    score, severity, vector, complexity = values
    return True, float(score), _text(severity), _text(vector), _text(complexity)


def flat_items(tables_dir: str):
    """Every item with an id on every usable page, as dicts with provenance."""
    out = []
    for page in rows(tables_dir, "feed_pages"):
        reason, items, _total, _start = decode(page["body"])
        if items is None:
            continue
        for pos, item in enumerate(items):
            ident = item_id(item)
            if ident is None:
                continue
            urls = _get(item, "cve", "references", "reference_data")
            url_list = []
            if isinstance(urls, list):
                url_list = [_text(_get(u, "url")) for u in urls if _get(u, "url") is not None]
            scored, score, severity, vector, complexity = cvss(item)
            out.append(
                {
                    "page_file": page["page_file"],
                    "start_index": page["start_index"],
                    "landed_at": page["landed_at"],
                    "item_pos": pos,
                    "id": ident,
                    "description": _text(_get(item, "cve", "description", "description_data", 0, "value")),
                    "reference_urls": tuple(url_list),
                    "publishedDate": _text(_get(item, "publishedDate")),
                    "lastModifiedDate": _text(_get(item, "lastModifiedDate")),
                    "published_date": feed_time(_get(item, "publishedDate")),
                    "lastmodified_date": feed_time(_get(item, "lastModifiedDate")),
                    "scored": scored,
                    "base_score": score,
                    "base_severity": severity,
                    "attack_vector": vector,
                    "attack_complexity": complexity,
                }
            )
    return out


def shard_records(tables_dir: str):
    """Every data record of every shard, bound by header name, as dicts."""
    out = []
    for f in rows(tables_dir, "shard_files"):
        name = f["file_name"]
        if not name.endswith(".csv") or name in ("cves.csv", "test.csv"):
            continue
        records = [r for r in csv.reader(io.StringIO(f["content"], newline="")) if r]
        if not records:
            continue
        header = records[0]
        for no, rec in enumerate(records[1:], start=1):
            row = {"file_name": name, "written_at": f["written_at"], "record_no": no}
            for col in SHARD_COLUMNS:
                value = rec[header.index(col)] if col in header and header.index(col) < len(rec) else None
                row[col] = value if value != "" else None
            out.append(row)
    return out


def conform(rec: dict) -> dict:
    score = rec["baseScore"]
    score = float(score) if score is not None and DECIMAL.match(score) else None
    refs = rec["references"]
    return {
        "id": rec["id"],
        "description": rec["description"],
        "reference_urls": tuple(refs.split(";")) if refs is not None else (),
        "published_date": feed_time(rec["publishedDate"]),
        "lastmodified_date": feed_time(rec["lastModifiedDate"]),
        "attack_vector": rec["attackVector"],
        "attack_complexity": rec["attackComplexity"],
        "base_score": score,
        "base_severity": rec["baseSeverity"],
    }
