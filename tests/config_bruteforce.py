"""Brute-force statement of the config jobs in plain Python, for tests."""

from __future__ import annotations

import json
import re
from decimal import Decimal

import pyarrow.parquet as pq


def canon(value) -> str:
    """Canonical text: keys sorted at every depth, numbers by exact decimal value."""
    def norm(v):
        if isinstance(v, dict):
            return {k: norm(v[k]) for k in sorted(v)}
        if isinstance(v, list):
            return [norm(x) for x in v]
        if isinstance(v, Decimal):
            return ("#num", str(v.normalize()) if v != 0 else "0")
        if isinstance(v, bool) or v is None or isinstance(v, str):
            return v
        if isinstance(v, int):
            return ("#num", str(Decimal(v).normalize()) if v != 0 else "0")
        return v
    return json.dumps(norm(value), separators=(",", ":"), ensure_ascii=False)


def load(root: str, name: str) -> list[dict]:
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def parse(body):
    try:
        arr = json.loads(body, parse_float=Decimal)
    except ValueError:
        return None
    if not isinstance(arr, list) or not all(isinstance(x, dict) for x in arr):
        return None
    return arr


def table_of(path):
    m = re.search(r"(?:^|/)input/([^/]+)", path)
    return m.group(1) if m else None


def key_of(table, rec):
    k = rec.get("sheet_link") if table == "sheet_sources" else rec.get("id")
    return None if k is None else str(k)


def records(root):
    out = []
    for f in load(root, "config_files"):
        arr = parse(f["body"])
        if arr is None:
            continue
        t = table_of(f["path"])
        for i, r in enumerate(arr):
            out.append(dict(path=f["path"], committed_at=f["committed_at"], table_name=t, position=i,
                            item_key=key_of(t, r), canon=canon(r)))
    return out


def current(root):
    return {(r["table_name"], r["item_key"]): r["doc"] for r in load(root, "config_items")}


def changed(root):
    cur = current(root)
    canon_cur = {(t, canon(json.loads(d, parse_float=Decimal))) for (t, _), d in cur.items()}
    keys = set(cur)
    seen = {}
    for r in records(root):
        if (r["table_name"], r["canon"]) in canon_cur:
            continue
        seen[(r["table_name"], r["canon"])] = (r["item_key"], (r["table_name"], r["item_key"]) not in keys)
    return {(t, c): v for (t, c), v in seen.items()}


def winners(recs):
    best = {}
    for r in recs:
        if r["item_key"] is None:
            continue
        k = (r["table_name"], r["item_key"])
        order = (r["committed_at"], r["position"], r["path"])
        if k not in best or order > best[k][0]:
            best[k] = (order, r["canon"])
    return {k: v[1] for k, v in best.items()}


def snapshot(root, only_changed: bool):
    cur = {k: canon(json.loads(d, parse_float=Decimal)) for k, d in current(root).items()}
    recs = records(root)
    if only_changed:
        ch = changed(root)
        recs = [r for r in recs if (r["table_name"], r["canon"]) in ch]
    cur.update(winners(recs))
    return cur
