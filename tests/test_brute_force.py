"""Queries without reference SQL, checked against plain-Python versions on the small tables."""

import json
import os
import re
import xml.etree.ElementTree as ET
from collections import defaultdict

import pandas as pd

from nestload.plans import issues, listings

NS = "{http://www.example.test/wb}"


def _pages(data_dir):
    return pd.read_parquet(os.path.join(data_dir, "indicator_pages.parquet"))


def _parse(body):
    body = body[1:] if body.startswith("﻿") else body
    body = re.sub(r'xmlns:wb="[^"]*"', 'xmlns:wb="http://www.example.test/wb"', body)
    return ET.fromstring(body.encode("utf-8"))


def _records(data_dir):
    out = []
    for p in _pages(data_dir).itertuples():
        if p.status != 200:
            continue
        try:
            root = _parse(p.body)
        except ET.ParseError:
            continue
        if root.tag != NS + "data":
            continue
        for pos, rec in enumerate(root.findall(NS + "data")):
            def text(name):
                el = rec.find(NS + name)
                return None if el is None or not el.text else el.text
            ind, cty = rec.find(NS + "indicator"), rec.find(NS + "country")
            row = {"page_id": p.page_id, "position": pos, "indicator_id": ind.get("id"),
                   "indicator_text_text": text("indicator"), "country_id": cty.get("id"),
                   "country_text_text": text("country"), "countryiso3code": text("countryiso3code"),
                   "date": text("date"), "value": text("value"), "decimal": text("decimal"), "job_id": p.job_id}
            row["indicator_country_date"] = "_".join(str(row[k]) if row[k] is not None else "None"
                                                     for k in ("indicator_id", "country_id", "date"))
            out.append(row)
    return out


def test_label_children_keep_parent_identity(spark, tiny):
    src = pd.read_parquet(os.path.join(tiny, "issue_records.parquet"))
    total = sum(len(x) for x in src["labels"] if x is not None)
    got = issues.labels_unnest(spark, tiny).collect()
    assert len(got) == total
    # A record repeated on the next page is a second parent row: same identity, own id.
    identity = defaultdict(set)
    for r in got:
        identity[r._sys_parent_id].add((r.parent_id, r.parent_updated_at, r.parent_fetched_at))
    assert all(len(v) == 1 for v in identity.values())
    with_labels = sum(1 for x in src["labels"] if x is not None and len(x) > 0)
    assert len(identity) == with_labels


def test_listing_variant_columns_match_python(spark, sf):
    df = pd.read_parquet(os.path.join(sf, "listing_lines.parquet"))
    df = df[df.file_path.str.endswith((".jsonl.gz", ".json.gz"))].sort_values(["landed_at", "file_path", "line_no"])
    recs = []
    for r in df.itertuples():
        try:
            obj = json.loads(r.payload)
        except ValueError:
            continue
        if isinstance(obj, dict):
            recs.append((r.line_id, obj))
    first = next(o["seller"]["rating_average"] for _, o in recs
                 if isinstance(o.get("seller"), dict) and o["seller"].get("rating_average") is not None)
    assert isinstance(first, int)
    got = {r.line_id: r for r in listings.variant_columns(spark, sf).collect()}
    assert len(got) == len(recs)
    for line_id, o in recs:
        ra = (o.get("seller") or {}).get("rating_average")
        g = got[line_id]
        if ra is None:
            assert g.seller__rating_average is None and g.seller__rating_average__v_double is None
        elif float(ra).is_integer():
            assert g.seller__rating_average == int(ra) and g.seller__rating_average__v_double is None
        else:
            assert g.seller__rating_average is None and g.seller__rating_average__v_double == ra
        m = o.get("mileage")
        assert g.mileage == (int(m) if m is not None and str(m).strip().lstrip("-").isdigit() else None)
        fu = o.get("fuel_consumption_urban")
        assert g.fuel_consumption_urban == (float(fu) if fu is not None else None)


def _kind(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "bigint"
    if isinstance(v, float):
        return "double"
    if isinstance(v, str):
        return "string"
    if isinstance(v, list):
        return "array"
    return "object"
