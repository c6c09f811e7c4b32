"""Veterinary landing and silver models against a plain-Python reading of the same pages."""

import datetime as dt
import hashlib
import json
import os
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from kilnflow.jobs import vet as jobs
from kilnflow.plans import vet as m
from tests.sqlcheck import data_dir

SENTINEL = dt.date(9999, 12, 31)


def canon(r):
    return json.dumps(r, sort_keys=True, separators=(",", ":"))


def stored_reports(path):
    """(page_id, report) pairs a page-by-page landing into an empty table keeps."""
    rows = pq.read_table(path).to_pylist()
    rows.sort(key=lambda p: (p["fetched_at"], p["page_id"]))
    seen, out = set(), []
    for p in rows:
        if p["http_status"] != 200 or p["body"] is None:
            continue
        try:
            doc = json.loads(p["body"])
        except ValueError:
            continue
        if not isinstance(doc, dict) or not isinstance(doc.get("results"), list):
            continue
        page_keys = set()
        for r in doc["results"]:
            k = canon(r)
            if k not in seen:
                out.append((p["page_id"], r))
                page_keys.add(k)
        seen |= page_keys
    return out


def get(d, *path):
    for k in path:
        if not isinstance(d, dict):
            return None
        d = d.get(k)
    return d


def text(v, default="n/a"):
    if v is None:
        return default
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"), ensure_ascii=False)
    return str(v)


def number(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return float(v)
    try:
        return float(v.strip())
    except (ValueError, AttributeError):
        return None


def round2(x):
    return float(Decimal(repr(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def cdate(v):
    if isinstance(v, str) and len(v) == 8 and v.isdigit():
        try:
            return dt.date(int(v[:4]), int(v[4:6]), int(v[6:]))
        except ValueError:
            return SENTINEL
    return SENTINEL


def expected_event(r):
    w = number(get(r, "animal", "weight", "min"))
    a = number(get(r, "animal", "age", "min"))
    return (
        get(r, "unique_aer_id_number"),
        text(get(r, "animal", "species")),
        text(get(r, "animal", "breed", "breed_component")),
        -1.0 if a is None else a,
        -1.0 if w is None else round2(w),
        cdate(get(r, "onset_date")),
        cdate(get(r, "original_receive_date")),
        text(get(r, "receiver", "city")),
        text(get(r, "animal", "reproductive_status"), "Unknown"),
    )


def expected_drugs(r):
    out = {}
    cands = []
    for d in get(r, "drug") or []:
        if not isinstance(d, dict):
            continue
        num, den = number(get(d, "dose", "numerator")), number(get(d, "dose", "denominator"))
        dose = round2(num / den) if num is not None and den not in (None, 0.0) else None
        nu, du = get(d, "dose", "numerator_unit"), get(d, "dose", "denominator_unit")
        unit = f"{nu}/{du}" if nu is not None and du is not None else None
        for i in get(d, "active_ingredients") or []:
            raw = [get(d, "brand_name"), get(i, "name"), get(d, "route"), get(d, "off_label_use"),
                   get(d, "used_according_to_label"), cdate(get(d, "first_exposure_date")),
                   cdate(get(d, "last_exposure_date")), get(d, "dosage_form"), get(d, "manufacturer", "name"),
                   get(d, "manufacturer", "registration_number"), dose, unit, get(d, "administered_by")]
            raw[5] = None if raw[5] == SENTINEL else raw[5]
            raw[6] = None if raw[6] == SENTINEL else raw[6]
            cands.append((text(raw[1]), raw))
    for name, raw in cands:
        key = [(v is None, v if v is not None else "") for v in raw]
        if name not in out or key < out[name][0]:
            out[name] = (key, raw)
    return [
        (get(r, "unique_aer_id_number"), name, text(raw[0]), -1.0 if raw[10] is None else raw[10],
         text(raw[11]), raw[5] or SENTINEL)
        for name, (_, raw) in out.items()
    ]


def key(t):
    return tuple((x is None, str(x)) for x in t)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_landing_and_silver_match_python(spark, sf):
    path = os.path.join(data_dir(sf), "vet_report_pages.parquet")
    stored = stored_reports(path)
    raw = jobs.raw_reports(jobs._pages(spark, data_dir(sf)))
    got = sorted((r.page_id, r.unique_aer_id_number or "", r.raw_payload, r._hash_id) for r in raw.collect())
    want = [(p, r.get("unique_aer_id_number") or "", canon(r)) for p, r in stored]
    assert got == sorted((p, u, c, hashlib.sha256(c.encode("utf-8")).hexdigest()) for p, u, c in want)

    stg = m.stg_payload(raw)
    ev = m.events(stg).select(
        "unique_aer_id_number", "species", "breed", "age", "weight", "onset_date", "original_receive_date",
        "receiver_city", "reproductive_status",
    )
    assert sorted(map(tuple, ev.collect()), key=key) == sorted((expected_event(r) for _, r in stored), key=key)

    dr = m.drugs(stg).select("unique_aer_id_number", "drug_name", "brand_name", "dose", "dose_unit", "first_exposure_date")
    expect = [row for _, r in stored for row in expected_drugs(r)]
    assert sorted(map(tuple, dr.collect()), key=key) == sorted(expect, key=key)
