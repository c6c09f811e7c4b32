"""Archive landing and typed views against a plain-Python reading of the same ZIPs."""

import datetime as dt
import hashlib
import io
import os
import zipfile
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq
import pytest

from kilnflow.jobs import human as jobs
from kilnflow.sources.archives import KEY_FIELDS, TABLE_COLUMNS
from tests.sqlcheck import data_dir


def landed(path):
    """{table: [row dict]} that an archive-by-archive load into empty tables keeps."""
    archives = sorted(pq.read_table(path).to_pylist(), key=lambda a: (a["received_at"], a["archive_name"]))
    seen = {t: set() for t in KEY_FIELDS}
    out = {t: [] for t in KEY_FIELDS}
    for a in archives:
        batch = {t: [] for t in KEY_FIELDS}
        with zipfile.ZipFile(io.BytesIO(a["content"])) as zf:
            for info in zf.infolist():
                name = info.filename
                if info.is_dir() or not (name.startswith("ASCII") and name.endswith(".txt")):
                    continue
                table = os.path.basename(name)[:4]
                if table not in KEY_FIELDS:
                    continue
                lines = zf.read(info).decode("utf-8", "replace").split("\n")
                header = lines[0].rstrip("\r").split("$")
                for line in lines[1:]:
                    line = line.rstrip("\r")
                    if not line:
                        continue
                    vals = line.split("$")
                    row = {h: (vals[i] if i < len(vals) and vals[i] != "" else None) for i, h in enumerate(header)}
                    key = "".join(row.get(k) or "" for k in KEY_FIELDS[table])
                    row["_hash_id"] = hashlib.sha256(key.encode()).hexdigest()
                    batch[table].append(row)
        for t, rows in batch.items():
            new = [r for r in rows if r["_hash_id"] not in seen[t]]
            out[t].extend(new)
            seen[t] |= {r["_hash_id"] for r in new}
    return out


def rint(v):
    try:
        return int(Decimal(v.strip()).quantize(Decimal("1"), rounding=ROUND_HALF_UP)) if v is not None else -1
    except (InvalidOperation, ValueError):
        return -1


def ts(v):
    if v is not None and len(v) == 8 and v.isdigit():
        try:
            return dt.datetime(int(v[:4]), int(v[4:6]), int(v[6:]))
        except ValueError:
            pass
    return dt.datetime(9999, 12, 31)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_raw_tables_and_demographics_match_python(spark, sf):
    src = data_dir(sf)
    expect = landed(os.path.join(src, "drug_safety_archives.parquet"))
    fns = {"DEMO": jobs.human_src_demo, "DRUG": jobs.human_src_drug, "REAC": jobs.human_src_reac,
           "OUTC": jobs.human_src_outc}
    for table, fn in fns.items():
        cols = list(TABLE_COLUMNS[table]) + ["_hash_id"]
        got = sorted(tuple(r) for r in fn(spark, src).select(*cols).collect())
        want = sorted(tuple(r.get(c) for c in cols) for r in expect[table])
        assert got == want, table
    demo = jobs.human_demographics(spark, src).select("primaryid", "age", "wt", "fda_dt", "origin_country")
    got = sorted(tuple(r) for r in demo.collect())
    want = sorted(
        (int(r["primaryid"]), rint(r["age"]), rint(r["wt"]), ts(r["fda_dt"]),
         r["reporter_country"] or r["occr_country"] or "n/a")
        for r in expect["DEMO"]
    )
    assert got == want
