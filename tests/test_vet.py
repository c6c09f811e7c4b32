"""Veterinary feed landing and models on small made-up pages."""

import datetime as dt
import json

import pyarrow as pa
from pyspark.sql import functions as F

from kilnflow.jobs import vet as jobs
from kilnflow.plans import vet as m
from kilnflow.session import new_work_dir
from kilnflow.sinks.tables import LoadTable, read_current
from kilnflow.sources import feed
from kilnflow.sources.feed import rejected_pages

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def page(pid, reports, minute, status=200, body=None):
    # Made-up feed pages for the test; bodies are invented reports.
    text = body if body is not None else json.dumps({"meta": {}, "results": reports})
    return (pid, 0, 100, T0 + dt.timedelta(minutes=minute), status, text)


def pages_df(spark, rows):
    return spark.createDataFrame(
        rows, "page_id bigint, requested_skip int, requested_limit int, fetched_at timestamp, http_status int, body string"
    )


def report(uid, **extra):
    r = {"unique_aer_id_number": uid, "report_id": "AP-1"}
    r.update(extra)
    return r


def test_rejects_and_content_equality(spark):
    a = report("A", animal={"species": "Dog"})
    a_reordered = json.loads('{"animal": {"species": "Dog"}, "report_id": "AP-1", "unique_aer_id_number": "A"}')
    a_edited = report("A", animal={"species": "Cat"})
    rows = [
        page(1, [a, a], 0),
        page(2, [a_reordered, a_edited], 1),
        page(3, [], 2),
        page(4, [], 3, status=429, body='{"error": "slow down"}'),
        page(5, [], 4, body='{"results": [{"unique_aer_id_number": '),
        page(6, [], 5, body='{"meta": {}}'),
        page(7, [], 6, body=None),
    ]
    rows[-1] = (7, 0, 100, T0 + dt.timedelta(minutes=6), 200, None)
    pages = pages_df(spark, rows)
    rej = {r.page_id: r.reason for r in rejected_pages(pages).collect()}
    assert rej == {4: "status", 5: "unparseable", 6: "unparseable", 7: "unparseable"}
    raw = jobs.raw_reports(pages).collect()
    # page 1 brings A twice, page 2 only the edited version; the reordered copy is the same content
    assert sorted((r.page_id, r.unique_aer_id_number) for r in raw) == [(1, "A"), (1, "A"), (2, "A")]
    payloads = {r.raw_payload for r in raw}
    assert json.dumps(a, sort_keys=True, separators=(",", ":")) in payloads


def test_landing_audit_and_replay(spark):
    a, b, c = report("A"), report("B"), report("C")
    pages = pages_df(spark, [page(1, [a, a, b], 0), page(2, [b, c], 1), page(3, [b, c], 2)])
    broken = pages.where("page_id = 3").withColumns({"page_id": F.lit(4).cast("bigint"), "http_status": F.lit(500)})
    root = new_work_dir(spark, "test_vet_land")
    for _ in range(2):
        jobs.land_feed_pages(spark, broken, f"{root}/none", f"{root}/rej")
    audit = jobs.land_feed_pages(spark, pages, f"{root}/raw", f"{root}/rej").orderBy("fetched_at").collect()
    assert [(r.offered, r.inserted, r.skipped, r.total) for r in audit] == [(3, 3, 0, 3), (2, 1, 1, 4), (2, 0, 2, 4)]
    again = jobs.land_feed_pages(spark, pages, f"{root}/raw", f"{root}/rej").collect()
    assert sum(r.inserted for r in again) == 0
    assert LoadTable(spark, f"{root}/raw", jobs.RAW_SCHEMA).read().count() == 4
    assert [r.page_id for r in LoadTable(spark, f"{root}/rej", jobs.REJECT_SCHEMA).read().collect()] == [4]


def test_landing_parses_each_page_once(spark, monkeypatch):
    # Made-up pages, among them two without an id, a page that comes twice, an empty and two unusable ones.
    a, b = report("A"), report("B")
    rows = [page(1, [a, a, None], 1), page(1, [a, a, None], 1), page(None, [b], 0), page(None, [b, a], 2), page(3, [], 3)]
    pages = pages_df(spark, [*rows, page(4, [b], 4, status=500), page(5, [], 5, body="{")])
    parsed = spark.sparkContext.accumulator(0)
    parse = feed.page_reports_of

    def counted(body):
        parsed.add(body is not None)
        return parse(body)

    monkeypatch.setattr(feed, "page_reports_of", counted)
    root = new_work_dir(spark, "test_vet_once")
    jobs.land_feed_pages(spark, pages, f"{root}/raw", f"{root}/rej", F.col("fetched_at"))
    assert parsed.value == 6
    monkeypatch.undo()
    stored = LoadTable(spark, f"{root}/raw", jobs.RAW_SCHEMA).read()
    assert sorted(map(str, stored.collect())) == sorted(map(str, jobs.raw_reports(pages).collect()))
    assert stored.count() == 7
    rejected = LoadTable(spark, f"{root}/rej", jobs.REJECT_SCHEMA).read()
    assert sorted(map(str, rejected.collect())) == sorted(map(str, rejected_pages(pages).collect()))


def stg_of(spark, reports):
    pages = pages_df(spark, [page(1, reports, 0)])
    return m.stg_payload(jobs.raw_reports(pages))


def test_events_breed_dates_and_broken_text(spark):
    reps = [
        report("1", animal={"breed": {"breed_component": "Pug"}}, onset_date="20240229"),
        report("2", animal={"breed": {"breed_component": ["Pug", "Boxer"]}}, onset_date="20240230"),
        report("3", animal={"breed": {"breed_component": None}}, onset_date="202402"),
        report("4", animal={"weight": {"min": "10.005"}, "age": {"min": "x"}}, number_of_animals_affected="3"),
    ]
    ev = {r.unique_aer_id_number: r for r in m.events(stg_of(spark, reps)).collect()}
    assert ev["1"].breed == "Pug" and ev["2"].breed == '["Pug","Boxer"]' and ev["3"].breed == "n/a"
    assert ev["4"].breed == "n/a"
    assert ev["1"].onset_date == dt.date(2024, 2, 29)
    assert {ev[k].onset_date for k in "234"} == {dt.date(9999, 12, 31)}
    assert ev["4"].weight == 10.01 and ev["4"].age == -1.0 and ev["4"].number_of_animals_affected == 3
    assert ev["1"].female_animal_physiological_status == "Unknown"
    assert all(r.animal_id and r.receiver_id for r in ev.values())
    broken = spark.createDataFrame([("h", T0, "{broken")], "_hash_id string, _created_at timestamp, raw_payload string")
    row = m.events(m.stg_payload(broken)).first()
    assert row.unique_aer_id_number is None and row.species == "n/a" and row.animal_id is not None
    assert m.drugs(m.stg_payload(broken)).count() == 0


def test_drug_candidates_dose_and_survivor(spark):
    def drug(brand, num, den, names, **kw):
        d = {"brand_name": brand, "dose": {"numerator": num, "denominator": den, "numerator_unit": "mg"}}
        if names is not None:
            d["active_ingredients"] = [{"name": n} for n in names]
        d.update(kw)
        return d

    reps = [
        report("D1", drug=[drug("b1", 10, 4, ["x1"])]),
        report("D2", drug=[drug("b2", "10", "4", ["x2"])]),
        report("D3", drug=[drug("b3", 1, 3, ["x3"])]),
        report("D4", drug=[drug("b4", 1, 0, ["x4"])]),
        report("D5", drug=[drug("b5", None, 2, ["x5"])]),
        report("D6", drug=[drug(None, 1, 1, ["shared"]), drug("zeta", 1, 1, ["shared"])]),
        report("D7", drug=[drug("b7", 1, 1, []), drug("b8", 1, 1, None)]),
    ]
    dr = m.drugs(stg_of(spark, reps)).collect()
    by = {r.unique_aer_id_number: r for r in dr}
    assert [by[k].dose for k in ["D1", "D2", "D3", "D4", "D5"]] == [2.5, 2.5, 0.33, -1.0, -1.0]
    assert by["D1"].dose_unit == "n/a"
    assert [r.brand_name for r in dr if r.unique_aer_id_number == "D6"] == ["zeta"]
    assert "D7" not in by
    assert len(by["D1"].drug_id) == 64


def test_outcomes_all_kept_and_reactions_repeat(spark):
    reps = [
        report("O", outcome=[{"medical_status": "Died", "number_of_animals_affected": 1}] * 25),
        report("R", reaction=[{"veddra_term_name": "Itch", "veddra_term_code": "1", "veddra_version": "11"}] * 2),
    ]
    stg = stg_of(spark, reps)
    assert m.outcomes(stg).count() == 25
    rc = m.reactions(stg)
    assert rc.count() == 2
    assert m.dim_reaction(rc).count() == 1
    models = jobs.star_models(stg)
    assert jobs.fact_key_orphans(models).count() == 0


def test_star_refresh_is_repeatable(spark):
    from tests.sqlcheck import data_dir

    pages = jobs._pages(spark, data_dir("sf0.001"))
    root = new_work_dir(spark, "test_vet_star")
    first, checks = jobs.refresh_star(spark, pages, root)
    second, _ = jobs.refresh_star(spark, pages, root)
    a = {r.model: r.rows for r in first.collect()}
    assert a == {r.model: r.rows for r in second.collect()}
    assert len(a) == 14 and a["vet_events"] == jobs.vet_events(spark, data_dir("sf0.001")).count()
    assert checks.count() == 12


def test_star_refresh_parses_each_report_once(spark, monkeypatch):
    parsed = spark.sparkContext.accumulator(0)

    def count(text):
        parsed.add(1)
        return text

    counted, stg_payload = F.udf(count).asNondeterministic(), m.stg_payload
    monkeypatch.setattr(m, "stg_payload", lambda raw: stg_payload(raw.withColumn("raw_payload", counted("raw_payload"))))
    outcome = [{"medical_status": "Died"}] * 2
    # Made-up reports, one of them null; the second feed has none.
    for reports, outcomes in (([report("A", outcome=outcome), report("B", outcome=outcome), None], 4), ([], 0)):
        root, before = new_work_dir(spark, "test_vet_star"), parsed.value
        summary, _ = jobs.refresh_star(spark, pages_df(spark, [page(1, reports, 0)]), root)
        assert parsed.value - before == len(reports)
        rows = {r.model: r.rows for r in summary.collect()}
        assert rows == {name: read_current(spark, f"{root}/{name}").count() for name in rows}
        assert len(rows) == 14 and rows["vet_events"] == len(reports) and rows["vet_outcomes"] == outcomes


def test_parsed_pages_are_handed_on_a_few_at_a_time(monkeypatch):
    # Made-up pages of one report each.
    monkeypatch.setattr(feed, "PARSED_BYTES", 2_000)
    body = json.dumps({"results": [{"unique_aer_id_number": "A-1", "note": "x" * 1_000}]})
    pages = [{"page_id": k, "fetched_at": k, "http_status": 200, "body": body if k % 5 else None} for k in range(20)]
    batches = list(feed._parse([pa.RecordBatch.from_pylist(pages)]))
    assert [k for b in batches for k in b["page_id"].to_pylist()] == list(range(20))
    assert max(len(b) for b in batches) <= 3
    parsed = [p for b in batches for p in b["__p"].to_pylist()]
    assert [len(p["reports"] or []) for p in parsed] == [int(k % 5 > 0) for k in range(20)]
