"""Report and sketch queries against brute-force pandas computations over the same typed rows."""

import collections
import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from kilnflow.jobs import human, lodging, retail, vet
from tests.sqlcheck import data_dir

SRC = "sf0.01"


def pdf(df):
    return df.toPandas()


def current_ids(spark, src):
    return set(pdf(human.human_latest_case_version(spark, src))["primaryid"])


def test_latest_case_version_is_max_version_then_date_then_id(spark):
    src = data_dir(SRC)
    d = human.human_demographics(spark, src).select(
        "caseid", "primaryid", "caseversion", F.col("fda_dt").cast("string").alias("fda_dt")
    ).toPandas()
    d = d[d.caseid.notna()]
    want = {}
    for r in d.itertuples():
        k = (r.caseversion if r.caseversion == r.caseversion else -math.inf, r.fda_dt, r.primaryid)
        if r.caseid not in want or k > want[r.caseid][0]:
            want[r.caseid] = (k, r.primaryid)
    got = {r.caseid: r.primaryid for r in human.human_latest_case_version(spark, src).collect()}
    assert got == {c: p for c, (_, p) in want.items()}


def test_reaction_pair_top(spark):
    src = data_dir(SRC)
    cur = current_ids(spark, src)
    r = pdf(human.human_reactions(spark, src))
    terms = collections.defaultdict(set)
    for x in r.itertuples():
        if x.primaryid in cur and x.pt is not None:
            terms[x.primaryid].add(x.pt.strip())
    counts = collections.Counter(p for ts in terms.values() for p in itertools.combinations(sorted(ts), 2))
    want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0][0], kv[0][1]))[:50]
    got = [(x.rank, x.pt_a, x.pt_b, x.reports) for x in human.human_reaction_pair_top(spark, src).orderBy("rank").collect()]
    assert got == [(i + 1, a, b, n) for i, ((a, b), n) in enumerate(want)]


def test_serious_outcomes_by_drug(spark):
    src = data_dir(SRC)
    cur = current_ids(spark, src)
    dr = pdf(human.human_drugs(spark, src))
    oc = pdf(human.human_outcomes(spark, src))
    codes = collections.defaultdict(set)
    for x in oc.itertuples():
        if x.outc_cod is not None:
            codes[x.primaryid].add(x.outc_cod.strip().upper())
    ing = {(x.primaryid, x.prod_ai.strip().upper()) for x in dr.itertuples() if x.primaryid in cur}
    ing = {p for p in ing if p[1] != "N/A"}
    want = collections.defaultdict(lambda: [0, 0, 0, 0])
    for pid, ai in ing:
        w = want[ai]
        w[0] += 1
        for i, c in enumerate(["DE", "LT", "HO"]):
            w[i + 1] += c in codes[pid]
    got = {x.prod_ai: [x.reports, x.deaths, x.life_threatening, x.hospitalised]
           for x in human.human_serious_outcomes_by_drug(spark, src).collect()}
    assert got == dict(want)


def test_distinct_cases_within_two_percent(spark):
    src = data_dir(SRC)
    d = pdf(human.human_demographics(spark, src).select("caseid", "origin_country"))
    exact = d[d.caseid.notna()].groupby("origin_country").caseid.nunique().to_dict()
    for r in human.human_distinct_cases_approx(spark, src).collect():
        assert abs(r.est_cases - exact.get(r.origin_country, 0)) <= 0.02 * max(exact.get(r.origin_country, 0), 1)


def test_age_quartiles_within_one_percent_rank(spark):
    src = data_dir(SRC)
    cur = current_ids(spark, src)
    d = pdf(human.human_demographics(spark, src).select("primaryid", "age_cod", "age", "gender"))
    d = d[d.primaryid.isin(cur) & (d.age_cod == "YR") & (d.age >= 0)]
    for r in human.human_age_quantiles_approx(spark, src).collect():
        ages = np.sort(d[d.gender == r.gender].age.to_numpy())
        assert r.n == len(ages)
        for q, v in [(0.25, r.p25), (0.5, r.p50), (0.75, r.p75)]:
            lo = np.searchsorted(ages, v, "left") + 1
            hi = np.searchsorted(ages, v, "right")
            target = q * len(ages)
            assert v in set(ages.tolist())
            assert lo - 0.01 * len(ages) - 1 <= target <= hi + 0.01 * len(ages) + 1


def test_reviewers_per_listing_within_three_percent(spark):
    src = data_dir(SRC)
    rv = pdf(lodging._reviews(spark, src).select("listing_id", "reviewer_name"))
    exact = rv[rv.reviewer_name.notna()].groupby("listing_id").reviewer_name.nunique().to_dict()
    for r in lodging.lodging_reviewers_per_listing_approx(spark, src).collect():
        e = exact.get(r.listing_id, 0)
        assert abs(r.est_reviewers - e) <= max(0.03 * e, 0.5)


def test_top_reactions_bounds(spark):
    src = data_dir(SRC)
    models = vet.star_models(vet._stg(spark, src))
    species = models["vet_fact_event"].join(models["vet_dim_animal"], "animal_id").select(
        "unique_aer_id_number", "species").distinct()
    rows = pdf(models["vet_fact_reaction"].join(models["vet_dim_reaction"], "reaction_id").join(
        species, "unique_aer_id_number").select("species", "veddra_term_name"))
    got = {(r.species, r.veddra_term_name): r.est_count for r in vet.vet_top_reactions_approx(spark, src).collect()}
    for s, g in rows.groupby("species"):
        n = len(g)
        for term, c in g.veddra_term_name.value_counts().items():
            if c >= 0.02 * n:
                assert (s, term) in got
            if (s, term) in got:
                assert c >= 0.01 * n
                assert abs(got[(s, term)] - c) <= 0.005 * n


def test_demand_forecast_matches_polyfit(spark):
    src = data_dir(SRC)
    units = pdf(retail.monthly_category_units(spark, src))
    last = units.m.max()
    months = np.arange(units.m.min(), last + 1)
    got = {r.category: (r.forecast_units, r.last_month_units) for r in retail.retail_demand_forecast(spark, src).collect()}
    for cat in units.category.unique():
        key = None if isinstance(cat, float) and math.isnan(cat) else cat
        g = units[units.category.isna() if key is None else units.category == cat]
        y = np.array([g[g.m == mm].units.sum() for mm in months], dtype=float)
        slope, intercept = np.polyfit(np.arange(len(y)), y, 1)
        assert got[key][0] == pytest.approx(max(0.0, intercept + slope * len(y)), rel=1e-6, abs=1e-6)
        assert got[key][1] == y[-1]


def test_sentiment_model_beats_majority_on_held_out_reviews(spark):
    from kilnflow.plans.sentiment import predict_sentiment, train_sentiment

    train, hold = lodging.sentiment_training_split(spark, data_dir(SRC))
    model = train_sentiment(train, "comments", "sentiment")
    scored = predict_sentiment(model, hold, "comments").select("sentiment", "predicted_sentiment").toPandas()
    accuracy = (scored.sentiment == scored.predicted_sentiment).mean()
    majority = scored.sentiment.value_counts(normalize=True).max()
    assert accuracy > majority + 0.05
