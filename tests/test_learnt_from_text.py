"""Pay learnt from listings and skill terms found in descriptions, on small made-up rows."""

import datetime as dt
import re
import statistics

from hirelake.operators import pay_model
from hirelake.plans import listings as plans

SIGHTINGS = "sighting_id bigint, seen_at timestamp, source string, external_id string, title string, company string, location string, salary_text string"
BASE = {"Junior": 6, "Senior": 24}
KINDS = {"Baker": 1.0, "Diver": 2.0, "Miller": 1.5}


def sightings(spark, rows):
    return spark.createDataFrame([(i, dt.datetime(2025, 1, 1), "remotive", str(i), *r) for i, r in enumerate(rows)], SIGHTINGS)


def test_pay_is_learnt_from_other_roles(spark, tmp_path):
    rows = []
    for i in range(240):
        level, kind = list(BASE)[i % 2], list(KINDS)[i % 3]
        lo = int(BASE[level] * KINDS[kind])
        rows.append((f"{level} {kind}", f"Employer {i}", "Pune", f"{lo}-{lo + 2} LPA" if i % 4 else None))
    rows += [(None, None, None, ""), ("Unheard Of", "Nobody", "Mars", "Competitive")]
    sightings(spark, rows).write.parquet(f"{tmp_path}/sightings.parquet")
    priced = plans.learn_salaries(spark, str(tmp_path), f"{tmp_path}/models").collect()
    assert len(priced) == len(rows) and all(r.predicted > 0 for r in priced)
    assert statistics.median(abs(r.predicted - r.stated) / r.stated for r in priced if r.stated) < 0.1
    again = {r.external_id: r.predicted for r in plans.price_listings(spark, str(tmp_path), f"{tmp_path}/models").collect()}
    assert all(abs(again[r.external_id] - r.predicted) < 1e-6 for r in priced)


def test_own_role_does_not_shape_its_price(spark):
    def price(pay):
        rows = [(f"Baker {i}", "Ostrel", "Pune", f"{i + 5}-{i + 7} LPA") for i in range(20)] + [("Diver", "Ostrel", "Pune", pay), (" DIVER", "ostrel", "Goa", pay)]
        described = pay_model.described_listings(sightings(spark, rows))
        found = pay_model.price_listings(described, pay_model.learn_pay(described)).where("external_id >= '20' and length(external_id) = 2")
        return [round(r.predicted, 6) for r in found.orderBy("external_id").collect()]

    assert price("10-12 LPA")[-2:] == price("90-99 LPA")[-2:]


def test_pay_stated_by_one_role_only(spark):
    rows = [("Diver", "Ostrel", "Pune", "10-12 LPA"), ("Baker", "Ostrel", "Pune", None), ("diver", "ostrel", "Pune", None)]
    described = pay_model.described_listings(sightings(spark, rows))
    priced = pay_model.price_listings(described, pay_model.learn_pay(described))
    assert {r.external_id: r.predicted for r in priced.collect()} == {"0": None, "1": 11.0, "2": 11.0}
    nothing = pay_model.described_listings(sightings(spark, rows[1:]))
    assert [r.predicted for r in pay_model.price_listings(nothing, pay_model.learn_pay(nothing)).collect()] == [None, None]


def plain_terms(texts, skills, least):
    """Phrases by plain loops; skills are (name, terms) in taxonomy order."""
    texts = {" ".join(t.lower().split()) for t in texts if t} - {""}
    of_text = {}
    for t in texts:
        words = [w for w in (w.rstrip(".") for w in re.findall(r"[\w#+.]+", t)) if w]
        of_text[t] = {" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)}
    having = {name: {t for t in texts if any(x in t for x in terms)} for name, terms in skills}
    found = set()
    for phrase in set().union(*of_text.values()):
        within = {t for t in texts if phrase in of_text[t]}
        if len(within) < least or any(x in phrase for _, terms in skills for x in terms):
            continue
        shares = [(len(within & having[name]) / len(having[name]), name) for name, _ in skills if within & having[name]]
        if shares:
            share, name = max(shares, key=lambda s: s[0])
            found.add((phrase, len(within), name, round(share * len(texts) / len(within), 9)))
    return found
