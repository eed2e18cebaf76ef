"""Validation rules recomputed in plain Python from the canonical candidates
they run on, over the small and the odd-rows tables."""

from __future__ import annotations

from collections import Counter

import pytest

from tendermart.plans import reports
from tendermart.plans.warehouse import mart_for
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_negative_amounts_raise_one_error_each(spark, folder):
    base = data_dir(folder)
    canon = mart_for(spark, base).canon
    want = Counter()
    for p in canon.processes.select("process_id", "estimated_amount").collect():
        if p.estimated_amount is not None and p.estimated_amount < 0:
            want[(p.process_id, None, "NEGATIVE_ESTIMATED_AMOUNT", "ERROR", "estimated_amount")] += 1
    for a in canon.awards.select("process_id", "award_id", "awarded_amount").collect():
        if a.awarded_amount is not None and a.awarded_amount < 0:
            want[(a.process_id, a.award_id, "NEGATIVE_AWARDED_AMOUNT", "ERROR", "awarded_amount")] += 1
    got = Counter(tuple(r) for r in reports.check_amounts(spark, base).collect())
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_repeated_process_ids_flag_every_copy(spark, folder):
    base = data_dir(folder)
    canon = mart_for(spark, base, monthly=True).canon
    per_run = Counter((p.source_key, p.period, p.process_id)
                      for p in canon.processes.select("source_key", "period", "process_id").collect())
    want = Counter()
    for (_, _, pid), k in per_run.items():
        if k > 1:
            want[pid] += k
    got = Counter(r.process_id for r in reports.check_duplicates(spark, base).collect())
    assert got == want


def test_award_lead_times_match_python(spark):
    import statistics
    from collections import defaultdict

    base = data_dir("sf0.001")
    m = mart_for(spark, base)
    pub = {r.process_id: (r.country_code, r.publication_date) for r in m.processes.collect()}
    keys = {r.entity_id: r.entity_key for r in m.buyers.collect()}
    buyers = defaultdict(set)
    for r in m.process_buyers.collect():
        buyers[r.process_id].add(keys[r.buyer_id])
    groups = defaultdict(list)
    for a in m.awards.select("award_id", "process_id", "award_date").distinct().collect():
        country, p = pub.get(a.process_id, (None, None))
        if a.award_date is None or p is None:
            continue
        for b in buyers.get(a.process_id, ()):
            groups[(country, b, a.award_date.year)].append((a.award_date - p).total_seconds() / 86400)
    got = {(r.country_code, r.buyer_key, r.award_year): r for r in reports.award_lead_times(spark, base).collect()}
    assert got.keys() == groups.keys()
    for k, days in groups.items():
        r, ok = got[k], sorted(d for d in days if d >= 0)
        assert (r.awards_dated, r.before_publication) == (len(days), len(days) - len(ok))
        if ok:
            assert abs(r.mean_days - statistics.fmean(ok)) < 1e-6
            assert any(abs(r.median_days - d) < 1e-9 for d in ok)
            assert ok[(len(ok) - 1) // 2] - 1e-9 <= r.median_days <= ok[len(ok) // 2] + 1e-9
        else:
            assert r.mean_days is None and r.median_days is None


CURRENCIES = {"CRC", "USD", "EUR", "GTQ", "HNL", "SVC", "NIO", "PAB"}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_date_order_and_currency_rules(spark, folder):
    base = data_dir(folder)
    canon = mart_for(spark, base).canon
    dates, money = Counter(), Counter()

    def currency(pid, aid, amount, code):
        if code is not None and code.upper() not in CURRENCIES:
            money[(pid, aid, "INVALID_CURRENCY_CODE", "WARNING", "currency_code")] += 1
        if amount is not None and (code is None or not code.strip()):
            money[(pid, aid, "MISSING_CURRENCY_WITH_AMOUNT", "ERROR", "currency_code")] += 1

    for p in canon.processes.select("process_id", "publication_date", "closing_date", "estimated_amount",
                                    "currency_code").collect():
        if p.publication_date and p.closing_date and p.closing_date < p.publication_date:
            dates[(p.process_id, None, "CLOSING_BEFORE_PUBLICATION", "ERROR", "closing_date")] += 1
        currency(p.process_id, None, p.estimated_amount, p.currency_code)
    for a in canon.awards.select("process_id", "award_id", "publication_date", "award_date", "awarded_amount",
                                 "currency_code").collect():
        if a.publication_date and a.award_date and a.award_date < a.publication_date:
            dates[(a.process_id, a.award_id, "AWARD_BEFORE_PUBLICATION", "ERROR", "award_date")] += 1
        currency(a.process_id, a.award_id, a.awarded_amount, a.currency_code)
    assert Counter(tuple(r) for r in reports.check_date_order(spark, base).collect()) == dates
    assert Counter(tuple(r) for r in reports.check_currency(spark, base).collect()) == money


REQUIRED = [("process_number", "MISSING_PROCESS_NUMBER"), ("title", "MISSING_TITLE"),
            ("buyer_name", "MISSING_BUYER_NAME"), ("buyer_tax_id", "MISSING_BUYER_TAX_ID"),
            ("procurement_method", "MISSING_PROCUREMENT_METHOD"), ("process_status", "MISSING_PROCESS_STATUS"),
            ("publication_date", "MISSING_PUBLICATION_DATE")]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_required_fields_and_status_roll_up(spark, folder):
    base = data_dir(folder)
    m = mart_for(spark, base)
    want = Counter()
    for p in m.canon.processes.select("process_id", *[f for f, _ in REQUIRED]).collect():
        for field, code in REQUIRED:
            v = p[field]
            if v is None or (isinstance(v, str) and not v.strip()):
                want[(p.process_id, None, code, "WARNING", field)] += 1
    assert Counter(tuple(r) for r in reports.check_required(spark, base).collect()) == want

    issues = {}
    for i in m.issues.select("cand_id", "severity", "issue_code", "field_name").collect():
        issues.setdefault(i.cand_id, []).append(i)
    for c in m.candidates.select("cand_id", "data_quality_status", "normalisation_status",
                                 "missing_fields").collect():
        mine = issues.get(c.cand_id, [])
        if any(i.severity == "ERROR" for i in mine):
            status = ("INVALID", "REVIEW_REQUIRED")
        elif mine:
            status = ("PARTIAL", "PROCESSED")
        else:
            status = ("COMPLETE", "PROCESSED")
        assert (c.data_quality_status, c.normalisation_status) == status
        assert list(c.missing_fields) == sorted({i.field_name for i in mine if i.issue_code.startswith("MISSING_")})


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_unparseable_dates_are_errors(spark, folder):
    base = data_dir(folder)
    canon = mart_for(spark, base).canon
    fields = ("publication_date", "closing_date", "source_last_modified_at")
    want = Counter()
    for p in canon.processes.select("process_id", "raw", *fields).collect():
        for f in fields:
            raw = p.raw[f] if p.raw is not None else None
            if raw is not None and raw.strip() and p[f] is None:
                want[(p.process_id, None, "UNPARSEABLE_DATE", "ERROR", f)] += 1
    assert Counter(tuple(r) for r in reports.check_unparseable_dates(spark, base).collect()) == want
